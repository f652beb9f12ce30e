"""Jobs that follow characters and their names over the crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from namehunt.functions.names import has_length
from namehunt.operators import entries as E
from namehunt.operators.scoring import materialize
from namehunt.plans._reference_sql import USABLE
from namehunt.plans.crawl_jobs import dated_records
from namehunt.plans.score_table import exported_scores
from namehunt.schemas import ENTRY_FIELD_NAMES, entry_schema
from namehunt.session import run_folder
from namehunt.sources.tables import read_table
from namehunt.sources.topic import TOPIC_DECODE_SQL, decode_messages

HIGH_LEVEL = 250
MAX_LEVEL = 61
CHARACTER = ["world_name", "character_name"]


def _seen(records: DataFrame, fields: list[str]) -> DataFrame:
    """Entries that name a character and have all ``fields``, with their ``day``."""
    fields = [*CHARACTER, "date", *fields]
    rows = E.explode_entries(decode_messages(records, fields, keep=[]), fields, keep=[])
    return rows.dropna(subset=fields).withColumn("day", F.substring("date", 1, 10)).drop("date")


def daily_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawl date's entries once: of a page sent several times, only the latest message counts."""
    return write_daily_rankings(read_table(spark, base_dir, "rank_topic"), run_folder(spark, "daily_rankings"))


def write_daily_rankings(records: DataFrame, path: str, crawl_date: str | None = None) -> DataFrame:
    """Write the ranking history to ``path``, one partition for each crawl date.

    Dates already there are replaced and others are left alone, so a run for one
    ``crawl_date`` touches only that date.
    """
    fields = [f for f in ENTRY_FIELD_NAMES if f != "date"]
    place = ("timestamp", "partition", "offset", "topic")
    sent = dated_records(records, fields, keep=place)
    if crawl_date is not None:
        sent = sent.where(F.col("crawl_date") == crawl_date)
    latest = materialize(sent.groupBy("crawl_date", "page").agg(F.max(F.struct(*place)).alias("latest"))
                         .select("latest.partition", "latest.offset", "latest.topic"))
    kept = sent.join(latest, ["partition", "offset", "topic"])
    rows = E.explode_entries(kept, fields, keep=["crawl_date", "page"])
    rows.write.partitionBy("crawl_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entry_schema(fields))
    table = records.sparkSession.read.schema(f"page int, pos int, {types}, crawl_date string").parquet(path)
    return table.select("crawl_date", "page", "pos", *fields)


def release_watch(spark: SparkSession, base_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """Low-level characters with two-character names, and how long they have been idle or gone.

    A character is idle since the first day from which on its level and experience
    stayed the same.  ``missed_crawls`` counts the crawl days after it was last seen.
    """
    rows = _seen(read_table(spark, base_dir, "rank_topic"), ["character_level", "character_exp"])
    daily = materialize(rows.groupBy(*CHARACTER, "day").agg(
        F.max(F.struct("character_level", "character_exp")).alias("state")))
    days = daily.agg(F.sort_array(F.collect_set("day"))).scalar()  # one short text for each crawl
    states = daily.where(has_length(F.col("character_name"), 2)).groupBy(*CHARACTER).agg(
        F.max(F.struct("day", "state")).alias("last"), F.sort_array(F.collect_list(F.struct("day", "state"))).alias("all"))
    changed = F.filter("all", lambda x: x["state"] != F.col("last.state"))
    last_change = F.coalesce(F.array_max(F.transform(changed, lambda x: x["day"])), F.lit(""))
    idle = F.array_min(F.transform(F.filter("all", lambda x: x["day"] > last_change), lambda x: x["day"]))
    return states.where(F.col("last.state.character_level") <= max_level).select(
        *CHARACTER, F.col("last.state.character_level").alias("level"), F.col("last.day").alias("last_day"),
        idle.alias("idle_since"),
        (F.size(days) - F.array_position(days, F.col("last.day"))).cast("bigint").alias("missed_crawls"))


def preferred_candidates(spark: SparkSession, base_dir: str, max_level: int = MAX_LEVEL,
                         high_level: int = HIGH_LEVEL) -> DataFrame:
    """Two-character names of low-level characters that high-level characters of other worlds bear."""
    rows = _seen(read_table(spark, base_dir, "rank_topic"), ["character_level"])
    level = F.max(F.struct("day", "character_level"))["character_level"]
    current = materialize(rows.where(has_length(F.col("character_name"), 2)).groupBy(*CHARACTER).agg(
        level.alias("level")))
    # A name has at most one character in each world, so these lists are as short as the list of worlds.
    high = materialize(current.where(F.col("level") >= high_level).groupBy("character_name").agg(
        F.collect_list(F.struct("world_name", "level")).alias("high")))
    others = F.filter("high", lambda c: c["world_name"] != F.col("world_name"))
    return current.where(F.col("level") <= max_level).join(high, "character_name").where(F.size(others) > 0).select(
        *CHARACTER, "level", F.size(others).cast("bigint").alias("high_worlds"),
        F.array_max(F.transform(others, lambda c: c["level"])).alias("top_level"))


def shortlists(records: DataFrame, exports: DataFrame, size: int = 50, threshold: float = 0.95,
               max_level: int = MAX_LEVEL) -> DataFrame:
    """For each world, the ``size`` best-scored two-character names that its low-level characters hold.

    A character's level is that of the last day on which it was seen, and a name's score
    the best that was exported for the low cohort.  Equal scores are ordered by name.
    """
    rows = _seen(records, ["character_level"]).where(has_length(F.col("character_name"), 2))
    current = rows.groupBy(*CHARACTER).agg(F.max(F.struct("day", "character_level")).alias("last"))
    scores = exported_scores(exports.where(F.col("score") >= threshold)).withColumnRenamed("name", "character_name")
    best_first = Window.partitionBy("world_name").orderBy(F.desc("score"), "character_name")
    # Spark cuts each task's rows of a world to this size before it brings them together.
    return (current.where(F.col("last.character_level") <= max_level).join(scores, "character_name")
            .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= size)
            .select("world_name", "place", "character_name", F.col("last.character_level").alias("level"),
                    F.col("last.day").alias("last_day"), "score"))


def world_shortlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best-scored names of each world that low-level characters hold and will release."""
    return shortlists(read_table(spark, base_dir, "rank_topic"), read_table(spark, base_dir, "cohort_exports"))


def name_preference(spark: SparkSession, base_dir: str, max_level: int = MAX_LEVEL,
                    high_level: int = HIGH_LEVEL) -> DataFrame:
    """How much high-level players prefer the two characters of each low-level name.

    A character's weight compares its smoothed share among high-level names with
    that among low-level names; a name's preference is the product of both weights.
    """
    entries = E.filter_name_length(E.project_entries(read_table(spark, base_dir, "rank_topic")))
    names = materialize(entries.groupBy("name").agg(
        F.coalesce(F.max(F.col("level") >= high_level), F.lit(False)).alias("high"),
        F.coalesce(F.max(F.col("level") <= max_level), F.lit(False)).alias("low")).where("high or low"))
    letters = names.select("high", "low", F.explode(F.array(F.substring("name", 1, 1), F.substring("name", 2, 1)))
                           .alias("letter"))
    counts = materialize(letters.groupBy("letter").agg(F.count_if("high").alias("h"), F.count_if("low").alias("l")))
    totals = counts.agg(F.struct(F.sum("h").alias("h"), F.sum("l").alias("l"), F.count("*").alias("v"))).scalar()
    weight = ((F.col("h") + 1) / (totals["h"] + totals["v"])) / ((F.col("l") + 1) / (totals["l"] + totals["v"]))
    weights = materialize(counts.select("letter", weight.alias("weight")))
    of = lambda n: weights.select(F.col("letter").alias(f"letter{n}"), F.col("weight").alias(f"weight{n}"))
    return names.where("low").select("name", F.substring("name", 1, 1).alias("letter1"),
                                     F.substring("name", 2, 1).alias("letter2")).join(of(1), "letter1").join(
        of(2), "letter2").select("name", (F.col("weight1") * F.col("weight2")).alias("preference"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs

DAILY_RANKINGS_SQL = TOPIC_DECODE_SQL + """, latest AS (
  SELECT "partition", "offset", crawl_date FROM record_stats WHERE page IS NOT NULL AND crawl_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crawl_date, page
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT crawl_date, page, pos, ranking, character_name, world_name, class_name, sub_class_name, character_level,
  character_exp, character_popularity, character_guildname
FROM entries JOIN latest USING ("partition", "offset")"""

_SEEN = TOPIC_DECODE_SQL + """, seen AS (
  SELECT world_name, character_name, substr(date, 1, 10) AS day, character_level AS level, character_exp AS exp
  FROM entries WHERE world_name IS NOT NULL AND character_name IS NOT NULL AND date IS NOT NULL
    AND character_level IS NOT NULL
)"""

RELEASE_WATCH_SQL = _SEEN + """, daily AS (
  SELECT world_name, character_name, day, max((level, exp)) AS state FROM seen WHERE exp IS NOT NULL GROUP BY ALL
), now AS (
  SELECT world_name, character_name, max(day) AS last_day, arg_max(state, day) AS state
  FROM daily WHERE length(character_name) = 2 GROUP BY ALL
)
SELECT world_name, character_name, state[1] AS level, last_day,
  (SELECT min(d.day) FROM daily d WHERE d.world_name = now.world_name AND d.character_name = now.character_name
    AND d.day > coalesce((SELECT max(c.day) FROM daily c WHERE c.world_name = now.world_name
      AND c.character_name = now.character_name AND c.state <> now.state), '')) AS idle_since,
  (SELECT count(DISTINCT day) FROM daily d WHERE d.day > now.last_day) AS missed_crawls
FROM now WHERE state[1] <= 61"""

PREFERRED_CANDIDATES_SQL = _SEEN + """, now AS (
  SELECT world_name, character_name, max((day, level))[2] AS level FROM seen
  WHERE length(character_name) = 2 GROUP BY ALL
)
SELECT l.world_name, l.character_name, l.level, count(*) AS high_worlds, max(h.level) AS top_level
FROM now l JOIN now h ON h.character_name = l.character_name AND h.world_name <> l.world_name AND h.level >= 250
WHERE l.level <= 61 GROUP BY ALL"""

WORLD_SHORTLISTS_SQL = _SEEN + f""", now AS (
  SELECT world_name, character_name, max((day, level)) AS last FROM seen WHERE length(character_name) = 2 GROUP BY ALL
), scores AS (
  SELECT name, max(score) AS score FROM cohort_exports WHERE cohort = 'low' AND {USABLE} GROUP BY name
)
SELECT world_name, row_number() OVER (PARTITION BY world_name ORDER BY score DESC, character_name) AS place,
  character_name, last[2] AS level, last[1] AS last_day, score
FROM now JOIN scores ON name = character_name WHERE last[2] <= 61 AND score >= 0.95 QUALIFY place <= 50"""

NAME_PREFERENCE_SQL = TOPIC_DECODE_SQL + """, names AS (
  SELECT character_name AS name, coalesce(bool_or(character_level >= 250), false) AS high,
    coalesce(bool_or(character_level <= 61), false) AS low
  FROM entries WHERE length(character_name) = 2 GROUP BY ALL HAVING high OR low
), letters AS (
  SELECT high, low, unnest([substr(name, 1, 1), substr(name, 2, 1)]) AS letter FROM names
), counts AS (
  SELECT letter, count(*) FILTER (WHERE high) AS h, count(*) FILTER (WHERE low) AS l FROM letters GROUP BY letter
), weights AS (
  SELECT letter, ((h + 1) / (sum(h) OVER () + count(*) OVER ())) / ((l + 1) / (sum(l) OVER () + count(*) OVER ())) AS w
  FROM counts
)
SELECT name, a.w * b.w AS preference FROM names JOIN weights a ON a.letter = substr(name, 1, 1)
JOIN weights b ON b.letter = substr(name, 2, 1) WHERE low"""
