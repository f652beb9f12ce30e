"""Reports over topic entries and the end-to-end jobs from topic to scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from namehunt.functions.hangul import is_open_syllable_name
from namehunt.functions.names import has_length, name_script
from namehunt.operators import entries as E
from namehunt.operators import reports as R
from namehunt.operators import scoring as S
from namehunt.schemas import CANDIDATE, SCORED_CANDIDATE
from namehunt.session import run_folder
from namehunt.sources.files import publish, publish_report, read_csv
from namehunt.sources.tables import read_table
from namehunt.sources.topic import TOPIC_DECODE_SQL, decode_messages
from namehunt.plans._reference_sql import duck_bin, duck_score
from namehunt.plans.crawl_jobs import dated_records
from namehunt.plans.topic_jobs import OPEN_SYLLABLE_NAME_DUCK, PROJECT_ENTRIES_SQL

HIGH_LEVEL = 250
MAX_LEVEL = 61


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rank_topic")


def _level_cohort(high_level: int = HIGH_LEVEL):
    return F.when(F.col("level") >= F.lit(high_level), F.lit("high")).otherwise(F.lit("ordinary"))


# ---------------------------------------------------------------- name statistics

def name_length_share(spark: SparkSession, base_dir: str, high_level: int = HIGH_LEVEL) -> DataFrame:
    """Share of two-character names among high-level and among ordinary characters."""
    rows = E.project_entries(_topic(spark, base_dir)).where(F.col("level").isNotNull() & F.col("name").isNotNull())
    return (rows.groupBy(_level_cohort(high_level).alias("cohort"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count_if(has_length(F.col("name"), 2)).alias("two_char"))
            .withColumn("share", F.col("two_char") / F.col("entries")))


def name_length_distribution(spark: SparkSession, base_dir: str, high_level: int = HIGH_LEVEL) -> DataFrame:
    """Entries per name length in code points, for high-level and ordinary characters."""
    rows = E.project_entries(_topic(spark, base_dir)).where(F.col("level").isNotNull() & F.col("name").isNotNull())
    return (rows.groupBy(_level_cohort(high_level).alias("cohort"), F.char_length("name").alias("length"))
            .agg(F.count(F.lit(1)).alias("entries")))


def level_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per level (null level as its own row) and how many have two-character names."""
    rows = E.project_entries(_topic(spark, base_dir))
    return rows.groupBy("level").agg(F.count(F.lit(1)).alias("entries"),
                                     F.count_if(F.coalesce(has_length(F.col("name"), 2), F.lit(False))).alias("two_char"))


def name_script_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and distinct names per script: hangul, latin, mixed, other or null."""
    rows = E.project_entries(_topic(spark, base_dir))
    return rows.groupBy(name_script(F.col("name")).alias("script")).agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("name").alias("names"))


def _named_entries(spark: SparkSession, base_dir: str, fields: list[str]) -> DataFrame:
    decoded = decode_messages(_topic(spark, base_dir), fields, keep=[])
    return E.explode_entries(decoded, fields, keep=[]).where(F.col("character_name").isNotNull())


def top_repeated_names(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k names in the most entries (ties by name), with the number of worlds using them."""
    rows = _named_entries(spark, base_dir, ["character_name", "world_name"])
    counts = rows.groupBy(F.col("character_name").alias("name")).agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("world_name").alias("worlds"))
    top = counts.orderBy(F.desc("entries"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("entries"), F.asc("name")))
    return top.select(rank.cast("int").alias("rank"), "name", "entries", "worlds")


def approx_name_frequencies(spark: SparkSession, base_dir: str, support: float = 0.001) -> DataFrame:
    """Names in at least ``support`` of all named entries, with their counts.

    Counts are combined map-side before the shuffle, so a frequent name costs
    one row per task.  The per-name counts are checkpointed and the total is a
    scalar subquery over them, so messages are decoded once and nothing passes
    through the driver.
    """
    rows = _named_entries(spark, base_dir, ["character_name"])
    counts = S.materialize(rows.groupBy(F.col("character_name").alias("name")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("name", F.col("n").cast("double").alias("approx_entries")))


def approx_distinct_names(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct names per crawl date (relative error ``rsd``)."""
    names = E.explode_entries(dated_records(_topic(spark, base_dir), ["character_name"]), ["character_name"],
                              keep=["crawl_date"]).withColumnRenamed("character_name", "name")
    return names.groupBy("crawl_date").agg(F.approx_count_distinct("name", rsd).cast("double").alias("approx_names"))


# ---------------------------------------------------------------- cohorts and scores from the topic

def topic_cohorts(records: DataFrame, max_level: int = MAX_LEVEL, high_level: int = HIGH_LEVEL) -> DataFrame:
    """Two-character entries as cohort rows: low, high, and an extra open row per open low entry."""
    rows = E.filter_name_length(E.project_entries(records))
    low = F.col("level") <= F.lit(max_level)
    cohorts = (F.when(low & is_open_syllable_name(F.col("name")), F.array(F.lit("low"), F.lit("open")))
               .when(low, F.array(F.lit("low")))
               .when(F.col("level") >= F.lit(high_level), F.array(F.lit("high"))))
    return (rows.where(F.col("level").isNotNull())
            .select(F.explode(cohorts).alias("cohort"), "name", "page", "level"))


def build(records: DataFrame, out_root: str) -> DataFrame:
    """Write each cohort as its own output folder and return the rows read back."""
    cohorts = topic_cohorts(records)
    folder = publish(cohorts, out_root, partition_by=["cohort"])
    spark = records.sparkSession
    return (spark.read.schema("name string, page int, level int, cohort string").parquet(folder)
            .select("cohort", "name", "page", "level"))


def build_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-level, high-level and open-syllable two-character names from the topic."""
    return build(_topic(spark, base_dir), run_folder(spark, "build_cohorts"))


def topic_cohort_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts from the topic, each distinct name scored once, rows counted per score bin."""
    cohorts = S.materialize(topic_cohorts(_topic(spark, base_dir)))
    return R.cohort_histograms(S.score_rows(cohorts), with_labels=False)


def scored_candidates(records: DataFrame, out_root: str, factory: S.ClassifierFactory | None = None) -> DataFrame:
    """Candidates from the topic scored once per distinct name, highest score first."""
    candidates = S.materialize(E.topic_candidates(records))
    return publish_report(S.score_rows(candidates, factory).select("name", "page", "level", "score"), out_root,
                          S.by_score())


def topic_scored_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic to scored candidates in one job, ordered by score."""
    return scored_candidates(_topic(spark, base_dir), run_folder(spark, "topic_scored_candidates"))


def recommendations(records: DataFrame, out_root: str, threshold: float = 0.95, n: int = 50, seed: int = 42,
                    factory: S.ClassifierFactory | None = None) -> DataFrame:
    """Candidates, scores and a repeatable sample, each published before the next step reads it."""
    spark = records.sparkSession
    cand_dir = publish(E.topic_candidates(records), os.path.join(out_root, "candidates"))
    candidates = spark.read.schema(CANDIDATE).parquet(cand_dir)
    scored_dir = publish(S.score_rows(candidates, factory).select("name", "page", "level", "score"),
                         os.path.join(out_root, "scored"))
    scored = spark.read.schema(SCORED_CANDIDATE).parquet(scored_dir)
    sample = R.seeded_sample(R.filter_score(scored, threshold), n, seed)
    sample_dir = publish(sample, os.path.join(out_root, "sample"), fmt="csv", options={"header": "true"},
                         single_file=True)
    return read_csv(spark, sample_dir, SCORED_CANDIDATE, header=True)


def topic_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """End to end from the topic: 50 sampled candidates scoring at least 0.95."""
    return recommendations(_topic(spark, base_dir), run_folder(spark, "topic_recommendations"))



# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs

_PROJECTED = PROJECT_ENTRIES_SQL
_LEVELLED = _PROJECTED + (
    ", levelled AS (SELECT *, CASE WHEN level >= 250 THEN 'high' ELSE 'ordinary' END AS cohort FROM projected"
    " WHERE level IS NOT NULL AND name IS NOT NULL)\n")
NAME_LENGTH_SHARE_SQL = _LEVELLED + (
    "SELECT cohort, count(*) AS entries, count(*) FILTER (WHERE length(name) = 2) AS two_char,"
    " (count(*) FILTER (WHERE length(name) = 2)) / count(*) AS share FROM levelled GROUP BY cohort")
NAME_LENGTH_DISTRIBUTION_SQL = _LEVELLED + (
    "SELECT cohort, CAST(length(name) AS INTEGER) AS length, count(*) AS entries FROM levelled GROUP BY ALL")
LEVEL_HISTOGRAM_SQL = _PROJECTED + (
    "SELECT level, count(*) AS entries, count(*) FILTER (WHERE length(name) = 2) AS two_char FROM projected GROUP BY level")
NAME_SCRIPT_COUNTS_SQL = _PROJECTED + (
    "SELECT script, count(*) AS entries, count(DISTINCT name) AS names FROM (SELECT name, CASE"
    " WHEN name IS NULL THEN 'null'"
    " WHEN regexp_full_match(name, '[\\x{AC00}-\\x{D7A3}]+') THEN 'hangul'"
    " WHEN regexp_full_match(name, '[A-Za-z0-9]+') THEN 'latin'"
    " WHEN regexp_full_match(name, '[\\x{AC00}-\\x{D7A3}A-Za-z0-9]+') THEN 'mixed'"
    " ELSE 'other' END AS script FROM projected) t GROUP BY script")
TOP_REPEATED_NAMES_SQL = TOPIC_DECODE_SQL + (
    "SELECT CAST(row_number() OVER (ORDER BY entries DESC, name) AS INTEGER) AS rank, name, entries, worlds FROM ("
    " SELECT character_name AS name, count(*) AS entries, count(DISTINCT world_name) AS worlds FROM entries"
    " WHERE character_name IS NOT NULL GROUP BY character_name) t ORDER BY entries DESC, name LIMIT 20")
APPROX_NAME_FREQUENCIES_SQL = TOPIC_DECODE_SQL + (
    ", named AS (SELECT character_name AS name FROM entries WHERE character_name IS NOT NULL)\n"
    "SELECT name, CAST(count(*) AS DOUBLE) AS approx_entries FROM named GROUP BY name"
    " HAVING count(*) >= 0.001 * (SELECT count(*) FROM named)")
_COHORTS = _PROJECTED + (
    ", two AS (SELECT * FROM projected WHERE length(name) = 2 AND level IS NOT NULL),"
    " cohorts AS (SELECT 'low' AS cohort, name, page, level FROM two WHERE level <= 61"
    " UNION ALL SELECT 'high', name, page, level FROM two WHERE level >= 250"
    f" UNION ALL SELECT 'open', name, page, level FROM two WHERE level <= 61 AND {OPEN_SYLLABLE_NAME_DUCK})\n")
BUILD_COHORTS_SQL = _COHORTS + "SELECT cohort, name, page, level FROM cohorts"
TOPIC_COHORT_HISTOGRAMS_SQL = _COHORTS + (
    f", binned AS (SELECT cohort, {duck_bin(duck_score())} AS bin FROM cohorts)\n"
    "SELECT cohort, bin, count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share"
    " FROM binned WHERE bin IS NOT NULL GROUP BY cohort, bin")
_TOPIC_SCORED = _PROJECTED + (
    f", scored AS (SELECT name, page, level, {duck_score()} AS score FROM projected"
    " WHERE level <= 61 AND length(name) = 2)\n")
TOPIC_SCORED_CANDIDATES_SQL = _TOPIC_SCORED + "SELECT name, page, level, score FROM scored ORDER BY score DESC, name, page, level"
TOPIC_RECOMMENDATIONS_SQL = _TOPIC_SCORED + (
    "SELECT name, page, level, score FROM scored WHERE score >= 0.95"
    " ORDER BY md5('42:' || coalesce(CAST(page AS VARCHAR), '') || ':' || coalesce(CAST(level AS VARCHAR), '')"
    " || ':' || name), page, level, name LIMIT 50")
