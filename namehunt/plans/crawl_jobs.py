"""Crawl audits over the topic: coverage, gaps, repeats, late records, snapshots and characters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from namehunt.operators import entries as E
from namehunt.operators import merge as M
from namehunt.operators.scoring import materialize
from namehunt.session import run_folder
from namehunt.sources.tables import read_table
from namehunt.sources.topic import TOPIC_DECODE_SQL, decode_messages, first_entry_day, non_null_count

#: Offsets per block when computing the running maximum timestamp of a partition.
OFFSET_BLOCK = 1 << 20


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rank_topic")


def dated_records(records: DataFrame, fields: list[str] | None = None,
                  keep: tuple[str, ...] = ("partition", "offset", "timestamp", "value")) -> DataFrame:
    """Records with page, ranking, crawl date (first non-null entry's day) and non-null entry count.

    Records with a null page or no such date are dropped.  Only the entries'
    ``date`` and the given ``fields`` are decoded.
    """
    decoded = decode_messages(records, ["date", *(fields or [])], keep=list(keep))
    return (decoded.select("*", first_entry_day(F.col("ranking")).alias("crawl_date"),
                           non_null_count(F.col("ranking")).alias("entries"))
            .where(F.col("page").isNotNull() & F.col("crawl_date").isNotNull()))


def crawl_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl date: records, distinct pages, entries and repeated sends."""
    dated = dated_records(_topic(spark, base_dir))
    return (dated.groupBy("crawl_date")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("page").alias("pages"),
                 F.sum("entries").cast("bigint").alias("entries"))
            .withColumn("repeats", F.col("records") - F.col("pages")))


def crawl_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """(crawl date, page) pairs absent from the topic while both occur elsewhere.

    Each page's set of dates is subtracted from the set of all crawl dates;
    that set holds at most one value per calendar day of crawling and reaches
    the tasks as a scalar subquery, so no pairs are built by a cross join.
    The distinct (date, page) pairs are checkpointed first so the messages
    are decoded once for both uses.
    """
    pairs = materialize(dated_records(_topic(spark, base_dir)).select("crawl_date", "page").distinct())
    all_dates = pairs.agg(F.sort_array(F.collect_set("crawl_date"))).scalar()
    per_page = pairs.groupBy("page").agg(F.collect_set("crawl_date").alias("seen"))
    return per_page.select(F.explode(F.array_except(all_dates, F.col("seen"))).alias("crawl_date"), "page")


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages sent more than once in one crawl: copies, distinct payloads, first and last time.

    Payloads are compared by SHA-256 digest so the shuffle carries 32 bytes per
    record instead of the whole message.
    """
    dated = dated_records(_topic(spark, base_dir))
    return (dated.groupBy("crawl_date", "page")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct(F.sha2(F.col("value"), 256)).alias("distinct_values"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") > 1))


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records older than some record at a lower offset of the same partition.

    The running maximum is computed in two levels so that no topic partition is
    ever sorted in one task: the maximum of each block of offsets, a running
    maximum over the (few) blocks, then a running maximum inside each block.
    """
    r = records.select("partition", "offset", "timestamp", F.expr(f"offset div {int(block)}").alias("block"))
    per_block = r.groupBy("partition", "block").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("partition", "block", F.max("block_max").over(before).alias("prev_blocks_max"))
    inside = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (r.join(prefix, ["partition", "block"], "left")
               .withColumn("earlier_max", F.greatest(F.col("prev_blocks_max"), F.max("timestamp").over(inside))))
    behind = F.unix_micros(F.col("earlier_max")) - F.unix_micros(F.col("timestamp"))
    return (earlier.where(F.col("earlier_max") > F.col("timestamp"))
            .select("partition", "offset", "timestamp", behind.alias("behind_us")))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose timestamp is older than an earlier record of their partition."""
    return late_records(_topic(spark, base_dir))


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, null values and time range."""
    return (_topic(spark, base_dir).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp")))


# ---------------------------------------------------------------- keyed merges

SNAPSHOT_TABLE = ("crawl_date string, page int, latest struct<timestamp: timestamp, partition: int, "
                  "offset: bigint, entries: int>, copies bigint")


def merge_page_snapshots(records: DataFrame, root: str) -> DataFrame:
    """Merge new records into the (crawl_date, page) snapshot table at ``root``; return the table.

    The latest record wins (timestamp, then partition, then offset) and
    ``copies`` counts every record merged for the key.
    """
    spark = records.sparkSession
    fresh, progress = M.unmerged(records, root)
    dated = dated_records(fresh)
    latest = F.struct("timestamp", "partition", "offset", "entries")
    incoming = dated.groupBy("crawl_date", "page").agg(F.max(latest).alias("latest"),
                                                      F.count(F.lit(1)).alias("copies"))
    old = M.stored(spark, root, SNAPSHOT_TABLE)
    if old is not None:
        incoming = (old.unionByName(incoming).groupBy("crawl_date", "page")
                    .agg(F.max("latest").alias("latest"), F.sum("copies").alias("copies")))
    folder = M.commit(incoming, progress, root)
    return spark.read.schema(SNAPSHOT_TABLE).parquet(os.path.join(folder, "table"))


def snapshot_rows(table: DataFrame) -> DataFrame:
    return table.select("crawl_date", "page", "latest.partition", "latest.offset", "latest.timestamp",
                        "latest.entries", "copies")


def upsert_page_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current message per crawl date and page; later sends replace earlier ones."""
    return snapshot_rows(merge_page_snapshots(_topic(spark, base_dir), run_folder(spark, "page_snapshots")))


CHARACTER_TABLE = ("world_name string, character_name string, latest struct<day: string, timestamp: timestamp, "
                   "partition: int, offset: bigint, neg_pos: int, level: int, page: int, ranking: int>, "
                   "first_day string, appearances bigint")
CHARACTER_FIELDS = ["date", "ranking", "character_name", "world_name", "character_level"]


def merge_characters(records: DataFrame, root: str) -> DataFrame:
    """Merge new entries into the character table keyed by (world_name, character_name).

    A character keeps the values of its entry with the latest day, ties broken
    by later timestamp, higher partition, higher offset and lower position.
    """
    spark = records.sparkSession
    fresh, progress = M.unmerged(records, root)
    decoded = decode_messages(fresh, CHARACTER_FIELDS, keep=["partition", "offset", "timestamp"])
    rows = (E.explode_entries(decoded, CHARACTER_FIELDS, keep=["partition", "offset", "timestamp", "page"])
            .where(F.col("world_name").isNotNull() & F.col("character_name").isNotNull())
            .withColumn("day", F.substring("date", 1, 10)))
    latest = F.struct("day", "timestamp", "partition", "offset", (-F.col("pos")).alias("neg_pos"),
                      F.col("character_level").alias("level"), "page", "ranking")
    incoming = rows.groupBy("world_name", "character_name").agg(
        F.max(latest).alias("latest"), F.min("day").alias("first_day"), F.count(F.lit(1)).alias("appearances"))
    old = M.stored(spark, root, CHARACTER_TABLE)
    if old is not None:
        incoming = (old.unionByName(incoming).groupBy("world_name", "character_name")
                    .agg(F.max("latest").alias("latest"), F.min("first_day").alias("first_day"),
                         F.sum("appearances").alias("appearances")))
    folder = M.commit(incoming, progress, root)
    return spark.read.schema(CHARACTER_TABLE).parquet(os.path.join(folder, "table"))


def character_rows(table: DataFrame) -> DataFrame:
    return table.select("world_name", "character_name", F.col("latest.day").alias("last_day"),
                        "latest.level", "latest.page", "latest.ranking", "first_day", "appearances")


def upsert_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per character (world, name) with its latest level and page."""
    return character_rows(merge_characters(_topic(spark, base_dir), run_folder(spark, "characters")))


def level_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level changes of each character between consecutive crawl days on which it was seen.

    Entries are first reduced to one row per character and day (the highest
    level), so the per-character window holds at most one row per day.
    """
    fields = ["date", "character_name", "world_name", "character_level"]
    decoded = decode_messages(_topic(spark, base_dir), fields, keep=[])
    rows = (E.explode_entries(decoded, fields, keep=[])
            .where(F.col("world_name").isNotNull() & F.col("character_name").isNotNull()
                   & F.col("date").isNotNull() & F.col("character_level").isNotNull()))
    daily = rows.groupBy("world_name", "character_name", F.substring("date", 1, 10).alias("day")).agg(
        F.max("character_level").alias("level"))
    w = Window.partitionBy("world_name", "character_name").orderBy("day")
    return (daily.select("world_name", "character_name", "day", F.lag("day").over(w).alias("prev_day"),
                         F.lag("level").over(w).alias("prev_level"), "level")
            .where(F.col("prev_day").isNotNull() & (F.col("level") != F.col("prev_level")))
            .withColumn("change", F.col("level") - F.col("prev_level")))


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs

_DATED = TOPIC_DECODE_SQL + (
    ", dated AS (SELECT * FROM record_stats WHERE page IS NOT NULL AND crawl_date IS NOT NULL)\n")
CRAWL_COVERAGE_SQL = _DATED + (
    "SELECT crawl_date, count(*) AS records, count(DISTINCT page) AS pages, CAST(sum(entries) AS BIGINT) AS entries,"
    " count(*) - count(DISTINCT page) AS repeats FROM dated GROUP BY crawl_date")
CRAWL_GAPS_SQL = _DATED + (
    "SELECT d.crawl_date, p.page FROM (SELECT DISTINCT crawl_date FROM dated) d, (SELECT DISTINCT page FROM dated) p"
    " WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.crawl_date = d.crawl_date AND x.page = p.page)")
DUPLICATE_MESSAGES_SQL = _DATED + (
    "SELECT crawl_date, page, count(*) AS copies, count(DISTINCT value) AS distinct_values,"
    " min(\"timestamp\") AS first_timestamp, max(\"timestamp\") AS last_timestamp"
    " FROM dated GROUP BY crawl_date, page HAVING count(*) > 1")
LATE_MESSAGES_SQL = (
    "SELECT \"partition\", \"offset\", \"timestamp\", epoch_us(prev_max) - epoch_us(\"timestamp\") AS behind_us FROM ("
    " SELECT *, max(\"timestamp\") OVER (PARTITION BY \"partition\" ORDER BY \"offset\""
    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM rank_topic) t"
    " WHERE prev_max > \"timestamp\"")
TOPIC_PARTITION_SUMMARY_SQL = (
    "SELECT \"partition\", count(*) AS records, min(\"offset\") AS min_offset, max(\"offset\") AS max_offset,"
    " count(*) FILTER (WHERE value IS NULL) AS null_values, min(\"timestamp\") AS min_timestamp,"
    " max(\"timestamp\") AS max_timestamp FROM rank_topic GROUP BY \"partition\"")
UPSERT_PAGE_SNAPSHOTS_SQL = _DATED + (
    "SELECT crawl_date, page, \"partition\", \"offset\", \"timestamp\", CAST(entries AS INTEGER) AS entries, copies"
    " FROM (SELECT *, count(*) OVER (PARTITION BY crawl_date, page) AS copies, row_number() OVER ("
    " PARTITION BY crawl_date, page ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) AS rn"
    " FROM dated) t WHERE rn = 1")
UPSERT_CHARACTERS_SQL = TOPIC_DECODE_SQL + (
    ", ch AS (SELECT *, substr(date, 1, 10) AS day FROM entries"
    " WHERE world_name IS NOT NULL AND character_name IS NOT NULL)\n"
    "SELECT world_name, character_name, day AS last_day, character_level AS level, page, ranking, first_day,"
    " appearances FROM (SELECT *, min(day) OVER w AS first_day, count(*) OVER w AS appearances,"
    " row_number() OVER (PARTITION BY world_name, character_name ORDER BY day DESC NULLS LAST,"
    " \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC, pos ASC) AS rn FROM ch"
    " WINDOW w AS (PARTITION BY world_name, character_name)) t WHERE rn = 1")
LEVEL_CHANGES_SQL = TOPIC_DECODE_SQL + (
    ", daily AS (SELECT world_name, character_name, substr(date, 1, 10) AS day, max(character_level) AS level"
    " FROM entries WHERE world_name IS NOT NULL AND character_name IS NOT NULL AND date IS NOT NULL"
    " AND character_level IS NOT NULL GROUP BY ALL)\n"
    "SELECT world_name, character_name, day, prev_day, prev_level, level, level - prev_level AS change FROM ("
    " SELECT *, lag(day) OVER w AS prev_day, lag(level) OVER w AS prev_level FROM daily"
    " WINDOW w AS (PARTITION BY world_name, character_name ORDER BY day)) t"
    " WHERE prev_day IS NOT NULL AND level <> prev_level")
CRAWL_PROGRESS_SQL = _DATED + (
    "SELECT crawl_date, count(*) AS records, count(DISTINCT page) AS pages, CAST(sum(entries) AS BIGINT) AS entries"
    " FROM dated GROUP BY crawl_date")
