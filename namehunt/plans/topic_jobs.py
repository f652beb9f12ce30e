"""Jobs over the page-message topic: ingest, flatten, filters, validation and round trips."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from namehunt.operators import entries as E
from namehunt.schemas import CANDIDATE, ENTRY_FIELD_NAMES
from namehunt.session import run_folder
from namehunt.sources.files import publish, read_csv
from namehunt.sources.tables import read_table
from namehunt.sources.topic import (
    TOPIC_DECODE_SQL, decode_messages, encode_message, non_null_count,
)

log = logging.getLogger("namehunt")

LAST_FULL_PAGE = 352999
PAGE_SIZE = 200


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rank_topic")


# ---------------------------------------------------------------- ingest

def preview(candidates: DataFrame, n: int = 1) -> DataFrame:
    """First ``n`` rows by page, level and name ascending, nulls first.

    Planned as a top-k (``TakeOrderedAndProject``), so no global sort runs.
    """
    return candidates.orderBy(F.asc_nulls_first("page"), F.asc_nulls_first("level"),
                              F.asc_nulls_first("name")).limit(n)


def ingest(records: DataFrame, out_root: str, max_level: int = 61, name_length: int = 2) -> DataFrame:
    """Flatten topic records into candidates, publish them as a headerless CSV folder.

    Returns the published rows read back with the typed positional schema.  The
    first row is found while they are written, and logged.
    """
    seen = Observation("candidates")
    candidates = E.topic_candidates(records, max_level, name_length).observe(
        seen, F.min(F.struct("page", "level", "name")).alias("first"))
    folder = publish(candidates, out_root, fmt="csv", options={"header": "false"})
    log.info("first candidate row: %s", seen.get["first"])
    return read_csv(records.sparkSession, folder, CANDIDATE)


def ingest_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates (page, level, name): level at most 61 and two-character names, repeats kept."""
    return ingest(_topic(spark, base_dir), run_folder(spark, "ingest_candidates"))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first candidate row in page, level, name order, as the ingest job logs it."""
    return preview(E.topic_candidates(_topic(spark, base_dir)), 1)


def project_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic entry as page, level and name, nulls and repeats kept."""
    return E.project_entries(_topic(spark, base_dir))


def filter_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic entries at or below the deletion ceiling of level 61."""
    return E.filter_level(E.project_entries(_topic(spark, base_dir)))


def filter_name_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic entries whose name has exactly two code points."""
    return E.filter_name_length(E.project_entries(_topic(spark, base_dir)))


def filter_name_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic entries passing the original ``^.{2}$`` pattern, line terminators included."""
    return E.filter_name_pattern(E.project_entries(_topic(spark, base_dir)))


def filter_open_syllables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic entries whose name is made only of open Hangul syllables."""
    return E.filter_open_syllables(E.project_entries(_topic(spark, base_dir)))


# ---------------------------------------------------------------- flatten

def flatten(records: DataFrame) -> DataFrame:
    """One typed row per non-null entry with partition, offset, pos, page and all ten fields."""
    return E.flatten_topic(records)


def flatten_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """All entries with all ten fields, published as a columnar table and read back."""
    rows = flatten(_topic(spark, base_dir))
    folder = publish(rows, run_folder(spark, "flatten_entries"))
    return spark.read.schema(rows.schema).parquet(folder)


def roundtrip(records: DataFrame) -> DataFrame:
    """Decode, re-encode to message bytes and decode again; then flatten."""
    decoded = decode_messages(records, keep=["partition", "offset"])
    reencoded = decoded.select("partition", "offset",
                               encode_message(F.col("page"), F.col("ranking")).alias("value"))
    again = decode_messages(reencoded, keep=["partition", "offset"])
    rows = E.explode_entries(again, keep=["partition", "offset", "page"])
    return rows.select("partition", "offset", "pos", "page", *ENTRY_FIELD_NAMES)


def message_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries after an encode/decode round trip; they equal the flattened entries."""
    return roundtrip(_topic(spark, base_dir))


# ---------------------------------------------------------------- per-record checks

def _classified(records: DataFrame) -> DataFrame:
    decoded = decode_messages(records, with_corrupt=True, keep=["partition", "offset", "value"])
    entries = non_null_count(F.col("ranking"))
    status = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("corrupt"), F.lit("mistyped"))
              .when(F.col("page").isNull(), F.lit("no_page"))
              .when(entries == 0, F.lit("no_entries"))
              .otherwise(F.lit("ok")))
    return decoded.select("partition", "offset", "value", status.alias("status"), "page",
                          F.when(F.col("is_object"), entries).alias("entries"))


def classify_messages(records: DataFrame) -> DataFrame:
    """Status of each record: null_value, not_json, mistyped, no_page, no_entries or ok."""
    return _classified(records).select("partition", "offset", "status", "page", "entries")


def validate(records: DataFrame, out_root: str) -> DataFrame:
    """Classify every record, publish the statuses and quarantine damaged records with raw values."""
    spark = records.sparkSession
    classified = _classified(records).withColumn(
        "value", F.when(F.col("status") != F.lit("ok"), F.col("value")))
    folder = publish(classified, os.path.join(out_root, "statuses"))
    statuses = spark.read.schema(classified.schema).parquet(folder)
    publish(statuses.where(F.col("status") != F.lit("ok")), os.path.join(out_root, "quarantine"))
    return statuses.select("partition", "offset", "status", "page", "entries")


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status per topic record; damaged records go to a quarantine folder."""
    return validate(_topic(spark, base_dir), run_folder(spark, "validate_messages"))


def decode_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page number and non-null entry count of every record (null entries for non-objects)."""
    decoded = decode_messages(_topic(spark, base_dir), fields=["date"], with_corrupt=True,
                              keep=["partition", "offset"])
    return decoded.select("partition", "offset", "page",
                          F.when(F.col("is_object"), non_null_count(F.col("ranking"))).alias("entries"))


def short_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose entry count differs from a full page (200, or 0 past the last page)."""
    decoded = decode_messages(_topic(spark, base_dir), fields=["date"], keep=["partition", "offset"])
    expected = F.when(F.col("page") > F.lit(LAST_FULL_PAGE), F.lit(0)).otherwise(F.lit(PAGE_SIZE))
    return (decoded.where(F.col("page").isNotNull())
            .select("partition", "offset", "page", non_null_count(F.col("ranking")).alias("entries"),
                    expected.alias("expected"))
            .where(F.col("entries") != F.col("expected")))


def rank_position_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose overall rank is null or differs from (page - 1) * 200 + pos + 1."""
    decoded = decode_messages(_topic(spark, base_dir), fields=["ranking"], keep=["partition", "offset"])
    rows = E.explode_entries(decoded.where(F.col("page").isNotNull()), ["ranking"],
                             keep=["partition", "offset", "page"])
    expected = (F.col("page").cast("bigint") - 1) * PAGE_SIZE + F.col("pos") + 1
    return (rows.select("partition", "offset", "pos", "page", "ranking", expected.alias("expected"))
            .where(F.col("ranking").isNull() | (F.col("ranking") != F.col("expected"))))


def limit_pages(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` records by decoded page (nulls last), partition and offset."""
    pages = decode_messages(_topic(spark, base_dir), fields=["date"], keep=["partition", "offset"])
    return pages.select("partition", "offset", "page").orderBy(F.asc_nulls_last("page"), "partition", "offset").limit(n)



# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs

#: Two code points, neither a line terminator, optionally followed by one final terminator.
_TERMINATORS = "chr(10), chr(13), chr(133), chr(8232), chr(8233)"
_TWO_CHAR_PATTERN_DUCK = (
    "(length(name) BETWEEN 2 AND 4"
    f" AND substr(name, 1, 1) NOT IN ({_TERMINATORS}) AND substr(name, 2, 1) NOT IN ({_TERMINATORS})"
    f" AND (length(name) = 2 OR (length(name) = 3 AND substr(name, 3, 1) IN ({_TERMINATORS}))"
    " OR (length(name) = 4 AND substr(name, 3, 2) = chr(13) || chr(10))))")
OPEN_SYLLABLE_NAME_DUCK = (
    "(name = '' OR list_bool_and(list_transform(string_split(name, ''),"
    " lambda c: unicode(c) BETWEEN 44032 AND 55203 AND (unicode(c) - 44032) % 28 = 0)))")

PROJECT_ENTRIES_SQL = TOPIC_DECODE_SQL + (
    ", projected AS (SELECT page, character_level AS level, character_name AS name FROM entries)\n")
INGEST_CANDIDATES_SQL = PROJECT_ENTRIES_SQL + "SELECT page, level, name FROM projected WHERE level <= 61 AND length(name) = 2"
PROJECT_ENTRIES_ALL_SQL = PROJECT_ENTRIES_SQL + "SELECT page, level, name FROM projected"
FILTER_LEVEL_SQL = PROJECT_ENTRIES_SQL + "SELECT page, level, name FROM projected WHERE level <= 61"
FILTER_NAME_LENGTH_SQL = PROJECT_ENTRIES_SQL + "SELECT page, level, name FROM projected WHERE length(name) = 2"
FILTER_NAME_PATTERN_SQL = PROJECT_ENTRIES_SQL + f"SELECT page, level, name FROM projected WHERE {_TWO_CHAR_PATTERN_DUCK}"
FILTER_OPEN_SYLLABLES_SQL = PROJECT_ENTRIES_SQL + (
    f"SELECT page, level, name FROM projected WHERE name IS NOT NULL AND {OPEN_SYLLABLE_NAME_DUCK}")
PREVIEW_ROWS_SQL = INGEST_CANDIDATES_SQL + " ORDER BY page NULLS FIRST, level NULLS FIRST, name NULLS FIRST LIMIT 1"
FLATTEN_ENTRIES_SQL = TOPIC_DECODE_SQL + (
    "SELECT \"partition\", \"offset\", pos, page, date, ranking, character_name, world_name, class_name,"
    " sub_class_name, character_level, character_exp, character_popularity, character_guildname FROM entries")
DECODE_PAGES_SQL = TOPIC_DECODE_SQL + (
    "SELECT \"partition\", \"offset\", page, CASE WHEN is_object THEN CAST(entries AS INTEGER) END AS entries"
    " FROM record_stats")
SHORT_PAGES_SQL = TOPIC_DECODE_SQL + (
    "SELECT \"partition\", \"offset\", page, CAST(entries AS INTEGER) AS entries,"
    " CASE WHEN page > 352999 THEN 0 ELSE 200 END AS expected FROM record_stats"
    " WHERE page IS NOT NULL AND entries <> CASE WHEN page > 352999 THEN 0 ELSE 200 END")
RANK_POSITION_CHECK_SQL = TOPIC_DECODE_SQL + (
    "SELECT \"partition\", \"offset\", pos, page, ranking, (CAST(page AS BIGINT) - 1) * 200 + pos + 1 AS expected"
    " FROM entries WHERE page IS NOT NULL AND (ranking IS NULL OR ranking <> (CAST(page AS BIGINT) - 1) * 200 + pos + 1)")
LIMIT_PAGES_SQL = TOPIC_DECODE_SQL + (
    "SELECT \"partition\", \"offset\", page FROM records ORDER BY page NULLS LAST, \"partition\", \"offset\" LIMIT 100")
