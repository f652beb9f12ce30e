"""Streaming jobs over the topic table, run until every available record is processed.

The table is read as a file stream;
on a cluster the same jobs take :func:`read_topic_stream_kafka` instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.schemas import ENTRY_FIELD_NAMES
from namehunt.session import run_folder
from namehunt.sources.tables import table_path
from namehunt.streaming import topic_stream as TS


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return TS.read_topic_stream_table(spark, table_path(base_dir, "rank_topic"))


def ingest_candidates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates produced by the streaming ingest; restarts neither lose nor repeat rows."""
    root = run_folder(spark, "ingest_candidates_stream")
    TS.stream_candidates(_stream(spark, base_dir), os.path.join(root, "candidates"), os.path.join(root, "_checkpoint"))
    return TS.read_candidate_sink(spark, os.path.join(root, "candidates"))


def ingest_live_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates of the records that the topic has gained, each with its partition and offset."""
    return TS.ingest_live(_stream(spark, base_dir), run_folder(spark, "ingest_live_topic"))


def stream_flatten_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened entry rows appended by the streaming job, each record's rows exactly once."""
    root = run_folder(spark, "stream_flatten_entries")
    TS.stream_flatten(_stream(spark, base_dir), os.path.join(root, "entries"), os.path.join(root, "_checkpoint"))
    cols = ["partition", "offset", "pos", "page", *ENTRY_FIELD_NAMES]
    return spark.read.parquet(os.path.join(root, "entries")).select(*cols)


def stream_validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-record statuses from the streaming validator; damaged records are quarantined as they arrive."""
    root = run_folder(spark, "stream_validate_messages")
    statuses = os.path.join(root, "statuses")
    TS.stream_validate(_stream(spark, base_dir), statuses, os.path.join(root, "_checkpoint"))
    TS.stream_quarantine(spark, statuses, os.path.join(root, "quarantine"), os.path.join(root, "_checkpoint_q"))
    return spark.read.parquet(statuses).select("partition", "offset", "status", "page",
                                               F.col("entries").cast("int"))


def stream_crawl_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl date records, distinct pages and entries, kept current by a stateful stream."""
    root = run_folder(spark, "stream_crawl_progress")
    sink = os.path.join(root, "page_counts")
    TS.stream_crawl_progress(_stream(spark, base_dir), sink, os.path.join(root, "_checkpoint"))
    return TS.crawl_progress(spark, sink)
