"""Streaming ingest, flatten, validation and crawl progress over the topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from namehunt.operators import entries as E
from namehunt.plans.crawl_jobs import dated_records
from namehunt.plans.topic_jobs import _classified
from namehunt.schemas import CANDIDATE, TOPIC_RECORD
from namehunt.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from namehunt.sources.topic import kafka_options


def read_topic_stream_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet files in ``folder`` (files matching ``glob``)."""
    reader = spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_topic_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Topic records of the table at ``path``, which is one Parquet file or a folder of them.

    A stream takes a single file only through a pattern, so the last letter becomes one.
    """
    return spark.readStream.schema(TOPIC_RECORD).parquet(f"{path[:-1]}[{path[-1]}]")


def read_topic_stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                            max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Kafka, starting at the earliest offset on the first run."""
    options = kafka_options(bootstrap_servers, topic)
    del options["endingOffsets"]  # a stream takes its own end for each run
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    records = spark.readStream.format("kafka").options(**options).load()
    return records.withColumnRenamed("timestampType", "timestamp_type").select(*TOPIC_RECORD.names)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def stream_candidates(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      wait: bool = True, max_level: int = 61, name_length: int = 2) -> StreamingQuery:
    """Append each batch's candidates (page, level, name) to a headerless CSV folder."""
    rows = E.topic_candidates(records, max_level, name_length)
    w = _writer(rows, checkpoint, available_now).format("csv").options(**CSV_WRITE_OPTIONS).option("header", "false")
    return _run(w.start(sink), wait)


LIVE_CANDIDATE = "partition int, offset bigint, page int, level int, name string"


def ingest_live(records: DataFrame, output: str, max_level: int = 61, name_length: int = 2) -> DataFrame:
    """Add the candidates of all records that reached the topic since the last run to the table in ``output``.

    A run fixes where it ends in each topic partition before it starts, and the next
    one begins there, also after a failure; partitions may be added in between.  Each
    candidate has the partition and offset of its record.  Returns the whole table.
    """
    entries = E.flatten_topic(records, E.PROJECT_FIELDS).select(
        "partition", "offset", "page", F.col("character_level").alias("level"), F.col("character_name").alias("name"))
    table = os.path.join(output, "live")
    rows = E.select_candidates(entries, max_level, name_length)
    _run(_writer(rows, os.path.join(output, "_progress"), True).format("parquet").start(table), True)
    return records.sparkSession.read.schema(LIVE_CANDIDATE).parquet(table)


def read_candidate_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of a candidate sink (the sink's commit log hides uncommitted files)."""
    return spark.read.schema(CANDIDATE).options(**CSV_READ_OPTIONS).option("header", "false").csv(sink)


def stream_flatten(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   wait: bool = True) -> StreamingQuery:
    """Append flattened entry rows (all ten fields) to a Parquet table."""
    rows = E.flatten_topic(records)
    return _run(_writer(rows, checkpoint, available_now).format("parquet").start(sink), wait)


def stream_validate(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    wait: bool = True) -> StreamingQuery:
    """Append one status row per record; damaged records keep their raw value for quarantine."""
    rows = _classified(records).withColumn("value", F.when(F.col("status") != F.lit("ok"), F.col("value")))
    return _run(_writer(rows, checkpoint, available_now).format("parquet").start(sink), wait)


def stream_quarantine(spark: SparkSession, status_sink: str, sink: str, checkpoint: str,
                      available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Follow a status sink and append its damaged records, raw value included, to a quarantine folder."""
    statuses = spark.readStream.schema(
        "partition int, offset bigint, value binary, status string, page int, entries int").parquet(status_sink)
    bad = statuses.where(F.col("status") != F.lit("ok"))
    return _run(_writer(bad, checkpoint, available_now).format("parquet").start(sink), wait)


PAGE_COUNTS = "crawl_date string, page int, records bigint, entries bigint, batch_id bigint"


def stream_crawl_progress(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                          wait: bool = True) -> StreamingQuery:
    """Keep running per (crawl_date, page) counts in the state store and publish the changed ones.

    Every batch appends the updated counts of the keys it touched, tagged with
    the batch id.  A replayed batch may append the same rows again; readers
    keep the row of the highest batch per key, so repeats change nothing.
    """
    dated = dated_records(records)
    counts = dated.groupBy("crawl_date", "page").agg(F.count(F.lit(1)).alias("records"),
                                                     F.sum("entries").cast("bigint").alias("entries"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    w = (counts.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
         .foreachBatch(publish_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return _run(w.start(), wait)


def crawl_progress(spark: SparkSession, sink: str) -> DataFrame:
    """Per crawl date: records, distinct pages and entries, from the latest published page counts."""
    updates = spark.read.schema(PAGE_COUNTS).parquet(sink)
    latest = updates.groupBy("crawl_date", "page").agg(
        F.max(F.struct("batch_id", "records", "entries")).alias("u"))
    return latest.groupBy("crawl_date").agg(F.sum("u.records").alias("records"),
                                            F.count(F.lit(1)).alias("pages"),
                                            F.sum("u.entries").alias("entries"))
