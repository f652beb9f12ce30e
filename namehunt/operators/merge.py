"""Keyed merges into versioned tables without a table format.

A merged table is published together with the highest offset it has taken
from each topic partition.  The next merge reads only records past that
progress, combines their per-key aggregate with the stored rows and publishes
a new version.  Rerunning over records already merged therefore changes
nothing, and a key's row only changes when newer records arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, functions as F

from namehunt.operators.scoring import materialize
from namehunt.sources.files import current_version, publish_together

PROGRESS_SCHEMA = "partition int, max_offset bigint"


def unmerged(records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Records that the table at ``root`` has not taken in yet, and the progress once it has.

    The end of each topic partition is read and stored first.  Records that
    arrive while the merge runs lie behind it and are left for the next merge.
    Both progress tables have one row per topic partition, a number fixed by the
    topic's configuration, so they are broadcast.
    """
    spark = records.sparkSession
    ends = records.groupBy("partition").agg(F.max("offset").alias("max_offset"))
    folder = current_version(spark, root)
    if folder is None:
        ends = materialize(ends)
        starts = ends.select("partition", F.lit(None).cast("bigint").alias("taken"))
    else:
        old = spark.read.schema(PROGRESS_SCHEMA).parquet(os.path.join(folder, "progress"))
        ends = materialize(ends.unionByName(old).groupBy("partition").agg(F.max("max_offset").alias("max_offset")))
        starts = ends.select("partition").join(old.withColumnRenamed("max_offset", "taken"), "partition", "left")
    fresh = (records.join(F.broadcast(ends.join(starts, "partition")), "partition")
             .where((F.col("offset") <= F.col("max_offset"))
                    & (F.col("taken").isNull() | (F.col("offset") > F.col("taken"))))
             .select(*records.columns))
    return fresh, ends


def stored(spark, root: str, schema) -> DataFrame | None:
    folder = current_version(spark, root)
    if folder is None:
        return None
    return spark.read.schema(schema).parquet(os.path.join(folder, "table"))


def commit(table: DataFrame, progress: DataFrame, root: str) -> str:
    return publish_together({"table": table, "progress": progress}, root)
