"""CSV folders and versioned outputs.

Outputs are never deleted or overwritten in place.  Each write goes to a new
version folder and is then appended to the table's version log; readers take
the newest logged version.  A failed or half-written attempt is therefore
never visible, which keeps jobs safe to retry after executor or driver loss,
and "replacing earlier output" means publishing a newer version.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

#: CSV options that keep text exact: quotes doubled inside quoted values,
#: no whitespace trimming, UTF-8, and rows ended by a line feed only.  Null is
#: written as nothing and the empty text as "".  Reading adds ``multiLine`` so
#: quoted line breaks survive; this makes each file a single read task.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
#: A null is a value that is not there, so no text may stand for it; two NUL characters never occur.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "\0\0"}

VERSION_LOG = "_versions"


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder at a new ``path``.

    ``single_file`` gathers the rows in one file after they were computed in parallel.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read a CSV folder with a declared positional schema (types are never inferred)."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("header", str(header).lower()).option("enforceSchema", "true").csv(path))


def new_version_id() -> str:
    """Sortable by creation time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, fmt: str = "parquet", options: dict[str, str] | None = None,
            single_file: bool = False, partition_by: list[str] | None = None,
            order_by: list[Column] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and log it; return its folder.

    ``partition_by`` writes one subfolder per value of those columns.  With
    ``single_file`` the rows are computed in parallel and then written by one task,
    in the order of ``order_by``.
    """
    version = new_version_id()
    folder = os.path.join(root, f"v={version}")
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**(options or {})).save(folder)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1) \
        .write.mode("append").text(os.path.join(root, VERSION_LOG))
    return folder


def publish_report(df: DataFrame, root: str, order_by: list[Column] | None = None) -> DataFrame:
    """Publish ``df`` as a table, and once more as one CSV file with header for people to open.

    Returns the table, in the given order.  Only the CSV file is written by a single task.
    """
    table = df.sparkSession.read.schema(df.schema).parquet(publish(df, os.path.join(root, "table")))
    publish(table, os.path.join(root, "csv"), fmt="csv", options={"header": "true"}, single_file=True,
            order_by=order_by)
    return table.orderBy(*order_by) if order_by else table


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame | None:
    """The files at ``path``, or None when nothing was written there; all other errors are raised."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest logged version of the table at ``root``, or None."""
    log = read_if_written(spark, os.path.join(root, VERSION_LOG), "value string", fmt="text")
    if log is None:
        return None
    latest = log.agg(F.max("value")).first()[0]
    return None if latest is None else os.path.join(root, f"v={latest}")


def read_current(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame | None:
    """The newest version of the table at ``root``, or None when nothing was published."""
    folder = current_version(spark, root)
    if folder is None:
        return None
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.options(**(options or {})).load(folder)


def publish_together(parts: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one version (one subfolder each) and log it once all are written.

    Readers see either every part of a version or none, so a table and the
    progress that produced it can never disagree after a crash.
    """
    version = new_version_id()
    folder = os.path.join(root, f"v={version}")
    spark = None
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
        spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1) \
        .write.mode("append").text(os.path.join(root, VERSION_LOG))
    return folder
