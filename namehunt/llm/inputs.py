"""What the operators share: their input tables, vocabulary files and intermediate tables."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from namehunt.session import run_folder, ship_package
from namehunt.sources.tables import table_path

#: Vocabulary files are sent to every executor, so their size is checked first.
MAX_VOCABULARY_BYTES = 64 << 20

#: Beyond so many rows of a few numbers each, about 20 MB, a join shuffles both sides.
MAX_BROADCAST_ROWS = 500_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def whole_text(column: str | Column) -> Column:
    """The text itself, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file for every executor; only the driver needs to see the path."""
    ship_package(spark)
    size = os.path.getsize(path)
    if size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has {size} bytes; a vocabulary may have {MAX_VOCABULARY_BYTES}")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the written rows, so nothing is computed twice and a
    lost executor costs no more than the tasks it ran.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A stored table of a few short columns, marked for broadcast if it has at most ``most`` rows."""
    return F.broadcast(table) if table.count() <= most else table


def numbered_rows(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with column ``row``: a number for each row that stays the same whenever they are read.

    Rows of files are numbered by their file and their place in it.  Others are stored first.
    """
    try:
        files = docs.select("_metadata.file_path").distinct()
    except AnalysisException:
        return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    # One short row for each file, so a single window over them stays small.
    files = small_side(written(files.withColumn("file", F.row_number().over(Window.orderBy("file_path"))), "files"))
    placed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.row_index").alias("place"))
    return placed.join(files, "file_path").select("doc.*", (F.col("file") * (1 << 40) + F.col("place")).alias(row))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not use yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
