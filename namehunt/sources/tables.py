"""Columnar input tables kept side by side in one folder, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from namehunt.schemas import API_FETCH, CANDIDATE_CSV, COHORT_EXPORT, TOPIC_RECORD

SCHEMAS = {
    "rank_topic": TOPIC_RECORD,
    "api_fetches": API_FETCH,
    "candidate_csv": CANDIDATE_CSV,
    "cohort_exports": COHORT_EXPORT,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema when one is known."""
    if name == "rank_topic":
        from namehunt.sources.topic import read_topic_table

        return read_topic_table(spark, table_path(base_dir, name))
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
