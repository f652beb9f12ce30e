"""Schemas of the messages, entries and tables the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

#: The ten fields of one leaderboard entry, in message order.
ENTRY_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.StringType()),
    ("ranking", T.IntegerType()),
    ("character_name", T.StringType()),
    ("world_name", T.StringType()),
    ("class_name", T.StringType()),
    ("sub_class_name", T.StringType()),
    ("character_level", T.IntegerType()),
    ("character_exp", T.LongType()),
    ("character_popularity", T.IntegerType()),
    ("character_guildname", T.StringType()),
]
ENTRY_FIELD_NAMES = [name for name, _ in ENTRY_FIELDS]


def entry_schema(fields: list[str] | None = None) -> T.StructType:
    """Entry struct, optionally pruned to ``fields`` so the parser skips the rest."""
    wanted = ENTRY_FIELD_NAMES if fields is None else fields
    types = dict(ENTRY_FIELDS)
    unknown = [f for f in wanted if f not in types]
    if unknown:
        raise ValueError(f"unknown entry fields: {unknown}")
    return T.StructType([T.StructField(f, types[f], True) for f in ENTRY_FIELD_NAMES if f in wanted])


#: Records as a topic delivers them (the columns of Spark's Kafka source).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

#: Raw candidate rows: a headerless CSV read positionally as three strings.
CANDIDATE_CSV = T.StructType([
    T.StructField("page", T.StringType(), True),
    T.StructField("level", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
])

#: Typed candidate rows.
CANDIDATE = T.StructType([
    T.StructField("page", T.IntegerType(), True),
    T.StructField("level", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
])

#: Scored rows of the three cohort exports.
COHORT_EXPORT = T.StructType([
    T.StructField("cohort", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("level", T.IntegerType(), True),
    T.StructField("score", T.DoubleType(), True),
])

#: Scored candidate rows, name first as the scoring job writes them.
SCORED_CANDIDATE = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("level", T.IntegerType(), True),
    T.StructField("score", T.DoubleType(), True),
])

#: One row per HTTP request of the crawler.
API_FETCH = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("request_date", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])
