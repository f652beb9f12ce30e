"""Reading page messages from the topic and decoding them.

A message is UTF-8 JSON ``{"page": int, "ranking": [entry, ...]}``.  Unknown
fields are ignored.  A value of the wrong JSON type becomes null while the rest
of the message is kept, and a value that is not one JSON object decodes to a null
page and a null ranking.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from namehunt.schemas import TOPIC_RECORD, entry_schema
from namehunt.session import run_folder
from namehunt.sources.files import read_if_written

CORRUPT = "_corrupt"


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Topic records kept as a columnar table (one row per record, Kafka columns)."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def kafka_options(servers: str, topic: str, starts: dict[int, int] | None = None,
                  ends: dict[int, int] | None = None) -> dict[str, str]:
    """Options for reading ``topic`` from the offsets in ``starts`` to before those in ``ends``, by partition.

    Without them, everything from the earliest to the latest record is read.
    """
    limits = {"startingOffsets": "earliest" if starts is None else json.dumps({topic: starts}),
              "endingOffsets": "latest" if ends is None else json.dumps({topic: ends})}
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "failOnDataLoss": "true", **limits}


def read_topic_kafka(spark: SparkSession, servers: str, topic: str, starts: dict[int, int] | None = None,
                     ends: dict[int, int] | None = None) -> DataFrame:
    """A range of records of ``topic``, for example to read some of them again.

    Needs the Spark Kafka connector.  To read only what is new, use
    :func:`namehunt.streaming.topic_stream.ingest_live`, which remembers where it stopped.
    """
    records = spark.read.format("kafka").options(**kafka_options(servers, topic, starts, ends)).load()
    return records.withColumnRenamed("timestampType", "timestamp_type").select(*TOPIC_RECORD.names)


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def _parsed_entry(fields: list[str] | None) -> T.StructType:
    """The entry as the parser reads it: text fields keep their JSON type, which a string column would hide."""
    return T.StructType([T.StructField(f.name, T.VariantType() if _is_text(f) else f.dataType)
                         for f in entry_schema(fields)])


def text_value(value: Column) -> Column:
    """The text of a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _is_other_than_text(value: Column) -> Column:
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


#: Only standard JSON counts.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": CORRUPT}
#: Follows the text in a list, so finding it there shows that the text is one value and complete.
END = "_end"


def json_object(text: Column, fields: T.StructType) -> Column:
    """The ``fields`` of the JSON object in ``text``.

    Null unless the text is one complete object, with nothing after it, whose values
    have the types of the fields.  Other fields may hold anything.
    """
    element = T.StructType([*fields, T.StructField(END, T.IntegerType())])
    schema = T.StructType([T.StructField("m", T.ArrayType(element)), T.StructField(CORRUPT, T.StringType())])
    read = F.from_json(F.concat(F.lit('{"m": ['), text, F.lit(f', {{"{END}": 1}}]}}')), schema, STRICT)
    found = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")

    def fits(r: Column) -> Column:
        return found & r[CORRUPT].isNull() & (F.size(r["m"]) == 2) & (F.try_element_at(r["m"], F.lit(2))[END] == 1)

    # The lambda functions name the parsed value, so it is not parsed again wherever it is used.
    return F.get(F.transform(F.filter(F.array(read), fits), lambda r: F.struct(
        *(F.get(r["m"], 0)[f.name].alias(f.name) for f in fields))), 0)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object with nothing after it."""
    return json_object(text, T.StructType([T.StructField(END + "less", T.StringType())])).isNotNull()


def _whole_number(value: Column, kind: T.DataType) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", kind.simpleString()))


def _read_leniently(text: Column, entry: T.StructType) -> Column:
    """Page and ranking of a message that does not match the schema, with null for each value of the wrong type.

    First every field may have any type.  If that does not fit either, the list holds
    something other than entries, or is none.
    """
    def typed(value_of: Callable[[T.StructField], Column]) -> Column:
        return F.struct(*((value_of(f) if isinstance(f.dataType, T.VariantType) else
                           _whole_number(value_of(f), f.dataType)).alias(f.name) for f in entry))

    def from_variant(element: Column) -> Column:
        return F.when(F.schema_of_variant(element).startswith("OBJECT"),
                      typed(lambda f: F.try_variant_get(element, f"$.{f.name}", "variant")))

    def message(ranking: T.DataType | None, entries: Callable[[Column], Column]) -> Column:
        fields = [T.StructField("page", T.VariantType())] + ([T.StructField("ranking", ranking)] if ranking else [])
        return F.get(F.transform(F.filter(F.array(json_object(text, T.StructType(fields))), lambda m: m.isNotNull()),
                                 lambda m: F.struct(_whole_number(m["page"], T.IntegerType()).alias("page"),
                                                    entries(m).alias("ranking"))), 0)

    any_type = T.StructType([T.StructField(f.name, T.VariantType()) for f in entry])
    return F.coalesce(
        message(T.ArrayType(any_type), lambda m: F.transform(
            m["ranking"], lambda e: F.when(e.isNotNull(), typed(lambda f: e[f.name])))),
        message(T.VariantType(), lambda m: F.transform(
            F.try_variant_get(m["ranking"], "$", "array<variant>"), from_variant)),
        message(None, lambda m: F.lit(None).cast(T.ArrayType(entry))))


def decode_text(rows: DataFrame, text: Column, fields: list[str] | None = None, keep: list[str] | None = None,
                with_corrupt: bool = False) -> DataFrame:
    """``rows`` with the JSON in ``text`` decoded into ``page`` and ``ranking``.

    ``fields`` prunes the entries to what a job needs.  Their text fields are
    variants; :func:`namehunt.operators.entries.explode_entries` and
    :func:`text_value` turn them into text.  ``keep`` lists columns to carry along.

    With ``with_corrupt`` the columns ``is_object`` (the text is one JSON object)
    and ``corrupt`` (some value has the wrong JSON type) are added.

    Each text is parsed once.  Messages that do not match the schema are looked at
    again, field by field.  The one-element ``explode`` keeps later filters from
    copying the parser.
    """
    keep = rows.columns if keep is None else keep
    entry = _parsed_entry(fields)
    schema = T.StructType([T.StructField("page", T.IntegerType()), T.StructField("ranking", T.ArrayType(entry))])
    parsed = rows.select(*keep, text.alias("_t")).select("*", F.explode(F.array(json_object(F.col("_t"), schema))).alias("_p"))
    flagged = F.col("_p").isNull()
    message = F.when(flagged, _read_leniently(F.col("_t"), entry)).otherwise(F.col("_p"))
    once = parsed.select(*keep, F.explode(F.array(F.struct(message.alias("m"), flagged.alias("flagged")))).alias("_m"))
    columns = [*keep, "_m.m.page", "_m.m.ranking"]
    if with_corrupt:
        texts = [f.name for f in entry if isinstance(f.dataType, T.VariantType)]
        other = F.exists("_m.m.ranking", lambda e: reduce(or_, (_is_other_than_text(e[n]) for n in texts), F.lit(False)))
        columns += [F.col("_m.m").isNotNull().alias("is_object"), (F.col("_m.flagged") | F.coalesce(other, F.lit(False))).alias("corrupt")]
    return once.select(*columns)


def decode_messages(records: DataFrame, fields: list[str] | None = None,
                    with_corrupt: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Topic records with their message decoded, see :func:`decode_text`.

    ``keep`` defaults to partition, offset and timestamp.
    """
    keep = ["partition", "offset", "timestamp"] if keep is None else keep
    return decode_text(records, message_text(F.col("value")), fields, keep, with_corrupt)


def non_null_count(ranking: Column) -> Column:
    """Number of non-null elements of the ranking list; 0 for a null list."""
    return F.coalesce(F.size(F.filter(ranking, lambda e: e.isNotNull())), F.lit(0))


def first_entry_day(ranking: Column) -> Column:
    """First 10 characters of the date of the first non-null entry (the crawl date)."""
    first = F.try_element_at(F.filter(ranking, lambda e: e.isNotNull()), F.lit(1))
    return F.substring(text_value(first["date"]), 1, 10)


def encode_message(page: Column, ranking: Column) -> Column:
    """UTF-8 JSON ``{"page", "ranking"}`` bytes with nulls written as null."""
    return F.to_json(F.struct(page.alias("page"), ranking.alias("ranking")),
                     {"ignoreNullFields": "false"}).cast("binary")


def write_messages_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``value`` column to ``topic`` without keys; a failed write fails the job."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


SENT = "request_date string, page int, digest string"


def send_unsent(messages: DataFrame, log: str, send: Callable[[DataFrame], None], parts: int = 16) -> DataFrame:
    """Send messages that are not in the ``log`` yet, in ``parts``, and log each part once it is sent.

    ``messages`` has ``request_date``, ``page`` and ``value``; all three tell messages
    apart.  After a failure, a new run goes on with the part that failed, so only
    messages of that part can reach the topic twice.  Returns what was sent now.
    """
    spark, key = messages.sparkSession, ["request_date", "page", "digest"]
    digested = messages.select("request_date", "page", "value", F.sha2(F.col("value").cast("binary"), 256).alias("digest"))
    earlier = read_if_written(spark, log, SENT)
    if earlier is not None:
        digested = digested.join(earlier.distinct(), key, "left_anti")
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).alias("part")
    stored = run_folder(spark, "unsent-messages")
    digested.select("*", part).write.partitionBy("part").parquet(stored)
    unsent = spark.read.schema(f"{SENT}, value {dict(messages.dtypes)['value']}, part long").parquet(stored)
    for number in range(parts):
        rows = unsent.where(F.col("part") == number)
        if not rows.isEmpty():
            send(rows.select("value"))
            rows.select(*key).write.mode("append").parquet(log)
    return unsent.select("request_date", "page", "value")


def _duck_field(name: str, spark_type: str) -> str:
    if spark_type == "string":
        return f"CASE WHEN json_type(e, '$.{name}') = 'VARCHAR' THEN json_extract_string(e, '$.{name}') END AS {name}"
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[spark_type]
    return (f"CASE WHEN json_type(e, '$.{name}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(e, '$.{name}') AS {sql_type}) END AS {name}")


def _duck_entry_columns() -> str:
    from namehunt.schemas import ENTRY_FIELDS

    return ",\n    ".join(_duck_field(n, t.simpleString()) for n, t in ENTRY_FIELDS)


#: DuckDB statement prefix defining the decoded topic, for checking the Spark
#: decoder against an independent engine.  ``records`` holds one row per topic
#: record with its page, ranking list and crawl date; ``entries`` one typed
#: row per object element of the list with its 0-based position.
TOPIC_DECODE_SQL = f"""WITH raw AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM rank_topic
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS o FROM raw
), records AS (
  SELECT "partition", "offset", "timestamp", value, o IS NOT NULL AS is_object,
    CASE WHEN json_type(o, '$.page') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(o, '$.page') AS INTEGER) END AS page,
    CASE WHEN json_type(o, '$.ranking') = 'ARRAY' THEN CAST(json_extract(o, '$.ranking') AS JSON[]) END AS ranking_list
  FROM obj
), elements AS (
  SELECT r."partition", r."offset", r."timestamp", r.page, CAST(u.pos - 1 AS INTEGER) AS pos, u.e
  FROM records r, UNNEST(r.ranking_list) WITH ORDINALITY AS u(e, pos)
  WHERE json_type(u.e) = 'OBJECT'
), entries AS (
  SELECT "partition", "offset", "timestamp", page, pos,
    {_duck_entry_columns()}
  FROM elements
), record_stats AS (
  SELECT r."partition", r."offset", r."timestamp", r.value, r.page, r.is_object,
    (SELECT count(*) FROM UNNEST(r.ranking_list) AS x(e) WHERE json_type(x.e) = 'OBJECT') AS entries,
    (SELECT substr(json_extract_string(x.e, '$.date'), 1, 10) FROM UNNEST(r.ranking_list) WITH ORDINALITY AS x(e, i)
      WHERE json_type(x.e) = 'OBJECT' ORDER BY x.i LIMIT 1) AS crawl_date
  FROM records r
)
"""
