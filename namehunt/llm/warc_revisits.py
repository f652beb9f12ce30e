"""Resolve the not-modified revisits of a web archive.

When a server answers "304 Not Modified", the archive holds a revisit record with
a few headers and no page.  The page is in the latest earlier full response for
the same address.  Each revisit is joined with that response, their validators
are compared, and the newer headers are merged into the stored ones as a cache
would do it.

Records are sorted by address and time and cut into parts of equal size, so an
address with a large share of all captures is spread over many tasks.  Each part
hands the last full response of an address on to the next part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from namehunt.llm.inputs import written
from namehunt.session import ship_package

#: Files are cut where a line begins like a record.  The first byte must not recur in these: the reader
#: would miss a break that starts within the beginnings of another.
RECORD_BREAK = "\nWARC/1."
BLANK_LINES = "\r\n\r\n"

#: A plain file is read by one task, as a gzipped one is: where a file is split, a record could not be followed
#: to its end.  The codec leaves files as they are; its option has the second name in Spark's own Hadoop client.
UNSPLIT = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
           "io.compress.passthrough.extension": ".warc",
           "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".warc"}

#: Headers that describe the stored page itself, which a not-modified answer must not change.
STORED_ONLY = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
               "transfer-encoding"]


def field(head: str | Column, name: str) -> Column:
    """The value of a header line, or null."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*$", 1), F.lit(""))


def canonical_url(url: str | Column) -> Column:
    """The address without scheme, "www.", default port, fragment, campaign parameters and final slash."""
    url = F.regexp_replace(url, r"#.*$|^\w+://(?:[^/@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_replace(F.regexp_replace(url, r"^[^/?]*", ""), r"(?<=[?&])utm_\w+=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(rest, r"/*[?&]*$", ""))


def find_records(files: list[str], sizes: list[int], surplus: list[int | None], final: bool) -> tuple[list[int], int]:
    """Which pieces begin a whole record, and how many pieces are settled.

    ``surplus`` says by how many bytes a piece is longer than its record.  A record
    that lacks some goes on in the next pieces of its file, as its block has lines
    that look like a break.  If it does not end where a piece ends, it was cut short,
    and the next piece may begin a record.  Unless ``final``, more pieces will follow.
    """
    found, at = [], 0
    while at < len(sizes):
        over, end = surplus[at], at + 1
        while over is not None and over < 0 and end < len(sizes) and files[end] == files[at]:
            over += len(RECORD_BREAK) + sizes[end]
            end += 1
        if over is not None and over < 0 and end == len(sizes) and not final:
            break
        # The blank lines after the block are left, or what there is of them at the end of a file.
        whole = over is not None and 0 <= over <= len(BLANK_LINES)
        if whole:
            found.append(at)
        at = end if whole else at + 1
    return found, at


def whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces that begin a whole record."""
    waiting = []
    for batch in chain(batches, [None]):
        waiting += [] if batch is None else [batch]
        if waiting:
            pieces = pa.Table.from_batches(waiting)
            found, settled = find_records(*(pieces[c].to_pylist() for c in ("file", "size", "surplus")), batch is None)
            yield from pieces.take(pa.array(found, pa.int64())).to_batches()
            waiting = pieces.slice(settled).to_batches()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files at ``path``, plain (named .warc) or gzipped.

    ``headers`` are those of the HTTP message, with names in lower case.  Records cut
    short, whose block is not as long as they say, are left out.
    """
    ship_package(spark)
    head = F.substring_index("value", BLANK_LINES, 1)
    # Lengths are those of the raw bytes: blocks can be in any encoding, and text functions would change them.
    http = F.substring(F.substring_index("value", BLANK_LINES, 2).cast("binary"),
                       F.octet_length("head") + len(BLANK_LINES) + 1, F.octet_length("value")).cast("string")
    block_size = F.octet_length("value") - F.octet_length("head") - len(BLANK_LINES)
    pieces = spark.read.options(**UNSPLIT).text(path, lineSep=RECORD_BREAK).select(
        F.col("_metadata.file_path").alias("file"), "value", head.alias("head")).select(
        "file", F.octet_length("value").cast("long").alias("size"),
        (block_size - field("head", "Content-Length").try_cast("long")).alias("surplus"), "head", http.alias("http"))
    records = pieces.mapInArrow(whole_records, pieces.schema)
    lines = F.split("http", "\r\n")
    header = lambda line: F.struct(F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
                                   F.trim(F.regexp_replace(line, "^[^:]*:?", "")).alias("value"))
    return records.select(
        field("head", "WARC-Record-ID").alias("record_id"), field("head", "WARC-Type").alias("type"),
        field("head", "WARC-Target-URI").alias("url"),
        F.try_to_timestamp(field("head", "WARC-Date")).alias("captured_at"),
        F.regexp_extract(lines[0], r"^HTTP/\S+ (\d+)", 1).try_cast("int").alias("status"),
        F.transform(F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), header).alias("headers"))


def value_of(headers: str, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def merged_headers(stored: str, newer: str) -> Column:
    """The stored headers, updated by the newer ones that may change."""
    changes = F.filter(newer, lambda h: ~h["name"].isin(STORED_ONLY))
    names = F.transform(changes, lambda h: h["name"])
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["name"])), changes)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """For each not-modified revisit, the full response it stands for and the merged headers.

    ``outcome`` is "resolved", or "unchecked" if the two have no validator in common,
    or "changed" if a validator differs, or "missing" if there is no earlier response;
    the last two have no headers.  Of responses captured at the same time the one with
    the largest record id counts.  Revisits without address or time are "missing".
    """
    full = (F.col("type") == "response") & (F.col("status") == 200)
    revisit = (F.col("type") == "revisit") & (F.col("status") == 304)
    when = F.unix_micros("captured_at")
    captures = records.where(full | revisit).select(
        "record_id", canonical_url("url").alias("address"), when.alias("time"), revisit.alias("is_revisit"), "headers")
    # Stored first, as cutting them into equal parts reads them twice.
    ordered = written(captures, "captures").repartitionByRange("address", "time").withColumn("part", F.spark_partition_id())
    ordered = written(ordered, "ordered-captures")

    response = F.when(~F.col("is_revisit") & F.col("time").isNotNull() & F.col("address").isNotNull(),
                      F.struct("time", "record_id", "headers"))
    before = Window.partitionBy("part", "address").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ordered.groupBy("part", "address").agg(F.max(response).alias("last")).select(
        "part", "address", F.max("last").over(earlier_parts).alias("inherited")).where("inherited is not null")
    found = ordered.withColumn("own", F.max(response).over(before)).where("is_revisit").join(
        handed_on, ["part", "address"], "left").withColumn("response", F.coalesce("own", "inherited"))

    same = lambda name: F.regexp_replace(value_of("headers", name), "^W/", "") \
        == F.regexp_replace(value_of("response.headers", name), "^W/", "")
    # An entity tag is the stronger sign, so the date counts only without one.
    matches = F.coalesce(same("etag"), same("last-modified"))
    outcome = F.when(F.col("response").isNull() | F.col("time").isNull(), "missing").when(matches, "resolved") \
        .when(~matches, "changed").otherwise("unchecked")
    usable = outcome.isin("resolved", "unchecked")
    return found.select("record_id", "address", F.timestamp_micros("time").alias("captured_at"),
                        outcome.alias("outcome"), F.when(outcome != "missing", F.col("response.record_id"))
                        .alias("response_id"), F.when(usable, merged_headers("response.headers", "headers"))
                        .alias("headers"))
