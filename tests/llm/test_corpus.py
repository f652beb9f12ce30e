"""Source mixing, archive revisits and the whole pipeline."""

import gzip
import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from namehunt.llm.source_mixing import fair_frame, mix, plan_frames
from namehunt.llm.warc_revisits import canonical_url, read_records, resolve_revisits


def test_frames_keep_every_share_to_within_a_block():
    draw = random.Random(6)
    for _ in range(200):
        demand = {f"s{i}": draw.randint(1, 30) for i in range(draw.randint(1, 8))}
        length = sum(demand.values())
        order = {slot: source for source, slots in fair_frame(demand).items() for slot in slots}
        assert sorted(order) == list(range(length))
        had = Counter()
        for slot in range(length):
            had[order[slot]] += 1
            assert all(abs(had[s] - d * (slot + 1) / length) < 1 for s, d in demand.items())


def test_plans_use_every_block_once():
    draw = random.Random(7)
    for _ in range(100):
        weights = {f"s{i}": draw.randint(1, 40) for i in range(draw.randint(1, 7))}
        blocks = {source: draw.randint(1, 300) for source in weights}
        taken = []
        for source, runs in plan_frames(blocks, weights).items():
            assert runs[0]["first_block"] == 0 and runs[-1]["end_block"] == blocks[source]
            for run in runs:
                size = len(run["slots"])
                taken += [run["first_slot"] + n // size * run["length"] + run["slots"][n % size]
                          for n in range(run["end_block"] - run["first_block"])]
        assert sorted(taken) == list(range(sum(blocks.values())))


def test_names_of_columns_and_many_sources_do_no_harm(spark):
    # Made up: more sources than are planned one by one, and names that the operator might use itself.
    rows = [(i if i % 5 else None, f"s{i % 1101}", i, {"a": i}) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, nth int, run map<string, int>") \
        .withColumn("block", F.lit("own")).withColumn("name", F.lit("own")).withColumn("frames", F.lit("own"))
    mixed = mix(docs, {"s7": 5, "s8": 5}, block_docs=2)
    assert mixed.columns == [*docs.columns, "slot", "place"]
    found = mixed.collect()
    assert sorted(r.nth for r in found) == list(range(3000)) and {(r.block, r.name, r.frames) for r in found} == {("own",) * 3}
    assert len({(r.slot, r.place) for r in found}) == 3000


def test_mixed_documents_follow_the_weights(spark):
    rows = [(i, "big" if i % 10 else "small") for i in range(3000)] + [(5000, None), (5001, ""), (None, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("own"))
    mixed = mix(docs, {"big": 3, "small": 1}, block_docs=4, slot="at", place="nth").orderBy("at", "nth").collect()
    assert sorted(map(str, (r.doc_id for r in mixed))) == sorted(str(i) for i, _ in rows)
    assert len({(r.at, r.nth) for r in mixed}) == len(rows)
    first = Counter(r.source for r in mixed[:800])
    assert abs(first["small"] - 200) <= 12 and mixed[0].slot == "own"
    assert mix(docs.where("false")).count() == 0


def record(kind, number, url, date, http):
    """A made-up archive record."""
    head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <r{number}>\r\nWARC-Date: 2024-01-{date:02d}T00:00:00Z\r\n"
            f"WARC-Target-URI: {url}\r\nContent-Length: {len(http.encode())}\r\n\r\n")
    return f"{head}{http}\r\n\r\n"


def full(tag):
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nETag: {tag}\r\nX-Age: old\r\n\r\n<p>é\r\n\r\n</p>"


def unchanged(tag):
    return f"HTTP/1.1 304 Not Modified\r\nContent-Length: 0\r\n{tag}X-Age: new\r\n\r\n"


def test_revisits_take_the_latest_earlier_response(spark, scratch):
    page = "http://www.Site.example/a"
    records = [
        record("response", 1, page, 1, full('"x"')), record("response", 2, page, 5, full('"y"')),
        record("revisit", 3, "https://site.example/a/#top", 3, unchanged('ETag: W/"x"\r\n')),
        record("revisit", 4, page + "?utm_source=feed", 7, unchanged('ETag: "x"\r\n')),
        record("revisit", 5, page, 9, unchanged("")), record("revisit", 6, page, 1, unchanged("")),
        record("revisit", 7, "http://other.example/", 9, unchanged("")),
        record("response", 8, page, 8, full('"z"'))[:-60],  # cut short
    ]
    with open(os.path.join(scratch, "made-up.warc"), "w", newline="", encoding="utf-8") as file:
        file.write("".join(records))
    found = {r.record_id: r for r in resolve_revisits(read_records(spark, scratch)).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        "<r3>": ("resolved", "<r1>"), "<r4>": ("changed", "<r2>"), "<r5>": ("unchecked", "<r2>"),
        "<r6>": ("missing", None), "<r7>": ("missing", None)}
    assert {h["name"]: h["value"] for h in found["<r3>"].headers} == {
        "content-type": "text/html", "etag": 'W/"x"', "x-age": "new"}
    assert resolve_revisits(read_records(spark, scratch).where("false")).count() == 0


def raw_record(number, body, version="1.0", kind="response", status="200 OK"):
    """A made-up archive record with a body of any bytes."""
    http = f"HTTP/1.1 {status}\r\nX-Number: {number}\r\n\r\n".encode() + body
    return (f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <r{number}>\r\n"
            f"Content-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n"


def records_of(spark, folder, **files):
    """The records of files with this content, each of them plain and gzipped."""
    for name, content in files.items():
        with open(os.path.join(folder, f"{name}.warc"), "wb") as file:
            file.write(content)
        with gzip.open(os.path.join(folder, f"{name}-zipped.warc.gz"), "wb", compresslevel=1) as file:
            file.write(content)
    return read_records(spark, folder)


def ids_read(spark, folder, **files):
    rows = records_of(spark, folder, **files).collect()
    assert all(r.headers[0].value == r.record_id[2:-1] for r in rows)
    return Counter(int(r.record_id[2:-1]) for r in rows)


def test_every_record_is_read_over_many_buffers(spark, scratch):
    # Records that end in blank lines of their own, in files much larger than a read buffer.
    count = 200_000
    content = b"".join(raw_record(i, b"", kind="revisit", status="304 Not Modified") for i in range(count))
    found = records_of(spark, scratch, many=content).agg(F.count("*"), F.count_distinct("record_id")).first()
    assert tuple(found) == (2 * count, count)


def test_blocks_that_look_like_records(spark, scratch):
    # Made up: pages that quote the first line of a record or a whole one, and a record cut short between others.
    quoting = [raw_record(i, b"<pre>\nWARC/1.0\nWARC/1.1\r\n</pre>" * 9 + raw_record(9000, b"x") + b"\r\n")
               for i in range(500)]
    cut = raw_record(9001, b"y" * 900)[:-500] + b"\r\n\r\n"
    content = b"".join([*quoting, cut, *(raw_record(i, b"z") for i in range(500, 510))])
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert ids_read(spark, scratch, quoting=content) == dict.fromkeys(range(510), 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_bodies_in_any_encoding_are_whole(spark, scratch):
    bodies = ["é".encode("latin-1"), "déjà vu, né".encode("latin-1"), gzip.compress(b"made up " * 50), bytes(range(256)) * 9]
    content = b"".join(raw_record(i, body) for i, body in enumerate(bodies))
    assert ids_read(spark, scratch, encoded=content) == dict.fromkeys(range(len(bodies)), 2)


def test_both_versions_are_read(spark, scratch):
    newer = b"".join(raw_record(i, b"x", version="1.1") for i in range(5))
    mixed = b"".join(raw_record(i, b"x", version=f"1.{i % 2}") for i in range(5, 10))
    assert ids_read(spark, scratch, newer=newer, mixed=mixed) == dict.fromkeys(range(10), 2)


def test_hot_address_is_resolved_across_parts(spark):
    rows = [(f"r{i:05d}", "response" if i % 500 == 0 else "revisit", "http://hot.example/", i, 200 if i % 500 == 0 else 304)
            for i in range(4000)]
    records = spark.createDataFrame(rows, "record_id string, type string, url string, at long, status int").select(
        "record_id", "type", "url", F.timestamp_seconds("at").alias("captured_at"), "status",
        F.array(F.struct(F.lit("etag").alias("name"), F.lit("e").alias("value"))).alias("headers"))
    found = resolve_revisits(records.repartition(8)).collect()
    assert len(found) == 4000 - 8
    assert all(r.response_id == f"r{int(r.record_id[1:]) // 500 * 500:05d}" for r in found)


def test_canonical_urls(spark):
    urls = ["http://www.A.example:80/x/?utm_source=a&b=1#f", "https://a.example/x/?b=1", "http://a.example", "HTTP://A.example/", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url("url")).collect()]
    assert got == ["a.example/x/?b=1", "a.example/x/?b=1", "a.example", "a.example", None]


def test_near_copies_are_dropped_by_row(spark):
    # Made up: ids that are repeated or missing, on near copies and on texts of their own.
    page = " ".join(f"word{i}" for i in range(100))
    rows = [(7, page + " g"), (2, page + " a"), (2, "a text of its own"), (None, page + " b"), (None, "one more text"),
            (3, page + " c"), (3, page + " d"), (1, page)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[2], rows[4], rows[7]} and kept.count() == 3


def test_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    encoded = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in encoded}
    assert len(ids) == len(encoded) and ids < {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(r.n_tokens * 4 == len(r.token_ids) and r.row is not None for r in encoded)
    sources = [r.source for r in sorted(encoded, key=lambda r: (r.file, r.row))]
    assert sources == sorted(sources, key=sources.index)  # a block of each source in this small table


def test_stages_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(30).withColumn("score", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
