"""Streaming jobs stopped and restarted between batches give each record's rows exactly once."""

import os

import pytest
from pyspark.sql import functions as F

from namehunt.operators import entries as E
from namehunt.plans import crawl_jobs as C
from namehunt.plans import stream_jobs, topic_jobs
from namehunt.plans.topic_jobs import classify_messages
from namehunt.sources.tables import read_table
from namehunt.streaming import topic_stream as TS


def _split_topic(spark, data_dir, folder, parts=4):
    """Write the topic table as several files; return the list of files in arrival order."""
    topic = read_table(spark, os.path.join(data_dir, "sf0.01"), "rank_topic")
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        topic.where(f"offset % {parts} = {i}").write.parquet(path)
        paths.append(path)
    return topic, paths


def _copy_into(src, dst):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            with open(os.path.join(src, f), "rb") as a, open(os.path.join(dst, os.path.basename(src) + f), "wb") as b:
                b.write(a.read())


def test_candidates_stream_restart(spark, data_dir, scratch):
    topic, parts = _split_topic(spark, data_dir, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        _copy_into(part, inbox)
        TS.stream_candidates(TS.read_topic_stream_files(spark, inbox), sink, ckpt)
        if i == 1:
            TS.stream_candidates(TS.read_topic_stream_files(spark, inbox), sink, ckpt)
    got = sorted(map(tuple, TS.read_candidate_sink(spark, sink).collect()), key=str)
    want = sorted(map(tuple, E.topic_candidates(topic).collect()), key=str)
    assert got == want


def test_flatten_and_validate_streams(spark, data_dir, scratch):
    topic, parts = _split_topic(spark, data_dir, os.path.join(scratch, "parts"), parts=2)
    inbox = os.path.join(scratch, "inbox")
    flat, vs = os.path.join(scratch, "flat"), os.path.join(scratch, "status")
    for part in parts:
        _copy_into(part, inbox)
        TS.stream_flatten(TS.read_topic_stream_files(spark, inbox), flat, os.path.join(scratch, "ck1"))
        TS.stream_validate(TS.read_topic_stream_files(spark, inbox), vs, os.path.join(scratch, "ck2"))
    assert sorted(map(tuple, spark.read.parquet(flat).collect()), key=str) == \
        sorted(map(tuple, E.flatten_topic(topic).collect()), key=str)
    got = spark.read.parquet(vs).select("partition", "offset", "status", "page", "entries")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, classify_messages(topic).collect()), key=str)


def test_crawl_progress_restart(spark, data_dir, scratch):
    topic, parts = _split_topic(spark, data_dir, os.path.join(scratch, "parts"), parts=3)
    inbox = os.path.join(scratch, "inbox")
    sink, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for part in parts:
        _copy_into(part, inbox)
        TS.stream_crawl_progress(TS.read_topic_stream_files(spark, inbox), sink, ckpt)
    want = C.dated_records(topic).groupBy("crawl_date").agg(
        F.count("*"), F.countDistinct("page"), F.sum("entries").cast("bigint"))
    assert sorted(map(tuple, TS.crawl_progress(spark, sink).collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_jobs_equal_batch_jobs(spark, data_dir, scratch, as_folder):
    folder = os.path.join(data_dir, "sf0.001")
    batch = {job.__name__: sorted(map(tuple, job(spark, folder).collect()), key=str) for job in (
        topic_jobs.ingest_candidates, topic_jobs.flatten_entries, topic_jobs.validate_messages, C.crawl_coverage)}
    if as_folder:
        read_table(spark, folder, "rank_topic").repartition(3).write.parquet(os.path.join(scratch, "rank_topic.parquet"))
        folder = scratch
    stream = lambda job: sorted((tuple(r) for r in job(spark, folder).collect()), key=str)
    assert stream(stream_jobs.ingest_candidates_stream) == batch["ingest_candidates"]
    assert stream(stream_jobs.stream_flatten_entries) == batch["flatten_entries"]
    assert stream(stream_jobs.stream_validate_messages) == batch["validate_messages"]
    assert stream(stream_jobs.stream_crawl_progress) == sorted((r[:4] for r in batch["crawl_coverage"]), key=str)
