"""Live topics, requests still to be made, sending after a failure, and the paged data source; no server is needed."""

import json
import os

import pytest
from pyspark.sql import functions as F

from namehunt.plans import fetch_jobs, topic_jobs
from namehunt.schemas import API_FETCH, TOPIC_RECORD
from namehunt.sources.api import Response, ranking_api
from namehunt.sources.files import read_if_written
from namehunt.sources.tables import read_table
from namehunt.sources.topic import SENT, kafka_options, send_unsent
from namehunt.streaming import topic_stream as TS


def test_live_ingest_goes_on_where_it_stopped(spark, data_dir, scratch):
    topic = read_table(spark, os.path.join(data_dir, "sf0.001"), "rank_topic")
    arrived, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    early = F.col("offset") < 10
    topic.where(early).write.mode("append").parquet(arrived)
    stream = lambda: TS.read_topic_stream_files(spark, arrived)
    first = TS.ingest_live(stream(), out).count()
    assert first and TS.ingest_live(stream(), out).count() == first  # nothing new
    topic.where(~early).write.mode("append").parquet(arrived)
    rows = TS.ingest_live(stream(), out)
    expected = topic_jobs.ingest_candidates(spark, os.path.join(data_dir, "sf0.001"))
    assert sorted(map(tuple, rows.select("page", "level", "name").collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str)


def test_options_name_the_range_of_offsets():
    options = kafka_options("a:1,b:2", "ranks", {0: 5, 1: 0}, {0: 9, 1: 3})
    assert options["kafka.bootstrap.servers"] == "a:1,b:2" and options["subscribe"] == "ranks"
    assert json.loads(options["startingOffsets"]) == {"ranks": {"0": 5, "1": 0}}
    assert json.loads(options["endingOffsets"]) == {"ranks": {"0": 9, "1": 3}}
    assert kafka_options("a:1", "ranks")["startingOffsets"] == "earliest"


def test_a_run_after_a_failure_sends_only_the_rest(spark, scratch):
    messages = spark.range(40).select(F.lit("d").alias("request_date"), F.col("id").cast("int").alias("page"),
                                      F.lit("same").cast("binary").alias("value"))
    log, sent = os.path.join(scratch, "log"), []

    def broken(rows):
        if len(sent) == 2:
            raise ConnectionError("made up for the test")
        sent.append(rows.count())

    with pytest.raises(ConnectionError):
        send_unsent(messages, log, broken, parts=5)
    assert read_if_written(spark, log, SENT).count() == sum(sent) < 40
    rest = []
    send_unsent(messages, log, lambda rows: rest.append(rows.count()), parts=5)
    assert sum(rest) == 40 - sum(sent)
    assert send_unsent(messages, log, broken, parts=5).count() == 0


def test_missing_requests_are_all_pages_without_a_usable_response(spark):
    body = '{"ranking": []}'
    rows = [(1, "d", 10, 1, "u", None, 200, body), (2, "d", 11, 1, "u", None, 500, body),
            (3, "e", 12, 1, "u", None, 200, '{"ranking": "[]"}'), (4, "e", 99, 1, "u", None, 200, body)]
    log = spark.createDataFrame(rows, API_FETCH)
    found = fetch_jobs.missing_requests(log, "http://api.invalid", 10, 13)
    assert sorted((r.request_date, r.page) for r in found.collect()) == [
        ("d", 11), ("d", 12), ("e", 10), ("e", 11), ("e", 12)]
    assert found.where("page = 12").first().url.endswith("&page=12")
    assert fetch_jobs.missing_requests(log, "u", 0, 3000, ["x", "x"]).count() == 3000
    assert fetch_jobs.missing_requests(log, "u", 3, 3).count() == 0
    resumed = fetch_jobs.resume_requests(log, "http://api.invalid").collect()
    assert sorted((r.request_date, r.page) for r in resumed) == [("d", 11), ("e", 12)]


class Flaky:
    """Fake client whose first answer is an error."""

    def __init__(self):
        self.calls = 0

    def get(self, url):
        self.calls += 1
        return Response(503, None) if self.calls == 1 else Response(200, '{"ranking": []}')


def test_the_data_source_plans_ranges_of_pages(spark):
    spark.dataSource.register(ranking_api(Flaky))
    rows = spark.read.format("ranking_api").options(
        url="http://api.invalid", date="2024-06-05", start="10", end="35", pages_per_task="10", backoff="0").load()
    assert rows.rdd.getNumPartitions() == 3
    got = rows.collect()
    assert sorted(r.page for r in got if r.status == 200) == list(range(10, 35))
    assert sorted((r.page, r.attempt) for r in got if r.status == 503) == [(10, 1), (20, 1), (30, 1)]
    assert all(r.url == f"http://api.invalid?date=2024-06-05&page={r.page}" for r in got)
