"""Fetching with retries against fake clients (no server), and messages built from a fetch log."""

import json

import pytest

from namehunt.plans import fetch_jobs as FJ
from namehunt.schemas import API_FETCH
from namehunt.sources.api import Response, fetch_pages, fetch_with_retries, page_requests

OK_BODY = json.dumps({"ranking": [{"character_name": "가나", "character_level": 60, "extra": [1]}, None]},
                     ensure_ascii=False)


class Scripted:
    """Fake client returning a fixed sequence of responses."""

    def __init__(self, responses):
        self.responses = list(responses)
        self.calls = 0

    def get(self, url):
        self.calls += 1
        return self.responses.pop(0)


def no_sleep(_):
    return None


def test_retry_then_success():
    c = Scripted([Response(429, "{}"), Response(500, "<html>"), Response(200, OK_BODY)])
    attempts = fetch_with_retries(c, "u", max_attempts=5, backoff=0, sleep=no_sleep)
    assert [a[2] for a in attempts] == [429, 500, 200]


def test_retries_run_out():
    c = Scripted([Response(500, "")] * 3)
    assert [a[0] for a in fetch_with_retries(c, "u", max_attempts=3, backoff=0, sleep=no_sleep)] == [1, 2, 3]


def test_other_status_stops_at_once():
    c = Scripted([Response(401, "{}"), Response(200, OK_BODY)])
    assert [a[2] for a in fetch_with_retries(c, "u", max_attempts=5, backoff=0, sleep=no_sleep)] == [401]


def test_failed_connection_is_retried():
    c = Scripted([Response(None, None), Response(200, OK_BODY)])
    assert [a[2] for a in fetch_with_retries(c, "u", max_attempts=5, backoff=0, sleep=no_sleep)] == [None, 200]


class AlwaysOk:
    def get(self, url):
        return Response(200, OK_BODY)


def test_fetch_pages_distributed(spark):
    reqs = page_requests(spark, "https://api.invalid/ranking", "2024-06-05", 10, 30, partitions=4)
    log = fetch_pages(reqs, AlwaysOk, backoff=0).collect()
    assert sorted(r.page for r in log) == list(range(10, 30))
    assert all(r.url.endswith(f"page={r.page}") and "date=2024-06-05" in r.url for r in log)


def test_messages_keep_every_field(spark):
    rows = [(1, "d", 7, 1, "u", None, 429, "{}"), (2, "d", 7, 2, "u", None, 200, OK_BODY),
            (3, "d", 7, 3, "u", None, 200, OK_BODY), (4, "d", 8, 1, "u", None, 200, '{"error": 1}'),
            (5, "d", 9, 1, "u", None, 200, '{"ranking": []}')]
    df = spark.createDataFrame(rows, API_FETCH)
    msgs = {r.page: r for r in FJ.page_messages(df).collect()}
    assert set(msgs) == {7, 9}
    assert json.loads(msgs[7].value) == {"page": 7, "ranking": json.loads(OK_BODY)["ranking"]}
    assert msgs[7].entry_count == 2 and msgs[9].entry_count == 0
    pending = FJ.pending(df).collect()
    assert [(r.page, r.attempts) for r in pending] == [(8, 1)]


def test_collect_fails_naming_pages(spark, scratch):
    rows = [(1, "d", 7, 1, "u", None, 503, "<html>"), (2, "d", 8, 1, "u", None, 200, '{"ranking": []}')]
    df = spark.createDataFrame(rows, API_FETCH)
    with pytest.raises(Exception, match="d/7"):
        FJ.collect(df, scratch + "/out", fail_on_missing=True)


def test_bodies_with_trailing_text_are_not_usable(spark):
    rows = [(1, "d", 7, 1, "u", None, 200, OK_BODY + "}"), (2, "d", 8, 1, "u", None, 200, OK_BODY + OK_BODY)]
    df = spark.createDataFrame(rows, API_FETCH)
    assert FJ.page_messages(df).count() == 0
    assert sorted(r.page for r in FJ.pending(df).collect()) == [7, 8]


def test_every_failed_page_is_named(spark, scratch):
    df = spark.createDataFrame([(i, "d", i, 1, "u", None, 503, "") for i in range(30)], API_FETCH)
    with pytest.raises(Exception) as failure:
        FJ.collect(df, scratch + "/out", fail_on_missing=True)
    assert all(f"d/{i}" in str(failure.value) for i in range(30))
