"""The paged ranking API: planning requests, fetching with retries, and the fetch log.

Fetching runs inside ``mapInPandas`` with one HTTP client per task, built by a
caller-supplied factory so the access key never enters a column, a plan or a
log line.  Each task paces its own requests, so a cluster-wide rate limit is
split across the tasks that run at once.  Responses are meant to be written
once and read from that copy: task retries or a second action would fetch
again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date as _date, datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FIRST_PAGE = 330050
END_PAGE = 353000
API_URL = "https://rank-api.example.test/v1/ranking/overall"
FETCH_SCHEMA = ("request_date string, page int, attempt int, url string, requested_at timestamp, "
                "status int, body string")
RETRY_STATUSES = (429,)


@dataclass
class Response:
    status: int | None
    body: str | None


class Client:
    """What a fetcher needs: one GET per call, returning status and body (None when the connection failed)."""

    def get(self, url: str) -> Response:  # pragma: no cover - interface
        raise NotImplementedError


class HttpClient(Client):
    """``requests``-based client; the key goes in the named header and nowhere else."""

    def __init__(self, api_key: str, header: str, timeout: float = 10.0):
        import requests

        self._session = requests.Session()
        self._session.headers[header] = api_key
        self._timeout = timeout

    def get(self, url: str) -> Response:
        import requests

        try:
            r = self._session.get(url, timeout=self._timeout)
        except requests.RequestException:
            return Response(None, None)
        return Response(r.status_code, r.text)


def page_url(base_url: str, request_date: Column, page: Column) -> Column:
    return F.format_string("%s?date=%s&page=%d", F.lit(base_url), request_date, page)


def page_requests(spark: SparkSession, base_url: str, request_date: str | None = None,
                  start: int = FIRST_PAGE, end: int = END_PAGE, partitions: int | None = None) -> DataFrame:
    """One request per page of the half-open range ``[start, end)`` for one date (default today)."""
    day = request_date or _date.today().isoformat()
    pages = spark.range(start, end, 1, partitions or spark.sparkContext.defaultParallelism)
    return pages.select(F.lit(day).alias("request_date"), F.col("id").cast("int").alias("page")) \
        .withColumn("url", page_url(base_url, F.col("request_date"), F.col("page")))


def is_retryable(status: int | None) -> bool:
    return status is None or status in RETRY_STATUSES or 500 <= status <= 599


def fetch_with_retries(client: Client, url: str, max_attempts: int, backoff: float,
                       sleep: Callable[[float], None] = time.sleep) -> list[tuple[int, float, int | None, str | None]]:
    """Attempts for one page: ``(attempt, epoch_seconds, status, body)``.

    429, 5xx and failed connections are retried up to ``max_attempts`` with
    exponential backoff; any other status ends the page at once.
    """
    attempts = []
    for attempt in range(1, max_attempts + 1):
        started = time.time()
        r = client.get(url)
        attempts.append((attempt, started, r.status, r.body))
        if r.status == 200 or not is_retryable(r.status):
            break
        if attempt < max_attempts:
            sleep(backoff * (2 ** (attempt - 1)))
    return attempts


def fetch_pages(requests_df: DataFrame, client_factory: Callable[[], Client], max_attempts: int = 5,
                backoff: float = 1.0, min_interval: float = 0.0) -> DataFrame:
    """The fetch log of ``requests_df``: one row per HTTP request, in the crawler's log schema.

    ``min_interval`` is the pause between pages within one task.
    """
    from namehunt.session import ship_package

    ship_package(requests_df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for batch in batches:
            if batch.empty:
                continue
            if client is None:
                client = client_factory()
            rows = []
            for req in batch.itertuples(index=False):
                for attempt, at, status, body in fetch_with_retries(client, req.url, max_attempts, backoff):
                    rows.append((req.request_date, int(req.page), attempt, req.url,
                                 pd.Timestamp(int(at * 1_000_000), unit="us"), status, body))
                if min_interval:
                    time.sleep(min_interval)
            out = pd.DataFrame(rows, columns=["request_date", "page", "attempt", "url", "requested_at",
                                              "status", "body"])
            out["status"] = out["status"].astype("Int32")
            yield out

    return requests_df.select("request_date", "page", "url").mapInPandas(run, FETCH_SCHEMA)


def ranking_api(client_factory: Callable[[], Client]) -> type[DataSource]:
    """A data source ``ranking_api`` that fetches pages while Spark reads it.

    Register it with ``spark.dataSource.register``.  Options: ``url``, ``date``, the pages
    from ``start`` to before ``end``, ``pages_per_task``, ``max_attempts`` and
    ``backoff``.  Each task builds one client for its own range of pages.  Each read
    fetches again, so write the rows before using them twice.
    """
    class RankingReader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.url, self.date = options.get("url", API_URL), options["date"]
            self.pages = range(int(options.get("start", FIRST_PAGE)), int(options.get("end", END_PAGE)))
            self.each = int(options.get("pages_per_task", 100))
            self.max_attempts, self.backoff = int(options.get("max_attempts", 5)), float(options.get("backoff", 1))

        def partitions(self) -> list[InputPartition]:
            return [InputPartition(self.pages[n:n + self.each]) for n in range(0, len(self.pages), self.each)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            client = client_factory() if len(partition.value) else None
            for page in partition.value:
                url = f"{self.url}?date={self.date}&page={page}"
                for attempt, at, status, body in fetch_with_retries(client, url, self.max_attempts, self.backoff):
                    yield self.date, page, attempt, url, datetime.fromtimestamp(at, timezone.utc), status, body

    class RankingSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "ranking_api"

        def schema(self) -> str:
            return FETCH_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return RankingReader(self.options)

    return RankingSource


class MissingPagesError(RuntimeError):
    """Raised when pages are left without a usable response; the message names them."""
