"""Jobs over the crawler's fetch log: outcomes, pending pages, messages and candidates."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from namehunt.functions.names import has_length
from namehunt.operators import entries as E
from namehunt.session import run_folder
from namehunt.sources.api import API_URL, END_PAGE, FIRST_PAGE, MissingPagesError, fetch_pages, page_requests, page_url
from namehunt.sources.files import publish
from namehunt.sources.tables import read_table
from namehunt.sources.topic import decode_text, json_object

log = logging.getLogger("namehunt")
KEY = ["request_date", "page"]
#: Elements of any kind.
RANKING_LIST = StructType([StructField("ranking", ArrayType(StringType()))])


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_fetches")


def _ranking_list_length(body: Column) -> Column:
    """Length of the body's ``ranking`` list; null unless the body is one JSON object that holds a list."""
    return F.size(json_object(body, RANKING_LIST)["ranking"])


def with_usable(fetches: DataFrame) -> DataFrame:
    """Add ``list_len``: the ranking list length of a 200 response holding one, else null.

    The one-element ``explode`` keeps later filters from parsing the body again.
    """
    length = F.when(F.col("status") == 200, _ranking_list_length(F.col("body")))
    return fetches.select("*", F.explode(F.array(length)).alias("list_len"))


def first_usable(fetches: DataFrame) -> DataFrame:
    """Per (request_date, page), the usable attempt with the lowest attempt, then request_id."""
    usable = with_usable(fetches).where(F.col("list_len").isNotNull())
    pick = F.min(F.struct("attempt", "request_id", "list_len", "body"))
    return usable.groupBy(*KEY).agg(pick.alias("u")).select(
        *KEY, F.col("u.attempt").alias("attempt"), F.col("u.list_len").alias("entry_count"),
        F.col("u.body").alias("body"))


def resolve_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested page: attempts, outcome (ok, no_ranking, rejected, failed) and entries."""
    f = with_usable(_fetches(spark, base_dir))
    first_ok = F.min(F.when(F.col("list_len").isNotNull(), F.struct("attempt", "request_id", "list_len")))
    last = F.max(F.struct("attempt", "request_id", "status"))
    g = f.groupBy(*KEY).agg(F.count(F.lit(1)).alias("attempts"), first_ok.alias("ok"),
                            F.max(F.col("status") == 200).alias("any_200"), last.alias("last"))
    last_status = F.col("last.status")
    retryable = (last_status == 429) | last_status.between(500, 599)
    outcome = (F.when(F.col("ok").isNotNull(), F.lit("ok"))
               .when(F.coalesce(F.col("any_200"), F.lit(False)), F.lit("no_ranking"))
               .when(last_status.isNotNull() & ~retryable, F.lit("rejected"))
               .otherwise(F.lit("failed")))
    return g.select(*KEY, "attempts", outcome.alias("outcome"), F.col("ok.list_len").alias("entries"),
                    F.col("ok.attempt").alias("first_ok_attempt"))


def pending(fetches: DataFrame) -> DataFrame:
    """Requested pages without a usable response, with their attempts and last outcome."""
    f = with_usable(fetches)
    last = F.max(F.struct("attempt", "request_id", "status", "requested_at"))
    g = f.groupBy(*KEY).agg(F.count(F.lit(1)).alias("attempts"), last.alias("last"),
                            F.count(F.col("list_len")).alias("usable"))
    return g.where(F.col("usable") == 0).select(
        *KEY, "attempts", F.col("last.status").alias("last_status"),
        F.col("last.requested_at").alias("last_requested_at"))


def pending_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested pages still lacking a usable response: the pages a restart must fetch."""
    return pending(_fetches(spark, base_dir))


def resume_requests(fetches: DataFrame, base_url: str) -> DataFrame:
    """Requests for exactly the pending pages, ready for :func:`fetch_pages`."""
    return pending(fetches).select(*KEY).withColumn("url", page_url(base_url, F.col("request_date"), F.col("page")))


def missing_requests(fetches: DataFrame, base_url: str = API_URL, start: int = FIRST_PAGE, end: int = END_PAGE,
                     dates: list[str] | None = None) -> DataFrame:
    """Requests for every page from ``start`` to before ``end`` that has no usable response yet, asked for or not.

    ``dates`` defaults to those in the fetch log.  The rows are ready for :func:`fetch_pages`.
    """
    spark = fetches.sparkSession
    days = fetches.select("request_date").distinct() if dates is None else \
        spark.createDataFrame([(day,) for day in dict.fromkeys(dates)], "request_date string")
    # One row for each date and block of pages first, so that a single date is planned by many tasks.
    blocks = days.select("request_date", F.explode(F.sequence(F.lit(start), F.lit(end - 1), F.lit(1024))).alias("first")) \
        if start < end else days.limit(0).withColumn("first", F.lit(start))
    pages = blocks.repartition("request_date", "first").select("request_date", F.explode(F.sequence(
        "first", F.least(F.col("first") + 1023, F.lit(end - 1)))).alias("page"))
    done = with_usable(fetches.where(F.col("page").between(start, end - 1))).where("list_len IS NOT NULL").select(*KEY)
    return pages.join(done.distinct(), KEY, "left_anti").withColumn(
        "url", page_url(base_url, F.col("request_date"), F.col("page")))


def plan_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The crawler's next run: every page of the ranking range still to be requested, for each date of the log."""
    return missing_requests(_fetches(spark, base_dir))


def fetch_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests by date and HTTP status (null for failed connections), with pages and retries."""
    return (_fetches(spark, base_dir).groupBy("request_date", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("page").alias("pages"),
                 F.count_if(F.col("attempt") > 1).alias("retries")))


def page_messages(fetches: DataFrame, request_date: str | None = None) -> DataFrame:
    """One message per (request_date, page) with a usable response: ``{"page", "ranking"}`` as JSON text.

    The ranking list is copied from the response text, so every element and
    field, unknown ones included, reaches the topic unchanged.
    """
    if request_date is not None:
        fetches = fetches.where(F.col("request_date") == F.lit(request_date))
    usable = first_usable(fetches)
    ranking = F.get_json_object(F.col("body"), "$.ranking")
    value = F.concat(F.lit('{"page": '), F.col("page").cast("string"), F.lit(', "ranking": '), ranking, F.lit("}"))
    return usable.select(*KEY, F.col("entry_count").cast("int"), value.alias("value"))


def collect(fetches: DataFrame, out_root: str, request_date: str | None = None,
            fail_on_missing: bool = False) -> DataFrame:
    """Publish one message per usable page and report the pages left without one.

    The failures are published beside the messages; with ``fail_on_missing``
    the job then raises naming them.
    """
    spark = fetches.sparkSession
    messages = page_messages(fetches, request_date)
    folder = publish(messages, os.path.join(out_root, "messages"))
    scoped = fetches if request_date is None else fetches.where(F.col("request_date") == F.lit(request_date))
    failed_dir = publish(pending(scoped), os.path.join(out_root, "failed"))
    failed = spark.read.parquet(failed_dir)
    n_failed = failed.count()
    if n_failed:
        log.warning("%d pages without a usable response, listed in %s", n_failed, failed_dir)
        if fail_on_missing:
            # Page numbers only, and no more of them than the crawler was asked for.
            names = ", ".join(f"{r.request_date}/{r.page}" for r in failed.select(*KEY).orderBy(*KEY).toLocalIterator())
            raise MissingPagesError(f"{n_failed} pages without a usable response: {names}")
    return spark.read.schema(messages.schema).parquet(folder)


def collect_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The crawler's fetch log turned into one topic message per requested page."""
    return collect(_fetches(spark, base_dir), run_folder(spark, "collect_pages"))


def crawl(spark: SparkSession, base_url: str, client_factory, request_date: str | None = None,
          start: int | None = None, end: int | None = None, **fetch_kw) -> DataFrame:
    """Plan and fetch one date's page range; the result is the fetch log to publish and audit."""
    kw = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    return fetch_pages(page_requests(spark, base_url, request_date, **kw), client_factory, **fetch_kw)


def fetch_candidates(spark: SparkSession, base_dir: str, max_level: int = 61) -> DataFrame:
    """Candidates straight from the usable responses of the fetch log."""
    fields = ["character_level", "character_name"]
    usable = first_usable(_fetches(spark, base_dir))
    asked = ["request_date", "asked_page"]  # a body may hold a page number of its own
    decoded = decode_text(usable.withColumnRenamed("page", "asked_page"), F.col("body"), fields, keep=asked)
    rows = E.explode_entries(decoded, fields, keep=asked)
    return (rows.where((F.col("character_level") <= F.lit(max_level)) & has_length(F.col("character_name"), 2))
            .select("request_date", F.col("asked_page").alias("page"), F.col("character_level").alias("level"),
                    F.col("character_name").alias("name")))


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs

_FETCH_LISTS = (
    "WITH f AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"
    " AND json_type(body, '$.ranking') = 'ARRAY' THEN CAST(json_array_length(body, '$.ranking') AS INTEGER) END"
    " AS list_len FROM api_fetches)\n")
FETCH_STATUS_COUNTS_SQL = (
    "SELECT request_date, status, count(*) AS requests, count(DISTINCT page) AS pages,"
    " count(*) FILTER (WHERE attempt > 1) AS retries FROM api_fetches GROUP BY request_date, status")
PLAN_REQUESTS_SQL = _FETCH_LISTS + (
    ", d AS (SELECT DISTINCT request_date FROM f), p AS (SELECT CAST(range AS INTEGER) AS page FROM range(330050, 353000))"
    " SELECT request_date, page, 'https://rank-api.example.test/v1/ranking/overall?date=' || request_date"
    " || '&page=' || page AS url FROM d, p WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.request_date = d.request_date"
    " AND f.page = p.page AND f.list_len IS NOT NULL)")
PENDING_PAGES_SQL = _FETCH_LISTS + (
    "SELECT request_date, page, attempts, last_status, last_requested_at FROM ("
    " SELECT request_date, page, count(*) OVER w AS attempts, count(list_len) OVER w AS usable,"
    " status AS last_status, requested_at AS last_requested_at,"
    " row_number() OVER (PARTITION BY request_date, page ORDER BY attempt DESC, request_id DESC) AS rn"
    " FROM f WINDOW w AS (PARTITION BY request_date, page)) t WHERE rn = 1 AND usable = 0")
RESOLVE_FETCHES_SQL = _FETCH_LISTS + (
    ", g AS (SELECT request_date, page, count(*) AS attempts, bool_or(list_len IS NOT NULL) AS ok,"
    " bool_or(status = 200) AS any_200,"
    " arg_max(status, (attempt, request_id)) AS last_status,"
    " arg_min(list_len, (attempt, request_id)) FILTER (WHERE list_len IS NOT NULL) AS entries,"
    " min(attempt) FILTER (WHERE list_len IS NOT NULL) AS first_ok_attempt FROM f GROUP BY request_date, page)\n"
    "SELECT request_date, page, attempts, CASE WHEN ok THEN 'ok' WHEN any_200 THEN 'no_ranking'"
    " WHEN last_status IS NOT NULL AND last_status <> 429 AND NOT (last_status BETWEEN 500 AND 599) THEN 'rejected'"
    " ELSE 'failed' END AS outcome, entries, first_ok_attempt FROM g")
FETCH_CANDIDATES_SQL = _FETCH_LISTS + (
    ", u AS (SELECT request_date, page, arg_min(body, (attempt, request_id)) AS body FROM f"
    " WHERE list_len IS NOT NULL GROUP BY request_date, page),"
    " e AS (SELECT request_date, page, x.e FROM u, UNNEST(CAST(json_extract(body, '$.ranking') AS JSON[])) AS x(e)"
    " WHERE json_type(x.e) = 'OBJECT'),"
    " t AS (SELECT request_date, page,"
    " CASE WHEN json_type(e, '$.character_level') IN ('UBIGINT', 'BIGINT')"
    " THEN TRY_CAST(json_extract(e, '$.character_level') AS INTEGER) END AS level,"
    " CASE WHEN json_type(e, '$.character_name') = 'VARCHAR' THEN json_extract_string(e, '$.character_name') END AS name"
    " FROM e)\n"
    "SELECT request_date, page, level, name FROM t WHERE level <= 61 AND length(name) = 2")
