"""Every job with a reference SQL statement agrees with DuckDB on the sample tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from namehunt.plans import (
    candidate_jobs, character_jobs, crawl_jobs, entry_reports, fetch_jobs, report_jobs, score_table, topic_jobs,
)

TABLES = ["rank_topic", "api_fetches", "candidate_csv", "cohort_exports"]

CASES = [
    (topic_jobs.decode_pages, topic_jobs.DECODE_PAGES_SQL),
    (topic_jobs.flatten_entries, topic_jobs.FLATTEN_ENTRIES_SQL),
    (topic_jobs.message_roundtrip, topic_jobs.FLATTEN_ENTRIES_SQL),
    (topic_jobs.project_entries, topic_jobs.PROJECT_ENTRIES_ALL_SQL),
    (topic_jobs.limit_pages, topic_jobs.LIMIT_PAGES_SQL),
    (topic_jobs.short_pages, topic_jobs.SHORT_PAGES_SQL),
    (topic_jobs.rank_position_check, topic_jobs.RANK_POSITION_CHECK_SQL),
    (topic_jobs.filter_level, topic_jobs.FILTER_LEVEL_SQL),
    (topic_jobs.filter_name_length, topic_jobs.FILTER_NAME_LENGTH_SQL),
    (topic_jobs.filter_name_pattern, topic_jobs.FILTER_NAME_PATTERN_SQL),
    (topic_jobs.filter_open_syllables, topic_jobs.FILTER_OPEN_SYLLABLES_SQL),
    (topic_jobs.preview_rows, topic_jobs.PREVIEW_ROWS_SQL),
    (topic_jobs.ingest_candidates, topic_jobs.INGEST_CANDIDATES_SQL),
    (crawl_jobs.crawl_coverage, crawl_jobs.CRAWL_COVERAGE_SQL),
    (crawl_jobs.crawl_gaps, crawl_jobs.CRAWL_GAPS_SQL),
    (crawl_jobs.duplicate_messages, crawl_jobs.DUPLICATE_MESSAGES_SQL),
    (crawl_jobs.late_messages, crawl_jobs.LATE_MESSAGES_SQL),
    (crawl_jobs.topic_partition_summary, crawl_jobs.TOPIC_PARTITION_SUMMARY_SQL),
    (crawl_jobs.upsert_page_snapshots, crawl_jobs.UPSERT_PAGE_SNAPSHOTS_SQL),
    (crawl_jobs.upsert_characters, crawl_jobs.UPSERT_CHARACTERS_SQL),
    (crawl_jobs.level_changes, crawl_jobs.LEVEL_CHANGES_SQL),
    (character_jobs.daily_rankings, character_jobs.DAILY_RANKINGS_SQL),
    (character_jobs.release_watch, character_jobs.RELEASE_WATCH_SQL),
    (character_jobs.preferred_candidates, character_jobs.PREFERRED_CANDIDATES_SQL),
    (character_jobs.name_preference, character_jobs.NAME_PREFERENCE_SQL),
    (character_jobs.world_shortlists, character_jobs.WORLD_SHORTLISTS_SQL),
    (entry_reports.top_repeated_names, entry_reports.TOP_REPEATED_NAMES_SQL),
    (entry_reports.approx_name_frequencies, entry_reports.APPROX_NAME_FREQUENCIES_SQL),
    (entry_reports.name_script_counts, entry_reports.NAME_SCRIPT_COUNTS_SQL),
    (entry_reports.name_length_share, entry_reports.NAME_LENGTH_SHARE_SQL),
    (entry_reports.name_length_distribution, entry_reports.NAME_LENGTH_DISTRIBUTION_SQL),
    (entry_reports.level_histogram, entry_reports.LEVEL_HISTOGRAM_SQL),
    (entry_reports.build_cohorts, entry_reports.BUILD_COHORTS_SQL),
    (entry_reports.topic_cohort_histograms, entry_reports.TOPIC_COHORT_HISTOGRAMS_SQL),
    (entry_reports.topic_scored_candidates, entry_reports.TOPIC_SCORED_CANDIDATES_SQL),
    (entry_reports.topic_recommendations, entry_reports.TOPIC_RECOMMENDATIONS_SQL),
    (fetch_jobs.fetch_candidates, fetch_jobs.FETCH_CANDIDATES_SQL),
    (fetch_jobs.pending_pages, fetch_jobs.PENDING_PAGES_SQL),
    (fetch_jobs.plan_requests, fetch_jobs.PLAN_REQUESTS_SQL),
    (fetch_jobs.resolve_fetches, fetch_jobs.RESOLVE_FETCHES_SQL),
    (fetch_jobs.fetch_status_counts, fetch_jobs.FETCH_STATUS_COUNTS_SQL),
    (candidate_jobs.candidate_csv_roundtrip, candidate_jobs.CANDIDATE_CSV_ROUNDTRIP_SQL),
    (candidate_jobs.parse_candidate_csv, candidate_jobs.PARSE_CANDIDATE_CSV_SQL),
    (candidate_jobs.candidate_name_counts, candidate_jobs.CANDIDATE_NAME_COUNTS_SQL),
    (candidate_jobs.fanout_row_count, candidate_jobs.FANOUT_ROW_COUNT_SQL),
    (candidate_jobs.final_consonant_index, candidate_jobs.FINAL_CONSONANT_INDEX_SQL),
    (candidate_jobs.name_scores, candidate_jobs.NAME_SCORES_SQL),
    (candidate_jobs.score_open_syllable_candidates, candidate_jobs.SCORE_OPEN_SYLLABLE_CANDIDATES_SQL),
    (score_table.unscored_names, score_table.UNSCORED_NAMES_SQL),
    (score_table.merge_name_scores, score_table.MERGE_NAME_SCORES_SQL),
    (report_jobs.score_bins, report_jobs.SCORE_BINS_SQL),
    (report_jobs.score_histogram, report_jobs.SCORE_HISTOGRAM_SQL),
    (report_jobs.cohort_histograms, report_jobs.COHORT_HISTOGRAMS_SQL),
    (report_jobs.cohort_score_summary, report_jobs.COHORT_SCORE_SUMMARY_SQL),
    (report_jobs.compare_cohorts, report_jobs.COMPARE_COHORTS_SQL),
    (report_jobs.filter_score, report_jobs.FILTER_SCORE_SQL),
    (report_jobs.recommend_names, report_jobs.RECOMMEND_NAMES_SQL),
    (report_jobs.similar_names, report_jobs.SIMILAR_NAMES_SQL),
    (report_jobs.score_extremes, report_jobs.SCORE_EXTREMES_SQL),
    (report_jobs.cohort_csv_roundtrip, report_jobs.COHORT_CSV_ROUNDTRIP_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert _rows(job(spark, folder).collect()) == _rows(con.sql(sql).fetchall())


def test_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    for job, sql in CASES:
        assert _rows(job(spark, odd).collect()) == _rows(con.sql(sql).fetchall()), job.__name__
