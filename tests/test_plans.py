"""Physical plans: messages parsed once, no Python in the native jobs, only needed columns read."""

import os

import pytest

from namehunt.operators import candidates as C
from namehunt.operators import entries as E
from namehunt.operators import scoring as S
from namehunt.plans import crawl_jobs, entry_reports, topic_jobs
from namehunt.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_messages_parsed_once(p):
    """One parser for all messages; three more stand behind a condition, each for a kind of damaged message."""
    assert p.count("from_json(StructField(m,ArrayType(StructType(StructField(page,IntegerType") == 1
    assert p.count("from_json(") == 4 and "CASE WHEN isnull(_p#" in p


def test_ingest_parses_once_without_python(spark, data_dir):
    topic = read_table(spark, os.path.join(data_dir, "sf0.01"), "rank_topic")
    p = plan(E.topic_candidates(topic))
    assert_messages_parsed_once(p)
    assert not any(node in p for node in PYTHON_NODES)
    assert "ReadSchema: struct<value:binary>" in p


@pytest.mark.parametrize("job", [crawl_jobs.crawl_coverage, crawl_jobs.duplicate_messages, topic_jobs.short_pages,
                                 topic_jobs.rank_position_check, entry_reports.approx_distinct_names])
def test_audits_parse_each_message_once(spark, data_dir, job):
    assert_messages_parsed_once(plan(job(spark, os.path.join(data_dir, "sf0.01"))))


def test_open_syllable_filter_is_native(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "candidate_csv")
    p = plan(C.open_syllable_rows(raw))
    assert not any(node in p for node in PYTHON_NODES)


def test_batch_scoring_runs_python_once(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "candidate_csv")
    scored = S.name_scores(raw, S.HashClassifier, checkpoint=False)
    assert plan(scored).count("MapInPandas") == 1
