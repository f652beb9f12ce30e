"""Late records against a brute-force scan, and keyed merges run in steps."""

import datetime as dt
import os

from pyspark.sql import functions as F

from namehunt.operators import merge
from namehunt.plans import crawl_jobs as C
from namehunt.plans.character_jobs import daily_rankings, write_daily_rankings
from namehunt.plans.entry_reports import approx_distinct_names
from namehunt.schemas import TOPIC_RECORD


def records(spark, stamps):
    base = dt.datetime(2024, 3, 1)
    rows = [(None, None, "t", p, o, base + dt.timedelta(seconds=s), 0) for p, o, s in stamps]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_late_records_match_brute_force(spark):
    stamps = [(p, o, (o * 7919 + p * 13) % 97 - (40 if o % 11 == 0 else 0)) for p in range(3) for o in range(60)]
    df = records(spark, stamps)
    got = {(r.partition, r.offset): r.behind_us for r in C.late_records(df, block=8).collect()}
    want = {}
    for p, o, s in stamps:
        earlier = [s2 for p2, o2, s2 in stamps if p2 == p and o2 < o]
        if earlier and max(earlier) > s:
            want[(p, o)] = (max(earlier) - s) * 1_000_000
    assert got == want
    assert got == {(r.partition, r.offset): r.behind_us for r in C.late_records(df, block=1 << 20).collect()}


def _topic_rows(spark, data_dir):
    from namehunt.sources.tables import read_table

    return read_table(spark, os.path.join(data_dir, "sf0.01"), "rank_topic")


def test_snapshot_merge_in_steps_equals_one_pass(spark, data_dir, scratch):
    topic = _topic_rows(spark, data_dir)
    once = C.snapshot_rows(C.merge_page_snapshots(topic, os.path.join(scratch, "a")))
    root = os.path.join(scratch, "b")
    C.merge_page_snapshots(topic.where(F.col("offset") < 10), root)
    C.merge_page_snapshots(topic, root)
    stepped = C.merge_page_snapshots(topic, root)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, C.snapshot_rows(stepped).collect()), key=str)


def test_character_merge_in_steps_equals_one_pass(spark, data_dir, scratch):
    topic = _topic_rows(spark, data_dir)
    once = C.character_rows(C.merge_characters(topic, os.path.join(scratch, "a")))
    root = os.path.join(scratch, "b")
    C.merge_characters(topic.where(F.col("partition") < 3), root)
    C.merge_characters(topic.where(F.col("offset") < 20), root)
    stepped = C.character_rows(C.merge_characters(topic, root))
    again = C.character_rows(C.merge_characters(topic, root))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, stepped.collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, stepped.collect()), key=str)


def test_records_that_arrive_during_a_merge_are_left_for_the_next(spark, data_dir, scratch, monkeypatch):
    topic = _topic_rows(spark, data_dir)
    once = C.snapshot_rows(C.merge_page_snapshots(topic, os.path.join(scratch, "a")))
    root, stored = os.path.join(scratch, "b"), merge.materialize
    # The partitions' ends are read first; here five more records arrive in each after that.
    monkeypatch.setattr(merge, "materialize", lambda ends: stored(ends.withColumn("max_offset", F.col("max_offset") - 5)))
    first = C.snapshot_rows(C.merge_page_snapshots(topic, root))
    monkeypatch.undo()
    assert first.agg(F.sum("copies")).first()[0] < once.agg(F.sum("copies")).first()[0]
    second = C.snapshot_rows(C.merge_page_snapshots(topic, root))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)


def test_rankings_of_one_date_leave_the_others(spark, data_dir, scratch):
    topic = _topic_rows(spark, data_dir)
    path = os.path.join(scratch, "rankings")
    before = {tuple(r) for r in write_daily_rankings(topic, path).collect()}
    date, page = min(r[:2] for r in before)
    one_page = topic.where(F.col("value").cast("string").contains(f'"page": {page},'))
    again = write_daily_rankings(one_page, path, date).collect()
    assert {tuple(r) for r in again if r.crawl_date != date} == {r for r in before if r[0] != date}
    assert {r.page for r in again if r.crawl_date == date} == {page} < {r[1] for r in before if r[0] == date}


def test_distinct_names_are_within_the_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r[0]: r[1] for r in daily_rankings(spark, folder).groupBy("crawl_date").agg(
        F.countDistinct("character_name")).collect()}
    for row in approx_distinct_names(spark, folder).collect():
        assert abs(row.approx_names - exact[row.crawl_date]) <= 0.05 * exact[row.crawl_date] + 1
