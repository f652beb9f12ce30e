"""CSV round trips, candidate parsing and versioned outputs."""

import os

from pyspark.sql import functions as F

from namehunt.operators.candidates import fanout_size, kept_candidates, name_counts, parse_candidates
from namehunt.plans.candidate_jobs import open_syllable_candidates_job, score_candidates_job
from namehunt.schemas import CANDIDATE_CSV, COHORT_EXPORT
from namehunt.sources.files import current_version, publish, read_csv, read_current, write_csv

# Made-up names for the test, chosen to break naive CSV handling.
ODD_NAMES = ["a\r", "NA", "null", "00", "a,", 'a"', '"q"', "가나", " a ", "a\n", "a\r\nb", "\t", "#c", "", None]


def test_candidate_csv_roundtrip(spark, scratch):
    rows = [(f" {i} ", "61", n) for i, n in enumerate(ODD_NAMES)] + [("page", "level", "name"), (None, None, None)]
    df = spark.createDataFrame(rows, CANDIDATE_CSV)
    folder = publish(df, os.path.join(scratch, "cands"), fmt="csv", options={"header": "false"})
    back = read_csv(spark, folder, CANDIDATE_CSV).collect()

    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_cohort_csv_roundtrip_single_file(spark, scratch):
    rows = [("low", n, 1, 2, s) for n, s in zip(ODD_NAMES, [0.5, float("nan"), None, -1.0, 1.5] * 4)]
    rows.append(("open", "x", None, None, 0.1))
    df = spark.createDataFrame(rows, COHORT_EXPORT)
    folder = publish(df, os.path.join(scratch, "exports"), fmt="csv", options={"header": "true"}, single_file=True)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    back = read_csv(spark, folder, COHORT_EXPORT, header=True).collect()

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_publish_keeps_versions_and_reads_newest(spark, scratch):
    root = os.path.join(scratch, "t")
    publish(spark.createDataFrame([(1,)], "x int"), root)
    second = publish(spark.createDataFrame([(2,)], "x int"), root)
    assert current_version(spark, root) == second
    assert [r.x for r in read_current(spark, root, "x int").collect()] == [2]
    assert len([d for d in os.listdir(root) if d.startswith("v=")]) == 2


def test_parse_candidates(spark):
    rows = [(" 12 ", "61", "가나"), ("12\n", "61", "가나"), ("x", "61", "가나"), ("1", "", "가나"), ("1", "2", None), ("9999999999", "1", "a"),
            ("+3", "-4", "b"), (None, "1", "c"), ("page", "level", "name")]
    got = [tuple(r[:5]) for r in parse_candidates(spark.createDataFrame(rows, CANDIDATE_CSV)).collect()]
    assert got == [(12, 61, "가나", True, None), (None, 61, "가나", False, "page"), (None, 61, "가나", False, "page"), (1, None, "가나", False, "level"),
                   (1, 2, None, False, "name"), (None, 1, "a", False, "page"), (3, -4, "b", True, None),
                   (None, 1, "c", False, "page"), (None, None, "name", False, "page")]


def test_name_counts_and_fanout(spark):
    rows = [("1", "1", "a"), ("1", "1", "a"), ("2", "1", "a"), ("3", "1", "b"), ("x", "1", "c"), ("1", "1", None)]
    kept = kept_candidates(spark.createDataFrame(rows, CANDIDATE_CSV))
    assert sorted(map(tuple, name_counts(kept).collect())) == [("a", 3, 2), ("b", 1, 1)]
    assert tuple(fanout_size(kept).first()) == (4, 2, 10)
    assert kept.where(F.col("name") == "a").count() == 3


def test_reports_keep_odd_names(spark, scratch):
    names = ["b\r", "a\r\nb", "", "x"]
    path = os.path.join(scratch, "in")
    write_csv(spark.createDataFrame([("1", "2", n) for n in names], CANDIDATE_CSV).coalesce(1), path)
    scored = score_candidates_job(spark, path, os.path.join(scratch, "scored"))
    assert sorted(r.name for r in scored.collect()) == sorted(names)
    kept = open_syllable_candidates_job(spark, path, os.path.join(scratch, "open"))
    assert [r.name for r in kept.collect()] == [""]
    report = current_version(spark, os.path.join(scratch, "scored", "csv"))
    assert len([f for f in os.listdir(report) if f.endswith(".csv")]) == 1
