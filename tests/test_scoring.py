"""Scoring: classifier calls, the sign rule, join multiplicities and the stand-in's two forms."""

import os

import pytest
from pyspark.sql import functions as F

from namehunt.operators import scoring as S


class CountingClassifier:
    """Stand-in scorer that records each text it sees in a shared folder."""

    def __init__(self, log_dir):
        self.log_dir = log_dir
        open(os.path.join(log_dir, f"load-{os.getpid()}-{id(self)}"), "w").close()

    def predict(self, texts):
        with open(os.path.join(self.log_dir, f"seen-{os.getpid()}-{id(self)}"), "a", encoding="utf-8") as f:
            for t in texts:
                f.write(t.replace("\n", "\\n") + "\n")
        return S.HashClassifier().predict(texts)


class Failing:
    def predict(self, texts):
        raise RuntimeError("model failed")


def rows(spark):
    data = [(1, 10, "가나"), (1, 11, "가나"), (2, 12, "가나"), (3, 13, "다라"), (4, 14, None), (5, 15, "a\n")]
    return spark.createDataFrame(data, "page int, level int, name string")


def test_each_distinct_name_scored_once(spark, scratch):
    def factory():
        return CountingClassifier(scratch)

    out = S.name_scores(rows(spark), factory, partitions=4).collect()
    seen = []
    for f in os.listdir(scratch):
        if f.startswith("seen-"):
            seen += open(os.path.join(scratch, f), encoding="utf-8").read().splitlines()
    assert sorted(seen) == sorted(["가나", "다라", "a\\n"])
    loads = [f for f in os.listdir(scratch) if f.startswith("load-")]
    assert 1 <= len(loads) <= 3
    assert {r.name for r in out} == {"가나", "다라", "a\n"}


def test_python_and_jvm_stand_in_agree(spark):
    jvm = {r.name: (r.label, r.confidence, r.score) for r in S.name_scores(rows(spark)).collect()}
    py = {r.name: (r.label, r.confidence, r.score) for r in S.name_scores(rows(spark), S.HashClassifier).collect()}
    assert jvm == py
    assert all(0.5 <= c < 1.0 for _, c, _ in jvm.values())


def test_classifier_error_fails_job(spark):
    with pytest.raises(Exception, match="model failed"):
        S.name_scores(rows(spark), Failing, partitions=2).collect()


def test_empty_input(spark):
    empty = rows(spark).where(F.lit(False))
    assert S.name_scores(empty, S.HashClassifier, partitions=2).collect() == []


def test_one_row_per_input_row(spark):
    out = S.score_rows(rows(spark)).collect()
    assert len(out) == 5
    assert len({r.score for r in out if r.name == "가나"}) == 1


def test_scores_in_order(spark):
    out = S.score_rows(rows(spark)).orderBy(*S.by_score()).collect()
    keys = [(-r.score, r.name, r.page, r.level) for r in out]
    assert keys == sorted(keys)


def test_rows_of_a_frequent_name_are_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        name = F.when(F.col("id") % 5 > 0, "가나").otherwise(F.concat(F.lit("n"), F.col("id") % 1000))
        scored = S.score_rows(spark.range(0, 100_000, 1, 8).select("id", name.alias("name")))
        assert len(scored.collect()) == 100_000
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
