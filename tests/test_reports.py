"""Histograms, summaries, quantiles, samples and extremes on hand-made scores."""

import pytest
from pyspark.sql import functions as F

from namehunt.operators import reports as R
from namehunt.schemas import COHORT_EXPORT

NAN = float("nan")


def exports(spark):
    rows = [("low", "a", 1, 1, 0.96), ("low", "a", 1, 1, 0.96), ("low", "b", 1, 2, 0.95), ("low", "c", 1, 3, 0.9499),
            ("low", "d", 1, 4, NAN), ("low", None, 1, 5, 0.99), ("low", "e", None, None, None), ("low", "f", 2, 1, 1.2),
            ("low", "g", 2, 2, -1.0), ("high", "h", 1, 260, 0.1), ("open", "a", 1, 1, 0.96)]
    return spark.createDataFrame(rows, COHORT_EXPORT)


def test_filter_score(spark):
    got = sorted(map(tuple, R.filter_score(exports(spark).where("cohort = 'low'")).select("name", "score").collect()),
                 key=str)
    assert got == sorted([("a", 0.96), ("a", 0.96), ("b", 0.95), (None, 0.99), ("f", 1.2)], key=str)


def test_histogram_highest_first(spark):
    got = [tuple(r) for r in R.histogram(exports(spark).where("cohort = 'low'")).collect()]
    assert got == [(19, "(0.9, 1.0]", 5), (0, "(-1.0, -0.9]", 1)]


def test_cohort_histograms_shares(spark):
    got = R.cohort_histograms(exports(spark)).collect()
    by = {(r.cohort, r.bin): (r.entries, r.share) for r in got}
    assert by[("low", 19)] == (5, 5 / 6)
    assert by[("high", 10)] == (1, 1.0)
    assert sum(e for (c, _), (e, _) in by.items() if c == "low") == 6


def test_cohort_summary(spark):
    got = {r.cohort: r for r in R.cohort_summary(exports(spark)).collect()}
    low = got["low"]
    assert (low.rows, low.scored, low.names) == (9, 6, 7)
    assert low.top_share == pytest.approx(4 / 6)


@pytest.mark.parametrize("n_rows,expected", [(49, 49), (50, 50), (51, 50)])
def test_sample_size(spark, n_rows, expected):
    df = spark.range(n_rows).select(F.col("id").cast("int").alias("page"), F.lit(1).alias("level"),
                                    F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    assert R.seeded_sample(df, 50).count() == expected


def test_sample_strict_and_repeatable(spark):
    df = spark.range(49).select(F.col("id").cast("int").alias("page"), F.lit(1).alias("level"), F.lit("x").alias("name"))
    with pytest.raises(ValueError):
        R.seeded_sample(df, 50, strict=True)
    big = spark.range(500).select(F.col("id").cast("int").alias("page"), F.lit(1).alias("level"),
                                  F.lit("x").alias("name"))
    first = [r.page for r in R.seeded_sample(big.repartition(7), 50).collect()]
    second = [r.page for r in R.seeded_sample(big.repartition(3), 50).collect()]
    assert first == second


def test_quantiles_within_rank_error(spark):
    scores = [((i * 37) % 1000) / 1000.0 - 0.5 for i in range(1000)] + [NAN, None, 2.0]
    df = spark.createDataFrame([("low", "n", 1, 1, s) for s in scores], COHORT_EXPORT)
    usable = sorted(s for s in scores if s is not None and s == s and -1 <= s <= 1)
    n = len(usable)
    for r in R.score_quantiles(df).collect():
        below = sum(1 for s in usable if s < r.score)
        at_or_below = sum(1 for s in usable if s <= r.score)
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n


def test_extremes(spark):
    got = [tuple(r) for r in R.score_extremes(exports(spark).where("cohort = 'low'"), k=2).orderBy("side", "rank").collect()]
    assert got == [("high", 1, "f", 1.2), ("high", 2, "a", 0.96), ("low", 1, "g", -1.0), ("low", 2, "c", 0.9499)]
