"""Score reports: bins, histograms, cohort summaries, quantiles, extremes and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from namehunt.functions.hashing import sample_order_key
from namehunt.functions.scores import is_usable_score, score_bin, score_range_label
from namehunt.operators.scoring import materialize

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def with_bins(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Add ``bin`` and ``score_range``; both null where the score has no bin."""
    b = score_bin(F.col(score_col))
    return df.withColumn("bin", b).withColumn("score_range", score_range_label(F.col("bin")))


def histogram(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Rows per non-empty bin, highest bin first; rows without a bin count nowhere."""
    counts = (df.select(score_bin(F.col(score_col)).alias("bin")).where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("entries")))
    return (counts.select("bin", score_range_label(F.col("bin")).alias("score_range"), "entries")
            .orderBy(F.desc("bin")))


def cohort_histograms(df: DataFrame, cohort_col: str = "cohort", score_col: str = "score",
                      with_labels: bool = True) -> DataFrame:
    """Rows per (cohort, non-empty bin) and each bin's share of its cohort's binned rows.

    The share is taken over the aggregated counts, at most twenty rows per
    cohort, so the window never sees the input rows.
    """
    counts = (df.select(F.col(cohort_col).alias("cohort"), score_bin(F.col(score_col)).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("cohort", "bin").agg(F.count(F.lit(1)).alias("entries")))
    share = F.col("entries") / F.sum("entries").over(Window.partitionBy("cohort"))
    cols = ["cohort", "bin"]
    if with_labels:
        cols.append(score_range_label(F.col("bin")).alias("score_range"))
    return (counts.select(*cols, "entries", share.alias("share"))
            .orderBy("cohort", F.desc("bin")))


def cohort_summary(df: DataFrame) -> DataFrame:
    """Per cohort: rows, usable scores, distinct names, mean and shares of positive and top scores."""
    usable = is_usable_score(F.col("score"))
    s = F.when(usable, F.col("score"))
    scored = F.count(s)
    return (df.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("rows"), scored.alias("scored"),
                 F.countDistinct("name").alias("names"), F.avg(s).alias("mean_score"),
                 (F.count(F.when(s > 0, 1)) / F.when(scored > 0, scored)).alias("positive_share"),
                 (F.count(F.when(s >= 0.95, 1)) / F.when(scored > 0, scored)).alias("top_share")))


def score_quantiles(df: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of usable scores per cohort.

    ``percentile_approx`` keeps a mergeable summary per task with rank error at
    most ``1/accuracy`` of the cohort's rows, so no cohort is ever gathered.
    """
    qs = F.percentile_approx(F.col("score"), F.array(*[F.lit(q) for q in quantiles]), accuracy)
    per = df.where(is_usable_score(F.col("score"))).groupBy("cohort").agg(qs.alias("_v"))
    return per.select("cohort", F.posexplode("_v").alias("_i", "score")).select(
        "cohort", F.get(F.array(*[F.lit(q) for q in quantiles]), F.col("_i")).alias("q"), "score")


def filter_score(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Rows scoring at least ``threshold``; null and NaN fail (Spark orders NaN above all)."""
    return df.where((F.col("score") >= F.lit(threshold)) & ~F.isnan(F.col("score")))


def seeded_sample(df: DataFrame, n: int = 50, seed: int = 42, key_cols: tuple[str, ...] = ("page", "level", "name"),
                  strict: bool = False) -> DataFrame:
    """A repeatable sample of ``n`` rows: the smallest by a seeded MD5 of the row key.

    Planned as a top-k, so each task keeps only its ``n`` best rows.  Returns
    every row when fewer exist, or fails when ``strict``.
    """
    key = sample_order_key(seed, *[F.col(c) for c in key_cols])
    out = df.orderBy(key, *[F.asc(c) for c in key_cols]).limit(n)
    if strict:
        have = out.count()
        if have < n:
            raise ValueError(f"sample needs {n} rows, found {have}")
    return out


def score_extremes(df: DataFrame, k: int = 11) -> DataFrame:
    """The ``k`` highest and ``k`` lowest distinct (name, score) pairs with their rank."""
    pairs = df.where(F.col("name").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")) \
        .select("name", "score").distinct()
    high = pairs.orderBy(F.desc("score"), F.asc("name")).limit(k).withColumn("side", F.lit("high"))
    low = pairs.orderBy(F.asc("score"), F.asc("name")).limit(k).withColumn("side", F.lit("low"))
    both = high.unionByName(low)
    order = F.when(F.col("side") == "high", -F.col("score")).otherwise(F.col("score"))
    rank = F.row_number().over(Window.partitionBy("side").orderBy(order, F.asc("name")))
    return both.select("side", rank.cast("int").alias("rank"), "name", "score")


def compare_cohorts(exports: DataFrame, blocks: int = 1000) -> DataFrame:
    """For each two cohorts, how often a score of the first beats one of the second, and their largest gap.

    Equal (cohort, name, score) rows count once.  Scores are counted by value, and
    running counts are worked out in blocks of values, so no task sorts all scores.
    """
    score = F.col("score") + F.lit(0.0)  # -0.0 becomes 0.0
    usable = exports.where("cohort IS NOT NULL AND name IS NOT NULL AND NOT isnan(score) AND score BETWEEN -1 AND 1")
    counts = materialize(usable.select("cohort", "name", score.alias("score")).distinct().groupBy("cohort", "score").agg(
        F.count("*").alias("n")).withColumn("block", F.floor((F.col("score") + 1) * blocks)))
    totals = counts.groupBy("cohort").agg(F.sum("n").alias("total"))
    pairs = totals.select(F.col("cohort").alias("cohort_a"), F.col("total").alias("scores_a")).join(
        totals.select(F.col("cohort").alias("cohort_b"), F.col("total").alias("scores_b")),
        F.col("cohort_a") < F.col("cohort_b"))
    # Every score of either cohort, with how many of both are at or below it.
    own = lambda side: F.when(F.col("cohort") == F.col(side), F.col("n")).otherwise(0)
    either = pairs.select("*", F.explode(F.array("cohort_a", "cohort_b")).alias("cohort"))
    both = counts.join(either, "cohort").groupBy(
        "cohort_a", "cohort_b", "scores_a", "scores_b", "block", "score").agg(
        F.sum(own("cohort_a")).alias("a"), F.sum(own("cohort_b")).alias("b"))
    pair = ["cohort_a", "cohort_b"]
    before = Window.partitionBy(*pair).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy(*pair, "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        *pair, "block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    inside = Window.partitionBy(*pair, "block").orderBy("score")
    below = both.join(earlier, [*pair, "block"]).select(
        *pair, "scores_a", "scores_b", "a", "b",
        *((F.col(f"{c}_before") + F.sum(c).over(inside)).alias(f"{c}_below") for c in "ab"))
    wins = F.sum(F.col("a") * (F.col("b_below") - F.col("b") / 2)) / (F.col("scores_a") * F.col("scores_b"))
    gap = F.max(F.abs(F.col("a_below") / F.col("scores_a") - F.col("b_below") / F.col("scores_b")))
    return below.groupBy(*pair, "scores_a", "scores_b").agg(wins.alias("higher_share"), gap.alias("max_gap"))
