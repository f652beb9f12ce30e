"""Score bins, labels and the sign rule of the classifier output."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Inner edges of the twenty 0.1-wide bins over [-1, 1], written as decimals so
#: each literal is the double nearest the printed tenth.
INNER_EDGES = [-0.9, -0.8, -0.7, -0.6, -0.5, -0.4, -0.3, -0.2, -0.1, 0.0,
               0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

#: Bin labels as the published report prints them; the edge at zero reads -0.0.
SCORE_RANGE_LABELS = [
    "(-1.0, -0.9]", "(-0.9, -0.8]", "(-0.8, -0.7]", "(-0.7, -0.6]", "(-0.6, -0.5]",
    "(-0.5, -0.4]", "(-0.4, -0.3]", "(-0.3, -0.2]", "(-0.2, -0.1]", "(-0.1, -0.0]",
    "(-0.0, 0.1]", "(0.1, 0.2]", "(0.2, 0.3]", "(0.3, 0.4]", "(0.4, 0.5]",
    "(0.5, 0.6]", "(0.6, 0.7]", "(0.7, 0.8]", "(0.8, 0.9]", "(0.9, 1.0]",
]


def is_usable_score(score: Column) -> Column:
    """Not null, not NaN and within [-1, 1]."""
    return score.isNotNull() & ~F.isnan(score) & score.between(-1.0, 1.0)


def score_bin(score: Column) -> Column:
    """Number of inner edges strictly below ``score``; null outside [-1, 1] and for NaN.

    Bins are right-closed, the first one also holding -1.  A chain of
    comparisons keeps the expression inside whole-stage code generation.
    """
    expr = F.when(~is_usable_score(score), F.lit(None).cast("int"))
    for i, edge in enumerate(INNER_EDGES):
        expr = expr.when(score <= F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(INNER_EDGES)))


def score_range_label(bin_col: Column) -> Column:
    """The ``(lo, hi]`` label of a bin number, null for a null bin."""
    return F.get(F.array(*[F.lit(s) for s in SCORE_RANGE_LABELS]), bin_col)


def signed_score(label: Column, confidence: Column, positive: str = "POSITIVE") -> Column:
    """Confidence for the positive label, its negative for any other label."""
    return F.when(label == F.lit(positive), confidence).otherwise(-confidence)
