"""Scoring names with a pluggable classifier.

A classifier maps a batch of texts to ``(label, confidence)`` pairs.  Jobs
score each distinct name once: names are deduplicated with a shuffle that
combines map-side, spread over tasks, scored in Arrow batches with one
classifier built per task, and the scores are checkpointed so that a later
sort or retry never repeats inference.  Scores are then joined back to the
rows on ``name``; adaptive execution splits a skewed name on the row side and
broadcasts the score side only when its measured size allows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from namehunt.functions.hashing import md5_prefix_int
from namehunt.functions.scores import signed_score

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
PREDICTION_SCHEMA = "name string, label string, confidence double"


class Classifier(Protocol):
    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """One ``(label, confidence)`` pair per text, in order."""


ClassifierFactory = Callable[[], Classifier]


def _h(tag: str, text: str) -> int:
    return int(hashlib.md5(f"{tag}:{text}".encode("utf-8")).hexdigest()[:8], 16)


class HashClassifier:
    """Deterministic stand-in for a two-class text model.

    The label is POSITIVE when ``H('label', text)`` is even, and the confidence
    is ``(5000 + H('conf', text) % 5000) / 10000``, never below 0.5 like the
    winning class of a two-class model.  ``H(tag, x)`` is the integer value of
    the first 8 hex digits of ``md5(tag + ':' + x)``.  Its output carries no
    meaning; it lets every job run and be checked without a model.
    """

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        return [(POSITIVE if _h("label", t) % 2 == 0 else NEGATIVE,
                 (5000 + _h("conf", t) % 5000) / 10000.0) for t in texts]

    @staticmethod
    def columns(name: Column) -> tuple[Column, Column]:
        """The same prediction as JVM expressions, so no Python runs."""
        label = F.when(md5_prefix_int("label", name) % 2 == 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
        confidence = (F.lit(5000) + md5_prefix_int("conf", name) % 5000).cast("double") / F.lit(10000.0)
        return label, confidence


def _predict_partitions(factory: ClassifierFactory) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for batch in batches:
            if batch.empty:
                continue
            if model is None:
                model = factory()
            names = batch["name"].tolist()
            preds = model.predict(names)
            if len(preds) != len(names):
                raise ValueError(f"classifier returned {len(preds)} predictions for {len(names)} texts")
            yield pd.DataFrame({"name": names,
                                "label": [p[0] for p in preds],
                                "confidence": [float(p[1]) for p in preds]})
    return run


def predict_names(names: DataFrame, factory: ClassifierFactory | None = None,
                  partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """``name, label, confidence`` for a DataFrame of distinct non-null names.

    Without a factory the stand-in classifier runs as JVM expressions.  With
    one, names are spread over ``partitions`` tasks (default: the cluster's
    parallelism) and scored in Arrow batches; the factory is called once per
    task, on its first non-empty batch, and errors fail the job.
    """
    if factory is None:
        label, confidence = HashClassifier.columns(F.col("name"))
        return names.select("name", label.alias("label"), confidence.alias("confidence"))
    spark = names.sparkSession
    from namehunt.session import ship_package

    ship_package(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    scored = names.repartition(n).mapInPandas(_predict_partitions(factory), PREDICTION_SCHEMA)
    if checkpoint:
        scored = materialize(scored)
    return scored


def distinct_names(rows: DataFrame) -> DataFrame:
    return rows.select("name").where(F.col("name").isNotNull()).distinct()


def name_scores(rows: DataFrame, factory: ClassifierFactory | None = None, **kw) -> DataFrame:
    """One row per distinct non-null name: label, confidence and the signed score."""
    preds = predict_names(distinct_names(rows), factory, **kw)
    return preds.select("name", "label", "confidence",
                        signed_score(F.col("label"), F.col("confidence"), POSITIVE).alias("score"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage after computing ``rows`` exactly once (an eager
    ``checkpoint()`` without caching computes its input twice).  Scoring reads
    its rows twice, distinct names and then the join back, so rows derived
    from decoded messages are materialized once; a lost executor resumes
    from the written table.
    """
    from namehunt.session import run_folder

    spark = rows.sparkSession
    folder = run_folder(spark, "materialized")
    rows.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def score_rows(rows: DataFrame, factory: ClassifierFactory | None = None, **kw) -> DataFrame:
    """Each row with its name's score, one output row per input row with a non-null name.

    The scores are stored first: the join then shuffles both sides itself, which
    lets adaptive execution split the rows of a frequent name.
    """
    scores = materialize(name_scores(rows, factory, checkpoint=False, **kw).select("name", "score"))
    return rows.where(F.col("name").isNotNull()).join(scores, "name", "inner")


def by_score() -> list[Column]:
    """Score descending, ties by name, page and level ascending."""
    return [F.desc("score"), F.asc("name"), F.asc("page"), F.asc("level")]
