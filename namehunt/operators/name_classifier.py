"""A classifier learned from names: which characters, at which places, do preferred names have?

It is a logistic regression.  Both groups of examples weigh the same, however many
names each has.  Names of high-level players are the preferred ones, since those
players have kept theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from namehunt.functions.hangul import code_points
from namehunt.operators.scoring import NEGATIVE, POSITIVE, ClassifierFactory, materialize, predict_names
from namehunt.sources.files import publish, read_current
from namehunt.session import ship_package

#: One row for each character at a place, counted from 0; the row without a character holds the constant.
WEIGHTS = "place int, letter string, weight double"
#: Weight of the penalty on the squared weights.
PENALTY = 0.001


def _placed_letters(name: Column) -> Column:
    return F.transform(code_points(name), lambda letter, place: F.concat(place.cast("string"), F.lit(":"), letter))


def learn_weights(examples: DataFrame, penalty: float = PENALTY) -> DataFrame | None:
    """Weights learned from distinct ``name``s that are ``preferred`` or not; None unless there are both kinds.

    They minimise the mean loss over either kind plus ``penalty`` times the squared
    weights, the constant excepted.  There are as many weights as there are characters
    at each place, so they fit the driver however many names there are.
    """
    spark = examples.sparkSession
    examples = materialize(examples.select("name", F.col("preferred").cast("double").alias("label")).distinct())
    counts = dict(examples.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    share = F.when(F.col("label") == 1.0, 1.0 / counts[1.0]).otherwise(1.0 / counts[0.0])
    rows = examples.select("label", share.alias("share"), _placed_letters(F.col("name")).alias("letters"))
    if rows.where(F.size("letters") > 0).isEmpty():
        return spark.createDataFrame([(None, None, 0.0)], WEIGHTS)
    letters = CountVectorizer(inputCol="letters", outputCol="features", vocabSize=(1 << 31) - 1).fit(rows)
    # Spark halves both the loss, whose weights add up to 2, and the penalty.
    model = LogisticRegression(weightCol="share", regParam=penalty, standardization=False, maxIter=2000,
                               tol=1e-12).fit(letters.transform(rows))
    weights = [(None, None, float(model.intercept))]
    for letter, weight in zip(letters.vocabulary, model.coefficients.toArray().tolist()):
        place, _, character = letter.partition(":")
        weights.append((int(place), character, weight))
    return spark.createDataFrame(weights, WEIGHTS)


class NameClassifier:
    """Tells preferred names (``POSITIVE``) from others by learned weights."""

    def __init__(self, weights: dict[tuple[int | None, str | None], float]):
        self.weights, self.constant = weights, weights[None, None]

    def probabilities(self, names: Sequence[str]) -> np.ndarray:
        known = self.weights.get
        sums = np.array([self.constant + sum(known(at, 0.0) for at in enumerate(name)) for name in names], float)
        return np.exp(-np.logaddexp(0.0, -sums))

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        return [(POSITIVE, p) if p >= 0.5 else (NEGATIVE, 1 - p) for p in self.probabilities(texts).tolist()]


def save_classifier(weights: DataFrame, root: str) -> None:
    publish(weights, root)


def load_classifier(spark: SparkSession, root: str) -> ClassifierFactory:
    """A factory for the classifier stored last at ``root``; its weights are sent to each executor once."""
    stored = read_current(spark, root, WEIGHTS)
    if stored is None:
        raise FileNotFoundError(f"no classifier was stored in {root} yet")
    ship_package(spark)
    weights = spark.sparkContext.broadcast({(r.place, r.letter): r.weight for r in stored.toLocalIterator()})
    return lambda: NameClassifier(weights.value)


def name_probabilities(names: DataFrame, factory: ClassifierFactory) -> DataFrame:
    """The probability that each distinct ``name`` is a preferred one."""
    found = predict_names(names, factory)
    return found.select("name", F.when(F.col("label") == POSITIVE, F.col("confidence")).otherwise(
        1 - F.col("confidence")).alias("probability"))
