"""The learned classifier against a direct solution, and on names it has not seen."""

import math
import os
import random

import numpy as np
import pytest

from namehunt import jobs
from namehunt.operators import name_classifier as N
from namehunt.operators.scoring import POSITIVE, score_rows
from namehunt.plans.score_table import learn_classifier, merge_scores
from namehunt.schemas import CANDIDATE_CSV, COHORT_EXPORT


def direct_solution(examples, penalty):
    """Newton's method on the same objective, with all features in one dense matrix."""
    features = sorted({at for name, _ in examples for at in enumerate(name)})
    x = np.array([[1.0] + [float(at in set(enumerate(name))) for at in features] for name, _ in examples])
    y = np.array([high for _, high in examples], float)
    share = np.where(y == 1, 1 / y.sum(), 1 / (1 - y).sum())
    ridge, w = np.diag([0.0] + [2 * penalty] * len(features)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (share * p * (1 - p))) @ x + ridge, x.T @ (share * (p - y)) + ridge @ w)
    return dict(zip([(None, None), *features], w))


def test_weights_minimise_the_objective(spark):
    draw = random.Random(3)
    examples = list(dict.fromkeys(("".join(draw.choices("가나다😀b", k=draw.randint(0, 3))), draw.random() < 0.3) for _ in range(90)))
    learned = N.learn_weights(spark.createDataFrame(examples * 2, "name string, preferred boolean"))
    expected = direct_solution(examples, N.PENALTY)
    assert {(r.place, r.letter): r.weight for r in learned.collect()} == pytest.approx(expected, abs=1e-5)


def test_a_planted_preference_is_found_in_new_names(spark, scratch):
    # Made up for the test: high-level players like names that begin with one of five syllables.
    draw, letters = random.Random(5), [chr(0xAC00 + 28 * n) for n in range(40)]
    names = list(dict.fromkeys("".join(draw.choices(letters, k=2)) for _ in range(3000)))
    exports = [("high" if name[0] in letters[:5] or draw.random() < 0.05 else "low", name, 1, 1, 0.5) for name in names]
    root = os.path.join(scratch, "classifier")
    assert learn_classifier(spark.createDataFrame(exports[:1000], COHORT_EXPORT), root)
    new = spark.createDataFrame([(name,) for name in names[1000:]], "name string")
    found = N.name_probabilities(new, N.load_classifier(spark, root)).collect()
    right = [(r.probability >= 0.5) == (r.name[0] in letters[:5]) for r in found]
    assert len(found) == len(names) - 1000 and sum(right) >= 0.95 * len(right)
    scored = score_rows(new, N.load_classifier(spark, root)).collect()
    assert {r.name: r.score > 0 for r in scored} == {r.name: r.probability >= 0.5 for r in found}


def test_one_kind_of_example_teaches_nothing(spark, scratch):
    only_low = spark.createDataFrame([("low", "ab", 1, 1, 0.5), ("high", None, 1, 1, 0.5)], COHORT_EXPORT)
    assert not learn_classifier(only_low, scratch)
    with pytest.raises(FileNotFoundError):
        N.load_classifier(spark, scratch)


def test_unseen_characters_weigh_nothing():
    classifier = N.NameClassifier({(None, None): 1.0, (0, "a"): -3.0})
    assert classifier.probabilities(["", "zz", "az"]) == pytest.approx([1 / (1 + math.exp(-x)) for x in (1, 1, -2)])
    assert classifier.predict(["zz"])[0][0] == POSITIVE


def test_learn_and_score_from_the_command_line(spark, data_dir, scratch):
    tables, to = os.path.join(data_dir, "sf0.01"), lambda name: os.path.join(scratch, name)
    jobs.main(["learn", "--input", tables, "--output", to("classifier")])
    jobs.main(["ingest", "--input", tables, "--output", to("candidates")])
    jobs.main(["score", "--input", to("candidates"), "--output", to("scored"), "--classifier", to("classifier")])
    assert os.path.isdir(to("scored/csv"))


def test_a_second_merge_changes_nothing(spark, scratch):
    raw = spark.createDataFrame([("1", "5", name) for name in ("ab", "cd", "ef")], CANDIDATE_CSV)
    exports = spark.createDataFrame([("low", "ab", 1, 5, 0.25)], COHORT_EXPORT)
    first = merge_scores(raw, exports, scratch).collect()
    assert sorted(merge_scores(raw, exports, scratch).collect()) == sorted(first) and len(first) == 3
