"""Learned operators by held-out accuracy, and nearest neighbours by recall, over small made-up tables."""

import random
import tracemalloc

import numpy as np
import pytest

from namehunt.llm.language_mixture import UNKNOWN, choose_languages, identify_languages, proportions
from namehunt.llm.toxicity import GRAM_BITS, score_texts, score_toxicity
from namehunt.llm.vector_search import nearest, nearest_cells
from pyspark.sql import functions as F

#: Made-up syllables; no real language or insult.
LANGUAGES = {"aa": ["ba", "lo", "ri", "sun"], "bb": ["kez", "tov", "gra", "ix"], "cc": ["ñu", "éo", "mua", "pli"]}


def prose(draw, lang, words):
    return " ".join("".join(draw.choices(LANGUAGES[lang], k=draw.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_documents(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw, lang, draw.randint(5, 80)), lang) for i, lang in enumerate(draw.choices(list(LANGUAGES), k=600))]
    rows += [(1000, None, "aa"), (1001, "12 34 !!", "aa"), (1002, prose(draw, "bb", 5000), None),
             (1003, f"{prose(draw, 'aa', 120)} {prose(draw, 'cc', 60)}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.languages for r in identify_languages(docs).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:600]]) > 0.98
    assert (found[1000].lang_pred, found[1001].lang_pred, found[1001].score) == (UNKNOWN, UNKNOWN, 0.0)
    assert found[1002].lang_pred == "bb"
    assert set(found[1003].proportions) == {"aa", "cc"} and 0.5 < found[1003].score < 0.8
    assert identify_languages(docs.where("lang IS NULL")).first().languages.lang_pred == UNKNOWN


def test_proportions_recover_a_mixture():
    draw = np.random.default_rng(1)
    languages = draw.dirichlet(np.ones(50) * 0.2, 3)
    seen = draw.choice(50, 4000, p=0.7 * languages[0] + 0.3 * languages[2])
    shares, _ = proportions(languages[:, seen] + 1e-12)
    assert np.abs(shares - [0.7, 0, 0.3]).max() < 0.05
    assert set(choose_languages(languages[:, seen] + 1e-12, 0)) == {0, 2}


@pytest.fixture(scope="module")
def labelled(spark):
    """Toxic documents hold words on two made-up stems with changing endings."""
    draw, rows, labels = random.Random(4), [], []
    for i in range(900):
        words = prose(draw, draw.choice(list(LANGUAGES)), draw.randint(10, 150)).split()
        toxic = i % 4 == 0
        for _ in range(draw.randint(1, 4) * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["zwurk", "vhemp"]) + "".join(draw.choices("aeiou", k=3)))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(2000, None), (2001, ""), (2002, prose(draw, "aa", 20_000)), (2003, "Zwurkish")]
    return (spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own")),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_toxicity_of_unseen_endings(labelled):
    docs, labels = labelled
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    right = [(scores[r.doc_id] >= 0.5) == (r.toxic == 1) for r in labels.collect() if r.doc_id % 3 == 0]
    assert np.mean(right) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[2001] < 0.5 and scores[2000] == scores[2001] and scores[2003] > 0.5


def test_toxicity_without_labels_finds_nothing(labelled):
    docs, labels = labelled
    assert score_toxicity(docs, labels.where("false")).agg(F.max("score")).first()[0] < 0.5
    assert score_toxicity(docs.where("false"), labels).count() == 0


def test_scoring_many_texts_takes_little_memory():
    draw, table = random.Random(6), np.random.default_rng(6).normal(0, 1, 1 << GRAM_BITS).astype(np.float32)
    texts = [prose(draw, "aa", draw.randint(0, 400)) for _ in range(2000)]
    tracemalloc.start()
    try:
        scores = np.concatenate(list(score_texts(texts, table, 0.5)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 24 << 20
    alone = [next(score_texts([text], table, 0.5))[0] for text in texts[:200]]
    assert len(scores) == len(texts) and np.allclose(scores[:200], alone, rtol=0, atol=1e-9)


def test_any_number_of_languages_can_be_learned(spark):
    # Made up: 201 languages, each with letters of its own.
    rows = [(i, " ".join(chr(0x4E00 + 9 * (i % 201) + (i + k) % 9) * 2 for k in range(30)), f"l{i % 201}") for i in range(1608)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sum(r.languages.lang_pred == r.lang for r in found) >= 0.99 * len(found)


def test_proportions_match_a_search_over_all_mixtures():
    likelihoods, counts = np.array([[0.5, 0.3, 0.2], [0.1, 0.2, 0.7]]), np.array([30, 20, 40])
    shares, total = proportions(likelihoods, counts)
    tried = np.linspace(0, 1, 2001)[:, None]
    sums = np.log(tried * likelihoods[0] + (1 - tried) * likelihoods[1]) @ counts
    assert abs(shares[0] - tried[sums.argmax(), 0]) < 0.01 and abs(total - sums.max()) < 0.01


def test_cells_come_in_order_of_summed_distance():
    draw = np.random.default_rng(2)
    first, second, sizes = draw.random(7), draw.random(5), draw.integers(0, 4, (7, 5))
    cells = nearest_cells(first, second, sizes, sizes.sum())
    sums = [first[i] + second[j] for i, j in cells]
    assert sums == sorted(sums) and len(cells) == (sizes > 0).sum()


def test_neighbours_have_high_recall_and_exact_scores(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    vectors = (centres[draw.integers(0, 30, 3000)] + 0.3 * draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:900] = vectors[100]  # one vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0]), (5200, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = []
    for query in range(0, 3000, 50):
        scores = np.round(exact @ exact[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        assert len(found[query]) == 5
        assert all(abs(scores[i] - score) < 1e-9 for i, score in found[query])
        hits += [i in {v for v, _ in found[query]} for i in best]
    assert set(found) == set(range(0, 3000, 50)) and np.mean(hits) >= 0.9


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest(table.where("false"), F.lit(True)).count() == 0
