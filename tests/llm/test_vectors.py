"""Clusters and codes of vectors against plain versions in Python's own integers, over ties, copies and odd rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from namehunt.llm import centroid_clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def rows(count, size, seed=4):
    """Made up for the tests: vectors around a few centres, with copies, ties and unusable ones."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    vectors = [[float(np.float32(c + draw.gauss(0, 0.3))) for c in draw.choice(centres)] for _ in range(count)]
    vectors += [vectors[0]] * (count // 2) + [[0.0] * size] * 3 + [[draw.choice([-0.25, 0.25])] * size for _ in range(9)]
    odd = [None, [], [None] * size, [float("nan")] + [0.0] * (size - 1), [float("inf")] * size, [1.0] * (size - 1)]
    return [(n * 3, v, draw.choice([0, 1, None]), "own") for n, v in enumerate(vectors + odd)]


def whole(vector):
    return [math.floor(1024 * x) for x in vector]


def usable(vector, size):
    return vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))


def means(vectors, assigned, old):
    moved = []
    for n, centroid in enumerate(old):
        own = [v for v, a in zip(vectors, assigned) if a == n]
        moved.append([sum(x) // len(own) for x in zip(*own)] if own else centroid)
    return moved


@pytest.mark.parametrize("size, count, rounds", [(20, 8, 4), (64, 3, 10), (4, 200, 2)])
def test_clusters_match_plain_k_means(spark, size, count, rounds):
    made = rows(60, size)
    found, centroids = centroid_clustering.cluster_vectors(
        spark.createDataFrame(made, SCHEMA).repartition(3), size=size, count=count, rounds=rounds)
    kept = {i: whole(v) for i, v, *_ in made if usable(v, size)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:count]
    expected = [kept[i] for i in first]
    for _ in range(rounds):
        expected = means([*kept.values()], [nearest(v, expected)[1] for v in kept.values()], expected)
    assert centroids.tolist() == expected
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == {i: nearest(v, expected) for i, v in kept.items()}


@pytest.mark.parametrize("size, entries, rounds", [(16, 8, 4), (4, 256, 2), (64, 20, 1)])
def test_codes_match_plain_quantisation(spark, size, entries, rounds, monkeypatch):
    monkeypatch.setattr(vector_codes, "BRANCH_LEAVES", 5)
    made = rows(60, size)
    found, codebooks = vector_codes.encode_vectors(
        spark.createDataFrame(made, SCHEMA).repartition(3), entries=entries, rounds=rounds, keep=("label",))
    kept = {i: whole(v) for i, v, *_ in made if usable(v, size)}
    width = size // 4
    parts = lambda v: [v[p * width:(p + 1) * width] for p in range(4)]
    expected = [[parts(kept[i])[p] for i in sorted(kept)[:entries]] for p in range(4)]
    for _ in range(rounds):
        for p in range(4):
            own = [parts(v)[p] for v in kept.values()]
            expected[p] = means(own, [nearest(v, expected[p])[1] for v in own], expected[p])
    assert codebooks.tolist() == expected
    best = {i: [nearest(v, book) for v, book in zip(parts(vector), expected)] for i, vector in kept.items()}
    labels = {i: label for i, _, label, _ in made}
    assert {r.vec_id: (list(r.code), r.error, r.label) for r in found.collect()} == {
        i: ([n for _, n in found], sum(d for d, _ in found), labels[i]) for i, found in best.items()}


@pytest.mark.parametrize("largest", [1 << 12, 1 << 26])
def test_shared_distances_are_exact_for_all_sizes_and_orders(largest):
    draw = np.random.default_rng(5)
    parts, entries = draw.integers(-3, 3, (3000, 5)), draw.integers(-3, 3, (40, 5))
    parts[:, 3:] *= largest // 3
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    for order in (np.arange(3000), np.lexsort(parts.T[::-1])):
        found, distance = vector_codes.nearest_entries(parts[order], entries)
        assert (found == distances[order].argmin(1)).all() and (distance == distances[order].min(1)).all()


def test_tables_without_usable_vectors_give_no_rows(spark):
    none = spark.createDataFrame([(1, None, 1, ""), (2, [float("nan")], 1, "")], SCHEMA)
    assert centroid_clustering.cluster_vectors(none)[0].count() == 0
    codes, _ = vector_codes.encode_vectors(none, keep=("label",))
    assert codes.columns == ["vec_id", "code", "error", "label"] and codes.count() == 0


def test_missing_and_repeated_ids(spark):
    made = [(None, [1.0] * 4, 1, ""), (7, [2.0] * 4, 1, ""), (7, [2.0] * 4, 2, ""), (7, [-5.0] * 4, 2, "")]
    clusters, centroids = centroid_clustering.cluster_vectors(spark.createDataFrame(made, SCHEMA), size=4, count=2)
    assert clusters.count() == 4 and len(centroids) == 2
    codes, _ = vector_codes.encode_vectors(spark.createDataFrame(made, SCHEMA), entries=2)
    assert sorted(r.vec_id or 0 for r in codes.collect()) == [0, 7, 7, 7]


def test_components_too_large_for_exact_distances_raise_an_error(spark):
    made = spark.createDataFrame([(1, [1e9] * 4, 1, "")], SCHEMA)
    with pytest.raises(Exception, match="too large for exact distances"):
        centroid_clustering.cluster_vectors(made, size=4)
