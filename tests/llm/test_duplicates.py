"""Exact and near-duplicate operators against brute force on small made-up tables."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from namehunt.llm import exact_dedup, ngram_join
from namehunt.llm.components import connected_components
from namehunt.llm.exact_dedup import EqualTexts
from namehunt.llm.ngram_join import Similarity, join_similar


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def smallest_reachable(ids, links):
    reach = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    return reach


@pytest.fixture(scope="module")
def texts():
    """Made up: groups of copies with a few changed words, so that chains of links arise, and odd texts."""
    draw, found = random.Random(5), []
    for group in range(6):
        words = [f"w{group}x{i}" for i in range(draw.choice([12, 40, 120]))]
        for _ in range(14):
            own = list(words)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = f"new{draw.randint(0, 5)}"
            found.append(" ".join(own))
        found += [" ".join(words)] * 5
    return [*found, None, "", " \n\t", "one", "ONE", "one two", "One  two", "long " * 30_000, "É", "é"]


@pytest.mark.parametrize("like", [Similarity(words=3, percent=90), Similarity(words=5, percent=80)])
def test_components_match_all_pairs(spark, texts, like):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS row")
    sets = [grams(text, like.words) for text in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs.repartition(7), like).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def near_copies(count):
    """Made up: one text with a few changed words in each copy, so that many pairs are just below 80 %."""
    draw = random.Random(9)
    for number in range(count):
        words = [f"w{i}" for i in range(120)]
        for at in draw.sample(range(0, 120, 8), 3):
            words[at] = f"new{draw.randint(0, 1)}"
        yield number, " ".join(words)


def test_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    compared, verify = [], ngram_join.verified

    def counting(pairs, *rest):
        compared[-1] += pairs.distinct().count()
        return verify(pairs, *rest)

    monkeypatch.setattr(ngram_join, "verified", counting)
    for count in (250, 1000):
        compared.append(0)
        docs = spark.createDataFrame(list(near_copies(count)), "doc_id long, text string").repartition(4)
        found = join_similar(docs).collect()
        texts = [grams(text, 5) for _, text in near_copies(count)]
        if count == 250:
            links = [(a, b) for a, b in combinations(range(count), 2)
                     if 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b])]
            assert {r.doc_id: r.component_id for r in found} == smallest_reachable(range(count), links)
    assert compared[1] <= 6 * compared[0], compared


def test_sets_with_much_in_common_are_paired_about_once(spark, monkeypatch):
    """Made up: copies of a long text with so many changed words that most pairs are just below 80 %."""
    draw, rows = random.Random(3), []
    for number in range(60):
        words = [f"w{i}" for i in range(600)]
        for at in draw.sample(range(0, 600, 8), 18):
            words[at] = f"new{draw.randint(0, 1)}"
        rows.append((number, " ".join(words)))
    paired, verify = [], ngram_join.verified

    def counting(pairs, *rest):
        paired.append((pairs.count(), pairs.distinct().count()))
        return verify(pairs, *rest)

    monkeypatch.setattr(ngram_join, "verified", counting)
    join_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    every, distinct = paired[-1]
    assert 100 < distinct and every <= 1.5 * distinct, paired


def test_sets_meet_only_where_they_can_be_similar(spark, monkeypatch):
    """Made up: each text continues the one before, so they share many n-grams but differ too much in length."""
    texts = [" ".join(f"w{i}" for i in range(count)) for count in (40, 60, 90, 130)]
    met, places = [], ngram_join.meeting_places

    def counting(shared):
        met.append({r.member for r in shared.collect()})
        return places(shared)

    monkeypatch.setattr(ngram_join, "meeting_places", counting)
    # With equal frequencies, n-grams in common are among the first ones too.
    monkeypatch.setattr(ngram_join, "gram_frequencies", lambda *_: np.zeros(1 << ngram_join.FREQUENCY_BITS, np.int64))
    for more, members, linked in ([], 0, {}), ([texts[2] + " end", None, ""], 2, {4: 2}):
        docs = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
        found = {r.doc_id: r.component_id for r in join_similar(docs).collect()}
        assert found == {i: linked.get(i, i) for i in range(len(texts + more))}
        assert len(met[-1]) == members


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x")],
                                 "doc_id long, text string")
    got = sorted((tuple(r) for r in join_similar(docs, Similarity(words=3, percent=90)).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 1, None)], key=str)
    assert join_similar(docs.where("false")).count() == 0


def test_long_chains_have_one_component(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def one_spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equal_texts_by_block_names(spark):
    # Blocks of three characters make several levels of names.
    texts = ["abc" * n for n in (1, 2, 3, 7, 7, 2)] + ["a b", "a \n b", " a b", None, "", " ", "\t", "abcabd", "😀" * 9,
                                                       "😀" * 9, "y" * 50_000, "y" * 50_000]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(5)
    equal = EqualTexts(docs)
    small = EqualTexts(docs.where("length(text) < 100 OR text IS NULL"), block_chars=3)
    for found, those in ((equal, range(len(texts))), (small, range(len(texts) - 2))):
        groups = {}
        for i in those:
            groups.setdefault(one_spaced(texts[i]), []).append(i)
        want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.classes().collect()} == want
        kept = found.distinct()
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_blocks_that_share_a_hash_keep_their_own_names(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "block_hash", lambda block: F.xxhash64(F.char_length(block)))
    texts = ["abc", "abd", "abc", "a", "abcabd", "abdabc", "abcabd", "abcab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.keep_id for r in EqualTexts(docs, block_chars=3).classes().collect()}
    assert found == {i: texts.index(text) for i, text in enumerate(texts)}


def test_equal_rows_keep_one(spark):
    docs = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    equal = EqualTexts(docs)
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in equal.classes().collect()) == [
        (0, 2, False), (0, 2, True), (3, 3, False), (3, 3, False), (3, 3, True)]
    assert equal.distinct().count() == 2
    assert EqualTexts(docs.where("false")).classes().count() == 0
