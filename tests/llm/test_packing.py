"""Packing into sequences against best fit with one piece at a time, and against the library's own ids."""

import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from namehunt.llm import known_pieces, sequence_packing
from tests.llm.test_tokens import odd_texts


def best_fit(lengths, most):
    """The room that is left in each sequence after placing one piece after another."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [n for n, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(most - length)
    return sorted(rooms)


def check_packed(rows, most):
    """No gaps and no overlaps; returns the room that is left in each sequence."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= most
    return sorted(most - sum(length for _, length in pieces) for pieces in sequences.values())


@pytest.mark.parametrize("most, seed", [(5, 1), (16, 2), (33, 3), (64, 4)])
def test_places_are_those_of_best_fit(spark, most, seed):
    draw = random.Random(seed)
    # A third of all pieces has the same length.
    lengths = [draw.randint(1, most) for _ in range(200)] + [max(1, most // 3)] * 100
    pieces = spark.createDataFrame([(n, "own") for n in lengths], "length long, offset string").repartition(4)
    placed = sequence_packing.place_pieces(pieces, most)
    assert placed.columns == ["length", "sequence_id", "offset"]
    rows = placed.collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_packed(rows, most) == best_fit(lengths, most)


def test_documents_come_back_from_their_sequences(spark):
    texts = [*odd_texts(200, seed=3), None, "", "Word " * 5000, "x" * 3000, "same", "same"]
    docs = spark.createDataFrame([(n if n % 7 else None, text, 1) for n, text in enumerate(texts)],
                                 "doc_id long, text string, piece int").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.cut_documents(docs, path, 64, end_id=0)
    placed = sequence_packing.place_pieces(pieces, 64).cache()
    sequences = {r.sequence_id: np.frombuffer(r.token_ids, "<u4")
                 for r in sequence_packing.packed_sequences(placed).collect()}
    assert all(len(ids) <= 64 for ids in sequences.values())
    library = tokenizers.Tokenizer.from_file(path)
    expected = sorted((*library.encode(text or "", add_special_tokens=False).ids, 0) for text in texts)
    rows = placed.drop("token_ids").orderBy(F.col("doc_id"), "piece", "start").collect()
    check_packed(rows, 64)
    own = {}
    for row in rows:
        ids = sequences[row.sequence_id][row.offset:row.offset + row.length].tolist()
        assert row.start == 64 * row.piece
        if row.doc_id is not None:
            own.setdefault(row.doc_id, []).extend(ids)
    by_id = {n: (*library.encode(text or "", add_special_tokens=False).ids, 0) for n, text in enumerate(texts) if n % 7}
    assert {n: tuple(ids) for n, ids in own.items()} == by_id
    assert sum(r.length for r in rows) == sum(map(len, expected))


def test_no_documents_give_no_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sequence_packing.place_pieces(sequence_packing.cut_documents(none, path, 8, 0), 8).count() == 0


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", known_pieces.KnownPieces),
                                        ("word_bpe_49k.json", known_pieces.KnownWords)])
def test_known_pieces_give_the_ids_of_the_library(name, kind, monkeypatch):
    monkeypatch.setattr(kind, "SLOTS", 256)  # so that pieces push each other out
    monkeypatch.setattr(kind, "MOST_IDS", 4000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as vocabulary:
        known = kind(vocabulary.read())
    library = tokenizers.Tokenizer.from_file(path)
    draw = random.Random(8)
    words = ["Word,", "déjà.", "a", "Über***", "don't", "\n\n", "ΑΣ", "x" * 40, "é\n", " ", "\n"]
    texts = [*odd_texts(3000, seed=9), *("".join(draw.choice(words) + " " * draw.randint(0, 2) for _ in range(9))
                                         for _ in range(3000))]
    for text, ids in zip(texts, known.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
