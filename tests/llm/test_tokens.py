"""Tokenizing operators against the libraries they stand for, over plain and odd texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from namehunt.llm import byte_bpe, token_counts, token_files

#: Made up for the tests: pieces that texts are put together from, with all kinds of space, script and token-like text.
PIECES = ["  ", "   ", "a", "the", "ing", " ", "\n", "\t", "é", "ß", "日本", "語", "😀", "́", "▁", "'s", "'", "\x1c", "\x85",
          "\xa0", "<|endoftext|>", "<s>", "<0x0A>", "1", "²", "333", "...", "\r\n", " " * 17, "aaaaaaaa", "\x00", "　", "Ａ"]


def odd_texts(count=300, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14))) for _ in range(count)]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*odd_texts(), None, "", "word " * 60_000, "x" * 3000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("own"))


def test_prefix_counts_match_the_library_at_every_prefix():
    with open(file("piece_bpe_32k.model"), "rb") as model:
        content = model.read()
    steps, library = token_counts.PrefixSteps(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    for text in odd_texts(200):
        counts = np.cumsum(np.frombuffer(steps.of_text(text), np.int8))
        assert counts.tolist() == [len(library.encode(text[:n])) for n in range(1, len(text) + 1)]


def test_budget_questions(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    counted = token_counts.count_prefixes(docs, file("piece_bpe_32k.model"))
    for row in counted.select("text", token_counts.tokens_before("prefix_steps").alias("all"),
                              token_counts.tokens_before("prefix_steps", 5).alias("five"),
                              token_counts.chars_within("prefix_steps", 4).alias("fits")).collect():
        text = row.text or ""
        assert row["all"] == len(library.encode(text)) and row.five == len(library.encode(text[:5]))
        assert len(library.encode(text[:row.fits])) <= 4
        if len(text) < 100:
            assert all(len(library.encode(text[:n])) > 4 for n in range(row.fits + 1, len(text) + 1))


def test_byte_bpe_round_trip_and_ids(docs):
    with open(file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoding = byte_bpe.load_encoding(ranks.read())
    ranks = file("byte_bpe_50k.tiktoken")
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert row.decoded == (row.text or "").encode()
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(row.text or "")


def test_long_texts_are_cut_at_safe_places_only():
    with open(file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoding = byte_bpe.load_encoding(ranks.read())
    for text in odd_texts():
        whole = encoding.encode_ordinary(text)
        for size in (1, 3, 7):
            assert "".join(byte_bpe.parts(text, size)) == text
            assert np.frombuffer(byte_bpe.encode_text(encoding, text, size), "<u4").tolist() == whole


def test_direct_access_to_any_range_of_ids():
    draw = np.random.default_rng(0)
    for count in (0, 1, 511, 512, 513, 3000):
        ids = draw.choice([0, 1, 255, 256, 65535, 65536, 2**32 - 1], count).astype("<u4")
        levels = token_files.pack(ids)
        for _ in range(50):
            start, end = np.sort(draw.integers(0, count + 1, 2))
            assert (token_files.read_ids(levels, start, end) == ids[start:end]).all()


def test_token_files_read_back(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 200)
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs.repartition(5), file("byte_bpe_50k.json"), path, end_id=2)
    library, start = tokenizers.Tokenizer.from_file(file("byte_bpe_50k.json")), 0
    rows = {r.doc_id: r for r in token_files.document_checksums(token_files.read_token_files(spark, path)).collect()}
    for doc in docs.orderBy("doc_id").collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        row = rows[doc.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    ranks = file("byte_bpe_50k.tiktoken")
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0
    assert token_counts.count_prefixes(none, file("piece_bpe_32k.model")).count() == 0
    path = os.path.join(scratch, "none")
    token_files.write_token_files(none, file("byte_bpe_50k.json"), path)
    assert token_files.document_checksums(token_files.read_token_files(spark, path)).count() == 0


def test_digests_of_the_tables(spark, data_dir):
    rows = byte_bpe.roundtrip_digests(spark, os.path.join(data_dir, "sf0.001")).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
