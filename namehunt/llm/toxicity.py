"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt or inflected insult that was never seen shares most of its vectors with
the known one.  The vectors of a few neighbouring words are averaged and go
through a linear softmax.  A document is as toxic as its most toxic passage,
however long the rest of it is.

Training first looks at whole documents and then only at each document's most
toxic passage.  It runs in numpy over a bounded sample of the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from namehunt.llm.byte_text import BATCH_BYTES, LOWER, byte_batches, grams
from namehunt.llm.inputs import read_documents, whole_text
from namehunt.session import ship_package
from namehunt.sources.tables import table_path

#: The training sample: so many documents of each label, none longer than so many characters.
SAMPLE_PER_LABEL, SAMPLE_CHARS = {0: 4000, 1: 2000}, 20_000
#: N-grams of these many bytes, hashed to so many bits, with vectors of so many numbers.
GRAM_SIZES, GRAM_BITS, DIMENSIONS = (3, 4, 5), 18, 8
PASSAGE_WORDS = 6
#: Texts are scored about so many bytes at a time, because their n-grams take about 90 times as much memory.
SCORED_BYTES = 1 << 16

#: 0 for what separates words: white space and common punctuation.
_LETTER = LOWER.copy()
_LETTER[[*range(33), *b'.,;:!?"()[]{}|/', 127]] = 0


def word_grams(texts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch of texts: the hashed n-grams, the word of each, and the first word of each text.

    An n-gram may take in the space on one side of its word, but not two words.
    """
    for data, starts in byte_batches(texts, most):
        data = _LETTER[data]
        inside = data > 0
        begins = inside[1:] & ~inside[:-1]
        words = np.cumsum(np.r_[0, begins]) - 1
        hashes, owners = [], []
        for size in GRAM_SIZES:
            code = grams(data, size, GRAM_BITS)
            whole = np.ones(len(code), bool)
            for k in range(1, size - 1):
                whole &= inside[k:k + len(code)]
            hashes.append(code[whole])
            owners.append(words[1:][:len(code)][whole])
        first = words[np.minimum(starts, len(words)) - 1] + 1
        yield np.concatenate(hashes), np.concatenate(owners), first


@dataclass
class Passages:
    """The passages of a batch of texts, given the first word of each text and the number of words."""

    first: np.ndarray

    def __post_init__(self):
        counts = np.diff(self.first)
        pieces = np.maximum(1, -(-counts // PASSAGE_WORDS))
        self.text_of = np.repeat(np.arange(len(counts)), pieces)
        self.text_first = np.r_[0, np.cumsum(pieces)[:-1]]
        nth = np.arange(len(self.text_of)) - self.text_first[self.text_of]
        self.begin = self.first[:-1][self.text_of] + nth * PASSAGE_WORDS
        self.end = np.minimum(self.begin + PASSAGE_WORDS, self.first[1:][self.text_of])

    def logits(self, word_scores: np.ndarray) -> np.ndarray:
        """The mean score of each passage's words; 0 without words."""
        total = np.zeros(len(word_scores) + 1)
        np.cumsum(word_scores, out=total[1:])
        return (total[self.end] - total[self.begin]) / np.maximum(1, self.end - self.begin)


def _sums(places: np.ndarray, values: np.ndarray, chosen: np.ndarray, length: int, step: int = 1 << 20) -> np.ndarray:
    """Add ``values[chosen]`` up by their ``places``, some at a time to save memory."""
    total = np.zeros(length)
    for at in range(0, len(places), step):
        total += np.bincount(places[at:at + step], values[chosen[at:at + step]], length)
    return total


def _score_words(table: np.ndarray, hashes: np.ndarray, owners: np.ndarray, size: np.ndarray) -> np.ndarray:
    return _sums(owners, table, hashes, len(size)) / np.maximum(1, size)


def score_texts(texts: Iterable[str], table: np.ndarray, bias: float) -> Iterator[np.ndarray]:
    """The probability of the toxic label for each text, in batches."""
    for hashes, owners, first in word_grams(texts, SCORED_BYTES):
        size = np.bincount(owners, minlength=first[-1])
        passages = Passages(first)
        logits = passages.logits(_score_words(table, hashes, owners, size)) + bias
        highest = np.maximum.reduceat(logits, passages.text_first)
        yield 1 / (1 + np.exp(-np.clip(highest, -50, 50)))


def _distinct_words(texts: Iterable[str]) -> tuple[np.ndarray, ...]:
    """The n-grams of the distinct words and their owners and numbers; then all words in order and each text's first.

    Words count as the same when the hashes of their n-grams add up to the same number.
    """
    numbers, hashes, owners, words, firsts = {}, [], [], [], [np.zeros(1, np.int64)]
    for codes, own, first in word_grams(texts):
        sums = np.bincount(own, (codes * np.uint32(0x85EBCA6B)).astype(np.float64), first[-1])
        keys, example, same = np.unique(sums, return_index=True, return_inverse=True)
        known = len(numbers)
        number = np.array([numbers.setdefault(key, len(numbers)) for key in keys.tolist()], np.int32)
        new = np.full(first[-1], -1, np.int32)
        new[example[number >= known]] = number[number >= known]
        kept = new[own] >= 0
        hashes.append(codes[kept])
        owners.append(new[own[kept]])
        words.append(number[same])
        firsts.append(first[1:] + firsts[-1][-1])
    # One after another, so that at most one of them is there twice.
    hashes = np.concatenate(hashes)
    owners = np.concatenate(owners)
    words, firsts = np.concatenate(words), np.concatenate(firsts)
    return hashes, owners, np.bincount(owners, minlength=len(numbers)), words, firsts


def train(texts: list[str], toxic: np.ndarray, steps: int = 50, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax; return each n-gram's score (its vector times the weights) and the bias.

    With one label only, or no text at all, every score is about that label's share; no text counts as clean.
    """
    toxic = np.asarray(toxic, np.float64)
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        return np.zeros(1 << GRAM_BITS), float(np.log(share / (1 - share)))
    hashes, owners, size, words, first = _distinct_words(texts)
    passages, text_words = Passages(first), np.diff(first)
    rng = np.random.default_rng(seed)
    # Parameters and their running first and second moments, for the Adam steps.
    vectors = rng.normal(0, 0.1, (1 << GRAM_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    parameters = [vectors, weights, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        towards = weights[:, 1] - weights[:, 0]
        scores = _score_words(vectors @ towards.astype(np.float32), hashes, owners, size)[words]
        slope = np.zeros(len(words) + 1)
        if step <= steps // 4:
            begin, end = first[:-1], first[1:]
            total = np.zeros(len(scores) + 1)
            np.cumsum(scores, out=total[1:])
            logits = (total[end] - total[begin]) / np.maximum(1, text_words)
            del total
        else:
            logits = passages.logits(scores)
            highest = np.maximum.reduceat(logits, passages.text_first)
            ties = np.flatnonzero(logits == highest[passages.text_of])[::-1]
            most = np.empty(len(highest), np.int64)
            most[passages.text_of[ties]] = ties
            begin, end, logits = passages.begin[most], passages.end[most], logits[most]
        error = 1 / (1 + np.exp(-np.clip(logits + bias[1] - bias[0], -50, 50))) - toxic
        error /= len(error)
        np.add.at(slope, begin, error / np.maximum(1, end - begin))
        np.add.at(slope, end, -error / np.maximum(1, end - begin))
        del scores
        by_word = np.bincount(words, np.cumsum(slope, out=slope)[:-1], len(size)) / np.maximum(1, size)
        by_gram = _sums(hashes, by_word, owners, 1 << GRAM_BITS).astype(np.float32)
        to_weights = vectors.T @ by_gram
        gradients = [by_gram[:, None] * towards.astype(np.float32), np.stack([-to_weights, to_weights], 1),
                     np.array([-error.sum(), error.sum()])]
        for value, gradient, (mean, square) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document is kept for testing and must not be learned from; so are those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """The texts and labels to learn from, chosen by a hash of their ids.  Its size does not grow with the tables."""
    usable = labels.select("doc_id", "toxic").where(~held_out())
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in SAMPLE_PER_LABEL.items()]
    few = F.broadcast(chosen[0].union(chosen[1]).distinct())
    texts = docs.select("doc_id", whole_text("text").alias("text")).join(few, "doc_id")
    return texts.where(F.length("text") <= SAMPLE_CHARS).orderBy("doc_id", "text", "toxic").toPandas()


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score``, from 0 to 1: how likely the whole text carries the toxic label.

    The model learns from the rows of ``docs`` that ``labels`` marks and that are
    not held out.  Null texts count as empty and are scored too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = training_sample(docs, labels)
    table, bias = train(sample["text"].tolist(), sample["toxic"].to_numpy())
    model = spark.sparkContext.broadcast((table.astype(np.float32), bias))

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *score_texts(texts, *model.value)]))

    return docs.withColumn(score, scored(whole_text(text)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    return score_toxicity(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
