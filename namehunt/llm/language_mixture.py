"""Which languages a text is written in, and in what proportions.

Each language is a distribution of n-grams.  A text is taken as a mixture of
languages, and expectation-maximisation finds the proportions that make its
n-grams likeliest.  Its set of languages starts with the best single one and
grows as long as one more language raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.llm.byte_text import LOWER, byte_batches, grams
from namehunt.llm.inputs import read_documents, small_side, whole_text, written
from namehunt.session import ship_package

GRAM_SIZE, GRAM_BITS = 3, 16
#: Learned from about so many documents of each language, none longer than so many characters.
SAMPLE_PER_LANGUAGE, SAMPLE_CHARS = 800, 20_000
#: A further language must raise the log-likelihood by this many times the logarithm of the number of n-grams.
PENALTY = 6.0
UNKNOWN = "und"

PREDICTION = "lang_pred string, score double, proportions map<string, double>"


def gram_ranges(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of a batch of texts, and where those of each text begin and end."""
    for data, starts in byte_batches(texts):
        begin = starts[:-1] - 1
        yield grams(LOWER[data], GRAM_SIZE, GRAM_BITS), begin, np.maximum(begin, starts[1:] - GRAM_SIZE + 1)


def learn_languages(texts: Iterable[str], langs: Iterable[str]) -> dict[str, np.ndarray]:
    """Probability of each n-gram in each language."""
    counts, langs = {}, iter(langs)
    for codes, begin, end in gram_ranges(texts):
        for a, b in zip(begin, end):
            own = counts.setdefault(next(langs), np.full(1 << GRAM_BITS, 0.01))
            own += np.bincount(codes[a:b], minlength=len(own))
    return {lang: own / own.sum() for lang, own in sorted(counts.items())}


def proportions(likelihoods: np.ndarray, counts: np.ndarray | None = None,
                steps: int = 60) -> tuple[np.ndarray, float]:
    """The mixture of the rows that makes the columns likeliest, and its log-likelihood.

    ``counts`` says how often each column was met, by default once.
    """
    counts = np.ones(likelihoods.shape[1]) if counts is None else counts
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(steps):
        before, parts = shares, shares[:, None] * likelihoods
        shares = (parts / parts.sum(0)) @ counts / counts.sum()
        if np.abs(shares - before).max() < 1e-4:
            break
    return shares, float(np.log(shares @ likelihoods) @ counts)


def choose_languages(likelihoods: np.ndarray, first: int, counts: np.ndarray | None = None) -> dict[int, float]:
    """Add languages to the ``first`` one while each is worth the penalty; return the proportions."""
    counts = np.ones(likelihoods.shape[1]) if counts is None else counts
    chosen, shares, total = [first], np.ones(1), float(np.log(likelihoods[first]) @ counts)
    size = counts.sum()
    penalty = PENALTY * np.log(size + 1)
    while len(chosen) < len(likelihoods):
        # No mixture gains more than the logarithm of the largest mean ratio for each n-gram.
        gains = size * np.log((likelihoods / (shares @ likelihoods[chosen])) @ counts / size)
        trials = [(*proportions(likelihoods[[*chosen, other]], counts), other)
                  for other in np.flatnonzero(gains > penalty) if other not in chosen]
        if not trials:
            break
        new_shares, new_total, other = max(trials, key=lambda t: t[1])
        if new_total - total <= penalty:
            break
        chosen, shares, total = [*chosen, other], new_shares, new_total
    return dict(zip(chosen, shares))


def predict(texts: list[str], model: dict[str, np.ndarray]) -> Iterator[tuple[str, float, dict[str, float]]]:
    """The main language of each text, its share, and the shares of all its languages."""
    langs, table = list(model), np.array(list(model.values()))
    letters, logarithms = iter(texts), np.log(table)
    for codes, begin, end in gram_ranges(texts):
        for a, b in zip(begin, end):
            if not any(map(str.isalpha, next(letters))) or not langs:
                yield UNKNOWN, 0.0, {}
                continue
            # However long a text is, it has at most 2 ** GRAM_BITS different n-grams.
            own, counts = np.unique(codes[a:b], return_counts=True)
            shares = choose_languages(table[:, own], int((logarithms[:, own] @ counts).argmax()), counts)
            main = max(shares, key=lambda i: shares[i])
            yield langs[main], min(1.0, float(shares[main])), {langs[i]: float(s) for i, s in shares.items()}


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a document is kept for testing and must not be learned from; so are those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def training_sample(docs: DataFrame) -> pd.DataFrame:
    """About as many documents of each language, chosen by a hash of their ids."""
    usable = docs.where(F.col("lang").isNotNull() & ~held_out())
    rates = usable.groupBy("lang").agg((SAMPLE_PER_LANGUAGE / F.count("*")).alias("rate"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < F.col("rate") * (1 << 20)
    texts = usable.join(small_side(written(rates, "language-rates")), "lang").where(drawn).select("text", "lang").where(F.length("text").between(1, SAMPLE_CHARS))
    return texts.orderBy("lang", "text").toPandas()


def identify_languages(docs: DataFrame, text: str = "text", prediction: str = "languages") -> DataFrame:
    """Add a struct with the main language of each whole text, its share, and all proportions.

    The languages are learned from the rows with a ``lang`` that are not held out.
    A null text, or one without a letter, is of unknown language with score 0.  Texts are
    read whole; long ones take no more memory than their different n-grams.  What is
    learned takes half a megabyte for each language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = training_sample(docs)
    model = spark.sparkContext.broadcast(learn_languages(sample["text"], sample["lang"]))

    @F.pandas_udf(PREDICTION)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(predict(texts.tolist(), model.value), columns=["lang_pred", "score", "proportions"])

    return docs.withColumn(prediction, predicted(whole_text(text)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", held_out().alias("held_out"), "languages.*")
