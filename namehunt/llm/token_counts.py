"""Exact token counts at every prefix of a text, for a sentencepiece BPE model.

The encoding of a prefix ends with one token only, and that token must stand
beside the token before it without the two being merged otherwise.  So the
counts of all prefixes follow from left to right: the count at a position is one
more than the count where its last token begins.

A text's counts are kept as steps, one signed byte per character: how much the
count changes when that character is added.  Their running sum tells what any
cut of the text costs and where a token budget ends, without encoding again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType

from namehunt.llm.inputs import broadcast_file, read_documents, tokenizer_file, whole_text

SPACE = "▁"
#: Letters or other characters, with the spaces before them.  No token goes on from one run to the next.
_RUN = re.compile(rf"{SPACE}*(?:[^\W\d_²]+|(?:[\W\d_²](?<!{SPACE}))+)|{SPACE}+")
#: Runs remembered in each Python worker; longer runs are not remembered.
REMEMBERED_RUNS, REMEMBERED_CHARS = 1 << 19, 64


class Followers(dict):
    """Which tokens can stand after ``left`` without being merged with it otherwise."""

    def __init__(self, left: str, order: dict[str, float]):
        super().__init__()
        self.left, self.order = left, order

    def __missing__(self, token: str) -> bool:
        parts = merge(self.left + token, self.order)
        self[token] = apart = parts == ([self.left, token] if self.left else [token])
        return apart


def merge(text: str, order: dict[str, float]) -> list[str]:
    """Merge the best pair of neighbours, the leftmost of equals, until no pair is a token."""
    parts = list(text)
    while len(parts) > 1:
        best, at = min((order.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == math.inf:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class PrefixSteps(dict):
    """Steps of each run of characters, worked out when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize(" a  Ａ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}Ａ{SPACE}":
            raise ValueError("the model changes characters, so its prefixes are not those of the text")
        special = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self.order = {sp.id_to_piece(i): -sp.get_score(i) for i in range(sp.get_piece_size())
                      if not any(kind(i) for kind in special)}
        if not all(_RUN.fullmatch(piece) for piece in self.order):
            raise ValueError("the model has tokens that join letters with other characters")
        #: Every beginning of a token, and whether it is a token itself.
        self.begins = {piece[:n]: piece[:n] in self.order for piece in self.order for n in range(1, len(piece) + 1)}
        self.followers: dict[str, Followers] = {}

    def after(self, left: str) -> Followers:
        if left not in self.followers:
            self.followers[left] = Followers(left, self.order)
        return self.followers[left]

    def __missing__(self, run: str) -> bytes:
        size, begins = len(run), self.begins
        counts, last = [0] * (size + 1), [None] * (size + 1)
        last[0] = ""  # nothing before this position can be merged with what follows
        for start in range(size):
            after, count = self.after(last[start]), counts[start] + 1
            if run[start] not in self.order:  # written as the bytes of this character
                counts[start + 1], last[start + 1] = counts[start] + len(run[start].encode()), ""
                continue
            for end in range(start + 1, size + 1):
                is_token = begins.get(token := run[start:end])
                if is_token is None:
                    break
                if is_token and last[end] is None and after[token]:
                    counts[end], last[end] = count, token
        steps = bytes([b - a & 255 for a, b in zip(counts, counts[1:])])
        if size <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_RUNS:
                self.clear()
            self[run] = steps
        return steps

    def of_text(self, text: str) -> bytes:
        """Steps of the whole text; the space that the model puts before it counts with the first character."""
        if not text:
            return b""
        steps = b"".join(map(self.__getitem__, _RUN.findall(SPACE + text.replace(" ", SPACE))))
        first = int.from_bytes(steps[:1], signed=True) + int.from_bytes(steps[1:2], signed=True)
        return first.to_bytes(1, signed=True) + steps[2:]


@lru_cache(maxsize=1)
def load_steps(model: bytes) -> PrefixSteps:
    return PrefixSteps(model)


def count_prefixes(docs: DataFrame, model_file: str, text: str = "text", steps: str = "prefix_steps") -> DataFrame:
    """Add column ``steps``: for each character of the whole text, the change of the token count.

    Null and empty texts have no steps.  Begin and end tokens are not counted, and
    strings that look like special tokens are ordinary text.
    """
    model = broadcast_file(docs.sparkSession, model_file)

    @F.pandas_udf(BinaryType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        prefixes = load_steps(model.value)
        for texts in batches:
            yield texts.map(prefixes.of_text)

    return docs.withColumn(steps, counted(whole_text(text)))


def _running(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


@F.pandas_udf(LongType())
def _tokens_before(steps: pd.Series, chars: pd.Series) -> pd.Series:
    return pd.Series([int(np.frombuffer(s[:max(0, n)], np.int8).sum(dtype=np.int64)) for s, n in zip(steps, chars)])


def tokens_before(steps: str | Column, chars: int | Column | None = None) -> Column:
    """Tokens of the first ``chars`` characters, or of the whole text."""
    steps = F.col(steps) if isinstance(steps, str) else steps
    if chars is None:
        chars = F.octet_length(steps)
    return _tokens_before(steps, F.lit(chars) if isinstance(chars, int) else chars)


@F.pandas_udf(LongType())
def _chars_within(steps: pd.Series, tokens: pd.Series) -> pd.Series:
    def longest(s: bytes, limit: int) -> int:
        fitting = np.flatnonzero(_running(s) <= limit)
        return int(fitting[-1]) + 1 if len(fitting) else 0

    return pd.Series([longest(s, n) for s, n in zip(steps, tokens)])


def chars_within(steps: str | Column, tokens: int | Column) -> Column:
    """Length in characters of the longest prefix that has at most ``tokens`` tokens."""
    return _chars_within(steps, F.lit(tokens) if isinstance(tokens, int) else tokens)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, whether it is over the limit, and how much of it fits."""
    docs = read_documents(spark, folder).select("doc_id", whole_text("text").alias("text"))
    counts = count_prefixes(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        tokens_before("prefix_steps").alias("n_tokens"),
        chars_within("prefix_steps", limit).alias("chars_within_limit"),
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                         "chars_within_limit")
