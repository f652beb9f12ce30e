"""Byte-level BPE encoding and decoding with a local file of merge ranks.

The tiktoken library encodes each text.  Long texts are first cut where one
match of the split pattern must end and the next begins, which gives the same
ids with bounded memory.  Decoding joins the tokens' raw bytes, because a token
may hold part of a character.

Token ids are kept packed, four little-endian bytes each (numpy's ``<u4``).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType

from namehunt.llm.inputs import broadcast_file, read_documents, tokenizer_file, whole_text

#: The pattern that splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 18

#: A match never goes on past the last letter of a run, or past its last digit.
_SAFE_CUT = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})")


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for a rank file: one base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe places at least ``size`` characters apart."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size - 1)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str, size: int = PART_CHARS) -> bytes:
    ids = [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(text, size)]
    return np.concatenate(ids).astype("<u4").tobytes()


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column ``ids`` with the packed token ids of each whole text.

    Null and empty texts have no ids.  Strings that look like special tokens are
    ordinary text.  A column that is already called ``ids`` is replaced.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_file)

    @F.pandas_udf(BinaryType())
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks.value)
        for texts in batches:
            yield texts.map(lambda t: encode_text(encoding, t))

    return docs.withColumn(ids, encoded(whole_text(text)))


def decode(tokens: DataFrame, ranks_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded`` with the bytes that the packed ids stand for; null ids give null."""
    ranks = broadcast_file(tokens.sparkSession, ranks_file)

    @F.pandas_udf(BinaryType())
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks.value)
        for packed in batches:
            yield packed.map(lambda p: None if p is None else
                             encoding.decode_bytes(np.frombuffer(p, "<u4").tolist()))

    return tokens.withColumn(decoded, joined(F.col(ids)))


def roundtrip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode(read_documents(spark, folder).select("doc_id", "text"), ranks)
    return decode(encoded.select("doc_id", "token_ids"), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
