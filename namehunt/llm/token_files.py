"""Token files in which any single token can be read without decoding a block.

Each id is split into chunks of eight bits.  The lowest chunks of all ids form
the first level.  An id that needs more goes on in the next level, and a bitmap
marks which ones do.  A directory holds how many marks come before every 512th
id, so the place of an id in the next level is found by counting a few bits.

The files are Parquet, one row for each block of documents, so that Spark writes,
commits and reads them in any store.  Blocks follow ascending document ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from namehunt.llm.inputs import broadcast_file, read_documents, tokenizer_file, whole_text
from namehunt.llm.known_pieces import load_pieces
from namehunt.session import run_folder

CHUNK_BITS = 8
DIRECTORY_STEP = 512
#: A block is closed once it has this many tokens; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20

BLOCK_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                "levels array<struct<chunks: binary, continues: binary, directory: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels that hold ``ids``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        higher = rest >> CHUNK_BITS
        goes_on = higher > 0
        marks = np.pad(goes_on, (0, -len(rest) % DIRECTORY_STEP))
        before = np.cumsum(np.r_[0, marks.reshape(-1, DIRECTORY_STEP).sum(1)])
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "continues": np.packbits(marks).tobytes(),
                       "directory": before.astype("<u8").tobytes()})
        rest = higher[goes_on]
        if not len(rest):
            break
    return levels


def marks_before(level: dict[str, bytes], position: int) -> int:
    """How many of the first ``position`` ids of the level go on in the next one."""
    known = position // DIRECTORY_STEP
    start = known * DIRECTORY_STEP
    bits = np.frombuffer(level["continues"], np.uint8, (position - start + 7) // 8, start // 8) \
        if position > start else np.zeros(0, np.uint8)
    directory = np.frombuffer(level["directory"], "<u8", 1, 8 * known)
    return int(directory[0]) + int(np.unpackbits(bits)[:position - start].sum())


def read_ids(levels: list[dict[str, bytes]], start: int, end: int) -> np.ndarray:
    """The ids from position ``start`` to before ``end``; no other chunk is read."""
    ids = np.zeros(end - start, np.uint32)
    places = np.arange(end - start)
    for shift, level in enumerate(levels):
        if start == end:
            break
        ids[places] |= np.frombuffer(level["chunks"], np.uint8, end - start, start).astype(np.uint32) \
            << np.uint32(shift * CHUNK_BITS)
        first = start // 8
        bits = np.frombuffer(level["continues"], np.uint8, (end + 7) // 8 - first, first)
        places = places[np.unpackbits(bits)[start - 8 * first:end - 8 * first].astype(bool)]
        start = marks_before(level, start)
        end = start + len(places)
    return ids.astype("<u4", copy=False)


def write_token_files(docs: DataFrame, vocabulary_file: str, path: str, end_id: int | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text, followed by ``end_id``, and write all ids to ``path`` in ascending id order.

    Null and empty texts have only the end id.  Rows without an id come first;
    rows with equal ids are ordered by their texts.
    """
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_file)
    last = np.array([] if end_id is None else [end_id], "<u4")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, part, first = load_pieces(vocabulary.value), TaskContext.get().partitionId(), 0
        doc_ids, own, held = [], [], 0

        def block() -> pd.DataFrame:
            return pd.DataFrame([{
                "part": part, "first_token": first, "n_tokens": held, "doc_ids": doc_ids,
                "doc_ends": np.cumsum([len(x) for x in own]).tolist(), "levels": pack(np.concatenate(own))}])

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].astype(object), known.encode(batch["text"].tolist())):
                doc_ids.append(None if pd.isna(doc) else int(doc))
                own.append(np.concatenate([ids, last]))
                held += len(own[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    first += held
                    doc_ids, own, held = [], [], 0
        if own:
            yield block()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of tokens of all blocks before each."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row for each task that wrote, so one window over them and a copy on each executor stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("first_token")) \
        .drop("part_start")


def document_checksums(blocks: DataFrame) -> DataFrame:
    """Each document's first token, number of tokens and the CRC-32 of its ids as 32-bit integers."""
    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ends = np.asarray(block.doc_ends, np.int64)
                starts = np.r_[0, ends[:-1]]
                ids = read_ids(block.levels, 0, int(ends[-1]))
                yield pd.DataFrame({
                    "doc_id": pd.array(list(block.doc_ids), "Int64"), "start": block.start + starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]})

    return blocks.select("start", "doc_ids", "doc_ends", "levels").mapInPandas(
        checked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents and return what each document's ids are, read back from them."""
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), path, end_id)
    return document_checksums(read_token_files(spark, path))
