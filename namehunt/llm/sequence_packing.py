"""Packing documents into training sequences of a fixed length, with as little room left over as possible.

Pieces are placed from the longest to the shortest, each in the open sequence that
it fills best.  A segment tree over the room left in sequences finds it in
logarithmic time.  Pieces of one length are alike, so how many there are of each
length is all that the plan needs.  Its size depends on the length of a sequence,
not on the number of documents.  Every task then looks up the places of its own pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from namehunt.llm.inputs import broadcast_file, fresh_name, read_documents, small_side, tokenizer_file, whole_text, written
from namehunt.llm.known_pieces import KnownWords, load_pieces
from namehunt.session import ship_package

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
#: So many documents are cut at a time.
TOGETHER = 1024
#: Pieces of one length are numbered below this.
MOST_PIECES = 1 << 40


class OpenSequences:
    """Sequences by the room left in them, as ranges of their numbers."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.ranges = defaultdict(list)
        #: Whether there are sequences with some amount of room, for single amounts and for halves of them.
        self.tree = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.tree[node] = bool(self.ranges[room])
        while node := node // 2:
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        """Remove some sequences with this much room: the first one's number, and how many."""
        taken = self.ranges[room].pop()
        self._mark(room)
        return taken

    def tightest(self, length: int) -> int | None:
        """The least room in which a piece fits, or None."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # on the right: what follows is beyond the parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_sequences(pieces: dict[int, int], length: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    Each row stands for pieces that are placed alike: their length, the number of the
    first one, the number of the first sequence, how many go into each sequence, and
    the place of the first one there.
    """
    rows, used, sequences = [], 0, OpenSequences(length)
    for size in sorted(pieces, reverse=True):
        placed = 0
        while placed < pieces[size]:
            left = pieces[size] - placed
            room = sequences.tightest(size)
            if room is None:
                room, (first, count) = length, (used, -(-left // (length // size)))
                used += count
            else:
                first, count = sequences.take(room)
            each = room // size
            full = min(count, left // each)
            if full:
                rows.append((size, placed, first, each, length - room))
                sequences.add(room - each * size, first, full)
                placed += full * each
            if full < count:
                rest = left - full * each
                if 0 < rest < each:
                    rows.append((size, placed, first + full, each, length - room))
                    sequences.add(room - rest * size, first + full, 1)
                    placed, full = placed + rest, full + 1
                sequences.add(room, first + full, count - full)
    return np.array(rows, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, vocabulary_file: str, length: int, end_id: int | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of each whole text, followed by ``end_id``, in pieces of at most ``length`` ids.

    Only longer documents are cut, and only the last piece of one may be shorter.
    Null counts as empty.  Without an end id, empty texts have no piece.  Rows that
    repeat an id, or have none, are documents of their own.
    """
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_file)
    last = np.array([] if end_id is None else [end_id], "<u4")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = load_pieces(vocabulary.value, KnownWords)
        for batch in (b.iloc[at:at + TOGETHER] for b in batches for at in range(0, len(b), TOGETHER)):
            rows = []
            for doc, ids in zip(batch["doc_id"].astype(object), known.encode(batch["text"].tolist())):
                ids = np.concatenate([ids, last])
                rows += [(doc, number, start, min(length, len(ids) - start), ids[start:start + length].tobytes())
                         for number, start in enumerate(range(0, len(ids), length))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")).mapInPandas(
        cut, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, length: int, size: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of ``length`` tokens that holds each piece, and its place there.

    ``size`` names the column with the length of a piece, from 1 to ``length``.
    Columns that have the names of the new ones are replaced.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = pieces.drop("sequence_id", "offset")
    part, nth, before, found = (fresh_name(pieces, name) for name in ("part", "nth", "before", "found"))

    @F.pandas_udf(LongType())
    def count_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        met = np.zeros(length + 1, np.int64)
        for sizes in batches:
            earlier = sizes.groupby(sizes).cumcount()
            yield earlier + met[sizes]
            met += np.bincount(sizes, minlength=length + 1)

    # Each task numbers its own pieces of a length; all tasks' numbers follow from how many each has.
    numbered = written(pieces.withColumn(part, F.spark_partition_id()).withColumn(
        nth, count_up.asNondeterministic()(F.col(size))), "numbered-pieces")
    counts = written(numbered.groupBy(part, size).agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy(size).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts_before = counts.select(part, size, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    # At most one row for each possible length.
    plan = plan_sequences(dict(counts.groupBy(size).agg(F.sum("n")).collect()), length)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = spark.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        plan = shared.value
        row = np.searchsorted(plan[:, 0] * MOST_PIECES + plan[:, 1], sizes * MOST_PIECES + numbers, "right") - 1
        _, first, sequence, each, offset = plan[row].T
        nth = numbers - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * sizes})

    placed = numbered.join(small_side(written(counts_before, "pieces-before")), [part, size]).withColumn(
        found, place(F.col(size), F.col(before) + F.col(nth)))
    return placed.select(*pieces.columns, f"{found}.sequence_id", f"{found}.offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The ``token_ids`` of each sequence, with the lengths of the pieces in it."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "token_ids")))
    return placed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.col("pieces.length").alias("lengths"),
        F.aggregate("pieces.token_ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("token_ids"))


def document_packing(spark: SparkSession, folder: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document is packed, with the CRC-32 of its ids."""
    pieces = cut_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), length, end_id)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    # Stored first, so that no task runs two Python workers at once.
    return place_pieces(written(pieces, "pieces"), length)
