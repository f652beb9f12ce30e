"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Distinct parts are sorted, so those that begin with the same components stand
together, as in a trie.  It is walked depth first.  The distances to all entries
over the components that a branch shares are added up once and handed down; each
leaf takes the least sum, and counts as often as its part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.llm.inputs import small_side, written
from namehunt.llm.whole_vectors import matrix, partial_totals, total_by_place, whole_vectors
from namehunt.session import ship_package
from namehunt.sources.tables import table_path

#: Branches with no more leaves than this are worked through together, one component at a time.
BRANCH_LEAVES = 512
#: Up to this size of the components, distances are exact as floating-point numbers, which are faster.
EXACT_FLOATS = 1 << 21


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each part, the first of equally near ones, and its squared distance.

    Parts may come in any order, but only sorted ones share much of the work.
    """
    nearest, distances = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    if not len(parts):
        return nearest, distances
    exact = np.float64 if max(np.abs(parts).max(), np.abs(entries).max()) < EXACT_FLOATS else np.int64
    parts, entries = parts.astype(exact), np.ascontiguousarray(entries.T, exact)

    def leaves(begin: int, end: int, depth: int, carried: np.ndarray) -> None:
        rows, carried = parts[begin:end], carried[None]
        starts, branch = np.zeros(end - begin, bool), np.zeros(end - begin, np.int64)
        starts[0] = True
        for d in range(depth, len(entries)):
            starts[1:] |= rows[1:, d] != rows[:-1, d]
            first = np.flatnonzero(starts)
            carried = carried[branch[first]] + (rows[first, d, None] - entries[d]) ** 2
            branch = np.cumsum(starts) - 1
        best = carried.argmin(1)
        nearest[begin:end], distances[begin:end] = best[branch], carried[np.arange(len(best)), best][branch]

    def walk(begin: int, end: int, depth: int, carried: np.ndarray) -> None:
        if end - begin <= BRANCH_LEAVES or depth == len(entries):
            return leaves(begin, end, depth, carried)
        values = parts[begin:end, depth]
        ends = begin + np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, end - begin)
        small = begin  # Neighbouring small branches are worked through together.
        for start, stop in zip([begin, *ends[:-1].tolist()], ends.tolist()):
            if stop - start > BRANCH_LEAVES:
                if small < start:
                    leaves(small, start, depth, carried)
                walk(start, stop, depth + 1, carried + (parts[start, depth] - entries[depth]) ** 2)
                small = stop
            elif stop - small > BRANCH_LEAVES:
                leaves(small, start, depth, carried)
                small = start
        if small < end:
            leaves(small, end, depth, carried)

    walk(0, len(parts), 0, np.zeros(entries.shape[1], exact))
    return nearest, distances


def fit_codebooks(parts: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Move each entry to the mean of the parts nearest to it, rounded down, for so many ``rounds``.

    ``parts`` has the distinct parts with their ``position`` and how often they occur.
    """
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for batch in batches:
                position, values, weights = batch["position"].to_numpy(), matrix(batch["part"]), batch["n"].to_numpy()
                for p in np.unique(position):
                    own = position == p
                    nearest, _ = nearest_entries(values[own], codebooks[p])
                    weighted = np.column_stack([values[own], np.ones(own.sum(), np.int64)]) * weights[own, None]
                    np.add.at(total[p], nearest, weighted)
            yield partial_totals(total)

        total = total_by_place(parts.mapInArrow(sums, "place int, value long"),
                               (*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        used = total[:, :, -1:]
        moved = np.where(used > 0, total[:, :, :-1] // np.maximum(1, used), codebooks)
        if (moved == codebooks).all():
            break  # They would stay as they are in all further rounds.
        codebooks = moved
    return codebooks


def encode_vectors(vectors: DataFrame, part_count: int = 4, entries: int = 256, rounds: int = 4,
                   vec_id: str = "vec_id", embedding: str = "embedding",
                   keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """The ``code`` of each vector, the squared ``error`` of what it stands for, and the codebooks.

    A code is the entry's number for each part, as bytes.  The codebooks start with the
    vectors of the smallest ids; where ids are missing or repeated, the vectors
    themselves decide.  Vectors that are null or hold null or non-finite components are
    left out, and so are those whose length is not the most common one, because they have
    no codebook.  That length must be a multiple of ``part_count``.  ``keep`` names columns to carry along.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    chosen = vectors.select(F.struct(*keep).alias("kept") if keep else F.lit(None).cast("string").alias("kept"),
                            F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    whole = written(whole_vectors(chosen).select("kept", "vec_id", "whole"), "whole-vectors")
    kept = [F.col("kept")[name].alias(name) for name in keep]
    length = whole.groupBy(F.size("whole").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    if length is None:
        nothing = whole.limit(0).select("vec_id", F.lit(None).cast("binary").alias("code"),
                                        F.lit(None).cast("long").alias("error"), *kept)
        return nothing, np.zeros((part_count, 0, 0), np.int64)
    width, left = divmod(length["n"], part_count)
    if left:
        raise ValueError(f"vectors with {length['n']} components cannot be cut into {part_count} equal parts")
    whole = whole.where(F.size("whole") == length["n"])
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    codebooks = np.array([row["whole"] for row in first], np.int64).reshape(-1, part_count, width).transpose(1, 0, 2)

    cut = F.array(*(F.slice("whole", 1 + width * p, width) for p in range(part_count)))
    parts = whole.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(
        F.count("*").alias("n")).repartitionByRange("position", "part").sortWithinPartitions("position", "part")
    codebooks = fit_codebooks(written(parts, "distinct-parts"), codebooks, rounds)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch["whole"]).reshape(-1, part_count, width)
            codes, error = np.empty((len(values), part_count), np.uint8), np.zeros(len(values), np.int64)
            for p, entries in enumerate(codebooks):
                distinct, place = np.unique(values[:, p], axis=0, return_inverse=True)
                nearest, distances = nearest_entries(distinct, entries)
                codes[:, p] = nearest[place.ravel()]
                error += distances[place.ravel()]
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], batch["vec_id"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                ["kept", "vec_id", "code", "error"])

    kept_type = whole.schema["kept"].dataType.simpleString()
    codes = whole.mapInArrow(encoded, f"kept {kept_type}, vec_id long, code binary, error long")
    return written(codes.select("vec_id", "code", "error", *kept), "codes"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code in hex digits, its error, and the error summed over all vectors of the same label."""
    codes, codebooks = encode_vectors(spark.read.parquet(table_path(folder, "embeddings")), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    by_label = small_side(written(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors"))
    return codes.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
