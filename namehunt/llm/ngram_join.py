"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Two sets that are similar enough must share one of their first few n-grams, if
all sets are put in the same order.  Rare n-grams come first in that order, so
few sets meet by chance.  Where no other set has a fitting length and place, a set
is left out before any are paired.  Sets that meet are compared by length, by the place
where they meet, and by the least distance that the sizes of their parts allow:
first by whether these are odd or even, then by the sizes themselves.  Only what
passes these filters is verified, once for each pair, on the full sets.

Equal sets are one node of the join.  Where many similar sets meet, each is first
compared with a leader, the one with most copies.  Sets that are connected already
need not be compared.  While many pairs of others are left, a few sets that are not
connected with most become leaders in turn.  A large group of near copies therefore
never grows into all of its pairs.  Those that are compared in the end are paired about
once, however many n-grams they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from namehunt.llm.components import connected_components
from namehunt.llm.inputs import read_documents, small_side, whole_text, written
from namehunt.llm.shingles import shingle_sets
from namehunt.session import ship_package

#: Frequencies are counted for so many hashed groups of n-grams.  The order they give need not be
#: exact, only the same for all sets.
FREQUENCY_BITS = 17
#: A set's n-grams are counted in so many parts, as many as the parity sums have bits.
PARITY_WORDS = 4
PARTS = 64 * PARITY_WORDS

#: In later rounds, so many sets lead wherever sets meet.  All pairs are compared once there are no
#: more of them than this for each set, or once leaders no longer halve their number.
LEADERS = 8
#: Two sets that meet are not paired again where they also share one of so many n-grams just before.
EARLIER = 16
#: Texts are worked through in pieces of about so many bytes, because their sets take much more room.
SLICE_BYTES = 1 << 19

SET_SCHEMA = ("doc_id long, size long, low long, high long, part_sizes binary, parity array<long>, "
              "prefix array<long>")


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word n-grams are linked when 100 * shared >= percent * united."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many first n-grams are enough to meet every similar set."""
        return size - -(-size * self.percent // 100) + 1

    def fits(self, sizes: Column, distance: Column) -> Column:
        """Whether sets with ``sizes`` n-grams together can differ in ``distance`` n-grams."""
        return distance * (100 + self.percent) <= sizes * (100 - self.percent)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of limited size; a longer text is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of hashes as one column."""
    values = np.concatenate([np.zeros(0, np.uint64), *arrays])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), _as_long(values))


def _as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def gram_frequencies(docs: DataFrame, like: Similarity) -> np.ndarray:
    """How often the n-grams of each hashed group occur in all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in slices(batches):
            for grams in shingle_sets(batch["text"].to_pylist(), like.words):
                np.add.at(counts, grams >> np.uint64(64 - FREQUENCY_BITS), 1)
        group = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int32)), pa.array(counts[group])], ["group", "n"])

    total = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for group, n in docs.select("text").mapInArrow(counted, "group int, n long").groupBy("group").sum("n").collect():
        total[group] = n
    return total


def describe_sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """Each document's set in short: size, 128-bit hash, parity sums, and first n-grams, rarest first."""
    frequencies = docs.sparkSession.sparkContext.broadcast(gram_frequencies(docs, like))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, parities, prefixes = [], [], []
            for grams in shingle_sets(batch["text"].to_pylist(), like.words):
                order = np.argsort(frequencies.value[grams >> np.uint64(64 - FREQUENCY_BITS)], kind="stable")
                sizes = np.bincount(grams & np.uint64(PARTS - 1), minlength=PARTS).astype(np.uint8)
                rows.append((len(grams), _as_long(grams.sum(keepdims=True))[0],
                             _as_long((grams * (grams >> np.uint64(32) | np.uint64(1))).sum(keepdims=True))[0],
                             sizes.tobytes()))
                parities.append(np.packbits(sizes & 1).view(np.uint64))
                prefixes.append(grams[order[:like.prefix(len(grams)) if len(grams) else 0]])
            size, low, high, part_sizes = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(part_sizes, pa.binary()), lists(parities), lists(prefixes)],
                ["doc_id", "size", "low", "high", "part_sizes", "parity", "prefix"])

    return written(docs.mapInArrow(described, SET_SCHEMA).withColumn("row", F.monotonically_increasing_id()), "sets")


def parity_distance(a: str, b: str) -> Column:
    """At most the number of n-grams that are in one of the two sets only."""
    differing = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS)]
    return sum(differing[1:], differing[0])


@F.pandas_udf(LongType())
def part_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """At most the number of n-grams that are in one of the two sets only, from the sizes of their parts.

    Sizes are kept modulo 256, so the shorter way round counts.
    """
    a, b = (np.frombuffer(b"".join(sizes), np.uint8).reshape(-1, PARTS) for sizes in (a, b))
    return pd.Series(np.minimum(a - b, b - a).sum(1, dtype=np.int64))


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The pairs ``a``-``b`` of sets that are similar, measured on all their n-grams."""
    parts = lambda name: sets.select(F.col("row").alias(name), F.col("size").alias(f"{name}_size"),
                                     F.col("part_sizes").alias(f"{name}_parts"))
    pairs = pairs.distinct().join(parts("a"), "a").join(parts("b"), "b").where(
        like.fits(F.col("a_size") + F.col("b_size"), part_distance("a_parts", "b_parts")))
    pairs = written(pairs.select("a", "b"), "pairs")
    involved = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct().join(sets, "row")
    involved = small_side(written(involved.select("row", "doc_id", "low"), "involved")).alias("s")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams = list(shingle_sets(batch["text"].to_pylist(), like.words))
            # Where an id is repeated, only the text that was described has this hash.
            own = [len(g) > 0 and _as_long(g.sum(keepdims=True))[0] == low
                   for g, low in zip(grams, batch["low"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].filter(pa.array(own, pa.bool_())), lists([g for g, o in zip(grams, own) if o])], ["row", "grams"])

    texts = docs.alias("d").join(involved, F.col("d.doc_id").eqNullSafe(F.col("s.doc_id"))).select("row", "low", "text")
    full = written(texts.mapInArrow(full_sets, "row long, grams array<long>"), "full-sets")
    both = pairs.join(full.select(F.col("row").alias("b"), F.col("grams").alias("b_grams")), "b").join(
        full.select(F.col("row").alias("a"), F.col("grams").alias("a_grams")), "a")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    united = F.size("a_grams") + F.size("b_grams") - shared
    return written(both.where(100 * shared >= like.percent * united).select("a", "b").distinct(), "similar")


def shared_grams(sets: DataFrame, like: Similarity) -> DataFrame:
    """Each ``member`` with those of its first n-grams at which it may be similar to another set.

    Where two similar sets first meet, each has enough n-grams left to make up for those before.
    How many are left limits the size that the other set can have.
    """
    firsts = sets.select(F.posexplode("prefix").alias("at", "gram"), F.col("row").alias("member"), "size")
    firsts = firsts.withColumn("largest", F.expr(f"(size - at) * {100 + like.percent} div {like.percent} - size"))
    by_size = Window.partitionBy("gram").orderBy("size")
    smaller = by_size.rowsBetween(Window.unboundedPreceding, -1)
    met = firsts.withColumn("next", F.lead("size").over(by_size)).withColumn("reach", F.max("largest").over(smaller))
    return met.where("next <= largest OR reach >= size").select("gram", "at", "member")


def meeting_places(shared: DataFrame) -> DataFrame:
    """One ``gram`` for all those that the same sets share: the first of them in the order of all n-grams.

    Sets with a passage in common would meet at each of its n-grams otherwise.
    """
    members = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "member"))
    grams = shared.groupBy("gram").agg(F.count("*").alias("met"), members(0).alias("low"), members(1).alias("high"),
                                       F.min("at").alias("at"))
    return grams.groupBy("met", "low", "high").agg(F.min_by("gram", "at").alias("gram")).select("gram")


def connect_similar(sets: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The ``component`` of each ``node`` that is similar to another set, directly or over others."""
    shared = written(shared_grams(sets, like), "shared-grams")
    places = written(meeting_places(shared), "places")
    meeting = written(shared.join(places, "gram").join(
        sets.select(F.col("row").alias("member"), "copies", "size", "parity"), "member"), "meeting")
    most_copies = F.struct("copies", (-F.col("member")).alias("row"))

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select("gram", F.col("member").alias(name), *(
            F.col(column).alias(f"{name}_{column}") for column in ("size", "parity", *more)))

    def compared(pairs: DataFrame) -> DataFrame:
        sizes = F.col("a_size") + F.col("b_size")
        pairs = pairs.where(like.fits(sizes, F.abs(F.col("a_size") - F.col("b_size")))
                            & like.fits(sizes, parity_distance("a_parity", "b_parity")))
        return verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), sets, docs, like)

    leaders = meeting.groupBy("gram").agg((-F.max(most_copies)["row"]).alias("member")).join(
        sets.select(F.col("row").alias("member"), "size", "parity"), "member")
    nodes = connected_components(compared(
        side(leaders, "a").join(side(meeting, "b"), "gram").where("a != b")))
    members, before = meeting.count(), None
    while True:
        placed = written(meeting.join(nodes.withColumnRenamed("node", "member"), "member", "left").withColumn(
            "component", F.coalesce("component", "member")), "placed")
        crowds = written(placed.groupBy("gram", "component").agg(F.count("*").alias("n"), F.max(most_copies).alias("best")),
                         "crowds")
        # Where all are connected, there is nothing left to compare.
        mixed = crowds.groupBy("gram").agg(F.max(F.struct("n", "component"))["component"].alias("main"),
                                           F.sum("n").alias("met"), F.sum(F.col("n") * F.col("n")).alias("known"))
        mixed = written(mixed.where("met * met > known"), "mixed")
        left = mixed.agg(F.sum(F.expr("(met * met - known) div 2"))).first()[0]
        if left is None:
            return nodes
        placed = placed.join(mixed.select("gram", "main"), "gram")
        if left <= LEADERS * members or before is not None and 2 * left > before:
            break
        before = left
        leading = crowds.join(mixed.select("gram", "main"), "gram").where("component != main").groupBy(
            "gram", F.pmod(F.xxhash64("component"), F.lit(LEADERS)).alias("place")).agg(
            (-F.max(F.struct("n", "best"))["best"]["row"]).alias("member"))
        leading = placed.join(leading, ["gram", "member"], "left_semi")
        links = compared(side(leading, "a", "component").join(side(placed, "b", "component"), "gram").where(
            "a_component != b_component"))
        nodes = connected_components(nodes.toDF("a", "b").union(links))

    just_before = Window.partitionBy("member").orderBy("at").rowsBetween(-EARLIER, -1)
    placed = written(placed.withColumn("earlier", F.collect_list("gram").over(just_before)), "placed")
    others = side(placed.where("component != main"), "a", "component", "at", "earlier")
    every = side(placed, "b", "component", "at", "earlier", "main")
    # Similar sets share no earlier n-gram, or they also meet there, where this bound holds.  Most of
    # the later places can therefore be passed over.
    after = lambda name: F.col(f"{name}_size") - F.col(f"{name}_at")
    sizes = F.col("a_size") + F.col("b_size")
    pairs = others.join(every, "gram").where(
        (F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("b_main")) | (F.col("a") < F.col("b")))
        & like.fits(sizes, sizes - 2 * F.least(after("a"), after("b")))
        & ~F.arrays_overlap("a_earlier", "b_earlier"))
    return connected_components(nodes.toDF("a", "b").union(compared(pairs)))


def join_similar(docs: DataFrame, like: Similarity = Similarity(), doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """For each document, the size of its set and its ``component_id``.

    The component's id is the smallest document id that can be reached over links,
    the document's own included.  A text without words is linked with nothing.
    Rows that repeat an id are documents of their own with the same id.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    sets = describe_sets(docs, like)
    groups = written(sets.where("size > 0").groupBy("low", "high", "size").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "equal-sets")
    distinct = written(sets.drop("size", "low", "high").join(groups, "row").withColumn(
        "doc_id", sets["doc_id"]), "distinct-sets")
    nodes = connect_similar(distinct, docs, like)
    reached = groups.join(nodes.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    smallest = written(reached.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    ids = written(reached.join(smallest, "component").select("low", "high", "size", "component_id"), "component-ids")
    return sets.select("doc_id", "size", "low", "high").join(ids, ["low", "high", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share at least 90 % of their three-word n-grams."""
    return join_similar(read_documents(spark, folder), Similarity(words=3, percent=90))
