"""Mixing sources to target weights by proportionate fair scheduling.

The mixed order is a row of slots, each filled by one block of documents from
one source.  In a frame of slots, the k-th of a source's d blocks is released
when its share of k-1 blocks has passed and is due when its share of k blocks
has.  The released block that is due first takes the next slot.  So at every
point of a frame each source has had its share to within less than one block,
and no document is left out.

When a source runs out, the others go on with their weights among themselves.
The frame that leads up to that point is shorter than the others, and its shares
are the target weights rounded to whole blocks.
The plan of frames depends only on the weights and the number of documents of
each source.  Every document then works out its own slot.
"""

from __future__ import annotations

import heapq
import json
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from namehunt.llm.inputs import read_documents

#: Target weights are whole shares of a frame of about this many slots.
FRAME_SLOTS = 1000
BLOCK_DOCS = 16
#: The plan of frames is sent to all executors, so beyond so many sources the smallest are mixed as one.
MAX_SOURCES = 1000
#: Stands for all of them; the names of others begin with "=".
REST = "*"
#: Documents of a source are numbered in groups of about this size.
GROUP_DOCS = 2048

PLAN_SCHEMA = ("array<struct<name: string, groups: long, frames: array<struct<"
               "first_block: long, end_block: long, first_slot: long, length: long, slots: array<int>>>>>")


def tempered_weights(counts: dict[str, int], exponent: float = 0.5) -> dict[str, int]:
    """Shares that grow with a power of each source's size, so that large sources do not crowd out small ones."""
    powers = {source: count ** exponent for source, count in counts.items()}
    total = sum(powers.values())
    return {source: max(1, round(FRAME_SLOTS * power / total)) for source, power in powers.items()}


def fair_frame(demand: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in a frame: of the released blocks, the one that is due first goes next."""
    length = sum(demand.values())
    waiting = sorted(((k * length // d, -(-(k + 1) * length // d), source)
                      for source, d in demand.items() for k in range(d)), reverse=True)
    slots, released = {source: [] for source in demand}, []
    for slot in range(length):
        while waiting and waiting[-1][0] <= slot:
            _, due, source = waiting.pop()
            heapq.heappush(released, (due, source))
        slots[heapq.heappop(released)[1]].append(slot)
    return slots


def plan_frames(blocks: dict[str, int], weights: dict[str, int]) -> dict[str, list[dict]]:
    """Runs of equal frames until every source is used up.

    Time is counted in frames: by time t a source has had its weight times t
    blocks.  Whenever a source runs out, a shorter frame leads up to that time.
    """
    ends = {source: Fraction(n, weights[source]) for source, n in blocks.items()}
    due = lambda source, time: math.floor(weights[source] * time + Fraction(1, 2))
    plan, time, slot = {source: [] for source in blocks}, Fraction(0), 0
    for end in sorted(set(ends.values())):
        active = [source for source in blocks if ends[source] > time]
        whole = math.floor(end - time)
        for times, start, until in ((whole, time, time + 1), (1, time + whole, end)):
            demand = {s: d for s in active if (d := due(s, until) - due(s, start))}
            length = sum(demand.values())
            for source, slots in fair_frame(demand).items() if times else ():
                first = due(source, start)
                plan[source].append({"first_block": first, "end_block": first + times * demand[source],
                                     "first_slot": slot, "length": length, "slots": slots})
            slot += times * length
        time = end
    return plan


def mix(docs: DataFrame, weights: dict[str, int] | None = None, block_docs: int = BLOCK_DOCS,
        doc_id: str = "doc_id", source: str = "source", slot: str = "slot", place: str = "place") -> DataFrame:
    """Add the ``slot`` of each document's block and its ``place`` in the block; ordered by both, docs are mixed.

    ``weights`` maps sources to shares, about FRAME_SLOTS in total; by default they
    are tempered by size.  Sources without a weight get one share, and a null source
    counts as the source with the empty name.  Within a source the order is a hash
    of the rows; equal rows may take each other's place.  Beyond MAX_SOURCES sources,
    those without a weight of their own are joined, smallest first, and get one share together.
    """
    # The documents stay in a column of their own, so their names cannot clash with those used here.
    key = F.concat(F.lit("="), F.coalesce(F.col(source).cast("string"), F.lit("")))
    chosen = {f"={s}": share for s, share in (weights or {}).items()}
    sizes = docs.groupBy(key.alias("name")).count()
    largest = sizes.orderBy(F.col("name").isin(*chosen).desc(), F.desc("count"), "name").limit(MAX_SOURCES)
    counts = dict(largest.collect())
    name = key
    if len(counts) == MAX_SOURCES and (rest := docs.count() - sum(counts.values())):
        name, counts[REST] = F.when(key.isin(*counts), key).otherwise(REST), rest
    shares = {s: 1 for s in counts} | (tempered_weights(counts) if weights is None else chosen)
    frames = plan_frames({s: -(-n // block_docs) for s, n in counts.items()}, shares)
    rows = [{"name": s, "groups": -(-n // GROUP_DOCS), "frames": frames[s]} for s, n in counts.items()]
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), PLAN_SCHEMA)))

    # Hashing all plain columns tells rows apart whose ids are missing or repeated.
    plain = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    drawn = docs.select(F.struct(*docs.columns).alias("doc"), name.alias("name"), F.col(doc_id).alias("id"),
                        F.xxhash64(F.lit("mix"), *plain).alias("draw")).join(F.broadcast(plan), "name") \
        .withColumn("group", F.pmod("draw", "groups"))
    earlier = Window.partitionBy("name").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = drawn.groupBy("name", "group").agg(F.count("*").alias("size")).select(
        "name", "group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("name", "group").orderBy("draw", "id")) - 1
    numbered = drawn.withColumn("nth", nth).join(firsts, ["name", "group"]) \
        .withColumn("nth", F.col("nth") + F.col("first")).withColumn("block", F.floor(F.col("nth") / block_docs))
    run = F.filter("frames", lambda f: (f.first_block <= F.col("block")) & (F.col("block") < f.end_block))[0]
    numbered = numbered.withColumn("run", run).withColumn("block", F.col("block") - F.col("run.first_block"))
    frame = F.floor(F.col("block") / F.size("run.slots"))
    at = F.get("run.slots", (F.col("block") % F.size("run.slots")).cast("int"))
    return numbered.select("doc.*", (F.col("run.first_slot") + frame * F.col("run.length") + at).alias(slot),
                           (F.col("nth") % block_docs).cast("int").alias(place))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the mixed order of all sources."""
    return mix(read_documents(spark, folder).select("doc_id", "source"))
