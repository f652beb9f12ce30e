"""Connected components of a graph of links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from namehunt.llm.inputs import written


def connected_components(links: DataFrame) -> DataFrame:
    """The ``component`` of each ``node``: the smallest node reachable over links ``a``-``b``.

    Each round ties a node's larger neighbours, and then its smaller ones, to the
    smallest node it knows, which shortens long chains fast.  It ends when every
    node is tied to its component's smallest one.  Links with a null end are left out.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        both = edges.union(edges.select("v", "u"))
        smallest = written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = written(larger, "links")
        smallest = written(larger.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        tied = larger.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(tied.union(smallest).distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
