"""Approximate nearest neighbours with an inverted multi-index.

The two halves of each vector are quantised separately, so K centroids for each
half make K * K fine cells.  A query visits the cells in the order of their summed
distance, which a heap yields pair by pair, until they hold enough vectors.  The
vectors found are then ranked by their exact cosine.  How many are enough is
measured: a few queries are compared with all vectors first.

Equal vectors are searched once and listed only as often as an answer can name
them, so a vector with many copies costs no more than another.  The cells of one centroid of the first half,
and the queries that visit them, are dealt out in blocks of limited size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from namehunt.llm.inputs import written
from namehunt.session import ship_package
from namehunt.sources.tables import table_path

#: Centroids are fitted to about so many vectors, and there are at most so many for each half.
SAMPLE_VECTORS, MAX_CENTROIDS = 20_000, 1024
#: Vectors for each cell on average.
CELL_VECTORS = 16
#: The share of true neighbours to find, measured with so many queries.
RECALL, TRIAL_QUERIES = 0.95, 200
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024

FOUND = "query long, vec_id long, score double"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centroid."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """K-means from a random start."""
    centroids = points[np.random.default_rng(seed).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centroids)
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells in ascending order of summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each half.
    """
    rows, columns = first.argsort().tolist(), second.argsort().tolist()
    waiting, cells, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while waiting and held < wanted:
        _, i, j = heapq.heappop(waiting)
        if size := sizes[rows[i], columns[j]]:
            cells.append((rows[i], columns[j]))
            held += size
        if j + 1 < len(columns):
            heapq.heappush(waiting, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(waiting, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def rank_block(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best points for each query, by the cosine in double precision.

    A query with ``columns`` only looks at the points in these columns.
    """
    if not len(queries) or not len(points):
        return pd.DataFrame({"query": [], "vec_id": [], "score": []})
    q, p = (np.array(x["embedding"].tolist(), np.float64) for x in (queries, points))
    q_norms, p_norms, ids = np.linalg.norm(q, axis=1), np.linalg.norm(p, axis=1), points["vec_id"].to_numpy()
    rough = (q / q_norms[:, None]) @ (p / p_norms[:, None]).T
    if "columns" in queries:
        visited = np.zeros((len(q), points["column"].max() + 1), bool)
        for own, columns in zip(visited, queries["columns"]):
            own[[c for c in columns if c < len(own)]] = True
        rough[~visited[:, points["column"]]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(p) > k else rough.min(1)
    rows, columns = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -np.inf))
    # Summed in the same order for every pair, so equal vectors have equal scores.
    exact = (q[rows] * p[columns]).sum(1) / (q_norms[rows] * p_norms[columns])
    found = pd.DataFrame({"query": queries["query"].to_numpy()[rows], "vec_id": ids[columns], "score": exact})
    return found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)


def usable(vectors: DataFrame, embedding: str = "embedding") -> Column:
    """Whether a vector is not null, has finite components only, and is not all zeros."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def best(found: DataFrame, k: int, by: str) -> DataFrame:
    """The first ``k`` rows for each value of ``by`` as their ``rank``: highest score, then smallest id."""
    order = Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` selects, with their rank and cosine.

    ``vectors`` has ``vec_id`` and ``embedding``.  Null, zero and non-finite vectors
    take no part, nor do those whose length is not the most common one.  With equal
    scores the smaller id comes first.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where(usable(vectors) & F.col("vec_id").isNotNull())
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None or length["n"] < 2:
        return spark.createDataFrame([], result)
    vectors = vectors.where(F.size("embedding") == length["n"])
    # An answer names at most k copies besides the query itself.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = written(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = vectors.where(is_query)
    queries = written(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "query-vectors")

    total, half = points.count(), length["n"] // 2
    share = min(1.0, SAMPLE_VECTORS / total)
    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= share * (1 << 20)).orderBy("vec_id")
    sample = unit(np.array([row[0] for row in sample.select("embedding").toLocalIterator()] or
                           [points.first()["embedding"]]))
    count = int(np.clip(np.sqrt(total / CELL_VECTORS), 1, MAX_CENTROIDS))
    centroids = spark.sparkContext.broadcast([fit_centroids(sample[:, :half], count),
                                              fit_centroids(sample[:, half:], count)])

    def half_distances(embeddings: pd.Series) -> list[np.ndarray]:
        values = unit(np.array(embeddings.tolist()))
        return [distances(part, own) for part, own in zip((values[:, :half], values[:, half:]), centroids.value)]

    @F.pandas_udf("row int, column int")
    def cell_of(embeddings: pd.Series) -> pd.DataFrame:
        first, second = half_distances(embeddings)
        return pd.DataFrame({"row": first.argmin(1), "column": second.argmin(1)})

    index = written(points.withColumn("cell", cell_of("embedding")).select("vec_id", "embedding", "cell.*"), "index")
    # At most MAX_CENTROIDS squared numbers, whatever the size of the index.
    sizes = np.zeros([len(own) for own in centroids.value], np.int64)
    for row, column, size in index.groupBy("row", "column").count().collect():
        sizes[row, column] = size

    # How far must some queries go to meet their true neighbours?
    trial = queries.orderBy(F.xxhash64("query")).limit(TRIAL_QUERIES).toPandas()
    truth = best(index.mapInPandas(lambda batches: (rank_block(trial, batch, k + 1) for batch in batches), FOUND),
                 k + 1, "query").join(index.select("vec_id", "row", "column"), "vec_id").toPandas()
    truth, distance_needed = truth[truth["query"] != truth["vec_id"]], []
    for query, first, second in zip(trial["query"], *half_distances(trial["embedding"])):
        cells = nearest_cells(first, second, sizes, total)
        held = dict(zip(cells, np.cumsum([sizes[cell] for cell in cells])))
        own = truth[truth["query"] == query]
        distance_needed += [held[cell] for cell in zip(own["row"], own["column"])]
    wanted = int(np.quantile(distance_needed, recall, method="higher")) if distance_needed else total
    shared_sizes = spark.sparkContext.broadcast(sizes)

    @F.pandas_udf("array<struct<row: int, columns: array<int>>>")
    def cells_to_visit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for embeddings in batches:
            visits = []
            for first, second in zip(*half_distances(embeddings)):
                rows = {}
                for row, column in nearest_cells(first, second, shared_sizes.value, wanted):
                    rows.setdefault(row, []).append(column)
                visits.append([{"row": row, "columns": columns} for row, columns in rows.items()])
            yield pd.Series(visits)

    visits = written(queries.select("*", F.inline(cells_to_visit("embedding"))), "visits")
    blocks = index.groupBy("row").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("point_blocks")).join(
        visits.groupBy("row").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "row")
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    left = visits.join(blocks, "row").withColumn("q", F.pmod(F.xxhash64("query"), "query_blocks")) \
        .withColumn("p", all_of("point_blocks"))
    right = index.join(blocks, "row").withColumn("p", F.pmod(F.xxhash64("vec_id"), "point_blocks")) \
        .withColumn("q", all_of("query_blocks"))
    found = left.select("row", "p", "q", "query", "embedding", "columns").groupBy("row", "p", "q").cogroup(
        right.select("row", "p", "q", "vec_id", "embedding", "column").groupBy("row", "p", "q")).applyInPandas(
        lambda a, b: rank_block(a, b, k + 1), FOUND)
    answers = best(found, k + 1, "query").drop("rank").join(queries, "query").drop("query")
    own = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(
        written(answers, "answers"), "embedding").where("vec_id != query_id")
    return best(own.drop("embedding"), k, "query_id").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
