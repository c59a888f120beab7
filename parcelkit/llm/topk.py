"""Exact search for the vectors with the highest inner products, by distance to pivots.

Every vector is filed under its nearest pivot, by its distance to it.  Sorted that way, the table
is cut into shelves, and each shelf into rings around a pivot.  A query first searches the shelf
on which it would lie itself.  Its worst result so far then gives a radius: by the triangle
inequality, a ring holds nothing better when its distances to the pivot differ from the query's by
more than that.  The query visits the remaining shelves only, nearest rings first.

Highest inner products become shortest distances through one more dimension, which gives all
vectors of the table the same length.

Results are exact.  How much is skipped depends on the data: little for vectors without clusters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.llm.vectors import RING_ROWS, Best, Shape, past_shelves, whole_vectors
from parcelkit.llm.work import keep, read_table

# Pivots are this many of the table's own vectors.
PIVOTS = 64
FOUND = "array<struct<score:double,id:long>>"
ASKED = f"shelf int, _id long, _vector array<long>, pivot int, distance double, home int, found {FOUND}"


class Pivots:
    """Distances to the pivots, in the space where all vectors of the table are equally long."""

    def __init__(self, points: np.ndarray, reach: float):
        self.points, self.reach = points.astype(float), reach
        self.squared = (self.points**2).sum(axis=1)
        self.lift = np.sqrt(np.maximum(reach - self.squared, 0))

    def distances(self, x: np.ndarray, lifted: bool) -> np.ndarray:
        """One row for each vector of ``x``; queries aren't lifted."""
        x = x.astype(float)
        squared = (x**2).sum(axis=1)
        inner, length = x @ self.points.T, squared
        if lifted:
            lift = np.sqrt(np.maximum(self.reach - squared, 0))
            inner, length = inner + lift[:, None] * self.lift, np.full(len(x), self.reach)
        return np.sqrt(np.maximum(length[:, None] + self.reach - 2 * inner, 0))

    def radius(self, x: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How far a vector of at least that score can lie from each query, with room for rounding."""
        length = (x.astype(float) ** 2).sum(axis=1)
        return np.sqrt(np.maximum(length + self.reach - 2 * scores, 0)) + 1e-6 * np.sqrt(self.reach) + 1e-6


class Rings:
    """The rows of a shelf in rings of one pivot each."""

    def __init__(self, rows: pd.DataFrame, shape: Shape):
        ids, vectors = rows["_id"].to_numpy(np.int64), shape.matrix(rows["_vector"])
        pivot, distance = rows["pivot"].to_numpy(int), rows["distance"].to_numpy(float)
        # Copies of a row lie next to each other and count once.
        copy = np.zeros(len(ids), bool)
        copy[1:] = (ids[1:] == ids[:-1]) & (vectors[1:] == vectors[:-1]).all(axis=1)
        self.rings = []
        for p in np.unique(pivot):
            own = np.flatnonzero((pivot == p) & ~copy)
            for start in range(0, len(own), RING_ROWS):
                ring = own[start : start + RING_ROWS]
                low, high = distance[ring].min(), distance[ring].max()
                ring = ring[np.argsort(ids[ring], kind="stable")]
                self.rings.append((p, low, high, ids[ring], vectors[ring]))


def gap(distance: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least distance between a query and a ring, both given by their distances to its pivot."""
    return np.maximum(np.maximum(low - distance, distance - high), 0)


def file_vectors(vectors: DataFrame, shape: Shape, pivots: Pivots, shelves: int) -> DataFrame:
    """The table on its shelves: ``shelf``, ``pivot`` and ``distance`` beside each vector."""

    def measure(batches):
        for batch in batches:
            away = pivots.distances(shape.matrix(batch["_vector"]), lifted=True)
            nearest = away.argmin(axis=1)
            yield batch.assign(pivot=nearest, distance=away[np.arange(len(batch)), nearest])

    def number(batches):
        for batch in batches:
            yield batch.assign(shelf=TaskContext.get().partitionId())

    columns = "_id long, _vector array<long>, pivot int, distance double"
    filed = vectors.select("_id", "_vector").mapInPandas(measure, columns)
    return filed.repartitionByRange(shelves, "pivot", "distance", "_id").mapInPandas(number, f"{columns}, shelf int")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` best rows of ``vectors`` for each query.

    Both tables come from :func:`whole_vectors`.  The score is the inner product, and ties go to the
    smaller id.  A query doesn't find rows with its own id.  Copies of a row count once.  Of queries
    that share an id, the one with the smallest vector is asked.  Shorter vectors are filled up with
    zeros.  Without vectors or queries the result is empty.

    The driver reads the pivots and, for each shelf, the range of distances around each of its
    pivots: some 30 bytes for 64 MB of vectors.
    """
    spark = vectors.sparkSession
    queries = queries.groupBy("_id").agg(F.min("_vector").alias("_vector"))
    both = Shape(vectors.select("_id", "_vector").unionByName(queries))
    shelves = both.shelves(spark.sparkContext.defaultParallelism)
    sample = vectors.orderBy(F.xxhash64("_id"), "_id").limit(PIVOTS).select("_vector").toPandas()["_vector"]
    pivots = Pivots(np.unique(both.matrix(sample), axis=0), both.reach)
    filed = keep(file_vectors(vectors, both, pivots, shelves), "filed")
    ranges = filed.groupBy("shelf", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    at = ranges.toPandas().sort_values(["shelf", "pivot"]).reset_index(drop=True)
    at_shelf, at_pivot = at["shelf"].to_numpy(int), at["pivot"].to_numpy(int)
    low, high = at["low"].to_numpy(float), at["high"].to_numpy(float)

    def gaps(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        away = pivots.distances(x, lifted=False)
        return away, gap(away[:, at_pivot], low, high)

    def send_home(batches):
        for batch in batches:
            if not len(at):
                continue
            x = both.matrix(batch["_vector"])
            away, between = gaps(x)
            nearest = away.argmin(axis=1)
            # The ring around the nearest pivot that holds the query's distance, or the next one to it.
            between[at_pivot[None, :] != nearest[:, None]] += 2 * np.sqrt(both.reach) + 1
            home = at_shelf[between.argmin(axis=1)]
            yield batch.assign(
                shelf=home, home=home, pivot=nearest, distance=away[np.arange(len(x)), nearest], found=[[]] * len(x)
            )

    def send_on(batches):
        for batch in batches:
            x = both.matrix(batch["_vector"])
            worst = np.array([f[-1]["score"] if len(f) == k else -np.inf for f in batch["found"]])
            near = gaps(x)[1] <= pivots.radius(x, worst)[:, None]
            for shelf in np.unique(at_shelf):
                open_to = near[:, at_shelf == shelf].any(axis=1) & (batch["home"] != shelf).to_numpy()
                if open_to.any():
                    yield batch[open_to].assign(shelf=shelf)

    def search(rings: Rings, asked: pd.DataFrame) -> pd.DataFrame:
        x, ids = both.matrix(asked["_vector"]), asked["_id"].to_numpy(np.int64)
        away, best = pivots.distances(x, lifted=False), Best(len(x), k)
        known = np.array([f[-1]["score"] if len(f) == k else -np.inf for f in asked["found"]])
        between = np.column_stack([gap(away[:, p], lo, hi) for p, lo, hi, _, _ in rings.rings])
        for i in np.argsort(between.min(axis=0)):
            radius = pivots.radius(x, np.maximum(best.scores[:, -1], known))
            near = np.flatnonzero(between[:, i] <= radius)
            for part in np.array_split(near, -(-len(near) // 1024) or 1):
                if len(part):
                    scores = x[part] @ rings.rings[i][4].T
                    scores[ids[part, None] == rings.rings[i][3]] = -np.inf
                    best.offer(scores, rings.rings[i][3], part)
        found = [
            [{"score": s, "id": i} for s, i in zip(scores, got) if s > -np.inf] for scores, got in zip(best.scores, best.ids)
        ]
        return asked.assign(found=found)[[c.split()[0] for c in ASKED.split(", ")]]

    def visit(asked: DataFrame) -> DataFrame:
        order = ["pivot", "distance", "_id"]
        return past_shelves(filed, asked, shelves, order, lambda rows: Rings(rows, both), search, ASKED)

    first = keep(visit(queries.mapInPandas(send_home, ASKED)), "nearest")
    found = first.unionByName(visit(first.mapInPandas(send_on, ASKED)))
    rows = found.select(F.col("_id").alias("query_id"), F.inline("found")).withColumnRenamed("id", "vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` for every fiftieth of its vectors."""
    vectors = whole_vectors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("_id") % 50 == 0))
