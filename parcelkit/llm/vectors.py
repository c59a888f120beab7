"""Whole-number vectors, and a search that takes query vectors past shelves of a large table.

A shelf is a bounded piece of the table.  It lies in the memory of one task while the queries that
may find something on it stream past, so neither a popular vector nor a popular label gathers in
one place, and no task holds more than one shelf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of vectors on a shelf, and how many rows of it are scored at a time.
SHELF_BYTES = 64 << 20
RING_ROWS = 4096
# Small tables are spread over all cores, but not into shelves of fewer rows than this.
LEAST_ROWS = 2048


def whole_vectors(df: DataFrame, key: str, vector: str, label: str | None = None, scale: int = 256) -> DataFrame:
    """``_id``, ``_vector`` (each component times ``scale``, rounded down) and, if asked for, ``_label``.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    columns = [F.col(key).cast("long").alias("_id"), whole.alias("_vector")]
    return df.where(finite).select(*columns, *([F.col(label).cast("long").alias("_label")] if label else []))


class Shape:
    """Row count, longest vector and largest squared length of a table, and the number type that holds its scores exactly."""

    def __init__(self, vectors: DataFrame):
        squared = F.aggregate("_vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        row = vectors.agg(F.count("*"), F.max(F.size("_vector")), F.max(squared)).first()
        self.rows, self.width, self.reach = row[0], row[1] or 0, row[2] or 0.0
        # No sum of products, finished or not, exceeds the largest squared length.
        if self.reach >= 2**53:
            raise ArithmeticError("vectors this long have scores that are not exact in double precision")
        self.dtype = "float32" if self.reach < 2**24 else "float64"

    def shelves(self, cores: int) -> int:
        """How many shelves the table fills."""
        fit = max(1, SHELF_BYTES // max(1, self.width * np.dtype(self.dtype).itemsize))
        return max(1, -(-self.rows // fit), min(cores, self.rows // LEAST_ROWS))

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        """One row for each vector; shorter ones are filled up with zeros."""
        out = np.zeros((len(vectors), self.width), self.dtype)
        for row, vector in zip(out, vectors):
            row[: len(vector)] = vector
        return out


def past_shelves(
    shelved: DataFrame, asked: DataFrame, shelves: int, order: list[str],
    load: Callable[[pd.DataFrame], object], search: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """``search(load(rows of a shelf), queries)`` for the queries that ``asked`` sends to each ``shelf``.

    Queries come in bounded batches, sorted by ``order``.
    """

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shelf, rows, loaded = None, [], None
        for batch in batches:
            for (at, is_query), part in batch.groupby(["shelf", "is_query"]):
                if at != shelf:
                    shelf, rows, loaded = at, [], None
                if not is_query:
                    rows.append(part)
                    continue
                if loaded is None:
                    loaded, rows = load(pd.concat(rows) if rows else part[:0]), []
                yield search(loaded, part)

    both = shelved.withColumn("is_query", F.lit(False)).unionByName(
        asked.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    return both.repartition(shelves, "shelf").sortWithinPartitions("shelf", "is_query", *order).mapInPandas(visit, schema)


class Best:
    """The ``k`` best rows found for each query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray, queries: np.ndarray | None = None) -> None:
        """Take in ``scores`` of the rows ``ids`` (ascending) for ``queries`` (default: all); -inf is no offer."""
        queries = np.arange(len(self.scores)) if queries is None else queries
        k = self.scores.shape[1]
        last, last_id = self.scores[queries, -1:], self.ids[queries, -1:]
        better = (scores > last) | ((scores == last) & (ids < last_id) & np.isfinite(last))
        if better.sum() > 4 * k * len(queries) and len(ids) > k:
            # Of the rows at the k-th best score, only the k with the smallest ids can count.
            least = np.partition(scores, len(ids) - k, axis=1)[:, [len(ids) - k]]
            level = scores == least
            better &= (scores > least) | (level & (np.cumsum(level, axis=1) <= k))
        row, column = np.nonzero(better)
        if not len(row):
            return
        touched, row = np.unique(row, return_inverse=True)
        at = queries[touched]
        row = np.concatenate([row, np.repeat(np.arange(len(at)), k)])
        score = np.concatenate([scores[better], self.scores[at].ravel()])
        found = np.concatenate([ids[column], self.ids[at].ravel()])
        order = np.lexsort((found, -score, row))
        first = np.searchsorted(row[order], np.arange(len(at)))
        chosen = order[first[:, None] + np.arange(k)]
        self.scores[at], self.ids[at] = score[chosen], found[chosen]
