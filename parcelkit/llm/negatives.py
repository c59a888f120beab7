"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Each positive of an anchor asks for the best negatives inside its own window of scores, and the
windows overlap.  The scores of the positives are the windows' upper limits.  They cut the scores
into disjoint slots, and every task keeps the best few negatives of each slot.  Slots of all tasks
are merged in the same way.  Going down from a positive's own slot, the first negatives met are
then the best of its window, so one pass over the table serves all windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.vectors import RING_ROWS, Best, Shape, past_shelves, whole_vectors
from parcelkit.llm.work import keep

# Anchors scored at a time.
BLOCK = 1024
FOUND = "anchor_id long, slot int, vec_id long, score double"


def shelve(rows: DataFrame, shelves: int) -> DataFrame:
    """The table sorted by label and cut into shelves."""

    def number(batches):
        for batch in batches:
            yield batch.assign(shelf=TaskContext.get().partitionId())

    schema = "_id long, _vector array<long>, _label long, shelf int"
    return rows.repartitionByRange(shelves, "_label", "_id").mapInPandas(number, schema)


def best_per_slot(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """The best negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables come from :func:`whole_vectors` and hold a ``_label``.  Scores are inner products;
    higher ones come first, then smaller ids.  An anchor's positives are its first ``positives``
    other rows of the same label.  For each, the first ``negatives`` rows of another label count
    that score at least ``percent`` hundredths of the positive and no more than it.

    Rows without a label take no part.  Copies of a row count once, and each id belongs to one row.
    A negative score has no window, so such positives have no negatives.  The driver reads the
    smallest and largest label of each shelf.
    """
    rows = vectors.where(F.col("_label").isNotNull())
    asked = anchors.where(F.col("_label").isNotNull()).dropDuplicates(["_id"])
    shape = Shape(rows.select("_vector").unionByName(asked.select("_vector")))
    shelves = shape.shelves(vectors.sparkSession.sparkContext.defaultParallelism)
    shelved = keep(shelve(rows, shelves), "labelled")
    labels = [tuple(r) for r in shelved.groupBy("shelf").agg(F.min("_label"), F.max("_label")).collect()]

    def load(shelf: pd.DataFrame):
        ids, row = np.unique(shelf["_id"].to_numpy(np.int64), return_index=True)
        return ids, shelf["_label"].to_numpy(np.int64)[row], shape.matrix(shelf["_vector"].iloc[row])

    def scored(shelf, asked: pd.DataFrame, same_label: bool):
        """Blocks of scores: the anchors of the block, the ids of the rows, and -inf where a row is no candidate."""
        ids, labels, rows = shelf
        anchor_ids, anchor_labels = asked["_id"].to_numpy(np.int64), asked["_label"].to_numpy(np.int64)
        x = shape.matrix(asked["_vector"])
        for first in range(0, len(x), BLOCK):
            block = np.arange(first, min(first + BLOCK, len(x)))
            for start in range(0, len(ids), RING_ROWS):
                ring = slice(start, start + RING_ROWS)
                scores = x[block] @ rows[ring].T
                out = (anchor_labels[block, None] == labels[ring]) != same_label
                scores[out | (anchor_ids[block, None] == ids[ring])] = -np.inf
                yield block, ids[ring], scores

    def table(asked: pd.DataFrame, best: Best, slot: int) -> pd.DataFrame:
        k = best.scores.shape[1]
        found = pd.DataFrame({
            "anchor_id": np.repeat(asked["_id"].to_numpy(), k), "slot": slot,
            "vec_id": best.ids.ravel(), "score": best.scores.ravel().astype(float),
        })
        return found[found["score"] > -np.inf]

    def find_positives(shelf, asked: pd.DataFrame) -> pd.DataFrame:
        best = Best(len(asked), positives)
        for block, ids, scores in scored(shelf, asked, same_label=True):
            best.offer(scores, ids, block)
        return table(asked, best, 0)

    def find_negatives(shelf, asked: pd.DataFrame) -> pd.DataFrame:
        upper = np.full((len(asked), positives + 1), -np.inf)
        for row, scores in zip(upper, asked["limits"]):
            row[: len(scores)] = scores
        # Below the last window nothing is asked for.
        count = asked["limits"].map(len).to_numpy()
        lowest = upper[np.arange(len(asked)), count - 1] * percent / 100
        slots = [Best(len(asked), negatives) for _ in range(positives)]
        for block, ids, scores in scored(shelf, asked, same_label=False):
            scores[scores < np.floor(lowest[block, None])] = -np.inf
            for i, best in enumerate(slots):
                inside = (scores <= upper[block, i, None]) & (scores > upper[block, i + 1, None])
                best.offer(np.where(inside, scores, -np.inf), ids, block)
        return pd.concat([table(asked, best, i) for i, best in enumerate(slots)])

    def visit(asked: DataFrame, wanted, search) -> DataFrame:
        """Send each anchor to the shelves whose labels ``wanted`` accepts."""

        def send(batches):
            for batch in batches:
                for shelf, low, high in labels:
                    go = wanted(batch["_label"], low, high)
                    if go.any():
                        yield batch[go].assign(shelf=shelf)

        sent = asked.mapInPandas(send, ", ".join(f"{n} {t}" for n, t in asked.dtypes) + ", shelf int")
        return past_shelves(shelved, sent, shelves, ["_id"], load, search, FOUND)

    near = visit(asked, lambda label, low, high: (label >= low) & (label <= high), find_positives)
    near = keep(best_per_slot(near, positives).select("anchor_id", "vec_id", "score", "place"), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("_id")).agg(
        F.reverse(F.array_sort(F.collect_list("score"))).alias("limits")
    )
    far = visit(asked.join(limits, "_id"), lambda label, low, high: (label != low) | (label != high), find_negatives)
    slots = best_per_slot(far, negatives).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("slots")
    )
    score = F.col("score").cast("long")

    def in_window(row):
        other = -row["below"].cast("long")
        return (percent * score <= 100 * other) & (other <= score)

    window = F.slice(F.filter("slots", in_window), 1, negatives)
    return near.join(slots, "anchor_id").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), score.alias("positive_score"), F.posexplode(window)
    ).select(
        "anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("negative_id"),
        "positive_score", (-F.col("col.below")).cast("long").alias("negative_score"),
    )


def mined_negatives(labelled: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of a table of ``vec_id``, ``embedding`` and ``label``."""
    rows = whole_vectors(labelled, "vec_id", "embedding", "label")
    return hard_negatives(rows, rows.where(F.col("_id") % 100 == 0))
