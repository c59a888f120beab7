"""Cluster parcels by place, size and age, and profile the value-estimate error of each cluster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.features import scale_splits
from parcelkit.plans.modelling import KEY, split_parcels
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import publish_table, read_published

CLUSTER_FEATURES = ["latitude", "longitude", "calculatedfinishedsquarefeet", "age"]


def packed(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """The features of many rows as one ``block``, feature by feature, so that a pass hands over few rows."""
    columns = list(features)

    def pack(batches):
        for batch in batches:
            yield pd.DataFrame({"block": [batch[columns].to_numpy(float).T.tobytes()]})

    return rows.select(*columns).mapInPandas(pack, "block binary")


def fit_centres(blocks: DataFrame, starts: Sequence[np.ndarray], max_passes: int = 200, tol: float = 1e-5) -> np.ndarray:
    """The k-means centres, one in each row, with the smallest squared distances that ``starts`` lead to.

    Each pass over the :func:`packed` points moves the centres of all starts.  A start is done when none of
    its centres moves by more than ``tol``.
    """

    def sums(runs: list[np.ndarray]) -> list[np.ndarray]:
        """For each run a row for each centre: its points, their sum and their squared distances."""

        def per_task(batches):
            total = [np.zeros((len(centres), centres.shape[1] + 2)) for centres in runs]
            for block in (block for batch in batches for block in batch["block"]):
                x = np.frombuffer(block).reshape(runs[0].shape[1], -1)
                length = (x * x).sum(axis=0)
                terms = np.vstack([np.ones_like(length), x, length])
                for own, centres in zip(total, runs, strict=True):
                    squared = (centres * centres).sum(axis=1)[:, None] - 2 * centres @ x
                    least = squared.min(axis=0)
                    terms[-1] = least + length
                    free = np.ones(len(least), bool)
                    for row, distances in zip(own, squared, strict=True):
                        near = free & (distances == least)  # of equally near centres the first
                        free &= ~near
                        row += terms @ near.astype(float)
            yield pd.DataFrame({"sums": [np.concatenate([own.ravel() for own in total])]})

        # One short row for each task, so they are added up here.
        values = np.sum([row["sums"] for row in blocks.mapInPandas(per_task, "sums array<double>").collect()], axis=0)
        ends = np.cumsum([centres.size + 2 * len(centres) for centres in runs])[:-1]
        return [part.reshape(len(centres), -1) for part, centres in zip(np.split(values, ends), runs, strict=True)]

    moving, done = list(starts), []
    for _ in range(max_passes):
        moved = []
        for centres, own in zip(moving, sums(moving), strict=True):
            count = own[:, :1]
            new = np.where(count > 0, own[:, 1:-1] / np.maximum(count, 1), centres)
            still = ((new - centres) ** 2).sum(axis=1).max() <= tol**2
            (done if still else moved).append(new)
        moving = moved
        if not moving:
            break
    runs = done + moving
    return runs[int(np.argmin([own[:, -1].sum() for own in sums(runs)]))]


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """The number, from 1, of the centre nearest to a row."""
    squared = [sum((F.col(c) - float(v)) ** 2 for c, v in zip(features, centre, strict=True)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("squared"), F.lit(i).alias("number")) for i, d in enumerate(squared, 1)]))["number"]


def assign_clusters(points: DataFrame, features: list[str], k: int = 5, starts: int = 6) -> DataFrame:
    """``points`` with the number, from 1, of the nearest of ``k`` centres fitted on the train rows.

    Of several starts the one with the smallest squared distances is taken.  Fewer distinct train
    points than ``k`` give fewer clusters.
    """
    train = points.where(F.col("split") == "train").select(*features)
    vectors = VectorAssembler(inputCols=features, outputCol="_point").transform(train).select("_point").persist()
    try:
        # Without iterations, a fit only chooses where to start.
        first = [KMeans(k=k, seed=seed, maxIter=0, featuresCol="_point").fit(vectors).clusterCenters() for seed in range(starts)]
    finally:
        vectors.unpersist()
    blocks = packed(train, features).persist()
    try:
        centres = fit_centres(blocks, [np.array(c) for c in first])
    finally:
        blocks.unpersist()
    return points.withColumn("cluster", nearest_centre(features, centres))


def cluster_profile(assigned: DataFrame, features: list[str]) -> DataFrame:
    """Per cluster: its rows, its centre (the mean of its train rows) and its mean log error."""
    train = F.col("split") == "train"
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("n_parcels"),
        *[F.avg(F.when(train, F.col(c))).alias(c) for c in features],
        F.avg("logerror").alias("mean_logerror"),
    )


def parcel_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every parcel; both the clusters and their profile are published as tables."""
    root = work_dir(spark, "tables", source_tag(source_dir), "clusters")
    split = split_parcels(spark, source_dir).select(KEY, "split", "logerror", *CLUSTER_FEATURES)
    features = [f"{c}_s" for c in CLUSTER_FEATURES]
    publish_table(assign_clusters(scale_splits(split, CLUSTER_FEATURES, "standard"), features), f"{root}/parcels")
    assigned = read_published(spark, f"{root}/parcels")
    publish_table(cluster_profile(assigned, features), f"{root}/profile")
    return assigned.select(KEY, "split", "cluster")
