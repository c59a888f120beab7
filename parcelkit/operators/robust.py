"""Regression and trend bands that a few extreme rows or an odd error distribution can't mislead."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.stats import line_fit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Residuals beyond this many scales count linearly.
HUBER_BORDER = 1.35
# Step lengths tried in each pass over the data.
STEPS = (1.0, 0.5, 0.25, 0.1, 0.02)


def huber_terms(x: np.ndarray, y: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Objective, gradient and Hessian of ``scale + scale * H(r / scale)`` over the rows, at coefficients and scale."""
    scale = point[-1]
    r = y - x @ point[:-1]
    inside = np.abs(r) <= HUBER_BORDER * scale
    xi, ri, k = x[inside], r[inside], x.shape[1]
    sign = np.sign(r[~inside])
    value = (
        len(r) * scale + ri @ ri / scale
        + (2 * HUBER_BORDER * np.abs(r[~inside]) - HUBER_BORDER**2 * scale).sum()
    )
    gradient = np.append(
        -2 * xi.T @ ri / scale - 2 * HUBER_BORDER * x[~inside].T @ sign,
        len(r) - ri @ ri / scale**2 - HUBER_BORDER**2 * len(sign),
    )
    hessian = np.empty((k + 1, k + 1))
    hessian[:k, :k] = 2 * xi.T @ xi / scale
    hessian[:k, k] = hessian[k, :k] = 2 * xi.T @ ri / scale**2
    hessian[k, k] = 2 * ri @ ri / scale**3
    return np.concatenate([[value], gradient, hessian.ravel()])


def huber_fit(df: DataFrame, features: Sequence[str], y: str, start: np.ndarray, max_passes: int = 100) -> np.ndarray:
    """Intercept, coefficients and scale that minimise the Huber loss, which is convex in all of them together.

    Newton steps from ``start``.  Each pass over the rows adds up objective, gradient and Hessian at
    several step lengths, and the best of them is taken.  A fit still moving after ``max_passes`` is
    an error.  Rows with a null are left out.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in [*features, y]]).dropna().persist()
    size = len(start)

    def sums(points: list[np.ndarray]) -> list[np.ndarray]:
        def per_task(batches):
            total = 0
            for batch in batches:
                x = np.column_stack([np.ones(len(batch)), batch[list(features)].to_numpy(float)])
                total = total + np.concatenate([huber_terms(x, batch[y].to_numpy(float), p) for p in points])
            if not isinstance(total, int):
                yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

        found = rows.mapInPandas(per_task, "i int, v double").groupBy("i").agg(F.sum("v")).orderBy("i").collect()
        return np.array_split(np.array([v for _, v in found]), len(points))

    point, (now,) = start, sums([start])
    for _ in range(max_passes):
        gradient, hessian = now[1 : 1 + size], now[1 + size :].reshape(size, size)
        step = -np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
        if -gradient @ step <= 1e-13 * abs(now[0]):
            break
        points = [point + t * step for t in STEPS]
        for p in points:
            p[-1] = max(p[-1], point[-1] / 10)
        tried = sums(points)
        best = min(range(len(points)), key=lambda i: tried[i][0])
        if tried[best][0] >= now[0]:
            # Rounding can keep the last digits from falling; anything more is an unfinished fit.
            if -gradient @ step > 1e-10 * abs(now[0]):
                raise ArithmeticError("the robust fit found no way down")
            break
        point, now = points[best], tried[best]
    else:
        raise ArithmeticError(f"robust fit unfinished after {max_passes} passes")
    rows.unpersist()
    return point


# Chances of a Poisson variable with mean 1 to be at most 0, 1, 2, ...
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 20)]))


def resample_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each row is drawn in each resample: Poisson numbers that depend on the row's key only."""
    with np.errstate(over="ignore"):
        # A mixing function spreads (key, resample) evenly over 64 bits.
        z = keys.astype(np.uint64)[:, None] * np.uint64(0xD1342543DE82EF95) + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        z ^= z >> np.uint64(31)
    return np.searchsorted(POISSON, (z >> np.uint64(11)) * 2.0**-53, side="right").astype(float)


def bootstrap_bands(
    df: DataFrame, key: str, xs: Sequence[str], y: str, resamples: int = 1000, points: int = 100, level: float = 0.95
) -> DataFrame:
    """``feature, k, x, fit, lo, hi``: the line of ``y`` on each of ``xs`` with a band from resampled rows.

    All resamples come from one pass: each row counts as often as it is drawn in each, and a line
    needs five sums only.  The draws depend on ``key``, so the partitioning of the rows changes nothing.
    Without two different values of x there is no line.
    """
    spark = df.sparkSession
    xs = list(xs)
    rows = df.select(F.col(key).cast("long").alias("_key"), *[F.col(c).cast("double").alias(c) for c in [*xs, y]]).dropna()
    # Sums are taken from the lowest values up, so a constant x gives exact zeros.
    low = rows.agg(*[F.min(c).alias(c) for c in [*xs, y]]).first()
    shift = {c: low[c] or 0.0 for c in [*xs, y]}
    names = ["n", "sx", "sy", "sxx", "sxy"]

    def per_task(batches):
        total = np.zeros((len(xs), resamples, 5))
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                drawn, v = resample_weights(part["_key"].to_numpy(), resamples).T, part[y].to_numpy() - shift[y]
                for i, x in enumerate(xs):
                    u = part[x].to_numpy() - shift[x]
                    total[i] += drawn @ np.column_stack([np.ones(len(u)), u, v, u * u, u * v])
        for x, sums in zip(xs, total):
            yield pd.DataFrame(sums, columns=names).assign(feature=x, resample=np.arange(resamples))

    sums = rows.mapInPandas(per_task, ", ".join(f"{c} double" for c in names) + ", feature string, resample int")
    sums = sums.groupBy("feature", "resample").agg(*[F.sum(c).alias(c) for c in names])
    slope = F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), F.col("n") * F.col("sxx") - F.col("sx") ** 2)
    lines = sums.withColumn("slope", slope).select("feature", "slope", "sx", "sy", "n")
    fits = None
    for x in xs:
        one = line_fit(df, x, y).select(F.lit(x).alias("feature"), F.lit(shift[x]).alias("from"), "min_x", "max_x", F.col("slope").alias("a"), F.col("intercept").alias("b"))
        fits = one if fits is None else fits.unionAll(one)
    steps = spark.range(points + 1).select(F.col("id").cast("int").alias("k"))
    at = fits.crossJoin(steps).withColumn("x", F.col("min_x") + F.col("k") * (F.col("max_x") - F.col("min_x")) / points)
    value = shift[y] + F.try_divide("sy", "n") + F.col("slope") * (F.col("x") - F.col("from") - F.try_divide("sx", "n"))
    tail = (1 - level) / 2
    return at.join(lines, "feature").groupBy("feature", "k").agg(
        F.first("x").alias("x"), F.first(F.col("b") + F.col("a") * F.col("x")).alias("fit"),
        F.percentile(value, tail).alias("lo"), F.percentile(value, 1 - tail).alias("hi"),
    )
