"""Spatial correlation, false discovery rates, robust regression, trend bands and cross-validation against NumPy."""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelkit.operators.ranks import false_discovery_rates
from parcelkit.operators.regression import qr_factors
from parcelkit.operators.robust import bootstrap_bands
from parcelkit.plans import crossval, modelling
from parcelkit.plans.explore import train_rows


def moran(homes: pd.DataFrame, y: np.ndarray) -> tuple[float, float, float]:
    n, place = len(homes), homes[["latitude", "longitude"]].to_numpy() * [0.111, 0.092]
    w = np.zeros((n, n))
    for i in range(n):
        metres = np.hypot(*(place - place[i]).T).round(6)
        order = [j for j in np.lexsort((homes.parcelid, metres)) if j != i][:5]
        w[i, order] = 1 / len(order)
    z, expected = y - y.mean(), -1 / (n - 1)
    value = z @ w @ z / (z @ z)
    a, b = ((w + w.T) ** 2).sum() / 2, ((1 + w.sum(axis=0)) ** 2).sum()
    variance = (n * n * a - n * b + 3 * n * n) / ((n * n - 1) * n * n) - expected**2
    return value, expected, (value - expected) / variance**0.5


def check_moran(got: dict, homes: pd.DataFrame) -> None:
    for name, y in (("logerror", homes.logerror), ("abs_logerror", homes.logerror.abs())):
        value, expected, z = moran(homes, y.to_numpy())
        assert (got[name].moran_i, got[name].expected, got[name].z_score) == pytest.approx((value, expected, z))


def test_false_discovery_rates(spark):
    rng = np.random.default_rng(5)
    p = np.concatenate([[0.0, 1.0, 1.0, 0.01, 0.01, 1e-300], rng.random(300) ** 3])
    got = {r.p: r.q_value for r in false_discovery_rates(spark.createDataFrame([(float(v),) for v in p] + [(None,)], "p double"), "p").collect()}
    for v in p:
        assert got[v] == pytest.approx(min(1.0, min(len(p) * u / (p <= u).sum() for u in p if u >= v)))


def test_trend_bands(spark):
    # Made-up homes whose values spread more with size.
    rng = np.random.default_rng(7)
    x = rng.uniform(500, 3000, 400)
    homes = pd.DataFrame({"k": np.arange(400), "x": x, "same": 3.3, "y": 100 * x + rng.normal(size=400) * x * 20})
    df = spark.createDataFrame(homes)
    got = bootstrap_bands(df.repartition(7), "k", ["x", "same"], "y").toPandas()
    again = bootstrap_bands(df.repartition(2), "k", ["x", "same"], "y").toPandas()
    assert np.allclose(got.sort_values(["feature", "k"]).lo, again.sort_values(["feature", "k"]).lo, equal_nan=True)
    assert got[got.feature == "same"][["fit", "lo", "hi"]].isna().all().all() and len(got) == 202
    band = got[got.feature == "x"].sort_values("k")
    slope, intercept = np.polyfit(x, homes.y, 1)
    assert np.allclose(band.fit, intercept + slope * band.x)
    lines = []
    for _ in range(4000):
        pick = rng.integers(0, 400, 400)
        a, b = np.polyfit(x[pick], homes.y[pick], 1)
        lines.append(b + a * band.x.to_numpy())
    spread = np.std(lines, axis=0)
    low, high = np.quantile(lines, [0.025, 0.975], axis=0)
    assert (np.abs(band.lo - low) < 0.4 * spread).all() and (np.abs(band.hi - high) < 0.4 * spread).all()


def test_cross_validation_refits_without_each_fold(spark, small_dir):
    got = crossval.cross_validated_search_job(spark, small_dir).toPandas()
    assert len(got) == 46
    table = modelling.model_table(spark, small_dir).where("split != 'test'").toPandas()
    fold = table.parcelid.map(lambda k: int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 5 + 1).to_numpy()
    y = table.taxvaluedollarcnt.to_numpy()
    for row in got[got.model.isin(["bl_mean", "LinearRegression", "PolynomialFeature"])].itertuples():
        x = table[list(row.features)].to_numpy(float)
        cols = [np.ones(len(x)), *x.T]
        if row.model == "PolynomialFeature":
            cols += [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
        x, squared = np.column_stack(cols), np.zeros(len(y))
        for f in range(1, 6):
            coef = np.linalg.lstsq(x[fold != f], y[fold != f], rcond=None)[0]
            squared[fold == f] = (y[fold == f] - x[fold == f] @ coef) ** 2
        assert row.cv_rmse == pytest.approx(np.sqrt(squared.mean()), rel=1e-6), row
        assert list(row.fold_rmse) == pytest.approx([np.sqrt(squared[fold == f].mean()) for f in range(1, 6)], rel=1e-6)


def test_factors_of_many_partitions_keep_their_levels(spark):
    n = 2400
    df = spark.range(n, numPartitions=1200).select(F.lit("all").alias("g"), (F.col("id") * 1.0).alias("x"), (F.col("id") % 7 * 1.0).alias("y"))
    factor = qr_factors(df, ["x"], "y", [(), ("x",)], "g")["all"]
    x = np.column_stack([np.ones(n), np.arange(n), np.arange(n) % 7])
    assert factor.n == n and np.allclose(factor.r.T @ factor.r, x.T @ x)
