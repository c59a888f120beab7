"""The month-by-month test of log error predictions against NumPy, and quantiles of uneven groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.operators.ranks import quantiles_from_ranks, rank_table
from parcelkit.plans import backtest, recipe
from parcelkit.plans.modelling import MODEL_FEATURES, with_county_indicators


def expected(homes):
    out = {}
    for month in sorted(homes.trx_month.unique())[1:]:
        past, now = homes[homes.trx_month < month], homes[homes.trx_month == month]
        used = [c for c in MODEL_FEATURES if past[c].nunique() > 1]
        centre, spread = past[used].mean(), past[used].std(ddof=0)
        design = lambda df: np.column_stack([np.ones(len(df)), (df[used] - centre) / spread]).astype(float)
        coef = np.linalg.lstsq(design(past), past.logerror.to_numpy(), rcond=None)[0]
        for model, guess in (("mean", past.logerror.mean()), ("median", past.logerror.median()), ("least_squares", design(now) @ coef)):
            error = now.logerror - guess
            out[month, model] = (len(past), len(now), error.abs().mean(), (error**2).mean() ** 0.5)
    return out


def check(table, homes):
    got = {(r.month, r.model): (r.n_train, r.n_test, r.mae, r.rmse) for r in table.collect()}
    want = expected(with_county_indicators(homes).toPandas())
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-7), key


def test_backtest_matches_numpy(spark, small_dir):
    homes = recipe.clean_parcels(spark, small_dir)
    check(backtest.logerror_backtest_job(spark, small_dir), homes)


def test_backtest_leaves_out_features_that_never_changed(spark, small_dir):
    homes = recipe.clean_parcels(spark, small_dir).where("trx_month in (2, 5, 6)")
    homes = homes.withColumn("bedroomcnt", F.when(F.col("trx_month") == 2, 3.0).otherwise(F.col("bedroomcnt")))
    check(backtest.logerror_backtest(homes), homes)
    assert backtest.logerror_backtest(homes.where("trx_month = 2")).count() == 0
    assert backtest.logerror_backtest(homes.limit(0)).count() == 0


def test_quantiles_of_a_group_that_holds_most_rows(spark):
    rng = np.random.default_rng(7)
    values = {"hot": rng.lognormal(size=3000) - 1, "one": np.array([5.0]), None: np.repeat([-2.0, 0.0, 7.0], [1, 5, 2])}
    rows = spark.createDataFrame([(g, float(v)) for g, part in values.items() for v in part], "zip string, value double")
    got = {(r.zip, r.p): r.value for r in quantiles_from_ranks(rank_table(rows, group=("zip",)), [0.0, 0.1, 0.5, 1.0], group=("zip",)).collect()}
    want = {(g, p): np.quantile(part, p) for g, part in values.items() if g for p in (0.0, 0.1, 0.5, 1.0)}
    assert {k: v for k, v in got.items() if k[0]} == pytest.approx(want)
