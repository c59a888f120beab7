"""Rank, quantile and test statistics: small goldens and brute-force checks on made-up rows."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.functions.census import code_tract, padded_code, tract_of
from parcelkit.operators.features import split_data, split_sizes
from parcelkit.operators.outliers import TrimRule, quantile_trim
from parcelkit.operators.ranks import approx_quantiles, exact_quantiles, midrank_columns
from parcelkit.operators.stats import group_ttest, kruskal_wallis, mann_whitney, spearman


def midranks(v: np.ndarray) -> np.ndarray:
    """Brute force: mean of the 1-based positions each value spans."""
    order = np.sort(v)
    return np.array([(np.searchsorted(order, x, "left") + 1 + np.searchsorted(order, x, "right")) / 2.0 for x in v])


def test_midrank_golden(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 6, 7, 8, 7])], "k long, x double")
    got = {r["k"]: r["x_rank"] for r in midrank_columns(df, "k", ["x"]).collect()}
    assert [got[i] for i in range(5)] == [1, 2, 3.5, 5, 3.5]


def test_midrank_hot_value_and_nulls(spark):
    rng = np.random.default_rng(1)
    n = 3000
    x = rng.integers(0, 50, n).astype(float)
    x[: n // 3] = 7.0  # a third of all rows hold one value
    rows = [(i, None if i % 97 == 0 else float(v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "k long, x double").repartition(7)
    got = {r["k"]: r["x_rank"] for r in midrank_columns(df, "k", ["x"]).collect()}
    present = np.array([v for v in (r[1] for r in rows) if v is not None])
    want = dict(zip([r[0] for r in rows if r[1] is not None], midranks(present)))
    assert all(got[k] is None for k, v in rows if v is None)
    assert all(abs(got[k] - w) < 1e-9 for k, w in want.items())
    m = len(present)
    assert abs(sum(want.values()) - m * (m + 1) / 2) < 1e-6


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    a = np.round(rng.lognormal(10, 2, 2500), 1)
    a[:900] = 42.0
    b = rng.normal(0, 1, 2500)
    rows = [(float(x), None if i % 11 == 0 else float(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    probs = [0.0, 0.005, 0.25, 0.5, 0.75, 0.98, 0.99, 0.9965, 1.0]
    got = {(r["column"], round(r["p"], 6)): r["value"] for r in exact_quantiles(df, ["a", "b"], probs).collect()}
    bb = np.array([r[1] for r in rows if r[1] is not None])
    for p in probs:
        assert got[("a", round(p, 6))] == pytest.approx(np.quantile(a, p), rel=1e-12)
        assert got[("b", round(p, 6))] == pytest.approx(np.quantile(bb, p), rel=1e-12, abs=1e-12)


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    x = rng.exponential(5.0, 20000)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    probs = [0.005, 0.25, 0.5, 0.75, 0.99]
    xs = np.sort(x)
    n = len(xs)
    for r in approx_quantiles(df, ["x"], probs, 0.001).collect():
        v, p = r["value"], r["p"]
        assert v in set(x)
        at_most = np.searchsorted(xs, v, "right")
        below = np.searchsorted(xs, v, "left")
        assert at_most >= p * n - 0.001 * n and below <= p * n + 0.001 * n


def test_quantile_trim_is_successive(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(rng.normal()), float(rng.normal())) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    out = quantile_trim(df, [TrimRule("a", 0.05, 0.95), TrimRule("b", None, 0.5)])
    a = np.array([r[1] for r in rows])
    lo, hi = np.quantile(a, [0.05, 0.95])
    first = [r for r in rows if lo < r[1] < hi]
    cut = np.quantile(np.array([r[2] for r in first]), 0.5)
    want = sorted(r[0] for r in first if r[2] < cut)
    assert sorted(r["k"] for r in out.collect()) == want


def test_mann_whitney_golden(spark):
    df = spark.createDataFrame([(float(v), v >= 4) for v in range(1, 7)], "x double, f boolean")
    r = mann_whitney(df, ["f"], "x").collect()[0]
    assert (r["n1"], r["n2"]) == (3, 6)
    assert r["u"] == pytest.approx(13.5)
    assert r["p_value"] == pytest.approx(0.295583, abs=1e-6)


def test_kruskal_wallis_golden(spark):
    rows = [("a", 1.0)] * 3 + [("b", 2.0)] * 3 + [("c", 2.0)] * 2
    df = spark.createDataFrame(rows, "g string, x double")
    r = kruskal_wallis(df, "g", "x", ["a", "b", "c"]).collect()[0]
    assert (r["n"], r["groups"]) == (8, 3)
    assert r["h"] == pytest.approx(7.0)
    assert r["p_value"] == pytest.approx(0.030197, abs=1e-6)


def test_kruskal_wallis_drops_unlisted_groups_before_ranking(spark):
    rows = [("a", 1.0)] * 3 + [("b", 2.0)] * 3 + [("c", 2.0)] * 2 + [("zz", -5.0)] * 4 + [(None, 0.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    r = kruskal_wallis(df, "g", "x", ["a", "b", "c"]).collect()[0]
    assert r["h"] == pytest.approx(7.0)


def test_group_ttest_golden(spark):
    rows = [("z", float(v)) for v in range(1, 6)] + [("y", -3.0)] * 5 + [("w", 9.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["group"]: r for r in group_ttest(df, "g", "x").collect()}
    overall = np.mean([v for _, v in rows])
    sd = np.std(np.arange(1, 6), ddof=1)
    assert got["z"]["t"] == pytest.approx((3 - overall) / (sd / math.sqrt(5)))
    assert got["y"]["t"] is None and got["w"]["t"] is None  # zero spread, one row
    golden = spark.createDataFrame([("z", float(v)) for v in range(1, 6)] + [("q", -0.5)] * 2, "g string, x double")  # overall mean 2
    r = {x["group"]: x for x in group_ttest(golden, "g", "x").collect()}["z"]
    assert r["t"] == pytest.approx(1.414214, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.230200, abs=1e-6)


def test_spearman_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 800
    y = np.round(rng.normal(size=n), 1)
    x = np.round(y + rng.normal(size=n), 0)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "k long, x double, y double")
    r = spearman(df, ["x"], "y", "k").collect()[0]
    rho = np.corrcoef(midranks(x), midranks(y))[0, 1]
    assert r["n"] == n
    assert r["rho"] == pytest.approx(rho, abs=1e-12)
    assert 0 <= r["p_value"] < 1e-10


def test_split_sizes_and_invariance(spark):
    assert split_sizes(11) == (6, 2, 3)
    df = spark.range(1, 5001).select(F.col("id").alias("parcelid"))
    a = {r["parcelid"]: r["split"] for r in split_data(df, "parcelid").collect()}
    b = {r["parcelid"]: r["split"] for r in split_data(df.repartition(13), "parcelid").collect()}
    assert a == b
    counts = {s: list(a.values()).count(s) for s in ("train", "validate", "test")}
    assert (counts["train"], counts["validate"], counts["test"]) == split_sizes(5000)


def plain_padded(v: float) -> str:
    """Shortest round-trip decimal of ``v`` in plain notation, padded with '0' to 18 characters."""
    text = format(Decimal(repr(v)), "f")
    if "." not in text:
        text += ".0"
    return text.ljust(18, "0")


@pytest.mark.parametrize(
    "value",
    [60371011.101001, 60590524.222019, 61110010.0, 1.5e20, 6037123456.1234567, 60371011.1, 0.000125, 123456789012345678.0],
)
def test_padded_code(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    got = df.select(padded_code(F.col("x")).alias("t")).collect()[0]["t"]
    assert got == plain_padded(value)
    assert plain_padded(60371011.101001) == "60371011.101001000"


def test_spearman_with_gaps_and_constant_column(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(500):
        y = float(np.round(rng.normal(), 1))
        a = float(np.round(y + rng.normal(), 0))
        b = None if i % 7 == 0 else float(rng.integers(0, 5))
        rows.append((i, a, b, 3.0, None if i % 50 == 0 else y))
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, y double")
    got = {r["x"]: r for r in spearman(df, ["a", "b", "c"], "y", "k").collect()}
    for x, idx in (("a", 1), ("b", 2)):
        pairs = [(r[idx], r[4]) for r in rows if r[idx] is not None and r[4] is not None]
        xv, yv = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        assert got[x]["n"] == len(pairs)
        assert got[x]["rho"] == pytest.approx(np.corrcoef(midranks(xv), midranks(yv))[0, 1], abs=1e-12)
    assert got["c"]["rho"] is None and got["c"]["p_value"] is None


def test_approx_iqr_filter_bounds(spark, mid_dir):
    from parcelkit.plans import profiles, recipe

    clean = recipe.prepare_properties(spark, mid_dir).toPandas()
    got = set(profiles.approx_iqr_filter_job(spark, mid_dir).toPandas().parcelid)
    eps = 0.001
    surely_kept = np.ones(len(clean), dtype=bool)
    surely_dropped = np.zeros(len(clean), dtype=bool)
    for c in profiles.IQR_COLUMNS:
        v = clean[c].to_numpy(dtype=float)
        xs = np.sort(v[~np.isnan(v)])
        n = len(xs)

        def allowed(p):
            cand = np.unique(xs)
            at_most = np.searchsorted(xs, cand, "right")
            below = np.searchsorted(xs, cand, "left")
            ok = (at_most >= p * n - eps * n) & (below <= p * n + eps * n)
            return cand[ok].min(), cand[ok].max()

        q1a, q1b = allowed(0.25)
        q3a, q3b = allowed(0.75)
        lower_lo, lower_hi = 2.5 * q1a - 1.5 * q3b, 2.5 * q1b - 1.5 * q3a
        upper_lo, upper_hi = 2.5 * q3a - 1.5 * q1b, 2.5 * q3b - 1.5 * q1a
        present = ~np.isnan(v)
        surely_kept &= ~present | ((v >= lower_hi) & (v <= upper_lo))
        surely_dropped |= present & ((v < lower_lo) | (v > upper_hi))
    ids = clean.parcelid.to_numpy()
    assert set(ids[surely_kept]) <= got
    assert not (set(ids[surely_dropped]) & got)
    spark.catalog.clearCache()


def test_tracts_read_off_the_number_equal_those_of_the_padded_code(spark):
    codes = [None, 0.0, 0.5, 0.00009999999999999999, 1.0, 60371011.101001, 60590524.22202, 61110009.032018, 1e7, 123456789012.5, 9e18, 1e19, 3e25, -60371011.101001]
    rows = spark.createDataFrame([(c,) for c in codes], "x double")
    assert [r[0] for r in rows.select(tract_of(F.col("x"))).collect()] == [r[0] for r in rows.select(code_tract(padded_code(F.col("x")))).collect()]
