"""Scoring, feature selection, comparables and clusters against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelkit.plans import clusters, comparables, modelling, recipe, scoring, selection
from parcelkit.sources.tables import table_path


def ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def test_unsold_homes_are_scored(spark, small_dir):
    got = scoring.score_unsold_parcels(spark, small_dir).toPandas().set_index("parcelid")
    raw = pd.read_parquet(table_path(small_dir, "properties_2017"))
    sales = pd.read_parquet(table_path(small_dir, "predictions_2017"))
    raw = raw.sort_values(["assessmentyear", "id"], na_position="first").groupby("parcelid").tail(1)
    raw = raw[(raw.unitcnt.isna() | (raw.unitcnt == 1)) & raw.propertylandusetypeid.isin(recipe.SINGLE_UNIT_LAND_USE)]
    raw = raw.dropna(subset=scoring.HOUSE_FEATURES)
    raw = raw[~raw.parcelid.isin(sales.parcelid[sales.transactiondate.str.startswith("2017")])].set_index("parcelid")
    assert len(got) == len(raw) > 50 and set(got.index) == set(raw.index)

    train = modelling.split_parcels(spark, small_dir).where("split = 'train'").toPandas()
    scale = train[scoring.HOUSE_FEATURES].max()

    def design(df):
        x = (df[scoring.HOUSE_FEATURES] / scale).to_numpy(float)
        return np.column_stack([x, *[x[:, i] * x[:, j] for i in range(3) for j in range(i, 3)]])

    coef = ols(design(train), train.taxvaluedollarcnt)
    want = coef[0] + design(raw) @ coef[1:]
    assert np.allclose(got.predicted[raw.index], want, rtol=1e-6)
    assert np.allclose(got.actual[raw.index], raw.taxvaluedollarcnt, equal_nan=True)


def test_features_are_ranked(spark, small_dir):
    got = selection.select_features_job(spark, small_dir).toPandas().set_index("feature")
    names = [f"{c}_s" for c in modelling.MODEL_FEATURES]
    table = modelling.model_table(spark, small_dir, "standard").toPandas()
    train, validate = table[table.split == "train"], table[table.split == "validate"]
    y, v = train.taxvaluedollarcnt.to_numpy(), validate.taxvaluedollarcnt.to_numpy()

    r2 = np.array([np.corrcoef(train[c], y)[0, 1] ** 2 for c in names])
    assert np.allclose(got.f_score, (len(y) - 2) * r2 / (1 - r2))
    left = list(names)
    while left:
        weakest = left[int(np.abs(ols(train[left].to_numpy(), y)[1:]).argmin())]
        assert got.elimination_rank[weakest[:-2]] == len(left)
        left.remove(weakest)
    chosen: list[str] = []
    while len(chosen) < len(names):
        scores = {}
        for c in [c for c in names if c not in chosen]:
            coef = ols(train[[*chosen, c]].to_numpy(), y)
            error = v - coef[0] - validate[[*chosen, c]].to_numpy() @ coef[1:]
            scores[c] = 1 - (error**2).sum() / ((v - v.mean()) ** 2).sum()
        best = max(scores, key=scores.get)
        chosen.append(best)
        assert got.forward_step[best[:-2]] == len(chosen)
        assert got.forward_r2[best[:-2]] == pytest.approx(scores[best])


def test_constant_features_come_last(spark):
    rows = [("train" if i % 3 else "validate", 0.1, float(i), float(i % 5), 2.0 * i + i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "split string, c_s double, a_s double, b_s double, taxvaluedollarcnt double")
    got = {r.feature: r for r in selection.select_features(df, ["c_s", "a_s", "b_s"]).collect()}
    assert got["c"].f_score is None and got["c"].elimination_rank == 3
    assert got["a"].elimination_rank == 1 and got["a"].forward_step == 1


def brute_comparables(homes: pd.DataFrame, n: int) -> dict:
    homes = homes[homes.calculatedfinishedsquarefeet > 0].sort_values("parcelid").reset_index(drop=True)
    price = (homes.taxvaluedollarcnt / homes.calculatedfinishedsquarefeet).to_numpy()
    out = {}
    for i, home in homes.iterrows():
        metres = np.hypot(0.111 * (homes.latitude - home.latitude), 0.092 * (homes.longitude - home.longitude)).round(6)
        order = [j for j in np.argsort(metres, kind="stable") if j != i][:n]
        out[home.parcelid] = (
            homes.parcelid[order].tolist(),
            metres[order].max() if order else None,
            home.calculatedfinishedsquarefeet * np.median(price[order]) if order else None,
        )
    return out


def check_comparables(got, want):
    assert len(got) == len(want)
    for r in got:
        near, farthest, estimate = want[r.parcelid]
        assert r.comparables == near
        assert r.farthest_m == (farthest if farthest is None else pytest.approx(farthest, abs=1e-5))
        assert r.estimate == (estimate if estimate is None else pytest.approx(estimate))


def test_most_homes_find_their_neighbours_at_the_first_look(spark, tmp_path):
    spread = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)).cast("double")
    homes = spark.range(2000).select(F.col("id").alias("parcelid"), spread(1).alias("latitude"), spread(2).alias("longitude"), F.lit(1.0).alias("price"))
    assert comparables.nearest_homes(homes, 6, str(tmp_path)).count() == 2000
    looks = [spark.read.parquet(str(p)) for p in sorted(tmp_path.glob("*-found"))]
    assert len(looks) <= 3 and looks[1].count() < 1000


def test_first_look_finds_neighbours_without_sorting_pairs(spark):
    # Made-up homes in several tiles.
    spread = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)).cast("double")
    homes = spark.range(2000).select(
        F.col("id").alias("parcelid"), spread(3).alias("latitude"), spread(4).alias("longitude"), F.lit(1.0).alias("price"), F.lit(1).alias("rank")
    )
    look = comparables.first_look(homes, 6, 3400.0, 3390.0, 3)
    plan = look._jdf.queryExecution().toString()
    assert "Join" not in plan and "Window" not in plan
    got = {(r.latitude, r.longitude): [h.parcelid for h in r.near] for r in look.collect()}
    table = homes.orderBy("parcelid").toPandas()
    place = table[["latitude", "longitude"]].to_numpy() * [0.111, 0.092]
    assert len(got) == len(table)
    for i, home in table.iterrows():
        metres = np.hypot(*(place - place[i]).T)
        assert got[home.latitude, home.longitude] == [j for j in np.argsort(metres, kind="stable")[:6] if metres[j] < 3390]


def test_comparables_are_the_nearest_homes(spark, small_dir):
    want = brute_comparables(recipe.clean_parcels(spark, small_dir).toPandas(), 5)
    check_comparables(comparables.comparable_sales(spark, small_dir).collect(), want)


@pytest.mark.parametrize("n_homes", [0, 1, 3, 40])
def test_comparables_with_shared_places(spark, tmp_path, n_homes):
    columns = ["parcelid", "latitude", "longitude", "calculatedfinishedsquarefeet", "taxvaluedollarcnt"]
    # Half of the homes share one place, the others lie on a line with equal steps.
    homes = pd.DataFrame(
        [(100 - i, 34e6 + (i % 2) * i * 1000, -118e6, 1000.0 + i, 1e5 + 7 * i * i) for i in range(n_homes)], columns=columns
    )
    df = spark.createDataFrame(homes.values.tolist(), ", ".join(f"{c} double" for c in columns))
    df = df.withColumn("parcelid", df.parcelid.cast("long"))
    check_comparables(comparables.comparable_homes(df, str(tmp_path)).collect(), brute_comparables(homes, 5))


def test_clusters_are_tight_and_fitted_on_train(spark, small_dir):
    got = clusters.parcel_clusters(spark, small_dir).toPandas().set_index("parcelid")
    table = modelling.model_table(spark, small_dir, "standard").toPandas().set_index("parcelid")
    assert len(got) == len(table) and set(got.cluster) == {1, 2, 3, 4, 5}
    points = table[[f"{c}_s" for c in clusters.CLUSTER_FEATURES]].to_numpy()
    label, train = got.cluster[table.index].to_numpy() - 1, (table.split == "train").to_numpy()

    def distances(x, centres):
        return ((x[:, None] - centres[None]) ** 2).sum(axis=2)

    centres = np.array([points[train & (label == c)].mean(axis=0) for c in range(5)])
    assert (distances(points, centres).argmin(axis=1) == label).mean() >= 0.99
    cost = distances(points[train], centres)[np.arange(train.sum()), label[train]].sum()
    lowest, rng, x = np.inf, np.random.default_rng(0), points[train]
    for _ in range(10):
        own = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(100):
            near = distances(x, own).argmin(axis=1)
            own = np.array([x[near == c].mean(axis=0) if (near == c).any() else own[c] for c in range(5)])
        lowest = min(lowest, distances(x, own).min(axis=1).sum())
    assert cost <= 1.1 * lowest


def test_all_starts_share_each_pass(spark):
    # Made-up points without clear clusters, so that the starts take long and not equally long.
    points = np.random.default_rng(8).normal(size=(3000, 2))
    blocks = clusters.packed(spark.createDataFrame(pd.DataFrame(points, columns=["a", "b"])), ["a", "b"]).persist()
    starts, sc = [points[i : i + 4] for i in (0, 10, 20)], spark.sparkContext

    def fit(some, name):
        sc.setJobGroup(name, name)
        centres = clusters.fit_centres(blocks, some)
        sc.setLocalProperty("spark.jobGroup.id", None)
        cost = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
        return len(sc.statusTracker().getJobIdsForGroup(name)), cost

    single = [fit([start], f"start-{i}") for i, start in enumerate(starts)]
    passes, cost = fit(starts, "all-starts")
    blocks.unpersist()
    assert passes == max(n for n, _ in single) and passes > 3
    assert cost == pytest.approx(min(c for _, c in single))
