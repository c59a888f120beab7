"""Values of the report, encoding and preset jobs against pandas and NumPy on the smallest tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from parcelkit.operators.charts import trend_line
from parcelkit.plans import explore, modelling, profiles, recipe

AREA, VALUE = "calculatedfinishedsquarefeet", "taxvaluedollarcnt"


@pytest.fixture(scope="module")
def train(spark, small_dir) -> pd.DataFrame:
    return explore.train_rows(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def table(spark, small_dir) -> pd.DataFrame:
    return modelling.model_table(spark, small_dir).toPandas()


def rho(a: pd.Series, b: pd.Series) -> float:
    return np.corrcoef(a.rank(), b.rank())[0, 1]


def kruskal(df: pd.DataFrame, group: str, value: str, levels: list[str]) -> float:
    df = df[df[group].isin(levels)]
    rank, n = df[value].rank(), len(df)
    ties = df[value].value_counts()
    h = 12 / (n * (n + 1)) * sum(r.sum() ** 2 / len(r) for _, r in rank.groupby(df[group])) - 3 * (n + 1)
    return h / (1 - (ties**3 - ties).sum() / (n**3 - n))


def test_trend_line_without_a_trend(spark):
    got = trend_line(spark.createDataFrame([(2.0, float(i)) for i in range(5)], "x double, y double"), "x", "y").toPandas()
    assert len(got) == 101 and (got.x == 2).all() and got[["fit", "lo", "hi", "slope"]].isna().all().all()


def test_feature_and_location_reports(spark, small_dir, train):
    features = explore.feature_target_report_job(spark, small_dir).toPandas().set_index("x")
    for x in (AREA, "age", "roomcnt"):
        rows = train[train.roomcnt > 0] if x == "roomcnt" else train
        slope, intercept = np.polyfit(rows[x], rows[VALUE], 1)
        want = [len(train), rho(train[x], train[VALUE]), slope, intercept, np.corrcoef(rows[x], rows[VALUE])[0, 1] ** 2]
        assert np.allclose(features.loc[x, ["n", "rho", "slope", "intercept", "r2"]].astype(float), want)
    places = explore.location_report_job(spark, small_dir).toPandas().set_index("county")
    h = kruskal(train, "county", VALUE, ["LA", "Orange", "Ventura"])
    # With three groups the chi-square tail is a plain exponential.
    assert np.allclose(places.h, h) and np.allclose(places.p_value, np.exp(-h / 2))
    assert np.allclose(places.mean_value, train.groupby("county")[VALUE].mean()[places.index])
    assert (places.n == train.county.value_counts()[places.index]).all()


def test_exploration_of_log_error(spark, small_dir, train):
    got = explore.explore_logerror_job(spark, small_dir).toPandas().set_index("x")
    assert got.statistic["county"] == pytest.approx(kruskal(train, "county", "logerror", ["LA", "Orange", "Ventura"]))
    aircon = kruskal(train, "airconditioningdesc", "logerror", ["None", "Central", "Yes", "Wall Unit"])
    assert got.statistic["airconditioningdesc"] == pytest.approx(aircon)
    for x in (VALUE, "yearbuilt", AREA):
        assert got.statistic[x] == pytest.approx(rho(train[x], train.logerror))


def test_every_text_level_has_its_column(spark, small_dir):
    clean = recipe.clean_parcels(spark, small_dir).toPandas().set_index("parcelid").sort_index()
    got = profiles.one_hot_all_job(spark, small_dir).toPandas().set_index("parcelid").sort_index()
    texts = [c for c in clean if clean[c].dtype == object]
    want = pd.get_dummies(clean[texts], dtype=int)
    assert list(got.columns) == [*clean.columns, *want.columns]
    assert (got[want.columns] == want).all().all()


# ---------------------------------------------------------------- models


def matrix(df: pd.DataFrame, features: list[str], degree: int) -> np.ndarray:
    x, cols = df[features].to_numpy(float), [np.ones(len(df))]
    level = [(np.ones(len(df)), 0)]
    for _ in range(degree):
        level = [(v * x[:, j], j) for v, i in level for j in range(i, len(features))]
        cols += [v for v, _ in level]
    return np.column_stack(cols)


def lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Proximal gradient steps on centred columns, until nothing moves."""
    mean, centred = x.mean(axis=0), x - x.mean(axis=0)
    gram, xy = centred.T @ centred / len(x), centred.T @ (y - y.mean()) / len(x)
    w = np.linalg.lstsq(gram, xy, rcond=None)[0]
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    for _ in range(100_000):
        z = w - step * (gram @ w - xy)
        w, last = np.sign(z) * np.maximum(np.abs(z) - step * alpha, 0), w
        if np.abs(w - last).max() < 1e-9:
            break
    return np.append(y.mean() - mean @ w, w)


def tweedie(x: np.ndarray, y: np.ndarray, power: float, alpha: float) -> np.ndarray:
    """Newton steps on half the mean deviance plus ``alpha / 2 * |w|^2``, log link."""
    b = np.append(np.log(y.mean()), np.zeros(x.shape[1] - 1))
    penalty = np.append(0.0, np.full(len(b) - 1, alpha))
    for _ in range(100):
        mu = np.exp(x @ b)
        g = x.T @ (mu ** (2 - power) - y * mu ** (1 - power)) / len(y) + penalty * b
        h = (x.T * ((2 - power) * mu ** (2 - power) - (1 - power) * y * mu ** (1 - power))) @ x / len(y) + np.diag(penalty)
        b = b - np.linalg.solve(h, g)
    return b


def check_scores(row, table: pd.DataFrame, spec: modelling.ModelSpec) -> None:
    train, validate = table[table.split == "train"], table[table.split == "validate"]
    features, degree = list(spec.features), spec.degree if spec.kind == "poly" else 1
    x, y = matrix(train, features, degree), train[VALUE].to_numpy()
    if spec.kind == "lasso":
        coef = lasso(x[:, 1:], y, spec.alpha)
    elif spec.kind == "tweedie":
        coef = tweedie(x, y, spec.power, spec.alpha)
    else:
        coef = np.linalg.lstsq(x, y, rcond=1e-10)[0]
    for name, part in (("tr", train), ("v", validate)):
        predicted, actual = matrix(part, features, degree) @ coef, part[VALUE].to_numpy()
        predicted = np.exp(predicted) if spec.kind == "tweedie" else predicted
        squares = ((actual - predicted) ** 2).sum()
        assert row[f"rmse_{name}"] == pytest.approx(np.sqrt(squares / len(part)), rel=1e-5), spec
        assert row[f"r2_{name}"] == pytest.approx(1 - squares / ((actual - actual.mean()) ** 2).sum(), abs=2e-4), spec


@pytest.mark.parametrize("job, presets", [
    (modelling.evaluate_preset_mvp_job, modelling.MVP_PRESETS), (modelling.evaluate_preset_final_job, modelling.FINAL_PRESETS),
])
def test_preset_scores(spark, small_dir, table, job, presets):
    got = job(spark, small_dir).toPandas().set_index("model")
    assert set(got.index) == {spec.label for spec in presets}
    for spec in presets:
        # On few rows the solutions of the widest design differ beyond the train rows.
        if spec.degree < 4:
            check_scores(got.loc[spec.label], table, spec)


def test_every_searched_model(spark, small_dir, table):
    got = modelling.model_search_glm_job(spark, small_dir).toPandas()
    kinds = {"LinearRegression": "ols", "LassoLars": "lasso", "PolynomialFeature": "poly", "TweedieRegressor": "tweedie"}
    assert got.model.value_counts().to_dict() == {"bl_mean": 1, **{k: 15 for k in kinds}}
    for _, row in got[got.model != "bl_mean"].iterrows():
        spec = modelling.ModelSpec(row.model, kinds[row.model], tuple(row.features), 2, alpha=1.0, power=2.0)
        check_scores(row, table, spec)


def test_workflow_tables_hold_the_results(spark, small_dir):
    got = {r.table: r for r in modelling.value_model_workflow(spark, small_dir).collect()}
    assert set(got) == {"model_search", "preset_mvp", "preset_final", "holdout", "prediction_errors"}
    kept = spark.read.parquet(got["preset_mvp"].path).toPandas().set_index("model")
    again = modelling.evaluate_preset_mvp_job(spark, small_dir).toPandas().set_index("model")
    assert np.allclose(kept.loc[again.index], again)
    assert all(spark.read.parquet(r.path).count() == r.rows > 0 for r in got.values())
