"""Least squares, lasso and Tweedie fits against independent NumPy checks on made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from parcelkit.operators.features import monomials
from parcelkit.operators.regression import tweedie_unit_half_deviance
from parcelkit.plans.modelling import ModelSpec, evaluate_presets, fit_report, holdout_evaluation, model_search, prediction_errors

FEATS = ["a_s", "b_s", "c_s", "d_s"]


def made_up_rows(n: int = 1500, seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, (n, 4))
    la = (rng.uniform(size=n) < 0.5).astype(float)
    ve = ((1 - la) * (rng.uniform(size=n) < 0.4)).astype(float)  # exclusive 0/1 columns
    y = 200000 + 300000 * x[:, 0] + 150000 * x[:, 1] ** 2 - 50000 * x[:, 2] * x[:, 3] + 80000 * la + rng.normal(0, 30000, n)
    split = np.where(np.arange(n) % 5 < 3, "train", np.where(np.arange(n) % 5 == 3, "validate", "test"))
    return pd.DataFrame(
        {"parcelid": np.arange(n), "split": split, "a_s": x[:, 0], "b_s": x[:, 1], "c_s": x[:, 2], "d_s": x[:, 3],
         "la_s": la, "ve_s": ve, "taxvaluedollarcnt": np.abs(y) + 1000}
    )


def design(pdf: pd.DataFrame, feats, degree: int) -> np.ndarray:
    cols = []
    for m in monomials(feats, degree):
        v = np.ones(len(pdf))
        for c in m:
            v = v * pdf[c].to_numpy()
        cols.append(v)
    return np.column_stack(cols)


def scores(y, pred):
    sse = float(((y - pred) ** 2).sum())
    return np.sqrt(sse / len(y)), 1 - sse / float(((y - y.mean()) ** 2).sum())


@pytest.fixture(scope="module")
def rows(spark):
    pdf = made_up_rows()
    return pdf, spark.createDataFrame(pdf).repartition(6)


def test_least_squares_matches_lstsq(rows):
    pdf, df = rows
    spec = ModelSpec("lr", "ols", tuple(FEATS))
    got = {r["split"]: r for r in fit_report(df, spec).collect()}
    tr = pdf[pdf.split == "train"]
    coef, *_ = np.linalg.lstsq(design(tr, FEATS, 1), tr.taxvaluedollarcnt.to_numpy(), rcond=None)
    assert got["train"]["intercept"] == pytest.approx(coef[0], rel=1e-9)
    assert got["train"]["coefficients"] == pytest.approx(list(coef[1:]), rel=1e-9)
    for s in ("train", "validate", "test"):
        part = pdf[pdf.split == s]
        rmse, r2 = scores(part.taxvaluedollarcnt.to_numpy(), design(part, FEATS, 1) @ coef)
        assert got[s]["n"] == len(part)
        assert got[s]["rmse"] == pytest.approx(rmse, rel=1e-9)
        assert got[s]["r2"] == pytest.approx(r2, rel=1e-9)


def test_rank_deficient_polynomial_predictions(rows):
    pdf, df = rows
    feats = ["a_s", "b_s", "la_s", "ve_s"]
    spec = ModelSpec("poly", "poly", tuple(feats), degree=4)
    got = {r["model"]: r for r in holdout_evaluation(df, [spec]).collect()}["poly"]
    tr, te = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    coef, *_ = np.linalg.lstsq(design(tr, feats, 4), tr.taxvaluedollarcnt.to_numpy(), rcond=1e-10)
    rmse, r2 = scores(te.taxvaluedollarcnt.to_numpy(), design(te, feats, 4) @ coef)
    assert got["n_test"] == len(te)
    assert got["rmse_test"] == pytest.approx(round(rmse, 2), abs=0.011)
    assert got["r2_test"] == pytest.approx(round(r2, 4), abs=1.1e-4)


def test_lasso_optimality(rows):
    pdf, df = rows
    alpha = 9000.0
    spec = ModelSpec("lasso", "lasso", tuple(FEATS), alpha=alpha)
    r = {x["split"]: x for x in fit_report(df, spec).collect()}["train"]
    tr = pdf[pdf.split == "train"]
    x, y = tr[FEATS].to_numpy(), tr.taxvaluedollarcnt.to_numpy()
    w, b = np.array(r["coefficients"]), r["intercept"]
    resid = y - b - x @ w
    grad = -(x.T @ resid) / len(y)
    assert abs(resid.mean()) < 1e-6 * abs(y.mean())
    for j in range(len(w)):
        if w[j] != 0:
            assert grad[j] + alpha * np.sign(w[j]) == pytest.approx(0, abs=1e-6 * alpha)
        else:
            assert abs(grad[j]) <= alpha * (1 + 1e-9)


def test_tweedie_stationary(rows):
    pdf, df = rows
    p, alpha = 1.75, 4.0
    spec = ModelSpec("tweedie", "tweedie", ("a_s", "b_s", "c_s"), alpha=alpha, power=p)
    r = {x["split"]: x for x in fit_report(df, spec).collect()}["train"]
    tr = pdf[pdf.split == "train"]
    x = np.column_stack([np.ones(len(tr)), tr[["a_s", "b_s", "c_s"]].to_numpy()])
    y = tr.taxvaluedollarcnt.to_numpy()
    coef = np.array([r["intercept"], *r["coefficients"]])

    def objective(c):
        mu = np.exp(x @ c)
        return tweedie_unit_half_deviance(y, mu, p).mean() + 0.5 * alpha * float((c[1:] ** 2).sum())

    base = objective(coef)
    for j in range(len(coef)):
        for h in (1e-4, -1e-4):
            step = coef.copy()
            step[j] += h
            assert objective(step) >= base - 1e-9 * abs(base)


def test_search_rows_and_presets(rows):
    pdf, df = rows
    out = model_search(df, FEATS, alphas=1.0, degrees=2)
    assert out.count() == 46
    labels = {r["model"] for r in out.collect()}
    assert labels == {"bl_mean", "LinearRegression", "LassoLars", "PolynomialFeature"}
    glm = model_search(df, FEATS[:2], alphas=1.0, degrees=2, powers=2.0)
    assert glm.count() == 1 + 3 * 4
    presets = [ModelSpec("lr", "ols", tuple(FEATS)), ModelSpec("lasso", "lasso", tuple(FEATS), alpha=1.0)]
    got = {r["model"]: r for r in evaluate_presets(df, presets).collect()}
    assert set(got) == {"lr", "lasso"}
    with pytest.raises(ValueError):
        evaluate_presets(df, [ModelSpec("x", "forest", tuple(FEATS))])


def test_prediction_errors_use_test_mean(rows):
    pdf, df = rows
    spec = ModelSpec("poly", "poly", ("a_s", "b_s"), degree=2)
    out = prediction_errors(df, spec).toPandas()
    te = pdf[pdf.split == "test"]
    assert len(out) == len(te)
    assert out.baseline.iloc[0] == pytest.approx(te.taxvaluedollarcnt.mean(), rel=1e-12)
    assert np.allclose(out.residual, out.actual - out.predicted)
