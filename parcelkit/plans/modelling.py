"""The value-model recipe: trim, split, scale, then fit and score regression models.

Assessed value (``taxvaluedollarcnt``) is modelled from scaled house features.
The clean parcel table is trimmed (three successive quantile rules), split
60/20/20 by a hash of the parcel id, and its features are scaled with
statistics of the train split only.

All least-squares and lasso models of one run are fitted from a single pass
over the scaled rows: every task reduces its rows to the triangular factor of
the widest design needed, factors are merged per split, and every candidate's
fit and scores are read from those small matrices
(:mod:`parcelkit.operators.regression`).  Tweedie models need their own
passes, but all candidates share each pass.  Result tables are small (one row
per model or split) and are built from the fitted numbers.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.operators import features, outliers, ranks
from parcelkit.operators.features import scale_splits, split_data
from parcelkit.operators.outliers import TrimRule, quantile_trim
from parcelkit.operators.regression import (
    LeastSquaresStats,
    Monomial,
    linear_design,
    linear_prediction,
    lasso_fit,
    log_link_prediction,
    poly_design,
    qr_factors,
    score_predictions,
    subsets,
    tweedie_fit_many,
)
from parcelkit.plans import recipe

# Trims applied to the clean table before splitting: (column, lower quantile, upper quantile).
TRIM_RULES = [
    TrimRule("logerror", 0.005, 0.99),
    TrimRule("taxvaluedollarcnt", None, 0.98),
    TrimRule("structuretaxvaluedollarcnt", None, 0.9965),
]

TARGET = "taxvaluedollarcnt"
KEY = "parcelid"

# Model features before scaling; the county indicators are derived from ``county``.
MODEL_FEATURES = [
    "bathroomcnt", "bedroomcnt", "roomcnt", "calculatedfinishedsquarefeet",
    "latitude", "longitude", "age", "county_LA", "county_Ventura",
]
COUNTY_INDICATORS = {"county_LA": "LA", "county_Ventura": "Ventura"}

# Short feature names used by the presets, mapped to the scaled columns.
SHORT = {
    "baths": "bathroomcnt_s",
    "beds": "bedroomcnt_s",
    "area": "calculatedfinishedsquarefeet_s",
    "rooms": "roomcnt_s",
    "latitude": "latitude_s",
    "longitude": "longitude_s",
    "age": "age_s",
    "LA": "county_LA_s",
    "Ventura": "county_Ventura_s",
}


def cols(*short: str) -> list[str]:
    return [SHORT[s] for s in short]


SEARCH_FEATURES = cols("baths", "beds", "area", "rooms")


@dataclass(frozen=True)
class ModelSpec:
    """A named model: ``kind`` is 'ols', 'poly', 'lasso' or 'tweedie'."""

    label: str
    kind: str
    features: tuple[str, ...]
    degree: int = 1
    alpha: float = 0.0
    power: float = 0.0


MVP_PRESETS = [
    ModelSpec("lr", "ols", tuple(cols("baths", "beds", "area", "rooms"))),
    ModelSpec("poly", "poly", tuple(cols("baths", "beds", "area")), degree=2),
    ModelSpec("lasso", "lasso", tuple(cols("beds", "area", "rooms")), alpha=9.0),
    ModelSpec("tweedie", "tweedie", tuple(cols("beds", "area", "rooms")), alpha=4.0, power=1.75),
]
_FINAL_LINEAR = tuple(cols("baths", "beds", "rooms", "area", "latitude", "longitude", "LA", "Ventura", "age"))
FINAL_PRESETS = [
    ModelSpec("lr", "ols", _FINAL_LINEAR),
    ModelSpec("poly", "poly", tuple(cols("beds", "area", "latitude", "longitude", "LA", "Ventura", "age")), degree=4),
    ModelSpec("lasso", "lasso", _FINAL_LINEAR, alpha=1.0),
]
HOLDOUT_MODELS = [
    ModelSpec("poly_mvp", "poly", tuple(cols("baths", "beds", "area")), degree=2),
    ModelSpec("poly_final", "poly", tuple(cols("beds", "area", "latitude", "longitude", "LA", "Ventura", "age")), degree=4),
]


# ---------------------------------------------------------------- data steps


def trimmed(clean: DataFrame) -> DataFrame:
    return quantile_trim(clean, TRIM_RULES)


def split(clean: DataFrame) -> DataFrame:
    """Trim, then split."""
    return split_data(trimmed(clean), KEY)


def split_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trimmed and split clean table, built once for each state of the sources."""
    steps = [sys.modules[__name__], features, outliers, ranks]
    return recipe.built_once(spark, source_dir, "split", lambda: split(recipe.clean_parcels(spark, source_dir)), steps=steps)


def with_county_indicators(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.when(F.col("county") == level, 1.0).otherwise(0.0) for name, level in COUNTY_INDICATORS.items()}
    )


def scaled(split_df: DataFrame, kind: str = "minmax") -> DataFrame:
    """parcelid, split, the nine scaled features and the target, statistics from train rows only."""
    base = with_county_indicators(split_df).select(KEY, "split", *MODEL_FEATURES, TARGET)
    out = scale_splits(base, MODEL_FEATURES, kind)
    return out.select(KEY, "split", *[f"{c}_s" for c in MODEL_FEATURES], TARGET)


def model_table(spark: SparkSession, source_dir: str, kind: str = "minmax") -> DataFrame:
    """The scaled model table of a source folder."""
    return scaled(split_parcels(spark, source_dir), kind)


# ---------------------------------------------------------------- least squares


def design_of(spec: ModelSpec) -> list[Monomial]:
    if spec.kind == "poly":
        return poly_design(spec.features, spec.degree)
    if spec.kind in ("ols", "lasso"):
        return linear_design(spec.features)
    raise ValueError(f"no linear design for {spec.kind}")


def least_squares_stats(df: DataFrame, specs: Sequence[ModelSpec]) -> LeastSquaresStats:
    """One data pass: triangular factors per split for the union of the specs' designs."""
    monos: list[Monomial] = [()]
    for spec in specs:
        for m in design_of(spec):
            if m not in monos:
                monos.append(m)
    base = sorted({c for s in specs for c in s.features})
    factors = qr_factors(df, base, TARGET, monos, "split")
    return LeastSquaresStats(monos, factors)


def fit_linear(stats: LeastSquaresStats, spec: ModelSpec) -> tuple[list[Monomial], np.ndarray]:
    """Design and coefficients of an 'ols', 'poly' or 'lasso' spec fitted on train."""
    design = design_of(spec)
    if spec.kind == "lasso":
        return design, lasso_fit(stats, design[1:], spec.alpha)
    return design, stats.fit(design, "train")


def _check(spec_label: str, kinds: set[str], spec: ModelSpec) -> None:
    if spec.kind not in kinds:
        raise ValueError(f"unknown model {spec_label!r}")


# ---------------------------------------------------------------- result tables

SPLITS = ("train", "validate", "test")
_FIT_SCHEMA = "split string, n bigint, rmse double, r2 double, intercept double, coefficients array<double>"


def fit_report(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Per split: n, rmse, r2 and the fitted intercept and coefficients of one model."""
    spark = df.sparkSession
    if spec.kind == "tweedie":
        model = tweedie_fit_many(df.where(F.col("split") == "train"), TARGET, [(spec.features, spec.power, spec.alpha)])[0]
        scores = score_predictions(df, {"m": log_link_prediction(spec.features, model.coef)}, TARGET)
        coef = model.coef
        return scores.select(
            "split", "n", "rmse", "r2",
            F.lit(float(coef[0])).alias("intercept"),
            F.array(*[F.lit(float(c)) for c in coef[1:]]).alias("coefficients"),
        )
    stats = least_squares_stats(df, [spec])
    design, coef = fit_linear(stats, spec)
    rows = []
    for s in SPLITS:
        if stats.n(s) == 0:
            continue
        n, rmse, r2 = stats.score(s, design, coef)
        rows.append((s, n, rmse, r2, float(coef[0]), [float(c) for c in coef[1:]]))
    return spark.createDataFrame(rows, _FIT_SCHEMA)


def fit_report_scores(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return fit_report(df, spec).select("split", "n", "rmse", "r2")


def mean_baseline(df: DataFrame) -> DataFrame:
    """Predict the train mean for every row; score train and validate (unrounded)."""
    y = F.col(TARGET)
    train_mean = df.where(F.col("split") == "train").agg(F.avg(y).alias("train_mean"))
    scores = score_predictions(df.crossJoin(F.broadcast(train_mean)), {"bl_mean": F.col("train_mean")}, TARGET)
    wide = scores.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("rmse"))).alias("rmse_tr"),
        F.max(F.when(F.col("split") == "validate", F.col("rmse"))).alias("rmse_v"),
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("r2_tr"),
        F.max(F.when(F.col("split") == "validate", F.col("r2"))).alias("r2_v"),
    )
    return wide.crossJoin(train_mean).select("model", "train_mean", "rmse_tr", "rmse_v", "r2_tr", "r2_v")


def _round_scores(rmse_tr, rmse_v, r2_tr, r2_v):
    return round(rmse_tr, 2), round(rmse_v, 2), round(r2_tr, 4), round(r2_v, 4)


_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("params", T.StringType()),
        T.StructField("rmse_tr", T.DoubleType()),
        T.StructField("rmse_v", T.DoubleType()),
        T.StructField("r2_tr", T.DoubleType()),
        T.StructField("r2_v", T.DoubleType()),
    ]
)


def _as_list(v) -> list:
    return list(v) if isinstance(v, (list, tuple)) else [v]


def linear_candidates(
    subset: Sequence[str], alphas: Sequence[float], degrees: Sequence[int]
) -> list[tuple[str, str, list[Monomial], float | None]]:
    """Model, parameters and design of each candidate on these features; the last value is a lasso's alpha."""
    lin = linear_design(subset)
    return (
        [("LinearRegression", "None", lin, None)]
        + [("LassoLars", f"alpha={a:g}", lin, float(a)) for a in alphas]
        + [("PolynomialFeature", f"degree={d}", poly_design(subset, int(d)), None) for d in degrees]
    )


def fit_candidate(stats: LeastSquaresStats, design: list[Monomial], alpha: float | None) -> np.ndarray:
    return stats.fit(design) if alpha is None else lasso_fit(stats, design[1:], alpha)


def model_search(
    df: DataFrame,
    features: Sequence[str] = tuple(SEARCH_FEATURES),
    alphas: float | Sequence[float] = 1.0,
    degrees: int | Sequence[int] = 2,
    powers: float | Sequence[float] | None = None,
) -> DataFrame:
    """Baseline, then per non-empty feature subset: OLS, lasso per alpha, polynomial per degree.

    With ``powers``, a Tweedie log-link model per alpha and power is added for
    each subset.  rmse is rounded half to even to 2 decimals and r2 to 4.
    Every least-squares and lasso candidate is read from one set of factors,
    so the data is read once however many candidates there are.  The factors
    are small, and Spark tasks fit the subsets from them.
    """
    feats = list(features)
    alphas, degrees = _as_list(alphas), _as_list(degrees)
    spark = df.sparkSession
    base = mean_baseline(df).collect()[0]
    rows = [("bl_mean", [], "None", base["rmse_tr"], base["rmse_v"], base["r2_tr"], base["r2_v"])]

    widest = [ModelSpec("all", "poly", tuple(feats), degree=max(degrees))] if degrees else []
    stats = least_squares_stats(df, widest + [ModelSpec("lin", "ols", tuple(feats))])

    def scores(design, coef):
        _, rmse_tr, r2_tr = stats.score("train", design, coef)
        _, rmse_v, r2_v = stats.score("validate", design, coef)
        return _round_scores(rmse_tr, rmse_v, r2_tr, r2_v)

    def fit_subsets(batches):
        for batch in batches:
            found = []
            for subset in map(list, batch["subset"]):
                for model, params, design, alpha in linear_candidates(subset, alphas, degrees):
                    found.append((model, subset, params, *scores(design, fit_candidate(stats, design, alpha))))
            yield pd.DataFrame(found, columns=_SEARCH_SCHEMA.names)

    candidates = spark.createDataFrame([(list(subset),) for subset in subsets(feats)], "subset array<string>")
    fitted = candidates.mapInPandas(fit_subsets, _SEARCH_SCHEMA)
    tweedie_candidates = [
        (subset, float(p), float(a)) for subset in subsets(feats) for a in alphas for p in _as_list(powers)
    ] if powers is not None else []
    if tweedie_candidates:
        train = df.where(F.col("split") == "train")
        models = tweedie_fit_many(train, TARGET, tweedie_candidates)
        preds = {str(i): log_link_prediction(m.features, m.coef) for i, m in enumerate(models)}
        scored = {
            (r["model"], r["split"]): (r["rmse"], r["r2"])
            for r in score_predictions(df.where(F.col("split").isin("train", "validate")), preds, TARGET).collect()
        }
        for i, m in enumerate(models):
            rmse_tr, r2_tr = scored[(str(i), "train")]
            rmse_v, r2_v = scored[(str(i), "validate")]
            rows.append(
                ("TweedieRegressor", list(m.features), f"power={m.power:g},alpha={m.alpha:g}", *_round_scores(rmse_tr, rmse_v, r2_tr, r2_v))
            )
    return spark.createDataFrame(rows, _SEARCH_SCHEMA).unionByName(fitted)


_PRESET_SCHEMA = "model string, rmse_tr double, rmse_v double, r2_tr double, r2_v double"


def evaluate_presets(df: DataFrame, presets: Sequence[ModelSpec]) -> DataFrame:
    """Fit each preset on train; rmse and r2 on train and validate, rounded 2 and 4 decimals."""
    for spec in presets:
        _check(spec.label, {"ols", "poly", "lasso", "tweedie"}, spec)
    spark = df.sparkSession
    linear = [s for s in presets if s.kind != "tweedie"]
    results: dict[str, tuple] = {}
    if linear:
        stats = least_squares_stats(df, linear)
        for spec in linear:
            design, coef = fit_linear(stats, spec)
            _, rmse_tr, r2_tr = stats.score("train", design, coef)
            _, rmse_v, r2_v = stats.score("validate", design, coef)
            results[spec.label] = _round_scores(rmse_tr, rmse_v, r2_tr, r2_v)
    glm = [s for s in presets if s.kind == "tweedie"]
    if glm:
        models = tweedie_fit_many(df.where(F.col("split") == "train"), TARGET, [(s.features, s.power, s.alpha) for s in glm])
        preds = {s.label: log_link_prediction(m.features, m.coef) for s, m in zip(glm, models)}
        got = {(r["model"], r["split"]): (r["rmse"], r["r2"]) for r in score_predictions(df, preds, TARGET).collect()}
        for s in glm:
            rmse_tr, r2_tr = got[(s.label, "train")]
            rmse_v, r2_v = got[(s.label, "validate")]
            results[s.label] = _round_scores(rmse_tr, rmse_v, r2_tr, r2_v)
    return spark.createDataFrame([(s.label, *results[s.label]) for s in presets], _PRESET_SCHEMA)


def holdout_evaluation(df: DataFrame, models: Sequence[ModelSpec] = tuple(HOLDOUT_MODELS)) -> DataFrame:
    """Fit on train only and score once on test: n_test, rmse_test, r2_test (rounded 2 and 4)."""
    stats = least_squares_stats(df, models)
    rows = []
    for spec in models:
        design, coef = fit_linear(stats, spec)
        n, rmse, r2 = stats.score("test", design, coef)
        rows.append((spec.label, n, round(rmse, 2), round(r2, 4)))
    return df.sparkSession.createDataFrame(rows, "model string, n_test bigint, rmse_test double, r2_test double")


def prediction_errors(df: DataFrame, spec: ModelSpec = HOLDOUT_MODELS[0]) -> DataFrame:
    """Per test row: actual, predicted, the test-mean baseline and the residual."""
    stats = least_squares_stats(df, [spec])
    design, coef = fit_linear(stats, spec)
    test = df.where(F.col("split") == "test")
    baseline = test.agg(F.avg(TARGET).alias("baseline"))
    pred = linear_prediction(design, coef)
    return test.crossJoin(F.broadcast(baseline)).select(
        KEY,
        F.col(TARGET).alias("actual"),
        pred.alias("predicted"),
        "baseline",
        (F.col(TARGET) - pred).alias("residual"),
    )


# ---------------------------------------------------------------- jobs over a source folder


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaled(split_parcels(spark, source_dir), "minmax")


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaled(split_parcels(spark, source_dir), "standard")


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaled(split_parcels(spark, source_dir), "robust")


def split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split(recipe.clean_parcels(spark, source_dir))


def quantile_trim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trimmed(recipe.clean_parcels(spark, source_dir))


def mean_baseline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mean_baseline(model_table(spark, source_dir))


def linear_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_report(model_table(spark, source_dir), MVP_PRESETS[0])


def lasso_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_report(model_table(spark, source_dir), MVP_PRESETS[2])


def polynomial_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_report_scores(model_table(spark, source_dir), MVP_PRESETS[1])


def tweedie_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_report(model_table(spark, source_dir), MVP_PRESETS[3])


def model_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_search(model_table(spark, source_dir))


def model_search_glm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_search(model_table(spark, source_dir), powers=2.0)


def evaluate_preset_mvp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluate_presets(model_table(spark, source_dir), MVP_PRESETS)


def evaluate_preset_final_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluate_presets(model_table(spark, source_dir), FINAL_PRESETS)


def holdout_evaluation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holdout_evaluation(model_table(spark, source_dir))


def prediction_errors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prediction_errors(model_table(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _split_ctes() -> str:
    """CTEs ``clean``, the three trims and ``split`` over the source tables as views."""
    from parcelkit.operators.features import SPLIT_SEED

    r1, r2, r3 = TRIM_RULES
    return (
        f"clean AS ({recipe.CLEAN_SQL}), "
        f"q1 AS (SELECT quantile_cont({r1.column}, {r1.lower}) AS lo, quantile_cont({r1.column}, {r1.upper}) AS hi FROM clean), "
        f"t1 AS (SELECT clean.* FROM clean, q1 WHERE {r1.column} > lo AND {r1.column} < hi), "
        f"q2 AS (SELECT quantile_cont({r2.column}, {r2.upper}) AS hi FROM t1), "
        f"t2 AS (SELECT t1.* FROM t1, q2 WHERE {r2.column} < hi), "
        f"q3 AS (SELECT quantile_cont({r3.column}, {r3.upper}) AS hi FROM t2), "
        f"trimmed AS (SELECT t2.* FROM t2, q3 WHERE {r3.column} < hi), "
        f"hashed AS (SELECT *, CAST('0x' || substr(md5('{SPLIT_SEED}:' || CAST(parcelid AS VARCHAR)), 1, 8) AS UBIGINT) AS _h "
        "FROM trimmed), "
        "sizes AS (SELECT n, CAST(ceil(n / 5.0) AS BIGINT) AS test_n FROM (SELECT count(*) AS n FROM trimmed)), "
        "sizes2 AS (SELECT n, test_n, CAST(ceil((n - test_n) / 4.0) AS BIGINT) AS validate_n FROM sizes), "
        "pos AS (SELECT hashed.*, row_number() OVER (ORDER BY _h, parcelid) AS _pos, n - test_n - validate_n AS train_n, "
        "validate_n FROM hashed, sizes2), "
        "split AS (SELECT * EXCLUDE (_h, _pos, train_n, validate_n), CASE WHEN _pos <= train_n THEN 'train' "
        "WHEN _pos <= train_n + validate_n THEN 'validate' ELSE 'test' END AS split FROM pos)"
    )


SPLIT_CTES = _split_ctes()
_CLEAN_NAMES = ", ".join(c for c, _ in recipe.CLEAN_COLUMNS)

# Rows surviving the three quantile trims.
QUANTILE_TRIM_SQL = f"WITH {SPLIT_CTES} SELECT {_CLEAN_NAMES} FROM trimmed"
# The trimmed rows with their split.
SPLIT_DATA_SQL = f"WITH {SPLIT_CTES} SELECT {_CLEAN_NAMES}, split FROM split"


def _scaled_sql(kind: str) -> str:
    ind = ", ".join(f"CASE WHEN county = '{lv}' THEN 1.0 ELSE 0.0 END AS {name}" for name, lv in COUNTY_INDICATORS.items())
    if kind == "minmax":
        stats = ", ".join(f"min({c}) AS c_{c}, max({c}) - min({c}) AS s_{c}" for c in MODEL_FEATURES)
    elif kind == "standard":
        stats = ", ".join(f"avg({c}) AS c_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_FEATURES)
    else:
        stats = ", ".join(
            f"quantile_cont({c}, 0.5) AS c_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS s_{c}" for c in MODEL_FEATURES
        )
    scaled_cols = ", ".join(
        f"({c} - c_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}_s" for c in MODEL_FEATURES
    )
    return (
        f"WITH {SPLIT_CTES}, feat AS (SELECT *, {ind} FROM split), st AS (SELECT {stats} FROM feat WHERE split = 'train') "
        f"SELECT parcelid, split, {scaled_cols}, {TARGET} FROM feat, st"
    )


MINMAX_SCALE_SQL = _scaled_sql("minmax")
STANDARD_SCALE_SQL = _scaled_sql("standard")
ROBUST_SCALE_SQL = _scaled_sql("robust")

MEAN_BASELINE_SQL = (
    f"WITH {SPLIT_CTES}, m AS (SELECT avg({TARGET}) AS train_mean FROM split WHERE split = 'train'), "
    f"e AS (SELECT split, {TARGET} AS y, train_mean, avg({TARGET}) OVER (PARTITION BY split) AS own FROM split, m "
    "WHERE split IN ('train', 'validate')), "
    "s AS (SELECT split, any_value(train_mean) AS train_mean, sqrt(avg((y - train_mean) ^ 2)) AS rmse, "
    "CASE WHEN sum((y - own) ^ 2) > 0 THEN 1 - sum((y - train_mean) ^ 2) / sum((y - own) ^ 2) "
    "WHEN sum((y - train_mean) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM e GROUP BY split) "
    "SELECT 'bl_mean' AS model, max(train_mean) AS train_mean, max(rmse) FILTER (WHERE split = 'train') AS rmse_tr, "
    "max(rmse) FILTER (WHERE split = 'validate') AS rmse_v, max(r2) FILTER (WHERE split = 'train') AS r2_tr, "
    "max(r2) FILTER (WHERE split = 'validate') AS r2_v FROM s"
)


# ---------------------------------------------------------------- the modelling job

WORKFLOW_TABLES = ("model_search", "preset_mvp", "preset_final", "holdout", "prediction_errors")


def value_model_workflow_to(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Encode county, split, scale, search, fit both preset sets and score the holdout.

    Every fit reads the kept split table; each result is published as a table below ``root``.  Returns one row per result table:
    its name, the path of the version written and its row count.
    """
    from parcelkit.sources.snapshot import publish_table

    table = model_table(spark, source_dir)
    results = {
        "model_search": model_search(table, powers=2.0),
        "preset_mvp": evaluate_presets(table, MVP_PRESETS),
        "preset_final": evaluate_presets(table, FINAL_PRESETS),
        "holdout": holdout_evaluation(table),
        "prediction_errors": prediction_errors(table),
    }
    rows = []
    for name in WORKFLOW_TABLES:
        path = publish_table(results[name], f"{root.rstrip('/')}/{name}")
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def value_model_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    from parcelkit.session import source_tag, work_dir

    return value_model_workflow_to(spark, source_dir, work_dir(spark, "tables", source_tag(source_dir), "value_models"))
