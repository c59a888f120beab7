"""Rank model features one by one, by backward elimination and by forward selection.

Every fit is read from the triangular factors of the train and validate rows, so the data is
read once and what remains is arithmetic on matrices as wide as the feature list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.regression import LeastSquaresStats, linear_design
from parcelkit.plans.modelling import MODEL_FEATURES, TARGET, ModelSpec, least_squares_stats, model_table

_SCHEMA = "feature string, f_score double, elimination_rank int, forward_step int, forward_r2 double"


def f_score(stats: LeastSquaresStats, feature: str) -> float:
    """F statistic of the simple regression of the target on one feature; infinite for a perfect fit."""
    n, _, r2 = stats.score("train", linear_design([feature]), stats.fit(linear_design([feature])))
    return (n - 2) * r2 / (1 - r2) if r2 < 1 else float("inf")


def elimination_ranks(stats: LeastSquaresStats, features: Sequence[str], constant: set[str]) -> dict[str, int]:
    """Refit without the feature of smallest absolute coefficient until none is left; the last one left is 1.

    A constant feature has coefficient 0.  Of equal coefficients the later feature goes first.
    """
    left, ranks = list(features), {}
    while left:
        varying = [f for f in left if f not in constant]
        size = dict.fromkeys(left, 0.0) | dict(zip(varying, map(abs, stats.fit(linear_design(varying))[1:]), strict=True))
        weakest = min(reversed(left), key=size.get)
        ranks[weakest] = len(left)
        left.remove(weakest)
    return ranks


def forward_steps(stats: LeastSquaresStats, features: Sequence[str], constant: set[str]) -> dict[str, tuple[int, float]]:
    """Add the feature with the highest validate r2 at each step, the earlier one of equals: step and r2."""
    chosen: dict[str, tuple[int, float]] = {}

    def r2_with(feature: str) -> float:
        design = linear_design([f for f in features if (f in chosen or f == feature) and f not in constant])
        return stats.score("validate", design, stats.fit(design))[2]

    while len(chosen) < len(features):
        r2 = {f: r2_with(f) for f in features if f not in chosen}
        best = max(r2, key=r2.get)
        chosen[best] = (len(chosen) + 1, r2[best])
    return chosen


def select_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature of a split and scaled table; fitted on train, compared on validate, test unused."""
    used = df.where(F.col("split").isin("train", "validate"))
    varies = [(F.max(c) > F.min(c)).alias(c) for c in [*features, TARGET]]
    found = used.where(F.col("split") == "train").agg(*varies).first()
    constant = {c for c in features if not found[c]}
    stats = least_squares_stats(used, [ModelSpec("all", "ols", tuple(features))])
    ranks, steps = elimination_ranks(stats, features, constant), forward_steps(stats, features, constant)
    rows = [
        (f.removesuffix("_s"), f_score(stats, f) if found[f] and found[TARGET] else None, ranks[f], *steps[f])
        for f in features
    ]
    return df.sparkSession.createDataFrame(rows, _SCHEMA)


def select_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each model feature says about assessed value."""
    return select_features(model_table(spark, source_dir, "standard"), [f"{c}_s" for c in MODEL_FEATURES])
