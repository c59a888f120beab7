"""Compare all candidate value models by cross-validation, with one pass over the data.

Every row belongs to one fold.  The rows of each fold are reduced to a small triangular factor, and
the factors of the other folds together are all that is needed to fit a model without that fold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.features import split_hash
from parcelkit.operators.regression import LeastSquaresStats, merge_factors, poly_design, qr_factors, subsets
from parcelkit.plans.modelling import KEY, SEARCH_FEATURES, TARGET, fit_candidate, linear_candidates, model_table

FOLDS = 5
SCHEMA = "model string, features array<string>, params string, fold_rmse array<double>, cv_rmse double"


def cross_validated_search(
    df: DataFrame, features: tuple[str, ...] = tuple(SEARCH_FEATURES), alphas: tuple[float, ...] = (1.0,),
    degrees: tuple[int, ...] = (2,), folds: int = FOLDS,
) -> DataFrame:
    """Root mean squared error of each candidate, overall and by fold, on rows that its fit has not seen.

    The candidates are the mean and, for every non-empty subset of ``features``, least squares, lasso
    and polynomial models.  The fold of a row is decided by a hash of its key.  Test rows are left
    out.  An empty fold has no error, and neither has one that holds all rows.
    """
    rows = df.where(F.col("split") != "test").withColumn("_fold", split_hash(F.col(KEY)) % folds + 1)
    monos = poly_design(features, max([1, *degrees]))
    factors = qr_factors(rows, features, TARGET, monos, "_fold")
    held_out = []
    for fold in map(str, range(1, folds + 1)):
        others = [f for name, f in factors.items() if name != fold]
        known = fold in factors and others
        held_out.append(LeastSquaresStats(monos, {"train": merge_factors(others), "held": factors[fold]}) if known else None)

    def errors(design, alpha) -> tuple[list[float | None], float | None]:
        sums = [None if s is None else (s.sse("held", design, fit_candidate(s, design, alpha)), s.n("held")) for s in held_out]
        known = [s for s in sums if s is not None]
        total = float(np.sqrt(sum(e for e, _ in known) / sum(n for _, n in known))) if known else None
        return [None if s is None else float(np.sqrt(s[0] / s[1])) for s in sums], total

    def fit_subsets(batches):
        for batch in batches:
            found = []
            for subset in map(list, batch["subset"]):
                candidates = linear_candidates(subset, alphas, degrees) if subset else [("bl_mean", "None", [()], None)]
                found += [(model, subset, params, *errors(design, alpha)) for model, params, design, alpha in candidates]
            yield pd.DataFrame(found, columns=["model", "features", "params", "fold_rmse", "cv_rmse"])

    spark = df.sparkSession
    return spark.createDataFrame([([],), *[(list(s),) for s in subsets(features)]], "subset array<string>").mapInPandas(fit_subsets, SCHEMA)


def cross_validated_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cross_validated_search(model_table(spark, source_dir))
