"""Test month by month whether the error of the value estimate could have been predicted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.ranks import collect_quantiles
from parcelkit.operators.regression import LeastSquaresStats, linear_design, merge_factors, qr_factors
from parcelkit.plans import recipe
from parcelkit.plans.explore import TARGET
from parcelkit.plans.modelling import MODEL_FEATURES, with_county_indicators

MONTH = "trx_month"
MODELS = ("mean", "median", "least_squares")
SCHEMA = "month long, model string, n_train long, n_test long, mae double, rmse double"


def logerror_backtest(homes: DataFrame) -> DataFrame:
    """Errors of three predictions of log error for each month with sales, made from all earlier months.

    The models are the mean, the median and a least-squares fit on the features of a home, without
    those that never changed before the month.  Each month's rows are reduced to a small triangular
    factor once, and the factors of the earlier months give the fit.  What is gathered is one row
    for each calendar month.
    """
    spark = homes.sparkSession
    rows = with_county_indicators(homes).select(MONTH, *[F.col(c).cast("double").alias(c) for c in [TARGET, *MODEL_FEATURES]]).dropna()
    ends = [f(c).alias(f"{name}_{c}") for c in MODEL_FEATURES for name, f in (("low", F.min), ("high", F.max))]
    months = rows.groupBy(MONTH).agg(*ends).orderBy(MONTH).collect()
    if len(months) < 2:
        return spark.createDataFrame([], SCHEMA)

    def low_high(part, c):
        return min(m[f"low_{c}"] for m in part), max(m[f"high_{c}"] for m in part)

    def scaled(c):
        low, high = low_high(months, c)
        return ((F.col(c) - low) / ((high - low) or 1.0)).alias(c)  # keeps the fit accurate; predictions stay the same

    rows = rows.select(MONTH, TARGET, *map(scaled, MODEL_FEATURES))
    before = {f"before_{m[MONTH]}": F.when(F.col(MONTH) < m[MONTH], F.col(TARGET)) for m in months[1:]}
    medians = collect_quantiles(rows.select(*[y.alias(name) for name, y in before.items()]), list(before), [0.5])
    design = linear_design(MODEL_FEATURES)
    factors = qr_factors(rows, MODEL_FEATURES, TARGET, design, MONTH)
    fits = []
    for i, m in enumerate(months[1:], 1):
        stats = LeastSquaresStats(design, {"train": merge_factors([factors[str(e[MONTH])] for e in months[:i]])})
        varied = [c for c in MODEL_FEATURES if len(set(low_high(months[:i], c))) == 2]
        own = linear_design(varied)
        weights = stats.full_vector(own, stats.fit(own))[:-1].tolist()
        fits.append((m[MONTH], stats.n("train"), float(stats.fit([()])[0]), medians[f"before_{m[MONTH]}"][0.5], weights))
    known = spark.createDataFrame(fits, f"{MONTH} long, n_train long, mean double, median double, weights array<double>")
    line = sum(F.col("weights")[i] * (F.col(mono[0]) if mono else F.lit(1.0)) for i, mono in enumerate(design))
    missed = rows.join(F.broadcast(known), MONTH).withColumn("least_squares", line)
    errors = [F.struct(F.lit(m).alias("model"), F.abs(F.col(TARGET) - F.col(m)).alias("error")) for m in MODELS]
    each = missed.select(F.col(MONTH).cast("long").alias("month"), "n_train", F.inline(F.array(*errors)))
    return each.groupBy("month", "model", "n_train").agg(
        F.count("*").alias("n_test"), F.avg("error").alias("mae"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse")
    ).select("month", "model", "n_train", "n_test", "mae", "rmse")


def logerror_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return logerror_backtest(recipe.clean_parcels(spark, source_dir))
