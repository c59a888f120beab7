"""Assessed value from the features of a home and its location."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.plans.modelling import (
    HOLDOUT_MODELS, KEY, TARGET, fit_linear, least_squares_stats, model_table, split_parcels,
)
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import publish_table, read_published

HOME = ["bathroomcnt", "bedroomcnt", "roomcnt", "age", "garagecarcnt", "calculatedfinishedsquarefeet"]
# How many sales of average value each zip is given, so that a zip with few sales stays near the others.
PRIOR_SALES = 1.0


def location_values(split: DataFrame) -> DataFrame:
    """``parcelid``, ``split``, ``actual`` and ``predicted`` value of every row of ``split``, learnt from its train rows.

    A price level for each zip multiplies what a home's size, age and rooms are worth: least squares on
    the logarithm of the value, with shrunken zip effects.  A factor then makes the mean of the train
    predictions right again.  A zip without train rows has the average level.
    """
    zipcode = F.coalesce(F.col("regionidzip").cast("string"), F.lit(""))
    area = F.log(F.greatest("calculatedfinishedsquarefeet", F.lit(1.0)))
    rows = split.select(
        KEY, "split", F.col(TARGET).alias("actual"), *HOME, area.alias("log_area"), zipcode.alias("zip"),
        F.log(F.greatest(TARGET, F.lit(1.0))).alias("log_value"),
    )
    train = rows.where(F.col("split") == "train")
    fit = Pipeline(stages=[
        StringIndexer(inputCol="zip", outputCol="zip_index", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="zip_index", outputCol="zip_level"),
        VectorAssembler(inputCols=[*HOME, "log_area", "zip_level"], outputCol="features"),
        LinearRegression(labelCol="log_value", regParam=PRIOR_SALES / max(train.count(), 1), standardization=False),
    ]).fit(train)
    level = F.exp("prediction")
    factor = fit.transform(train).agg(F.sum("actual") / F.sum(level)).first()[0]
    return fit.transform(rows).select(KEY, "split", "actual", (level * factor).alias("predicted"))


def compare_scores(values: DataFrame, scaled: DataFrame) -> DataFrame:
    """Root mean squared error on validate and test rows, beside the polynomial model's on the same rows."""
    error = F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse")
    own = values.where(F.col("split") != "train").groupBy("split").agg(error)
    spec = HOLDOUT_MODELS[0]
    stats = least_squares_stats(scaled, [spec])
    design, coef = fit_linear(stats, spec)
    other = [("polynomial", name, stats.score(name, design, coef)[1]) for name in ("validate", "test")]
    return own.select(F.lit("location").alias("model"), "split", "rmse").unionAll(
        values.sparkSession.createDataFrame(other, "model string, split string, rmse double")
    )


def location_value_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value estimates of the test homes; they and the scores of both models are published as tables."""
    root = work_dir(spark, "tables", source_tag(source_dir), "location_values")
    publish_table(location_values(split_parcels(spark, source_dir)), root)
    values = read_published(spark, root)
    scores = work_dir(spark, "tables", source_tag(source_dir), "location_scores")
    publish_table(compare_scores(values, model_table(spark, source_dir)), scores)
    return values.where(F.col("split") == "test").select(KEY, "actual", "predicted")
