"""Estimate the assessed value of homes that were not sold, with the model learnt from sold ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.features import fit_scaler
from parcelkit.operators.regression import linear_prediction
from parcelkit.plans import recipe
from parcelkit.plans.feeds import newest_assessment
from parcelkit.plans.modelling import KEY, TARGET, ModelSpec, fit_linear, least_squares_stats, split_parcels
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import publish_table, read_published
from parcelkit.sources.tables import read_properties, read_sales

HOUSE_FEATURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet"]


def unsold_homes(properties: DataFrame, sales: DataFrame, year: str = recipe.SALE_YEAR) -> DataFrame:
    """The newest assessment of each single-unit home with complete house features and no sale in ``year``."""
    used = properties.select("id", "assessmentyear", "unitcnt", "propertylandusetypeid", KEY, *HOUSE_FEATURES, TARGET)
    homes = recipe.single_unit_homes(newest_assessment(used)).dropna(subset=HOUSE_FEATURES)
    sold = sales.where(F.col("transactiondate").startswith(year)).select(KEY)
    return homes.join(sold, KEY, "left_anti").select(KEY, *HOUSE_FEATURES, TARGET)


def score_homes(split: DataFrame, homes: DataFrame, degree: int = 2) -> DataFrame:
    """``actual`` and ``predicted`` value of ``homes`` by a polynomial fitted on the train rows of ``split``.

    A home without an assessed value is scored all the same.
    """
    train = split.where(F.col("split") == "train")
    scaler = fit_scaler(train, HOUSE_FEATURES, "minmax")
    spec = ModelSpec("value", "poly", tuple(f"{c}_s" for c in HOUSE_FEATURES), degree=degree)
    design, coef = fit_linear(least_squares_stats(scaler.transform(train), [spec]), spec)
    return scaler.transform(homes).select(
        KEY, F.col(TARGET).alias("actual"), linear_prediction(design, coef).alias("predicted")
    )


def score_unsold_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value estimates of all homes without a 2017 sale, published as a table and read back."""
    homes = unsold_homes(read_properties(spark, source_dir), read_sales(spark, source_dir))
    root = work_dir(spark, "tables", source_tag(source_dir), "unsold_values")
    publish_table(score_homes(split_parcels(spark, source_dir), homes), root)
    return read_published(spark, root)
