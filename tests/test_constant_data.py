"""Constant values have no spread, however their partial sums were merged, and a constant x has no slope."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelkit.operators.features import fit_scaler, one_hot
from parcelkit.operators.stats import group_ttest, kruskal_wallis, line_fit, shape_stats
from parcelkit.plans import reports
from tests.conftest import assert_frames_match, duck


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(0, 29, 1, 4).select(F.lit("a").alias("g"), F.lit(0.0123).alias("x"), F.col("id").cast("double").alias("y"))


def test_constant_group_has_no_t(constant):
    row = group_ttest(constant, "g", "x").first()
    assert (row["n"], row["t"], row["p_value"]) == (29, None, None)


def test_constant_column_has_no_shape(constant):
    row = shape_stats(constant, ["x"]).first()
    assert (row["skew"], row["kurtosis"], row["within"]) == (None, None, None)


def test_constant_feature_is_divided_by_one(constant):
    assert fit_scaler(constant, ["x"], "standard").scale["x"] == 0
    scaled = fit_scaler(constant, ["x"], "standard").transform(constant)
    assert scaled.agg(F.max(F.abs("x_s"))).first()[0] < 1e-12


def test_constant_x_and_single_row_do_not_fail(constant):
    assert line_fit(constant, "x", "y").first()["slope"] is None
    assert kruskal_wallis(constant.limit(1), "g", "y").first()["h"] is None


def test_many_levels_are_encoded(spark):
    rows = spark.createDataFrame([(f"v{i}",) for i in range(300)], "c string")
    assert len(one_hot(rows).columns) == 301


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_zip_value_bands_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = reports.zip_value_quantile_bands_job(spark, source).toPandas()
    assert_frames_match(got, duck(source).execute(reports.ZIP_VALUE_QUANTILE_BANDS_SQL).df())
