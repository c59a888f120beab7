"""Value estimates from home and location: held-out accuracy, unknown zips, and no leak from test rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelkit.plans import location, modelling
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import read_published


def test_location_beats_the_polynomial_model(spark, mid_dir):
    got = location.location_value_model(spark, mid_dir)
    scores = read_published(spark, work_dir(spark, "tables", source_tag(mid_dir), "location_scores"))
    rmse = {(r.model, r.split): r.rmse for r in scores.collect()}
    assert len(rmse) == 4
    assert rmse["location", "test"] < 0.8 * rmse["polynomial", "test"]
    errors = modelling.prediction_errors_job(spark, mid_dir).agg(F.sqrt(F.avg(F.col("residual") ** 2)), F.count("*")).first()
    assert rmse["polynomial", "test"] == pytest.approx(errors[0]) and got.count() == errors[1]


def test_estimates_do_not_depend_on_test_values(spark, small_dir):
    split = modelling.split_parcels(spark, small_dir)
    test = F.col("split") == "test"
    changed = split.withColumn("taxvaluedollarcnt", F.when(test, 1.0).otherwise(F.col("taxvaluedollarcnt")))
    predict = lambda df: {r.parcelid: r.predicted for r in location.location_values(df).where(test).collect()}
    before = predict(split)
    assert predict(changed) == pytest.approx(before)
    moved = predict(split.withColumn("regionidzip", F.when(test, 1).otherwise(F.col("regionidzip"))))
    assert moved.keys() == before.keys() and all(v > 0 for v in moved.values())
