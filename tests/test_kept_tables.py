"""Tables that jobs share, text round trips, one-sided tests and large searches, on small made-up rows."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.operators.charts import density_grid
from parcelkit.operators.regression import lasso_fit, linear_design
from parcelkit.operators.stats import mann_whitney, rho_p_value
from parcelkit.plans import modelling, recipe
from parcelkit.sources.text import read_csv, write_csv


def test_changed_sources_give_a_new_clean_table(spark, small_dir, tmp_path):
    source = str(tmp_path / "parcels")
    shutil.copytree(small_dir, source, copy_function=shutil.copyfile)
    first = recipe.clean_parcels(spark, source)
    assert first.inputFiles() == recipe.clean_parcels(spark, source).inputFiles()
    sales = spark.read.parquet(f"{small_dir}/predictions_2017.parquet")
    gone = first.select("parcelid").first()[0]
    part = str(tmp_path / "part")
    sales.where(F.col("parcelid") != gone).coalesce(1).write.parquet(part)
    written = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    shutil.copyfile(f"{part}/{written}", f"{source}/predictions_2017.parquet")
    second = recipe.clean_parcels(spark, source)
    assert first.where(F.col("parcelid") == gone).count() == 1
    assert second.where(F.col("parcelid") == gone).count() == 0


def test_a_changed_constant_gives_a_new_table(spark, small_dir, monkeypatch):
    clean, split = recipe.clean_parcels(spark, small_dir), modelling.split_parcels(spark, small_dir)
    monkeypatch.setattr(modelling, "TRIM_RULES", modelling.TRIM_RULES[:1])
    assert modelling.split_parcels(spark, small_dir).count() > split.count()
    assert recipe.clean_parcels(spark, small_dir).inputFiles() == clean.inputFiles()
    monkeypatch.setattr(recipe, "AS_OF_YEAR", 2020)
    older = recipe.clean_parcels(spark, small_dir).select("parcelid", F.col("age").alias("later"))
    assert {r[0] for r in older.join(clean, "parcelid").select(F.col("later") - F.col("age")).collect()} == {3.0}


def test_csv_keeps_empty_and_multi_line_text(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, 'a\n"b",\r\nc'), (4, " x "), (5, '""')]
    df = spark.createDataFrame(rows, "id long, t string")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == rows


def test_one_sided_rank_tests(spark):
    df = spark.createDataFrame([(float(i), i > 3) for i in range(1, 7)], "v double, f boolean")
    p = {a: mann_whitney(df, ["f"], "v", alternative=a).first()["p_value"] for a in ("greater", "less")}
    assert (p["greater"], p["less"]) == pytest.approx((0.147791, 0.904468), abs=1e-6)
    rho = spark.createDataFrame([(0.5, 10), (1.0, 10), (-1.0, 10), (None, 10)], "rho double, n long")
    got = rho.select(*[rho_p_value(F.col("rho"), F.col("n"), a) for a in ("greater", "less", "two-sided")]).collect()
    assert got[0][0] == pytest.approx(got[0][2] / 2) and got[0][0] + got[0][1] == pytest.approx(1)
    assert [tuple(r)[:2] for r in got[1:]] == [(0.0, 1.0), (1.0, 0.0), (None, None)]


def test_density_of_text_levels(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (1.0, "A "), (None, "a"), (0.5, None)], "x double, t string")
    got = {(r.x_bin, r.y_bin): r["count"] for r in density_grid(df, "x", "t", 2).collect()}
    assert got == {(1, "a"): 1, (2, "a"): 1, (2, "A "): 1}


def model_rows(spark, features: int):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, features))
    y = x @ np.arange(1, features + 1) + rng.normal(size=300)
    names = [f"f{i}" for i in range(features)]
    rows = [(["train", "validate"][i % 2], *map(float, x[i]), float(y[i])) for i in range(300)]
    schema = "split string, " + ", ".join(f"{n} double" for n in names) + f", {modelling.TARGET} double"
    return spark.createDataFrame(rows, schema), names, x[::2], y[::2]


def test_search_over_thirteen_features(spark):
    df, names, x, y = model_rows(spark, 13)
    got = modelling.model_search(df, names, alphas=[], degrees=[])
    assert got.count() == 2**13
    full = got.where(F.size("features") == 13).first()
    design = np.column_stack([np.ones(len(x)), x])
    residual = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert full["rmse_tr"] == pytest.approx(np.sqrt(np.mean(residual**2)), abs=0.006)


def test_unfinished_fit_is_an_error(spark):
    df, names, _, _ = model_rows(spark, 3)
    stats = modelling.least_squares_stats(df, [modelling.ModelSpec("lin", "ols", tuple(names))])
    with pytest.raises(ArithmeticError):
        lasso_fit(stats, linear_design(names)[1:], 0.1, max_sweeps=1)
