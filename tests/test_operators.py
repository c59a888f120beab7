"""Small operators: code labels and the drop-then-sparsity composite, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelkit.functions.codes import map_codes
from parcelkit.operators.missing import data_prep


def test_map_codes(spark):
    df = spark.createDataFrame([(6037,), (6059,), (6111,), (6071,), (None,)], "fips int")
    got = [r["c"] for r in df.select(map_codes(F.col("fips"), {6037: "LA", 6059: "Orange", 6111: "Ventura"}).alias("c")).collect()]
    assert got == ["LA", "Orange", "Ventura", None, None]


def test_data_prep(spark):
    rows = [(1, 1.0, None, "a", 9.0), (2, 2.0, None, None, 9.0), (3, None, None, None, 9.0), (4, 4.0, 5.0, "d", 9.0)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c string, gone double")
    out = data_prep(df, ["gone"], 0.5, 0.75, keep=["k"])
    assert out.columns == ["k", "a", "c"]  # b has 1 of 4 values, under round(0.5 * 4)
    assert sorted(r["k"] for r in out.collect()) == [1, 4]  # rows need round(0.75 * 2) = 2 values
    with pytest.raises(ValueError):
        data_prep(df, ["no_such_column"])
