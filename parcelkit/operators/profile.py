"""Table profiles: shape, summaries, frequencies and missing values.

Each profile is one or two aggregates over the table, reshaped into long form
(one row per column, or per column and value), so a wide table costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.operators.missing import present
from parcelkit.operators.ranks import exact_quantiles


def type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if f.name not in exclude and isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType))
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in exclude and isinstance(f.dataType, T.StringType)]


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, type, present values; the row and column counts beside each."""
    cols = df.columns
    one = df.agg(F.count("*").alias("_rows"), *[F.count_if(present(df, c)).alias(f"_{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                F.col(f"_{i}").cast("long").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.explode(rows).alias("_c"), F.col("_rows").alias("rows")).select(
        "_c.column", "_c.position", "_c.data_type", "_c.non_null", "rows", F.lit(len(cols)).alias("columns")
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.when(present(df, c), F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    moments = one.select(F.explode(rows).alias("_d")).select("_d.*")
    quart = (
        exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        .groupBy("column")
        .pivot("p", [0.25, 0.5, 0.75])
        .agg(F.first("value"))
    )
    quart = quart.select("column", *[F.col(f"`{p}`").alias(n) for p, n in [("0.25", "q25"), ("0.5", "q50"), ("0.75", "q75")]])
    return moments.join(quart, "column", "left").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None, dropna: bool = False) -> DataFrame:
    """Frequency and share of every value of each text column; null is a level unless ``dropna``."""
    cols = list(columns) if columns is not None else text_columns(df)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
    long_df = df.select(stacked.alias("_v")).select("_v.*")
    if dropna:
        long_df = long_df.where(F.col("value").isNotNull())
    counts = long_df.groupBy("column", "value").agg(F.count("*").alias("count"))
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), "column").select(
        "column", "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def nulls_by_col(df: DataFrame) -> DataFrame:
    """Missing (null or NaN) count and percentage of rows, per column."""
    cols = df.columns
    one = df.agg(F.count("*").alias("_rows"), *[F.count_if(~present(df, c)).alias(f"_{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_{i}").cast("long").alias("num_rows_missing")) for i, c in enumerate(cols)])
    return one.select(F.explode(rows).alias("_m"), "_rows").select(
        "_m.column",
        "_m.num_rows_missing",
        F.when(F.col("_rows") > 0, 100.0 * F.col("_m.num_rows_missing") / F.col("_rows")).alias("percent_rows_missing"),
    )


def nulls_by_row(df: DataFrame, key: str) -> DataFrame:
    """Missing count and percentage of columns per row (every column counts), most incomplete first."""
    cols = df.columns
    missing = sum((F.when(present(df, c), 0).otherwise(1) for c in cols), F.lit(0))
    return (
        df.select(key, missing.cast("int").alias("num_cols_missing"))
        .withColumn("percent_cols_missing", 100.0 * F.col("num_cols_missing") / len(cols))
        .orderBy(F.col("num_cols_missing").desc(), F.col(key).asc())
    )


def group_value_summary(df: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per group (null a group of its own): rows, distinct keys, present values, their mean and max.

    The distinct count is planned as an aggregate on (group, key) first, so a
    hot group is spread over many tasks by its keys.
    """
    v = F.col(value)
    return df.groupBy(group).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(key).alias("n_parcels"),
        F.count(v).alias("n_valued"),
        F.avg(v).alias("mean_value"),
        F.max(v).alias("max_value"),
    )
