"""Missing-data repair: sparse columns and rows, constant and computed fills."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(df: DataFrame, c: str) -> Column:
    """True when the value is neither null nor NaN."""
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return x.isNotNull() & ~F.isnan(x)
    return x.isNotNull()


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of present values of each column, and ``_rows``."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(F.count("*").alias("_rows"), *[F.count_if(present(df, c)).alias(c) for c in cols])


def half_even(x: float) -> int:
    """Round half to even, as thresholds are defined."""
    return int(round(x))


def drop_sparse_columns(df: DataFrame, proportion: float, keep: Sequence[str] = ()) -> DataFrame:
    """Keep a column with at least ``round(proportion * rows)`` present values.

    ``keep`` columns (such as a key) always stay and are not judged.  The output
    schema depends on the data, so this runs one aggregate and collects one row
    of counts (one number per column).
    """
    judged = [c for c in df.columns if c not in keep]
    counts = non_null_counts(df, judged).collect()[0].asDict()
    threshold = half_even(proportion * counts["_rows"])
    survivors = [c for c in df.columns if c in keep or counts[c] >= threshold]
    return df.select(*survivors)


def drop_sparse_rows(df: DataFrame, proportion: float, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep a row with at least ``round(proportion * columns)`` present values among the judged columns."""
    judged = [c for c in df.columns if c not in exclude]
    threshold = half_even(proportion * len(judged))
    count = sum((F.when(present(df, c), 1).otherwise(0) for c in judged), F.lit(0))
    return df.where(count >= threshold)


def handle_missing_values(
    df: DataFrame, prop_required_columns: float = 0.5, prop_required_rows: float = 0.75, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop sparse columns, then rows sparse over the surviving columns.

    ``keep`` columns are carried outside both counts.
    """
    cols_done = drop_sparse_columns(df, prop_required_columns, keep=keep)
    return drop_sparse_rows(cols_done, prop_required_rows, exclude=keep)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of the listed columns that are present; absent columns are skipped."""
    present_values = {c: v for c, v in values.items() if c in df.columns}
    if not present_values:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in present_values.items()})


def fill_from(df: DataFrame, column: str, expr: Column) -> DataFrame:
    """Fill nulls of ``column`` from an expression of other columns (skipped if absent)."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), expr.cast(df.schema[column].dataType)))


def drop_incomplete_rows(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Drop a row with any null (or NaN) in the judged columns."""
    judged = [c for c in df.columns if c not in exclude]
    cond = F.lit(True)
    for c in judged:
        cond = cond & present(df, c)
    return df.where(cond)


def data_prep(
    df: DataFrame,
    columns_to_remove: Sequence[str] = (),
    prop_required_columns: float = 0.5,
    prop_required_rows: float = 0.75,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop the named columns (unknown names raise), then sparse columns and sparse rows."""
    unknown = [c for c in columns_to_remove if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return handle_missing_values(df.drop(*columns_to_remove), prop_required_columns, prop_required_rows, keep)
