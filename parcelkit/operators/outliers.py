"""IQR fences, outlier flags and successive quantile trims.

Fences are a handful of numbers per column.  They are computed exactly (see
:mod:`parcelkit.operators.ranks`) or by a bounded-size sketch, brought to the
driver, and applied as literal predicates, so the filters stay inside
whole-stage code generation and can be pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.relational import drop_by_suffix
from parcelkit.operators.ranks import approx_quantiles, collect_quantiles


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    k: float

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.k * (self.q3 - self.q1)


def fit_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, rank_error: float | None = None) -> dict[str, Fence]:
    """Quartile fences of each column: exact, or within ``rank_error * n`` in rank."""
    if rank_error is None:
        q = collect_quantiles(df, columns, [0.25, 0.75])
        return {c: Fence(q[c].get(0.25), q[c].get(0.75), k) for c in columns}
    rows = approx_quantiles(df, columns, [0.25, 0.75], rank_error).collect()
    got: dict[str, dict[float, float]] = {c: {} for c in columns}
    for r in rows:
        got[r["column"]][round(r["p"], 12)] = r["value"]
    return {c: Fence(got[c].get(0.25), got[c].get(0.75), k) for c in columns}


def upper_outlier(x: Column, fence: Fence) -> Column:
    """Strictly above ``q3 + k IQR``; null gives false."""
    if fence.upper is None:
        return F.lit(False)
    return F.coalesce(x > F.lit(fence.upper), F.lit(False))


def lower_outlier(x: Column, fence: Fence) -> Column:
    """Strictly below ``q1 - k IQR``; null gives false."""
    if fence.lower is None:
        return F.lit(False)
    return F.coalesce(x < F.lit(fence.lower), F.lit(False))


def outlier_flag(x: Column, fence: Fence) -> Column:
    return upper_outlier(x, fence) | lower_outlier(x, fence)


def add_outlier_flags(df: DataFrame, columns: Sequence[str], k: float = 1.5, fences: dict[str, Fence] | None = None) -> DataFrame:
    """Append ``<column>_outliers`` for each column (fences from the whole input)."""
    fences = fences or fit_fences(df, columns, k)
    return df.withColumns({f"{c}_outliers": outlier_flag(F.col(c), fences[c]) for c in columns})


def outlier_counts(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: quartiles, fences and the number of values beyond each fence (one pass after the fit)."""
    fences = fit_fences(df, columns, k)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(lower_outlier(x, fences[c])).alias(f"{c}__low"),
            F.count_if(upper_outlier(x, fences[c])).alias(f"{c}__high"),
        ]
    one = df.agg(*aggs)

    def lit_d(v):
        return F.lit(v).cast("double")

    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                lit_d(fences[c].q1).alias("q1"),
                lit_d(fences[c].q3).alias("q3"),
                lit_d(fences[c].lower).alias("lower"),
                lit_d(fences[c].upper).alias("upper"),
                F.col(f"{c}__low").cast("long").alias("n_low"),
                F.col(f"{c}__high").cast("long").alias("n_high"),
            )
            for c in columns
        ]
    )
    return (
        one.select(F.explode(rows).alias("_o"))
        .select("_o.*")
        .withColumn("n_outliers", F.col("n_low") + F.col("n_high"))
    )


def iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 1.5, rank_error: float | None = None) -> DataFrame:
    """Drop rows that are outliers in any listed column; all fences come from the unfiltered input.

    Null values never cause a drop.  With ``rank_error`` the quartiles come
    from a bounded sketch instead of the exact rank table.  Outlier flags, those
    of an earlier step too, are not part of the result.
    """
    flagged = add_outlier_flags(df, columns, k, fit_fences(df, columns, k, rank_error))
    any_flag = F.exists(F.array(F.lit(False), *[f"{c}_outliers" for c in columns]), lambda flag: flag)
    return drop_by_suffix(flagged.where(~any_flag), "_outliers")


@dataclass(frozen=True)
class TrimRule:
    """Keep rows strictly between the ``lower`` and ``upper`` quantiles of ``column`` (either may be None)."""

    column: str
    lower: float | None
    upper: float | None


def quantile_trim(df: DataFrame, rules: Sequence[TrimRule]) -> DataFrame:
    """Apply strict quantile trims one after another, each on the survivors of the last.

    Each rule's quantiles are exact and taken over the rows that are left; rows
    whose value is null are dropped by the comparison.
    """
    current = df
    for rule in rules:
        probs = [p for p in (rule.lower, rule.upper) if p is not None]
        q = collect_quantiles(current, [rule.column], probs)[rule.column]
        x = F.col(rule.column)
        cond = x.isNotNull()
        if rule.lower is not None:
            lo = q.get(round(rule.lower, 12))
            cond = cond & (x > F.lit(lo)) if lo is not None else F.lit(False)
        if rule.upper is not None:
            hi = q.get(round(rule.upper, 12))
            cond = cond & (x < F.lit(hi)) if hi is not None else F.lit(False)
        current = current.where(cond)
    return current
