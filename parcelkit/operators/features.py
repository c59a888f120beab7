"""Splitting, scaling, one-hot encoding and polynomial expansion.

Scalers, encoders and splits learn a few numbers per column from the fitting
rows (never from validate or test rows) and apply them as literal column
arithmetic to every split.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.operators.ranks import collect_quantiles

# ---------------------------------------------------------------- splitting

SPLIT_SEED = 42


def split_hash(key: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_sizes(n: int, test_share: float = 0.2, validate_share: float = 0.25) -> tuple[int, int, int]:
    """(train, validate, test) sizes: test ``ceil(0.2 n)``, validate ``ceil(0.25 (n - test))``.

    The shares are taken as the exact decimals they are written as, so no
    floating-point error moves a size across an integer.
    """
    test_n = math.ceil(Fraction(str(test_share)) * n)
    validate_n = math.ceil(Fraction(str(validate_share)) * (n - test_n))
    return n - test_n - validate_n, validate_n, test_n


def split_data(df: DataFrame, key: str, seed: int = SPLIT_SEED, test_share: float = 0.2, validate_share: float = 0.25) -> DataFrame:
    """Add ``split`` ('train', 'validate', 'test') with exact sizes, ordered by (hash, key).

    Only the two cuts between the splits matter.  Row counts per leading half of
    the hash, at most 65,536 of them, show which two buckets hold the cuts; those
    buckets alone are sorted, and every row is labelled where it lies.  ``key``
    must be unique and never null.
    """
    h, k = split_hash(F.col(key), seed), F.col(key)
    hashed = df.select(h.alias("h"), k.alias("k"))
    bucket = F.shiftright("h", 16)
    counts = sorted(tuple(r) for r in hashed.groupBy(bucket.alias("b")).count().collect())
    train_n, validate_n, _ = split_sizes(sum(n for _, n in counts), test_share, validate_share)

    def before(position: int) -> Column:
        for b, n in counts:
            if position < n:
                cut = hashed.where(bucket == b).orderBy("h", "k").offset(position).first()
                return (h < cut["h"]) | ((h == cut["h"]) & (k < cut["k"]))
            position -= n
        return F.lit(True)

    label = F.when(before(train_n), "train").when(before(train_n + validate_n), "validate").otherwise("test")
    return df.withColumn("split", label)


# ---------------------------------------------------------------- scaling


def _div_safe(scale: float | None) -> float:
    return 1.0 if scale is None or scale == 0 or math.isnan(scale) else scale


@dataclass
class Scaler:
    """``(x - center) / scale`` per column; scale 0 is taken as 1."""

    kind: str
    center: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    def transform(self, df: DataFrame, suffix: str = "_s", replace: bool = True) -> DataFrame:
        out = df.withColumns(
            {
                f"{c}{suffix}": (F.col(c).cast("double") - F.lit(self.center[c])) / F.lit(_div_safe(self.scale[c]))
                for c in self.center
            }
        )
        return out.drop(*self.center) if replace else out


def fit_scaler(train: DataFrame, columns: Sequence[str], kind: str) -> Scaler:
    """Fit a 'minmax', 'standard' (population std) or 'robust' (median, IQR) scaler on ``train``."""
    cols = list(columns)
    if kind in ("minmax", "standard"):
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            if kind == "minmax":
                aggs += [F.min(x).alias(f"a_{c}"), (F.max(x) - F.min(x)).alias(f"b_{c}")]
            else:
                aggs += [F.avg(x).alias(f"a_{c}"), F.when(F.max(x) > F.min(x), F.stddev_pop(x)).otherwise(0.0).alias(f"b_{c}")]
        row = train.agg(*aggs).collect()[0]
        return Scaler(kind, {c: row[f"a_{c}"] for c in cols}, {c: row[f"b_{c}"] for c in cols})
    if kind == "robust":
        q = collect_quantiles(train, cols, [0.25, 0.5, 0.75])
        return Scaler(
            kind,
            {c: q[c].get(0.5) for c in cols},
            {c: (q[c][0.75] - q[c][0.25]) if 0.25 in q[c] else None for c in cols},
        )
    raise ValueError(f"unknown scaler {kind}")


def scale_splits(df: DataFrame, columns: Sequence[str], kind: str, split_col: str = "split", fit_on: str = "train") -> DataFrame:
    """Fit on the ``fit_on`` split only and scale every row, replacing ``c`` by ``c_s``."""
    scaler = fit_scaler(df.where(F.col(split_col) == fit_on), columns, kind)
    return scaler.transform(df)


# ---------------------------------------------------------------- encoding


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column."""
    cols = list(columns)
    if not cols:
        return {}
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols]))
    levels = df.select(stacked.alias("_l")).select("_l.*").where(F.col("level").isNotNull()).distinct()
    rows = levels.collect()  # as many rows as the encoded table will have columns
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["column"]].append(r["level"])
    for lv in out.values():
        lv.sort()
    return out


def one_hot(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    levels: dict[str, list[str]] | None = None,
    drop_first: bool = False,
) -> DataFrame:
    """Append an int ``<col>_<level>`` per level (sorted); null gives all zeros; originals kept."""
    from pyspark.sql import types as T

    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    levels = levels or fit_levels(df, cols)
    new = {}
    for c in cols:
        lv = levels[c][1:] if drop_first else levels[c]
        for level in lv:
            new[f"{c}_{level}"] = F.coalesce((F.col(c).cast("string") == F.lit(level)).cast("int"), F.lit(0))
    return df.withColumns(new) if new else df


# ---------------------------------------------------------------- polynomial


def monomials(features: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """All monomials up to ``degree`` (the empty one is the constant), by degree then order."""
    out: list[tuple[str, ...]] = []
    for d in range(degree + 1):
        out.extend(itertools.combinations_with_replacement(list(features), d))
    return out


def monomial_name(m: tuple[str, ...]) -> str:
    return "one" if not m else "__".join(m)


def monomial_expr(m: tuple[str, ...]) -> Column:
    if not m:
        return F.lit(1.0)
    expr = F.col(m[0]).cast("double")
    for c in m[1:]:
        expr = expr * F.col(c).cast("double")
    return expr


def polynomial_features(df: DataFrame, features: Sequence[str], degree: int, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus every monomial of ``features`` up to ``degree``, constant included."""
    return df.select(*keep, *[monomial_expr(m).alias(monomial_name(m)) for m in monomials(features, degree)])
