"""The tables behind exploration charts: histograms, density grids, map cells and trend lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.pvalues import student_t_quantile
from parcelkit.operators.stats import line_fit


def _bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a constant range by 0.5 each way."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def equal_width_bin(x: Column, a: Column, b: Column, bins: int) -> Column:
    """``min(N, floor(N (x - a) / (b - a)) + 1)``: bins 1..N, the maximum in the last one."""
    return F.least(F.floor(F.lit(bins) * (x - a) / (b - a)) + 1, F.lit(bins)).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """``(column, bin, lo, hi, count)`` for equal-width bins over each column's range; empty bins included."""
    values = {c: F.col(c).cast("double") for c in columns}
    ends = df.agg(*[f(x) for x in values.values() for f in (F.min, F.max)]).first()
    ranges = [
        (i, c, *((lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)))
        for i, (c, lo, hi) in enumerate(zip(values, ends[::2], ends[1::2], strict=True)) if lo is not None
    ]
    # One row per column and bin: columns x bins rows, sized by the schema.
    grid = df.sparkSession.createDataFrame(ranges, "i int, column string, a double, b double")
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    # One number stands for the column and the bin of a value.
    code = lambda i, bin: (i * F.lit(bins + 1) + bin).cast("int")
    codes = [code(i, equal_width_bin(values[c], F.lit(a), F.lit(b), bins)) for i, c, a, b in ranges]
    codes = df.select(F.explode(F.array(*codes).cast("array<int>")).alias("code"))
    counts = codes.where("code is not null").groupBy("code").agg(F.count("*").alias("count"))
    width = (F.col("b") - F.col("a")) / bins
    return grid.withColumn("code", code(F.col("i"), F.col("bin"))).join(counts, "code", "left").select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        (F.col("a") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("a") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """``(x_bin, y_bin, count)`` of the non-empty cells over rows with both values.

    Numbers fall into equal-width bins over their range.  Each text of a text column is a
    level of its own.
    """
    both = df.select(*[F.col(c).alias(n) if is_text(df, c) else F.col(c).cast("double").alias(n) for c, n in ((x, "x"), (y, "y"))])
    both = both.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    numbers = [n for n in ("x", "y") if not is_text(both, n)]
    cells = {n: F.col(n) for n in ("x", "y")}
    if numbers:
        r = both.agg(*[f(n).alias(f"{n}_{f.__name__}") for n in numbers for f in (F.min, F.max)])
        both = both.crossJoin(F.broadcast(r))
        for n in numbers:
            cells[n] = equal_width_bin(F.col(n), *_bounds(F.col(f"{n}_min"), F.col(f"{n}_max")), bins)
    return both.groupBy(*[cells[n].alias(f"{n}_bin") for n in ("x", "y")]).agg(F.count("*").alias("count"))


def is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def geo_grid(df: DataFrame, group: str, value: str, error: str, cell: float = 50000.0) -> DataFrame:
    """Per group and map cell (coordinates in millionths of a degree): count, value mean and max, mean |error|."""
    v = F.col(value)
    return (
        df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumns(
            {
                "lat_cell": F.floor(F.col("latitude") / cell).cast("long"),
                "lon_cell": F.floor(F.col("longitude") / cell).cast("long"),
            }
        )
        .groupBy(group, "lat_cell", "lon_cell")
        .agg(
            F.count("*").alias("n"),
            F.avg(v).alias("mean_value"),
            F.max(v).alias("max_value"),
            F.avg(F.abs(F.col(error))).alias("mean_abs_logerror"),
        )
    )


def trend_line(df: DataFrame, x: str, y: str, points: int = 100, level: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over ``points + 1`` even steps of x, with its confidence band.

    The fit is one aggregate; the band's t quantile (one number) is found on
    the driver; the rows are made by Spark from the one-row fit.
    """
    fit = line_fit(df, x, y)
    row = fit.first()
    fit = df.sparkSession.createDataFrame([row], fit.schema)
    n = row["n"] or 0
    tq = student_t_quantile(0.5 + level / 2.0, n - 2) if n > 2 else None
    steps = fit.sparkSession.range(points + 1).select(F.col("id").cast("int").alias("k"))
    xk = F.col("min_x") + F.col("k") * (F.col("max_x") - F.col("min_x")) / points
    fitted = F.col("intercept") + F.col("slope") * F.col("_x")
    s = F.sqrt(F.col("sse") / (F.col("n") - 2))
    half = F.lit(tq) * s * F.sqrt(1.0 / F.col("n") + F.try_divide((F.col("_x") - F.col("mean_x")) ** 2, F.col("sxx")))
    return (
        steps.crossJoin(F.broadcast(fit))
        .withColumn("_x", xk)
        .select(
            "k",
            F.col("_x").alias("x"),
            fitted.alias("fit"),
            (fitted - half).alias("lo"),
            (fitted + half).alias("hi"),
            "slope",
            "intercept",
            "r2",
        )
    )
