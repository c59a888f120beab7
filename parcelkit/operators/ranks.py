"""Exact global ranks and quantiles without funnelling a column through one task.

Everything here starts from a *long* frame of ``(column, value)`` pairs, one
per non-null value, usually made by :func:`long_values`.  The central table is
:func:`rank_table`: one row per column and distinct value with its count
``cnt``, the number of values strictly below it ``cum_lt`` and the column's
total ``n``.  From it follow

* midranks (ties averaged): ``cum_lt + (cnt + 1) / 2``;
* exact interpolated quantiles: the order statistics at ``floor(h)`` and
  ``ceil(h)`` for ``h = p (n - 1)``;
* rank sums of groups, tie corrections and so on, by joining per-value counts.

How the running count stays distributed: duplicates are first collapsed by a
map-side combined ``groupBy(column, value)``, so a value held by a third of all
rows becomes one row.  Distinct values are then cut into monotone *log buckets*
(4096 per power of two, a 0.017 % band of values each, so even a column whose
values span a few percent, such as latitude, spreads over hundreds of window
partitions), the running sum is taken
inside each bucket by a window partitioned on ``(column, bucket)``, and the
totals of earlier buckets, a table of at most columns x buckets rows, are added
back.  No step holds a whole column in one task, and no sampling pass is needed
to choose the buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log buckets per power of two; monotone in the value, so bucket order is value order.
BUCKETS_PER_OCTAVE = 4096
_LOG2_CLAMP = 1100.0


def value_bucket(v: Column) -> Column:
    """A monotone non-decreasing bucket number of a double (log scale, signed)."""
    mag = F.floor(F.least(F.greatest(F.log2(F.abs(v)), F.lit(-_LOG2_CLAMP)), F.lit(_LOG2_CLAMP)) * BUCKETS_PER_OCTAVE)
    shift = int(_LOG2_CLAMP * BUCKETS_PER_OCTAVE) + 2
    return (
        F.when(v > 0, mag + shift)
        .when(v < 0, -(mag + shift))
        .otherwise(F.lit(0))
        .cast("long")
    )


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(column, value)`` rows for every non-null value of the given columns, cast to double.

    ``keep`` columns (such as a row key or a group) ride along unchanged.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("no columns")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    ).alias("_kv")
    return (
        df.select(*keep, stacked)
        .select(*keep, "_kv.column", "_kv.value")
        .where(F.col("value").isNotNull())
    )


def bucket_offsets(per_bucket: DataFrame, group: Sequence[str]) -> DataFrame:
    """``per_bucket`` with ``_offset``, the values in earlier buckets of the group, and ``n``, all its values."""
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *group,
        "_bucket",
        "_bcnt",
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bcnt").over(Window.partitionBy(*group)).alias("n"),
    )


def rank_table(
    long_df: DataFrame,
    group: Sequence[str] = ("column",),
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """One row per group and distinct ``value``: ``cnt``, ``cum_lt``, ``n`` and ``midrank``.

    ``weight`` counts a row that many times (default 1).  ``sums`` are further
    numeric columns summed per value and returned beside ``cnt``.
    """
    g = list(group)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    aggs = [F.sum(w).alias("cnt")] + [F.sum(F.col(s)).alias(s) for s in sums]
    counts = (
        long_df.groupBy(*g, "value")
        .agg(*aggs)
        .where(F.col("cnt") > 0)
        .withColumn("_bucket", value_bucket(F.col("value")))
    )
    within = Window.partitionBy(*g, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum_in", F.sum("cnt").over(within))
    offsets = bucket_offsets(counts.groupBy(*g, "_bucket").agg(F.sum("cnt").alias("_bcnt")), g).drop("_bcnt")
    out = counts.join(offsets, on=[*g, "_bucket"], how="inner")
    cum_lt = F.col("_offset") + F.col("_cum_in") - F.col("cnt")
    return out.select(
        *g,
        "value",
        "cnt",
        *sums,
        cum_lt.alias("cum_lt"),
        "n",
        (cum_lt + (F.col("cnt") + 1) / 2.0).alias("midrank"),
    )


def false_discovery_rates(p_values: DataFrame, p: str) -> DataFrame:
    """``p`` and ``q_value`` for each distinct p-value: the least share of false findings at which it is one.

    That is the smallest ``n * p / r`` from this p-value upwards, with ``r`` the number of p-values up to
    each, and at most 1 (Benjamini and Hochberg).  The running minimum from the far end is taken inside
    each bucket of values, and the minima of the later buckets are added.
    """
    ranks = rank_table(long_values(p_values, [p])).withColumn("_bucket", value_bucket(F.col("value")))
    ratio = F.least(F.lit(1.0), F.greatest(F.col("value"), F.col("n") * F.col("value") / (F.col("cum_lt") + F.col("cnt"))))
    ranks = ranks.select(F.col("value").alias(p), "_bucket", ratio.alias("_ratio"))
    later = Window.orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = ranks.groupBy("_bucket").agg(F.min("_ratio").alias("_least"))
    beyond = buckets.select("_bucket", F.min("_least").over(later).alias("_beyond"))
    onwards = Window.partitionBy("_bucket").orderBy(p).rowsBetween(0, Window.unboundedFollowing)
    q_value = F.least(F.min("_ratio").over(onwards), "_beyond")
    return ranks.join(beyond, "_bucket").select(p, q_value.alias("q_value"))


def quantiles_from_ranks(ranks: DataFrame, probs: Sequence[float], group: Sequence[str] = ("column",)) -> DataFrame:
    """Exact interpolated quantiles ``(group..., p, value)`` from a rank table.

    For sorted values ``x_0 <= ... <= x_(n-1)`` and ``h = p (n - 1)`` the result
    is ``x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h))``.  A first aggregate
    shows in which bucket of its group each wanted position lies, at most two for each.
    Ranks are then joined on group and bucket, so the values of a hot group don't meet
    in one task.  Where the groups are columns, whose number the schema bounds, the
    wanted positions are broadcast.
    """
    g = list(group)
    ranks = ranks.withColumn("_bucket", value_bucket(F.col("value")))
    buckets = ranks.groupBy(*g, "_bucket").agg(
        F.min("cum_lt").alias("_first"), F.max(F.col("cum_lt") + F.col("cnt")).alias("_end"), F.max("n").alias("n")
    )
    every_p = F.explode(F.array(*[F.lit(float(p)) for p in probs]))
    targets = buckets.withColumn("p", every_p).withColumn("h", F.col("p") * (F.col("n") - 1))
    targets = targets.withColumns({"r_lo": F.floor("h"), "r_hi": F.ceil("h")}).where("r_hi >= _first and r_lo < _end")
    t = (F.broadcast(targets) if g == ["column"] else targets).alias("t")
    r = ranks.alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in [*g, "_bucket"]]
    last = F.col("r.cum_lt") + F.col("r.cnt") - 1
    hit_lo = (F.col("t.r_lo") >= F.col("r.cum_lt")) & (F.col("t.r_lo") <= last)
    hit_hi = (F.col("t.r_hi") >= F.col("r.cum_lt")) & (F.col("t.r_hi") <= last)
    joined = r.join(t, on=[*cond, hit_lo | hit_hi], how="inner")
    picked = joined.groupBy(*[F.col(f"t.{c}").alias(c) for c in g], F.col("t.p").alias("p"), F.col("t.h").alias("h")).agg(
        F.max(F.when(hit_lo, F.col("r.value"))).alias("x_lo"),
        F.max(F.when(hit_hi, F.col("r.value"))).alias("x_hi"),
    )
    frac = F.col("h") - F.floor("h")
    return picked.select(*g, "p", (F.col("x_lo") + frac * (F.col("x_hi") - F.col("x_lo"))).alias("value"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(column, p, value)``: exact interpolated quantiles of each column's non-null values.

    A first pass counts values per bucket.  That shows the buckets with a wanted
    position, at most two for each column and probability, and only their values
    are shuffled and ranked in the second pass.
    """
    values = long_values(df, columns).withColumn("_bucket", value_bucket(F.col("value")))
    offsets = bucket_offsets(values.groupBy("column", "_bucket").agg(F.count("*").alias("_bcnt")), ["column"])

    def inside(p: Column) -> Column:
        h = p * (F.col("n") - 1)
        return (F.ceil(h) >= F.col("_offset")) & (F.floor(h) < F.col("_offset") + F.col("_bcnt"))

    wanted = offsets.where(F.exists(F.array(*[F.lit(float(p)) for p in probs]), inside))
    counts = values.join(F.broadcast(wanted), ["column", "_bucket"]).groupBy("column", "_bucket", "_offset", "n", "value").agg(
        F.count("*").alias("cnt")
    )
    earlier = Window.partitionBy("column", "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    cum_lt = F.col("_offset") + F.coalesce(F.sum("cnt").over(earlier), F.lit(0))
    return quantiles_from_ranks(counts.select("column", "value", "cnt", cum_lt.alias("cum_lt"), "n"), probs)


def collect_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float]]:
    """Exact quantiles brought to the driver: ``{column: {p: value}}`` (columns x probabilities numbers)."""
    out: dict[str, dict[float, float]] = {c: {} for c in columns}
    for row in exact_quantiles(df, columns, probs).collect():
        out[row["column"]][round(row["p"], 12)] = row["value"]
    return out


def hot_value_limit(spark) -> int:
    """How many parts a hot value's rows are spread over when ranks are attached to rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)


def attach_midranks(long_df: DataFrame, ranks: DataFrame, row_key: Sequence[str], group: Sequence[str] = ("column",)) -> DataFrame:
    """Give each long row the midrank of its value.

    Values held by more than ``n / parts`` rows (at most ``parts`` of them per
    group, so their broadcast is bounded) take their rank from a broadcast
    lookup, and their rows are spread over ``parts`` salted join keys that
    match nothing on the shuffled side.  Every other value is joined by a
    shuffle in which no key holds more than ``n / parts`` rows.
    """
    g = list(group)
    parts = hot_value_limit(long_df.sparkSession)
    hot = ranks.where(F.col("cnt") * parts > F.col("n")).select(*g, "value", F.col("midrank").alias("_hot_rank"))
    with_hot = long_df.join(F.broadcast(hot), on=[*g, "value"], how="left")
    salt = F.when(
        F.col("_hot_rank").isNotNull(),
        F.pmod(F.xxhash64(*[F.col(k) for k in row_key]), F.lit(parts)) + 1,
    ).otherwise(F.lit(0))
    keyed = with_hot.withColumn("_salt", salt.cast("long"))
    cold = ranks.select(*g, "value", F.col("midrank").alias("_cold_rank"), F.lit(0).cast("long").alias("_salt"))
    joined = keyed.join(cold, on=[*g, "value", "_salt"], how="left")
    return joined.withColumn("midrank", F.coalesce("_hot_rank", "_cold_rank")).drop("_hot_rank", "_cold_rank", "_salt")


def midrank_columns(df: DataFrame, key: str, columns: Sequence[str], suffix: str = "_rank") -> DataFrame:
    """One row per ``key`` with the global midrank of each column (null where the value is null)."""
    long_df = long_values(df, columns, keep=[key])
    ranked = attach_midranks(long_df, rank_table(long_df), row_key=[key])
    wide = ranked.groupBy(key).pivot("column", list(columns)).agg(F.first("midrank"))
    renamed = wide.select(key, *[F.col(c).alias(f"{c}{suffix}") for c in columns])
    return df.select(key).join(renamed, on=key, how="left")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], rank_error: float = 0.001) -> DataFrame:
    """``(column, p, value)`` within ``rank_error * n`` in rank, from one mergeable sketch per column.

    ``percentile_approx`` with accuracy ``ceil(1 / rank_error)`` keeps a
    Greenwald-Khanna summary of bounded size per column and returns stored values.
    """
    accuracy = int(round(1.0 / rank_error))
    long_df = long_values(df, columns)
    arr = long_df.groupBy("column").agg(F.percentile_approx("value", list(map(float, probs)), accuracy).alias("_q"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    return arr.select(
        "column",
        F.explode(F.arrays_zip(p_arr.alias("p"), F.col("_q").alias("value"))).alias("_pq"),
    ).select("column", F.col("_pq.p").alias("p"), F.col("_pq.value").alias("value"))
