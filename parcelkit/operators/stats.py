"""Hypothesis tests, correlations and shape statistics as DataFrame operators.

Rank tests never attach ranks to rows when sums suffice: rank sums of groups
come from joining per-value group counts (at most one row per value and group)
to the rank table.  Only Spearman's rho, which pairs the two ranks of each
row, attaches midranks to rows, through the skew-aware join of
:mod:`parcelkit.operators.ranks`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.pvalues import chi2_upper, normal_upper, student_t_two_sided
from parcelkit.operators.moments import moment_matrices, pairwise_pearson
from parcelkit.operators.ranks import attach_midranks, rank_table


def _as_double(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, T.BooleanType):
        return F.col(c).cast("int").cast("double")
    return F.col(c).cast("double")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (), include_bool: bool = False) -> list[str]:
    """Names of numeric columns (and booleans if asked), in table order."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.NumericType) or (include_bool and isinstance(f.dataType, T.BooleanType)):
            out.append(f.name)
    return out


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(col_a, col_b, r)`` over rows where both are present, from one pass of moment matrices.

    ``r`` is null when either column is constant over those rows or fewer than
    two rows remain; ``r(a, a)`` is exactly 1 otherwise.  Booleans count as 0/1.
    """
    cols = list(dict.fromkeys(c for pair in pairs for c in pair))
    index = {c: i for i, c in enumerate(cols)}
    prepared = df.select(*[_as_double(df, c).alias(c) for c in cols])
    m = moment_matrices(prepared, cols)
    rows = [(a, b, pairwise_pearson(m, index[a], index[b])) for a, b in pairs]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (booleans as 0/1), pairwise complete."""
    cols = list(columns)
    upper = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    half = pearson_pairs(df, upper)
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"
    )
    return half.unionByName(mirror)


def rank_within(df: DataFrame, group: str, by: str = "r", tie: str = "col_b", name: str = "rank") -> DataFrame:
    """1-based rank inside each group: ``by`` descending, nulls last, ties by ``tie``.

    The groups of a correlation table have one row per column, so the window is
    bounded by the schema, not the data.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.col(by).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def shape_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per column, with the ±2 / ±7 flag.

    Spark's ``skewness`` and ``kurtosis`` give the population moments ``g1`` and
    ``g2``; the sample corrections are applied on the aggregated row.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.skewness(x).alias(f"{c}__g1"),
            F.kurtosis(x).alias(f"{c}__g2"),
            F.when(F.max(x) > F.min(x), F.var_pop(x)).otherwise(0.0).alias(f"{c}__m2"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__g1").alias("g1"),
                F.col(f"{c}__g2").alias("g2"),
                F.col(f"{c}__m2").alias("m2"),
            )
            for c in columns
        ]
    )
    long_df = one.select(F.explode(rows).alias("_s")).select("_s.*")
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 4) & (F.col("m2") > 0)
    skew = F.when(ok, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return long_df.select(
        "column",
        F.col("n").cast("long").alias("n"),
        skew.alias("skew"),
        kurt.alias("kurtosis"),
        F.when(ok, (F.abs(skew) <= 2) & (F.abs(kurt) <= 7)).alias("within"),
    )


def group_ttest(
    df: DataFrame,
    group: str,
    value: str,
    names: tuple[str, str, str, str, str] = ("group", "n", "mean", "t", "p_value"),
) -> DataFrame:
    """One-sample t-test of each group's values against the mean of all values.

    One ``groupBy`` with algebraic aggregates (map-side combined, so a hot
    group costs nothing extra) and a one-row overall mean beside it.
    """
    g_name, n_name, m_name, t_name, p_name = names
    x = F.col(value).cast("double")
    per = df.where(x.isNotNull()).groupBy(group).agg(
        F.count(x).alias("_n"), F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_sd"),
        # Rounding can leave equal values a tiny spread, so the range tells whether they vary.
        (F.max(x) > F.min(x)).alias("_varies"),
    )
    overall = df.agg(F.avg(x).alias("_overall"))
    joined = per.crossJoin(F.broadcast(overall))
    n = F.col("_n").cast("double")
    ok = (F.col("_n") >= 2) & F.col("_varies") & (F.col("_sd") > 0)
    t = F.when(ok, (F.col("_mean") - F.col("_overall")) / (F.col("_sd") / F.sqrt(n)))
    return joined.select(
        F.col(group).alias(g_name),
        F.col("_n").alias(n_name),
        F.col("_mean").alias(m_name),
        t.alias(t_name),
        F.when(ok, student_t_two_sided(t, n - 1)).alias(p_name),
    )


def _x_with_y_rank(df: DataFrame, xs: Sequence[str], key: str, counts: dict[str, int], shared: bool) -> DataFrame:
    """``(column, value, dy)`` for each x: its values and how far the rank of y lies from the mean rank.

    ``shared`` ranks y once, for x columns that are present on every row.  Otherwise y is
    ranked for each x over the rows where that x is present.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.col(x).alias("xv"), F.lit((counts[x] + 1) / 2.0).alias("mean")) for x in xs
    ])).alias("p")
    if shared:
        y = df.select(key, *xs, F.lit("y").alias("column"), F.col("_y").alias("value"))
        ranked = attach_midranks(y, rank_table(y), row_key=[key]).select("midrank", pairs)
    else:
        y = df.select(key, F.col("_y").alias("value"), pairs).where("p.xv is not null").withColumn("column", F.col("p.x"))
        ranked = attach_midranks(y, rank_table(y), row_key=[key])
    return ranked.select(F.col("p.x").alias("column"), F.col("p.xv").alias("value"), (F.col("midrank") - F.col("p.mean")).alias("dy"))


def spearman(df: DataFrame, xs: Sequence[str], y: str, key: str) -> DataFrame:
    """Spearman's rho of each ``x`` with ``y`` and its two-sided p-value.

    Rows with a null in ``x`` or ``y`` are left out for that ``x``; ranks are
    midranks among the remaining rows; ``rho`` is Pearson's r of the ranks.
    Only y's rank is attached to rows.  Its distance from the mean is then
    summed per value of x, and the rank table of x holds all that rho needs.
    One small aggregate first finds the x columns that are present wherever
    ``y`` is: they share one ranking of ``y``.
    """
    base = df.select(key, *[_as_double(df, x).alias(x) for x in xs], _as_double(df, y).alias("_y")).where(
        F.col("_y").isNotNull()
    )
    counts = base.agg(F.count("*").alias("_n"), *[F.count(x).alias(x) for x in xs]).first().asDict()
    complete = [x for x in xs if counts[x] == counts["_n"]]
    gaps = [x for x in xs if x not in complete]
    parts = [_x_with_y_rank(base, part, key, counts, part is complete) for part in (complete, gaps) if part]
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    ranks = rank_table(both.withColumn("dy2", F.col("dy") * F.col("dy")), sums=["dy", "dy2"])
    dx = F.col("midrank") - (F.col("n") + 1) / 2.0
    agg = ranks.groupBy("column").agg(
        F.max("n").alias("n"),
        F.sum(F.col("cnt") * dx * dx).alias("_sxx"),
        F.sum("dy2").alias("_syy"),
        F.sum(dx * F.col("dy")).alias("_sxy"),
    )
    rho = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / (F.sqrt("_sxx") * F.sqrt("_syy")))
    # Rounding can leave ranks that agree fully a hair below or above 1.
    rho = F.when(F.abs(rho) > 1 - 1e-15, F.signum(rho)).otherwise(rho)
    found = agg.select(F.col("column").alias("x"), "n", rho.alias("rho"))
    names = df.sparkSession.createDataFrame([(x,) for x in xs], "x string")
    out = names.join(found, "x", "left").select("x", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rho")
    return out.withColumn("p_value", rho_p_value(F.col("rho"), F.col("n")))


def rho_p_value(rho: Column, n: Column, alternative: str = "two-sided") -> Column:
    """P-value of a correlation with ``n - 2`` degrees of freedom.

    ``greater`` asks for a positive correlation, ``less`` for a negative one.
    """
    dof = n.cast("double") - 2
    t = rho * F.sqrt(dof / (1 - rho * rho))
    p = F.when(F.abs(rho) >= 1.0, F.lit(0.0)).otherwise(student_t_two_sided(t, dof))
    if alternative != "two-sided":
        expected = rho >= 0 if alternative == "greater" else rho <= 0
        p = F.when(expected, p / 2).otherwise(1 - p / 2)
    return F.when(rho.isNotNull() & (n >= 3), p)


def rank_sums(df: DataFrame, flags: Sequence[str], value: str, against: str = "all") -> DataFrame:
    """``flag, n1, n2, u, sigma``: U of ``value`` for rows where each flag is true, and its tie-corrected spread.

    With ``against='all'`` the other sample is all rows, so a flagged row belongs to both;
    with ``'rest'`` it is the rows without the flag.
    """
    if against not in ("all", "rest"):
        raise ValueError("against must be 'all' or 'rest'")
    v = F.col(value).cast("double")
    entries = []
    for f in flags:
        flag = F.coalesce(F.col(f).cast("boolean"), F.lit(False)).cast("long")
        w = (flag + 1) if against == "all" else F.lit(1).cast("long")
        entries.append(F.struct(F.lit(f).alias("column"), v.alias("value"), w.alias("w"), flag.alias("wa")))
    long_df = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where(F.col("value").isNotNull())
    ranks = rank_table(long_df, weight="w", sums=["wa"])
    c = F.col("cnt").cast("double")
    s = ranks.groupBy("column").agg(
        F.sum(F.col("wa") * F.col("midrank")).alias("ra"),
        F.sum("wa").cast("double").alias("n1"),
        F.sum(c).alias("nn"),
        F.sum(c * c * c - c).alias("ties"),
    )
    n1, nn = F.col("n1"), F.col("nn")
    n2 = nn - n1
    sigma = F.sqrt(n1 * n2 / 12.0 * ((nn + 1) - F.try_divide(F.col("ties"), nn * (nn - 1))))
    return s.select(
        F.col("column").alias("flag"),
        n1.cast("long").alias("n1"),
        n2.cast("long").alias("n2"),
        (F.col("ra") - n1 * (n1 + 1) / 2).alias("u"),
        sigma.alias("sigma"),
    )


def normal_tail(alternative: str = "two-sided") -> Column:
    """P-value over the columns of :func:`rank_sums`, by the normal approximation with continuity correction.

    ``greater`` asks whether flagged values are higher, ``less`` whether they are lower.
    """
    u, pairs = F.col("u"), F.col("n1").cast("double") * F.col("n2")
    v = {"greater": u, "less": pairs - u, "two-sided": F.greatest(u, pairs - u)}[alternative]
    tail = normal_upper((v - pairs / 2.0 - 0.5) / F.col("sigma"))
    return F.when(F.col("sigma") > 0, F.least(F.lit(1.0), 2.0 * tail) if alternative == "two-sided" else tail)


def mann_whitney(
    df: DataFrame, flags: Sequence[str], value: str, against: str = "all", alternative: str = "two-sided"
) -> DataFrame:
    """Mann-Whitney U of ``value`` for rows where each flag is true against all rows (or the rest)."""
    sums = rank_sums(df, flags, value, against)
    return sums.select("flag", "n1", "n2", "u", normal_tail(alternative).alias("p_value"))


def kruskal_wallis(df: DataFrame, group: str, value: str, levels: Sequence[str] | None = None) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H of ``value`` across the groups of ``group``.

    With ``levels`` only rows of those groups enter (before ranking).  One row:
    ``n``, ``groups`` (levels present), ``h``, ``p_value``.
    """
    v = F.col(value).cast("double")
    base = df.where(v.isNotNull() & F.col(group).isNotNull())
    if levels is not None:
        base = base.where(F.col(group).isin(list(levels)))
    long_df = base.select(F.lit("x").alias("column"), v.alias("value"), F.col(group).cast("string").alias("_g"))
    per_group_value = long_df.groupBy("column", "value", "_g").agg(F.count("*").alias("cg"))
    ranks = rank_table(long_df)
    joined = per_group_value.join(ranks.select("column", "value", "midrank"), on=["column", "value"])
    sums = joined.groupBy("_g").agg(F.sum(F.col("cg") * F.col("midrank")).alias("rg"), F.sum("cg").alias("ng"))
    c = F.col("cnt").cast("double")
    ties = ranks.agg(F.sum(c * c * c - c).alias("ties"), F.sum(c).alias("nn"))
    h_parts = sums.agg(F.sum(F.col("rg") * F.col("rg") / F.col("ng")).alias("s"), F.count("*").alias("groups"))
    one = h_parts.crossJoin(ties)
    nn = F.col("nn")
    raw = 12.0 / (nn * (nn + 1)) * F.col("s") - 3 * (nn + 1)
    denom = 1 - F.try_divide(F.col("ties"), nn * nn * nn - nn)
    h = F.when(denom > 0, raw / denom)
    return one.select(
        nn.cast("long").alias("n"),
        F.col("groups").cast("int").alias("groups"),
        h.alias("h"),
        chi2_upper(h, F.col("groups").cast("double") - 1).alias("p_value"),
    )


def line_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n, slope, intercept, r2, sxx, sse, mean_x, min_x, max_x`` of the least-squares line."""
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    one = df.agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_avgx(yv, xv).alias("mean_x"),
        F.min(F.when(yv.isNotNull(), xv)).alias("min_x"),
        F.max(F.when(yv.isNotNull(), xv)).alias("max_x"),
    )
    sse = F.greatest(F.col("syy") - F.coalesce(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0)), F.lit(0.0))
    r2 = F.when(F.col("syy") > 0, 1 - sse / F.col("syy"))
    return one.select("n", "slope", "intercept", r2.alias("r2"), "sxx", sse.alias("sse"), "mean_x", "min_x", "max_x")
