"""Pairwise-complete moment matrices of many numeric columns in one data pass.

Each task turns its rows into a few ``k x k`` matrices with matrix products
(NumPy, on Arrow batches): for every ordered pair ``(a, b)`` the number of rows
where both are present, the sums and sums of squares of ``a`` over those rows,
the sum of products, and the minimum and maximum of ``a`` over those rows.
The per-task matrices are added up by a Spark aggregate, so only ``k x k``
numbers per statistic reach the driver, whatever the number of rows or tasks.

Values are shifted by each column's minimum before summing, so a column that
is constant over a pair's rows gives an exact zero spread, and sums of squares
do not lose precision to a large common offset.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-task function is shipped with each job by value, so executors run it
# without parcelkit being installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATS = ("n", "s", "ss", "sxy", "lo", "hi")


def _task_moments(batches, k: int, shift: np.ndarray):
    n = np.zeros((k, k))
    s = np.zeros((k, k))
    ss = np.zeros((k, k))
    sxy = np.zeros((k, k))
    lo = np.full((k, k), np.inf)
    hi = np.full((k, k), -np.inf)
    seen = False
    for pdf in batches:
        if len(pdf) == 0:
            continue
        seen = True
        x = pdf.to_numpy(dtype=float) - shift
        m = ~np.isnan(x)
        mf = m.astype(float)
        x0 = np.where(m, x, 0.0)
        n += mf.T @ mf
        s += x0.T @ mf
        ss += (x0 * x0).T @ mf
        sxy += x0.T @ x0
        for b in range(k):
            rows = m[:, b]
            if rows.any():
                sub = x[rows]
                with np.errstate(all="ignore"):
                    lo[:, b] = np.fmin(lo[:, b], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                    hi[:, b] = np.fmax(hi[:, b], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
    if seen:
        values = {"n": n, "s": s, "ss": ss, "sxy": sxy, "lo": lo, "hi": hi}
        idx = np.arange(k * k)
        yield pd.DataFrame(
            {
                "stat": np.repeat(list(STATS), k * k),
                "idx": np.tile(idx, len(STATS)),
                "v": np.concatenate([values[name].ravel() for name in STATS]),
            }
        )


def moment_matrices(df: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray]:
    """``{stat: k x k matrix}`` for the given columns (cast to double); entry ``[a, b]`` is over rows with both present."""
    cols = list(columns)
    k = len(cols)
    x = df.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    mins = x.agg(*[F.min(f"_c{i}").alias(f"_c{i}") for i in range(k)]).collect()[0]
    shift = np.array([0.0 if mins[i] is None else float(mins[i]) for i in range(k)])

    def per_task(batches):
        yield from _task_moments(batches, k, shift)

    parts = x.mapInPandas(per_task, "stat string, idx int, v double")
    summed = parts.groupBy("stat", "idx").agg(
        F.sum(F.when(~F.col("stat").isin("lo", "hi"), F.col("v"))).alias("total"),
        F.min("v").alias("least"),
        F.max("v").alias("most"),
    )
    out = {name: np.zeros(k * k) for name in STATS}
    out["lo"][:] = np.inf
    out["hi"][:] = -np.inf
    for r in summed.collect():
        name = r["stat"]
        if name == "lo":
            out[name][r["idx"]] = r["least"]
        elif name == "hi":
            out[name][r["idx"]] = r["most"]
        else:
            out[name][r["idx"]] = r["total"]
    return {name: v.reshape(k, k) for name, v in out.items()}


def pairwise_pearson(m: dict[str, np.ndarray], a: int, b: int) -> float | None:
    """Pearson's r of columns ``a`` and ``b`` over rows with both present; None if fewer than 2 or constant."""
    n = m["n"][a, b]
    if n < 2:
        return None
    if m["hi"][a, b] <= m["lo"][a, b] or m["hi"][b, a] <= m["lo"][b, a]:
        return None
    if a == b:
        return 1.0
    sa, sb = m["s"][a, b], m["s"][b, a]
    va = m["ss"][a, b] - sa * sa / n
    vb = m["ss"][b, a] - sb * sb / n
    cov = m["sxy"][a, b] - sa * sb / n
    if va <= 0 or vb <= 0:
        return None
    r = cov / np.sqrt(va * vb)
    return float(min(1.0, max(-1.0, r)))
