"""Least-squares, lasso and Tweedie regression from distributed sufficient statistics.

Least squares and lasso
    Every executor task reduces its rows to the triangular factor ``R`` of
    ``[design | y]`` (a QR decomposition, numerically far better than the
    normal equations for high-degree polynomial designs).  Factors are merged
    in a tree of Spark tasks, one ``R`` per split reaches the driver, and its
    size is set by the number of design columns, never by the rows.  From ``R``:

    * any column subset's least-squares fit (QR of the selected columns of R),
      minimum-norm when columns are dependent;
    * any coefficient vector's sum of squared errors on that split,
      ``||R [b; -1]||^2``, and the split's total sum of squares;
    * the centred Gram matrix a lasso needs (coordinate descent on the driver).

    A search over thousands of candidates therefore reads the data once.

Tweedie (log link)
    Damped Newton iterations; each is one data pass that returns, for *all*
    candidate models at once, the penalised objective, its gradient and
    Hessian as per-task partial sums added up by a Spark aggregate.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.features import monomial_expr, monomials

# The per-task functions below are shipped with each job by value, so executors
# run them without parcelkit being installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Monomial = tuple[str, ...]

# Relative singular-value cut-off that decides which design directions are dependent.
RCOND = 1e-10
# Number of partial factors merged by one task at each level of the tree.
MERGE_FANOUT = 32


def design_block(pdf: pd.DataFrame, monos: Sequence[Monomial]) -> np.ndarray:
    """The design matrix of the given monomials for a batch of rows."""
    cols = []
    n = len(pdf)
    for m in monos:
        v = np.ones(n)
        for c in m:
            v = v * pdf[c].to_numpy(dtype=float)
        cols.append(v)
    return np.column_stack(cols) if cols else np.empty((n, 0))


def _triangular(stack: np.ndarray, width: int) -> np.ndarray:
    if stack.shape[0] == 0:
        return np.zeros((0, width))
    r = np.linalg.qr(stack, mode="r")
    return r[: min(r.shape[0], width)]


def _pad(r: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((width, width))
    out[: r.shape[0], :] = r
    return out


@dataclass
class Factor:
    """``R`` of ``[design | y]`` for one group of rows, with the row count."""

    r: np.ndarray
    n: int


def merge_factors(factors: Sequence[Factor]) -> Factor:
    """The factor of all rows of several groups."""
    width = factors[0].r.shape[1]
    return Factor(_pad(_triangular(np.vstack([f.r for f in factors]), width), width), int(sum(f.n for f in factors)))


def qr_factors(
    df: DataFrame,
    base: Sequence[str],
    y: str,
    monos: Sequence[Monomial],
    group: str,
) -> dict[str, Factor]:
    """Per value of ``group``: the triangular factor of ``[monomials of base | y]`` over its rows.

    Rows with a null in ``base`` or ``y`` are left out.
    """
    width = len(monos) + 1
    cols = list(dict.fromkeys(list(base) + [y]))
    rows = df.select(F.col(group).cast("string").alias("_g"), *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    monos = list(monos)

    def per_task(batches):
        acc: dict[str, np.ndarray] = {}
        counts: dict[str, int] = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", sort=False):
                block = np.column_stack([design_block(part, monos), part[y].to_numpy(dtype=float)])
                prev = acc.get(g)
                stack = block if prev is None else np.vstack([prev, block])
                acc[g] = _triangular(stack, width)
                counts[g] = counts.get(g, 0) + len(part)
        if acc:
            yield pd.DataFrame(
                {
                    "_g": list(acc),
                    "n": [counts[g] for g in acc],
                    "r": [_pad(acc[g], width).ravel() for g in acc],
                }
            )

    schema = "_g string, n long, r array<double>"
    partial = rows.mapInPandas(per_task, schema)
    partial = partial.withColumn("_part", F.spark_partition_id())
    parts = rows.rdd.getNumPartitions()

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        stack = np.vstack([np.asarray(r).reshape(width, width) for r in pdf["r"]])
        r = _pad(_triangular(stack, width), width)
        # The part keeps its number, so that the next level merges neighbouring parts again.
        first = pdf.iloc[0]
        return pd.DataFrame({"_g": [first["_g"]], "n": [int(pdf["n"].sum())], "r": [r.ravel()], "_part": [first["_part"]]})

    level = partial
    while parts > MERGE_FANOUT:
        level = (
            level.withColumn("_part", F.floor(F.col("_part") / MERGE_FANOUT).cast("int"))
            .groupBy("_g", "_part")
            .applyInPandas(merge, schema + ", _part int")
        )
        parts = (parts + MERGE_FANOUT - 1) // MERGE_FANOUT
    out: dict[str, list] = {}
    for row in level.select("_g", "n", "r").collect():
        out.setdefault(row["_g"], []).append(row)
    return {g: merge_factors([Factor(np.asarray(r["r"]).reshape(width, width), r["n"]) for r in rs]) for g, rs in out.items()}


def _sub_r(r: np.ndarray, cols: Sequence[int]) -> np.ndarray:
    """Triangular factor of a column subset of the data, from the factor of all columns."""
    return np.linalg.qr(r[:, list(cols)], mode="r")


class LeastSquaresStats:
    """Fits and scores for any model whose design is a subset of ``monos`` (constant included)."""

    def __init__(self, monos: Sequence[Monomial], factors: dict[str, Factor]):
        self.monos = list(monos)
        self.index = {m: i for i, m in enumerate(self.monos)}
        if () not in self.index:
            raise ValueError("the design must include the constant")
        self.factors = factors
        self.y_col = len(self.monos)

    def cols(self, design: Sequence[Monomial]) -> list[int]:
        return [self.index[m] for m in design]

    def n(self, split: str) -> int:
        return self.factors[split].n if split in self.factors else 0

    def fit(self, design: Sequence[Monomial], split: str = "train") -> np.ndarray:
        """Least-squares coefficients of ``design`` (minimum norm when columns are dependent)."""
        idx = self.cols(design)
        r = _sub_r(self.factors[split].r, idx + [self.y_col])
        k = len(idx)
        coef, *_ = np.linalg.lstsq(r[:k, :k], r[:k, k], rcond=RCOND)
        return coef

    def full_vector(self, design: Sequence[Monomial], coef: np.ndarray) -> np.ndarray:
        b = np.zeros(len(self.monos) + 1)
        for m, c in zip(design, coef):
            b[self.index[m]] += c
        b[self.y_col] = -1.0
        return b

    def sse(self, split: str, design: Sequence[Monomial], coef: np.ndarray) -> float:
        r = self.factors[split].r
        v = r @ self.full_vector(design, coef)
        return float(v @ v)

    def sst(self, split: str) -> float:
        r = _sub_r(self.factors[split].r, [self.index[()], self.y_col])
        return float(r[1, 1] ** 2) if r.shape[0] > 1 else 0.0

    def score(self, split: str, design: Sequence[Monomial], coef: np.ndarray) -> tuple[int, float, float]:
        """``(n, rmse, r2)`` of a fitted model on a split."""
        n = self.n(split)
        if n == 0:
            return 0, float("nan"), float("nan")
        sse = max(self.sse(split, design, coef), 0.0)
        sst = self.sst(split)
        return n, float(np.sqrt(sse / n)), r2_of(sse, sst)

    def centred(self, features: Sequence[Monomial], split: str = "train") -> tuple[np.ndarray, np.ndarray, np.ndarray, float, int]:
        """Centred Gram ``X'X/n``, ``X'y/n``, feature means, mean of y and n, for the lasso."""
        idx = [self.index[()]] + self.cols(features) + [self.y_col]
        r = _sub_r(self.factors[split].r, idx)
        n = self.factors[split].n
        means = r[0, 1:] / r[0, 0]
        rc = r[1:, 1:]
        gram = rc.T @ rc / n
        k = len(features)
        return gram[:k, :k], gram[:k, k], means[:k], float(means[k]), n


def r2_of(sse: float, sst: float) -> float:
    """``1 - SSE/SST``; a constant target scores 1 when predicted exactly, else 0."""
    if sst > 0:
        return 1.0 - sse / sst
    return 1.0 if sse <= 0 else 0.0


def lasso_fit(stats: LeastSquaresStats, features: Sequence[Monomial], alpha: float, tol: float = 1e-15, max_sweeps: int = 1_000_000) -> np.ndarray:
    """Minimise ``SSE / 2n + alpha * |w|_1`` (intercept free) by coordinate descent on the Gram matrix.

    Returns ``[intercept, w...]`` in the order of ``features``.  A fit still moving after
    ``max_sweeps`` is an error.
    """
    gram, xty, means, ybar, _ = stats.centred(features)
    k = len(features)
    w = np.zeros(k)
    diag = np.diag(gram).copy()
    scale = max(float(np.max(np.abs(xty))) if k else 0.0, 1e-300)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            rho = xty[j] - gram[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            biggest = max(biggest, abs(new - w[j]) * diag[j])
            w[j] = new
        if biggest <= tol * scale:
            break
    else:
        # Rounding can keep the last digits moving; anything more is an unfinished fit.
        if biggest > 1e-9 * scale:
            raise ArithmeticError(f"lasso fit unfinished after {max_sweeps} sweeps")
    return np.concatenate([[ybar - means @ w], w])


# ---------------------------------------------------------------- Tweedie


def tweedie_unit_half_deviance(y: np.ndarray, mu: np.ndarray, p: float) -> np.ndarray:
    """Half the unit Tweedie deviance ``d(y, mu) / 2``."""
    if p == 0:
        return 0.5 * (y - mu) ** 2
    if p == 1:
        with np.errstate(divide="ignore", invalid="ignore"):
            ylog = np.where(y > 0, y * np.log(np.where(y > 0, y, 1.0) / mu), 0.0)
        return ylog - y + mu
    if p == 2:
        return np.log(mu / y) + y / mu - 1.0
    return (
        np.power(np.maximum(y, 0), 2 - p) / ((1 - p) * (2 - p))
        - y * np.power(mu, 1 - p) / (1 - p)
        + np.power(mu, 2 - p) / (2 - p)
    )


def _tweedie_terms(y: np.ndarray, eta: np.ndarray, p: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half deviance, its first and second derivatives in the linear predictor (log link)."""
    mu = np.exp(eta)
    dev = tweedie_unit_half_deviance(y, mu, p)
    g = np.power(mu, 1 - p) * (mu - y)
    h = (2 - p) * np.power(mu, 2 - p) - (1 - p) * y * np.power(mu, 1 - p)
    return dev, g, h


@dataclass
class TweedieModel:
    features: tuple[str, ...]
    power: float
    alpha: float
    coef: np.ndarray  # [intercept, w...]
    objective: float
    iterations: int


def tweedie_fit_many(
    train: DataFrame,
    y: str,
    candidates: Sequence[tuple[tuple[str, ...], float, float]],
    max_passes: int = 60,
    tol: float = 1e-13,
) -> list[TweedieModel]:
    """Fit ``(features, power, alpha)`` Tweedie log-link models together.

    Objective per model: ``mean(d(y, mu)) / 2 + alpha / 2 * |w|^2`` with the
    intercept unpenalised.  Each pass over the training rows returns, for every
    model still moving, the objective, gradient and Hessian at its current
    coefficients (partial sums per task, added by an aggregate).  Newton steps
    are halved when they fail to decrease the objective.  A model still moving
    after ``max_passes`` is an error.
    """
    for _, p, _ in candidates:
        if p < 0 or 0 < p < 1:
            raise ValueError("Tweedie power must be 0 or at least 1")
    base = sorted({c for f, _, _ in candidates for c in f})
    # Every Newton pass reads these rows again, so they are kept for the duration of the fit.
    rows = train.select(*[F.col(c).cast("double").alias(c) for c in base], F.col(y).cast("double").alias("_y")).dropna().persist()
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows")
    ybar = rows.agg(F.avg("_y")).collect()[0][0]
    state = []
    for feats, p, a in candidates:
        k = len(feats) + 1
        b = np.zeros(k)
        b[0] = np.log(ybar) if ybar > 0 else 0.0
        state.append({"b": b, "prev": None, "f_prev": None, "step": None, "t": 1.0, "done": False, "it": 0, "f": None})

    def evaluate(active: list[int]):
        coefs = {i: state[i]["b"].tolist() for i in active}
        specs = {i: (list(candidates[i][0]), candidates[i][1]) for i in active}

        def per_task(batches):
            acc: dict[int, np.ndarray] = {}
            for pdf in batches:
                yv = pdf["_y"].to_numpy(dtype=float)
                for i in active:
                    feats, p = specs[i]
                    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in feats])
                    eta = x @ np.asarray(coefs[i])
                    dev, g, h = _tweedie_terms(yv, eta, p)
                    k = x.shape[1]
                    vec = np.concatenate([[dev.sum()], x.T @ g, ((x * h[:, None]).T @ x).ravel()])
                    acc[i] = vec if i not in acc else acc[i] + vec
                    del k
            for i, vec in acc.items():
                yield pd.DataFrame({"model": [i] * len(vec), "idx": np.arange(len(vec)), "v": vec})

        sums = rows.mapInPandas(per_task, "model int, idx int, v double").groupBy("model", "idx").agg(F.sum("v").alias("v"))
        got: dict[int, np.ndarray] = {}
        for i in active:
            k = len(candidates[i][0]) + 1
            got[i] = np.zeros(1 + k + k * k)
        for r in sums.collect():
            got[r["model"]][r["idx"]] = r["v"]
        return got

    for _ in range(max_passes):
        active = [i for i, s in enumerate(state) if not s["done"]]
        if not active:
            break
        got = evaluate(active)
        for i in active:
            s = state[i]
            feats, p, a = candidates[i]
            k = len(feats) + 1
            vec = got[i]
            pen = np.ones(k)
            pen[0] = 0.0
            f = vec[0] / n + 0.5 * a * float(np.sum(pen * s["b"] ** 2))
            g = vec[1 : 1 + k] / n + a * pen * s["b"]
            h = vec[1 + k :].reshape(k, k) / n + np.diag(a * pen)
            s["it"] += 1
            if s["f_prev"] is not None and f > s["f_prev"] + 1e-15 * abs(s["f_prev"]):
                s["t"] /= 2.0
                if s["t"] < 1e-12:
                    s["b"], s["f"], s["done"] = s["prev"], s["f_prev"], True
                    continue
                s["b"] = s["prev"] + s["t"] * s["step"]
                continue
            try:
                step = -np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                step = -np.linalg.lstsq(h, g, rcond=None)[0]
            decrement = s["decrement"] = float(-g @ step)
            s["prev"], s["f_prev"], s["f"], s["step"], s["t"] = s["b"].copy(), f, f, step, 1.0
            if decrement <= tol * max(abs(f), 1e-300):
                s["done"] = True
                continue
            s["b"] = s["b"] + step
    rows.unpersist()
    for s in state:
        if not s["done"] and not s["decrement"] <= 1e-9 * abs(s["f"]):
            raise ArithmeticError(f"Tweedie fit unfinished after {max_passes} passes")
    out = []
    for (feats, p, a), s in zip(candidates, state):
        b = s["prev"] if s["prev"] is not None else s["b"]
        out.append(TweedieModel(tuple(feats), p, a, b, s["f"] if s["f"] is not None else float("nan"), s["it"]))
    return out


def log_link_prediction(features: Sequence[str], coef: np.ndarray) -> Column:
    eta = F.lit(float(coef[0]))
    for c, w in zip(features, coef[1:]):
        eta = eta + F.lit(float(w)) * F.col(c).cast("double")
    return F.exp(eta)


def linear_prediction(design: Sequence[Monomial], coef: np.ndarray) -> Column:
    """A native expression for ``sum(coef * monomial)``."""
    terms = [F.lit(float(c)) * monomial_expr(m) for m, c in zip(design, coef) if c != 0.0]
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def score_predictions(df: DataFrame, predictions: dict[str, Column], y: str, split: str = "split") -> DataFrame:
    """``(model, split, n, rmse, r2)`` for several prediction expressions in one pass.

    ``r2`` uses each split's own mean of ``y``.
    """
    yv = F.col(y).cast("double")
    aggs = [F.count(yv).alias("_n"), F.var_pop(yv).alias("_var")]
    names = list(predictions)
    for i, name in enumerate(names):
        aggs.append(F.sum((yv - predictions[name]) ** 2).alias(f"_sse{i}"))
    one = df.where(yv.isNotNull()).groupBy(split).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"_sse{i}").alias("sse")) for i, name in enumerate(names)])
    long_df = one.select(split, "_n", "_var", F.explode(rows).alias("_m")).select(split, "_n", "_var", "_m.model", "_m.sse")
    sst = F.col("_var") * F.col("_n")
    r2 = F.when(sst > 0, 1 - F.col("sse") / sst).when(F.col("sse") <= 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return long_df.select(
        "model", F.col(split).alias("split"), F.col("_n").alias("n"), F.sqrt(F.col("sse") / F.col("_n")).alias("rmse"), r2.alias("r2")
    )


def subsets(features: Sequence[str]) -> list[tuple[str, ...]]:
    """Every non-empty subset, by size and then in the given order."""
    out: list[tuple[str, ...]] = []
    for k in range(1, len(features) + 1):
        out.extend(itertools.combinations(list(features), k))
    return out


def linear_design(features: Sequence[str]) -> list[Monomial]:
    return [()] + [(f,) for f in features]


def poly_design(features: Sequence[str], degree: int) -> list[Monomial]:
    return monomials(features, degree)
