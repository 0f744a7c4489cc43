"""Linear regression by batch descent, cyclic mini-batch descent and least squares.

For squared error every gradient is a linear function of a few moments of the data, so
each fit makes one or two passes with ``df.agg`` (or ``groupBy(batch).agg``) and then
iterates on a handful of numbers on the driver.  A thousand descent steps cost a
thousand tiny matrix products, not a thousand scans.  This suits a few features; use
``pyspark.ml.regression.LinearRegression`` for wide data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScaledLine:
    """A line fitted on min-max-scaled x, carrying the scaling it was fitted with."""

    intercept: float
    slope: float
    x_min: float
    x_max: float
    n: int

    def scaled(self, x: Column) -> Column:
        if self.x_max == self.x_min:
            return F.lit(0.5)
        return (x - F.lit(self.x_min)) / F.lit(self.x_max - self.x_min)

    def predict(self, x: Column) -> Column:
        """Prediction from raw ``x``: the stored scaling is applied first."""
        return F.lit(self.intercept) + F.lit(self.slope) * self.scaled(x)


def fit_line_batch_gd(df: DataFrame, x: str, y: str, rate: float = 0.1, steps: int = 1500, momentum: float = 0.0) -> ScaledLine:
    """Fit ``y = t0 + t1 * scaled(x)`` by full-batch gradient descent from zero.

    Rows with null ``x`` or ``y`` are left out.  ``x`` is min-max scaled by its true extremes
    (0.5 when constant).  Each step moves by ``rate`` times the mean gradient of half the
    squared error; ``momentum`` adds that fraction of the previous step.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    ext = rows.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    n = int(ext["n"])
    if n == 0:
        return ScaledLine(0.0, 0.0, float("nan"), float("nan"), 0)
    lo, hi = float(ext["lo"]), float(ext["hi"])
    xs = F.lit(0.5) if hi == lo else (F.col("x") - F.lit(lo)) / F.lit(hi - lo)
    m = rows.select(xs.alias("xs"), "y").agg(
        F.sum("xs").alias("sx"), F.sum(F.col("xs") * F.col("xs")).alias("sxx"),
        F.sum("y").alias("sy"), F.sum(F.col("xs") * F.col("y")).alias("sxy"),
    ).first()
    mean_x, mean_xx, mean_y, mean_xy = (float(m[k]) / n for k in ("sx", "sxx", "sy", "sxy"))
    t0 = t1 = 0.0
    v0 = v1 = 0.0
    for _ in range(steps):
        g0 = t0 + t1 * mean_x - mean_y
        g1 = t0 * mean_x + t1 * mean_xx - mean_xy
        v0 = momentum * v0 + rate * g0
        v1 = momentum * v1 + rate * g1
        t0, t1 = t0 - v0, t1 - v1
    return ScaledLine(t0, t1, lo, hi, n)


def _complete(df: DataFrame, features: list[str], y: str) -> DataFrame:
    cond = F.col(y).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sgd_trace(
    df: DataFrame,
    features: list[str],
    y: str,
    batch_key: str,
    batches: int = 4,
    rate: float = 0.001,
    threshold: float = 0.01,
    max_steps: int = 1000,
) -> list[tuple[int, np.ndarray, float]]:
    """States of cyclic mini-batch descent without intercept, from zero weights.

    Batch ``b`` holds the rows with ``pmod(batch_key, batches) = b``.  Before step ``s`` the
    squared error over all rows is evaluated; descent stops when it is at or below
    ``threshold`` or when ``s = max_steps``, else it steps with batch ``s mod batches`` by the
    batch's mean gradient.  Returns ``(step, weights, sse)`` for every evaluated state.
    One ``groupBy(batch).agg`` pass yields each batch's XᵀX, Xᵀy, yᵀy and size; the
    steps then run on those d×d moments.  An empty batch leaves the weights unchanged.
    """
    d = len(features)
    rows = _complete(df, features, y)
    exprs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    for i, a in enumerate(features):
        exprs.append(F.sum(F.col(a) * F.col(y)).alias(f"xy{i}"))
        for j in range(i, d):
            exprs.append(F.sum(F.col(a) * F.col(features[j])).alias(f"xx{i}_{j}"))
    per_batch = rows.groupBy(F.pmod(F.col(batch_key), F.lit(batches)).alias("b")).agg(*exprs).collect()
    xtx = np.zeros((batches, d, d))
    xty = np.zeros((batches, d))
    size = np.zeros(batches)
    yy = 0.0
    for r in per_batch:
        b = int(r["b"])
        size[b] = r["n"]
        yy += float(r["yy"])
        for i in range(d):
            xty[b, i] = float(r[f"xy{i}"])
            for j in range(i, d):
                xtx[b, i, j] = xtx[b, j, i] = float(r[f"xx{i}_{j}"])
    a_all = xtx.sum(axis=0)
    b_all = xty.sum(axis=0)
    w = np.zeros(d)
    trace = []
    step = 0
    while True:
        sse = float(w @ a_all @ w - 2.0 * w @ b_all + yy)
        trace.append((step, w.copy(), sse))
        if sse <= threshold or step == max_steps:
            return trace
        b = step % batches
        if size[b] > 0:
            grad = (xtx[b] @ w - xty[b]) / size[b]
            w = w - rate * grad
        step += 1


def squared_error(df: DataFrame, features: list[str], y: str, weights: list[float], intercept: float = 0.0) -> DataFrame:
    """``n``, ``sse``, ``mse`` (null when n = 0) and ``max_abs`` residual of a given linear model."""
    rows = _complete(df, features, y)
    r = F.lit(intercept)
    for c, w in zip(features, weights):
        r = r + F.lit(float(w)) * F.col(c)
    r = r - F.col(y)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(r * r), F.lit(0.0)).alias("sse"),
        F.max(F.abs(r)).alias("max_abs"),
    ).select("n", "sse", F.when(F.col("n") > 0, F.col("sse") / F.col("n")).alias("mse"), "max_abs")


def least_squares(df: DataFrame, features: list[str], y: str) -> dict:
    """Exact least-squares fit with intercept, from centred moments (two passes).

    Returns ``n``, ``intercept``, ``weights``, ``sse`` (from a third pass at the fitted
    weights) and ``r2``.
    """
    rows = _complete(df, features, y)
    means = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in features + [y]]).first()
    n = int(means["n"])
    if n == 0:
        return {"n": 0, "intercept": None, "weights": [None] * len(features), "sse": None, "r2": None}
    mu = {c: float(means[c]) for c in features + [y]}
    cen = {c: F.col(c) - F.lit(mu[c]) for c in features + [y]}
    d = len(features)
    exprs = [F.sum(cen[y] * cen[y]).alias("syy")]
    for i, a in enumerate(features):
        exprs.append(F.sum(cen[a] * cen[y]).alias(f"sy{i}"))
        for j in range(i, d):
            exprs.append(F.sum(cen[a] * cen[features[j]]).alias(f"s{i}_{j}"))
    m = rows.agg(*exprs).first()
    sxx = np.zeros((d, d))
    sxy = np.zeros(d)
    for i in range(d):
        sxy[i] = float(m[f"sy{i}"])
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = float(m[f"s{i}_{j}"])
    w = np.linalg.solve(sxx, sxy)
    intercept = mu[y] - float(w @ np.array([mu[c] for c in features]))
    sse = squared_error(rows, features, y, list(w), intercept).first()["sse"]
    syy = float(m["syy"])
    return {
        "n": n,
        "intercept": intercept,
        "weights": [float(v) for v in w],
        "sse": float(sse),
        "r2": (1.0 - float(sse) / syy) if syy > 0 else None,
    }
