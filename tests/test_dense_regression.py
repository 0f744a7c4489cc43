import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import regress
from quarry.plans import regression
from quarry.sources.tables import read_table

_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def brute_dense(line):
    toks = re.split(r" +", line.strip(" "))
    if len(toks) != 6 or not all(re.fullmatch(_NUM, t) for t in toks):
        return None
    vals = [float(t) for t in toks]
    return vals if all(math.isfinite(v) for v in vals) else None


def brute_sgd(rows, threshold=0.01, rate=0.001, steps=1000):
    w = np.zeros(2)
    trace = []
    batches = [[r for r in rows if r[0] % 4 == b] for b in range(4)]
    s = 0
    while True:
        sse = sum((w[0] * x1 + w[1] * x2 - y) ** 2 for _, x1, x2, y in rows)
        trace.append((s, w.copy(), sse))
        if sse <= threshold or s == steps:
            return trace
        b = batches[s % 4]
        if b:
            g = sum((w[0] * x1 + w[1] * x2 - y) * np.array([x1, x2]) for _, x1, x2, y in b) / len(b)
            w = w - rate * g
        s += 1


def test_sgd_few_points_and_trace(spark):
    rows = [(1, 0.5, 3.0, 7.0), (2, 6.0, 0.0, 12.0), (3, 2.5, 2.5, 10.5), (4, 1.0, 7.0, 16.0), (5, 3.0, 3.0, 11.0)]
    df = spark.createDataFrame(rows, "point_id bigint, x1 double, x2 double, y double")
    ours = regress.sgd_trace(df, ["x1", "x2"], "y", "point_id")
    want = brute_sgd(rows)
    assert len(ours) == len(want)
    assert math.isclose(ours[0][2], 7.0**2 + 12.0**2 + 10.5**2 + 16.0**2 + 11.0**2)  # all weights start at zero
    for (s, w, e), (s2, w2, e2) in zip(ours, want):
        assert s == s2 and np.allclose(w, w2, rtol=1e-9) and math.isclose(e, e2, rel_tol=1e-6, abs_tol=1e-9)


def test_sgd_on_table_matches_brute_force(spark, small_tables):
    pts = read_table(spark, small_tables, "regression_points").where("x1 is not null and x2 is not null and y is not null")
    rows = [(r["point_id"], r["x1"], r["x2"], r["y"]) for r in pts.collect()]
    want = brute_sgd(rows)
    got = regression.linear_fit_sgd(spark, small_tables).first()
    s, w, e = want[-1]
    assert got["steps"] == s and math.isclose(got["w1"], w[0], rel_tol=1e-6) and math.isclose(got["w2"], w[1], rel_tol=1e-6)
    assert math.isclose(got["sse"], e, rel_tol=1e-6) and math.isclose(got["mse"], e / len(rows), rel_tol=1e-6)
    trace = regression.sgd_loss_trace(spark, small_tables).orderBy("step").collect()
    assert len(trace) == len(want) and trace[-1]["w1"] == got["w1"]


def test_batch_gd_few_points(spark):
    points = [(3.0, 41.0), (8.5, 77.0), (15.0, 60.0), (23.0, 118.0)]
    df = spark.createDataFrame(points, "x double, y double")
    line = regress.fit_line_batch_gd(df, "x", "y")
    xs = np.array([(x - 3.0) / 20.0 for x, _ in points])
    ys = np.array([y for _, y in points])
    t0 = t1 = 0.0
    for _ in range(1500):
        r = t0 + t1 * xs - ys
        t0, t1 = t0 - 0.1 * r.mean(), t1 - 0.1 * (r * xs).mean()
    assert math.isclose(line.intercept, t0, rel_tol=1e-9) and math.isclose(line.slope, t1, rel_tol=1e-9)
    pred = df.select(line.predict(F.lit(20.0)).alias("p")).first()["p"]
    assert math.isclose(pred, t0 + t1 * (20.0 - 3.0) / 20.0, rel_tol=1e-9)
