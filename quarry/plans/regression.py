"""Regression jobs over ``regression_points`` (``point_id``, ``x1``, ``x2``, ``y``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import regress
from quarry.operators.scaling import column_extremes, scale_expr
from quarry.sources.tables import read_table


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "regression_points")


def batch_gd_line(points: DataFrame) -> regress.ScaledLine:
    """y on min-max-scaled x1 with intercept: 1500 full-batch steps at rate 0.1."""
    return regress.fit_line_batch_gd(points, "x1", "y", rate=0.1, steps=1500)


def linear_fit_batch_gd(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and slope (per unit of scaled x1) after 1500 batch descent steps, with the scaling."""
    m = batch_gd_line(_points(spark, root))
    return spark.createDataFrame(
        [(m.intercept, m.slope, m.x_min, m.x_max, m.n)], "intercept double, slope double, x_min double, x_max double, n bigint"
    )


def linear_predict(spark: SparkSession, root: str) -> DataFrame:
    """Prediction for every point with x1, from the batch-descent line and its stored scaling."""
    pts = _points(spark, root)
    m = batch_gd_line(pts)
    return pts.where(F.col("x1").isNotNull()).select("point_id", "x1", m.predict(F.col("x1")).alias("prediction"))


def sgd_states(points: DataFrame, threshold: float = 0.01) -> list:
    return regress.sgd_trace(points, ["x1", "x2"], "y", "point_id", batches=4, rate=0.001, threshold=threshold, max_steps=1000)


def _n_complete(points: DataFrame) -> int:
    return points.where(F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("y").isNotNull()).count()


def linear_fit_sgd(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Cyclic mini-batch descent without intercept (4 batches by point_id, rate 0.001)."""
    pts = _points(spark, root)
    trace = sgd_states(pts, threshold)
    n = _n_complete(pts)
    step, w, sse = trace[-1]
    return spark.createDataFrame(
        [(step, float(w[0]), float(w[1]), sse, sse / n if n else None)], "steps int, w1 double, w2 double, sse double, mse double"
    )


def sgd_loss_trace(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Weights and squared error before every descent step, and after the last."""
    pts = _points(spark, root)
    trace = sgd_states(pts, threshold)
    n = _n_complete(pts)
    rows = [(s, float(w[0]), float(w[1]), sse, sse / n if n else None) for s, w, sse in trace]
    return spark.createDataFrame(rows, "step int, w1 double, w2 double, sse double, mse double")


def linear_fit_least_squares(spark: SparkSession, root: str) -> DataFrame:
    """Exact least-squares plane y ~ x1 + x2 with intercept."""
    fit = regress.least_squares(_points(spark, root), ["x1", "x2"], "y")
    w = fit["weights"]
    return spark.createDataFrame(
        [(fit["n"], fit["intercept"], w[0], w[1], fit["sse"], fit["r2"])],
        "n bigint, intercept double, w1 double, w2 double, sse double, r2 double",
    )


def regression_min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    """x1 and x2 rescaled to [0, 1] by their true extremes; y unchanged."""
    pts = _points(spark, root)
    ext = column_extremes(pts, ["x1", "x2"])
    (lo1, hi1), (lo2, hi2) = ext["x1"], ext["x2"]
    return pts.select(
        "point_id",
        scale_expr(F.col("x1"), lo1, hi1).alias("x1_scaled"),
        scale_expr(F.col("x2"), lo2, hi2).alias("x2_scaled"),
        "y",
        F.lit(lo1).cast("double").alias("x1_min"),
        F.lit(hi1).cast("double").alias("x1_max"),
        F.lit(lo2).cast("double").alias("x2_min"),
        F.lit(hi2).cast("double").alias("x2_max"),
    )


def regression_squared_error(spark: SparkSession, root: str, w1: float = 3.0, w2: float = 4.0, intercept: float = 0.0) -> DataFrame:
    """Sum, mean and largest absolute residual of the model y = intercept + w1 x1 + w2 x2."""
    return regress.squared_error(_points(spark, root), ["x1", "x2"], "y", [w1, w2], intercept)


# ---------------------------------------------------------------------------------------
# SQL restatements (DuckDB) over a view named ``regression_points``; the tests compare each
# job with its statement.
# ---------------------------------------------------------------------------------------

REGRESSION_MIN_MAX_SCALE_SQL = """
SELECT point_id,
  CASE WHEN x1 IS NULL THEN NULL WHEN lo1 = hi1 THEN 0.5 ELSE (x1 - lo1) / (hi1 - lo1) END AS x1_scaled,
  CASE WHEN x2 IS NULL THEN NULL WHEN lo2 = hi2 THEN 0.5 ELSE (x2 - lo2) / (hi2 - lo2) END AS x2_scaled,
  y, lo1 AS x1_min, hi1 AS x1_max, lo2 AS x2_min, hi2 AS x2_max
FROM regression_points,
  (SELECT min(x1) FILTER (WHERE NOT isnan(x1)) AS lo1, max(x1) FILTER (WHERE NOT isnan(x1)) AS hi1,
          min(x2) FILTER (WHERE NOT isnan(x2)) AS lo2, max(x2) FILTER (WHERE NOT isnan(x2)) AS hi2 FROM regression_points)
"""

REGRESSION_SQUARED_ERROR_SQL = """
SELECT count(*) AS n, coalesce(sum(r * r), 0) AS sse, CASE WHEN count(*) > 0 THEN sum(r * r) / count(*) END AS mse,
       max(abs(r)) AS max_abs
FROM (SELECT 3 * x1 + 4 * x2 - y AS r FROM regression_points WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL)
"""

LINEAR_FIT_LEAST_SQUARES_SQL = """
WITH r AS (SELECT x1, x2, y FROM regression_points WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL),
mu AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my FROM r),
s AS (SELECT sum((x1 - m1) * (x1 - m1)) AS s11, sum((x1 - m1) * (x2 - m2)) AS s12, sum((x2 - m2) * (x2 - m2)) AS s22,
             sum((x1 - m1) * (y - my)) AS s1y, sum((x2 - m2) * (y - my)) AS s2y, sum((y - my) * (y - my)) AS syy
      FROM r, mu),
w AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS w1, (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS w2 FROM s),
fit AS (SELECT n, my - w1 * m1 - w2 * m2 AS intercept, w1, w2 FROM mu, w)
SELECT fit.n, intercept, w1, w2, sse, 1 - sse / syy AS r2
FROM fit, s, (SELECT sum((intercept + w1 * x1 + w2 * x2 - y) * (intercept + w1 * x1 + w2 * x2 - y)) AS sse FROM r, fit)
"""

_BATCH_GD_SQL = """
WITH RECURSIVE rows_ AS (SELECT x1, y FROM regression_points WHERE x1 IS NOT NULL AND y IS NOT NULL),
ext AS (SELECT min(x1) AS lo, max(x1) AS hi, count(*) AS n FROM rows_),
m AS (SELECT avg(xs) AS mx, avg(xs * xs) AS mxx, avg(y) AS my, avg(xs * y) AS mxy
      FROM (SELECT CASE WHEN hi = lo THEN 0.5 ELSE (x1 - lo) / (hi - lo) END AS xs, y FROM rows_, ext)),
g(step, t0, t1) AS (
  SELECT 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE)
  UNION ALL
  SELECT step + 1, t0 - 0.1 * (t0 + t1 * mx - my), t1 - 0.1 * (t0 * mx + t1 * mxx - mxy) FROM g, m WHERE step < 1500
)
"""

LINEAR_FIT_BATCH_GD_SQL = _BATCH_GD_SQL + """
SELECT t0 AS intercept, t1 AS slope, lo AS x_min, hi AS x_max, n FROM g, ext WHERE step = 1500
"""

LINEAR_PREDICT_SQL = _BATCH_GD_SQL + """
SELECT point_id, x1, t0 + t1 * (CASE WHEN hi = lo THEN 0.5 ELSE (x1 - lo) / (hi - lo) END) AS prediction
FROM regression_points, g, ext WHERE step = 1500 AND x1 IS NOT NULL
"""
