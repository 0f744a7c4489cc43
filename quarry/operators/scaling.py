"""Min-max scaling by true extremes.

The extremes are one global aggregate (a partial min/max per task, merged in one final
task), returned to the driver as a few numbers and applied as literals, so the scaling
itself is a narrow projection with no join or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scale_expr(x: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)``, or 0.5 when ``hi == lo``; null when ``x`` is null or there are no extremes."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x.cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def column_extremes(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """True minimum and maximum of the non-null values of each column (NaN excluded)."""
    exprs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        exprs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    row = df.agg(*exprs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns}


def min_max_scale(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> tuple[DataFrame, dict]:
    """Add ``<c><suffix>`` scaled to [0, 1] for each column; returns the frame and the extremes used."""
    ext = column_extremes(df, columns)
    out = df.withColumns({f"{c}{suffix}": scale_expr(F.col(c), *ext[c]) for c in columns})
    return out, ext


def array_extremes(df: DataFrame, column: str, width: int) -> list[tuple[float | None, float | None]]:
    """Per-position minimum and maximum of a fixed-width array column, in one pass."""
    exprs = []
    for i in range(width):
        v = F.col(column)[i]
        exprs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*exprs).first()
    return [(row[f"lo{i}"], row[f"hi{i}"]) for i in range(width)]


def scale_array(column: Column, extremes: list[tuple[float | None, float | None]]) -> Column:
    """Array of each position scaled by its extremes (0.5 for a constant position)."""
    return F.array(*[scale_expr(column[i], lo, hi) for i, (lo, hi) in enumerate(extremes)])
