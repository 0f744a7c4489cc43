"""Helpers for groups of rows: whole groups within a task, and joins on very frequent keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows (but for the last) that never cut a run of equal ``key`` values.

    The partition must be sorted by ``key``. Memory follows the largest run plus one batch.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        joins = len(held) > 1 and held[-2].column(key)[-1].as_py() != keys[0]
        if rows < least_rows or not (len(changes) or joins):
            continue
        cut = int(changes[-1]) + 1 if len(changes) else 0
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
        held = [batch.slice(cut)]
        rows = batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Start of every run of equal values, and the length of the array."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def splittable(table: DataFrame, *keys: str) -> DataFrame:
    """``table`` with its 64-bit keys computed anew, so that a join on them shuffles it once more.

    A table that was just grouped by its keys would be joined where it lies; then Spark cannot
    split the rows that a very frequent key has on the other side.
    """
    return table.withColumns({k: F.col(k).bitwiseXOR(F.lit(0)) for k in keys})
