"""Find windows of text that occur more than once in a corpus, without shuffling every window.

Consecutive windows that share a seed gram form a path. Whole paths are compared first, by
digests; only where the same seed continues in different ways are single windows looked at.
Equal windows always have equal seeds at equal places, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.grouped import splittable
from quarry.llm.rolling import Digests, stretches, text_slices, word_bounds
from quarry.session import run_dir

SLICE_BYTES = 1 << 20
PATHS = "doc_id bigint, first int, windows int, anchor int, seed bigint, path bigint"


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte is a symbol."""
    return data, offsets


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digest of every white-space separated word, and the first word of each row."""
    starts, ends, bounds = word_bounds(data, offsets)
    return Digests(data).of(starts, ends), bounds


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols, with seeds of ``gram`` symbols."""

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int

    def paths(self, docs: DataFrame) -> DataFrame:
        """All paths of ``docs(doc_id, text)``."""

        def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                for at, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                    symbols, bounds = self.symbols(data, offsets)
                    found = stretches(Digests(symbols), bounds, self.length, self.gram)
                    narrow = [pa.array(found[c].astype(np.int32)) for c in ("first", "windows", "anchor")]
                    wide = [pa.array(found[c].view(np.int64)) for c in ("seed", "path")]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(found["row"] + at)), *narrow, *wide],
                        names=["doc_id", "first", "windows", "anchor", "seed", "path"],
                    )

        return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PATHS)


def stored(table: DataFrame, job: str) -> DataFrame:
    """``table``, written to a new place in the shared folder, for results that a job reads several times."""
    out = run_dir(table.sparkSession, job)
    table.write.parquet(out)
    return table.sparkSession.read.schema(table.schema).parquet(out)


def repeated_paths(docs: DataFrame, windows: Windows, job: str, *more: str) -> DataFrame:
    """The paths whose seed occurs more than once, stored under ``job``.

    Columns doc_id, first, windows, seed, path, and those named in ``more``.
    """
    paths = windows.paths(docs).select("doc_id", "first", "windows", *more, "seed", "path")
    seeds = paths.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    return stored(paths.join(splittable(seeds, "seed"), "seed"), job)


def forked(origins: DataFrame) -> DataFrame:
    """Of ``origins(path, seed, n, ...)``, one row per distinct path, those whose seed also occurs in another path."""
    seeds = origins.groupBy("seed").agg(F.sum("n").alias("total"))
    return origins.join(splittable(seeds, "seed"), "seed").where("n < total")


def with_ranges(docs: DataFrame, ranges: DataFrame, into: str) -> DataFrame:
    """``docs`` with an array column ``into`` of the structs of ``ranges(doc_id, ...)``; null where there are none.

    A document has at most one range for each of its own words or bytes. Both uses of this join
    in a job read the documents in the same form, so Spark shuffles the texts once.
    """
    fields = F.struct(*[c for c in ranges.columns if c != "doc_id"])
    listed = ranges.groupBy("doc_id").agg(F.collect_list(fields).alias(into))
    return docs.join(listed, "doc_id", "left")


def covered(ranges: list[dict[str, int]] | None, length: int, window: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window that starts in one of the ranges (first, windows)."""
    change = np.zeros(length + 1, dtype=np.int32)
    for r in ranges or ():
        change[min(r["first"], length)] += 1
        change[min(r["first"] + r["windows"] + window - 1, length)] -= 1
    return np.cumsum(change[:-1]) > 0
