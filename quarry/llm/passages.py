"""Remove word passages that an earlier document, or an earlier place, already holds.

Runs of ``window`` words are the edges of a de Bruijn graph. Stretches of edges without a
branch are handled as one row each and compacted by joins on their content; where paths
branch, single edges are compared. Source coordinates decide which copy is the first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.grouped import splittable
from quarry.llm.repeats import Windows, covered, forked, repeated_paths, stored, with_ranges, word_symbols
from quarry.llm.rolling import Digests, text_slices, word_bounds
from quarry.sources.tables import read_table

WINDOW = 20
GRAM = 4


def single_edges(window: int):
    """Task function: (doc_id, text, paths) to one row per edge of the listed paths."""

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text"), 1 << 20):
                symbols, bounds = word_symbols(data, offsets)
                rows = batch.slice(at, len(bounds) - 1)
                listed = rows.column("paths")
                paths = listed.flatten()
                if not len(paths):
                    continue
                counts = np.diff(np.asarray(listed.offsets)) * np.asarray(listed.is_valid())
                row = np.repeat(np.arange(len(counts)), counts)
                windows = np.asarray(paths.field("windows")).astype(np.int64)
                within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                first = np.repeat(np.asarray(paths.field("first")).astype(np.int64), windows) + within
                row = np.repeat(row, windows)
                start = first + bounds[row]
                edge = Digests(symbols).of(start, start + window)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array(first.astype(np.int32)),
                        pa.array(edge.view(np.int64)),
                        pa.array(np.repeat(np.asarray(paths.field("seed")), windows)),
                    ],
                    names=["doc_id", "first", "path", "seed"],
                )

    return expand


def first_places(places: DataFrame) -> DataFrame:
    """Per distinct (path, seed) of ``places``: origin, its first place as a struct, and n, how often it occurs."""
    place = F.struct("doc_id", "first", "windows")
    return places.groupBy("path", "seed").agg(F.min(place).alias("origin"), F.count("*").alias("n"))


def later_copies(places: DataFrame, origins: DataFrame) -> DataFrame:
    """The ranges (doc_id, first, windows) of ``places`` that come after the origin of their path."""
    repeated = origins.where("n > 1").select("path", "seed", "origin")
    copies = places.join(splittable(repeated, "path", "seed"), ["path", "seed"])
    return copies.where(F.struct("doc_id", "first", "windows") > F.col("origin")).select("doc_id", "first", "windows")


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Ranges (doc_id, first, windows) of the word windows of ``docs(doc_id, text)`` that also start earlier."""
    paths = repeated_paths(docs, Windows(word_symbols, window, GRAM), "passages")
    origins = stored(first_places(paths), "passages")
    branches = forked(origins).select("origin.*", "seed")
    edges = with_ranges(docs, branches, "paths").mapInArrow(
        single_edges(window), "doc_id bigint, first int, path bigint, seed bigint"
    )
    edges = edges.withColumn("windows", F.lit(1))
    return later_copies(paths, origins).union(later_copies(edges, first_places(edges)))


CUT = "n_words bigint, n_removed bigint, kept string, text string"


def cut_column(window: int):
    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        words, removed, kept, rest = [], [], [], []
        for text, listed in zip(texts, ranges):
            data = (text.as_py() or "").encode()
            tokens = data.split()
            hit = covered(listed.as_py(), len(tokens), window)
            n = int(hit.sum())
            words.append(len(tokens))
            removed.append(n)
            kept.append(b" ".join([t for t, h in zip(tokens, hit.tolist()) if not h] if n else tokens).decode())
            rest.append(without_words(data, hit).decode() if n else text.as_py())
        arrays = [pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(
            [*arrays, pa.array(rest, pa.string())], names=["n_words", "n_removed", "kept", "text"]
        )

    return cut


def without_words(data: bytes, hit: np.ndarray) -> bytes:
    """The text without the marked words and the white space that follows each; the rest stays byte for byte."""
    flat = np.frombuffer(data, dtype=np.uint8)
    starts, _, _ = word_bounds(flat, np.array([0, len(flat)]))
    change = np.zeros(len(flat) + 1, dtype=np.int8)
    change[starts[hit]] += 1
    change[np.append(starts[1:], len(flat))[hit]] -= 1
    return flat[np.cumsum(change[:-1]) == 0].tobytes()


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW, into: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_removed, kept (words joined by one space), text.

    A word goes if it lies in a run of ``window`` words that also starts at a smaller doc_id, or
    earlier in the same document; runs are judged on the input. ``text`` is the original
    without those words. Null and empty texts have no words and stay as they are, as do texts
    shorter than the window. Rows that share a doc_id are read as one document; rows without a
    doc_id lose nothing. Other columns stay unchanged. Paths go to the shared folder of the session.
    """
    texts = docs.select("doc_id", "text")
    listed = "ranges of this document"
    return (
        with_ranges(docs, repeated_ranges(texts, window), listed)
        .withColumn(into, cut_column(window)(F.col("text"), F.col(listed)))
        .drop(listed)
    )


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left.

    One row per document: doc_id, n_words, n_removed, kept_sha256 (kept words joined by one space).
    """
    cut = F.col("passages")
    return cut_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        cut["n_words"].alias("n_words"),
        cut["n_removed"].alias("n_removed"),
        F.sha2(cut["kept"], 256).alias("kept_sha256"),
    )
