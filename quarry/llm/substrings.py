"""Remove byte strings of a given length that stand more than once in a corpus.

Most repeats are settled by comparing whole paths of neighbouring windows. Where the text
around a repeat differs, the undecided windows are cut into blocks that share a core; a task
turns the blocks of its cores into one text, with each core as a single symbol, and extends
the intervals of its Burrows-Wheeler transform backwards, one symbol at a time, until they
stand for strings of the full length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.grouped import splittable, whole_groups
from quarry.llm.repeats import Windows, byte_symbols, covered, forked, repeated_paths, stored, with_ranges
from quarry.llm.rolling import Digests, text_slices
from quarry.sources.tables import read_table

LENGTH = 200
GRAM = 32
BLOCK = 16
GROUP_SIZE = 20_000
END = 0


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Starts of all strings of ``length`` symbols without END that occur at least twice in ``symbols``.

    The text is sorted by suffixes, as far as ``length`` symbols tell them apart. Then intervals
    of equal prefixes are extended backwards breadth first: the preceding symbols of an
    interval's suffixes split it into the intervals of strings that are one symbol longer.
    Intervals of one suffix are dropped, and the extension stops at ``length``.
    """
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while width < length:
        following = np.zeros(n, dtype=np.int64)
        following[: n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank, kind="stable")
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    previous = symbols[order - 1]  # the transform; the first suffix is preceded by the last symbol, an END
    at = np.arange(n)
    interval = np.zeros(n, dtype=np.int64)
    for _ in range(length):
        goes = previous[at] != END
        at, interval = at[goes], interval[goes]
        moved = place[order[at] - 1]
        owner = np.full(n, -1, dtype=np.int64)
        owner[moved] = interval
        at = np.flatnonzero(owner >= 0)
        if not len(at):
            break
        owner, first = owner[at], symbols[order[at]]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (first[1:] != first[:-1])])
        interval = np.cumsum(new) - 1
        several = np.bincount(interval)[interval] > 1
        at, interval = at[several], interval[several]
    return order[at]


def cut_blocks(length: int, block: int):
    """Task function: (doc_id, text, paths) to the blocks of windows that the listed paths touch.

    A block holds the windows that start at most ``block`` - 1 bytes before ``at``; all contain the
    core, the bytes from ``at`` on. left and right are the bytes around the core, as far as
    the text goes.
    """
    core = length - block + 1

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch.column("text"), 1 << 20):
                rows = batch.slice(start, len(offsets) - 1)
                listed = rows.column("paths")
                paths = listed.flatten()
                if not len(paths):
                    continue
                counts = np.diff(np.asarray(listed.offsets)) * np.asarray(listed.is_valid())
                row = np.repeat(np.arange(len(counts)), counts)
                first, windows, anchor = (
                    np.asarray(paths.field(c)).astype(np.int64) for c in ("first", "windows", "anchor")
                )
                # blocks are counted from the anchor, so equal windows fall into equal blocks
                most, least = anchor // block, (anchor - windows + 1) // block
                blocks = most - least + 1
                number = np.repeat(most, blocks) - (
                    np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                )
                row = np.repeat(row, blocks)
                at = np.repeat(first + anchor, blocks) - number * block + offsets[row]
                fits = (at >= offsets[row]) & (at + core <= offsets[row + 1])
                # anchors a multiple of the block length apart lead to the same blocks
                at, once = np.unique(at[fits], return_index=True)
                row = row[fits][once]
                before = np.maximum(at - block + 1, offsets[row])
                after = np.minimum(at + length, offsets[row + 1])
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array((at - offsets[row]).astype(np.int32)),
                        pa.array(Digests(data).of(at, at + core).view(np.int64)),
                        pa.array([whole[a:b] for a, b in zip(before.tolist(), at.tolist())], pa.binary()),
                        pa.array([whole[a:b] for a, b in zip((at + core).tolist(), after.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "at", "core", "left", "right"],
                )

    return expand


def padded(sides: pa.ChunkedArray, width: int, align_right: bool) -> np.ndarray:
    """Byte strings as rows of symbols from 1 on, filled with END."""
    values = [x.rjust(width, b"\0") if align_right else x.ljust(width, b"\0") for x in sides.to_pylist()]
    lengths = np.array([len(x) for x in sides.to_pylist()])[:, None]
    column = np.arange(width)[None, :]
    inside = column >= width - lengths if align_right else column < lengths
    symbols = np.frombuffer(b"".join(values), dtype=np.uint8).reshape(-1, width).astype(np.int64) + 1
    return np.where(inside, symbols, END)


def search_blocks(block: int):
    """Task function: blocks sorted by core to the windows (doc_id, first, windows) that occur at least twice."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "core", GROUP_SIZE):
            places = np.stack([np.asarray(table.column(c)) for c in ("core", "doc_id", "at")])
            table = table.filter(np.concatenate([[True], (places[:, 1:] != places[:, :-1]).any(axis=0)]))
            cores = np.unique(table.column("core").to_numpy(), return_inverse=True)[1] + 257
            left, right = padded(table.column("left"), block - 1, True), padded(table.column("right"), block - 1, False)
            ends = np.full((len(cores), 1), END)
            text = np.concatenate([left, cores[:, None], right, ends], axis=1)
            starts = np.sort(repeated_starts(text.ravel(), block))
            row, column = np.divmod(starts, text.shape[1])
            new = np.concatenate([[True], starts[1:] != starts[:-1] + 1])[: len(starts)]
            begin = np.flatnonzero(new)
            first = np.asarray(table.column("at"))[row] + column - (block - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("doc_id").combine_chunks().take(pa.array(row[begin])),
                    pa.array(first[begin].astype(np.int32)),
                    pa.array(np.diff(np.append(begin, len(starts))).astype(np.int32)),
                ],
                names=["doc_id", "first", "windows"],
            )

    return search


def crowded_windows(blocks: DataFrame, block: int) -> DataFrame:
    """The same answer for cores with very many blocks: every window is compared through an aggregation."""
    shift = F.col("shift")
    single = (
        blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(block - 1))).alias("shift"))
        .where((F.length("left") >= shift) & (F.length("right") >= block - 1 - shift))
        .select(
            "doc_id",
            (F.col("at") - shift).alias("first"),
            "core",
            F.expr("substring(left, length(left) - shift + 1, shift)").alias("left"),
            F.expr(f"substring(right, 1, {block - 1} - shift)").alias("right"),
        )
    )
    window = ["core", "left", "right"]
    place = F.struct("doc_id", "first")
    spread = single.groupBy(*window).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    repeated = spread.where("low != high").select(*window)
    return single.join(repeated, window).select("doc_id", "first", F.lit(1).alias("windows"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, group_size: int = GROUP_SIZE) -> DataFrame:
    """Ranges (doc_id, first, windows) of the byte windows of ``docs(doc_id, text)`` that start anywhere else, too."""
    paths = repeated_paths(docs, Windows(byte_symbols, length, GRAM), "substrings", "anchor")
    place = F.struct("doc_id", "first", "windows", "anchor")
    origins = paths.groupBy("path", "seed").agg(
        F.min(place).alias("origin"), F.max(place).alias("final"), F.count("*").alias("n")
    )
    origins = stored(origins, "substrings")
    repeated = origins.where("origin != final").select("path", "seed")
    copies = paths.join(splittable(repeated, "path", "seed"), ["path", "seed"]).select("doc_id", "first", "windows")
    branches = forked(origins).select("origin.*")
    blocks = with_ranges(docs, branches, "paths").mapInArrow(
        cut_blocks(length, BLOCK), "doc_id bigint, at int, core bigint, left binary, right binary"
    )
    sizes = blocks.groupBy("core").agg(F.count("*").alias("blocks")).where("blocks > 1")
    shared = blocks.join(splittable(sizes, "core"), "core")
    few = shared.where(F.col("blocks") <= group_size).drop("blocks").repartition("core")
    few = few.sortWithinPartitions("core", "doc_id", "at")
    found = few.mapInArrow(search_blocks(BLOCK), "doc_id bigint, first int, windows int")
    many = crowded_windows(shared.where(F.col("blocks") > group_size).drop("blocks"), BLOCK)
    return copies.union(found).union(many)


CUT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def cut_column(length: int):
    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, listed in zip(texts, ranges):
            data = (text.as_py() or "").encode()
            if not listed.is_valid:
                rows.append((len(data), 0, 0, data))
                continue
            hit = covered(listed.as_py(), len(data), length)
            spans = int(hit[:1].sum() + np.count_nonzero(hit[1:] & ~hit[:-1]))
            rows.append((len(data), int(hit.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~hit].tobytes()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array([r[n] for r in rows], t) for n, t in enumerate(types)]
        return pa.StructArray.from_arrays(arrays, names=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def cut_repeated_substrings(docs: DataFrame, length: int = LENGTH, into: str = "substrings") -> DataFrame:
    """``docs`` with a struct column ``into``: n_bytes, n_removed, n_spans, kept (the remaining UTF-8 bytes).

    Every byte goes that lies in a string of ``length`` bytes that also starts at another place of
    the corpus, the same document included. Both copies go; strings are judged on the input.
    Null and empty texts have no bytes; texts shorter than ``length`` stay whole. What is left
    may begin or end inside a character. Rows that share a doc_id are read as one document;
    rows without a doc_id lose nothing. Paths go to the shared folder of the session.
    """
    listed = "ranges of this document"
    texts = docs.select("doc_id", "text")
    return (
        with_ranges(docs, repeated_ranges(texts, length), listed)
        .withColumn(into, cut_column(length)(F.col("text"), F.col(listed)))
        .drop(listed)
    )


def document_substrings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document stand elsewhere, too, and a digest of the others.

    One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    cut = F.col("substrings")
    return cut_repeated_substrings(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        cut["n_bytes"].alias("n_bytes"),
        cut["n_removed"].alias("n_removed"),
        cut["n_spans"].alias("n_spans"),
        F.sha2(cut["kept"], 256).alias("kept_sha256"),
    )
