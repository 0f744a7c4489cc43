"""Find passages of test questions and answers in documents.

Every run of ``window`` consecutive item words becomes a pattern of one Aho-Corasick automaton;
each document is normalised and scanned once, and hits are mapped back to the original text.
Test sets are small next to a corpus. They are cut into parts of at most ``part_bytes`` of
text, one automaton each; the text of all parts travels to the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WINDOW = 10
PART_BYTES = 8 << 20

# Byte by byte: A-Z in lower case, digits, a-z and all bytes of non-ASCII characters as they are, the rest a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(NORMAL).split()


class Matcher:
    """Automaton over the word windows of some items; patterns start and end with a space."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int) -> None:
        owners: dict[str, tuple[int, set[str]]] = {}
        for item_id, text in items:
            words = normal_words(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                pattern = " " + b" ".join(words[i : i + size]).decode("latin-1") + " "
                owner = owners.setdefault(pattern, (size, set()))[1]
                if item_id is not None:
                    owner.add(item_id)
        self.automaton = ahocorasick.Automaton()
        for pattern, (size, owner) in owners.items():
            self.automaton.add_word(pattern, (size, frozenset(owner)))
        self.empty = not owners
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], int, set[str]]:
        """Number of words, hit character ranges, number of hit words, ids of the items found."""
        flat = text.encode().translate(NORMAL)
        words = flat.split()
        if self.empty or not words:
            return len(words), [], 0, set()
        # one character per byte, so positions in the joined words are byte positions
        found = list(self.automaton.iter(" " + b" ".join(words).decode("latin-1") + " "))
        if not found:
            return len(words), [], 0, set()
        ends = np.cumsum([len(w) + 1 for w in words])
        last = np.searchsorted(ends, [end for end, _ in found])
        size = np.array([value[0] for _, value in found])
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, last - size + 1, 1)
        np.add.at(change, last + 1, -1)
        hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        first, stop = np.flatnonzero(hit[1:-1] & ~hit[:-2]), np.flatnonzero(hit[1:-1] & ~hit[2:])
        inside = np.frombuffer(b" " + flat + b" ", dtype=np.uint8) != 32
        starts, finals = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        # bytes that continue a character do not count towards its position in the text
        characters = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80)])
        spans = list(zip(characters[starts[first]].tolist(), characters[finals[stop]].tolist()))
        return len(words), spans, int(hit.sum()), set().union(*(value[1] for _, value in found))


@lru_cache(maxsize=2)
def matcher(items: tuple[tuple[str | None, str], ...], window: int) -> Matcher:
    return Matcher(items, window)


def item_parts(items: DataFrame, part_bytes: int) -> Iterator[tuple[tuple[str | None, str], ...]]:
    """The items as (id as text, text), in parts of at most ``part_bytes`` of text or of one longer item."""
    rows = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
    part, size = [], 0
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        length = len(text.encode())
        if part and size + length > part_bytes:
            yield tuple(part)
            part, size = [], 0
        part.append((item_id, text))
        size += length
    yield tuple(part)


RESULT = "n_words bigint, n_hit bigint, hits array<struct<start:int,end:int>>, items array<string>"


def scan_documents(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES, into: str = "contamination"
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, hits (character ranges), items (sorted ids as text).

    A window is ``window`` consecutive words of an item; a shorter item with at least one word
    is one window. Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Null and empty texts have no words and no hits; an empty item table hits nothing.
    Repeated documents each get their result; repeated items count once; an item without an
    id marks words but is not listed.
    """
    out = docs
    for n, part in enumerate(item_parts(items.select("item_id", "text"), part_bytes)):
        out = out.withColumn(into if not n else f"{into} part", scan_column(part, window)(F.col("text")))
        if n:
            both = combine()(F.col("text"), F.col(into), F.col(f"{into} part"))
            out = out.withColumn(into, both).drop(f"{into} part")
    return out


def scan_column(items: tuple[tuple[str | None, str], ...], window: int):
    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        own = matcher(items, window)
        rows = [own.scan(t.as_py() or "") for t in texts]
        return pa.array(
            [
                {"n_words": n, "n_hit": hit, "hits": [{"start": a, "end": b} for a, b in spans], "items": sorted(ids)}
                for n, spans, hit, ids in rows
            ],
            type=arrow_type(),
        )

    return scan


def combine():
    """Column function that joins the findings of two item parts over the same text."""

    @F.arrow_udf(RESULT)
    def both(texts: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        rows = []
        for text, a, b in zip(texts, left.to_pylist(), right.to_pylist()):
            if a["n_hit"] and b["n_hit"]:
                merged: list[dict[str, int]] = []
                for span in sorted(a["hits"] + b["hits"], key=lambda s: s["start"]):
                    gap = text.as_py()[merged[-1]["end"] : span["start"]] if merged else ""
                    if merged and not normal_words(gap):
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                hit = sum(len(normal_words(text.as_py()[s["start"] : s["end"]])) for s in merged)
                a = a | {"n_hit": hit, "hits": merged, "items": sorted({*a["items"], *b["items"]})}
            rows.append(a if a["n_hit"] else b)
        return pa.array(rows, type=arrow_type())

    return both


def arrow_type() -> pa.DataType:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.struct(
        [("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.list_(span)), ("items", pa.list_(pa.string()))]
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any item, with their columns unchanged."""
    found = "contamination of this document"
    return scan_documents(docs, items, window, into=found).where(F.col(found)["n_hit"] == 0).drop(found)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark items, how many words, and of which items.

    One row per document: doc_id, n_words, n_hit, n_items, items_sha256 (ids sorted as text and
    joined by commas), contaminated.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return scan_documents(docs, read_table(spark, root, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )
