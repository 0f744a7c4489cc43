"""Identify languages by comparing ranks of frequent character n-grams.

A language profile lists the most frequent n-grams of its training documents in order. A
document gets the language whose profile has its own frequent n-grams at the nearest ranks
(the out-of-place distance of Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

PROFILE_SIZE = 400
LONGEST_GRAM = 3
HELD_COUNTS = 2_000_000
UNKNOWN = "und"

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Code point -> itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to LONGEST_GRAM characters, packed into numbers, and their counts.

    Everything but letters is a word boundary; longer n-grams may hold one at either end.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    points = np.concatenate([[0], letters()[points], [0]])
    points = points[(points != 0) | np.concatenate([[True], points[:-1] != 0])]
    grams = [points[points != 0]]
    for n in range(2, LONGEST_GRAM + 1):
        packed = points[: len(points) - n + 1].copy()
        for k in range(1, n):
            packed = packed << 21 | points[k : len(points) - n + 1 + k]
        inner = [points[k : len(points) - n + 1 + k] != 0 for k in range(1, n - 1)]
        keep = np.all(inner, axis=0) if inner else packed != 0
        grams.append(packed[keep & (packed != 0)])
    return np.unique(np.concatenate(grams), return_counts=True)


def top_grams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller number."""
    return grams[np.lexsort((grams, -counts))[:size]]


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (lang, text) to n-gram counts per language, summed within the task as far as memory allows."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
        grams, at = np.unique(np.concatenate([g for g, _ in held[lang]]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([c for _, c in held[lang]])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang in held:
            grams, counts = merged(lang)
            langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(grams), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([langs, pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found = gram_counts(text.as_py() or "")
            held.setdefault(lang, []).append(found)
            size += len(found[0])
            if size > HELD_COUNTS:
                held = {x: [merged(x)] for x in held}
                size = sum(len(v[0][0]) for v in held.values())
                if size > HELD_COUNTS // 2:
                    yield from rows()
                    held, size = {}, 0
    yield from rows()


def learn_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> Profiles:
    """The ``profile_size`` most frequent n-grams of each language over all rows of ``labelled(lang, text)``.

    Rows without a language or text teach nothing. What reaches the driver is one short list per language.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= profile_size).select("lang", "rank", "gram").collect()
    profiles: Profiles = {}
    for row in sorted(best):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Classifier:
    def __init__(self, profiles: Profiles, size: int) -> None:
        self.size = size
        self.names = sorted(profiles)
        order = [np.argsort(profiles[x]) for x in self.names]
        self.grams = [np.array(profiles[x], dtype=np.int64)[o] for x, o in zip(self.names, order)]
        self.ranks = order

    def distances(self, ranked: np.ndarray) -> list[int]:
        """Sum of rank differences to each language; an n-gram that a profile lacks counts as far as can be."""
        own = np.arange(len(ranked))
        out = []
        for grams, ranks in zip(self.grams, self.ranks):
            at = np.minimum(np.searchsorted(grams, ranked), len(grams) - 1)
            out.append(int(np.where(grams[at] == ranked, np.abs(ranks[at] - own), self.size).sum()))
        return out

    def predict(self, text: str) -> tuple[str, float]:
        grams, counts = gram_counts(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        far = self.distances(top_grams(grams, counts, self.size))
        best = min(range(len(far)), key=far.__getitem__)
        second = min((d for i, d in enumerate(far) if i != best), default=self.size * len(grams))
        return self.names[best], second / (far[best] + second) if second else 0.5


def language_column(profiles: Profiles, text: Column, profile_size: int = PROFILE_SIZE) -> Column:
    """Struct (lang, score) of a text column.

    The score is 0.5 where two languages are equally near and 1 where the text matches one profile
    exactly. Null texts, texts without letters and an empty set of profiles give ``und`` and 0.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        classifier = Classifier(profiles, profile_size)
        found = [classifier.predict(t.as_py() or "") for t in texts]
        arrays = [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
        return pa.StructArray.from_arrays(arrays, names=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by profiles learned from three quarters of the labelled ones.

    One row per document: doc_id, held_out (it taught nothing), lang_pred, score.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = language_column(learn_profiles(docs.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
