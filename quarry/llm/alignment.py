"""Align the tokens of two vocabularies, and count which tokens stand for each other.

Both vocabularies cut the same bytes.  Where tokens of both end, the text falls into groups, and
every token of one vocabulary is linked to the tokens of the other in its group.  A first pass over
the documents counts in how many each pair of ids is linked; a second one aligns them again and looks
the counts up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import WORD_PATTERN, coder, read_vocabulary
from quarry.llm.perfect_hash import PerfectHash
from quarry.operators.joins import look_up
from quarry.session import checkpointed
from quarry.sources.tables import read_table

# Tokens of neither vocabulary go on from a printed character to a space, so a text is aligned in such parts.
PART = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+")
LONG_PART = 100
KEPT_PARTS = 400_000
PARTS_AT_ONCE = 2000
TEXTS_AT_ONCE = 1 << 20
FIELD = 40
# Groups with more links than this are summed by distinct ids, the others link by link.
MANY_LINKS = 4096
# Pairs whose counts travel to the workers: 17 bytes each.
MOST_PAIRS = 1 << 22
HELD_KEYS = 1 << 21
SLICE = 1 << 16


class Pieces(NamedTuple):
    """Contents of the two vocabulary files."""

    bytes_model: str
    piece_model: bytes


class Alignment(NamedTuple):
    """Tokens of both sides and groups (packed into one number), the groups as text, and the pairs of ids.

    A pair can stand more than once, each time with its number of links; both are 64-bit numbers.
    """

    sizes: int
    groups: str
    pairs: bytes
    links: bytes


class Aligner:
    """Aligns texts; parts that it has seen are remembered, up to KEPT_PARTS."""

    def __init__(self, files: Pieces) -> None:
        self.known: dict[str, tuple[int, str, bytes, bytes] | None] = {}  # as in Alignment
        own = coder(files.bytes_model)
        if own.merged != sorted(own.merged):
            raise ValueError("the ids of the byte vocabulary must follow the order of its merges")
        self.bytes_a = [own.bytes_of[i] for i in range(len(own.bytes_of))]
        plain = {token: i for i, token in own.bytes_of.items() if i not in own.special.values()}
        self.a = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=plain, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        # how ids are written within a group and at the end of its side, first vocabulary first
        self.written = [f"{i}{end}" for tokens, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for end in ends for i in range(len(tokens))]

    def texts(self, texts: Iterable[str | None]) -> Iterator[Alignment | None]:
        """Each text after a space; None if it is null, empty or not given back by a vocabulary."""
        held, size = [], 0
        for text in texts:
            held.append(PART.findall(" " + text) if text else [])
            size += len(text or "")
            if size >= TEXTS_AT_ONCE:
                yield from self.joined(held)
                held, size = [], 0
        yield from self.joined(held)

    def joined(self, texts: list[list[str]]) -> Iterator[Alignment | None]:
        parts_here = set().union(*texts)
        if len(self.known) > KEPT_PARTS:
            self.known = {part: self.known[part] for part in parts_here if part in self.known}
        new = [part for part in parts_here if part not in self.known]
        # white space at the end of a part would run into the next one
        open_ended = [part for part in new if part[-1].isspace()]
        closed = [part for part in new if not part[-1].isspace()]
        for start in range(0, len(closed), PARTS_AT_ONCE):
            self.learn(closed[start : start + PARTS_AT_ONCE])
        for part in open_ended:
            self.learn([part])
        for parts in texts:
            found = list(map(self.known.__getitem__, parts)) or [None]
            if None in found:
                yield None
            else:
                sizes, groups, pairs, links = zip(*found)
                yield Alignment(sum(sizes), ";".join(groups), b"".join(pairs), b"".join(links))
        for part in new:
            if len(part) > LONG_PART:
                del self.known[part]

    def learn(self, parts: list[str]) -> None:
        """Align parts as one text; if that is not given back, its halves, down to the parts to blame."""
        text = "".join(parts)
        whole = text.encode()
        list_a, list_b = self.a.encode_ordinary(text), self.b.encode(text[1:])  # the pieces start with a space of their own
        if b"".join(map(self.bytes_a.__getitem__, list_a)) != whole or b"".join(map(self.bytes_b.__getitem__, list_b)) != whole:
            if len(parts) == 1:
                self.known[text] = None
            else:
                self.learn(parts[: len(parts) // 2])
                self.learn(parts[len(parts) // 2 :])
            return
        a, b = np.array(list_a), np.array(list_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        cuts = np.zeros((2, len(whole) + 1), bool)
        cuts[0, ends_a] = cuts[1, ends_b] = True
        last_a, last_b = cuts[1, ends_a], cuts[0, ends_b]
        # tokens of each side up to the end of each group
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        size_a, size_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        places = np.empty(len(a) + len(b), np.int64)
        places[np.arange(len(a)) + np.repeat(upto_b - size_b, size_a)] = a + last_a * len(self.bytes_a)
        places[np.arange(len(b)) + np.repeat(upto_a, size_b)] = 2 * len(self.bytes_a) + b + last_b * len(self.bytes_b)
        written = list(map(self.written.__getitem__, places.tolist()))
        pairs, links, upto_pairs = linked(a, b, upto_a, upto_b, size_a, size_b)
        # groups up to the end of each part, and what that means for tokens and pairs
        groups = np.searchsorted(ends_a[upto_a - 1], np.cumsum([len(part.encode()) for part in parts])) + 1
        tokens_a, tokens_b, ends = upto_a[groups - 1], upto_b[groups - 1], upto_pairs[groups - 1] * 8
        sizes = zip(*(np.diff(n, prepend=0).tolist() for n in (tokens_a, tokens_b, groups)))
        pair_bytes, link_bytes = pairs.tobytes(), links.tobytes()
        from_token = from_pair = 0
        for part, (n_a, n_b, n), token, end in zip(parts, sizes, (tokens_a + tokens_b).tolist(), ends.tolist()):
            text = "".join(written[from_token:token])[:-1]
            self.known[part] = (n_a | n_b << FIELD | n << 2 * FIELD, text, pair_bytes[from_pair:end], link_bytes[from_pair:end])
            from_token, from_pair = token, end


def linked(
    a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of ids that share a group, in the order of the groups, how many links each stands for, and the pairs up to each group's end."""
    many = np.flatnonzero(size_a * size_b > MANY_LINKS)
    times = np.repeat(size_b, size_a)  # partners of each token of the first side
    times[np.isin(np.repeat(np.arange(len(size_a)), size_a), many)] = 0
    first = np.repeat(np.arange(len(a)), times)
    begin = np.repeat(np.repeat(upto_b - size_b, size_a), times)
    within = np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times)
    pairs, links = a[first] << 32 | b[begin + within], np.ones(len(first), np.int64)
    upto = np.cumsum(times)[upto_a - 1]
    for group in many[::-1]:
        own_a, times_a = np.unique(a[upto_a[group] - size_a[group] : upto_a[group]], return_counts=True)
        own_b, times_b = np.unique(b[upto_b[group] - size_b[group] : upto_b[group]], return_counts=True)
        pairs = np.insert(pairs, upto[group], (own_a[:, None] << 32 | own_b).ravel())
        links = np.insert(links, upto[group], (times_a[:, None] * times_b).ravel())
        upto[group:] += len(own_a) * len(own_b)
    return pairs, links, upto


@lru_cache(maxsize=1)
def aligner(files: Pieces) -> Aligner:
    """One aligner per worker process."""
    return Aligner(files)


def read_pieces(bytes_path: str | None = None, pieces_path: str | None = None) -> Pieces:
    """The two vocabularies; without paths, byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Pieces(read_vocabulary(bytes_path), file.read())


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def pair_parts(docs: DataFrame, files: Pieces, text: str = "text") -> DataFrame:
    """pair (id of the first vocabulary in the upper 32 bits) and documents that link it, counted within each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(files)
        held: list[np.ndarray] = []
        keys = counts = np.array([], np.int64)

        def merge() -> tuple[np.ndarray, np.ndarray]:
            new = np.concatenate([np.array([], np.int64), *held])
            held.clear()
            return summed(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))

        for batch in batches:
            for found in own.texts(value.as_py() for value in batch.column(0)):
                if found:
                    held.append(np.unique(np.frombuffer(found.pairs, np.int64)))
                    if len(held) >= 2000 or len(held[-1]) > HELD_KEYS:
                        keys, counts = merge()
                        if len(keys) > HELD_KEYS:
                            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "documents"])
                            keys = counts = np.array([], np.int64)
        keys, counts = merge()
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "documents"])

    return docs.select(text).mapInArrow(count, "pair bigint, documents bigint")


def sum_vectors(parts: DataFrame, index: PerfectHash, tasks_per_leaf: int = 64) -> np.ndarray:
    """Documents per pair, at the place that ``index`` gives it.

    Each leaf of the tree adds the parts of some tasks up in one vector; the slices of these vectors
    are then added up, each in its own group.
    """
    shared = parts.sparkSession.sparkContext.broadcast(index)

    def leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            places = shared.value.find(batch.column("pair").to_numpy())
            np.add.at(vector, places, batch.column("documents").to_numpy())
        for n, start in enumerate(range(0, len(vector), SLICE)):
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([vector[start : start + SLICE].tobytes()])], ["slice", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, None
        for batch in batches:
            for n, sums in zip(batch.column("slice").to_pylist(), batch.column("sums")):
                vector = np.frombuffer(sums.as_buffer(), np.int64)
                total = vector if total is None else total + vector
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])], ["slice", "sums"])

    leaves = parts.coalesce(max(8, parts.rdd.getNumPartitions() // tasks_per_leaf)).mapInArrow(leaf, "slice bigint, sums binary")
    slices = leaves.groupBy("slice").applyInArrow(add, "slice bigint, sums binary").collect()
    shared.unpersist()
    return np.frombuffer(b"".join(bytes(r["sums"]) for r in sorted(slices)), np.int64)


def best_of_first(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether no pair with the same first id has a higher count."""
    first = keys >> 32
    highest = np.zeros(int(first.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, first, counts)
    return counts == highest[first]


class PairCounts(NamedTuple):
    index: PerfectHash
    counts: np.ndarray
    best: np.ndarray


SIZES = ["n_a", "n_b", "n_groups", "n_links"]
SCORES = ["n_best", "count_sum"]


def align_documents(docs: DataFrame, files: Pieces, text: str = "text", most_pairs: int = MOST_PAIRS) -> DataFrame:
    """``docs`` with the alignment of the whole ``text``, read after one space, in new columns.

    n_a and n_b tokens, n_groups, n_links (pairs of tokens that share a group), groups (``a1,a2|b1;a3|b2``,
    the ids in order), n_best (links whose pair is the most frequent of its first id, ties included) and
    count_sum (documents that hold the pair, over all links).  Null and empty texts, and texts that a
    vocabulary doesn't give back, have zeros and the empty string.  Rows, repeated ones too, and other
    columns stay; columns with the new names are replaced.

    The counts of up to ``most_pairs`` distinct pairs go to the workers, in a minimal perfect hash table
    that keeps its keys.  More are joined.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in [*SIZES, "groups", *SCORES]])
    parts = checkpointed(pair_parts(docs, files, text))
    distinct = parts.select("pair").distinct()
    if distinct.count() > most_pairs:
        return joined_counts(kept, parts, files, text)
    keys = distinct.toArrow().column("pair").to_numpy()
    index = PerfectHash(keys)
    counts = sum_vectors(parts, index)
    table = PairCounts(index, counts, best_of_first(index.keys, counts))
    return with_alignment(kept, files, text, table)


def with_alignment(docs: DataFrame, files: Pieces, text: str, table: PairCounts | None) -> DataFrame:
    """Sizes and groups of each text, and either its scores from ``table`` or its pairs with their links."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    fields = [f"{c} bigint" for c in SIZES] + ["groups string"]
    fields += [f"{c} bigint" for c in SCORES] if table else ["pairs array<bigint>", "links array<bigint>"]

    @F.arrow_udf(f"struct<{', '.join(f.replace(' ', ':') for f in fields)}>")
    def align(texts: pa.Array) -> pa.Array:
        low = (1 << FIELD) - 1
        rows, held = [], []

        def flush() -> None:
            pairs, links = (np.frombuffer(b"".join(f[n] for f in held), np.int64) for n in (2, 3))
            ends = np.cumsum([0, *(len(f[2]) // 8 for f in held)])
            columns = [links, *score(shared.value, pairs, links)] if shared.value else [links]
            sums = [np.diff(np.concatenate([[0], np.cumsum(c)])[ends]).tolist() for c in columns]
            if not shared.value:
                sums += [[c[a:b] for a, b in zip(ends, ends[1:])] for c in (pairs, links)]
            for (sizes, groups, *_), n_links, first, second in zip(held, *sums):
                rows.append((*(sizes >> n * FIELD & low for n in range(3)), n_links, groups, first, second))
            held.clear()

        for found in aligner(files).texts(t.as_py() for t in texts):
            held.append(found or (0, "", b"", b""))
            if len(held) == 500 or len(held[-1][2]) > HELD_KEYS:
                flush()
        flush()
        types = [pa.int64()] * 4 + [pa.string()] + [pa.int64() if shared.value else pa.list_(pa.int64())] * 2
        columns = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(types)]
        return pa.StructArray.from_arrays(columns, names=[f.split()[0] for f in fields])

    return docs.withColumn("_aligned", align(F.col(text))).select(*docs.columns, "_aligned.*")


def score(table: PairCounts, pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each pair: its links if it is the best of its first id, and the documents that hold it, over its links."""
    places = table.index.find(pairs)
    if len(places) and places.min() < 0:
        raise ValueError("the texts have changed since their pairs were counted")
    return links * table.best[places], links * table.counts[places]


def joined_counts(docs: DataFrame, parts: DataFrame, files: Pieces, text: str) -> DataFrame:
    """The same result for any number of pairs: they are looked up by a join and summed per document."""
    counts = parts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("first")).agg(F.max("documents").alias("highest"))
    counts = look_up(counts, highest, F.shiftright("pair", 32), "first")
    aligned = checkpointed(with_alignment(docs, files, text, None).withColumn("_row", F.monotonically_increasing_id()))
    links = aligned.select("_row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "_pair")
    found = look_up(links, counts, "_pair", "pair")
    sums = found.groupBy("_row").agg(
        F.sum(F.when(F.col("documents") == F.col("highest"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("documents") * F.col("links")).alias("count_sum"),
    )
    scores = [F.coalesce(c, F.lit(0)).alias(c) for c in SCORES]
    return aligned.join(sums, "_row", "left").select(*docs.columns, *SIZES, "groups", *scores)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the piece vocabulary align on every document: sizes, scores and a digest of the groups."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = align_documents(docs, read_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *SIZES, *SCORES, digest.alias("groups_sha256"))
