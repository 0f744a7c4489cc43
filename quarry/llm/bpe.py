"""Byte-level BPE encoding and decoding with a published vocabulary file.

Texts are cut into words by the usual byte-level pattern; every word is merged by scanning
an array of neighbour ranks for the smallest one, and finished words are remembered per
worker.  ``encode`` and ``decode`` are column functions, so they add no shuffle and keep every
other column as it is.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# The split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 64
KEPT_WORDS = 400_000
LONG_TEXT = 1 << 20
NO_RANK = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Coder(dict):
    """Word -> its token ids as int32 bytes; filled on demand, emptied when it holds KEPT_WORDS words."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        plain = not any(
            (spec.get("normalizer"), model.get("dropout"), model.get("byte_fallback"), model.get("ignore_merges"))
        ) and not any(a[k] for a in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not plain:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ids: dict[str, int] = model["vocab"]
        self.special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()}
        self.id_of_byte = [ids[letter] for letter in byte_letters()]
        # neighbouring ids packed into one number -> rank of their merge; rank -> id of the merged part
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {ids[left] << 32 | ids[right]: n for n, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.words = regex.compile(WORD_PATTERN)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def __missing__(self, word: str) -> bytes:
        parts = [self.id_of_byte[b] for b in word.encode()]
        parts = self.merge_short(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts)
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = array("i", parts).tobytes()
        return ids

    def merge_short(self, parts: list[int]) -> list[int]:
        """Delete the boundary of lowest rank until no neighbouring parts can merge.

        ranks[i] belongs to the boundary between parts i and i + 1; a merge refreshes its two neighbours.
        """
        rank = self.rank.get
        ranks = [rank(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_RANK:
            i = ranks.index(least)
            part = parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(part << 32 | parts[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | part, NO_RANK)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap in place of the scan: long runs stay cheap."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < n and (r := self.rank.get(parts[i] << 32 | parts[j])) is not None:
                heapq.heappush(heap, (r, i, parts[i], parts[j]))

        for i in range(n - 1):
            offer(i)
        while heap:
            least, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has merged meanwhile
            parts[i], parts[j] = self.merged[least], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p >= 0]

    def encode_plain(self, text: str) -> bytes:
        if len(text) > LONG_TEXT:
            return b"".join(self[m[0]] for m in self.words.finditer(text))
        return b"".join(map(self.__getitem__, self.words.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as int32 bytes."""
        if not self.cut or not any(s in text for s in self.special):
            return self.encode_plain(text)
        parts = self.cut.split(text)
        return b"".join(
            np.int32(self.special[p]).tobytes() if n % 2 else self.encode_plain(p) for n, p in enumerate(parts)
        )

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(vocabulary: str) -> Coder:
    """One coder per worker process and vocabulary."""
    return Coder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file on the machine that plans the job; it travels with the tasks (1 to 2 MB).

    Without a path it is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoder(vocabulary: str) -> Callable[[Column | str], Column]:
    """Column function: text to array<int> of token ids; null becomes the empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = coder(vocabulary)
        ids = [own.encode(t) if t else b"" for t in (x.as_py() for x in texts)]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        flat = np.frombuffer(b"".join(ids), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat))

    return encode


def decoder(vocabulary: str) -> Callable[[Column | str], Column]:
    """Column function: array<int> of token ids to text; null becomes the empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = coder(vocabulary)
        numbers = np.asarray(ids.flatten())
        sizes = np.diff(np.asarray(ids.offsets)) * np.asarray(ids.is_valid())
        ends = np.cumsum(sizes).tolist()
        texts = (own.decode(numbers[end - size : end].tolist()) for size, end in zip(sizes.tolist(), ends))
        return pa.array(texts, type=pa.string())

    return decode


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` in column ``into`` (replaced if it exists).

    Null and empty texts give an empty array. Rows, repeated ones too, and other columns stay.
    """
    return docs.withColumn(into, encoder(vocabulary)(F.col(text)))


def decode_documents(docs: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``docs`` with the text of the token ids in column ``into``; null and empty arrays give the empty text."""
    return docs.withColumn(into, decoder(vocabulary)(F.col(ids)))


def document_token_digests(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document.

    The digests let two systems compare their tokenisation without exchanging the tokens. One
    row per document: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    coded = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    decoded = decode_documents(coded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
