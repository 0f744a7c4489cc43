"""Score texts for toxicity with a learned word list that also catches misspelled words.

The word list comes from labelled documents. Its trie is walked by a Levenshtein automaton, so
words one edit away are found as well; what surrounds a find tells quotation from abuse. A
logistic model over the finds gives the score.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

TRAINING_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.8
FUZZY_LENGTH = 5  # shorter words have too many innocent neighbours
QUOTED = 0.3
KEPT_WORDS = 300_000
THRESHOLD = 0.7
# Words end at spaces, signs, emoji and control characters. Combining accents and invisible characters stay inside them.
SEPARATORS = "".join(c for c in map(chr, range(1 << 16)) if unicodedata.category(c)[0] in "PSZ" or unicodedata.category(c) == "Cc")
WORD = re.compile(f"[^{re.escape(SEPARATORS)}\U0001f000-\U0001faff]+")
# Straight marks open before and close after a word; between two signs they can do either. An apostrophe inside a word is no mark.
QUOTE_MARK = re.compile(
    r"""["“”„«»‘’](?:(?P<opens>(?<=")(?<![^\s(\[{–—-]")(?![\s)\]},.;:!?–—-]|\Z))"""
    r"""|(?P<closes>(?<=[^\s(\[{–—-]")(?=[\s)\]},.;:!?–—-]|\Z)|(?:(?<=[”»])|(?<=\S’))(?!\w))"""
    r"""|(?<!’))"""
)
CLOSED_BY = {'"': '"', "“": "”", "„": "“”", "”": "”", "«": "»", "»": "«", "‘": "’"}
QUOTE_KIND = {mark: kind for kind in ('"', "“”„", "«»", "‘’") for mark in kind}


def composed(text: str) -> str:
    """The text with every accented letter as one character where there is one."""
    return unicodedata.normalize("NFC", text)


def lower_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class FuzzyTrie(dict):
    """Word -> (term number, edits) of the nearest term at most one letter away, or None.

    A state of the automaton is the set of trie nodes that the word read so far can stand for,
    each with its edits; states and words are worked out when they first occur.
    """

    def __init__(self, terms: tuple[str, ...]) -> None:
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.fuzzy = [len(t) >= FUZZY_LENGTH for t in terms]
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = number
        self.start = self.closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            children = self.children[node]
            if letter in children:
                after.add((children[letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in children.values())
        return self.closed(after)

    def __missing__(self, word: str) -> tuple[int, int] | None:
        if len(self) >= KEPT_WORDS:
            self.clear()
            self.steps.clear()
        state = self.start
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self.step(state, letter)
            state = after
            if not state:
                break
        ends = [(edits, self.term[node]) for node, edits in state if self.term[node] is not None]
        ends = [(edits, term) for edits, term in ends if not edits or self.fuzzy[term]]
        best = min(ends, default=None)
        self[word] = found = best and (best[1], best[0])
        return found


@lru_cache(maxsize=2)
def fuzzy_trie(terms: tuple[str, ...]) -> FuzzyTrie:
    return FuzzyTrie(terms)


def finds(text: str, trie: FuzzyTrie) -> dict[tuple[int, int], float]:
    """(term, edits) -> its largest weight over all places: 1, or QUOTED inside quotation marks."""
    text = composed(text)
    words = lower_words(text)
    found = {w: f for w, f in zip(words, map(trie.__getitem__, words)) if f}
    if not found:
        return {}
    quotations = Quotations(text)
    if not quotations.starts:
        return dict.fromkeys(found.values(), 1.0)
    out: dict[tuple[int, int], float] = {}
    for word, place in zip(words, WORD.finditer(text)):
        if key := found.get(word):
            out[key] = max(out.get(key, 0.0), QUOTED if place.start() in quotations else 1.0)
    return out


class Quotations:
    """The places of a text that lie between a quotation mark and the one that closes it.

    Each kind of mark is paired for itself. A mark that opens while a quotation is open carries it on
    at the start of a line; elsewhere the earlier mark was never closed and doesn't count.
    """

    def __init__(self, text: str) -> None:
        pairs: list[tuple[int, int]] = []
        opened: dict[str, tuple[str, int]] = {}
        for found in QUOTE_MARK.finditer(text):
            mark, at = found[0], found.start()
            kind = QUOTE_KIND[mark]
            first, start = opened.get(kind, ("", 0))
            if first and mark in CLOSED_BY[first] and found.lastgroup != "opens":
                pairs.append((start, at))
                del opened[kind]
            elif found.lastgroup != "closes" and not (first and text[at - 1] == "\n"):
                opened[kind] = mark, at
        pairs.sort()
        self.starts = [start for start, _ in pairs]
        self.reach = list(accumulate((end for _, end in pairs), max))

    def __contains__(self, place: int) -> bool:
        before = bisect_left(self.starts, place)
        return before > 0 and self.reach[before - 1] > place


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    trust: tuple[float, ...] = ()
    """Share of a term's weight that a misspelled find counts."""
    bias: float = -3.0

    def score(self, text: str) -> float:
        total = self.bias
        for (term, edits), weight in finds(text, fuzzy_trie(self.terms)).items():
            total += self.weights[term] * weight * (self.trust[term] if edits else 1.0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def distinct_words(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(lower_words(composed(t.as_py() or "")))) for t in texts], pa.list_(pa.string()))

    return words(text)


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int) -> np.ndarray:
    """Non-negative weights and a bias (last) of an L2-regularised logistic model over sparse features."""
    weights = np.zeros(width + 1)
    weights[-1] = -3.0
    momentum, scale = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, 401):
        total = np.bincount(rows, weights[columns] * values, len(labels)) + weights[-1]
        miss = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.append(np.bincount(columns, miss[rows] * values, width), miss.sum()) + 0.02 * np.append(weights[:-1], 0)
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on about ``training_documents`` of the rows of ``labels(doc_id, toxic)``, chosen by a hash of the id.

    Terms are words that stand in at least LEAST_DOCUMENTS toxic documents and in few others.
    Labels without a value, an id or a document teach nothing; without any toxic document the
    model has no terms and scores every text low.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, training_documents / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    bad = F.sum((F.col("toxic") == 1).cast("int"))
    words = sample.select("toxic", F.explode(distinct_words(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(bad.alias("toxic"), F.count("*").alias("documents"))
    chosen = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("documents")))
    terms = tuple(r["word"] for r in chosen.orderBy(F.desc("toxic"), "word").collect())
    if not terms:
        return ToxicityModel()

    @F.arrow_udf("array<struct<term:int,edits:int,weight:double>>")
    def found(texts: pa.Array) -> pa.Array:
        trie = fuzzy_trie(terms)
        rows = [[(t, e, w) for (t, e), w in finds(x.as_py() or "", trie).items()] for x in texts]
        kind = pa.list_(pa.struct([("term", pa.int32()), ("edits", pa.int32()), ("weight", pa.float64())]))
        return pa.array([[dict(zip(("term", "edits", "weight"), r)) for r in row] for row in rows], kind)

    seen = sample.select("toxic", found("text").alias("found")).collect()
    labels_of = np.array([float(r["toxic"] == 1) for r in seen])
    flat = [(n, *f) for n, r in enumerate(seen) for f in r["found"]]
    row, term, edits, value = (np.array(c) for c in zip(*flat))
    exact, fuzzy = edits == 0, edits > 0
    weights = fit_logistic(row[exact], term[exact].astype(int), value[exact], labels_of, len(terms))
    # a misspelling that clean documents use, too, is an innocent neighbour of the term
    near = np.bincount(term[fuzzy].astype(int), minlength=len(terms))
    near_bad = np.bincount(term[fuzzy].astype(int), labels_of[row[fuzzy]], len(terms))
    trust = ((near_bad + 1) / (near + 1)) ** 2
    return ToxicityModel(terms, tuple(weights[:-1].tolist()), tuple(trust.tolist()), float(weights[-1]))


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """Probability of toxicity, 0 to 1, of a text column; null and empty texts score as texts without a find."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label must not be learned from: a third of the ids, by checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity_column(model, F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from two thirds of the labels.

    One row per document: doc_id, held_out, score, predicted (1 from a score of THRESHOLD on).
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aside = held_out(F.col("doc_id"))
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~aside))
    scored = docs.select("doc_id", aside.alias("held_out"), toxicity_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
