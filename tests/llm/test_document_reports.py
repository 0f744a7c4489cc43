"""The reports over whole tables equal plain Python restatements, digests included."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import bpe, decontaminate, passages, substrings

ASCII_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up texts that share passages, with copies, near copies, repeated words and empty ones."""
    chance = np.random.default_rng(7)
    vocabulary = ["".join(chance.choice(list("aeiourstlnÉ字"), chance.integers(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(chance.choice(vocabulary, n))

    shared, question = prose(60), prose(14)
    texts = [prose(int(n)) for n in chance.integers(1, 150, 20)]
    texts += [f"{prose(30)}\n{shared} {prose(20)}" for _ in range(5)] + [f"{shared}\t{shared}", shared[20:]]
    texts += [f"{prose(9)}, {question.upper()}! {prose(5)}", " ".join(question.split()[2:13]), "Is it so?"]
    texts += [texts[3], texts[3] + " end", "na " * 300, "x" * 900, "", None, None, " \n", "Under The MIT-License: cc by NC, CC-BY-nc 😀"]
    root = str(tmp_path_factory.mktemp("tables"))
    rows = list(enumerate(texts, 5))
    items = [("b2", question), ("b10", question), ("b3", "is it SO"), ("b4", None), ("b5", "?"), ("b6", prose(12))]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows, items


def by_document(report, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in report.collect()}


def test_token_digests(spark, tables, vocabulary_path):
    root, rows, _ = tables
    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))
    assert by_document(bpe.document_token_digests(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_contamination(spark, tables):
    root, rows, items = tables
    expected = {}
    for doc_id, text in rows:
        words, hit, found = ASCII_WORD.findall(lowered(text)), set(), set()
        for item_id, item in items:
            parts = ASCII_WORD.findall(lowered(item))
            size = min(10, len(parts))
            windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            places = [i for i in range(len(words)) if tuple(words[i : i + size]) in windows]
            hit.update(i + n for i in places for n in range(size))
            found.update([item_id] if places else [])
        expected[doc_id] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    assert sum(e[4] for e in expected.values()) == 3
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert by_document(decontaminate.document_contamination(spark, root), *columns) == expected


def test_repeated_substrings(spark, tables):
    root, rows, _ = tables
    texts = {d: (t or "").encode() for d, t in rows}
    count = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    expected = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id] = (len(text), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), digest(kept))
    assert sum(e[1] > 0 for e in expected.values()) > 8
    columns = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert by_document(substrings.document_substrings(spark, root), *columns) == expected


def test_repeated_passages(spark, tables):
    root, rows, _ = tables
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = SPACED_WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else [])
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id] = (len(words), len(gone), digest(kept))
    assert sum(e[1] > 0 for e in expected.values()) > 5
    assert by_document(passages.document_passages(spark, root), "n_words", "n_removed", "kept_sha256") == expected
