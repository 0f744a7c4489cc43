import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.alignment import align_documents, aligner, linked, read_pieces
from quarry.llm.perfect_hash import PerfectHash

NAMES = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
ODD = ["", " ", "  ", "a  b \n c ", "\n\n x\t y", "it's 12,000 <|endoftext|> <s> done", "▁ x", "漢字 かな🙂🙂", "a" * 3000, "ab" * 90 + " " * 40 + "\x00\x1c \x85", " \n", "x\n  y"]


def by_offsets(texts):
    """The same figures from the published tokenizers and the offsets of their tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letter_bytes = aligner(read_pieces()).bytes_a
    piece_bytes = aligner(read_pieces()).bytes_b
    found = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts = [letter_bytes[i] for i in ids[0]], [piece_bytes[i] for i in ids[1]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            found.append([])
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                groups[next(n for n, cut in enumerate(cuts) if cut >= end)][side].append(i)
        found.append(groups)
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in found]
    documents = Counter(pair for one in links for pair in set(one))
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    for groups, one in zip(found, links):
        yield (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(one),
            ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
            sum(documents[p] == highest[p[0]] for p in one), sum(documents[p] for p in one),
        )


def test_alignment_equals_offsets_and_counts(spark, documents):
    chance = random.Random(6)
    letters = list("the a's  12\n\t.,-éß漢 ") + ["tion", "ing ", " und", " ", "''"]
    texts = [None, *ODD, *ODD[3:6]] + ["".join(chance.choices(letters, k=chance.randint(1, 60))) for _ in range(300)]
    docs = documents([(n, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, groups string")
    want = list(by_offsets(texts))
    for most in (1 << 22, 10):
        rows = align_documents(docs, read_pieces(), most_pairs=most).orderBy("doc_id").collect()
        assert [tuple(r[n] for n in NAMES) for r in rows] == want
    assert align_documents(docs.limit(0), read_pieces()).count() == 0


def test_large_groups_are_summed_by_distinct_ids():
    a, b = np.array([1, 2, 1, 5] * 50), np.array([7, 8] * 60)
    upto_a, upto_b = np.array([1, 200]), np.array([2, 120])
    pairs, links, upto = linked(a, b, upto_a, upto_b, np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0))
    want = Counter((x, y) for left, right in ((a[:1], b[:2]), (a[1:], b[2:])) for x in left.tolist() for y in right.tolist())
    found = Counter()
    for pair, n in zip(pairs.tolist(), links.tolist()):
        found[pair >> 32, pair & 0xFFFFFFFF] += n
    assert found == want and upto.tolist() == [2, len(pairs)] and len(pairs) < 10


def test_perfect_hash_is_minimal_and_knows_its_keys():
    for n in (0, 1, 2, 100_000):
        keys = np.unique(np.random.default_rng(n).integers(-(2**62), 2**62, n))
        table = PerfectHash(keys)
        assert sorted(table.find(keys).tolist()) == list(range(len(keys)))
        strangers = np.setdiff1d(np.arange(1000), keys)
        assert (table.find(strangers) == -1).all()
