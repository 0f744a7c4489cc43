import random
import re

import numpy as np
import pytest

from quarry.llm import passages, substrings
from quarry.llm.passages import cut_repeated_passages
from quarry.llm.substrings import cut_repeated_substrings, repeated_starts


@pytest.fixture(scope="module")
def texts():
    """Texts invented for the test: shared passages inside different surroundings, periodic and odd ones."""
    chance = random.Random(3)

    def words(n):
        return [chance.choice("an be ce di éa fo gü ha in jo".split()) + str(chance.randint(0, 99)) for _ in range(n)]

    passage, line = words(45), words(25)
    out = [words(chance.randint(0, 60)) + passage[chance.randint(0, 9) :] + words(chance.randint(0, 30)) for _ in range(12)]
    out += [words(10) + line + words(7) + line + words(3) for _ in range(8)] + [["x"] * 70, ["y", "z"] * 40, words(19)]
    joined = [" ".join(x) for x in out]
    joined += [joined[0], joined[0].replace(" ", "\n\t ", 5), "é" * 300, "", " \n ", "w" * 500 + " " + "w" * 500]
    return joined


def expected_passages(rows, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        hit = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                hit[i : i + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h))
    return out


def expected_substrings(rows, length=200):
    places = {}
    for doc_id, text in rows:
        data = text.encode()
        for i in range(len(data) - length + 1):
            places.setdefault(data[i : i + length], []).append((doc_id, i))
    hit = {doc_id: np.zeros(len(text.encode()), dtype=bool) for doc_id, text in rows}
    for found in places.values():
        for doc_id, i in found if len(found) > 1 else ():
            hit[doc_id][i : i + length] = True
    return {d: bytes(b for b, h in zip(t.encode(), hit[d]) if not h) for d, t in rows}


def test_passages_equal_brute_force(documents, texts):
    rows = list(enumerate(texts))
    found = cut_repeated_passages(documents(rows)).collect()
    got = {r["doc_id"]: (r["passages"]["n_words"], r["passages"]["n_removed"], r["passages"]["kept"]) for r in found}
    assert got == expected_passages(rows)
    for row in found:
        assert row["passages"]["text"].split() == row["passages"]["kept"].split()


@pytest.mark.parametrize("group_size", [20_000, 2])
def test_substrings_equal_brute_force(documents, texts, group_size, monkeypatch):
    monkeypatch.setattr(substrings.repeated_ranges, "__defaults__", (200, group_size))
    rows = list(enumerate(texts))
    found = cut_repeated_substrings(documents(rows)).collect()
    assert {r["doc_id"]: bytes(r["substrings"]["kept"]) for r in found} == expected_substrings(rows)


def test_repeated_starts_by_interval_extension():
    chance = np.random.default_rng(1)
    text = chance.integers(0, 4, 400)  # 0 ends a string
    text[-1] = 0
    strings = {}
    for i in range(len(text) - 4):
        if 0 not in text[i : i + 5]:
            strings.setdefault(tuple(text[i : i + 5]), []).append(i)
    expected = sorted(i for found in strings.values() if len(found) > 1 for i in found)
    assert sorted(repeated_starts(text, 5).tolist()) == expected


@pytest.mark.parametrize("cut", [cut_repeated_passages, cut_repeated_substrings])
def test_odd_rows(documents, texts, cut):
    schema = "doc_id bigint, text string, first string, path int"
    rows = [(1, texts[0], "a", 1), (1, texts[0], "b", None), (None, texts[0], None, 2), (2, None, None, None), (3, "", "", 0)]
    out = cut(documents(rows, schema), into="found").collect()
    assert len(out) == 5
    assert sum(r["found"]["n_removed"] for r in out if r["doc_id"] != 1) == 0
    assert cut(documents([], schema)).count() == 0


def test_spaces_between_kept_words_stay():
    text = "keep  this\n" + "x y z" + " end "
    hit = np.array([False, False, True, True, True, False])
    assert passages.without_words(text.encode(), hit) == b"keep  this\nend "
