import re
from pathlib import Path

import numpy as np
import pytest

from quarry.llm import vector_search
from quarry.llm.decontaminate import drop_contaminated, scan_documents
from quarry.llm.vector_search import nearest

# Invented test items and documents.
ITEM = "Which of the seven lamps was lit first, and who had carried it up?"


def test_contamination_maps_back_to_the_text(documents):
    items = documents([("7", ITEM), ("7", ITEM), ("8", "Short one."), (None, None), ("9", "?!")], "item_id string, text string")
    text = "É before — " + ITEM.upper() + " after. short, ONE"
    rows = [(1, text, 0), (2, "which of the seven lamps was lit first and", 0), (3, None, 0), (None, "", 0), (1, text, 0)]
    docs = documents(rows, "doc_id bigint, text string, items int")
    for part_bytes in (1 << 20, 5):
        found = {r["doc_id"]: r["contamination"] for r in scan_documents(docs, items, part_bytes=part_bytes).collect()}
        assert (found[1]["n_words"], found[1]["n_hit"], found[1]["items"]) == (20, 16, ["7", "8"])
        spans = [text[s["start"] : s["end"]] for s in found[1]["hits"]]
        assert spans == [ITEM.upper().rstrip("?"), "short, ONE"]
        assert [found[i]["n_hit"] for i in (2, 3, None)] == [0, 0, 0]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == 3
    assert drop_contaminated(docs, items.limit(0)).count() == 5


FULL_TEXTS = Path("/usr/share/common-licenses")  # on Debian systems


@pytest.mark.parametrize("blocks", [None, (2, 37)])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
        monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", blocks[1])
    chance = np.random.default_rng(4)
    points = chance.normal(size=(300, 8)).round(2)
    points[50:90] = points[50]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id bigint, embedding array<float>")
    whole = np.floor(256 * points.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, nearest(table, table.where("vec_id % 50 = 0")).collect())) == expected
    assert nearest(table, table.limit(0)).count() == 0
