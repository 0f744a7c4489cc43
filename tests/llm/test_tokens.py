import random

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.bpe import Coder, decode_documents, encode_documents, read_vocabulary

ODD = ["", " ", "\n\n  x", "it's 12,000 <|endoftext|> done", "été́   漢字かな 🙂🙂", "a" * 3000, "ab" * 90 + " " * 400, "\x00\x1c\x85"]


def test_ids_and_texts_equal_the_published_library(vocabulary_path):
    coder, library = Coder(read_vocabulary(vocabulary_path)), Tokenizer.from_file(vocabulary_path)
    chance = random.Random(5)
    letters = [chr(c) for c in (*range(0x250), *range(0x370, 0x600), *range(0x2000, 0x2070), 0x4E00, 0x1F600)]
    texts = ODD + ["".join(chance.choices(letters + list("the's  12\n"), k=chance.randint(1, 80))) for _ in range(500)]
    for text in texts:
        ids = np.frombuffer(coder.encode(text), dtype=np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_scan_and_heap_merge_alike(vocabulary_path):
    coder = Coder(read_vocabulary(vocabulary_path))
    for word in ("aaaaaaa", "internationalisation", "=" * 60, "éèêé"):
        parts = [coder.id_of_byte[b] for b in word.encode()]
        assert coder.merge_short(list(parts)) == coder.merge_long(list(parts))


def test_round_trip_keeps_rows_and_columns(spark, documents, vocabulary_path):
    vocabulary = read_vocabulary(vocabulary_path)
    rows = [(1, "One two", "a"), (1, "One two", "a"), (None, None, None), (2, "", "b")]
    docs = documents(rows, "doc_id bigint, text string, token_ids string")
    coded = encode_documents(docs, vocabulary)
    assert coded.columns == docs.columns
    assert sorted(r["text"] for r in decode_documents(coded, vocabulary).collect()) == ["", "", "One two", "One two"]
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
