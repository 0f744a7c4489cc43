import math
import random
import re
import string
from collections import Counter

from quarry.llm.secrets import KINDS, find_secrets

ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def by_form(text):
    """The same secrets from Python's regular expressions."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans)


def entropy(window):
    return -sum(c / 20 * math.log2(c / 20) for c in Counter(window).values())


def secrets_of(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[tuple(s) for s in r["secrets"]] for r in find_secrets(docs, **options).orderBy("doc_id").collect()]


def test_secrets_by_form_equal_regular_expressions(spark):
    # Made-up credentials for the test, some of them damaged.
    parts = ["password=", "Token: '", "api_key\"  = \"", "SECRET", "passwd :", "AKIA", "AKIAABCDEFGH1234567", "é🙂", " ", "\n", "=", "deadbeef00",
             "0123456789abcdef", "x-y_z/+.", "A1B2C3D4E5F6", "'"]
    chance = random.Random(7)
    texts = ["", None, " ", "secret: token = abcdefghijklmnop", "AKIA" * 9] + ["".join(chance.choices(parts, k=chance.randint(1, 30))) for _ in range(400)]
    texts.append("token=a " * 5000 + "é password='0123456789ab'")
    for text, found in zip(texts, secrets_of(spark, texts)):
        assert [s for s in found if s[1] < 3] == by_form(text or ""), text


def test_entropy_equals_that_of_every_window(spark):
    chance = random.Random(8)
    letters = string.ascii_letters + string.digits
    # Made-up keys: random ones, and ones with few different characters.
    keys = ["".join(chance.choices(letters[: chance.randint(12, 62)], k=chance.randint(20, 60))) + "1a" for _ in range(200)]
    for key, found in zip(keys, secrets_of(spark, ["é " + k for k in keys], allowed=())):
        least = 3.0 if re.fullmatch("[0-9a-fA-F]+", key) else 3.8
        high = [i for i in range(len(key) - 19) if entropy(key[i : i + 20]) >= least - 1e-9]
        assert [s for s in found if s[1] == 3] == ([(2 + high[0], 3, 2 + high[-1] + 20)] if high else []), key


def test_known_harmless_strings_are_left_alone(spark):
    harmless = ["see /archive/2024/05/17/the-quick-brown-fox-jumps", "id 3f2b8c1e-9a4d-4e6f-8b7a-1c2d3e4f5a6b", "EXAMPLEkey9Qx7Lm2Vt5Rz8Wp3", "Donaudampfschifffahrtsgesellschaft", "a-1/" * 50000]
    assert not any(s[1] == KINDS.index("entropy") for found in secrets_of(spark, harmless) for s in found)
    assert secrets_of(spark, ["key 9Qx7Lm2Vt5Rz8Wp3Kd6N"]) == [[(4, 3, 24)]]


def test_rows_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "b", 1), (1, "a", "b", 1), (None, None, None, None)], "hex int, text string, row string, secrets int")
    found = find_secrets(docs)
    assert found.columns == ["hex", "text", "row", "secrets"]
    assert sorted(map(str, found.collect())) == sorted(["Row(hex=1, text='a', row='b', secrets=[])"] * 2 + ["Row(hex=None, text=None, row=None, secrets=[])"])
    assert find_secrets(docs.limit(0)).count() == 0
