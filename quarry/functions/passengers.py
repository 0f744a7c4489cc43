"""Passenger feature expressions: honorific title, family size and the embarkation default."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole name must match: any text, ", ", the title (shortest), ".", any text.  The greedy
# prefix makes the title follow the last ", " that has a "." after it.  "Any text" excludes
# line breaks (spelled out so Java and RE2 agree), so names spanning lines do not match.
_NO_BREAK = r"[^\n\r\x{85}\x{2028}\x{2029}]"
TITLE_PATTERN = rf"\A{_NO_BREAK}*, ({_NO_BREAK}*?)\.{_NO_BREAK}*\z"

# Canonical title for each recognised raw title (case-sensitive).
TITLE_MAP = {
    "Mrs": "Mrs",
    "Lady": "Mrs",
    "Mme": "Mrs",
    "Ms": "Ms",
    "Miss": "Miss",
    "Mlle": "Miss",
    "Master": "Master",
    "Rev": "Rev",
    "Don": "Mr",
    "Sir": "Sir",
    "Dr": "Dr",
    "Col": "Col",
    "Capt": "Col",
    "Major": "Col",
}

# Embarkation port assumed when the value is missing or empty.
DEFAULT_EMBARKED = "S"


def raw_title(name: Column) -> Column:
    """The raw honorific of ``name``, or null when the name does not match the pattern."""
    return F.when(name.rlike(TITLE_PATTERN), F.regexp_extract(name, TITLE_PATTERN, 1))


def title(name: Column, sex: Column) -> Column:
    """Canonical title: mapped when listed, else Mr for sex ``male`` and Mrs otherwise; Mr without a match."""
    raw = raw_title(name)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(TITLE_MAP.items())])
    mapped = F.try_element_at(mapping, raw)
    fallback = F.when(F.coalesce(sex == "male", F.lit(False)), "Mr").otherwise("Mrs")
    return F.when(raw.isNull(), "Mr").otherwise(F.coalesce(mapped, fallback))


def family_size(sibsp: Column, parch: Column) -> Column:
    """Siblings/spouses plus parents/children plus the passenger; null if either count is null."""
    return sibsp + parch + 1


def blank_to_default(value: Column, default: str = DEFAULT_EMBARKED) -> Column:
    """``default`` for null or the empty string; any other value passes through."""
    return F.when(value.isNull() | (value == ""), F.lit(default)).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """Floating value with NaN turned into null, widened to double."""
    v = value.cast("double")
    return F.when(~F.isnan(v), v)
