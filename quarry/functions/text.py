"""Tokenisers as column expressions.

Two tokenisations are used across the text jobs:

* ``space_tokens`` cuts a line at every U+0020 after removing trailing spaces.  A
  non-empty line of only spaces gives no token, an empty line one empty token, and
  leading or doubled spaces give empty tokens.  Case, punctuation and Unicode form are
  kept exactly.
* ``whitespace_tokens`` lower-cases the text and cuts it at every single white-space
  character (space, tab, line feed, carriage return, form feed, vertical tab), dropping
  empty tokens after the last non-separator only -- the rule of Java's ``String.split``
  and of ``pyspark.ml.feature.Tokenizer``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s class: the six ASCII white-space characters.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def space_tokens(line: Column) -> Column:
    """Tokens of ``line`` cut at single spaces after trailing spaces are removed."""
    trimmed = F.rtrim(line)
    return F.when((line != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` cut at each white-space character; null counts as empty."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


# Unicode White_Space characters, spelled out so Java and RE2 regex engines agree.
UNICODE_WHITESPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
BLANK_LINE = rf"\A{UNICODE_WHITESPACE_CLASS}*\z"


def is_blank(line: Column) -> Column:
    """True for empty lines and lines made only of white space (Unicode white space included)."""
    return line.rlike(BLANK_LINE)
