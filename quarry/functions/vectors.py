"""Parsing and validation of LibSVM and dense-vector text lines as column expressions.

Validation is a regex per token plus array checks, all evaluated in the JVM;
no Python runs per row.  Invalid lines are flagged rather than dropped so callers can
quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

_LABEL = rf"^{DECIMAL}\z"
_PAIR = rf"^\d+:{DECIMAL}\z"
_TRAILING_WS = r"[ \t\n\x0B\f\r]+\z"


def libsvm_columns(line: Column, checked: Column | None = None) -> dict[str, Column]:
    """``valid``, ``label``, ``indices`` (one-based, as written) and ``values`` of a LibSVM line.

    After trailing white space is removed, a valid line is a decimal label followed by zero
    or more ``index:value`` tokens separated by single spaces, each index a positive
    integer, indices strictly ascending, each value a decimal number.  Invalid lines give
    ``valid = false`` and nulls.  Pass ``checked``, a column already holding the validity
    flag, to reuse it instead of re-evaluating the checks.
    """
    text = F.regexp_replace(line, _TRAILING_WS, "")
    tokens = F.split(text, " ", -1)
    pairs = F.slice(tokens, 2, 1 << 30)
    # token by token: one pattern over a whole line would need a stack as deep as the line is long
    shape_ok = F.element_at(tokens, 1).rlike(_LABEL) & F.forall(pairs, lambda p: p.rlike(_PAIR))
    indices = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    values = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    label = F.element_at(tokens, 1).try_cast("double")
    if checked is not None:
        return {"valid": checked, "label": F.when(checked, label), "indices": F.when(checked, indices), "values": F.when(checked, values)}
    # Strictly ascending <=> already sorted and without repeats; native array functions, no lambda.
    ascending = (F.sort_array(indices) == indices) & (F.size(F.array_distinct(indices)) == F.size(indices))
    valid = F.coalesce(
        shape_ok
        & label.isNotNull()
        & F.forall(indices, lambda i: i.isNotNull() & (i > 0))
        & F.forall(values, lambda v: v.isNotNull())
        & ascending,
        F.lit(False),
    )
    return {
        "valid": valid,
        "label": F.when(valid, label),
        "indices": F.when(valid, indices),
        "values": F.when(valid, values),
    }


def dense_columns(line: Column, width: int = 6) -> dict[str, Column]:
    """``valid`` and ``vector`` (array of doubles) of a dense line of ``width`` numbers.

    The line is trimmed of spaces and split on runs of spaces; it is valid when that gives
    exactly ``width`` tokens, each a finite decimal number.
    """
    tokens = F.split(F.trim(line), " +", -1)
    numbers = F.transform(tokens, lambda t: F.when(t.rlike(rf"^{DECIMAL}\z"), t.try_cast("double")))
    valid = (F.size(tokens) == width) & F.forall(
        numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )
    return {"valid": valid, "vector": F.when(valid, numbers)}
