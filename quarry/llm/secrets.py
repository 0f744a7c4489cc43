"""Find secrets in texts: credentials by their form, and unpredictable strings by their entropy.

Everything is a DataFrame expression, so no Python runs in the tasks and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# A name that promises a secret, up to the value; letters in either case.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
LEAST_VALUE = 12
# Runs are matched greedily, so one of at least n characters is the whole run.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"
# Character class -> least entropy in bits of a window of 20 characters. Random strings of 16 digits have about
# 3.4 bits there, random strings of letters and digits about 4.
LEAST_ENTROPY = {r"^[0-9a-fA-F]+\z": 3.0, r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]": 3.8}
# Strings that only look unpredictable.
ALLOWED = [
    r"^[/_-]*+(?:(?:[A-Za-z]++|[0-9]++)(?:[/_-]++|\z))*+\z",  # words and numbers with separators: paths, titles, dates
    r"^[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}\z",  # UUIDs
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|012345678|123456789",
]
BLOCK = 1000


def running_totals(numbers: Column) -> Column:
    """Sums of an array column up to each element. Blocks keep the cost low for long arrays."""

    def extend(totals: Column, part: Column) -> Column:
        # the first element is where the part starts, and goes again
        begin = F.array(F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0).cast("bigint")))
        sums = F.aggregate(part, begin, lambda held, x: F.concat(held, F.array(F.element_at(held, -1) + x)))
        return F.concat(totals, F.slice(sums, 2, BLOCK))

    blocks = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
    none = F.array().cast("array<bigint>")
    totals = F.aggregate(blocks, none, lambda held, b: extend(held, F.slice(numbers, b * BLOCK + 1, BLOCK)))
    return F.when(F.size(numbers) > 0, totals).otherwise(none)


def with_matches(df: DataFrame, text: str, pattern: str, into: str) -> DataFrame:
    """``df`` with every match of ``pattern``, from left to right: array<struct<start, end, match>> in code points.

    The text between the matches tells where they stand.
    """
    found = df.withColumn("_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    between = F.when(F.size("_found") > 0, F.slice(F.split(text, pattern, -1), F.lit(1), F.size("_found")))
    steps = F.zip_with(between, "_found", lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
    placed = found.withColumn("_steps", F.coalesce(steps, F.array().cast("array<bigint>"))).withColumn("_ends", running_totals(F.col("_steps")))
    spans = F.zip_with(
        "_found", "_ends", lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"))
    )
    return placed.withColumn(into, spans).drop("_found", "_steps", "_ends")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def unpredictable_part(string: Column, least_entropy: Column, window: int = WINDOW) -> Column:
    """Start and end of the windows of ``string`` (ASCII) that reach ``least_entropy`` bits, nulls if none does.

    With c the count of each character in a window of w, its entropy is log2(w) - sum(c log2 c) / w. From one
    window to the next, only the counts of the character that enters and of the one that leaves change.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    most = (F.lit(math.log2(window)) - least_entropy) * window + 1e-9

    def scan(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))
            counts = F.transform(state["counts"], lambda c, code: c + (code == enters).cast("int") - (code == leaves).cast("int"))
            more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            change = F.get(weight, more + 1) - F.get(weight, more) + F.coalesce(F.get(weight, less - 1) - F.get(weight, less), F.lit(0.0))
            total = state["total"] + F.when(enters == leaves, 0.0).otherwise(change)
            reached = (i >= window - 1) & (total <= most)
            return F.struct(
                counts.alias("counts"),
                total.alias("total"),
                F.coalesce(state["first"], F.when(reached, i - window + 1)).alias("first"),
                F.when(reached, i + 1).otherwise(state["last"]).alias("last"),
            )

        nowhere = F.lit(None).cast("int")
        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), nowhere.alias("first"), nowhere.alias("last")
        )
        places = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(places, start, step, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))

    return let(F.transform(F.split(string, ""), F.ascii), scan)


def find_secrets(
    docs: DataFrame, text: str = "text", into: str = "secrets", allowed: Sequence[str] = tuple(ALLOWED)
) -> DataFrame:
    """``docs`` with the secrets of the whole ``text`` in column ``into`` (replaced if it exists).

    They are array<struct<start, kind, end>> in code points, ``end`` exclusive and ``kind`` a place in KINDS,
    in order: values assigned to a name like password, access keys, long runs of hexadecimal digits, and the
    part of a long string whose sliding windows have high entropy for its character class. A string can have
    several kinds. Strings that match a pattern of ``allowed`` have no entropy kind. Null and empty texts have
    no secrets; rows, repeated ones too, and other columns stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    spans = docs.select(row.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for kind, pattern in enumerate([ASSIGNED + VALUE, ACCESS_KEY, HEX_RUN, CANDIDATE]):
        spans = with_matches(spans, "text", pattern, KINDS[kind])
    long_enough = F.filter("assign", lambda m: F.length(F.regexp_replace(m["match"], "^" + ASSIGNED, "")) >= LEAST_VALUE)

    def least(match: Column) -> Column:
        return F.coalesce(*[F.when(match.rlike(chars), bits) for chars, bits in LEAST_ENTROPY.items()])

    suspects = F.filter("entropy", lambda m: least(m["match"]).isNotNull() & ~m["match"].rlike("|".join(f"(?:{a})" for a in allowed) or r"\b\B"))
    parts = F.transform(suspects, lambda m: F.struct(m["start"].alias("at"), unpredictable_part(m["match"], least(m["match"])).alias("part")))
    parts = F.filter(parts, lambda p: p["part"]["first"].isNotNull())
    parts = F.transform(parts, lambda p: span(p["at"] + p["part"]["first"], 3, p["at"] + p["part"]["last"]))
    whole = [whole_spans(long_enough, 0), whole_spans(F.col("access"), 1), whole_spans(F.col("hex"), 2)]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != into]
    return spans.select(*kept, F.sort_array(F.concat(*whole, parts)).alias(into))


def span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.cast("bigint").alias("start"), F.lit(kind).alias("kind"), end.cast("bigint").alias("end"))


def whole_spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda m: span(m["start"], kind, m["end"]))


def of_kind(kind: int) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: doc_id, counts of those found by form, their digest, and all spans as text."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    formed = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(written(formed), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
