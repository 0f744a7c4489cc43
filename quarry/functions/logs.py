"""Access-log grammar as Spark column expressions.

A line parses when the combined-log pattern below matches from its first character.
The pattern (Java regex, so Spark evaluates it inside the JVM) captures nine groups:
ip, ident, user, time, request, status, bytes, referer and agent.  The request group is
lazy, so it is as short as the whole match allows; anything after the agent is ignored.

Parsing costs one regex evaluation per line: ``regexp_replace`` rewrites a matching line
into a marker followed by the nine groups joined by NUL, and ``split`` cuts that apart.
Lines containing NUL themselves (never seen in practice, but possible in dirty input)
fall back to one ``regexp_extract`` per group, so results are exact either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combined access-log grammar: ip, ident, user, [time], "request", status, bytes, "referer", "agent".
LOG_PATTERN = r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'

# The anonymous-user marker: three characters, quotes included.  A bare "-" is a named user.
ANONYMOUS_USER = '"-"'

FIELDS = ("ip", "ident", "user", "time_text", "request", "status", "bytes", "referer", "agent")

_SEP = "\u0000"
_MARK = "\u0001"
_REWRITE = _MARK + _SEP.join(f"${i}" for i in range(1, 10)) + _SEP


def rewrite(line: Column) -> Column:
    """The single regex pass: a marker and the nine groups joined by NUL, or ``line`` unchanged."""
    return F.regexp_replace(line, F.lit(LOG_PATTERN), F.lit(_REWRITE))


def parse_columns(line: Column, rewritten: Column | None = None, parts: Column | None = None, parsed: Column | None = None) -> dict[str, Column]:
    """Expressions for ``parsed`` and the nine captured fields (as strings) of ``line``.

    Field expressions are null when the line does not parse.  Callers that need several
    fields pass columns already holding ``rewrite(line)``, ``split_parts(...)`` and the
    flag, so the regex pass and the split run once per row (see ``parse_stages``).
    """
    if rewritten is None:
        rewritten = rewrite(line)
    has_sep = F.instr(line, _SEP) > 0
    if parsed is None:
        parsed = parsed_flag(line, rewritten)
    if parts is None:
        parts = split_parts(rewritten)
    out = {"parsed": parsed}
    for i, name in enumerate(FIELDS):
        value = F.when(has_sep, F.regexp_extract(line, LOG_PATTERN, i + 1)).otherwise(parts.getItem(i))
        out[name] = F.when(parsed, value)
    return out


def parsed_flag(line: Column, rewritten: Column) -> Column:
    """True when ``line`` fits the grammar, given ``rewritten = rewrite(line)``."""
    has_sep = F.instr(line, _SEP) > 0
    fast_match = F.startswith(rewritten, F.lit(_MARK)) & ~F.startswith(line, F.lit(_MARK))
    return F.when(has_sep, line.rlike(LOG_PATTERN)).otherwise(fast_match)


def split_parts(rewritten: Column) -> Column:
    """The nine groups (and the unmatched rest) cut out of ``rewritten``."""
    return F.split(F.substring(rewritten, 2, 1 << 30), _SEP, 10)


def bytes_value(bytes_text: Column) -> Column:
    """The bytes field as a 64-bit integer; null for ``-`` or text that does not fit 64 bits."""
    return bytes_text.try_cast("bigint")


def event_time(time_text: Column) -> Column:
    """UTC instant of a ``dd/Mon/yyyy:HH:MM:SS +hhmm`` time field, null when it is not a valid date.

    Computed arithmetically from the date, the clock fields and the offset, so the result
    does not depend on the session time zone: local time minus the offset.
    """
    n = F.length(time_text)
    local = F.substring(time_text, 1, 20)
    sign = F.substring(time_text, -5, 1)
    off_h = F.substring(time_text, -4, 2).try_cast("int")
    off_m = F.substring(time_text, -2, 2).try_cast("int")
    hh = F.substring(local, 13, 2).try_cast("int")
    mi = F.substring(local, 16, 2).try_cast("int")
    ss = F.substring(local, 19, 2).try_cast("int")
    day = F.try_to_date(F.substring(local, 1, 11), "dd/MMM/yyyy")
    well_formed = (
        (n == 26)
        & local.rlike(r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}$")
        & day.isNotNull()
        & (hh < 24) & (mi < 60) & (ss < 60)
        & (off_h < 24) & (off_m < 60)
    )
    offset = F.when(sign == "-", -1).otherwise(1) * (off_h * 3600 + off_m * 60)
    seconds = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss - offset
    return F.when(well_formed, F.timestamp_seconds(seconds))


def rollup_key(parsed: Column, field: Column, user: Column, anonymous: str = ANONYMOUS_USER) -> Column:
    """``field`` when the line parsed and its user is not anonymous, else null."""
    return F.when(parsed & (user != F.lit(anonymous)), field)
