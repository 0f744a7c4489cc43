"""Repair the role structure of conversations with the fewest weighted edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Turns are read in order by a generalised LR parser over that grammar.  Instead
of one parse it keeps every stack that some edits can reach; stacks with equal tops are merged
into the one of least (cost, audit), and all of them share the history they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# Stack top -> initial of the next role -> new stack top. An answered question is reduced at once,
# so the tops stand for: nothing read, a system turn, an open question, complete exchanges.
SHIFT = {
    "start": {"s": "system", "u": "question"},
    "system": {"u": "question"},
    "question": {"a": "exchanges"},
    "exchanges": {"u": "question"},
}
COMPLETE = ("start", "exchanges")
ROLE = {"u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}
# Any stack can go on as another one would, after one inserted turn and without a later system turn.
CATCH_UP = COST[INSERT] + COST[DELETE]
# Turns after which the history that all stacks share is handed out.
PENDING = 256


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Path(NamedTuple):
    """The cheapest edits that lead to a stack top; ``last`` links them backwards and is shared between paths."""

    cost: int
    audit: str
    last: tuple | None


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    end = text.rstrip(SPACE)[-1:]
    if not end:
        return "blank"
    return "duplicate" if repeated else None if end in ".!?" else "truncated"


class Repair:
    """Reads the turns of one conversation; ``edits`` gives them back edited, as soon as they are certain."""

    def __init__(self) -> None:
        self.tops = {"start": Path(0, "", None)}
        self.read = 0

    @staticmethod
    def offer(tops: dict[str, Path], top: str, path: Path, cost: int, edit: str, role: str, turn: Turn | None) -> bool:
        cost, audit = path.cost + cost, path.audit + edit
        held = tops.get(top)
        if held and (held.cost, held.audit) <= (cost, audit):
            return False
        tops[top] = Path(cost, audit, (path.last, edit, role, turn))
        return True

    def insert(self) -> None:
        """Add the stacks that inserted turns lead to."""
        waiting = list(self.tops)
        while waiting:
            top = waiting.pop()
            for initial, after in SHIFT[top].items():
                role = ROLE.get(initial)
                if role and self.offer(self.tops, after, self.tops[top], COST[INSERT], INSERT, role, None):
                    waiting.append(after)

    def add(self, turn: Turn) -> None:
        self.insert()
        tops: dict[str, Path] = {}
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        for top, path in self.tops.items():
            self.offer(tops, top, path, COST[DELETE], DELETE, turn.role, turn)
            if turn.fault in ("blank", "duplicate"):
                continue
            for initial, after in SHIFT[top].items():
                if turn.role[:1] == initial:
                    self.offer(tops, after, path, COST[KEEP] + extra, KEEP, turn.role, turn)
                elif initial in ROLE:
                    self.offer(tops, after, path, COST[REROLE] + extra, REROLE, ROLE[initial], turn)
        least = min(path.cost for path in tops.values())
        self.tops = {top: path for top, path in tops.items() if path.cost <= least + CATCH_UP}
        self.read += 1

    def edits(self, finished: bool = False) -> Iterator[tuple[str, str, Turn | None]]:
        """(edit, role, turn) of what all stacks agree on, or of the best complete one at the end."""
        if finished:
            self.insert()
            best = min((self.tops[top] for top in COMPLETE if top in self.tops), key=lambda p: (p.cost, p.audit))
            self.tops = {"exchanges": best}
        elif self.read % PENDING:
            return
        histories = {top: self.history(path.last) for top, path in self.tops.items()}
        shared = 0
        for links in zip(*histories.values()):
            if any(link is not links[0] for link in links):
                break
            shared += 1
        yield from (link[1:] for link in next(iter(histories.values()))[:shared])
        for top, links in histories.items():
            last = None
            for link in links[shared:]:
                last = (last, *link[1:])
            self.tops[top] = Path(self.tops[top].cost, self.tops[top].audit[shared:], last)

    @staticmethod
    def history(last: tuple | None) -> list[tuple]:
        links = []
        while last:
            links.append(last)
            last = last[0]
        return links[::-1]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that makes the conversations sound, in order.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  Turns are taken by
    ``turn``, nulls first, and equal ones by role and text; a null role or text counts as one space.
    The result has a row per turn and per inserted turn: conv_id, edit (K keep, R rerole, D delete,
    I insert), role (the new one), text, and turn, old_role and fault of the turn as it was (null where
    inserted).  Blank turns and repeated ones are always deleted.  Empty tables give no rows.

    A task reads its conversations turn by turn.  Of one that is still open it keeps a digest of each
    turn, to know repeated ones, and the edits that later turns can still change.
    """
    kept = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = kept.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = T.StructType(
        [kept.schema["conv_id"], *[T.StructField(c, T.StringType()) for c in ("edit", "role", "text")]]
        + [kept.schema["turn"], *[T.StructField(c, T.StringType()) for c in ("old_role", "fault")]]
    )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, repair, seen = None, None, set()
        for batch in batches:
            rows: list[tuple] = []
            for conv, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv != own:
                    if repair:
                        rows += [(own, *e) for e in repair.edits(finished=True)]
                    own, repair, seen = conv, Repair(), set()
                digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                repair.add(Turn(turn, role, text, fault_of(text, digest in seen)))
                seen.add(digest)
                rows += [(own, *e) for e in repair.edits()]
            yield table(rows)
        if repair:
            yield table([(own, *e) for e in repair.edits(finished=True)])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        full = [(c, e, role, t.text if t else "", *((t.turn, t.role, t.fault) if t else (None,) * 3)) for c, e, role, t in rows]
        columns = zip(*full) if full else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=schema.names)

    plain = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [plain[f.dataType.simpleString()] for f in schema]
    return ordered.mapInArrow(edit, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired one.

    One row per distinct ``conv_id`` of ``conversations``: conv_id, gaps (turn numbers that are
    missing), blank, duplicate and truncated turns, illegal (neighbouring roles that may not follow each
    other), cost, audit (the edits' letters in order) and repaired_sha256 (of its ``role:text`` lines).
    Conversations without turns have zeros, an empty audit and the digest of the empty text.
    """
    edits = repair_conversations(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType(
        [edits.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts]]
        + [T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256")]
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the edits of a conversation lie together and in order, as they were made
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for own, group in groupby(rows, key=lambda row: row[0]):
            yield pa.RecordBatch.from_pylist([{"conv_id": own, **summary(group)}], schema=arrow)

    arrow = pa.schema(
        [("conv_id", pa.string() if schema["conv_id"].dataType == T.StringType() else pa.int64())]
        + [(c, pa.int64()) for c in counts]
        + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    reports = edits.mapInArrow(summarise, schema)
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    joined = ids.join(reports, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def summary(edits: Iterator[tuple]) -> dict[str, int | str]:
    """Figures of one conversation from its edits in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    lowest = highest = before = None
    numbers = illegal = cost = lines = 0
    audit: list[str] = []
    digest = hashlib.sha256()
    for _, edit, role, text, turn, old_role, fault in edits:
        audit.append(edit)
        cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                faults[fault] += 1
            if turn is not None and turn != highest:
                lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
            illegal += before is not None and before + old_role[:1] not in FOLLOWS
            before = old_role[:1]
        if edit != DELETE:
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return {"gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
