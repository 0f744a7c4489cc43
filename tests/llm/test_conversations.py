import hashlib
import itertools
import random
import re

import pytest

from quarry.llm.conversations import Repair, Turn, fault_of, repair_conversations, repair_report

# Made-up turns for the test, with every kind of fault.
TURNS = [("system", "Be kind."), ("user", "Why?"), ("assistant", "So."), ("user", "no end"), ("user", " \t"), ("", "Odd."), ("assistant", "Hm")]


def cheapest(turns):
    """Least (cost, audit, lines) over all edits, by trying every one of them."""
    best = None
    most = len(turns) + 2
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(inserts) > most:
            continue
        for edits in itertools.product("KRrD", repeat=len(turns)):
            cost, audit, lines = 0, "", []
            slots = []
            for place, n in enumerate(inserts):
                slots += [("I", None)] * n + ([(edits[place], turns[place])] if place < len(turns) else [])
            # an inserted turn takes the role that its place asks for
            for edit, turn in slots:
                if edit == "I":
                    lines.append(("assistant" if lines and lines[-1][0][:1] == "u" else "user", ""))
                    cost, audit = cost + 3, audit + "I"
                    continue
                role, text, fault = turn
                if edit == "D":
                    cost, audit = cost + 4, audit + "D"
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += 3 * (edit != "K") + 3 * (fault == "truncated")
                audit += edit.upper()
                lines.append((role if edit == "K" else {"R": "user", "r": "assistant"}[edit], text))
            else:
                # roles without an initial are never sound
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                    best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def with_faults(turns):
    return [(r, t, fault_of(t, (r, t) in turns[:n])) for n, (r, t) in enumerate(turns)]


def test_parser_finds_the_cheapest_edits():
    chance = random.Random(3)
    for n in [0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3] + [4] * 6:
        turns = with_faults([chance.choice(TURNS) for _ in range(n)])
        repair = Repair()
        for role, text, fault in turns:
            repair.add(Turn(0, role, text, fault))
        cost = min(repair.tops[t].cost for t in repair.tops if t in ("start", "exchanges"))
        edits = list(repair.edits(finished=True))
        lines = [(role, turn.text if turn else "") for edit, role, turn in edits if edit != "D"]
        assert ("".join(e[0] for e in edits), lines) == cheapest(turns)[1:], turns
        assert cheapest(turns)[0] <= cost


def test_long_conversations_are_handed_out_in_parts():
    chance = random.Random(4)
    turns = [Turn(n, *chance.choice(TURNS[1:3]), None) for n in range(3000)]
    parts, whole = Repair(), Repair()
    given = []
    for turn in turns:
        parts.add(turn)
        whole.add(turn)
        given += parts.edits()
    assert len(given) > 2000
    assert given + list(parts.edits(finished=True)) == list(whole.edits(finished=True))


def test_report_of_a_small_table(spark, documents):
    # Made-up conversations: sound, damaged, with null columns, and one without turns.
    rows = [
        (1, 0, "user", "Hi?", "x"), (1, 1, "assistant", "Yes.", "x"),
        (2, 0, "user", "One.", "x"), (2, 0, "user", "One.", "x"), (2, 3, "assistant", "cut", "x"),
        (3, None, None, None, None), (3, None, "user", "So!", None),
        (None, 5, "assistant", "Hm.", None),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string, edit string"
    turns = documents(rows, schema)
    ids = documents([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id bigint")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi?\nassistant:Yes.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", sha("user:One.\nassistant:cut")),
        3: (0, 1, 0, 0, 1, 7, "DKI", sha("user:So!\nassistant:")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Hm.")),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
    assert repair_report(turns.limit(0), ids).count() == 5


@pytest.mark.parametrize("text,repeated,fault", [("", True, "blank"), ("a. \n", False, None), ("a", False, "truncated"), ("a", True, "duplicate"), ("\xa0", False, "truncated")])
def test_faults(text, repeated, fault):
    assert fault_of(text, repeated) == fault
