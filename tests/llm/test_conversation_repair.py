"""Conversation repair against a search of all edits. All turns are made up."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from orderlake.llm import conversation_repair
from orderlake.llm.conversation_repair import apply_repairs, parse_turns, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edits string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """The cheapest edits of (role, fault) turns by trying every edit at every turn."""
    @lru_cache(maxsize=None)
    def rest(at, last, inserted):
        options = []
        if at == len(turns) and last in ("", "a"):
            options.append((0, ""))
        if inserted < 3:
            options += [(3, "I", at, role, inserted + 1) for role in FOLLOWS[last] if role != "s"]
        if at < len(turns):
            role, fault = turns[at]
            options.append((4, "D", at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(extra, "K", at + 1, role, 0)] * (role != "" and role in FOLLOWS[last])
                options += [(extra + 3, "R", at + 1, to, 0) for to in FOLLOWS[last] if to != "s"]
        found = []
        for cost, edit, *then in options:
            if then:
                more = rest(*then)
                if more:
                    found.append((cost + more[0], edit + more[1]))
            else:
                found.append((cost, edit))
        return min(found, default=None)

    return rest(0, "", 0)


def solved(turns):
    cell = parse_turns(turns)
    return min(cell[("", q)] for q in ("", "a") if ("", q) in cell)


def test_parse_equals_trying_all_edits():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [(rng.choice("ssuuuaaa t"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 12))]
        assert solved(turns) == cheapest(tuple(turns)), turns


def expected(rows):
    """Report of one conversation from its rows, with plain Python."""
    rows = sorted((( t is not None, t or 0), r or " ", " " if x is None else x) for t, r, x in rows)
    seen, turns = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\r\x0b\x0c")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, edits = cheapest(tuple(turns))
    numbers = {n for (known, n), _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines, left, last = [], list(rows), ""
    for edit in edits:
        to = "assistant" if last == "u" else "user"
        if edit == "I":
            lines.append(f"{to}:")
        else:
            _, role, text = left.pop(0)
            if edit == "D":
                continue
            to = role if edit == "K" else to
            lines.append(f"{to}:{text}")
        last = to[0]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    faults = [sum(f == name for _, f in turns) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", None, "Well. \n", "ends in nbsp. "]
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool"]
    found = {
        conv: [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
        for conv in [None, *range(60)]
    }
    found[100] = [(i, ("user", "assistant")[i % 2], f"Turn {i % 90}.") for i in range(120)]
    found[101] = [(0, "user", "word " * 300_000), (1, "assistant", "Yes.")]
    return found


@pytest.mark.parametrize("span", [8192, 7])
def test_report_equals_plain_python(spark, conversations, span, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPAN", span)
    rows = [(conv, *turn, "x") for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    report = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {c: expected(turns) for c, turns in conversations.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == 0
    assert apply_repairs(none, none).count() == 0
