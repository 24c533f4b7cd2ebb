"""Conversation repair against a plain search for the cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from rowsmith.llm import conversation_repair as repair_of
from rowsmith.llm.conversation_repair import conversation_audits, repaired_turns

SCHEMA = "conv_id string, turn long, role string, text string, place string, audit string"
MOVES = {"": "u", "s": "u", "u": "a", "a": "u"}  # role that a new turn takes after the last one


def cheapest(turns):
    """(cost, edits) of the cheapest repair, built from the end; ``turns`` are (initial, cut, bad)."""
    fits = lambda last, role: role and (role == MOVES[last] or (last == "" and role == "s"))
    inserts = lambda best: {s: min([best[s]] + [(2 + best[MOVES[s]][0], "I" + best[MOVES[s]][1])]) for s in MOVES}
    best = {"": (0, ""), "a": (0, ""), "s": (99, ""), "u": (99, "")}
    best = inserts(inserts(best))
    for role, cut, bad in reversed(turns):
        now = {}
        for last in MOVES:
            options = [(3 + best[last][0], "D" + best[last][1])]
            if not bad:
                if fits(last, role):
                    options.append((cut + best[role][0], "K" + best[role][1]))
                options.append((2 + cut + best[MOVES[last]][0], "R" + best[MOVES[last]][1]))
            now[last] = min(options)
        best = inserts(inserts(now))
    return best[""]


def expected(rows):
    """The audit of one conversation's (turn, role, text), worked out plainly."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit = cheapest([(r[:1], f == "truncated", f in ("blank", "duplicate")) for (_, r, _), f in zip(rows, faults)])
    lines, last, left = [], "", list(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else left.pop(0)[1:]
        if letter != "D":
            role = role if letter == "K" else {"u": "user", "a": "assistant"}[MOVES[last]]
            lines.append(f"{role}:{text}")
            last = role[0]
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(seed, count, longest):
    rng = random.Random(seed)
    texts = [None, "", " \n", "Yes.", "No!", "Is it? ", "It was cut", "a. b", "日本", *(f"Answer {i}." for i in range(longest))]
    made = {}
    for i in range(count):
        made[f"c{i}"] = [(rng.choice([None, *range(longest + 3)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                          rng.choice(texts)) for _ in range(rng.randrange(1, longest + 1))]
    return made


@pytest.mark.parametrize("leaf", [1, 512])
def test_repairs_are_the_cheapest_and_first_in_order(monkeypatch, leaf):
    monkeypatch.setattr(repair_of, "LEAF", leaf)
    kinds = [(r, c) for r in ("s", "u", "a", "x", "") for c in (repair_of.SOUND, repair_of.CUT, repair_of.BAD)]
    rng = random.Random(3)
    for _ in range(3000):
        turns = [rng.choice(kinds) for _ in range(rng.randrange(12))]
        letters, state = repair_of.repair(turns.__getitem__, 0, len(turns))
        audit = "".join(letters) + "I" * (repair_of.AT_END[state] // 2)
        assert audit == cheapest([(r, c == repair_of.CUT, c == repair_of.BAD) for r, c in turns])[1]


def test_audits_equal_a_plain_search(spark):
    made = conversations(1, 150, 9) | {"long": conversations(2, 1, 900)["c0"] * 3, None: [(1, "user", "Hello."), (2, "assistant", "Hi.")]}
    rows = [(conv, *row, "x", "y") for conv, turns in made.items() for row in turns]
    random.Random(4).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in conversation_audits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {conv: expected(turns) for conv, turns in made.items()}


def test_repaired_turns_follow_each_other(spark):
    rows = [("a", 1, "user", "Hello.", "", ""), ("a", 2, "user", "Are you there?", "", ""), ("a", 3, "assistant", "Yes.", "", ""), ("b", 1, "user", " ", "", "")]
    got = sorted(map(tuple, repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [("a", 1, "K", "user", "Hello."), ("a", 2, "I", "assistant", ""), ("a", 3, "K", "user", "Are you there?"), ("a", 4, "K", "assistant", "Yes.")]


def test_texts_beyond_memory_and_empty_tables(spark):
    rows = [("a", i, "assistant" if i % 2 else "user", f"{i} " + "word " * 400_000 + ".", "", "") for i in range(6)]
    (got,) = conversation_audits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert got.audit == "K" * 6 and got.repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows).encode()).hexdigest()
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_audits(empty).collect() == repaired_turns(empty).collect() == []
