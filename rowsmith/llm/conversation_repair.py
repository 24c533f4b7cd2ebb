"""Repair the order of roles in damaged conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. Each turn
is kept, given another role or deleted, and empty turns may be inserted. What matters of the turns so
far is one of four states, so a stretch of turns maps four costs to four costs. A long conversation is
halved again and again: costs carried forward from its start and backward from its end meet in the
middle, where they tell which states a cheapest repair passes through; then each half is repaired on its
own. Only a few cost vectors are held at a time. Of equally cheap repairs, the one whose list of edits
comes first in the alphabet is chosen.

The result holds one letter per turn of a conversation, so one task follows a whole conversation. It reads
the turns in order, keeps some twenty bytes of each and puts the texts aside in a file until the edits
are known.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # state after a turn whose role is chosen to fit
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1  # costs; the last one for each turn that stays cut short
NEVER = 1 << 40
AT_END = (0, 2 * INSERT, INSERT, 0)  # costs of ending in each state
SOUND, CUT, BAD = range(3)  # a turn's condition; bad ones must go
LEAF = 512  # turns that are repaired without being halved
HELD_BYTES = 8 << 20  # texts of a conversation kept in memory; more go to a file
ROWS_AT_ONCE = 10_000

Costs = tuple[int, int, int, int]
Turn = tuple[str, int]  # initial of the role, condition


def _edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: letter, cost and next state."""
    initial, condition = turn
    yield "D", DELETE, state
    if condition != BAD:
        if state in KEPT.get(initial, ()):
            yield "K", condition * TRUNCATED, KEPT[initial][state]
        yield "R", RENAME + condition * TRUNCATED, FOLLOWING[state]


def _even(costs: list[int]) -> tuple[int, Costs]:
    """The lowest of ``costs``, and how far each one lies above it."""
    low = min(costs)
    return low, tuple(c - low if c < NEVER else NEVER for c in costs)


@lru_cache(maxsize=100_000)
def before(turn: Turn, after: Costs) -> tuple[int, Costs]:
    """Costs from each state before a turn to the end, given those after it."""
    own = [min(cost + after[then] for _, cost, then in _edits(turn, state)) for state in range(4)]
    for _ in range(2):  # at most two turns are worth inserting at one place
        own = [min(own[s], INSERT + own[FOLLOWING[s]]) for s in range(4)]
    return _even(own)


@lru_cache(maxsize=100_000)
def behind(turn: Turn, so_far: Costs) -> tuple[int, Costs]:
    """Costs of reaching each state after a turn, given those before it."""
    costs, reached = list(so_far), [NEVER] * 4
    for _ in range(2):
        for s in range(4):
            costs[FOLLOWING[s]] = min(costs[FOLLOWING[s]], costs[s] + INSERT)
    for s in range(4):
        for _, cost, then in _edits(turn, s):
            reached[then] = min(reached[then], costs[s] + cost)
    return _even(reached)


@lru_cache(maxsize=100_000)
def choose(turn: Turn, after: Costs, state: int) -> tuple[str, int]:
    """First cheapest edits at a turn, insertions before it included, and the state behind it."""
    low, costs = before(turn, after)
    letters = ""
    while True:
        best = low + costs[state]
        options = [(letter, then) for letter, cost, then in _edits(turn, state) if cost + after[then] == best]
        if INSERT + costs[FOLLOWING[state]] == costs[state]:
            options.append(("I", FOLLOWING[state]))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


def repair(turns: Callable[[int], Turn], first: int, last: int, state: int = START, end: Costs = AT_END) -> tuple[list[str], int]:
    """Edits of the turns from ``first`` up to ``last``, starting in ``state``, and the state that they lead to.

    ``end`` holds the costs that follow in each state.
    """
    if last - first <= LEAF:
        after = [end]
        for i in range(last - 1, first, -1):
            after.append(before(turns(i), after[-1])[1])
        letters = []
        for i in range(first, last):
            found, state = choose(turns(i), after.pop(), state)
            letters.append(found)
        return letters, state
    middle = (first + last) // 2
    back, front = end, tuple(0 if s == state else NEVER for s in range(4))
    for i in range(last - 1, middle - 1, -1):
        back = before(turns(i), back)[1]
    for i in range(first, middle):
        front = behind(turns(i), front)[1]
    both = [a + b for a, b in zip(front, back)]
    crossing = tuple(b if total == min(both) else NEVER for b, total in zip(back, both))
    left, state = repair(turns, first, middle, state, crossing)
    right, state = repair(turns, middle, last, state, end)
    return left + right, state


class Conversation:
    """Turns of one conversation, added in order."""

    def __init__(self) -> None:
        self.initials, self.conditions, self.digests = [], bytearray(), bytearray()
        self.texts = SpooledTemporaryFile(max_size=HELD_BYTES)
        self.illegal = self.numbered = 0
        self.lowest = self.highest = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        initial, body = role[:1], text.strip(" \t\n\r\x0b\x0c")
        if self.initials and self.initials[-1] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.highest:
            self.lowest, self.highest, self.numbered = turn if self.lowest is None else self.lowest, turn, self.numbered + 1
        self.initials.append(initial)
        self.conditions.append(BAD if not body else SOUND if body[-1] in ".!?" else CUT)
        self.digests += hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
        pickle.dump((role, text), self.texts)

    def finish(self) -> dict:
        """Counts of faults, and the edits with their cost."""
        conditions = np.frombuffer(self.conditions, np.uint8).copy()
        blank = conditions == BAD
        repeated = np.ones(len(conditions), bool)
        repeated[np.unique(np.frombuffer(self.digests, "u8,u8"), return_index=True)[1]] = False
        repeated &= ~blank
        conditions[repeated] = BAD
        letters, state = repair(lambda i: (self.initials[i], int(conditions[i])), 0, len(conditions))
        audit = "".join(letters) + "I" * (AT_END[state] // INSERT)
        kept = np.array([found[-1] != "D" for found in letters], bool)
        cost = DELETE * audit.count("D") + INSERT * audit.count("I") + RENAME * audit.count("R") + TRUNCATED * int((conditions[kept] == CUT).sum())
        gaps = self.highest - self.lowest + 1 - self.numbered if self.numbered else 0
        return {"gaps": gaps, "blank": int(blank.sum()), "duplicate": int(repeated.sum()), "truncated": int((conditions == CUT).sum()),
                "illegal": self.illegal, "cost": cost, "audit": audit}

    def repaired(self, audit: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn after the repair."""
        self.texts.seek(0)
        state = START
        for letter in audit:
            role, text = ("", "") if letter == "I" else pickle.load(self.texts)
            if letter == "D":
                continue
            state = KEPT[role[0]][state] if letter == "K" else FOLLOWING[state]
            yield letter, role if letter == "K" else NAMES[state], text


def _followed(turns: DataFrame, result: Callable[[object, Conversation], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``result`` makes of every conversation: its id, then columns of ``schema``."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(column.split()[0] for column in schema.split(", "))]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None  # of the ids, which may all be null

        def rows() -> Iterator[tuple]:
            nonlocal kind
            conv_id, open_one = None, None
            for batch in batches:
                kind = batch.column(0).type
                for this, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                    if open_one is None or this != conv_id:
                        if open_one is not None:
                            yield from result(conv_id, open_one)
                            open_one.texts.close()
                        conv_id, open_one = this, Conversation()
                    open_one.add(*turn)
            if open_one is not None:
                yield from result(conv_id, open_one)
                open_one.texts.close()

        found = rows()
        while held := list(islice(found, ROWS_AT_ONCE)):
            ids, *columns = zip(*held)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], names)

    missing = F.lit(" ")
    named = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", missing).alias("role"),
                         F.coalesce("text", missing).alias("text"))
    ordered = named.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(follow, f"conv_id {id_type}, {schema}")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``conv_id``, ``place`` (from 1), ``edit``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` and is taken by ``turn``, null first, then by role
    and text. A null role or text counts as one space, a null ``conv_id`` as a conversation of its own.
    Blank turns and repeats of an earlier role and text go. ``edit`` is K for a kept turn, R for one with
    another role and I for an inserted one. A conversation that loses all its turns has no rows.
    """
    def result(conv_id: object, one: Conversation) -> Iterator[tuple]:
        for place, row in enumerate(one.repaired(one.finish()["audit"]), 1):
            yield conv_id, place, *row

    return _followed(turns, result, "place long, edit string, role string, text string")


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (see ``repaired_turns``): its faults, its repair and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours whose roles do not follow each other. ``audit`` lists the edits (D:
    deleted) and ``cost`` is their price. ``repaired_sha256`` is the hash of lines ``role:text``.
    """
    def result(conv_id: object, one: Conversation) -> Iterator[tuple]:
        found, digest = one.finish(), hashlib.sha256()
        for i, (_, role, text) in enumerate(one.repaired(found["audit"])):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv_id, *found.values(), digest.hexdigest()

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _followed(turns, result, f"{counts}, audit string, repaired_sha256 string")
