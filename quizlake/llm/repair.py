"""Cheapest repair of damaged conversations.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted until that holds.
Iterative-deepening A* looks for the edits: a depth-first search tries edits in the order
of their initials and gives up where the cost so far plus an estimate of the rest passes a
bound; the bound then rises to the least cost that passed it. Places that failed are
remembered with the budget they failed with. The first path that reaches the end is the
answer: no edits are cheaper, and of equally cheap ones none come before it in the alphabet.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.workers import ship_package
from quizlake.session import cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The initial of the role that comes next, after nothing, a system, a user and an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Bytes of one conversation that a task holds in memory; the rest goes to its scratch file.
ROOM = 32 << 20
BATCH_CHARS = 4_000_000


def estimates(turns: str) -> list[dict[str, int]]:
    """For each position and role before it, a least cost of the rest: exact but that any turn may be the last."""
    rest = [dict.fromkeys(NEXT, 0)]
    for turn in reversed(turns):
        after = rest[-1]
        here = {state: min([after[state] + DELETE, *(cost + after[to] for _, cost, to in edits(turn, state))]) for state in NEXT}
        for _ in NEXT:  # turns may be inserted before this one
            here = {state: min(cost, INSERT + here[NEXT[state]]) for state, cost in here.items()}
        rest.append(here)
    return rest[::-1]


def edits(turn: str, state: str) -> list[tuple[str, int, str]]:
    """Keep and rerole, where allowed: initial, cost and the role that the turn then has.

    ``turn`` is the initial of its role, upper-case if its text is truncated, or ``-`` if it must go.
    """
    if turn == "-":
        return []
    cost, role = (TRUNCATED if turn.isupper() else 0), turn.lower()
    keep = [("K", cost, role)] if role == NEXT[state] or (role == "s" and state == "") else []
    return [*keep, ("R", cost + REROLE, NEXT[state])]


@lru_cache(maxsize=50_000)  # short conversations fail in few ways
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits: D delete, I insert, K keep, R rerole.

    ``turns`` has one character a turn, as in :func:`edits`.
    """
    rest = estimates(turns)
    bound = rest[0][""]
    while True:
        failed: dict[tuple[int, str], int] = {}
        higher = None
        # A frame: position, role before it, budget left and the edits not yet tried, last one first.
        path: list[str] = []
        frames = [(0, "", bound, None)]
        while frames:
            at, state, budget, todo = frames.pop()
            if todo is None:
                if at == len(turns) and state in ("", "a"):
                    return bound - budget, "".join(path)
                if failed.get((at, state), -1) >= budget:
                    if path:
                        path.pop()
                    continue
                todo = [("I", INSERT, NEXT[state], at)]
                if at < len(turns):
                    todo = [("D", DELETE, state, at + 1), *todo, *[(*e, at + 1) for e in edits(turns[at], state)]]
                todo = todo[::-1]
            while todo:
                initial, cost, to, then = todo.pop()
                left = budget - cost
                if left >= rest[then][to]:
                    frames += [(at, state, budget, todo), (then, to, left, None)]
                    path.append(initial)
                    break
                over = bound - left + rest[then][to]
                higher = over if higher is None else min(higher, over)
            else:
                failed[at, state] = max(budget, failed.get((at, state), -1))
                if path:
                    path.pop()
        bound = higher


class Conversation:
    """The turns of one conversation; long ones are kept in a scratch file of the task."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.texts = tempfile.SpooledTemporaryFile(ROOM)
        self.seen: set[bytes] = set()
        self.turns, self.initials = bytearray(), []
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next turn; its first fault counts."""
        pickle.dump((role, text), self.texts)
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        self.initials.append(role[:1])
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        digest = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}")
        code = role[0] if role[:1] in ("s", "u", "a") else "x"
        if not end:
            self.blank, code = self.blank + 1, "-"
        elif digest in self.seen:
            self.duplicate, code = self.duplicate + 1, "-"
        elif end not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self.seen.add(digest)
        self.turns += code.encode()

    def rows(self) -> Iterator[tuple]:
        """The report, then the repaired turns."""
        cost, audit = cheapest_edits(self.turns.decode())
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(self.initials))
        yield (self.conv_id, None, None, None, None, gaps, self.blank, self.duplicate, self.truncated, illegal, cost, audit)
        self.texts.seek(0)
        position, state = 0, ""
        with self.texts:
            for edit in audit:
                role, text = ("", "") if edit == "I" else pickle.load(self.texts)
                if edit != "D":
                    role = role if edit == "K" else ROLES[NEXT[state]]
                    yield (self.conv_id, position, edit, role, text, *[None] * 7)
                    position, state = position + 1, role[0]


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and its repaired turns.

    ``turns`` holds conv_id, turn, role and text. A turn without text but white space is blank, one whose role
    and text an earlier one has is a duplicate; both have to go. One that doesn't end in ``.``, ``!`` or ``?`` is
    truncated, which costs unless it goes. Report: conv_id, gaps (numbers missing between the first and last
    turn), blank, duplicate, truncated, illegal (neighbours that can't follow each other), cost and audit (the
    edits' initials). Repaired turns: conv_id, position from 0, edit, role, text; they lie together and in order.

    Turns are ordered by turn, null first, then by role and text. A null role or text counts as empty. Rows
    without conv_id are a conversation of their own. Conversations without rows have no report.
    """
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
        current = None
        for batch in batches:
            for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current
                    current = Conversation(conv_id)
                current.add(*turn)
        if current:
            yield current

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conversation in conversations(batches):
            for row in conversation.rows():
                rows.append(row)
                size += len(row[4] or "") + 100
                if size > BATCH_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    report = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string()), *[(name, pa.int64()) for name in report], ("audit", pa.string())])
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    found = cut_lineage(rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
                        .mapInArrow(run, "conv_id long, position long, edit string, role string, text string, "
                                    + ", ".join(f"{name} long" for name in report) + ", audit string"))
    return (found.where("position IS NULL").select("conv_id", *report, "audit"),
            found.where("position IS NOT NULL").select("conv_id", "position", "edit", "role", "text"))
