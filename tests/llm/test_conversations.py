"""Prefix tries and repaired conversations against plain versions."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from quizlake.llm import repair
from quizlake.llm.digests import joined_digests

import brute_force as plain

SCHEMA = "conv_id long, turn long, role string, text string"


def chats(seed: int) -> list[tuple]:
    """Made-up conversations that share openings; turns may lack a number, role or text."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(1000), 120):
        for turn in range(rng.choice([1, 1, 2, 3, 4, 9])):
            text = rng.choice(["a b", "a  b\n", "c", "", None, "long " * 50])
            rows.append((conv, turn or None, rng.choice(["user", "assistant", None]), text))
    return rows


def trie(rows: list[tuple], ids: list[int]) -> list[tuple]:
    """Every node's figures, computed from the lists of members."""
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        turns[conv].append((role or "", text or ""))
    paths = {conv: tuple(turns[conv]) for conv in ids}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) == len(p) + 1 for q in below)]
        saved = sum((len(members[p]) - 1) * len(plain.WORD.findall(p[-1][1])) for p in below if p)
        found.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below), len(leaves), saved,
                      ",".join(str(c) for c in sorted(convs) if paths[c] == path)))
    return found


def test_digests_are_those_of_the_joined_texts(spark):
    rows = [(k, i, f"{k}-{i}" * (i % 7)) for k in (b"a", b"b", b"hot") for i in range(3 if k != b"hot" else 5000)]
    got = {bytes(r.key): r.sha256 for r in
           joined_digests(spark.createDataFrame(rows, "key binary, position long, text string").repartition(7), ", ").collect()}
    assert got == {k: plain.sha(", ".join(t for key, _, t in rows if key == k)) for k in (b"a", b"b", b"hot")}


def cheapest(turns: str) -> tuple[int, str]:
    """Least cost, then least initials, by trying edits in that order."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(waiting)
        if at == len(turns) and state in ("", "a"):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        then = "a" if state == "u" else "u"
        heapq.heappush(waiting, (cost + 3, audit + "I", at, then))
        if at < len(turns):
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, state))
            if turns[at] != "-":
                cut = 3 * turns[at].isupper()
                heapq.heappush(waiting, (cost + cut + 3, audit + "R", at + 1, then))
                if turns[at].lower() == then or (turns[at].lower() == "s" and not state):
                    heapq.heappush(waiting, (cost + cut, audit + "K", at + 1, turns[at].lower()))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(4000):
        turns = "".join(rng.choices("suaSUAx-", [2, 6, 6, 1, 2, 2, 1, 2], k=rng.randrange(14)))
        assert repair.cheapest_edits(turns) == cheapest(turns), turns


def test_long_conversations_are_repaired(spark):
    rng = random.Random(6)
    turns = "".join(rng.choices(["ua", "u", "a", "U", "-"], [20, 1, 1, 1, 1], k=20_000))
    assert repair.cheapest_edits(turns) == cheapest(turns)


MADE_UP = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And"),
           (1, 5, "user", " \n"), (2, None, None, None), (None, 3, "user", "Alone?"), (3, 1, "system", "Be brief."),
           (3, 2, "assistant", "Yes!")]


def test_repaired_turns_and_report(spark):
    report, turns = repair.repaired(spark.createDataFrame(MADE_UP, SCHEMA))
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 1, 1, 1, 2, 12, "KKDDD"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 0, 0, 0, 1, 3, "KIK")}
    assert {tuple(r) for r in turns.collect()} == {
        (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello."), (None, 0, "K", "user", "Alone?"),
        (None, 1, "I", "assistant", ""), (3, 0, "K", "system", "Be brief."), (3, 1, "I", "user", ""), (3, 2, "K", "assistant", "Yes!")}
    assert repair.repaired(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_scratch_file_changes_nothing(monkeypatch):
    def rows() -> list[tuple]:
        conversation = repair.Conversation(1)
        for _, *turn in MADE_UP[:5] * 3:
            conversation.add(*turn)
        return list(conversation.rows())

    in_memory = rows()
    monkeypatch.setattr(repair, "ROOM", 10)
    assert rows() == in_memory
