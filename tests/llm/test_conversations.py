"""Conversation repair on made-up turns against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from eventlens.llm import conversations
from eventlens.llm.conversations import Parse

SCHEMA = "conv_id long, turn long, role string, text string, digest string, edits string"


def cheapest(turns: list[tuple[str, str, str, str]]) -> tuple[int, str, list[str]]:
    """The first result of a search by (cost, edits) over turns (initial, fault, role, text), with the repaired lines."""
    grammar = re.compile(r"(s?(ua)+)?")
    waiting, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, at, roles, lines = heappop(waiting)
        if at == len(turns) and grammar.fullmatch(roles):
            return cost, edits, lines
        state = at, roles[-1:], len(roles) > 0
        if state in seen:
            continue
        seen.add(state)
        nexts = [r for r in "sua" if re.fullmatch(r"s?(ua)*u?", roles + r)]
        names = {"u": "user", "a": "assistant"}
        for r in nexts:
            if r != "s":
                heappush(waiting, (cost + 5, edits + "I", at, roles + r, [*lines, f"{names[r]}:"]))
        if at < len(turns):
            initial, fault, role, text = turns[at]
            heappush(waiting, (cost + 2, edits + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                for r in nexts:
                    if r == initial:
                        heappush(waiting, (more, edits + "K", at + 1, roles + r, [*lines, f"{role}:{text}"]))
                    if r != "s":
                        heappush(waiting, (more + 1, edits + "R", at + 1, roles + r, [*lines, f"{names[r]}:{text}"]))


def test_parse_finds_the_cheapest_edits():
    rng = random.Random(4)
    for _ in range(3000):
        turns = [(rng.choice("suaax "), rng.choice(["", "", "", "truncated", "blank", "duplicate"]), "r", "t") for _ in range(rng.randrange(12))]
        parse = Parse()
        for initial, fault, *_ in turns:
            parse.read(initial, fault)
        assert parse.result() == cheapest(turns)[:2], turns


def test_steps_stay_few():
    conversations.step.cache_clear()
    parse, rng = Parse(), random.Random(1)
    for _ in range(100_000):
        parse.read(rng.choice("sua "), rng.choice(["", "blank", "truncated"]))
    assert len(parse.result()[1]) >= 100_000 and conversations.step.cache_info().currsize < 10_000


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up conversations with odd turns."""
    talk = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (1, "user", "Hi!"), (1, "user", "Hi!"), (5, "assistant", "It ends ab")],
        3: [(None, "user", None), (None, None, "Who?"), (3, "", "x."), (4, "tool", " . \n")],
        4: [(7, "assistant", ""), (9, "assistant", " \t\n")],
        5: [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(300)],
        6: [(0, "user", "long " * 50_000 + "?"), (0, "user", "long " * 50_000 + "!")],
        None: [(0, "user", "No id?"), (1, "assistant", "None.")],
    }
    return [(c, *t, "d", "e") for c, turns in talk.items() for t in turns]


def test_conversations_are_repaired(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = conversations.faults(turns)
    report = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    fixed = conversations.repaired(turns, found)
    sha = {r["conv_id"]: r["sha256"] for r in conversations.digests(fixed).collect()}
    lines: dict = {}
    for r in sorted(fixed.collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")

    for conv_id in {r[0] for r in rows}:
        own = sorted(((t, r or " " * (r is None), x or " " * (x is None)) for c, t, r, x, *_ in rows if c == conv_id), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        seen, judged = set(), []
        for _, role, text in own:
            said = text.rstrip(" \t\n\v\f\r")
            judged.append((role[:1], "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "", role, text))
            seen.add((role, text))
        numbers = {t for t, *_ in own if t is not None}
        cost, edits, expected = cheapest(judged)
        count = lambda fault: sum(j[1] == fault for j in judged)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert report[conv_id] == (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, edits), conv_id
        assert lines.get(conv_id, []) == expected
        assert sha.get(conv_id) == (hashlib.sha256("\n".join(expected).encode()).hexdigest() if expected else None)


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    found = conversations.faults(nothing)
    assert found.count() == conversations.repaired(nothing, found).count() == 0
