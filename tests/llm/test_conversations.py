"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from logwarden.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _faults(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, faults = set(), []
    for role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        repeated = (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if not words else "duplicate" if repeated else None if words[-1] in ".!?" else "truncated")
    return faults


def _cheapest(rows: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Cost, audit and turns, by going through the rows with every way that is the best to its end so far."""

    def follow(initials: str) -> str:
        return "user" if initials[-1:] in ("", "s", "a") else "assistant"

    def settle(ways):
        best = {}
        for cost, audit, initials, turns in ways:
            key = (len(initials) > 0, initials[-1:])
            best[key] = min(best.get(key, (cost, audit, initials, turns)), (cost, audit, initials, turns))
        return list(best.values())

    def insert(ways):
        for _ in range(3):
            more = [(c + 2, a + "I", i + follow(i)[0], t + [f"{follow(i)}:"]) for c, a, i, t in ways]
            ways = settle(ways + more)
        return ways

    ways = [(0, "", "", [])]
    for (role, text), fault in zip(rows, faults):
        after = []
        for cost, audit, initials, turns in insert(ways):
            after.append((cost + 3, audit + "D", initials, turns))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            new = follow(initials)
            after.append((cost + 2, audit + "R", initials + new[0], turns + [f"{new}:{text}"]))
            if role[:1] == new[0] or (role[:1] == "s" and not initials):
                after.append((cost, audit + "K", initials + role[0], turns + [f"{role}:{text}"]))
        ways = settle(after)
    whole = [w for w in insert(ways) if re.fullmatch("(s?(ua)+)?", w[2])]
    cost, audit, _, turns = min(whole)
    return cost, audit, turns


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!\n", "cut off", "", " \t", "Why?", "and so", None, "Good. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "User", ""]
    rows = []
    for conv in [*range(60), None]:
        for _ in range(rng.choice([1, 2, 3, 6, 9, 15])):
            turn = rng.choice([None, *range(12)])
            text = rng.choice(texts)
            rows.append((conv, turn, rng.choice(roles), text and text + rng.choice(["", " So.", "x"]), "mine"))
    return rows


def _expected(rows: list[tuple]) -> dict:
    by_conversation: dict = {}
    for conv, turn, role, text, _ in rows:
        order = (turn is not None, turn or 0)
        by_conversation.setdefault(conv, []).append((order, " " if role is None else role, " " if text is None else text))
    expected = {}
    for conv, own in by_conversation.items():
        own.sort()
        turns = [(role, text) for _, role, text in own]
        numbers = {order[1] for order, _, _ in own if order[0]}
        faults = _faults(turns)
        cost, audit, left = _cheapest(turns, faults)
        pairs = [(a[0] or " ")[0] + (b[0] or " ")[0] for a, b in zip(turns, turns[1:])]
        expected[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs),
            cost,
            audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest(),
        )
    return expected


# stretches of two rows join many paths; 128 rows hold nearly every conversation here
@pytest.mark.parametrize("stretch_rows", [2, 5, 128])
def test_repairs_equal_a_plain_search(spark, monkeypatch, stretch_rows):
    monkeypatch.setattr(conversations, "STRETCH_ROWS", stretch_rows)
    rows = _rows(stretch_rows)
    placed = conversations.place_turns(spark.createDataFrame(rows, SCHEMA))
    report, turns = conversations.repair(placed)
    digests = {r["conversation"]: r["sha256"] for r in conversations.conversation_digests(turns).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    nothing = hashlib.sha256().hexdigest()
    got = {r["conv_id"]: (*(r[n] for n in names), digests.get(r["conversation"], nothing)) for r in report.collect()}
    assert got == _expected(rows)


def test_no_conversations(spark):
    report, turns = conversations.repair(conversations.place_turns(spark.createDataFrame([], SCHEMA)))
    assert report.count() == turns.count() == conversations.conversation_digests(turns).count() == 0


@pytest.mark.parametrize(
    "symbols, expected",
    [("", (0, "")), ("ua", (0, "KK")), ("sua", (0, "KKK")), ("u", (2, "KI")), ("uu", (2, "KR")), ("a", (2, "IK")), ("-", (3, "D"))]
    + [("U", (3, "D")), ("?a", (2, "RK")), ("s", (3, "D")), ("su", (2, "KKI"))],
)
def test_cheapest_edits_of_whole_conversations(symbols, expected):
    assert conversations.cheapest_edits(symbols, 0, (0, 3), True) == expected
