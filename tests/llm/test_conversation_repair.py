"""Repairs are the cheapest ones, checked against a search over all edits of small conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from cgmspark.llm import conversation_repair
from cgmspark.llm.conversation_repair import Conversation, repair_conversations, repair_summary

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Edit letters by searching all sequences in order of cost, then letters; ``turns`` holds initials and faults."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(turns) and LEGAL.fullmatch(roles):
            return cost, edits
        if not LEGAL.fullmatch(roles) and not LEGAL.fullmatch(roles + "a") and not LEGAL.fullmatch(roles + "ua"):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", i, roles + role))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + extra, edits + "K", i + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, roles + role))


def edits_of(turns):
    own, rows = Conversation(1), []
    for initial, fault in turns:
        rows += own.add({"role": initial, "text": "x", "turn": 0, "fault": fault})
    return rows + own.finish()


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_equals_a_search_over_all_edits(stretch, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(400):
        turns = [(rng.choice("suuuaaa?"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(1, 8))]
        rows = edits_of(turns)
        assert (sum(r["cost"] for r in rows), "".join(r["edit"] for r in rows)) == cheapest(turns), turns
        assert LEGAL.fullmatch("".join(r["role"][:1] for r in rows if r["edit"] != "D"))


def test_long_conversations_are_settled_on_the_way():
    own, held, edits = Conversation(1), 0, ""
    for i in range(20_000):
        role = "ua"[i % 2] if i != 9_999 else "u"
        edits += "".join(r["edit"] for r in own.add({"role": role, "text": "x", "turn": i, "fault": None}))
        held = max(held, sum(len(turns) for turns, _ in own.pending))
    edits += "".join(r["edit"] for r in own.finish())
    assert len(edits) == 20_000 and edits.count("R") == 1 and held <= 4 * conversation_repair.STRETCH


# An invented chat with a repeated turn, a cut answer, blanks, missing values and missing turn numbers.
CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 5, "assistant", "Well \t"),
    (1, 6, "assistant", " \n"), (1, None, None, None), (2, None, "user", "One."), (3, 4, "tool", None), (None, 1, "user", "Lost."),
]


def test_summary_by_hand(spark):
    rows = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string").withColumnRenamed("x", "y")
    edits = repair_conversations(rows)
    out = {r["conv_id"]: r.asDict() for r in repair_summary(edits).collect()}
    assert set(out) == {1, 2, 3}
    text = "system:Be kind.\nuser:Hello?\nassistant:Well \t"
    assert out[1] == {
        "conv_id": 1, "gaps": 3, "blank": 2, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 3 + 3 + 1 + 3,
        "audit": "DKKDKD", "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }
    assert (out[2]["audit"], out[2]["cost"], out[2]["gaps"]) == ("KI", 2, 0)
    assert (out[3]["audit"], out[3]["repaired_sha256"]) == ("D", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, edit string")
    assert repair_summary(repair_conversations(empty)).count() == 0
