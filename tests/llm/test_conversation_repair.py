"""Conversation repair against a search over all repairs; all messages are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from trailcover.llm import conversation_repair
from trailcover.llm.conversation_repair import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, edits, repaired lines) over all edits, and the faults of the rows."""
    seen, faults = set(), []
    for _, role, text in rows:
        trimmed = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not trimmed else "duplicate" if (role, text) in seen else
                      None if trimmed[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(todo)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, lines, faults
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(todo, (cost + 5, edits + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(todo, (cost + 2, edits + "D", i + 1, last, lines))
            if faults[i] in (None, "truncated"):
                more = 5 if faults[i] else 0
                for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    if new[:1] and new[:1] in follows[last]:
                        heapq.heappush(todo, (cost + more + (edit == "R"), edits + edit, i + 1, new[0], (*lines, f"{new}:{text}")))


def test_repairs_equal_exhaustive_search(spark):
    draw = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "a.", "b.", "c.", "d.", "e."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    rows = []
    for conv in range(1500):
        n = draw.choice([1, 2, 3, 5, 8, 13])
        turns = sorted(draw.sample(range(20), n))
        rows += [(conv, t, draw.choice(roles), draw.choice(texts)) for t in turns]
    shuffled = draw.sample(rows, len(rows))
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(shuffled, SCHEMA))).collect()}
    assert len(found) == 1500
    for conv in found:
        own = [r[1:] for r in rows if r[0] == conv]
        cost, edits, lines, faults = cheapest(own)
        r = found[conv]
        assert (r.cost, r.audit) == (cost, edits), own
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == own[-1][0] - own[0][0] + 1 - len(own)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_nulls_repeats_and_extra_columns(spark):
    rows = [(1, None, None, None, 0), (1, 1, "user", "Hi.", 0), (1, 1, "user", "Hi.", 0), (1, 4, "assistant", "Yes.", 0),
            (None, None, "user", "Who?", 0)]
    table = spark.createDataFrame(rows, f"{SCHEMA}, edit int")
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(table)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (2, 1, 1, "DKDK")
    assert (found[None].gaps, found[None].audit, found[None].cost) == (0, "D", 2)
    assert summarise_repairs(repair_conversations(table.limit(0))).count() == 0


def test_only_undecided_messages_are_held():
    out = []
    search = conversation_repair.Repair(out)
    for i in range(10_000):
        search.add(i, "user" if i % 2 == 0 or i % 7 == 0 else "assistant", f"{i}.", None)
        assert len(out) > i - 40
    search.finish()
    assert len(out) == 10_000


@pytest.mark.parametrize("edits", ["K", "DDK"])
def test_very_long_message(spark, edits):
    text = "word " * 400_000 + "."
    rows = [(1, i, "user", "" if e == "D" else text) for i, e in enumerate(edits)] + [(1, 9, "assistant", "Yes.")]
    found = summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert found.audit == edits + "K"
    assert found.repaired_sha256 == hashlib.sha256(f"user:{text}\nassistant:Yes.".encode()).hexdigest()
