"""Conversation repair against a plain search over all edits. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lapidary.llm import conversations

RIGHT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every edit of (role, text, fault) turn by turn, cheapest first."""
    best = {"": (0, "", ())}  # by the last role kept
    for role, text, fault in turns:
        best = with_inserts(best)
        after = {}
        for last, (cost, audit, kept) in best.items():
            options = [(last, cost + 2, audit + "D", kept)]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                options += [(new[0], cost + more + price, audit + letter, (*kept, (new, text)))
                            for new, price, letter in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R"))
                            if new[:1] in tuple(RIGHT[last])]
            for state, *found in options:
                after[state] = min(after.get(state, tuple(found)), tuple(found))
        best = after
    best = with_inserts(best)
    return min(best[last] for last in ("", "a") if last in best)


def with_inserts(best):
    best = dict(best)
    for _ in range(3):
        for last, (cost, audit, kept) in list(best.items()):
            for role in ("user", "assistant"):
                if role[0] in RIGHT[last]:
                    found = cost + 5, audit + "I", (*kept, (role, ""))
                    best[role[0]] = min(best.get(role[0], found), found)
    return best


def expected_repair(rows):
    """(plan without conv_id, hash) for one conversation's (turn, role, text)."""
    rows = sorted(((turn is not None, turn or 0, role or "", text or "") for turn, role, text in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for known, turn, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, _, fault in turns]
    roles = [role[:1] for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, kept = cheapest(turns)
    repaired = "\n".join(f"{role}:{text}" for role, text in kept)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), repaired


def made_up_rows(conversation_count):
    rng = random.Random(11)
    texts = ["Hello.", "How are you?", "Fine!", "cut off", "", " \n", None, "Yes.", "No. ", "ends in é", "¿Qué?"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    rows = []
    for conv_id in range(conversation_count):
        n = rng.choice([1, 2, 3, 5, 8, 13])
        for turn in range(n):
            role = rng.choice(roles) if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
            rows.append((conv_id or None, rng.choice([turn, turn, turn * 2, None]), role, rng.choice(texts), "mine"))
    return rows


@pytest.mark.parametrize("stretch_bits", [9, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch_bits):
    monkeypatch.setattr(conversations, "STRETCH_BITS", stretch_bits)
    rows = made_up_rows(400)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mark string").repartition(5)
    plans, turns = conversations.repair_conversations(table)
    repaired, hashes = {}, {}
    for turn in sorted(turns.collect(), key=lambda turn: turn.step):
        repaired.setdefault(turn.conv_id, []).append(f"{turn.role}:{turn.text}")
        hashes[turn.conv_id] = turn.so_far_sha256
    found = {conv_id: (tuple(plan), "\n".join(repaired.get(conv_id, []))) for conv_id, *plan in plans.collect()}
    by_id = {}
    for conv_id, *row, _ in rows:
        by_id.setdefault(conv_id, []).append(row)
    assert found == {conv_id: expected_repair(row) for conv_id, row in by_id.items()}
    for conv_id, digest in hashes.items():
        assert digest == hashlib.sha256(found[conv_id][1].encode()).hexdigest()


def test_one_long_conversation(spark):
    rng = random.Random(2)
    roles = [("user", "assistant")[i % 2] if rng.random() < 0.97 else "system" for i in range(3000)]
    rows = [(7, i, role, f"Turn {i}{rng.choice(['.', '.', '.', ' and'])}") for i, role in enumerate(roles)]
    plans, turns = conversations.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    [plan] = plans.collect()
    expected, text = expected_repair([row[1:] for row in rows])
    assert tuple(plan)[1:] == expected
    kept = [turn.role[0] for turn in sorted(turns.collect(), key=lambda turn: turn.step)]
    assert re.fullmatch("(s?(ua)+)?", "".join(kept)) and len(kept) == text.count("\n") + 1


def test_no_conversations(spark):
    plans, turns = conversations.repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.collect() == [] and turns.collect() == []
