"""Conversation repairs against an exhaustive search. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from paramjoin.llm import conversation_repair as repair

COLUMNS = "conv_id bigint, turn bigint, role string, text string, conv string, at string"


def by_search(messages):
    """Cost, letters and repaired lines: the first complete repair in order of cost and letters."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, letters, i, roles, lines = heapq.heappop(queue)
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        new = [("user", "u"), ("assistant", "a")]
        for role, initial in new:
            heapq.heappush(queue, (cost + 3, letters + "I", i, roles + initial, (*lines, f"{role}:")))
        if i < len(messages):
            role, text, fault = messages[i]
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, roles, lines))
            if fault in (None, "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, letters + "K", i + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for other, initial in new:
                    heapq.heappush(queue, (cost + 3 + extra, letters + "R", i + 1, roles + initial, (*lines, f"{other}:{text}")))


def with_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def chat(seed, n):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool", "undo"]
    return [(pick.choice(roles), pick.choice(["One.", "Two?", "Three!\n", "four", "", " \t", "é."]) + pick.choice(["", str(i) + "."])) for i in range(n)]


@pytest.mark.parametrize("seed", range(60))
def test_repairs_are_the_cheapest_and_first(seed):
    rows = with_faults(chat(seed, seed % 7))
    cost, letters, lines = by_search(rows)
    assert repair.cheapest([(role[:1], fault) for role, _, fault in rows])[:2] == (cost, letters)
    assert "\n".join(repair.repaired([r[:2] for r in rows], letters)) == lines


def test_long_conversations_stay_quick():
    rows = with_faults(chat(1, 2000))
    cost, letters, _ = repair.cheapest([(role[:1], fault) for role, _, fault in rows])
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in repair.repaired([r[:2] for r in rows], letters)))


@pytest.mark.parametrize("stretch", [2048, 3, 1])
def test_conversations_over_many_tasks(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH_MESSAGES", stretch)
    talks = {conv: [(3 * t // 2, *m) for t, m in enumerate(chat(conv, conv % 9))] for conv in range(1, 40)}
    talks[40] = [(t, *m) for t, m in enumerate(chat(2, 60))]
    talks[None] = [(None, "user", "Without a turn."), (5, "assistant", "Yes.")]
    rows = [(conv, *m, "x", "y") for conv, own in talks.items() for m in own]
    rows += [(conv, None, None, None, "x", "y") for conv in (*talks, 41)]
    rows += [(42, 1, "user", "Same.", "x", "y")] * 3 + [(42, 2, None, "No role.", "x", "y"), (42, 9, "user", None, "x", "y")]
    got = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    assert len(got) == len(talks) + 2
    talks |= {41: [], 42: [(1, "user", "Same.")] * 3 + [(2, "", "No role."), (9, "user", "")]}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, own in talks.items():
        # messages of one turn stand in an order of the operator's own, so only conversations without such ties are followed
        if len({t for t, *_ in own}) < len(own) and conv != 42:
            continue
        plain = with_faults([m[1:] for m in own])
        faults = [f for *_, f in plain]
        turns = {t for t, *_ in own if t is not None}
        initials = [role[:1] for role, *_ in plain]
        if len(own) > 10:
            assert got[conv].cost == repair.cheapest([(r[:1], f) for r, _, f in plain])[0]
            continue
        cost, letters, lines = by_search(plain)
        assert tuple(got[conv]) == (
            conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters, digest(lines))


def test_no_conversations(spark):
    assert repair.repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
