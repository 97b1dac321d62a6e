"""Cheapest repairs that turn damaged conversations into alternating ones.

A repaired conversation is empty, or has an optional system message and then
pairs of a user and an assistant message. Messages can be kept (free), given
another role (3), deleted (4) or inserted without text (3); keeping a truncated
text costs 3 more, and blank or repeated messages must go. Of the cheapest
repairs, the one whose letters (K, R, D, I) come first is taken.

It is found by depth-first branch and bound over (messages done, last role):
an explicit stack, a lower bound for the rest from each node, the best repair so
far (cost and letters) and, for each node, the best way that reached it; worse
ways are cut until nothing on the stack can win.

Messages are dealt over tasks by conversation and turn, so a very long
conversation lies in many tasks. Such a conversation is solved in stretches, for
every pair of roles that a stretch can begin and end with, and the stretches'
best repairs are then chained. Only its letters ever come together in one row,
and its text passes through a single task once, to be hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paramjoin.llm.groups import with_smallest
from paramjoin.session import checkpoint_root

SPACE = " \t\n\v\f\r"
KEPT_TRUNCATED, REROLED, DELETED, INSERTED = 3, 3, 4, 3
#: A stretch of a conversation has at most so many messages and about so many characters.
STRETCH_MESSAGES, STRETCH_CHARS = 2048, 4 << 20

# What a repaired conversation ends with so far, and how each role's first letter leads on.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that can follow by a new role or an insertion, and where it leads.
NEW_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER_NEW = [NEXT[state, NEW_ROLE[state][0]] for state in range(4)]
COMPLETE = (EMPTY, ASSISTANT)


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    #: An equal message stands earlier in the conversation.
    repeated: bool

    def fault(self) -> str | None:
        said = self.text.rstrip(SPACE)
        if not said:
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if said[-1] in ".!?" else "truncated"


def _moves(message: tuple[str, str | None], state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a message."""
    initial, fault = message
    yield "D", DELETED, state
    if fault in ("blank", "duplicate"):
        return
    extra = KEPT_TRUNCATED if fault else 0
    if (state, initial) in NEXT:
        yield "K", extra, NEXT[state, initial]
    yield "R", REROLED + extra, AFTER_NEW[state]


def _bounds(messages: list[tuple[str, str | None]], ends: Iterable[int]) -> list[list[float]]:
    """The least cost of the rest from every node, letters left out of account."""
    rest = [[0 if state in ends else inf for state in range(4)]]
    for message in [None, *reversed(messages)]:
        own = rest[-1] if message is None else \
            [min(cost + rest[-1][after] for _, cost, after in _moves(message, state)) for state in range(4)]
        for state in (USER, ASSISTANT, USER, EMPTY, SYSTEM):
            own[state] = min(own[state], INSERTED + own[AFTER_NEW[state]])
        if message is not None:
            rest.append(own)
    return rest[::-1]


def cheapest(messages: list[tuple[str, str | None]], start: int = EMPTY,
             ends: Iterable[int] = COMPLETE) -> tuple[int, str, int] | None:
    """Cost, letters and last state of the best repair of messages (first letter of the role, fault); None if there is none."""
    rest = _bounds(messages, ends)
    if rest[0][start] == inf:
        return None
    best: tuple[float, str, int] = (inf, "", start)
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, letters, done, state = stack.pop()
        if (cost + rest[done][state], letters) >= best[:2] or reached.get((done, state), (inf,)) <= (cost, letters):
            continue
        reached[done, state] = cost, letters
        if done == len(messages) and state in ends:
            best = cost, letters, state
            continue
        open_ways = [(cost + INSERTED, letters + "I", done, AFTER_NEW[state])]
        if done < len(messages):
            open_ways += [(cost + more, letters + letter, done + 1, after) for letter, more, after in _moves(messages[done], state)]
        # The most promising way lies on top; equal ones in the order of their letters.
        stack += sorted(open_ways, key=lambda w: (w[0] + rest[w[2]][w[3]], w[1]), reverse=True)
    return best


def repaired(messages: Iterable[tuple[str, str]], letters: str, state: int = EMPTY) -> Iterator[str]:
    """The lines `role:text` that a repair leaves of messages (role, text)."""
    rows = iter(messages)
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        role = role if letter == "K" else NEW_ROLE[state]
        state = NEXT[state, role[0]]
        yield f"{role}:{text}"


def _summary(messages: list[Message]) -> dict:
    faults = [m.fault() for m in messages]
    initials = [m.role[:1] for m in messages]
    turns = [m.turn for m in messages if m.turn is not None]
    return {"least": turns[0] if turns else None, "last": turns[-1] if turns else None, "turns": len(set(turns)),
            **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "ends": [initials[0], initials[-1]] if messages else []}


def _report(parts: list[dict]) -> dict:
    """The counts of a conversation from the summaries of its stretches."""
    out = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal")}
    ends = [p["ends"] for p in parts if p["ends"]]
    out["illegal"] += sum(a[1] + b[0] not in ("su", "ua", "au") for a, b in zip(ends, ends[1:]))
    dated = [p for p in parts if p["turns"]]
    out["gaps"] = 0
    if dated:
        distinct = sum(p["turns"] for p in dated) - sum(a["last"] == b["least"] for a, b in zip(dated, dated[1:]))
        out["gaps"] = min(dated[-1]["last"] - dated[0]["least"] + 1 - distinct, (1 << 63) - 1)
    return out


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[Message], bool]]:
    """Conversations in stretches of bounded size, and whether a stretch is surely the whole one."""
    conv, messages, size, whole, begun = None, [], 0, False, False
    for batch in batches:
        for row in batch.to_pylist():
            if not begun or row["conv"] != conv:
                if begun:
                    yield conv, messages, whole
                # A task's first conversation may have begun in the task before.
                conv, messages, size, whole, begun = row["conv"], [], 0, begun, True
            for copy in range(row["copies"]):
                if len(messages) >= STRETCH_MESSAGES or size >= STRETCH_CHARS:
                    yield conv, messages, False
                    messages, size, whole = [], 0, False
                messages.append(Message(row["turn"], row["role"], row["text"], row["repeated"] or copy > 0))
                size += len(row["text"])
    if begun:
        yield conv, messages, False


_RESULT = {k: pa.int64() for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
_WAYS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "letters": pa.string()}))
_PART = {"least": pa.int64(), "last": pa.int64(), "turns": pa.int64(), "ends": pa.list_(pa.string()), "ways": _WAYS,
         "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string())}
_RESULT_SQL = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_PART_SQL = ("least bigint, last bigint, turns bigint, ends array<string>, "
             "ways array<struct<start:int,end:int,cost:bigint,letters:string>>, roles array<string>, texts array<string>")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations that surely lie in this task; solve the others' stretches for every start and end."""
    head = next(batches, None)
    if head is None:
        return
    schema = pa.schema({"conv": head.schema.field("conv").type, "at": pa.int64(), "whole": pa.bool_(), "digest": pa.string(),
                        **_RESULT, **_PART})
    first, rows = TaskContext.get().partitionId() << 32, []
    for i, (conv, messages, whole) in enumerate(_stretches(chain([head], batches))):
        own, plain = _summary(messages), [(m.role[:1], m.fault()) for m in messages]
        row = {"conv": conv, "at": first + i, "whole": whole}
        if whole:
            cost, audit, _ = cheapest(plain)
            lines = "\n".join(repaired(((m.role, m.text) for m in messages), audit))
            row |= _report([own]) | {"cost": cost, "audit": audit, "digest": hashlib.sha256(lines.encode()).hexdigest()}
        else:
            ways = [(start, cheapest(plain, start, (end,))) for start in range(4) for end in range(4)]
            row |= own | {"roles": [m.role for m in messages], "texts": [m.text for m in messages],
                          "ways": [{"start": s, "end": w[2], "cost": w[0], "letters": w[1]} for s, w in ways if w]}
        rows.append(row)
        if not whole or len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _chain(parts: pa.Table) -> pa.Table:
    """The best repair of one conversation from those of its stretches, with each stretch's start and letters."""
    rows = sorted(parts.to_pylist(), key=lambda r: r["at"])
    best, steps = {EMPTY: (0, "")}, []
    for row in rows:
        new, step = {}, {}
        for way in row["ways"]:
            if way["start"] in best:
                cost, letters = best[way["start"]]
                found = cost + way["cost"], letters + way["letters"]
                if way["end"] not in new or found < new[way["end"]]:
                    new[way["end"]], step[way["end"]] = found, way
        best = new
        steps.append(step)
    state = min((s for s in COMPLETE if s in best), key=best.get)
    cost, audit = best[state]
    path = []
    for row, step in zip(reversed(rows), reversed(steps)):
        path.append({"at": row["at"], "start": step[state]["start"], "letters": step[state]["letters"]})
        state = step[state]["start"]
    schema = pa.schema({"first": pa.int64(), **_RESULT, "path": pa.list_(pa.struct(
        {"at": pa.int64(), "start": pa.int32(), "letters": pa.string()}))})
    return pa.Table.from_pylist([{"first": rows[0]["at"], **_report(rows), "cost": cost, "audit": audit, "path": path}], schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the repaired lines of each conversation, given its stretches one after the other."""
    first = digest = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["first"] != first:
                if digest:
                    yield pa.RecordBatch.from_pylist([{"first": first, "digest": digest.hexdigest()}])
                first, digest, between = row["first"], hashlib.sha256(), b""
            for line in repaired(zip(row["roles"], row["texts"], strict=True), row["letters"], row["start"]):
                digest.update(between + line.encode())
                between = b"\n"
    if digest:
        yield pa.RecordBatch.from_pylist([{"first": first, "digest": digest.hexdigest()}])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of a table with conv_id, turn, role and text: conv_id, `gaps` (turn numbers
    missing between the first and the last), `blank`, `duplicate`, `truncated` (messages by their first fault),
    `illegal` (neighbours whose roles can't follow one another), `cost` and `audit` (the best repair and its
    letters) and `repaired_sha256` (of the repaired lines `role:text`, joined by line feeds).

    Messages stand by turn, those without one first; those of one turn in a fixed
    order by their content, so copies are neighbours. A missing role or text is
    empty; a row with neither is no message, and a conversation of such rows
    only is empty. Messages without conv_id form one conversation.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(
        F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), (F.col("role").isNotNull() | F.col("text").isNotNull()).cast("long").alias("copies"))
    rows = rows.groupBy("conv", "turn", "role", "text").agg(F.sum("copies").alias("copies"))
    content = F.md5(F.concat(F.coalesce(F.col("conv").cast("string"), F.lit("")), F.lit(":"), F.length("role").cast("string"),
                             F.lit(":"), "role", "text", F.when(F.col("copies") > 0, "").otherwise("-")))
    place = F.struct(F.col("turn").isNotNull().alias("dated"), "turn")
    rows = with_smallest(rows.select("*", content.alias("content"), place.alias("place")), "content", "place", "least")
    order = ["conv", "turn", "content"]
    dealt = rows.select(*order, "role", "text", "copies", (F.col("place") > F.col("least")).alias("repeated")) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    kind = dealt.schema["conv"].dataType.simpleString()
    solved = dealt.mapInArrow(
        _solve, f"conv {kind}, at bigint, whole boolean, digest string, {_RESULT_SQL}, {_PART_SQL}").checkpoint()
    parts = solved.where("not whole")
    chained = parts.select("conv", "at", "blank", "duplicate", "truncated", "illegal", "least", "last", "turns", "ends", "ways") \
        .groupBy("conv").applyInArrow(_chain, f"first bigint, {_RESULT_SQL}, path array<struct<at:bigint,start:int,letters:string>>") \
        .checkpoint()
    steps = chained.select("first", F.explode("path").alias("step")).select("first", "step.*")
    digests = parts.select("at", "roles", "texts").join(steps, "at").repartition("first").sortWithinPartitions("first", "at") \
        .select("first", "roles", "texts", "start", "letters").mapInArrow(_digests, "first bigint, digest string")
    long = parts.select("conv", F.col("at").alias("first")).join(chained.drop("path"), "first").join(digests, "first")
    columns = [F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
               F.col("digest").alias("repaired_sha256")]
    return solved.where("whole").select(*columns).unionAll(long.select(*columns))
