"""Repair conversations with the fewest edits, so that user and assistant take turns and nothing is blank or repeated."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks
from lapidary.session import scratch_path

STRETCH_BITS = 9  # a conversation's edits are searched by stretches of 2**9 turns
SPACE = " \t\n\x0b\f\r"

DELETE_COST, INSERT_COST, REROLE_COST, CUT_OFF_COST = 2, 5, 1, 5
# What has been kept so far: nothing, a system turn, turns up to one of the user, or of the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
            (USER, "a"): ASSISTANT}
COMPLETE = (NOTHING, ASSISTANT)
# One mark a turn: its role (system, user, assistant, another) in a letter that tells what is wrong with it.
_FINE, _CUT_OFF, _DELETE = "sua-", "SUA_", "xyz0"
_ROLES = {mark: role for marks in (_FINE, _CUT_OFF, _DELETE) for mark, role in zip(marks, _FINE, strict=True)}

PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
TURN = "conv_id long, step long, edit string, role string, text string, so_far_sha256 string"


class Path(NamedTuple):
    cost: float
    audit: str


NO_PATH = Path(math.inf, "")


def _edits(mark: str) -> list[tuple[str, str, int]]:
    """(letter, role it leaves or "" for none, cost) of the edits that use up a turn."""
    found = [("D", "", DELETE_COST)]
    if mark not in _DELETE:
        more = CUT_OFF_COST * (mark in _CUT_OFF)
        found += [("K", _ROLES[mark], more), ("R", "u", REROLE_COST + more), ("R", "a", REROLE_COST + more)]
    return found


_MOVES = {mark: [(letter, before, before if not role else _FOLLOWS[before, role], cost)
                 for letter, role, cost in _edits(mark) for before in range(4)
                 if not role or (before, role) in _FOLLOWS] for mark in _ROLES}
_INSERTS = [("I", before, after, INSERT_COST) for (before, role), after in _FOLLOWS.items() if role != "s"]


class Search:
    """One side of the search: Dijkstra's algorithm over (turns used up, what has been kept) from either end.

    Each node keeps its least cost and, among equal ones, the least audit. Only keeping a turn costs
    nothing, so nodes of equal cost are settled in the order of turns, and their audits are final then.
    """

    def __init__(self, marks: str, begin: int, states: tuple[int, ...], forward: bool):
        self.marks, self.forward = marks, forward
        self.labels = {(begin, state): Path(0, "") for state in states}
        self.heap = [(0, begin if forward else -begin, state) for state in states]

    @property
    def reached(self) -> float:
        return self.heap[0][0] if self.heap else math.inf

    def settle(self) -> list[tuple[int, int]]:
        """Settle the nearest node and return those that got a better label from it."""
        cost, at, state = heappop(self.heap)
        at = abs(at)
        label = self.labels[at, state]
        if cost > label.cost:
            return []
        step = 1 if self.forward else -1
        used = at if self.forward else at - 1
        moves = [(move, at + step) for move in _MOVES[self.marks[used]]] if 0 <= used < len(self.marks) else []
        better = []
        for (letter, before, after, more), turn in [*moves, *((move, at) for move in _INSERTS)]:
            here, there = (before, after) if self.forward else (after, before)
            if here != state:
                continue
            path = Path(label.cost + more, label.audit + letter if self.forward else letter + label.audit)
            known = self.labels.get((turn, there), NO_PATH)
            if path < known:
                self.labels[turn, there] = path
                better.append((turn, there))
                if path.cost < known.cost:
                    heappush(self.heap, (path.cost, turn if self.forward else -turn, there))
        return better


@lru_cache(maxsize=1 << 16)
def cheapest_edits(marks: str, start: int = NOTHING, ends: tuple[int, ...] = COMPLETE) -> Path:
    """The least cost of edits that lead from ``start`` to one of ``ends``, and the least audit at that cost.

    Two searches, from the start and from the end, meet halfway. They go on until no path across both can
    be as cheap as the best one found, so every crossing of that cost is known when audits are compared.
    """
    sides = Search(marks, 0, (start,), True), Search(marks, len(marks), ends, False)
    best = min((0 for node in sides[0].labels if node in sides[1].labels), default=math.inf)
    while sides[0].heap and sides[1].heap and sides[0].reached + sides[1].reached <= best:
        near, far = sides if sides[0].reached <= sides[1].reached else sides[::-1]
        for node in near.settle():
            if node in far.labels:
                best = min(best, near.labels[node].cost + far.labels[node].cost)
    if best == math.inf:
        return NO_PATH
    ahead, behind = (side.labels for side in sides)
    return min(Path(best, path.audit + behind[node].audit) for node, path in ahead.items()
               if node in behind and path.cost + behind[node].cost == best)


def _broken_turns(roles: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def _place_turns(rows: DataFrame) -> DataFrame:
    """The rows in order, numbered by place and marked, written so that places stay the same."""
    spark = rows.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    placed = (rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in order[2:]))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id())
              .withColumn("content", F.md5(F.to_json(F.struct("conv_id", "role", "text")))))
    path = scratch_path(spark, "turns")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    repeated = (placed.groupBy("content").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    words = F.rtrim("text", F.lit(SPACE))
    blank = words == ""
    duplicate = ~blank & F.coalesce(F.col("place") > F.col("first_place"), F.lit(False))
    truncated = ~blank & ~duplicate & ~F.right(words, F.lit(1)).isin(".", "!", "?")
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("-")
    mark = (F.when(blank | duplicate, F.translate(role, _FINE, _DELETE))
            .when(truncated, F.translate(role, _FINE, _CUT_OFF)).otherwise(role))
    return (placed.join(repeated, "content", "left")
            .select("conv_id", "turn", "place", "role", "text", blank.alias("blank"), duplicate.alias("duplicate"),
                    truncated.alias("truncated"), mark.alias("mark")))


def _search_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each stretch the cheapest edits between all states; a whole conversation needs one search."""
    for batch in batches:
        found = []
        for marks, alone in zip(batch.column("marks").to_pylist(), batch.column("alone").to_pylist(), strict=True):
            pairs = [(NOTHING, COMPLETE)] if alone else [(start, (end,)) for start in range(4) for end in range(4)]
            paths = [(start, ends[-1], cheapest_edits(marks, start, ends)) for start, ends in pairs]
            found.append([{"start": start, "end": end, "cost": int(path.cost), "audit": path.audit}
                          for start, end, path in paths if path.cost < math.inf])
        yield batch.append_column("paths", pa.array(found, pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))))


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each conversation from its stretches, which come in order."""
    names = [part.split()[0] for part in PLAN.split(", ")]
    counts = {}
    paths: dict[int, Path] = {}
    roles, last_turn, turns = "", None, [None, 0]

    def plan() -> dict:
        best = min(path for state, path in paths.items() if state in COMPLETE)
        gaps = 0 if turns[0] is None else last_turn - turns[0] + 1 - turns[1]
        return counts | {"gaps": gaps, "cost": best.cost, "audit": best.audit}

    done = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["first_stretch"]:
                if counts:
                    done.append(plan())
                counts = {"conv_id": row["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                paths = {NOTHING: Path(0, "")}
                roles, last_turn, turns = "", None, [None, 0]
            for name in ("blank", "duplicate", "truncated"):
                counts[name] += row[name]
            own = "".join(map(_ROLES.get, row["marks"]))
            counts["illegal"] += _broken_turns(roles[-1:] + own)
            roles = own
            if row["turns"]:
                turns = [row["low"] if turns[0] is None else turns[0], turns[1] + row["turns"] - (row["low"] == last_turn)]
                last_turn = row["high"]
            ahead: dict[int, Path] = {}
            for step in row["paths"]:
                if step["start"] in paths:
                    before = paths[step["start"]]
                    path = Path(before.cost + step["cost"], before.audit + step["audit"])
                    ahead[step["end"]] = min(path, ahead.get(step["end"], NO_PATH))
            paths = ahead
        if done:
            yield pa.RecordBatch.from_pylist(done).select(names)
            done = []
    if counts:
        yield pa.RecordBatch.from_pylist([plan()]).select(names)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the repaired turns; each conversation's audit comes before its rows."""
    names = [part.split()[0] for part in TURN.split(", ")]
    conv_id, audit, at, step, state, digest = None, "", 0, 0, NOTHING, hashlib.sha256()
    out = []

    def write(role: str, text: str) -> None:
        nonlocal at, step, state
        edit = audit[at]
        if edit in "IR":
            role = "assistant" if state == USER else "user"
        state = _FOLLOWS[state, role[0]]
        digest.update(f"{chr(10) if step else ''}{role}:{text}".encode())
        out.append((conv_id, step, edit, role, text, digest.hexdigest()))
        at, step = at + 1, step + 1

    def insert() -> None:
        while audit[at:at + 1] == "I":
            write("", "")

    for batch in blocks(batches, "text"):
        for owner, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if place < 0:
                insert()
                conv_id, audit, at, step, state, digest = owner, text, 0, 0, NOTHING, hashlib.sha256()
                continue
            insert()
            if audit[at] == "D":
                at += 1
            else:
                write(role, text)
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out, strict=True))), names=names)
            out.clear()
    insert()
    if out:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out, strict=True))), names=names)


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and apply the cheapest edits that mend each conversation in ``rows`` (conv_id, turn, role, text).

    A conversation is right if it is empty, or an optional system turn and then user and assistant in turn,
    ending with the assistant. Turns are kept, given another role (cost 1), deleted (2) or inserted
    without text (5). Blank turns and those that repeat an earlier one must go; one that ends without
    ``.``, ``!`` or ``?`` may stay at a cost of 5. Of equally cheap repairs, that with the least audit is taken.

    Returns plans and turns. plans has one row per conversation: conv_id, gaps (missing numbers between
    the first and the last turn), the numbers of blank, duplicate and truncated turns, illegal (neighbours
    whose roles don't follow one another), cost, and audit, the edits' initials in order. turns has the
    repaired conversations: conv_id, step, edit, role, text, and so_far_sha256, a hash of the conversation
    up to this turn (``role:text``, joined by line feeds), by which whole conversations can be compared.

    Rows are taken by turn, null first, then by role and text. Rows with a null conv_id are one
    conversation; a null role or text counts as empty; other columns are ignored. A long conversation is
    searched by stretches in many tasks. One task then writes its turns, since the hash needs their order,
    and holds one letter a turn.
    """
    marked = _place_turns(rows)
    ordered = F.array_sort(F.collect_list(F.struct("place", "mark")))
    stretches = (marked.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"))
                 .agg(F.array_join(F.transform(ordered, lambda turn: turn["mark"]), "").alias("marks"),
                      *(F.count_if(name).alias(name) for name in ("blank", "duplicate", "truncated")),
                      F.min("turn").alias("low"), F.max("turn").alias("high"),
                      F.size(F.collect_set("turn")).alias("turns")))
    of_one = Window.partitionBy("conv_id")
    stretches = (stretches.withColumn("alone", F.count("*").over(of_one) == 1)
                 .withColumn("first_stretch", F.col("stretch") == F.min("stretch").over(of_one)).repartition("stretch"))
    searched = stretches.mapInArrow(
        _search_stretches, f"{_ddl(stretches)}, paths array<struct<start: int, end: int, cost: long, audit: string>>")
    plans = (searched.repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
             .mapInArrow(_join_stretches, PLAN))
    path = scratch_path(rows.sparkSession, "repairs")
    plans.write.parquet(path)
    plans = rows.sparkSession.read.schema(PLAN).parquet(path)
    turns = (plans.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"),
                          F.col("audit").alias("text"))
             .union(marked.select("conv_id", "place", "role", "text"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_apply_edits, TURN))
    return plans, turns


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in table.schema)
