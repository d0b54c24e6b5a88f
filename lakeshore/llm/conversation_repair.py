"""Repair the order of speakers in conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Turns are kept (K), given to the other speaker (R), deleted
(D), or inserted without text (I). Blank turns and repeated ones must go; keeping
one that breaks off costs 1. The edits that one can choose form a lattice of
places in the conversation and speakers so far. Two searches by Dijkstra's method
cross it, one from each end, until no cheaper or equally cheap crossing is left;
among the cheapest scripts of edits, the first in ASCII order is taken.

A long conversation is searched in pieces of PIECE turns, for every speaker that
a piece may begin and end with, and the pieces are joined by cost and order.
Equally cheap scripts for the same turns never begin with each other, so that
joining the first ones gives the first one. Texts stay in their pieces: no task
holds a whole conversation's texts, only one or two characters for each turn.

Odd input: turns are ordered by number, NULL first, then by role and text.
A NULL text is blank; a turn of no known role cannot be kept as it is. Other
columns are ignored. A conversation of blank turns only is repaired to nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

#: Turns searched at once.
PIECE = 200

#: What a conversation has so far -> what it has after a turn of a role. 0 is
#: nothing, 1 a system turn, 2 ends with the user, 3 with the assistant.
AFTER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SOUND_ENDS = (0, 3)
SPEAKERS = {2: "user", 3: "assistant"}

#: A turn is written as its role's initial and its fault: none, blank,
#: duplicate or truncated.
FAULTS = "-bdt"
SOUND_NEIGHBOURS = {"su", "ua", "au"}


def steps_from(turns: str, at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """(cost, edit, place, state) of every edit that is possible at a place."""
    spoken = next((new for new in AFTER[state].values() if new in SPEAKERS))
    yield COSTS[INSERT], INSERT, at, spoken
    if at < len(turns) // 2:
        role, fault = turns[2 * at:2 * at + 2]
        yield COSTS[DELETE], DELETE, at + 1, state
        if fault not in "bd":
            extra = int(fault == "t")
            yield COSTS[REROLE] + extra, REROLE, at + 1, spoken
            if role in AFTER[state]:
                yield COSTS[KEEP] + extra, KEEP, at + 1, AFTER[state][role]


def steps_back(turns: str) -> dict[tuple[int, int], list]:
    """The same edits by where they lead: (cost, edit, place, state) before them."""
    back: dict[tuple[int, int], list] = {}
    for at in range(len(turns) // 2 + 1):
        for state in AFTER:
            for cost, edit, to, new in steps_from(turns, at, state):
                back.setdefault((to, new), []).append((cost, edit, at, state))
    return back


@lru_cache(50_000)
def cheapest(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """(cost, edits) from `start` to one of `ends`; None if there is no way.

    Both heaps are ordered by cost, then by the number of turns done, then by the
    edits. As an edit without cost always finishes a turn, whatever could improve
    a node comes out before it."""
    n = len(turns) // 2
    back = steps_back(turns)
    reached: list[dict] = [{(0, start): (0, "")}, {(n, end): (0, "") for end in ends}]
    heaps = [[(0, 0, "", start)], [(0, 0, "", end) for end in ends]]
    best = 0 if not n and start in ends else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, done, edits, state = heapq.heappop(heaps[side])
        at = n - done if side else done
        if reached[side][at, state] != (cost, edits):
            continue  # a better way was found since
        for price, edit, to, new in back.get((at, state), ()) if side else steps_from(turns, at, state):
            found = (cost + price, edit + edits if side else edits + edit)
            if found < reached[side].get((to, new), (float("inf"), "")):
                reached[side][to, new] = found
                heapq.heappush(heaps[side], (found[0], n - to if side else to, found[1], new))
                if (to, new) in reached[1 - side]:
                    best = min(best, found[0] + reached[1 - side][to, new][0])
    forth, other = reached
    return min(((cost + other[node][0], edits + other[node][1])
                for node, (cost, edits) in forth.items() if node in other), default=None)


@lru_cache(1000)
def repair(pieces: tuple[str, ...]) -> tuple[int, tuple[str, ...], tuple[int, ...]]:
    """Cost, and per piece its edits and the state it begins with."""
    if len(pieces) == 1:
        cost, edits = cheapest(pieces[0], 0, SOUND_ENDS)
        return cost, (edits,), (0,)
    ways = {0: (0, (), ())}  # by the last piece's end
    for piece in pieces:
        further = {}
        for state, (cost, edits, starts) in ways.items():
            for end in AFTER:
                if way := cheapest(piece, state, (end,)):
                    found = (cost + way[0], (*edits, way[1]), (*starts, state))
                    if end not in further or (found[0], "".join(found[1])) < (further[end][0], "".join(further[end][1])):
                        further[end] = found
        ways = further
    return min((ways[end] for end in SOUND_ENDS if end in ways), key=lambda way: (way[0], "".join(way[1])))


def script(turns: str, edits: str, state: int) -> list[tuple[int | None, str | None]]:
    """The turns that the edits lead to: (place of the text or None, new role or None)."""
    at, result = 0, []
    for edit in edits:
        if edit == KEEP:
            state = AFTER[state][turns[2 * at]]
            result.append((at, None))
        elif edit != DELETE:
            state = next(new for new in AFTER[state].values() if new in SPEAKERS)
            result.append((at if edit == REROLE else None, SPEAKERS[state]))
        at += edit != INSERT
    return result


def findings(pieces: tuple[str, ...]) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated turns, and neighbours in a wrong order."""
    turns = "".join(pieces)
    roles, faults = turns[::2], turns[1::2]
    illegal = sum(a + b not in SOUND_NEIGHBOURS for a, b in zip(roles, roles[1:]))
    return (*(faults.count(fault) for fault in FAULTS[1:]), illegal)


def marked_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, the place `at` from 0, the turn's `mark`, and
    whether its number is `new`. A conversation's rows are in one partition."""
    every = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    space = r"\x20\x09-\x0D"
    fault = (F.when(~F.coalesce(F.col("text").rlike(f"[^{space}]"), F.lit(False)), "b")
             .when(F.row_number().over(same) > 1, "d").when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "t").otherwise("-"))
    initial = F.substring("role", 1, 1)
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("at", F.row_number().over(every) - 1)
            .withColumn("new", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(every)))
            .withColumn("mark", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault)))


REPAIRED = ("blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
            "script array<struct<at: int, role: string>>")


def repair_pieces(turns: DataFrame) -> DataFrame:
    """One row per conversation and piece of it: the findings and the cost of the
    whole conversation, the piece's edits, and its repaired turns (role, text).
    `gaps` counts the missing numbers between the first and the last turn."""
    @F.pandas_udf(REPAIRED)
    def repaired(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for places, conversations in batches:
            rows = []
            for place, codes in zip(places, conversations):
                pieces = tuple(codes)
                cost, edits, starts = repair(pieces)
                rows.append((*findings(pieces), cost, edits[place],
                             [{"at": at, "role": role} for at, role in script(pieces[place], edits[place], starts[place])]))
            yield pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "edits", "script"])

    whole = (Window.partitionBy("conv_id").orderBy("piece")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    span = F.max("last").over(whole) - F.min("first").over(whole) + 1 - F.sum("numbers").over(whole)
    pieces = (marked_turns(turns).groupBy("conv_id", F.floor(F.col("at") / PIECE).cast("int").alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "mark", "role", "text"))).alias("turns"),
                   F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new").alias("numbers"))
              .withColumns({"codes": F.collect_list(F.array_join("turns.mark", "")).over(whole),
                            "gaps": F.coalesce(span, F.lit(0))}))

    def turn(step):
        old = F.get("turns", step["at"])
        return F.struct(F.coalesce(step["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return (pieces.withColumn("found", repaired("piece", "codes"))
            .select("conv_id", "piece", "gaps", "found.blank", "found.duplicate", "found.truncated", "found.illegal",
                    "found.cost", "found.edits", F.transform("found.script", turn).alias("repaired")))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn (numbered anew from 0), role and text of sound conversations."""
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return (repair_pieces(turns)
            .withColumn("start", F.coalesce(F.sum(F.size("repaired")).over(before), F.lit(0)))
            .select("conv_id", "start", F.posexplode("repaired").alias("place", "now"))
            .select("conv_id", (F.col("start") + F.col("place")).alias("turn"), "now.role", "now.text"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps, findings, cost, the edits as `audit`, and
    the SHA-256 of the repaired turns, each written as `role:text`, one a line.
    Pieces stream through in order, so a long conversation needs no more memory."""
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    key = turns.select("conv_id").schema
    schema = key.add("audit", "string").add("repaired_sha256", "string")
    for name in numbers:
        schema = schema.add(name, "long")

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, row, edits, digest = None, None, [], None

        def finished() -> dict:
            return {"conv_id": row["conv_id"], "audit": "".join(edits), "repaired_sha256": digest.hexdigest(),
                    **{name: row[name] for name in numbers}}

        for batch in batches:
            arrow = pa.schema([batch.schema.field("conv_id"), ("audit", pa.string()), ("repaired_sha256", pa.string()),
                               *((name, pa.int64()) for name in numbers)])
            done = []
            for piece in batch.to_pylist():
                if piece["piece"] == 0:
                    if row:
                        done.append(finished())
                    edits, digest, begun = [], sha256(), False
                row = piece
                edits.append(piece["edits"])
                for turn in piece["repaired"]:
                    digest.update(f"{chr(10) if begun else ''}{turn['role']}:{turn['text']}".encode())
                    begun = True
            yield pa.RecordBatch.from_pylist(done, arrow)
        if row:
            yield pa.RecordBatch.from_pylist([finished()], arrow)

    return repair_pieces(turns).sortWithinPartitions("conv_id", "piece").mapInArrow(reports, schema)
