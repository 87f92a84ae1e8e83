"""Repairs the role structure of conversations at the least cost.

A well-formed conversation follows a small grammar::

    conversation -> | system turns | turns
    turns        -> turns user assistant | user assistant

An LR parser reads each conversation's roles. Where they break the grammar, it
goes on with every repair at once: delete a turn, give it another role, or insert an
empty one. Each way is a stack, and stacks that agree in their top go on
alike, so they are merged into one node that keeps the cheapest way there (ties:
the first by its list of edits). So there are at most four nodes after each turn.

What a stretch of turns does to the four possible tops does not depend on the
turns before it. Conversations of any length are therefore read in blocks by
many tasks, and the blocks' results are joined as if they were turns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.llm.components import settled
from flightrisk.llm.numbering import rank_within

#: Turns that are read at once, and blocks that are joined at once.
BLOCK = 1024

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: The top of the stack after shifting a role's initial: nothing yet, a system turn, a
#: user turn, or complete turns ("T", to which a user and an assistant turn are reduced).
SHIFT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "T"}, "T": {"u": "u"}}
ACCEPTED = ("", "T")
#: Neighbouring initials that do not break the structure.
ORDERLY = ("su", "ua", "au")

#: What turns do: from each top, the cheapest way to each other one, as (cost, edits). An edit is
#: written as its initial (Delete, Insert, Keep, Relabel) and the initial of the role it leaves.
Ways = dict[str, dict[str, tuple[int, str]]]

SUMMARY = "conv_id long, block long, summary string"
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "relabel"}


def then(first: Ways, second: Ways) -> Ways:
    """Both stretches of turns after each other; nodes with the same top are merged."""
    out: Ways = {}
    for start, middles in first.items():
        ends = out[start] = {}
        for middle, (cost, edits) in middles.items():
            for end, (more, further) in second[middle].items():
                way = cost + more, edits + further
                if end not in ends or way < ends[end]:
                    ends[end] = way
    return out


def _inserted() -> Ways:
    """Any number of empty turns, none included."""
    none: Ways = {top: {top: (0, "")} for top in SHIFT}
    one = {
        top: none[top] | {after: (INSERT, "I" + role) for role, after in shifts.items() if role != "s"}
        for top, shifts in SHIFT.items()
    }
    return reduce(then, [one] * len(SHIFT), none)


INSERTED = _inserted()


@lru_cache(maxsize=4096)
def turn_ways(initial: str, fault: str) -> Ways:
    """The ways through one turn, with empty turns inserted before it."""
    ways: Ways = {}
    for top, shifts in SHIFT.items():
        ways[top] = {top: (DELETE, "D-")}
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        for role, after in shifts.items():
            if role == initial:
                ways[top][after] = extra, "K" + role
            elif role != "s":
                ways[top][after] = extra + RELABEL, "R" + role
    return then(INSERTED, ways)


class Stretch(NamedTuple):
    """Neighbouring turns: their ways, outer initials and pairs of initials out of order."""

    ways: Ways
    first: str
    last: str
    illegal: int

    def join(self, other: Stretch) -> Stretch:
        broken = self.last + other.first not in ORDERLY
        return Stretch(then(self.ways, other.ways), self.first, other.last, self.illegal + other.illegal + broken)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BLOCK:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in held])
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in held])


def _joined(stretch_of: Callable[[tuple], Stretch]):
    """Join the stretches of rows (conversation, block, ...) that share a block."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(_rows(batches), key=lambda row: row[:2])
        found = ((*block, json.dumps(reduce(Stretch.join, map(stretch_of, rows)))) for block, rows in blocks)
        return _batches(found, ["conv_id", "block", "summary"])

    return join


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results() -> Iterator[tuple]:
        for conv_id, summary in _rows(batches):
            whole = Stretch(*json.loads(summary))
            ends = then({"": whole.ways[""]}, INSERTED)[""]
            cost, edits = min(ends[top] for top in ACCEPTED if top in ends)
            yield conv_id, whole.illegal, cost, edits

    return _batches(results(), ["conv_id", "illegal", "cost", "edits"])


def _blocks(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with each block's in one task and in order."""
    return rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").select(
        "conv_id", "block", *columns
    )


class Repair(NamedTuple):
    """``report``: one row per conversation. ``turns``: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _fault() -> Column:
    """The first fault of a turn: blank, duplicate or truncated; else an empty text."""
    text = F.col("text")
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~F.col("is_first"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )


def repair_conversations(conversations: DataFrame) -> Repair:
    """Repair conversations given as rows (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, nulls first; turns that share a number go by role and text. A null role or
    text is one space. Blank turns and turns that repeat an earlier role and text are always
    deleted. A turn that does not end in a full stop, exclamation or question mark is
    truncated, which costs extra if it stays. Only the first letter of a role counts: s, u or a.
    Rows without a conv_id are left out; an empty table gives empty results. Other columns are ignored.

    ``report`` has ``conv_id``, ``gaps`` (turn numbers missing between the least and the
    greatest), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbours out of
    order) as counts, ``cost`` and ``audit``, the initials of the edits in order: Delete,
    Insert, Keep, Relabel. ``turns`` has ``conv_id``, ``place`` (from 0, with gaps where turns were
    deleted), ``part`` (orders turns of one place), ``edit``, ``role`` and ``text``.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ranked = settled(rank_within(rows, "conv_id", order, "place", "turns"))
    place = ["conv_id", "place"]
    # A text may be repeated any number of times, so its first place is found by aggregation.
    said = ranked.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    known = ranked.join(said.select(*place, F.lit(True).alias("_first")), place, "left")
    faults = settled(
        known.withColumn("is_first", F.col("_first").isNotNull()).select(
            *place, "turn", F.substring("role", 1, 1).alias("initial"), _fault().alias("fault")
        )
    )

    blocks = _blocks(faults.withColumn("block", F.floor(F.col("place") / BLOCK)), "initial", "fault")
    one_turn = lambda row: Stretch(turn_ways(row[2], row[3]), row[2], row[2], 0)
    summaries = blocks.mapInArrow(_joined(one_turn), SUMMARY)
    longest = ranked.agg(F.max("turns")).head()[0] or 0
    while longest > BLOCK:
        wider = summaries.withColumn("place", F.col("block")).withColumn("block", F.floor(F.col("block") / BLOCK))
        summaries = _blocks(wider, "summary").mapInArrow(_joined(lambda row: Stretch(*json.loads(row[2]))), SUMMARY)
        longest = -(-longest // BLOCK)
    results = settled(
        summaries.select("conv_id", "summary").mapInArrow(
            _results, "conv_id long, illegal long, cost long, edits string"
        )
    )

    turn = F.col("turn").cast("long")
    gaps = F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    report = counts.join(results, "conv_id").select(
        *counts.columns, "illegal", "cost", F.regexp_replace("edits", "(.).", "$1").alias("audit")
    )

    # The edits of each turn with the turns inserted before it; the last entry is what follows all turns.
    each = F.split(F.regexp_replace("edits", "([DKR].)", "$1,"), ",")
    edits = results.select("conv_id", F.posexplode(each).alias("place", "edits"))
    parts = edits.select(
        "conv_id",
        F.col("place").cast("long").alias("place"),
        F.posexplode(F.regexp_extract_all("edits", F.lit("([IKR].)"), 1)).alias("part", "step"),
    )
    step, role = F.substring("step", 1, 1), F.substring("step", 2, 1)
    turns = parts.join(ranked, place, "left").select(
        *place,
        "part",
        F.create_map(*[F.lit(x) for x in sum(EDITS.items(), ())])[step].alias("edit"),
        F.when(step == "K", F.col("role")).when(role == "u", "user").otherwise("assistant").alias("role"),
        F.when(step == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return Repair(report, turns)
