"""Repair of conversation structure: the cheapest edits that make turns alternate again.

A repaired conversation is empty, or an optional system turn followed by whole pairs of a user and
an assistant turn.  Each turn is kept, given another role or deleted, and empty turns can be inserted.

The choice is a shortest path.  A node is a turn still to be read together with the last role written; its
value is one integer.  The high digits hold the cost of all edits from there on, and the low digits
their letters, first edit first, filled up with zeros at the end.  The minimum of such integers
is thus the cheapest list of edits and, among equally cheap ones, the first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, DELETE, REROLE, TRUNCATED = 3, 4, 3, 3
# Edits in the order of their letters; a letter's place from 1 on is its octal digit.
LETTERS = "DIKR"
DIGITS = str.maketrans("1234", LETTERS)
GAPS = " \t\n\v\f\r"
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"

# What has been written so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
KEEPS = {(START, "s"): SYSTEM, **{(last, "u" if to == USER else "a"): to for last, to in enumerate(FOLLOWS)}}
ROLE = {USER: "user", ASSISTANT: "assistant"}

Turn = tuple[str, str]


def faults(turns: list[Turn]) -> list[str | None]:
    """The first fault of each turn: blank text, the role and text of an earlier turn, or no full stop at its end."""
    found, seen = [], set()
    for turn in turns:
        said = turn[1].rstrip(GAPS)
        found.append(BLANK if not said else DUPLICATE if turn in seen else CUT if said[-1] not in ".!?" else None)
        seen.add(turn)
    return found


def cheapest_edits(roles: list[str], found: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the best edits: Delete, Insert, Keep, Rerole."""
    width = 3 * (2 * len(roles) + 4)
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        return ((cost + (rest >> width)) << width) + ((LETTERS.index(letter) + 1) << (width - 3)) + ((rest & letters) >> 3)

    def with_inserts(values: list[int | None]) -> list[int]:
        for _ in range(2):  # a whole pair is the most that can be missing in one place
            added = [edit("I", INSERT, values[FOLLOWS[last]]) for last in range(4)]
            values = [min((v for v in pair if v is not None), default=None) for pair in zip(values, added)]
        return values

    best = with_inserts([0, None, None, 0])
    for role, fault in zip(reversed(roles), reversed(found)):
        values = []
        for last in range(4):
            ways = [edit("D", DELETE, best[last])]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED if fault else 0
                kept = KEEPS.get((last, role[:1]))
                ways += [edit("K", extra, best[kept])] if kept is not None else []
                ways.append(edit("R", REROLE + extra, best[FOLLOWS[last]]))
            values.append(min(ways))
        best = with_inserts(values)
    return best[START] >> width, format(best[START] & letters, "o").rstrip("0").translate(DIGITS)


def apply_edits(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns after the edits; where a role is not kept, the turn before it decides which one comes."""
    last, rest, out = START, iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        last = KEEPS[last, role[:1]] if letter == "K" else FOLLOWS[last]
        out.append((role if letter == "K" else ROLE[last], text))
    return out


def repair(numbers: list[int | None], turns: list[Turn]) -> dict:
    """All findings about one conversation, its edits and its repaired turns."""
    found = faults(turns)
    cost, audit = cheapest_edits([role for role, _ in turns], found)
    known = {n for n in numbers if n is not None}
    initials = [role[:1] for role, _ in turns]
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{name: found.count(name) for name in (BLANK, DUPLICATE, CUT)},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")
_COUNTS = ("gaps", BLANK, DUPLICATE, CUT, "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list, list[Turn]]]:
    """(conv_id, turn numbers, turns) of each conversation in rows sorted by conversation and turn."""
    current, numbers, turns = None, [], []
    for batch in batches:
        for conv, there, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current:
                if current is not None:
                    yield current, numbers, turns
                current, numbers, turns = conv, [], []
            if there:
                numbers.append(number)
                turns.append((role, text))
    if current is not None:
        yield current, numbers, turns


def _batch(ids: list[int], rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), *(pa.array([r[c] for r in rows], pa.int64()) for c in _COUNTS),
         pa.array([r["audit"] for r in rows], pa.string()), pa.array([r["repaired"] for r in rows], _TURNS)],
        ["conv_id", *_COUNTS, "audit", "repaired"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, rows, size = [], [], 0
    for conv, numbers, turns in _conversations(batches):
        ids.append(conv)
        rows.append(repair(numbers, turns))
        size += sum(len(text) for _, text in turns) + 100
        if size > 4 << 20:
            yield _batch(ids, rows)
            ids, rows, size = [], [], 0
    if ids:
        yield _batch(ids, rows)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Null roles and texts count as one
    space.  Turns are taken by number (null first), equal numbers by role and text.  ``conversations`` lists, in
    conv_id, conversations to report even if no turn of them is left; they get zeros, no edits and no turns.
    An empty table gives no rows; rows without a conv_id are left out.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their first
    fault, ``illegal`` the neighbours whose roles may not follow each other.  Blank and repeated turns are always
    deleted.  Rows are dealt and sorted by conversation and read as a stream, so a task holds one
    conversation at a time, which is what its repaired row holds too.
    """
    said = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("there"), F.col("turn").cast("long"),
                        said("role"), said("text"))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long"), F.lit(False).alias("there"), none.cast("long").alias("turn"),
            none.cast("string").alias("role"), none.cast("string").alias("text")))
    return (rows.where("conv_id is not null").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(_repaired, SCHEMA))
