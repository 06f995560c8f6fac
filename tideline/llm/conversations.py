"""Repair of conversation structure by aligning turns with the grammar of a chat.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing.  Its turns are aligned (Wagner-Fischer) with the
alternating string of every feasible length.  All those strings end alike, so
one table of costs, counted from the end, serves them all; Ukkonen's band keeps
only the cells that can still beat a repair that is already known.  Where
several lengths cost the same, their backtraced audits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.batches import bound_batches, saved

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LONG_TURNS = 4000  # turns up to which the table of all lengths is kept, some 60 MB at worst
_NEVER = 1 << 40
_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}


def _known_cost(turns: str) -> int:
    """Cost of a simple repair: delete whatever is cut short or out of turn."""
    cost, due = 0, "u"
    for turn in turns:
        if turn == due:
            due = "a" if due == "u" else "u"
        else:
            cost += DELETE
    return cost + DELETE * (due == "a")


def _match(turn: str, due: str) -> int:
    """Cost of letting a turn stand where the grammar has the role ``due``."""
    return REROLE * (turn.lower() != due) + TRUNCATED * turn.isupper()


def _shortest_audit(turns: str) -> tuple[int, str]:
    """Least cost of repairing ``turns``, and the first audit in byte order among those that cost it."""
    count, known = len(turns), _known_cost(turns)
    below = known // DELETE
    width = below + known // INSERT + 2
    offset = np.arange(width)
    # costs[i, b]: turns from i on against the last count - i - below + b roles of the grammar's string
    costs = np.full((count + 1, width), _NEVER)
    costs[count, below:] = INSERT * offset[:width - below]
    for i in range(count - 1, -1, -1):
        left = count - i - below + offset
        as_user, as_assistant = _match(turns[i], "u"), _match(turns[i], "a")
        best = costs[i + 1] + np.where(left % 2 == 1, as_assistant, as_user)
        best[:-1] = np.minimum(best[:-1], costs[i + 1, 1:] + DELETE)
        best[left < 0] = _NEVER
        costs[i] = np.minimum(np.minimum.accumulate(best - INSERT * offset) + INSERT * offset, _NEVER)

    def cost(i: int, left: int) -> int:
        at = left - (count - i - below)
        return int(costs[i, at]) if 0 <= at < width else _NEVER

    def backtraced(i: int, left: int) -> str:
        audit = []
        while i < count or left:
            now, due = cost(i, left), "a" if left % 2 else "u"
            if i < count and cost(i + 1, left) + DELETE == now:
                audit.append("D")
                i += 1
            elif left and cost(i, left - 1) + INSERT == now:
                audit.append("I")
                left -= 1
            else:
                audit.append("K" if turns[i].lower() == due else "R")
                i, left = i + 1, left - 1
        return "".join(audit)

    lengths = range(0, count + known // INSERT + 2, 2)
    ways = [(cost(0, left), "", 0, left) for left in lengths]
    for i in range(min(count, below + 1)):  # a system turn can open the conversation once all before it are deleted
        if turns[i].lower() == "s":
            opened = DELETE * i + _match(turns[i], "s")
            ways += [(opened + cost(i + 1, left), "D" * i + "K", i + 1, left) for left in lengths[1:]]
    least = min(way[0] for way in ways)
    return least, min(start + backtraced(i, left) for total, start, i, left in ways if total == least)


_NEXT = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"},
         "answered": {"u": "asked"}}


def _long_audit(turns: str) -> tuple[int, str]:
    """The result of ``_shortest_audit``, with memory that grows with the turns alone.

    Keeps the least cost to the end for each state of the grammar instead of
    for each length.
    """
    def choices(turn: str, state: str, here: dict, after: dict) -> list[tuple[int, str, str]]:
        found = [(after[state] + DELETE, "D", state)] if turn else []
        for due, state in _NEXT[state].items():
            if due != "s":
                found.append((here[state] + INSERT, "I", state))
            if turn and (due != "s" or turn.lower() == "s"):
                found.append((after[state] + _match(turn, due), "K" if turn.lower() == due else "R", state))
        return found

    end = {"start": 0, "opened": 2 * INSERT, "asked": INSERT, "answered": 0}
    costs = [end]
    for turn in reversed(turns):
        here = dict.fromkeys(_NEXT, _NEVER)
        for _ in range(3):  # an insertion leads to a state of the same turn
            here = {state: min(choices(turn, state, here, costs[-1]))[0] for state in _NEXT}
        costs.append(here)
    costs.reverse()
    i, state, audit = 0, "start", []
    while i < len(turns) or costs[i][state]:
        turn = turns[i] if i < len(turns) else ""
        _, edit, state = min(choices(turn, state, costs[i], costs[min(i + 1, len(turns))]))
        audit.append(edit)
        i += edit != "I"
    return costs[0]["start"], "".join(audit)


def repair(codes: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and resulting turns of the cheapest repair of one conversation.

    ``codes`` has one character per turn: the initial of its role, upper-case
    if the turn is cut short, or ``-`` if it must go.  The audit has one letter
    per edit: Delete, Insert, Keep, Rerole.  Each resulting turn is its place
    among the codes (None if inserted) and its new role (None if unchanged).
    """
    turns = codes.replace("-", "")
    cost, edits = (_shortest_audit if len(turns) <= LONG_TURNS else _long_audit)(turns)
    rest, audit, lines, due, place = iter(edits), [], [], "u", 0
    while True:
        while codes[place:place + 1] == "-":
            audit.append("D")
            place += 1
        edit = next(rest, None)
        if edit is None:
            return cost + DELETE * codes.count("-"), "".join(audit), lines
        audit.append(edit)
        if edit != "D":
            lines.append((None if edit == "I" else place, None if edit == "K" else _ROLES[due]))
            if edit != "K" or codes[place].lower() != "s":
                due = "a" if due == "u" else "u"
        place += edit != "I"


def checked_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns(conv_id, turn, role, text)`` with its place in the conversation and its first fault.

    Turns are taken by ``turn`` (nulls first), those with one number by role
    and text.  ``fault`` is ``blank`` (nothing but white space), ``duplicate``
    (role and text came earlier), ``truncated`` (does not end in ``.``, ``!``
    or ``?``) or null.  A null role or text counts as empty, and all turns
    without a ``conv_id`` as one conversation.  Repeated rows are repeated
    turns, an empty table gives an empty one, and other columns are ignored.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talk = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    last = F.right(F.rtrim(F.col("text"), F.lit(_SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    before = F.lag(initial).over(talk)
    rows = rows.withColumn("fault", fault).select(
        "*", (F.row_number().over(talk) - 1).alias("place"),
        (F.col("turn").isNotNull() & ~F.equal_null("turn", F.lag("turn").over(talk))).alias("new_turn"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"))
    return saved(rows, "turns")


def _count(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def conversation_audits(checked: DataFrame) -> DataFrame:
    """One row per conversation of ``checked_turns``: its faults and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbouring turns whose roles cannot follow each other, and
    ``cost``, ``audit`` and ``lines`` are those of ``repair``.  Only one
    character per turn is gathered, so texts of any length do no harm.
    """
    known = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))
    faults = [_count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    talks = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - _count(F.col("new_turn")), F.lit(0)).alias("gaps"), *faults,
        _count(F.col("illegal")).alias("illegal"), F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("codes"))

    @F.pandas_udf("cost long, audit string, lines array<struct<place: int, role: string>>")
    def repaired(codes: pd.Series) -> pd.DataFrame:
        found = [repair(text) for text in codes]
        return pd.DataFrame({"cost": [x[0] for x in found], "audit": [x[1] for x in found],
                             "lines": [[{"place": p, "role": r} for p, r in x[2]] for x in found]})

    talks = talks.withColumn("repair", repaired(F.array_join(F.col("codes.code"), "")))
    return saved(talks.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.*"), "audits")


def repaired_turns(checked: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the repairs leave: ``conv_id, line_no, role, text``; inserted ones have an empty text."""
    lines = audits.select(F.col("conv_id").alias("of"), F.posexplode("lines").alias("line_no", "line"))
    here = F.equal_null("of", "conv_id") & (F.col("line.place") == F.col("place"))
    return lines.join(checked.select("conv_id", "place", "role", "text"), here, "left").select(
        F.col("of").alias("conv_id"), "line_no", F.coalesce("line.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation written as ``role:text`` lines: ``conv_id, sha256``.

    Takes the result of ``repaired_turns``.  The turns stream through in order,
    so a conversation need not fit into memory.
    """
    bound_batches(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if digest is not None and key == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, sha256()
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in done], batch.schema.field("conv_id").type), pa.array([x[1] for x in done], pa.string())],
                ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type),
                                              pa.array([digest.hexdigest()], pa.string())], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "line_no", F.concat_ws(":", "role", "text").alias("line"))
    key_type = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "line_no").mapInArrow(
        run, f"conv_id {key_type}, sha256 string")
