"""Repair conversations whose turns were lost, doubled, cut short or given to the wrong speaker.

A proper conversation is empty, or an optional system turn followed by one or more
pairs of a user's and an assistant's turn. The cheapest edits that make one of a
damaged conversation are found by parsing: a nonterminal ``p, q`` derives the spans
of turns that take a reader of the grammar from state ``p`` to state ``q``, and the
rules ``(p, q) -> (p, r) (r, q)`` are in Chomsky normal form. A cell holds the least
(cost, edits) for each nonterminal, closed under insertion of turns. Spans of 1, 2,
4, ... turns are combined bottom-up. As a nonterminal names both ends of its span,
every way to split a span gives the same cell, so one way is enough and the work
grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# The grammar as (state, role's initial, next state). 0 is the start; a conversation may end in 0 or 3.
RULES = [(0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2)]
STATES = range(4)
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _add(cell: Cell, ends: tuple[int, int], cost: int, edits: str) -> None:
    if ends not in cell or (cost, edits) < cell[ends]:
        cell[ends] = cost, edits


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    cell: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, others = right[middle, end]
                _add(cell, (start, end), cost + more, edits + others)
    return cell


def _insertions() -> Cell:
    """The cell of a span without turns: what inserted turns alone can derive."""
    cell: Cell = {(state, state): (0, "") for state in STATES}
    for _ in STATES:
        for (start, middle), (cost, edits) in list(cell.items()):
            for state, role, end in RULES:
                if state == middle and role in ROLES:
                    _add(cell, (start, end), cost + INSERT_COST, edits + INSERT)
    return cell


NO_TURNS = _insertions()


@lru_cache(maxsize=4096)
def _turn(label: str) -> Cell:
    """The cell of one turn; see ``_label`` for its label."""
    cell: Cell = {(state, state): (DELETE_COST, DELETE) for state in STATES}
    if label != "-":
        extra = TRUNCATED_COST if label.isupper() or label == "?" else 0
        for state, role, end in RULES:
            if role == label.lower():
                _add(cell, (state, end), extra, KEEP)
            if role in ROLES:
                _add(cell, (state, end), extra + REROLE_COST, REROLE)
    return combine(combine(NO_TURNS, cell), NO_TURNS)


def _bottom_up(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        joined = [combine(left, right) for left, right in zip(cells[::2], cells[1::2])]
        cells = joined + cells[len(joined) * 2 :]
    return cells[0] if cells else NO_TURNS


@lru_cache(maxsize=1 << 15)
def _short_span(labels: str) -> Cell:
    return _bottom_up([_turn(label) for label in labels])


def cheapest_edits(labels: str) -> tuple[int, str]:
    """The least cost that repairs a conversation, and its edits; of equals, the first in ASCII order.

    ``labels`` has one character a turn: s, u or a for a role that may stay, . for
    another role; S, U, A and ? for the same if the turn is cut short, - for a turn that must go.
    """
    cell = _bottom_up([_short_span(labels[i : i + 8]) for i in range(0, len(labels), 8)])
    return min(cell[0, end] for end in ENDS if (0, end) in cell)


def _label(fault: Column) -> Column:
    initial = F.left("role", F.lit(1))
    usual = initial.isin("s", "u", "a")
    return (
        F.when(fault.isin("blank", "duplicate"), "-")
        .when(fault == "truncated", F.when(usual, F.upper(initial)).otherwise("?"))
        .otherwise(F.when(usual, initial).otherwise("."))
    )


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows for ``_read``: each conversation's turns twice, first as labels alone and then with their texts.

    A conversation lies in one partition and is only ever streamed, so neither sorting nor reading it holds it in memory.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
        F.array(F.lit(1), F.lit(2)).alias("readings"),
    )
    rows = rows.withColumns({"last": F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)), "digest": F.sha2("text", 256)})
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long"), F.array(F.lit(0)).alias("readings")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    known = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("again") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(known)).withColumn("fault", fault)
    rows = rows.withColumns({"label": _label(F.col("fault")), "reading": F.explode("readings")})
    rows = rows.withColumn("text", F.when(F.col("reading") == 2, F.col("text")))
    rows = rows.sortWithinPartitions(F.col("conv_id").asc_nulls_first(), "reading", F.col("turn").asc_nulls_first(), "role", "digest", "again")
    return rows.select("conv_id", "reading", "turn", "role", "text", "fault", "label")


class _Report:
    """What the first reading of a conversation tells."""

    def __init__(self):
        self.labels: list[str] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, turn: int | None, role: str, fault: str, label: str) -> None:
        self.labels.append(label)
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _repaired(edits: str, second: Iterator[tuple]) -> Iterator[tuple]:
    """(edit, turn, role, text) of every edit, deleted turns included."""
    state = 0
    for edit in edits:
        _, _, turn, role, text, _, _ = (None,) * 7 if edit == INSERT else next(second)
        if edit != DELETE:
            if edit != KEEP:
                role = ROLES["a" if state == 2 else "u"]
            state = next(end for start, initial, end in RULES if start == state and initial == role[0])
        yield edit, turn, role, text or ""


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, _Report, int, str, Iterator[tuple]]]:
    """(conv_id, report, cost, edits, repaired turns) of every conversation; take its turns before the next one."""
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        report, readings = _Report(), groupby(rows, key=lambda row: row[1])
        second = iter(())
        for reading, of_reading in readings:
            if reading == 1:
                for _, _, turn, role, _, fault, label in of_reading:
                    report.add(turn, role, fault, label)
            elif reading == 2:
                second = of_reading
                break
        cost, edits = cheapest_edits("".join(report.labels))
        yield conv_id, report, cost, edits, _repaired(edits, second)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000, most_text: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= most or size >= most_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, in order of ``place``, and the ``edit`` that each comes from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are dropped.
    Turns are taken in order of ``turn``, nulls first. Blank turns and those whose role
    and text were seen before in the conversation are deleted (D). Others are kept (K),
    deleted or given to the user or the assistant (R), and empty turns are inserted (I,
    with a null ``turn``). A null role or text counts as one blank, a null ``conv_id``
    as a conversation of its own. Deleted turns are part of the result.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (conv_id, place, *turn) for conv_id, _, _, _, repaired in _read(batches) for place, turn in enumerate(repaired)
        )
        yield from _batches(rows, schema)

    return _in_order(turns, None).mapInArrow(repair, "conv_id long, place long, edit string, turn long, role string, text string")


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its repair (see ``repair_conversations``).

    ``gaps`` counts the numbers missing between the least and greatest ``turn``, ``illegal``
    the neighbours whose roles may not follow each other. ``blank``, ``duplicate`` and
    ``truncated`` (no stop at the end) count turns by their first fault. ``audit`` has one
    letter per edit. ``repaired_sha256`` is that of the lines ``role:text``. ``conversations``
    adds rows for ids without any turn left.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema(
        [("conv_id", pa.int64()), *[(name, pa.int64()) for name in names], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, found, cost, edits, repaired in _read(batches):
                digest, between = sha256(), b""
                for edit, _, role, text in repaired:
                    if edit != DELETE:
                        digest.update(between + f"{role}:{text}".encode())
                        between = b"\n"
                yield conv_id, found.gaps, *found.faults.values(), found.illegal, cost, edits, digest.hexdigest()

        yield from _batches(rows(), schema)

    columns = ", ".join(f"{name} long" for name in names)
    return _in_order(turns, conversations).mapInArrow(report, f"conv_id long, {columns}, audit string, repaired_sha256 string")
