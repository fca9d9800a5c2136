"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A well-formed conversation has an optional system turn and then pairs of a user and an assistant
turn.  The cheapest edits that reach this form are found by dynamic programming over the turns.
Conversations may be of any length, so they are streamed: Spark brings the rows of a conversation
into one partition and sorts them, and no task holds more than a batch of them.

The first pass runs from the last turn to the first and carries the cost of finishing from each of
four states.  It writes the best move of every state next to the turn, two bits each.  Spark then
turns the order round, spilling to disk what does not fit, and the second pass follows the moves.
Going backwards first makes the choice among equally cheap repairs exact: at each step the least
letter that still leads to the lowest cost is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACE = " \t\n\x0b\x0c\r"
#: Cost of each edit; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Edits in the order in which ties are decided.
EDITS = "DIKR"
#: States: nothing yet, or the speaker of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that an insertion or a new role gives in each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_LEGAL = {"su", "ua", "au"}
#: Cost of ending in each state: a user turn needs an answer, a system turn needs a pair.
_END = (0, 2 * INSERT, INSERT, 0)
#: Faults of a turn.
FINE, BLANK, DUPLICATE, CUT = range(4)

_REPORT = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])


@lru_cache(maxsize=None)
def _step(costs: tuple[int, ...], role: int, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs before a turn, less their minimum, and the best move of each state, from those after it.

    As the minimum is taken off, few different ``costs`` occur.
    """
    extra = TRUNCATED if fault == CUT else 0

    def consumed(state: int) -> dict[str, int]:
        moves = {"D": DELETE + costs[state]}
        if fault not in (BLANK, DUPLICATE):
            if state in _FOLLOWS.get(role, ()):
                moves["K"] = KEEP + extra + costs[role]
            moves["R"] = REROLE + extra + costs[_NEXT[state]]
        return moves

    moves = [consumed(state) for state in range(4)]
    best = [min(m.values()) for m in moves]
    for _ in range(3):  # insertions may follow each other
        best = [min(b, INSERT + best[_NEXT[state]]) for state, b in enumerate(best)]
    packed = 0
    for state, m in enumerate(moves):
        m["I"] = INSERT + best[_NEXT[state]]
        packed |= next(i for i, edit in enumerate(EDITS) if m.get(edit) == best[state]) << 2 * state
    least = min(best)
    return tuple(b - least for b in best), packed


def _fault(text: Column, copies: Column) -> Column:
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return (F.when(bare == "", BLANK).when(copies > 1, DUPLICATE)
            .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(FINE))


def _backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's moves and its number, counted from the end of its conversation."""
    current, costs, number = object(), _END, 0
    for batch in batches:
        moves, numbers = [], []
        for key, role, fault in zip(*(batch.column(name).to_pylist() for name in ("conversation", "role", "fault"))):
            if key != current:
                current, costs, number = key, _END, 0
            costs, packed = _step(costs, _INITIALS.get((role or " ")[:1], START), fault)
            number += 1
            moves.append(packed)
            numbers.append(number)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(moves, pa.int32()), pa.array(numbers, pa.int64())],
                                         names=[*batch.schema.names, "moves", "number"])


class _Repair:
    """What is known of a conversation after some of its turns."""

    def __init__(self, key) -> None:
        self.key, self.state, self.cost, self.audit = key, START, 0, bytearray()
        self.faults, self.illegal, self.initial = [0] * 4, 0, None
        self.first = self.last = None
        self.turns = 0
        self.digest, self.lines = hashlib.sha256(), 0

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insert(self) -> None:
        self.state = _NEXT[self.state]
        self.audit += b"I"
        self.cost += INSERT
        self._write(_NAMES[self.state], "")

    def add(self, turn: int | None, role: str | None, text: str | None, fault: int, moves: int) -> None:
        self.faults[fault] += 1
        initial = (role or " ")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in _LEGAL
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        while (edit := EDITS[moves >> 2 * self.state & 3]) == "I":
            self._insert()
        self.audit += edit.encode()
        if edit == "D":
            self.cost += DELETE
            return
        self.cost += (KEEP if edit == "K" else REROLE) + (TRUNCATED if fault == CUT else 0)
        self.state = _INITIALS[initial] if edit == "K" else _NEXT[self.state]
        self._write(role if edit == "K" else _NAMES[self.state], text)

    def result(self) -> tuple:
        while self.state in (SYSTEM, USER):
            self._insert()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults[1:], self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _forwards(kind: pa.DataType):
    """Follow the moves of each conversation and report on it; ``kind`` is the type of its key."""
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conversation", *_REPORT.fieldNames()]

    def table(reports: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*reports), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for batch in batches:
            done = []
            columns = (batch.column(name).to_pylist() for name in ("conversation", "turn", "role", "text", "fault", "moves"))
            for key, *row in zip(*columns):
                if repair is None or key != repair.key:
                    if repair:
                        done.append(repair.result())
                    repair = _Repair(key)
                repair.add(*row)
            if done:
                yield table(done)
        if repair:
            yield table([repair.result()])
    return run


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the result.

    ``turns`` has the column ``conversation`` and ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, nulls first, ties by role and text.  Each turn's first
    fault counts: ``blank`` (nothing but white space, or null), ``duplicate`` (role and text seen
    earlier) or ``truncated`` (does not end in a full stop, question or exclamation mark).
    ``illegal`` counts neighbours whose roles do not follow each other and ``gaps`` the missing
    turn numbers.  ``audit`` has a letter for each edit: Keep, Rerole, Delete or Insert; among
    equally cheap repairs the first in the alphabet is taken.  ``repaired_sha256`` covers the lines
    ``role:text`` of the result.  Rows with a null key form one conversation; an empty table gives
    no rows.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"), "role", "text")
    rows = rows.repartition("conversation")
    # The partitioning by conversation holds for its copies too, so counting them moves nothing.
    copies = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn")))
    rows = rows.withColumn("copy", copies).withColumn("fault", _fault(F.col("text"), F.col("copy")))
    last_first = rows.sortWithinPartitions("conversation", *map(F.desc_nulls_last, ("turn", "role", "text", "copy")))
    moves = last_first.mapInArrow(_backwards, T.StructType(
        [*last_first.schema.fields, T.StructField("moves", T.IntegerType()), T.StructField("number", T.LongType())]))
    first_first = moves.sortWithinPartitions("conversation", F.desc("number"))
    key = rows.schema["conversation"]
    report = first_first.mapInArrow(_forwards(to_arrow_type(key.dataType)), T.StructType([key, *_REPORT.fields]))
    return report.withColumnRenamed("conversation", conversation)
