"""Finds faulty turns in conversations and repairs each conversation at least cost.

All rows of a conversation pass one task in the order of its turns. A dynamic
program over the roles seen so far (nothing, system, user, assistant) carries
its state from one Arrow batch to the next, so it never needs more than one
batch and two bytes a row to remember its choices. Rows of a conversation too
long to be kept in memory wait in the shared folder until its edits are known.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shared_files import read_all, remove_file, write_new_file
from tickwise.session import scratch_path

SPACES = " \t\n\x0b\x0c\r"
KEPT_BYTES = 64 << 20

# Costs of the edits; a truncated turn that stays adds one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What a repaired conversation ends with so far, and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A path this much dearer than the cheapest one can never catch up.
HOPELESS = 12

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS = "conv_id long, position long, role string, text string, edit string"


class Move(NamedTuple):
    """How a row extends the best repair that ended in ``origin``: turns put before it, then its own edit."""

    origin: int
    inserted: int
    edit: str


def _after(state: int, inserted: int) -> int:
    for _ in range(inserted):
        state = FOLLOWS[state]
    return state


@lru_cache(maxsize=None)
def _step(paths: tuple, initial: int, fault: int) -> tuple[tuple, int, tuple]:
    """The best repairs after one more row: their (cost, rank) by state, the cost taken off, and their moves.

    The rank orders the repairs by the letters of their edits, which settles
    ties: each of them ends with the edit of the same row, so none is the
    beginning of another and their order never changes later.
    """
    best = {}
    for origin, path in enumerate(paths):
        if path is None:
            continue
        for inserted in range(3):
            state = _after(origin, inserted)
            ends = [("D", state, DELETE)]
            if fault in (0, 3):
                left = TRUNCATED if fault == 3 else 0
                ends.append(("R", FOLLOWS[state], REROLE + left))
                if initial == FOLLOWS[state] or (initial == SYSTEM and state == NOTHING):
                    ends.append(("K", initial, left))
            for edit, end, cost in ends:
                key = (path[0] + INSERT * inserted + cost, path[1], "I" * inserted + edit)
                if end not in best or key < best[end][0]:
                    best[end] = (key, Move(origin, inserted, edit))
    least = min(key[0] for key, _ in best.values())
    ranks = {end: rank for rank, end in enumerate(sorted(best, key=lambda end: best[end][0][1:]))}
    kept = {end for end in best if best[end][0][0] - least <= HOPELESS}
    now = tuple((best[s][0][0] - least, ranks[s]) if s in kept else None for s in range(4))
    return now, least, tuple(best[s][1] if s in kept else None for s in range(4))


class _Conversation:
    """One conversation: counts, the state of the repairs, and its rows until it ends."""

    def __init__(self, conv_id: int, folder: str):
        self.conv_id, self.folder = conv_id, folder
        self.paths, self.cost = ((0, 0), None, None, None), 0
        self.choices, self.numbers, self.moves = array("H"), {}, []
        self.blocks: list[pa.RecordBatch | str] = []
        self.held = self.illegal = self.turns = 0
        self.faults = np.zeros(4, dtype=np.int64)
        self.last_initial = self.first_turn = self.last_turn = None

    def add(self, rows: pa.RecordBatch) -> None:
        initials, faults = (rows.column(name).to_pylist() for name in ("initial", "fault"))
        self.faults += np.bincount(faults, minlength=4)
        for initial, fault in zip(initials, faults, strict=True):
            if self.last_initial is not None and (initial != FOLLOWS.get(self.last_initial) or not self.last_initial):
                self.illegal += 1
            self.last_initial = initial
            self.paths, more, moves = _step(self.paths, initial, fault)
            self.cost += more
            if moves not in self.numbers:
                self.numbers[moves] = len(self.moves)
                self.moves.append(moves)
            self.choices.append(self.numbers[moves])
        for turn in rows.column("turn").drop_null().to_pylist():
            if turn != self.last_turn:
                self.turns += 1
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
        block = rows.select(["role", "text"])
        self.held += block.nbytes
        self.blocks.append(block)
        if self.held > KEPT_BYTES:
            self._spill()

    def _spill(self) -> None:
        for i, block in enumerate(self.blocks):
            if not isinstance(block, str):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write_batch(block)
                self.blocks[i] = write_new_file(self.folder, "rows", [sink.getvalue()])
        self.held = 0

    def _rows(self) -> Iterator[tuple[str, str]]:
        for block in self.blocks:
            batches = [block]
            if isinstance(block, str):
                batches = pa.ipc.open_stream(read_all(block)).read_all().to_batches()
                remove_file(block)
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)

    def finish(self) -> None:
        """Choose the cheapest repair and write down every row's move."""
        ends = []
        for state, path in enumerate(self.paths):
            for inserted in range(3) if path is not None else ():
                if _after(state, inserted) in (ASSISTANT, NOTHING):
                    ends.append((path[0] + INSERT * inserted, path[1], inserted, state))
        cost, _, self.closing, state = min(ends)
        self.cost += cost
        self.end = state
        for i in range(len(self.choices) - 1, -1, -1):
            options = self.moves[self.choices[i]]
            self.choices[i] = self.choices[i] * 4 + state
            state = options[state].origin

    def audit(self) -> str:
        chosen = (self.moves[choice // 4][choice % 4] for choice in self.choices)
        return "".join("I" * move.inserted + move.edit for move in chosen) + "I" * self.closing

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Role, text and edit of every turn of the repaired conversation."""
        for choice, (role, text) in zip(self.choices, self._rows(), strict=True):
            move = self.moves[choice // 4][choice % 4]
            state = move.origin
            for _ in range(move.inserted):
                state = FOLLOWS[state]
                yield ROLES[state], "", "I"
            if move.edit != "D":
                yield (role if move.edit == "K" else ROLES[FOLLOWS[state]]), text, move.edit
        state = self.end
        for _ in range(self.closing):
            state = FOLLOWS[state]
            yield ROLES[state], "", "I"

    def report(self) -> dict:
        digest = hashlib.sha256()
        for i, (role, text, _) in enumerate(self.repaired()):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        _, blank, duplicate, truncated = map(int, self.faults)
        found = (gaps, blank, duplicate, truncated, self.illegal, self.cost, self.audit(), digest.hexdigest())
        return dict(zip([c.split()[0] for c in REPORT.split(", ")], (self.conv_id, *found), strict=True))


def _conversations(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if start == stop:
                continue
            if current is None or current.conv_id != ids[start]:
                if current is not None:
                    current.finish()
                    yield current
                current = _Conversation(int(ids[start]), folder)
            current.add(batch.slice(start, stop - start))
    if current is not None:
        current.finish()
        yield current


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns with the number of their first ``fault``: 0 none, 1 blank, 2 duplicate, 3 truncated.

    A turn is blank without a visible character, duplicate if role and text
    occur earlier in the conversation, and truncated unless its last visible
    character ends a sentence; ``copy`` counts role and text so far. Null roles and texts count as empty, turns
    without number come first, and turns of equal number go by role and text.
    Rows without ``conv_id`` are left out.
    """
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    same = Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())
    return (
        rows.repartition("conv_id")
        .withColumn("digest", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
        .withColumn("copy", F.row_number().over(same))
        .select(
            "conv_id",
            "turn",
            "role",
            "text",
            "copy",
            F.when(last == "", 1).when(F.col("copy") > 1, 2).when(~last.isin(".", "!", "?"), 3).otherwise(0).alias("fault"),
        )
    )


def _repaired(turns: DataFrame, schema: str, rows_of: Callable[[_Conversation], Iterator[dict]]) -> DataFrame:
    folder = scratch_path(turns.sparkSession, "long-conversations")
    names = [column.split()[0] for column in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(column.split()[0], types[column.split()[1]]) for column in schema.split(", ")])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conversation in _conversations(batches, folder):
            for row in rows_of(conversation):
                rows.append(row)
                size += 100 + sum(len(value) for value in row.values() if isinstance(value, str))
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    first = F.left("role", F.lit(1))
    initial = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(NOTHING)
    ordered = faulty_turns(turns).withColumn("initial", initial)
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
    return ordered.mapInArrow(repair, schema).select(*names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations.

    ``turns`` has conv_id, turn, role and text; see ``faulty_turns`` for null and
    equal values. Blank and duplicate turns go. Otherwise a turn may keep its
    role, get another, or go, and empty turns may be put in, whatever costs
    least. Columns: conv_id, position from 0, role, text, and edit (K kept, R
    role changed, I put in). Conversations of which nothing is left have no row.
    """

    def rows_of(conversation: _Conversation) -> Iterator[dict]:
        for position, (role, text, edit) in enumerate(conversation.repaired()):
            yield {"conv_id": conversation.conv_id, "position": position, "role": role, "text": text, "edit": edit}

    return _repaired(turns, TURNS, rows_of)


def repair_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair's cost and edits.

    Columns: conv_id; gaps, the numbers missing between its first and last turn;
    how many turns are blank, duplicate or truncated; illegal, the neighbours
    whose roles may not follow each other; cost; audit, the edits in order as K
    (keep), R (change the role), D (delete) and I (insert); repaired_sha256 of
    the repaired turns as ``role:text`` lines. Of equally cheap repairs the one
    whose audit sorts first counts. ``conv_ids`` names conversations that may
    have no turn; they get a row of zeros.
    """
    report = _repaired(turns, REPORT, lambda conversation: iter([conversation.report()]))
    if conv_ids is None:
        return report
    names = [column.split()[0] for column in REPORT.split(", ")]
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    known = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    return known.join(report, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, empty.get(name, F.lit(0).cast("long"))).alias(name) for name in names[1:]]
    )
