"""Repair of conversations whose turns are damaged, with the cheapest edits.

A sound conversation is an optional system message followed by pairs of a user's
and an assistant's message, all complete.  Each conversation streams through one
task in the order of its turns.  A Viterbi search keeps, for each of the four
places in that pattern, the cheapest way to get there (the survivor).  Survivors
share their older edits, which are held once as a tree.  As soon as all survivors
descend from one node, the edits above it are certain and leave memory.  Between
equally cheap ways, the whole texts of their edits decide.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs of edits, and of leaving a truncated message in
START, SYSTEM, USER, ASSISTANT = range(4)       # places in the pattern: what the last message is
_INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# _BEHIND[p][q]: what a way at place p pays at most to end like any way at place q.
_BEHIND = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))
_NEXT = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,)}
_SPACE = " \t\n\x0b\f\r"
ROWS_AT_ONCE = 5_000


class Edit(NamedTuple):
    """One edit: (K)eep, (R)erole, (D)elete or (I)nsert, with the message before and after it."""

    edit: str
    turn: int | None
    role_before: str | None
    fault: str | None
    role: str | None
    text: str | None
    cost: int


def _steps(initial: str, gone: bool, truncated: bool) -> list[list[tuple[int, int, str]]]:
    """For each place: the cheapest (from, cost, edits) over one message of this kind."""
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))

    for start in range(4):
        place = start
        for inserts in range(3):
            cost, edits = INSERT * inserts, "I" * inserts
            offer(start, place, cost + DELETE, edits + "D")
            if not gone:
                cost += TRUNCATED * truncated
                if place in _NEXT.get(initial, ()):
                    offer(start, "sua".index(initial) + 1, cost, edits + "K")
                offer(start, _INSERTED[place], cost + REROLE, edits + "R")
            place = _INSERTED[place]
    return [[(start, *best[start, end]) for start in range(4) if (start, end) in best] for end in range(4)]


_STEPS = {(i, gone, truncated): _steps(i, gone, truncated) for i in ("s", "u", "a", "") for gone in (False, True) for truncated in (False, True)}


class _Node:
    """A stretch of edits, one entry per message; ``heirs`` counts the nodes and survivors that continue it."""

    __slots__ = ("edits", "parent", "heirs")

    def __init__(self, parent: _Node | None, edits: list[str]):
        self.edits, self.parent, self.heirs = edits, parent, 1
        if parent:
            parent.heirs += 1


def _drop(node: _Node | None) -> None:
    while node:
        node.heirs -= 1
        if node.heirs:
            return
        node = node.parent


class Repair:
    """The search over one conversation; ``add`` and ``finish`` return the edits that have become certain."""

    def __init__(self) -> None:
        self.survivors = {START: (0, 0, _Node(None, []))}  # place: (cost, order among the survivors' edits, node)
        self.waiting: deque[tuple[int | None, str, str, str | None]] = deque()
        self.place = START  # after the edits handed out

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[Edit]:
        body = text.rstrip(_SPACE)
        fault = "blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else None
        self.waiting.append((turn, role, text, fault))
        initial = role[:1] if role[:1] in _NEXT else ""
        old, found = self.survivors, {}
        for place, steps in enumerate(_STEPS[initial, fault in ("blank", "duplicate"), fault == "truncated"]):
            ways = [(old[start][0] + cost, old[start][1], edits, start) for start, cost, edits in steps if start in old]
            if ways:
                found[place] = min(ways)
        found = {q: way for q, way in found.items() if not any(way[0] > other[0] + _BEHIND[p][q] for p, other in found.items())}
        order = {q: i for i, q in enumerate(sorted(found, key=lambda q: found[q][1:3]))}
        users = [start for *_, start in found.values()]
        new = {}
        for place, (cost, _, edits, start) in found.items():
            node = old[start][2]
            if users.count(start) == 1:
                node.edits.append(edits)
            else:
                node = _Node(node, [edits])
            new[place] = cost, order[place], node
        for start, (_, _, node) in old.items():
            if users.count(start) != 1:
                _drop(node)
        self.survivors = new
        return self._certain()

    def _certain(self) -> list[Edit]:
        """Hand out the edits above the first node that more than one heir continues."""
        _, _, node = next(iter(self.survivors.values()))
        chain = [node]
        while node.parent:
            chain.append(node := node.parent)
        out = self._edits(chain[-1].edits)
        while chain[-1].heirs == 1 and len(chain) > 1:
            chain.pop()
            out += self._edits(chain[-1].edits)
        chain[-1].edits, chain[-1].parent = [], None
        return out

    def _edits(self, steps: list[str]) -> list[Edit]:
        out = []
        for step in steps:
            for _ in step[:-1]:
                out.append(self._insert())
            turn, role, text, fault = self.waiting.popleft()
            left_in = TRUNCATED * (fault == "truncated")
            if step[-1] == "D":
                out.append(Edit("D", turn, role, fault, None, None, DELETE))
            elif step[-1] == "K":
                self.place = "sua".index(role[0]) + 1
                out.append(Edit("K", turn, role, fault, role, text, left_in))
            else:
                self.place = _INSERTED[self.place]
                out.append(Edit("R", turn, role, fault, _ROLES[self.place], text, REROLE + left_in))
        return out

    def _insert(self) -> Edit:
        self.place = _INSERTED[self.place]
        return Edit("I", None, None, None, _ROLES[self.place], "", INSERT)

    def finish(self) -> list[Edit]:
        missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        _, _, place = min((cost + INSERT * missing[q], order, q) for q, (cost, order, _) in self.survivors.items())
        for other in self.survivors.keys() - {place}:
            _drop(self.survivors.pop(other)[2])
        return self._certain() + [self._insert() for _ in range(missing[place])]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[Edit]]]:
    """(conversation, edits) in order, for messages that arrive in order; a conversation may come in many parts."""
    current, repair = None, None
    for batch in batches:
        for conv, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv != current:
                if repair:
                    yield current, repair.finish()
                current, repair = conv, Repair()
            if edits := repair.add(turn, role, text, repeated):
                yield current, edits
    if repair:
        yield current, repair.finish()


def _in_order(conversations: DataFrame) -> DataFrame:
    """All messages of a conversation in one task, by turn, with a mark on those that repeat an earlier one."""
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    ordered = rows.withColumn("nth", nth).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "nth")
    return ordered.select("conv_id", "turn", "role", "text", (F.col("nth") > 1).alias("repeated"))


def _map(ordered: DataFrame, rows: str, fill) -> DataFrame:
    schema = T.StructType([ordered.schema["conv_id"], *T.StructType.fromDDL(rows).fields])
    arrow = to_arrow_schema(schema)

    def work(batches):
        held = []
        for row in fill(_repaired(batches)):
            held.append(row)
            if len(held) == ROWS_AT_ONCE:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                held = []
        if held:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    return ordered.mapInArrow(work, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit, numbered by ``step`` within its conversation, with the message before and after it.

    Messages count by turn, those without one first; messages of one turn by
    role and text.  A message is ``blank``, a ``duplicate`` of an earlier role and
    text, or ``truncated`` (it doesn't end in ``.``, ``!`` or ``?``), whichever
    comes first; blank ones and duplicates must go.  A null text is blank, a null
    role is none of the three.  A null ``conv_id`` is a conversation too.  Rows
    without an edit to hand out yet wait in memory, normally a few at a time.
    """
    def fill(parts):
        current, step = None, 0
        for conv, edits in parts:
            if conv != current:
                current, step = conv, 0
            for edit in edits:
                step += 1
                yield conv, step, *edit

    return _map(_in_order(conversations), "step long, edit string, turn long, role_before string, fault string, role string, text string, cost long", fill)


class _Summary:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.turns, self.illegal, self.cost = 0, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, edit: Edit) -> None:
        self.cost += edit.cost
        self.audit.append(edit.edit)
        if edit.edit != "I":
            if edit.turn is not None and edit.turn != self.last:
                self.first = edit.turn if self.first is None else self.first
                self.last, self.turns = edit.turn, self.turns + 1
            if edit.fault:
                self.faults[edit.fault] += 1
            initial = edit.role_before[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit.edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{edit.role}:{edit.text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_summaries(conversations: DataFrame) -> DataFrame:
    """Per conversation: its missing turns, faults and illegal neighbours, and the cost, letters and digest of its repair.

    The digest is the SHA-256 of the repaired ``role:text`` lines, so one task
    reads a whole conversation, but never holds it.
    """
    def fill(parts):
        current, summary = None, None
        for conv, edits in parts:
            if summary is None or conv != current:
                if summary:
                    yield current, *summary.row()
                current, summary = conv, _Summary()
            for edit in edits:
                summary.add(edit)
        if summary:
            yield current, *summary.row()

    return _map(_in_order(conversations), "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string", fill)
