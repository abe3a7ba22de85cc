"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by turns
of user and assistant.  Messages can be kept (cost 0), given the other role (1)
or deleted (2), and empty ones inserted (5).  Blank messages and repeats of an
earlier one must go; a message that breaks off costs 5 more if it stays.

The messages of a conversation are read once, in order, by a Viterbi search
whose states are the role of the last message that stays.  The survivors of the
states form a tree of backpointers with reference counts.  Edits are given out
as soon as all survivors share them, so only undecided messages are held.  Of
equally cheap repairs the one with the least string of edits (D < I < K < R)
counts: survivors are ranked by their complete undecided edits.

Messages are taken by turn, null turns first, then by role and text.  Null roles
and texts count as empty.  Repeated rows are repeated messages.  Conversations
are told apart by ``conv_id``, null being one of them.  Other columns are dropped.
One conversation is read by one task, as a stream that Spark sorts on disk.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
BROKEN_OFF = 5

# The states are the initials of the last role that stays; at the start there is none.
START = ""
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
INSERTED = {START: "user", "s": "user", "u": "assistant", "a": "user"}
# Inserted messages that complete a conversation in each state.
MISSING = {START: 0, "a": 0, "u": 1, "s": 2}
# A survivor is dropped if another is cheaper by more than this: from the second
# state, whatever can follow the first one costs at most so much more.
DETOUR = {START: {"s": 10, "u": 7, "a": 2}, "s": {START: 0, "u": 5, "a": 0},
          "u": {START: 5, "s": 5, "a": 5}, "a": {START: 0, "s": 10, "u": 5}}

EDITS = "turn long, edit string, fault string, old_role string, role string, text string"
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
FAULTS = ("blank", "duplicate", "truncated")


def _moves(state: str, initial: str) -> list[tuple[str, int, str]]:
    """(edits, cost, next state) of all ways to take in a message after up to two inserted ones."""
    found, edits, cost = [(DELETE, COST[DELETE], state)], "", 0
    for _ in range(3):
        if initial and initial in FOLLOWS[state]:
            found.append((edits + KEEP, cost, initial))
        state = INSERTED[state][0]
        found.append((edits + REROLE, cost + COST[REROLE], state))
        edits, cost = edits + INSERT, cost + COST[INSERT]
    return found


MOVES = {(state, initial): _moves(state, initial) for state in FOLLOWS for initial in ("s", "u", "a", "")}


class _Step:
    """A message with the edits of one survivor; ``uses`` counts the steps and survivors that rest on it."""

    __slots__ = ("before", "edits", "message", "uses")

    def __init__(self, before: _Step | None, edits: str, message: tuple):
        self.before, self.edits, self.message, self.uses = before, edits, message, 1
        if before:
            before.uses += 1


class Repair:
    """The search over one conversation; ``out`` gets the decided edits in order."""

    def __init__(self, out: list[tuple]):
        self.out, self.state = out, START
        self.root = _Step(None, "", ())
        # Cost, rank among the survivors, and last step of each state.
        self.survivors = {START: (0, 0, self.root)}

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        message, best = (turn, role, text, fault), {}
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        stays = BROKEN_OFF if fault == "truncated" else 0
        for state, (cost, rank, step) in self.survivors.items():
            moves = MOVES[state, initial]
            for edits, more, after in moves[:1] if fault in ("blank", "duplicate") else moves:
                way = (cost + more + (stays if edits != DELETE else 0), rank, edits)
                if after not in best or way < best[after][0]:
                    best[after] = (way, step)
        kept = {s: x for s, x in best.items()
                if all(s == t or x[0][0] <= y[0][0] + DETOUR[s][t] for t, y in best.items())}
        # All survivors took in the same messages, so none's edits begin another's, and the order is final.
        order = sorted(kept, key=lambda s: kept[s][0][1:])
        new = {s: (kept[s][0][0], i, _Step(kept[s][1], kept[s][0][2], message)) for i, s in enumerate(order)}
        for _, _, step in self.survivors.values():
            self._release(step)
        self.survivors = new
        if self.root.uses == 1:
            self._give_out(next(iter(new.values()))[2], shared=True)

    def _release(self, step: _Step) -> None:
        step.uses -= 1
        while not step.uses and step.before:
            step = step.before
            step.uses -= 1

    def _give_out(self, step: _Step, shared: bool) -> None:
        """Put out the steps from the root to ``step``, or only those that all survivors share."""
        path = []
        while step is not self.root:
            path.append(step)
            step = step.before
        while path and (self.root.uses == 1 or not shared):
            self.root = path.pop()
            self.root.before = None
            self._edit(self.root.edits, self.root.message)

    def _edit(self, edits: str, message: tuple = ()) -> None:
        for edit in edits:
            if edit == INSERT:
                role = INSERTED[self.state]
                self.out.append((None, edit, None, None, role, ""))
            else:
                turn, old, text, fault = message
                role = {KEEP: old, REROLE: INSERTED[self.state], DELETE: None}[edit]
                self.out.append((turn, edit, fault, old, role, text if role is not None else None))
            if role is not None:
                self.state = role[0]

    def finish(self) -> None:
        _, _, state = min((cost + MISSING[s] * COST[INSERT], rank, s) for s, (cost, rank, _) in self.survivors.items())
        self._give_out(self.survivors[state][2], shared=False)
        self._edit(INSERT * MISSING[state])


def _repair_batches(batches, schema: pa.Schema):
    """Edits of conversations whose messages arrive in order."""
    search, current, keys, out = None, None, [], []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
        for conv, *message in zip(*columns):
            if search is None or conv != current:
                if search:
                    search.finish()
                    keys += [current] * (len(out) - len(keys))
                search, current = Repair(out), conv
            search.add(*message)
        keys += [current] * (len(out) - len(keys))
        yield _as_batch([(k, *row) for k, row in zip(keys, out)], schema)
        keys.clear()
        out.clear()
    if search:
        search.finish()
        yield _as_batch([(current, *row) for row in out], schema)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per edit, in order within each conversation.

    ``messages`` has conv_id, turn, role and text.  ``role`` and ``text`` are those
    after the edit, null where the message is deleted; ``fault`` is the message's
    first fault: blank, duplicate or truncated.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    fault = (F.when(trimmed == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = (messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
            .withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())))
            .withColumn("fault", fault).sortWithinPartitions("conv_id", *order, "seen").drop("seen"))
    schema = StructType([StructField("conv_id", messages.schema["conv_id"].dataType), *StructType.fromDDL(EDITS)])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _repair_batches(batches, arrow), schema)


class _Summary:
    """Counts of one conversation, and the digest of its repaired messages."""

    def __init__(self):
        self.faults, self.cost, self.illegal, self.edits = dict.fromkeys(FAULTS, 0), 0, 0, []
        self.turns, self.first, self.last, self.role = 0, None, None, None
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, turn, edit, fault, old_role, role, text) -> None:
        self.edits.append(edit)
        self.cost += COST[edit] + (BROKEN_OFF if fault == "truncated" and edit != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            self.illegal += self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
        if role is not None:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def _summary_batches(batches, schema: pa.Schema):
    summary, current = None, None
    for batch in batches:
        out = []
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or conv != current:
                if summary:
                    out.append((current, *summary.row()))
                summary, current = _Summary(), conv
            summary.add(*edit)
        yield _as_batch(out, schema)
    if summary:
        yield _as_batch([(current, *summary.row())], schema)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation for the result of ``repair_conversations``, taken as it is, in its order.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbouring messages whose roles cannot follow each other; ``audit`` is
    the string of edits and ``repaired_sha256`` the digest of the repaired
    messages, as ``role:text`` lines.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(SUMMARY)])
    arrow = to_arrow_schema(schema)
    return edits.mapInArrow(lambda batches: _summary_batches(batches, arrow), schema)
