"""Repair of the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Its rows may be kept, deleted or given another role, and
empty turns may be inserted; each edit has a cost. A Viterbi search goes through
the rows in order and keeps the cheapest edits that lead to each state (what the
last turn is). The survivors' edits form a tree of backpointers whose nodes
count the references to them. Once a row has a single node left, all survivors
agree on it and its edits are final. So memory is bounded by the rows that are
still open, however long a conversation is.

Among equally cheap edits the ones with the least initials are taken (D, I, K,
R in this order), compared over all open rows. No survivor's initials begin
with all of another's, since each ends with a row's own edit. So the order of
two survivors is that of their parents, and for one parent that of the new
initials: a rank for each survivor is enough to compare their whole histories.
"""

from __future__ import annotations

import hashlib
from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5  # on top, for a truncated row that stays

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# The turn that may come next in each state, apart from a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# What a state can cost more than ASSISTANT and still win: only START can keep a
# system turn, which a survivor in ASSISTANT would have to delete.
LEAD = {START: COSTS["D"] - COSTS["K"], SYSTEM: 0}


def _inserted(state: int) -> list[tuple[int, int]]:
    """(state, number of turns) that inserting turns leads to."""
    reached = {state: 0}
    at = state
    while NEXT[at] not in reached:
        reached[NEXT[at]] = reached[at] + 1
        at = NEXT[at]
    return list(reached.items())


@lru_cache(None)
def steps(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) for a row of a kind: the best
    way between any two states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    kind = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    extra = TRUNCATED if fault == "truncated" else 0
    for before in (START, *ROLES):
        for at, turns in _inserted(before):
            options = [(at, "D", 0)]
            if fault not in ("blank", "duplicate"):
                options.append((NEXT[at], "R", extra))
                if kind == NEXT[at] or kind == SYSTEM and at == START:
                    options.append((kind, "K", extra))
            for after, edit, more in options:
                way = (turns * COSTS["I"] + COSTS[edit] + more, "I" * turns + edit)
                best[before, after] = min(way, best.get((before, after), way))
    return [(*ends, *way) for ends, way in best.items()]


class Repair:
    """Edits of one conversation. ``add`` and ``finish`` return the rows that
    have become final, each as (edits, row)."""

    def __init__(self):
        # A node is [parent, references, edits, depth].
        self.survivors = {START: (0, 0, [None, 1, "", -1])}
        self.open: deque[tuple[tuple, list[list]]] = deque()
        self.depth = 0

    def add(self, row: tuple, initial: str, fault: str | None) -> list[tuple[str, tuple]]:
        ways: dict[int, tuple] = {}
        for before, after, cost, edits in steps(initial, fault):
            if before in self.survivors:
                total, rank, node = self.survivors[before]
                way = (total + cost, rank, edits, node)
                if after not in ways or way[:3] < ways[after][:3]:
                    ways[after] = way
        if ASSISTANT in ways:
            for state in (START, SYSTEM):
                if state in ways and ways[state][0] > ways[ASSISTANT][0] + LEAD[state]:
                    del ways[state]
        self._replace({state: (total, rank, edits, [node, 1, edits, self.depth]) for state, (total, rank, edits, node) in ways.items()}, row)
        self.depth += 1
        return self._final()

    def _replace(self, new: dict[int, tuple], row: tuple) -> None:
        self.open.append((row, [way[3] for way in new.values()]))
        for way in new.values():
            way[3][0][1] += 1
        old = [node for _, _, node in self.survivors.values()]
        order = sorted(new, key=lambda state: new[state][1:3])
        self.survivors = {state: (new[state][0], rank, new[state][3]) for rank, state in enumerate(order)}
        for node in old:
            self._release(node)

    def _release(self, node: list) -> None:
        first = self.depth - len(self.open) + 1
        while node is not None:
            node[1] -= 1
            if node[1] or node[3] < first:
                return
            living = self.open[node[3] - first][1]
            living[:] = [other for other in living if other is not node]
            node = node[0]

    def _final(self) -> list[tuple[str, tuple]]:
        done = []
        while self.open and len(self.open[0][1]) == 1:
            row, (node,) = self.open.popleft()
            node[0] = None
            done.append((node[2], row))
        return done

    def finish(self) -> list[tuple[str, tuple | None]]:
        """The remaining rows, and turns inserted behind the last one."""
        ends = [(total + turns * COSTS["I"], rank, turns, node) for state, (total, rank, node) in self.survivors.items()
                for at, turns in _inserted(state) if at in (START, ASSISTANT)]
        _, _, turns, node = min(ends, key=lambda end: end[:3])
        edits = []
        for _ in self.open:
            edits.append(node[2])
            node = node[0]
        done = [(edit, row) for edit, (row, _) in zip(reversed(edits), self.open)]
        return done + [("I" * turns, None)] * (turns > 0)


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) of all rows, those of a conversation
    in order and in one partition.

    ``fault`` is the first that holds: blank (no character but spaces),
    duplicate (an earlier row has the same role and text) or truncated (the
    last character isn't ``.``, ``!`` or ``?``); null for none.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    end = F.rtrim("text", F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair_edits(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations in (conv_id, turn, role, text).

    One row per edit, in order within a conversation: ``edit`` is K (kept), R
    (given another role), D (deleted) or I (inserted); ``new_role`` and
    ``new_text`` are the repaired turn, null if deleted; turn, role and fault
    (see ``with_faults``) are the row's own, null if inserted. Rows are taken by
    turn, null first, then role and text. Null roles and texts are empty; a
    null conv_id is one conversation. Repeated rows are duplicates. Other
    columns are ignored. An empty table gives an empty result.

    A conversation passes through one task as a stream; sorting may spill.
    """
    names = ["conv_id", "turn", "role", "fault", "edit", "new_role", "new_text"]

    def run(batches):
        now, repair, state, made = None, None, START, []

        def write(done):
            nonlocal state
            for edits, row in done:
                for edit in edits:
                    turn, role, text, fault = row if edit != "I" else (None, None, "", None)
                    if edit == "D":
                        made.append((now[0], turn, role, fault, "D", None, None))
                        continue
                    if edit == "K":
                        new = role
                        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    else:
                        state = NEXT[state]
                        new = ROLES[state]
                    made.append((now[0], turn, role, fault, edit, new, text))

        def batch_of():
            columns = [pa.array(c, t) for c, t in zip(zip(*made), kinds)]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        kinds = None
        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), *[pa.string()] * 5]
            for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv:
                    if repair:
                        write(repair.finish())
                    now, repair, state = (conv,), Repair(), START
                # The text of a row that must go is not needed any more.
                write(repair.add((turn, role, None if fault in ("blank", "duplicate") else text, fault), role[:1], fault))
            if made:
                yield batch_of()
        if repair:
            write(repair.finish())
            if made:
                yield batch_of()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return with_faults(turns).mapInArrow(run, f"conv_id {kind}, turn long, role string, fault string, edit string, new_role string, new_text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation about its repair (see ``repair_edits``).

    gaps: missing numbers between the smallest and the largest turn. blank,
    duplicate and truncated: rows with these faults. illegal: neighbouring rows
    whose roles can't follow each other. cost and audit: cost and initials of
    all edits. repaired_sha256: digest of the repaired turns as lines of
    ``role:text``.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    class Report:
        def __init__(self):
            self.first = self.last = self.role = None
            self.turns = self.illegal = self.cost = self.lines = 0
            self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            self.audit, self.digest = bytearray(), hashlib.sha256()

        def add(self, turn, role, fault, edit, new_role, new_text):
            self.audit += edit.encode()
            self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                self.digest.update(("\n" * (self.lines > 0) + f"{new_role}:{new_text}").encode())
                self.lines += 1
            if edit == "I":
                return
            if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1

        def values(self):
            gaps = self.last - self.first + 1 - self.turns if self.turns else 0
            return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()

    def run(batches):
        now, report, made = None, None, []
        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv:
                    if report:
                        made.append((now[0], *report.values()))
                    now, report = (conv,), Report()
                report.add(*edit)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), [kind, *[pa.int64()] * 6, pa.string(), pa.string()])], names=names)
                made = []
        if report:
            made.append((now[0], *report.values()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), [kind, *[pa.int64()] * 6, pa.string(), pa.string()])], names=names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return repair_edits(turns).mapInArrow(run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
