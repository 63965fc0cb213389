"""Reports from a timer that events arm again, one chain per key.

An event arms a deadline if none is pending, and the first event after a
deadline arms the next. That looks sequential, but a chain forgets its past: in
a stretch of time, all that matters is the first event that arms. So

1. every stretch finds, for each event that may arm first, the last deadline it
   leads to, by pointer doubling over "the next event that arms";
2. a fold over these few events per key finds which one does arm first;
3. every stretch follows its chain from there and counts.

A busy key is shared by as many tasks as it has stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evflow.operators.ordered import time_bucket
from evflow.operators.sequential import GroupFold, fold_sorted_groups

STRETCH_MS = 600_000
OWN, NEXT = 0, 1  # events of a stretch, and those just behind its end


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join batches sorted by (key, stretch) so that no such group is cut.
    Yields a table and the first row of each of its groups."""
    held: list[pa.RecordBatch] = []

    def first_rows(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(len(table) - 1, 0), bool)
        for column in (table.column("key"), table.column("stretch")):
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        return np.flatnonzero(np.concatenate([[True], new]))

    for batch in filter(len, batches):
        if held and (batch["key"][0] != held[-1]["key"][-1] or batch["stretch"][0] != held[-1]["stretch"][-1]):
            table = pa.Table.from_batches(held)
            yield table, first_rows(table)
            held = []
        last = int(first_rows(pa.Table.from_batches([batch]))[-1])
        if last:
            table = pa.Table.from_batches([*held, batch.slice(0, last)])
            yield table, first_rows(table)
            held = []
        held.append(batch.slice(last))
    if held:
        table = pa.Table.from_batches(held)
        yield table, first_rows(table)


class Chains:
    """Events of many groups in order of time, and where their timers lead."""

    def __init__(self, table: pa.Table, first: np.ndarray, delay: int, width: int):
        self.times = table["ts"].to_numpy()
        self.group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(table))))
        self.first, self.start = first, table["stretch"].to_numpy() * width
        # Times within a stretch and a delay behind it, one group after the other.
        place = self.group * (2 * (width + delay)) + self.times - self.start
        self.covered = np.searchsorted(place, place + delay, "right")  # first event after the deadline
        own = np.append(table["kind"].to_numpy() == OWN, False)
        follows = np.minimum(self.covered, len(self.times))
        self.arms_next = own[follows] & (np.append(self.group, -1)[follows] == self.group)

    def last(self) -> np.ndarray:
        """The last event that arms in each event's chain."""
        link = np.where(self.arms_next, self.covered, np.arange(len(self.times)))
        while not np.array_equal(further := link[link], link):
            link = further
        return link


class _FirstToArm(GroupFold):
    """The event of each stretch that arms first, given all that may."""

    def start(self, key):
        return None, None, None

    def rows(self, key, state, cols):
        stretch, deadline, later = state
        out = []
        for now, time, leads_to in zip(cols["stretch"].tolist(), cols["ts"].tolist(), cols["leads_to"].tolist()):
            if now != stretch:
                stretch, deadline, later = now, deadline if later is None else later, None
            if later is None and (deadline is None or time > deadline):
                later = leads_to
                out.append((*key, now, time))
        return (stretch, deadline, later), out


def periodic_reports(events: DataFrame, delay_ms: int, width_ms: int = STRETCH_MS) -> DataFrame:
    """(key, deadline, cnt) of every deadline armed by events (key, ts).

    ``cnt`` is the number of the key's events up to the deadline. Keys and times
    are not null, and events at the same time count each.
    """
    width_ms = max(width_ms, 2 * delay_ms)
    events = events.select("key", time_bucket("ts", width_ms).alias("stretch"), "ts")
    in_order = lambda df: df.repartition("key", "stretch").sortWithinPartitions("key", "stretch", "ts")
    kind = events.schema["key"].dataType.simpleString()

    def leads(batches):
        for table, first in whole_groups(batches):
            chains = Chains(table, first, delay_ms, width_ms)
            times, new = chains.times, np.zeros(len(table), bool)
            new[first] = True
            before = np.concatenate([[0], times[:-1]])
            # A deadline from before the stretch ends less than a delay into it.
            may = np.flatnonzero(new | (before < chains.start + delay_ms) & (times != before))
            yield pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(may)), pa.array(table["stretch"].to_numpy()[may]), pa.array(times[may]),
                                              pa.array(times[chains.last()[may]] + delay_ms)], names=["key", "stretch", "ts", "leads_to"])

    candidates = (in_order(events.withColumn("kind", F.lit(OWN)))
                  .mapInArrow(leads, f"key {kind}, stretch long, ts long, leads_to long"))
    armed = fold_sorted_groups(candidates, ["key"], ["stretch", "ts"], _FirstToArm(), StructType.fromDDL(f"key {kind}, stretch long, first long"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = events.groupBy("key", "stretch").agg(F.count("*").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    entries = sizes.join(armed, ["key", "stretch"]).select("key", "stretch", "earlier", "first")

    def reports(batches):
        for table, first in whole_groups(batches):
            chains = Chains(table, first, delay_ms, width_ms)
            entry = table["first"].to_numpy()
            at = np.flatnonzero((chains.times == entry) & (np.concatenate([[True], (chains.times[1:] != chains.times[:-1]) | (chains.group[1:] != chains.group[:-1])])))
            while len(at):
                counted = table["earlier"].to_numpy()[at] + chains.covered[at] - first[chains.group[at]]
                yield pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(at)), pa.array(chains.times[at] + delay_ms), pa.array(counted)],
                                                 names=["key", "deadline", "cnt"])
                at = chains.covered[at[chains.arms_next[at]]]

    # The last deadline of a stretch also counts events just behind its end.
    behind = (events.where(F.col("ts") - F.col("stretch") * width_ms < delay_ms)
              .select("key", (F.col("stretch") - 1).alias("stretch"), "ts", F.lit(NEXT).alias("kind")))
    rows = events.withColumn("kind", F.lit(OWN)).unionByName(behind).join(entries, ["key", "stretch"])
    return in_order(rows).mapInArrow(reports, f"key {kind}, deadline long, cnt long")
