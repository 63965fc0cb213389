"""Repair of conversations against trying all edits. All turns are invented."""

import itertools
import random
import re

from evflow.llm.conversation_repair import COSTS, TRUNCATED, Repair, repair_edits, repair_report

TURNS = "conv_id long, turn int, role string, text string, edit int, fault string"


def cheapest(rows):
    """(cost, initials) by trying every edit of every row, and up to two inserted turns in each gap."""
    best = None
    options = [("D", None)] + [("K", None), ("R", "u"), ("R", "a")]
    for edits in itertools.product(options, repeat=len(rows)):
        if any(e[0] != "D" and fault in ("blank", "duplicate") for e, (_, fault) in zip(edits, rows)):
            continue
        for gaps in itertools.product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            if sum(map(len, gaps)) > 2:
                continue
            roles, initials, cost = gaps[0], "I" * len(gaps[0]), 5 * sum(map(len, gaps))
            for (edit, new), (role, fault), gap in zip(edits, rows, gaps[1:]):
                roles += {"D": "", "K": role, "R": new}[edit] + gap
                initials += edit + "I" * len(gap)
                cost += COSTS[edit] + TRUNCATED * (edit != "D" and fault == "truncated")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, initials) < best):
                best = cost, initials
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(60):
        rows = [(rng.choice("suax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        repair = Repair()
        done = [x for row in rows for x in repair.add(row, *row)] + repair.finish()
        cost = sum(COSTS[e] + TRUNCATED * (e != "D" and e != "I" and row[1] == "truncated") for edits, row in done for e in edits)
        assert (cost, "".join(edits for edits, _ in done)) == cheapest(rows), rows
        assert [row for _, row in done if row] == rows


def test_settled_edits_leave_memory():
    rng, repair, most, settled = random.Random(2), Repair(), 0, 0
    for n in range(20000):
        role = "ua"[n % 2] if rng.random() < 0.9 else rng.choice("sua")
        settled += len(repair.add((n,), role, rng.choice([None] * 20 + ["blank", "truncated"])))
        most = max(most, len(repair.open))
    assert most < 100 and settled > 19900


def test_edits_of_a_conversation(spark):
    turns = [(1, 0, "user", "Hi?", 7, "x"), (1, 1, "user", "There.", 7, "x"), (1, 2, "assistant", "Yes.", 7, "x"), (1, 2, "assistant", "Yes.", 7, "x"),
             (1, 5, "user", " \n", 7, "x"), (1, None, "system", "Be kind.", 7, "x"), (None, 1, None, None, 7, "x")]
    edits = [tuple(r)[1:] for r in repair_edits(spark.createDataFrame(turns, TURNS)).collect() if r.conv_id == 1]
    assert edits == [(None, "system", None, "K", "system", "Be kind."), (0, "user", None, "D", None, None), (1, "user", None, "K", "user", "There."),
                     (2, "assistant", None, "K", "assistant", "Yes."), (2, "assistant", "duplicate", "D", None, None), (5, "user", "blank", "D", None, None)]
    report = {r.conv_id: tuple(r)[1:-1] for r in repair_report(spark.createDataFrame(turns, TURNS)).collect()}
    assert report == {1: (2, 1, 1, 0, 2, 6, "KDKKDD"), None: (0, 1, 0, 0, 0, 2, "D")}


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).collect() == []
