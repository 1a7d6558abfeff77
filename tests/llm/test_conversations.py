"""Conversation repair against a search through all edits.  The turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import cache

from filmtally.llm.conversations import cheapest_edits, edited, faults, repair_conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def best_by_search(turns, found):
    """(cost, initials) of the cheapest repair, ties to the first in alphabetical order, over all edits with up to len + 2 insertions."""

    @cache
    def ways(at: int, inserts: int, roles: str):
        options = []
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            options.append((0, ""))
        if re.fullmatch(r"s?(ua)*u?", roles):  # the rest can still be made to fit
            if inserts:
                options += [(cost + 2, "I" + rest) for r in "ua" for cost, rest in ways(at, inserts - 1, roles + r)]
            if at < len(turns):
                options += [(cost + 3, "D" + rest) for cost, rest in ways(at + 1, inserts, roles)]
                if found[at] not in ("blank", "duplicate"):
                    cut = found[at] == "truncated"
                    options += [(cost + cut, "K" + rest) for cost, rest in ways(at + 1, inserts, roles + (turns[at][0][:1] or "-"))]
                    options += [(cost + 2 + cut, "R" + rest) for r in "ua" for cost, rest in ways(at + 1, inserts, roles + r)]
        return [min(options)] if options else []

    return ways(0, len(turns) + 2, "")[0]


def test_repairs_are_the_cheapest_and_first():
    draw = random.Random(5)
    for _ in range(400):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(["Yes.", "No!", "cut off", " \n", "Why?"])) for _ in range(draw.randrange(6))]
        found = faults(turns)
        cost, audit = cheapest_edits(turns, found)
        assert (cost, audit) == best_by_search(turns, found), turns
        assert WELL_FORMED.fullmatch("".join(t["role"][:1] for t in edited(turns, audit)))


def test_faults_in_order():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", "\t"), ("user", "\t"), ("assistant", "Hi. "), ("assistant", "and"), ("user", "end ")]
    assert faults(turns) == ["", "duplicate", "blank", "blank", "", "truncated", "truncated"]


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"),
        (1, 3, "assistant", "Hello.", "x"),
        (2, None, None, None, "x"),
        (2, None, None, None, "x"),
        (None, 5, "user", "Well", "x"),
        (4, 1, "assistant", "b. " + "long " * 50_000 + ".", "x"),
        (4, 1, "assistant", "a.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, _turns string")
    ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert set(got) == {None, 1, 2, 3, 4}
    assert (got[1].gaps, got[1].illegal, got[1].cost, got[1].audit) == (2, 0, 0, "KK")
    assert (got[2].gaps, got[2].blank, got[2].illegal, got[2].cost, got[2].audit, got[2].repaired) == (0, 2, 1, 6, "DD", [])
    assert (got[3].gaps, got[3].illegal, got[3].cost, got[3].audit) == (0, 0, 0, "")
    assert (got[None].truncated, got[None].cost, got[None].audit) == (1, 3, "D")
    assert (got[4].cost, got[4].audit, got[4].repaired[0].text) == (2, "RK", "a.")
    assert repair_conversations(turns.limit(0)).count() == 0
