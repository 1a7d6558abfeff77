"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A well-formed conversation has an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Edits get it there:
keeping a turn is free, giving it the role that fits costs 2, deleting it costs
3, and inserting an empty turn costs 2.  Blank and repeated turns must go; a
turn that is cut off costs 1 more if it stays.

One integer holds a whole candidate repair: its high digits are the cost, its
low digits the initials of the edits in order, from the highest digit down and
padded with zeros.  The smallest integer is thus the cheapest repair, and of
equally cheap ones the first in alphabetical order, so a plain minimum decides
every step of the search.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
DIGIT = 3  # bits of an edit's initial
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
INITIALS = " DIKR"
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none ("")."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def kept_state(state: int, role: str) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if state == START and role[:1] == "s":
        return SYSTEM
    return FITTING[state] if role[:1] == ROLES[FITTING[state]][0] else None


def cheapest_edits(turns: list[tuple[str, str]], found: list[str]) -> tuple[int, str]:
    """The cost and the edits' initials of the best repair."""
    width = DIGIT * (3 * len(turns) + 4)  # two edits of each turn and its share of inserted ones fit in
    low = (1 << width) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        """``rest`` with one more edit in front."""
        return ((rest >> width) + cost << width) | LETTERS[edit] << width - DIGIT | (rest & low) >> DIGIT

    def with_inserts(best: dict[int, int]) -> dict[int, int]:
        for _ in range(2):  # a user and an assistant turn; more never help
            best = {state: min(best[state], before("I", 2, best[fitting])) for state, fitting in FITTING.items()}
        return best

    no_end = 9 << width  # dearer than inserting what is missing
    best = with_inserts({START: 0, SYSTEM: no_end, USER: no_end, ASSISTANT: 0})
    for (role, _), fault in zip(reversed(turns), reversed(found)):
        now = {}
        for state in FITTING:
            ways = [before("D", 3, best[state])]
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                ways.append(before("R", 2 + cut, best[FITTING[state]]))
                if (after := kept_state(state, role)) is not None:
                    ways.append(before("K", cut, best[after]))
            now[state] = min(ways)
        best = with_inserts(now)
    digits = best[START] & low
    initials = (INITIALS[digits >> at & 7] for at in range(width - DIGIT, -1, -DIGIT))
    return best[START] >> width, "".join(initials).rstrip()


def edited(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns after the edits."""
    state, rest, out = START, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = kept_state(state, role) if edit == "K" else FITTING[state]
        out.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """One conversation's (turn, role, text) in order: its faults and its best repair."""
    rows = [(role, text) for _, role, text in turns]
    numbers = {n for n, _, _ in turns if n is not None}
    found = faults(rows)
    cost, audit = cheapest_edits(rows, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": edited(rows, audit),
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id: its numbers of faults, the cost and initials of its edits (``audit``), and the turns after them (``repaired``).

    ``rows`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, nulls first, and under one number by role and
    text.  A null role or text counts as one space, so such a text is blank;
    rows without a conv_id form one conversation.  The ids in
    ``conversations`` get a row even if they have no turn: zeros and no edits.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault.
    A conversation is repaired in one piece, so it must fit into one row.
    """
    text = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = rows.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), *text).alias("_turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired array<struct<role: string, text: string>>"

    def run(batches):
        fields = [*((c, pa.int64()) for c in COUNTS), ("audit", pa.string())]
        fields.append(("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))))
        for batch in batches:
            done = [repair([(t["turn"], t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column("_turns")]
            columns = [pa.array([d[name] for d in done], kind) for name, kind in fields]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *(name for name, _ in fields)])

    return grouped.mapInArrow(run, schema)
