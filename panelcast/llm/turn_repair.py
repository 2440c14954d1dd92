"""The cheapest repair of a conversation's turn order, by weighted interval parsing.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant: ``(s?(ua)+)?``.  Its grammar in
Chomsky normal form has one symbol for each pair of states of that pattern: a
span of turns derives the symbol if edits make it lead from the one to the
other.  A cell holds, for each symbol, the cheapest edits of its span and the
first of them in alphabetical order.  Cells are filled from single turns upward
to ever longer spans.  As the pattern is regular, every way to split a span gives
the same cell, so one split is enough, and the parts of a very long
conversation are parsed by different tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import WORD_SPACE, map_arrow, written

#: States of the pattern, and where each speaker's initial leads.
OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(OPENING, "s"): AFTER_SYSTEM, (OPENING, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
COMPLETE = (OPENING, AFTER_ASSISTANT)
#: Costs of the edits, named by their initials, and of leaving a truncated turn in place.
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
SPEAKERS = {"u": "user", "a": "assistant"}
#: How a turn is written for the parser: its speaker's initial, or ``-``, and its first fault.
SOUND, CUT, REMOVED = ".", "t", "x"
#: Spans of up to this many turns are remembered, as most conversations look alike.
SHORT = 32

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans."""
    out: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for (also_b, c), (more, later) in right.items():
            if b == also_b:
                out[a, c] = min(out.get((a, c), (1 << 62, "")), (cost + more, edits + later))
    return out


def _insertions() -> Cell:
    """What inserted turns alone can do: no longer than the states they lead through."""
    none = {(s, s): (0, "") for s in range(4)}
    one = none | {(s, to): (COST["I"], "I") for (s, who), to in NEXT.items() if who in SPEAKERS}
    return reduce(_joined, [one] * 3, none)


INSERTED = _insertions()


@cache
def _turn_cell(initial: str, fault: str) -> Cell:
    """One turn, with any insertions before it."""
    cell = {(s, s): (COST["D"], "D") for s in range(4)}
    if fault != REMOVED:
        for (s, who), to in NEXT.items():
            edit = "K" if who == initial else "R"
            if who == initial or who in SPEAKERS:
                cell[s, to] = COST[edit] + TRUNCATED * (fault == CUT), edit
    return _joined(INSERTED, cell)


def _parse(signs: str) -> Cell:
    cells = [_turn_cell(signs[i], signs[i + 1]) for i in range(0, len(signs), 2)]
    while len(cells) > 1:
        pairs = [_joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0]


_remembered = lru_cache(20_000)(_parse)


def parse_span(signs: str) -> Cell:
    """The cell of a span of at least one turn, two characters each."""
    return _remembered(signs) if len(signs) <= 2 * SHORT else _parse(signs)


def cheapest(cells: list[Cell]) -> tuple[int, str]:
    """Cost and edits that make adjacent spans a sound conversation."""
    whole = _joined(reduce(_joined, cells), INSERTED)
    return min(whole[OPENING, end] for end in COMPLETE if (OPENING, end) in whole)


def illegal_pairs(signs: str) -> int:
    """Adjacent turns whose speakers may not follow one another."""
    initials = signs[::2]
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))


def edited_turns(signs: str, edits: str, state: int):
    """``row, step, edit, role`` for each edit but keeping; a turn's own step is 0, what is inserted before it has lower ones."""
    row, inserted = 0, []
    for edit in edits:
        who = "a" if state == AFTER_USER else "u"
        if edit == "I":
            inserted.append(SPEAKERS[who])
        else:
            yield from ((row, i - len(inserted), "I", role) for i, role in enumerate(inserted))
            inserted = []
            if edit == "K":
                who = signs[2 * row]
            else:
                yield row, 0, edit, SPEAKERS[who] if edit == "R" else None
            row += 1
        if edit != "D":
            state = NEXT[state, who]
    yield from ((row - 1, i + 1, "I", role) for i, role in enumerate(inserted))


def _portions(parts: list[str], edits: str) -> list[tuple[str, int]]:
    """The edits of each part of a conversation and the state in which it begins."""
    out, at, state = [], 0, OPENING
    for n, signs in enumerate(parts):
        begin, began, row = at, state, 0
        while at < len(edits) and (2 * row < len(signs) or n == len(parts) - 1):
            edit = edits[at]
            if edit != "D":
                state = NEXT[state, signs[2 * row] if edit == "K" else "a" if state == AFTER_USER else "u"]
            row += edit != "I"
            at += 1
        out.append((edits[begin:at], began))
    return out


@dataclass
class Repair:
    """``report`` has a row for each conversation, ``turns`` the repaired ones in the order of ``place, step``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of ``turns(conv_id, turn, role, text)`` and mend the order of speakers at the least cost.

    Turns are ordered by ``turn``, nulls first, then role and text.  The first
    fault of a turn counts: it is blank, a duplicate (role and text came
    earlier in the conversation) or truncated (its last visible character is none of
    ``.!?``).  Edits: Keep costs 0, Rerole to user or assistant 3, Delete 4,
    Insert an empty turn 3; blank and duplicate turns must go, and a truncated
    one that stays costs 3 more.  Of equally cheap repairs the one whose edits'
    initials come first in the alphabet is taken.

    ``report``: ``conv_id, gaps`` (missing numbers between the first and last
    ``turn``), ``blank, duplicate, truncated, illegal`` (neighbours that may not
    follow one another), ``cost, audit`` (initials of the edits).  ``turns``:
    ``conv_id, place, step, role, text``.  A null role or text is empty, turns
    without ``conv_id`` are left out, and an empty table gives empty results.
    """
    keys = ["conv_id", "turn", "role", "text", "spread"]  # the last one lets tasks share any number of equal turns
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *filled, F.monotonically_increasing_id().alias("spread"))
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("spread")
    # An increasing id numbers the rows of each partition from a multiple of 2^33.
    ordered = written(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    visible = F.rtrim("text", F.lit(WORD_SPACE.decode()))
    initial = F.substring("role", 1, 1)
    marks = ordered.select(
        "conv_id", "turn", "place", F.shiftright("place", 33).alias("part"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("said"),
    )
    repeated = marks.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut"), "truncated")
    marks = written(marks.join(repeated, ["conv_id", "said"], "left").select("conv_id", "turn", "place", "part", "initial", fault.alias("fault")), "turn-faults")

    kinds = ("blank", "duplicate", "truncated")
    by_turn = marks.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counts = by_turn.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(k).alias(k) for k in kinds])

    sign = F.concat("initial", F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), REMOVED).otherwise(SOUND))
    signs = F.array_join(F.array_sort(F.collect_list(F.struct("place", sign.alias("sign")))).sign, "")
    spans = marks.groupBy("conv_id", "part").agg(F.min("place").alias("place"), signs.alias("signs"))
    cells = map_arrow(spans, _parse_spans, f"conv_id long, place long, signs string, cell {CELL}")
    whole = cells.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "signs", "cell"))).alias("spans"))
    parsed = written(map_arrow(whole, _parse_conversations, f"conv_id long, illegal long, cost long, audit string, parts array<{PART}>"), "parsed-conversations")
    edits = map_arrow(parsed.where("audit rlike '[^K]'").select("conv_id", F.inline("parts")), _list_edits, EDITS)
    edits = written(edits, "turn-edits")

    changed = edits.where("edit <> 'I'").select("place", "edit", F.col("role").alias("new_role"))
    kept = ordered.join(changed, "place", "left").where("edit is null or edit <> 'D'")
    kept = kept.select("conv_id", "place", F.lit(0).alias("step"), F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edits.where("edit = 'I'").select("conv_id", "place", "step", "role", F.lit("").alias("text"))
    report = counts.join(parsed, "conv_id").select("conv_id", "gaps", *kinds, "illegal", "cost", "audit")
    return Repair(report, kept.unionByName(inserted))


CELL = "array<struct<start:int,end:int,cost:bigint,edits:string>>"
PART = "struct<place:bigint,signs:string,edits:string,state:int>"
EDITS = "conv_id long, place long, step int, edit string, role string"


def _batch(rows: list[tuple], like: str) -> pa.RecordBatch:
    """Rows as a batch of the columns named in a Spark schema of plain types."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, kinds = zip(*(column.split() for column in like.split(", ")))
    return pa.record_batch([pa.array(c, types[k]) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)


def _parse_spans(batches):
    fields = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        cells = [[(*symbol, *best) for symbol, best in parse_span(signs).items()] for signs in batch["signs"].to_pylist()]
        cells = [[dict(zip(("start", "end", "cost", "edits"), entry)) for entry in cell] for cell in cells]
        yield pa.record_batch([batch["conv_id"].cast(pa.int64()), batch["place"], batch["signs"], pa.array(cells, fields)], names=["conv_id", "place", "signs", "cell"])


def _parse_conversations(batches):
    parts_type = pa.list_(pa.struct([("place", pa.int64()), ("signs", pa.string()), ("edits", pa.string()), ("state", pa.int32())]))
    for batch in batches:
        rows = []
        for spans in batch["spans"].to_pylist():
            parts = [s["signs"] for s in spans]
            cost, audit = cheapest([{(e["start"], e["end"]): (e["cost"], e["edits"]) for e in s["cell"]} for s in spans])
            illegal = sum(map(illegal_pairs, parts)) + sum(illegal_pairs(a[-2:] + b[:2]) for a, b in zip(parts, parts[1:]))
            portions = _portions(parts, audit)
            rows.append((illegal, cost, audit, [{"place": s["place"], "signs": s["signs"], "edits": e, "state": state} for s, (e, state) in zip(spans, portions)]))
        types = [pa.int64(), pa.int64(), pa.string(), parts_type]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
        yield pa.record_batch([batch["conv_id"], *columns], names=["conv_id", "illegal", "cost", "audit", "parts"])


def _list_edits(batches):
    for batch in batches:
        rows = []
        for conv_id, first, signs, edits, state in zip(*(c.to_pylist() for c in batch.columns)):
            for row, step, edit, role in edited_turns(signs, edits, state):
                rows.append((conv_id, first + row, step, edit, role))
                if len(rows) == 10_000:
                    yield _batch(rows, EDITS)
                    rows = []
        yield _batch(rows, EDITS)
