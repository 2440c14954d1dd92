"""Trees of shared openings and repaired turn orders, against brute-force versions.  All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby, product

import pytest

from panelcast.llm.prefix_trie import conversation_trie
from panelcast.llm.turn_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, path string, shard string"  # two columns whose names clash with the operators' own


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(o[: len(m)] == m and len(o) == len(m) + 1 for o in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("shards", [1, 3, 23])
def test_trie_against_all_openings(spark, shards):
    rng = random.Random(shards)
    said = [(r, t) for r in ("user", "bot", "") for t in ("", "yes", "ÿes\n", "no,")]
    conversations = {c: [rng.choice(said[: 2 + c % 9]) for _ in range(rng.randrange(6))] for c in range(-3, 90)}
    conversations |= {c: said[:4] for c in range(200, 260)}  # one group of equal conversations
    conversations[300] = said * 30
    rows = [(c, None if n == 0 else n, r or None, t or None, "p", "s") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "x", "p", "s")], TURNS)
    got = conversation_trie(table, spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long"), shards).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {(r.conv_id, r.depth): tuple(r[2:]) for r in got} == plain_trie(conversations)


def test_trie_of_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def plain_repair(turns: list[tuple]) -> tuple:
    """Counts, cost, edits and repaired turns by trying every edit of every turn with all insertions of up to two turns."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, r or "", t or "") for n, r, t in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        visible = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    new = {"u": ("user", ""), "a": ("assistant", "")}
    gap = [(3 * len(x), "I" * len(x), [new[w] for w in x]) for n in range(3) for x in product("ua", repeat=n)]
    ways = [(0, "", [])]
    for (_, role, text), fault in zip(turns, faults):
        edits = [(4, "D", [])]
        if fault in (None, "truncated"):
            more = 3 * (fault is not None)
            edits += [(more, "K", [(role, text)]), (3 + more, "R", [("user", text)]), (3 + more, "R", [("assistant", text)])]
        ways = [(a + b + c, x + y + z, p + q + r) for a, x, p in ways for b, y, q in gap for c, z, r in edits]
        ways = [w for w in ways if w[0] <= 4 * len(turns)]
    ways = [(a + b, x + y, p + q) for a, x, p in ways for b, y, q in gap]
    sound = [w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in w[2]))]
    numbers = {n for n, _, _ in turns if n is not None}
    pairs = zip(turns, turns[1:])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(k) for k in ("blank", "duplicate", "truncated")], illegal, *min(sound)[:2]), min(sound)[2]


def repaired(spark, rows):
    repair = repair_conversations(spark.createDataFrame(rows, TURNS))
    turns = sorted(repair.turns.collect(), key=lambda r: (r.conv_id, r.place, r.step))
    return {r.conv_id: tuple(r[1:]) for r in repair.report.collect()}, {c: [(r.role, r.text) for r in g] for c, g in groupby(turns, lambda r: r.conv_id)}


def test_repairs_against_all_edits(spark):
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No! ", "well", "\n ", None, "So?\x0b", "One.", "Two."]
    rows = []
    for c in range(150):
        rows += [(c, rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(roles), rng.choice(texts), "p", "s") for _ in range(rng.randrange(1, 4))]
    report, turns = repaired(spark, rows + [(None, 1, "user", "x", "p", "s")])
    for c in range(150):
        want, left = plain_repair([r[1:4] for r in rows if r[0] == c])
        assert (report[c], turns.get(c, [])) == (want, left), c
    assert len(report) == 150


def test_parts_of_a_long_conversation_fit_together(spark):
    rng = random.Random(6)
    rows = [(1, n, rng.choice(["user", "assistant"]), rng.choice(["Yes.", f"{n}.", f"{n}"]), "p", "s") for n in range(3000)]
    whole, whole_turns = repaired(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split, split_turns = repaired(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (split, split_turns) == (whole, whole_turns)
    assert re.fullmatch("(ua)+", "".join(r[0] for r, _ in whole_turns[1]))
    audit = whole[1][-1]
    assert len(audit.replace("I", "")) == 3000 and len(whole_turns[1]) == len(audit.replace("D", ""))


def test_repair_of_no_conversations(spark):
    assert repaired(spark, []) == ({}, {})
