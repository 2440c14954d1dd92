"""Operators on vectors, conversations and URL lists."""

import numpy as np
import pytest

from panelcast.llm import exact_search
from panelcast.llm.nearest import nearest
from panelcast.llm.perspectives import render_perspectives
from panelcast.llm.url_lists import listed_fetches


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[7] = x[5]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0]), (None, x[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found = 0
    for q in range(0, 1500, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 11))
        scores = x.astype(float) @ x[q].astype(float)
        assert all(abs(s - scores[v]) < 1e-9 and v != q for _, v, s in mine)
        scores[q] = -np.inf
        found += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert found / 750 >= 0.9
    few = table.where("vec_id in (1, 2, 20)")
    assert nearest(few, few.where("vec_id = 20")).count() == 2
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_each_speaker_becomes_the_assistant(spark):
    # A made-up dialogue with odd rows.
    rows = [(1, 0, "system", "be <|kind|>"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (1, 2, "bob", "yo"), (1, 70, "ann", None), (1, None, None, "x"), (None, 1, "a", "b"), (2, 0, "system", "s")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.speaker, r.part): r for r in render_perspectives(turns).collect()}
    assert set(got) == {(s, p) for s in ("ann", "bob", "unknown") for p in (0, 1)}
    ann = got["ann", 0]
    assert ann.text.endswith("<|assistant|>hi<|end|>\n<|user name=bob|>yo<|end|>\n") and "<|kind" not in ann.text
    assert [ann.text[m.start : m.end] for m in ann.masks] == ["hi<|end|>"]
    assert render_perspectives(turns.limit(0)).count() == 0


def test_lists_count_at_the_time_of_the_fetch(spark):
    entries = [("spam", "bad.example", True, 10), ("spam", "bad.example", True, 12), ("spam", "bad.example", False, 20), ("spam", "bad.example", True, 30),
               ("adult", "x.bad.example", True, 15), ("spam", "both.example", False, 5), ("spam", "both.example", True, 5), ("spam", None, True, 5)]
    fetches = [(1, "http://a.bad.example/p", 9), (2, "http://a.bad.example/p", 10), (3, "HTTP://u@X.bad.example.:80/", 19), (4, "http://bad.example", 20),
               (5, "http://bad.example", 99), (6, "http://notbad.example", 15), (7, None, 15), (8, "http://bad.example", None), (9, "http://both.example?q", 5), (2, "http://a.bad.example/p", 10)]
    got = listed_fetches(spark.createDataFrame(fetches, "page_id long, url string, fetched_at long"), spark.createDataFrame(entries, "list string, host string, listed boolean, at long")).collect()
    lists = {r.page_id: (r.lists, r.blocked_by) for r in got}
    assert len(got) == 10
    assert lists == {1: ([], None), 2: (["spam"], "bad.example"), 3: (["adult", "spam"], "x.bad.example"), 4: ([], None), 5: (["spam"], "bad.example"),
                     6: ([], None), 7: ([], None), 8: ([], None), 9: (["spam"], "both.example")}


@pytest.mark.parametrize("size", [40, 900])
def test_highest_products_against_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(exact_search, "BLOCK", 300)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 10, size=(size, 12))
    x[20:30] = x[3]  # ties
    x[11] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (5000, None), (5001, [None] * 12), (None, [1] * 12), (5002, [50]), (5003, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<bigint>")
    got = exact_search.exact_top_k(table, table.where("vec_id % 10 = 0 or vec_id = 11"), k=5).collect()
    padded = {i: v for i, v in enumerate(x)} | {5002: np.array([50] + [0] * 11), 5003: np.zeros(12, int)}
    for q in [*range(0, size, 10), 11]:
        want = sorted((-int(v @ padded[q]), i) for i, v in padded.items() if i != q)[:5]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [(n + 1, i, -s) for n, (s, i) in enumerate(want)]
    assert len(got) == 5 * (size // 10 + 1)
    few = table.where("vec_id in (1, 2, 20)")
    assert exact_search.exact_top_k(few, few.where("vec_id = 20")).count() == 2
    assert exact_search.exact_top_k(table.limit(0), table.limit(0)).count() == 0
