"""Operators on small hand-made tables, checked against brute force."""

import math
import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators.fill import fill_forward_backward
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.quantiles import approx_medians, exact_medians
from panelcast.operators.scaling import fit_spec
from panelcast.operators.split import split_samples, split_sizes
from panelcast.operators.stats import corr_pairs
from panelcast.operators.windows import latest_window, sliding_samples


def test_fill_forward_then_backward(spark):
    rows = [("a", 1, None), ("a", 2, 5.0), ("a", 3, None), ("a", 4, 7.0), ("a", 5, None), ("b", 1, None)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    out = fill_forward_backward(df, "e", "t", ["v"]).orderBy("e", "t").collect()
    assert [r.v for r in out] == [5.0, 5.0, 5.0, 7.0, 7.0, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.floats(-5, 5))), min_size=1, max_size=30))
def test_fill_is_idempotent_and_stays_in_entity(spark, data):
    rows = [(e, i, v) for i, (e, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    once = fill_forward_backward(df, "e", "t", ["v"])
    twice = fill_forward_backward(once, "e", "t", ["v"])
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    pdf = pd.DataFrame(rows, columns=["e", "t", "v"]).sort_values(["e", "t"])
    expected = pdf.groupby("e", group_keys=False)["v"].apply(lambda s: s.ffill().bfill())
    got = {(r.e, r.t): r.v for r in a}
    for (i, r), v in zip(pdf.iterrows(), expected):
        g = got[(r.e, r.t)]
        assert (g is None and pd.isna(v)) or g == v


def test_medians_exact_and_approx(spark):
    rng = random.Random(5)
    values = [rng.choice([1.0, 2.0, 2.0, 3.0, 10.0, float("inf")]) for _ in range(999)] + [None, float("nan")]
    df = spark.createDataFrame([(v, float(i % 7) if i % 5 else None) for i, v in enumerate(values)], "a double, b double")
    got = {r.measure: (r.n, r.median) for r in exact_medians(df, ["a", "b"], band_limit=10).collect()}
    for c, col in [("a", [v for v in values]), ("b", [float(i % 7) if i % 5 else None for i in range(len(values))])]:
        vals = sorted(v for v in col if v is not None and not math.isnan(v))
        n = len(vals)
        mid = vals[(n - 1) // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[c][0] == n
        assert got[c][1] == mid
    approx = {r.measure: r for r in approx_medians(df, ["a"]).collect()}
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    ranks = [i + 1 for i, v in enumerate(vals) if v == approx["a"].median]
    assert any(abs(r - len(vals) / 2) <= 0.01 * len(vals) for r in ranks)


def test_even_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = exact_medians(df, ["v"]).first()
    assert r.median == 2.5 and r.n == 4


def test_spec_repairs_with_median_and_population_scale(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None), (10.0, 5.0, None), (None, 5.0, None)],
        "x double, const double, empty double",
    )
    spec = fit_spec(df, ["x", "const", "empty"])
    assert spec.names == ["x"]
    s = spec.features[0]
    assert s.median == 2.5
    repaired = np.array([1, 2, 3, 10, 2.5])
    assert math.isclose(s.mean, repaired.mean()) and math.isclose(s.scale, repaired.std())
    inf_df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("inf"),)], "x double")
    assert fit_spec(inf_df, ["x"]).features[0].median == 2.5


def test_sample_counts_follow_n_minus_12(spark):
    rows = [(e, t, float(t)) for e, n in [("a", 12), ("b", 13), ("c", 14)] for t in range(n)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    s = sliding_samples(df, "e", "t", F.array("v"), F.col("v"), 8, 5, anchor_name="anchor")
    counts = {r.e: r["count"] for r in s.groupBy("e").count().collect()}
    assert counts == {"b": 1, "c": 2}
    first = s.filter("e = 'c'").orderBy("anchor").first()
    assert [v[0] for v in first.x] == [float(i) for i in range(8)]
    assert first.y == [8.0, 9.0, 10.0, 11.0, 12.0]


def test_samples_with_nulls_are_dropped_and_latest_window(spark):
    rows = [("a", t, None if t == 3 else float(t)) for t in range(13)] + [("b", t, float(t)) for t in range(7)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    s = sliding_samples(df, "e", "t", F.array("v"), F.col("v"), 8, 5, anchor_name="anchor")
    assert s.count() == 0
    lw = latest_window(df, "e", "t", F.array("v"), 8, last_name="last").collect()
    assert len(lw) == 1 and lw[0].e == "a" and lw[0]["last"] == 12
    assert [x[0] for x in lw[0].x] == [5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0]


def test_split_sizes_and_determinism(spark):
    assert split_sizes(102) == (71, 15, 16)
    assert split_sizes(400) == (280, 60, 60)
    df = spark.createDataFrame([(f"r{i % 17}", 2000 + i) for i in range(102)], "state_fips string, anchor_year int")
    a = {(r.state_fips, r.anchor_year): r.split for r in split_samples(df, ["state_fips", "anchor_year"]).collect()}
    b = {(r.state_fips, r.anchor_year): r.split for r in split_samples(df.repartition(5).orderBy(F.rand()), ["state_fips", "anchor_year"]).collect()}
    assert a == b
    counts = pd.Series(list(a.values())).value_counts().to_dict()
    assert counts == {"train": 71, "test": 16, "validation": 15}
    positional = split_samples(df, ["state_fips", "anchor_year"], second="position").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in positional} == {"train": 71, "test": 16, "validation": 15}


def test_regression_metrics_two_levels(spark):
    df = spark.createDataFrame([([1.0, 10.0], [2.0, 10.0]), ([3.0, 30.0], [2.0, 30.0])], "t array<double>, p array<double>")
    r = regression_metrics(df, "t", "p").first()
    assert math.isclose(r.mae, 0.5) and math.isclose(r.rmse, math.sqrt(0.5)) and math.isclose(r.r2, 0.5)


def test_correlation_pairs(spark):
    rows = [(1, 1.0, 1.0, 4.0), (2, 2.0, None, 4.0), (3, 3.0, 2.0, 4.0), (4, 5.0, 9.0, 4.0), (5, float("inf"), 3.0, 4.0)]
    df = spark.createDataFrame(rows, "k int, x double, y double, c double")
    got = {(r.a, r.b): (r.n, r.r) for r in corr_pairs(df, [("x", "y"), ("y", "x"), ("x", "c"), ("x", "x"), ("c", "c")]).collect()}
    assert got[("x", "y")][0] == 3
    assert math.isclose(got[("x", "y")][1], np.corrcoef([1, 3, 5], [1, 2, 9])[0, 1])
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("x", "x")][1] == 1.0


def test_correlations_over_many_tasks(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(5000, 3)) + [0, 1e7, -3]
    x[:, 2] += x[:, 0]
    x[rng.random(x.shape) < 0.2] = np.nan
    # ``k`` varies, but not where ``m`` is present, and there it is far from its usual values.
    far = np.where(np.arange(5000) % 50 == 0, 1e9 + 0.1, rng.normal(size=5000))
    rows = [(*map(float, v), float(f), float(i) if i % 50 == 0 else None) for i, (v, f) in enumerate(zip(x, far))]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, m double").repartition(13)
    got = {(r.a, r.b): (r.n, r.r) for r in corr_pairs(df, [("a", "b"), ("c", "a"), ("k", "m"), ("k", "a")]).collect()}
    for i, j, pair in ((0, 1, ("a", "b")), (2, 0, ("c", "a"))):
        both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
        assert got[pair][0] == both.sum()
        assert math.isclose(got[pair][1], np.corrcoef(x[both, i], x[both, j])[0, 1], rel_tol=1e-6)
    assert got["k", "m"] == (100, None) and got["k", "a"][1] is not None
    assert [tuple(r) for r in corr_pairs(df.limit(0), [("a", "b")]).collect()] == [("a", "b", 0, None)]


def test_small_panel_operators(spark):
    from panelcast.functions.text import year_from_date
    from panelcast.operators.columns import (
        cast_columns,
        drop_constant_columns,
        drop_null_keys,
        filter_known_entities,
        filter_min_history,
        sort_panel,
    )
    from panelcast.operators.windows import expand_horizon

    df = spark.createDataFrame(
        [("01", "AL", 2001, 1.0, 5.0, "2010.0"), ("00", "NA", 2002, 2.0, 5.0, "7"), (None, None, 2003, None, 5.0, "8"),
         ("01", "AL", 2000, float("nan"), 5.0, "9")],
        "k string, abbr string, y int, v double, c double, t string",
    )
    assert drop_null_keys(df, ["k"]).count() == 3
    assert sorted(r.y for r in filter_known_entities(df, "k", "abbr", "00").collect()) == [2000, 2001]
    assert drop_constant_columns(df, ["v", "c"]).columns == ["k", "abbr", "y", "v", "t"]
    assert sorted(r.y for r in filter_min_history(df, "k", 2).collect()) == [2000, 2001]
    assert [r.y for r in sort_panel(df, "k", "y").collect()] == [2002, 2000, 2001, 2003]
    assert [r.t for r in cast_columns(df, {"t": "int"}).orderBy("y").collect()] == [9, 2010, 7, 8]
    dates = spark.createDataFrame([("2011-14-33",), ("2011-04-03",), ("junk",)], "d string")
    assert [r[0] for r in dates.select(year_from_date("d")).collect()] == [None, 2011, None]
    assert [r[0] for r in dates.select(year_from_date("d", fallback_leading_digits=True)).collect()] == [2011, 2011, None]
    preds = spark.createDataFrame([("01", 2023, [1.0, 2.0], [3.0, 4.0])], "k string, last int, a array<double>, b array<double>")
    rows = expand_horizon(preds, "last", {"pa": "a", "pb": "b"}).orderBy("year").collect()
    assert [(r.k, r.year, r.pa, r.pb) for r in rows] == [("01", 2024, 1.0, 3.0), ("01", 2025, 2.0, 4.0)]
