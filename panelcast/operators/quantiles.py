"""Exact and approximate medians that scale past one task's memory.

Spark's exact ``median``/``percentile`` keeps every distinct value of a group
in one hash map, which for a global median over billions of readings means
one task holding all of them.  :func:`exact_medians` instead selects the
middle ranks in a few distributed passes:

1. one wide aggregate gives each column's count and a bracket ``[lo, hi]``
   from an approximate sketch, wide enough to contain the middle ranks;
2. one wide aggregate counts values below and inside each bracket, which
   verifies it (a failed bracket widens to the full range);
3. while a bracket still holds too many values, the sketch is rerun on the
   rows inside it to narrow it further;
4. the values inside the final brackets -- bounded by ``band_limit`` -- are
   counted per distinct value and walked with a running count to pick the
   exact middle values.

Every pass is a scan with map-side partial aggregation; only per-column
statistics reach the driver.  NaN and null are not values; infinities are.
The median of an even count is halfway between the two middle values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null

ACCURACY = 10000


def _values(df: DataFrame, c: str):
    return nan_to_null(F.col(f"`{c}`").cast("double"))


def _middle_ranks(n: int) -> tuple[int, int]:
    return (n + 1) // 2, n // 2 + 1


def _lit(x: float):
    return F.lit(float(x)).cast("double")


def exact_medians(df: DataFrame, cols: list[str], band_limit: int = 100_000, max_rounds: int = 6) -> DataFrame:
    """``(measure, n, median)``: exact median of each column's non-null, non-NaN values."""
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "measure string, n bigint, median double")
    delta = 2.0 / ACCURACY

    # Pass 1: counts, plus a sketch bracket around the middle ranks.  The
    # middle ranks sit within 1/n of the 0.5 quantile, so a bracket of twice
    # the sketch error on each side holds them; pass 2 checks that it does.
    first = []
    for i, c in enumerate(cols):
        v = _values(df, c)
        first.append(F.count(v).alias(f"n{i}"))
        first.append(F.percentile_approx(v, [max(0.0, 0.5 - 2 * delta), min(1.0, 0.5 + 2 * delta)], ACCURACY).alias(f"q{i}"))
    q = df.agg(*first).first()
    n = [int(q[f"n{i}"]) for i in range(len(cols))]
    lo = [None] * len(cols)
    hi = [None] * len(cols)
    for i in range(len(cols)):
        if n[i]:
            lo[i], hi[i] = float(q[f"q{i}"][0]), float(q[f"q{i}"][1])

    below = [0] * len(cols)
    band = [0] * len(cols)

    def count_brackets(active, base_lo, base_hi):
        exprs = []
        for i in active:
            v = _values(df, cols[i])
            in_base = (v >= _lit(base_lo[i])) & (v <= _lit(base_hi[i]))
            exprs.append(F.count_if(in_base & (v < _lit(lo[i]))).alias(f"b{i}"))
            exprs.append(F.count_if((v >= _lit(lo[i])) & (v <= _lit(hi[i]))).alias(f"w{i}"))
        return df.agg(*exprs).first() if exprs else None

    # Pass 2: verify brackets; widen any that miss the middle ranks.
    active = [i for i in range(len(cols)) if n[i]]
    full_lo = [-math.inf] * len(cols)
    full_hi = [math.inf] * len(cols)
    r = count_brackets(active, full_lo, full_hi)
    for i in active:
        below[i], band[i] = int(r[f"b{i}"]), int(r[f"w{i}"])
        k1, k2 = _middle_ranks(n[i])
        if not (below[i] < k1 and below[i] + band[i] >= k2):
            lo[i], hi[i], below[i], band[i] = -math.inf, math.inf, 0, n[i]

    # Pass 3: narrow brackets that still hold too many values.
    for _ in range(max_rounds):
        wide = [i for i in active if band[i] > band_limit and lo[i] != hi[i]]
        if not wide:
            break
        old_lo, old_hi, old_below = list(lo), list(hi), list(below)
        sk = []
        for i in wide:
            k1, k2 = _middle_ranks(n[i])
            v = _values(df, cols[i])
            inside = F.when((v >= _lit(lo[i])) & (v <= _lit(hi[i])), v)
            p_lo = max(0.0, (k1 - below[i] - 1) / band[i] - delta)
            p_hi = min(1.0, (k2 - below[i]) / band[i] + delta)
            sk.append(F.percentile_approx(inside, [p_lo, p_hi], ACCURACY).alias(f"q{i}"))
        q = df.agg(*sk).first()
        for i in wide:
            lo[i], hi[i] = float(q[f"q{i}"][0]), float(q[f"q{i}"][1])
        r = count_brackets(wide, old_lo, old_hi)
        progressed = False
        for i in wide:
            nb, nw = old_below[i] + int(r[f"b{i}"]), int(r[f"w{i}"])
            k1, k2 = _middle_ranks(n[i])
            if nb < k1 and nb + nw >= k2 and nw < band[i]:
                below[i], band[i] = nb, nw
                progressed = True
            else:
                lo[i], hi[i] = old_lo[i], old_hi[i]
        if not progressed:
            break

    # Pass 4: exact middle values inside each bracket.
    results = {}
    pending = []
    for i in active:
        if lo[i] == hi[i]:
            results[i] = (lo[i], hi[i])
        else:
            pending.append(i)
    if pending:
        structs = [
            F.when(
                (_values(df, cols[i]) >= _lit(lo[i])) & (_values(df, cols[i]) <= _lit(hi[i])),
                F.struct(F.lit(i).alias("m"), _values(df, cols[i]).alias("v")),
            )
            for i in pending
        ]
        long = df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("s")).select("s.m", "s.v")
        targets = spark.createDataFrame(
            [(i, _middle_ranks(n[i])[0] - below[i], _middle_ranks(n[i])[1] - below[i]) for i in pending],
            "m int, r1 bigint, r2 bigint",
        )
        distinct = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("c"))
        w = Window.partitionBy("m").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = distinct.withColumn("cum", F.sum("c").over(w)).join(F.broadcast(targets), "m")
        picked = ranked.groupBy("m").agg(
            F.min(F.when(F.col("cum") >= F.col("r1"), F.col("v"))).alias("v1"),
            F.min(F.when(F.col("cum") >= F.col("r2"), F.col("v"))).alias("v2"),
        )
        for row in picked.collect():
            results[row["m"]] = (row["v1"], row["v2"])

    rows = []
    for i, c in enumerate(cols):
        if n[i] == 0 or i not in results:
            rows.append((c, n[i], None))
            continue
        a, b = results[i]
        med = a if a == b else (a + b) / 2.0
        rows.append((c, n[i], float(med)))
    return spark.createDataFrame(rows, "measure string, n bigint, median double")


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = ACCURACY) -> DataFrame:
    """``(measure, n, median)`` from one sketch pass; rank error at most ``n / accuracy``.

    The median is always one of the column's values; ``n`` is exact.
    """
    spark = df.sparkSession
    exprs = []
    for i, c in enumerate(cols):
        v = _values(df, c)
        exprs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}")]
    r = df.agg(*exprs).first()
    rows = [(c, int(r[f"n{i}"]), None if r[f"n{i}"] == 0 else float(r[f"m{i}"])) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "measure string, n bigint, median double")
