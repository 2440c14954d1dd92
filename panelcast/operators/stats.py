"""Column statistics: pairwise correlations and value ranges."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null, nonfinite_to_null
from panelcast.sources.package import ship_package

#: Rows whose products are held at a time, and tasks that merge the results of all others.
BLOCK_ROWS, MERGERS = 2_048, 8


def _c(name: str):
    return F.col(f"`{name}`")


def _moments(values: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Six rows with a column for each pair: count, both means, both sums of squares and the sum of products.

    Only rows in which both values are present count.  Values are taken relative
    to the first of them, so that a constant column has sums of exactly zero.
    """
    x, y = values[:, pairs[:, 0]], values[:, pairs[:, 1]]
    both = ~(np.isnan(x) | np.isnan(y))
    n, first, each = both.sum(axis=0), both.argmax(axis=0), np.arange(len(pairs))
    out = [n.astype(float)]
    for v in (x, y):
        start = np.where(n > 0, v[first, each], 0.0)
        v -= start
        v[~both] = 0.0
        mean = v.sum(axis=0) / np.maximum(n, 1)
        v -= mean
        v[~both] = 0.0
        out.append(start + mean)
    return np.array(out + [(x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)])


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    n = np.maximum(a[0] + b[0], 1)
    dx, dy, both = b[1] - a[1], b[2] - a[2], a[0] * b[0] / n
    # A side without rows has no mean of its own.
    dx, dy = np.where(both > 0, dx, 0.0), np.where(both > 0, dy, 0.0)
    means = [np.where(a[0] > 0, m + d * b[0] / n, k) for m, d, k in ((a[1], dx, b[1]), (a[2], dy, b[2]))]
    return np.array([a[0] + b[0], *means, a[3] + b[3] + dx * dx * both, a[4] + b[4] + dy * dy * both, a[5] + b[5] + dx * dy * both])


def pair_moments(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``moments``: at most ``MERGERS`` small tables of co-moments that together describe ``pairs`` over all rows.

    Each task reads its rows once, as they are, and returns one table for all pairs.
    """
    ship_package(df.sparkSession)
    cols = sorted({c for ab in pairs for c in ab})
    at = np.array([(cols.index(a), cols.index(b)) for a, b in pairs]).reshape(-1, 2)
    values = df.select(*[nonfinite_to_null(_c(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    table = lambda moments: pa.record_batch([pa.array([moments.tobytes()], pa.binary())], names=["moments"])

    def measure(batches):
        total = np.zeros((6, len(at)))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = [c.to_numpy(zero_copy_only=False) for c in batch.slice(start, BLOCK_ROWS).columns]
                total = _merged(total, _moments(np.column_stack(rows), at))
        yield table(total)

    def merge(batches):
        tables = (np.frombuffer(m.as_py()).reshape(6, -1) for batch in batches for m in batch["moments"])
        yield table(reduce(_merged, tables, np.zeros((6, len(at)))))

    return values.mapInArrow(measure, "moments binary").repartition(MERGERS).mapInArrow(merge, "moments binary")


def corr_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(a, b, n, r)``: Pearson correlation of each pair over rows where both are finite.

    ``r`` is null when fewer than two such rows remain or either side is
    constant over them; ``r(a, a)`` is exactly 1 for a varying column.

    The driver merges the last few tables of :func:`pair_moments`, whose size
    depends on the pairs asked for and not on the data.
    """
    asked = list(dict.fromkeys(pairs))
    once = list(dict.fromkeys((min(ab), max(ab)) for ab in asked))
    found = (np.frombuffer(bytes(r.moments)).reshape(6, -1) for r in pair_moments(df, once).collect())
    n, _, _, xx, yy, xy = reduce(_merged, found, np.zeros((6, len(once))))
    results = {}
    for i, (a, b) in enumerate(once):
        varying = n[i] >= 2 and xx[i] > 0 and yy[i] > 0
        r = None if not varying else 1.0 if a == b else float(np.clip(xy[i] / np.sqrt(xx[i]) / np.sqrt(yy[i]), -1.0, 1.0))
        results[a, b] = results[b, a] = int(n[i]), r
    return df.sparkSession.createDataFrame([(a, b, *results[a, b]) for a, b in asked], "a string, b string, n long, r double")


def value_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(measure, lo, hi)``: smallest and largest non-null value; NaN is not a value."""
    spark = df.sparkSession
    exprs = []
    for i, c in enumerate(cols):
        v = nan_to_null(_c(c).cast("double"))
        exprs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*exprs).first()
    data = [(c, row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)]
    return spark.createDataFrame(data, "measure string, lo double, hi double")
