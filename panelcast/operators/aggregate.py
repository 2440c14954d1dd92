"""Grouped means that follow the panel's missing-value rules.

Means skip nulls, treat NaN as missing, keep +infinity and are null when no
value remains.  Spark's ``avg`` lets one NaN poison a group, so NaN is mapped
to null first.

For large inputs the means are built in two levels: per fine group, partial
sums and counts; then, after a cheap join on the small partial table, the
final means as ``sum(sums) / sum(counts)``.  The big table is shuffled only
once, already reduced by map-side partial aggregation, and a key holding a
third of all rows is combined inside each map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null

SUM = "__s"
CNT = "__n"


def mean_skipping(c) -> Column:
    """Mean with NaN counted as missing."""
    return F.avg(nan_to_null(c))


def partial_means(cols: dict[str, Column]) -> list[Column]:
    """Partial sum and count of each value, for :func:`finish_means`."""
    out = []
    for name, value in cols.items():
        v = nan_to_null(value)
        out.append(F.sum(v).alias(name + SUM))
        out.append(F.count(v).alias(name + CNT))
    return out


def finish_means(names: list[str]) -> list[Column]:
    """Means from partial sums and counts; null where no value was counted."""
    out = []
    for name in names:
        n = F.sum(name + CNT)
        out.append(F.when(n > 0, F.sum(name + SUM) / n).alias(name))
    return out


def group_mean(df: DataFrame, keys: list[str], value, name: str) -> DataFrame:
    """Mean of one value per group, under a new name."""
    return df.groupBy(*keys).agg(mean_skipping(value).alias(name))


def mean_numeric(df: DataFrame, keys: list[str], exclude=()) -> DataFrame:
    """Mean of every numeric column per group, keys and ``exclude`` left out."""
    from panelcast.operators.columns import select_numeric

    cols = [c for c in select_numeric(df, exclude=list(keys) + list(exclude)).columns]
    return df.groupBy(*keys).agg(*[mean_skipping(c).alias(c) for c in cols])


def distinct_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null combinations of ``cols``."""
    return df.select(*cols).dropna().distinct()
