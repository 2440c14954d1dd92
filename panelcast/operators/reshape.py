"""Wide <-> long reshaping of statistics and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_stats(wide: DataFrame, items: list[str], stats: list[str], name_col: str, keys=()) -> DataFrame:
    """Columns named ``'{item}|{stat}'`` -> one row per item with one column per stat."""
    rows = F.array(
        *[
            F.struct(F.lit(item).alias(name_col), *[F.col(f"`{item}|{s}`").alias(s) for s in stats])
            for item in items
        ]
    )
    return wide.select(*keys, F.inline(rows))


def pivot_mean(df: DataFrame, row: str, col: str, value: str, values: list) -> DataFrame:
    """Grid of ``value`` means, one row per ``row`` and one column per listed ``col`` value.

    Null values are dropped first, so rows whose values are all null are absent.
    Listing the pivot values avoids a job to discover them and fixes the columns.
    """
    clean = df.filter(F.col(value).isNotNull())
    grid = clean.groupBy(row).pivot(col, values).agg(F.avg(value))
    return grid.select(row, *[F.col(f"`{v}`").alias(str(v)) for v in values])
