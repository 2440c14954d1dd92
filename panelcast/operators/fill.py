"""Gap filling within each entity's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_forward_backward(df: DataFrame, entity, order: str, cols: list[str]) -> DataFrame:
    """Carry each column's last value forward, then fill leading nulls backward.

    Within each entity ordered by ``order``, a null cell takes the nearest
    earlier non-null value of its column, else the nearest later one; a column
    that is null in every row of an entity stays null.  After the forward pass
    only the leading nulls remain, and the nearest later value of a leading
    null is the series' first non-null value, so the backward pass is a
    whole-partition ``first`` rather than a quadratic unbounded-following scan.
    Both frames share one partitioning and one sort, so the fill costs one
    shuffle by entity.  Filling is idempotent and never crosses entities.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    base = Window.partitionBy(*keys).orderBy(order)
    running = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {
        c: F.coalesce(F.last(c, ignorenulls=True).over(running), F.first(c, ignorenulls=True).over(whole))
        for c in cols
    }
    return df.withColumns(filled)
