"""Lookback windows over entity series, built with window functions.

Steps are row positions within each entity ordered by period, so a window
may span missing periods.  Each operator is one window partitioned by
entity: ``lag``/``lead`` read neighbouring rows without materialising
per-entity lists, and incomplete windows show up as null neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliding_samples(
    df: DataFrame,
    entity: str,
    order: str,
    row_values: Column,
    target: Column,
    lookback: int = 8,
    horizon: int = 5,
    anchor_name: str = "anchor",
) -> DataFrame:
    """Stride-1 samples: ``x`` is ``lookback`` rows ending at the anchor, ``y`` the next ``horizon`` targets.

    An entity with ``n`` rows gives ``max(0, n - lookback - horizon + 1)``
    samples; samples holding any null are dropped.  Values are wrapped in
    arrays before shifting so a null value and a missing row stay distinct.
    """
    w = Window.partitionBy(entity).orderBy(order)
    base = df.select(entity, order, row_values.alias("__row"), F.array(target).alias("__t"))
    x = F.array(*[F.lag("__row", k).over(w) for k in range(lookback - 1, 0, -1)], F.col("__row"))
    y = F.array(*[F.lead("__t", k).over(w) for k in range(1, horizon + 1)])
    s = base.select(entity, F.col(order).alias(anchor_name), x.alias("x"), y.alias("__y"))
    s = s.filter(F.forall("x", lambda r: r.isNotNull()) & F.forall("__y", lambda r: r.isNotNull()))
    s = s.withColumn("y", F.flatten("__y")).drop("__y")
    return s.filter(
        F.forall(F.flatten("x"), lambda v: v.isNotNull()) & F.forall("y", lambda v: v.isNotNull())
    )


def latest_window(df: DataFrame, entity: str, order: str, row_values: Column, lookback: int = 8, last_name: str = "last") -> DataFrame:
    """Each entity's last ``lookback`` rows, oldest first; entities with fewer rows give nothing.

    Null values inside the rows are kept.
    """
    w = Window.partitionBy(entity).orderBy(order)
    base = df.select(entity, order, row_values.alias("__row"))
    x = F.array(*[F.lag("__row", k).over(w) for k in range(lookback - 1, 0, -1)], F.col("__row"))
    s = base.select(
        entity,
        F.col(order).alias(last_name),
        x.alias("x"),
        F.lead(order, 1).over(w).isNull().alias("__last"),
    )
    return s.filter(F.col("__last") & F.forall("x", lambda r: r.isNotNull())).drop("__last")


def expand_horizon(df: DataFrame, last_period: str, predictions: dict[str, str], period_name: str = "year") -> DataFrame:
    """One row per future step: periods ``last + 1 ...`` with one column per prediction array.

    ``predictions`` maps output column names to array columns of equal length.
    """
    names = list(predictions)
    zipped = F.arrays_zip(*[F.col(predictions[n]).alias(n) for n in names])
    keep = [c for c in df.columns if c not in predictions.values()]
    exploded = df.select(*keep, F.posexplode(zipped).alias("__step", "__p"))
    return exploded.select(
        *[c for c in keep if c != last_period],
        (F.col(last_period) + F.col("__step") + 1).alias(period_name),
        *[F.col(f"__p.{n}").alias(n) for n in names],
    )
