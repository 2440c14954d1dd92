"""Column builders for missing and non-finite numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; infinities are kept.  Spark's ``avg`` would otherwise turn NaN."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def is_finite(c) -> Column:
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def nonfinite_to_null(c) -> Column:
    """NaN, +infinity and -infinity become null."""
    x = _col(c)
    return F.when(is_finite(x), x)


def effect_size(change, floor: float = 0.01) -> Column:
    """Bubble size of an effect: ``|change|``, at least ``floor``, null when change is null.

    ``greatest(NULL, floor)`` is ``floor`` in Spark, hence the guard.
    """
    x = _col(change)
    return F.when(x.isNotNull(), F.greatest(F.abs(x), F.lit(floor)))
