"""Feature specs: imputation medians and z-score scalers, fitted in Spark and applied as projections.

A spec is a small table ``(position, feature, median, mean, scale)``: the
ordered features a model reads, with the statistics that repair and scale
them.  Fitting is two aggregates over the training rows (medians, then the
moments of the repaired values); applying it is a projection with the spec's
values as literals, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import is_finite, nan_to_null, nonfinite_to_null
from panelcast.operators.quantiles import exact_medians

SPEC_SCHEMA = "position int, feature string, median double, mean double, scale double"


@dataclass(frozen=True)
class FeatureStat:
    feature: str
    median: float | None
    mean: float | None
    scale: float | None


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered features with their repair median, mean and population scale."""

    features: tuple[FeatureStat, ...]

    @property
    def names(self) -> list[str]:
        return [f.feature for f in self.features]

    def index(self, name: str) -> int:
        return self.names.index(name)

    def get(self, name: str) -> FeatureStat | None:
        for f in self.features:
            if f.feature == name:
                return f
        return None

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f.feature, f.median, f.mean, f.scale) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, SPEC_SCHEMA)

    @classmethod
    def from_df(cls, df: DataFrame) -> "FeatureSpec":
        rows = sorted(df.collect(), key=lambda r: r.position)
        return cls(tuple(FeatureStat(r.feature, r.median, r.mean, r.scale) for r in rows))


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def repaired(c, median) -> Column:
    """Null, NaN and infinities replaced by ``median``."""
    x = _c(c) if isinstance(c, str) else c
    return F.when(is_finite(x), x).otherwise(F.lit(median).cast("double"))


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, v)`` rows: one per input row and column, NaN as null."""
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), nan_to_null(_c(c).cast("double")).alias("v")) for c in cols])
    return df.select(F.inline(rows))


def column_medians(df: DataFrame, cols: list[str], method: str = "builtin") -> dict[str, float | None]:
    """Exact interpolated medians of non-null, non-NaN values; infinities count.

    ``builtin`` unpivots the columns and takes Spark's ``median`` per column
    in one narrow aggregate, right for inputs with a bounded number of rows
    per column such as a region-year panel; ``distributed`` uses
    :func:`exact_medians`, which never gathers a column's values into one task;
    ``approx`` takes one sketch pass, for panels where exact medians cost too much.
    """
    if not cols:
        return {}
    if method == "distributed":
        return {r.measure: r.median for r in exact_medians(df, cols).collect()}
    if method == "approx":
        from panelcast.operators.quantiles import approx_medians

        return {r.measure: r.median for r in approx_medians(df, cols).collect()}
    got = {r.feature: r.m for r in _long(df, cols).groupBy("feature").agg(F.median("v").alias("m")).collect()}
    return {c: got.get(c) for c in cols}


def fit_spec(df: DataFrame, candidates: list[str], drop_constant: bool = True, median_method: str = "builtin") -> FeatureSpec:
    """Fit medians, then mean and population deviation of the repaired values.

    With ``drop_constant``, candidates whose repaired values are all equal, or
    that have no value at all, are left out of the spec.  Both passes are
    narrow aggregates grouped by column over the unpivoted values.
    """
    med = column_medians(df, candidates, median_method)
    live = [c for c in candidates if med[c] is not None] if drop_constant else list(candidates)
    stats = {}
    if live:
        spark = df.sparkSession
        medians = spark.createDataFrame([(c, med[c]) for c in live], "feature string, median double")
        raw = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), _c(c).cast("double").alias("v")) for c in live])))
        fixed = raw.join(F.broadcast(medians), "feature").select(
            "feature", F.when(is_finite(F.col("v")), F.col("v")).otherwise(F.col("median")).alias("r")
        )
        for r in fixed.groupBy("feature").agg(
            F.min("r").alias("lo"), F.max("r").alias("hi"), F.avg("r").alias("mu"), F.stddev_pop("r").alias("sd")
        ).collect():
            stats[r.feature] = r
    out = []
    for c in live:
        r = stats.get(c)
        if drop_constant and (r is None or r.lo is None or r.lo == r.hi):
            continue
        out.append(FeatureStat(c, med[c], r.mu if r else None, r.sd if r else None))
    return FeatureSpec(tuple(out))


def with_finite_stats(df: DataFrame, spec: FeatureSpec, median_method: str = "builtin") -> FeatureSpec:
    """``spec`` as a model can use it: every median, mean and scale is a finite number.

    Infinities count toward a spec's medians, so a feature that is infinite in
    half of the rows has an infinite median and cannot be scaled.  Such features
    are fitted again on their finite values alone, and left out if those never vary.
    """
    lost = [s.feature for s in spec.features if s.median is not None and not math.isfinite(s.median)]
    if not lost:
        return spec
    again = fit_spec(df.withColumns({c: nonfinite_to_null(_c(c).cast("double")) for c in lost}), lost, median_method=median_method)
    found = [again.get(s.feature) if s.feature in lost else s for s in spec.features]
    return FeatureSpec(tuple(s for s in found if s is not None))


def scaled(stat: FeatureStat, value: Column | None = None, eps: float = 0.0) -> Column:
    """``(repaired value - mean) / (scale + eps)`` of one feature."""
    v = repaired(value if value is not None else stat.feature, stat.median)
    return (v - F.lit(stat.mean)) / F.lit(stat.scale + eps)


def scaled_array(spec: FeatureSpec, eps: float = 0.0) -> Column:
    """The spec's features of one row as an array of scaled values, in spec order."""
    return F.array(*[scaled(s, eps=eps) for s in spec.features])


def raw_array(spec: FeatureSpec) -> Column:
    return F.array(*[_c(s.feature).cast("double") for s in spec.features])


def transform_window(x: Column, spec: FeatureSpec, eps: float, factor_at: Column | None = None, factor: float = 1.0) -> Column:
    """Repair and scale a raw window ``array<array<double>>`` in spec order.

    When ``factor_at`` (a 0-based feature index column) is given, that
    feature's raw value is multiplied by ``factor`` in every row first.
    """
    medians = F.array(*[F.lit(s.median).cast("double") for s in spec.features])
    means = F.array(*[F.lit(s.mean).cast("double") for s in spec.features])
    scales = F.array(*[F.lit(s.scale + eps).cast("double") for s in spec.features])

    def cell(v, k):
        raised = v if factor_at is None else F.when(k == factor_at, v * F.lit(factor)).otherwise(v)
        fixed = F.when(is_finite(raised), raised).otherwise(F.element_at(medians, k + 1))
        return (fixed - F.element_at(means, k + 1)) / F.element_at(scales, k + 1)

    return F.transform(x, lambda row: F.transform(row, cell))
