"""Schema-level projections: pick columns by type, name or presence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def normalize_headers(df: DataFrame, snake: bool = False) -> DataFrame:
    """Trim and lower-case column names; ``snake`` also turns spaces into underscores."""
    names = [c.strip().lower() for c in df.columns]
    if snake:
        names = [n.replace(" ", "_") for n in names]
    return df.toDF(*names)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Numeric column names in schema order, less ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def select_numeric(df: DataFrame, exclude=()) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in numeric_columns(df, exclude)])


def names_containing(names: list[str], substrings: list[str]) -> list[str]:
    """Names whose lower-cased form contains any of ``substrings``, in order."""
    return [n for n in names if any(s in n.lower() for s in substrings)]


def select_by_name(df: DataFrame, substrings: list[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in names_containing(df.columns, substrings)])


def project_present(df: DataFrame, order: list[str], renames: dict | None = None) -> DataFrame:
    """Rename columns, then select in ``order`` those that exist."""
    if renames:
        df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    return df.select(*[F.col(f"`{c}`") for c in order if c in df.columns])


def reject_clashes(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    """Fail when two join sides share a column other than the keys."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"join sides share non-key columns: {sorted(clash)}")


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are all present; Spark would otherwise group nulls and never join them."""
    return df.dropna(subset=list(keys))


def filter_known_entities(df: DataFrame, key: str, label: str, sentinel: str) -> DataFrame:
    """Rows with a label and a key other than the unknown-entity sentinel."""
    return df.filter(F.col(label).isNotNull() & (F.col(key) != F.lit(sentinel)))


def drop_constant_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the listed columns that hold fewer than two distinct non-null values.

    One aggregate of ``min < max`` per column decides; NaN is not a value.
    """
    from panelcast.functions.numeric import nan_to_null

    exprs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(f"`{c}`").cast("double"))
        exprs.append((F.min(v) < F.max(v)).alias(f"k{i}"))
    row = df.agg(*exprs).first() if exprs else None
    constant = [c for i, c in enumerate(cols) if not row[f"k{i}"]]
    return df.drop(*constant)


def filter_min_history(df: DataFrame, entity: str, n: int) -> DataFrame:
    """Rows of entities with at least ``n`` rows, counted by a window over the entity."""
    from pyspark.sql import Window

    counted = df.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(entity)))
    return counted.filter(F.col("__n") >= n).drop("__n")


def sort_panel(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Ascending by entity and period, nulls last; for output only."""
    return df.orderBy(F.col(entity).asc_nulls_last(), F.col(period).asc_nulls_last())


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Strict casts: a value that cannot be cast fails the job (ANSI mode).

    Integral targets go through ``double`` first, so text such as ``'2010.0'``
    casts to 2010 as it would from a float column.
    """
    out = {}
    for c, t in types.items():
        col = F.col(f"`{c}`")
        if t in ("int", "bigint", "smallint", "tinyint"):
            col = col.cast("double")
        out[c] = col.cast(t)
    return df.withColumns(out)
