"""Storing feature specs beside a model so scoring reads the same order and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.scaling import FeatureSpec
from panelcast.sources.store import read_stored, write_parquet


def save_spec(spec: FeatureSpec, spark: SparkSession, path: str) -> DataFrame:
    """Overwrite the spec table at ``path`` (one file, ordered by position) and return it read back."""
    return write_parquet(spec.to_df(spark).coalesce(1), path).orderBy("position")


def load_spec(spark: SparkSession, path: str) -> FeatureSpec:
    return FeatureSpec.from_df(read_stored(spark, path))
