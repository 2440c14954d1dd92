"""Reading the raw Parquet tables of one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "region_codes",
    "region_shapes",
    "aqi_files",
    "aqi_county_year",
    "pollution_readings",
    "cardio_deaths",
    "resp_deaths",
]


def table_file(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of ``base_dir``; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_file(base_dir, name))


def table_files(base_dir: str, names: list[str]) -> list[str]:
    return [table_file(base_dir, n) for n in names]
