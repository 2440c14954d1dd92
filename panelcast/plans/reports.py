"""Reports over the written panel: correlations, grids, ranges, map frames, previews.

Every report reads the materialized panel table, which is small (one row per
region and year), so each report is one or a few cheap aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelcast.config import DRIVER_SUBSTRINGS, OUTCOME_SUBSTRINGS
from panelcast.functions.labels import classify_by_substring
from panelcast.operators.columns import names_containing, numeric_columns
from panelcast.operators.reshape import pivot_mean
from panelcast.operators.stats import corr_pairs, value_ranges
from panelcast.plans.panel import panel_table
from panelcast.sources.csv_io import read_csv_with_schema, sink_csv
from panelcast.sources.store import table_path
from panelcast.sources.tables import read_table


def driver_columns(panel: DataFrame) -> list[str]:
    """Numeric columns other than year whose name marks a pollutant, in panel order."""
    return names_containing(numeric_columns(panel, exclude=["year"]), DRIVER_SUBSTRINGS)


def outcome_columns(panel: DataFrame) -> list[str]:
    return [c for c in panel.columns if any(s in c for s in OUTCOME_SUBSTRINGS)]


def pollutant_health_correlations(panel: DataFrame) -> DataFrame:
    pairs = [(d, o) for d in driver_columns(panel) for o in outcome_columns(panel)]
    return corr_pairs(panel, pairs).select(F.col("a").alias("driver"), F.col("b").alias("outcome"), "n", "r")


def panel_correlation_matrix(panel: DataFrame) -> DataFrame:
    cols = numeric_columns(panel)
    return corr_pairs(panel, [(a, b) for a in cols for b in cols]).select("a", "b", "r")


def state_year_grid(panel: DataFrame, value: str, years: list[int]) -> DataFrame:
    """State x year grid of ``value``; states with no value in any year are absent."""
    return pivot_mean(panel.select("state", "year", value), "state", "year", value, years)


def region_map_frames(panel: DataFrame, shapes: DataFrame, value: str = "resp_rate") -> DataFrame:
    """Panel rows matched to boundary shapes by exact name, with one colour range for all frames.

    The shared range is two statistics of the whole panel; they come back to
    the driver and are attached as literals, so no row-level cross join runs.
    """
    lo, hi = panel.agg(F.min(value), F.max(value)).first()
    names = shapes.select(F.col("region_name").alias("__shape")).distinct()
    matched = panel.join(names, panel["state"] == names["__shape"], "left")
    return matched.select(
        "state_fips",
        "state",
        "year",
        value,
        F.col("__shape").isNotNull().alias("matched"),
        F.lit(lo).cast("double").alias("lo"),
        F.lit(hi).cast("double").alias("hi"),
    )


def measure_value_ranges(panel: DataFrame) -> DataFrame:
    return value_ranges(panel, numeric_columns(panel, exclude=["year"]))


def panel_years(panel: DataFrame) -> DataFrame:
    return panel.select("year").distinct().orderBy("year")


def panel_preview(panel: DataFrame, n: int = 10) -> DataFrame:
    cols = ["state_fips", "state_abbr", "state", "year", "aqi_median", "cardio_rate", "resp_rate"]
    return panel.orderBy("state_fips", "year").limit(n).select(*cols)


def _columns_frame(panel: DataFrame) -> DataFrame:
    spark = panel.sparkSession
    return spark.createDataFrame([(i, c) for i, c in enumerate(panel.columns)], "position int, column_name string")


def measure_families(panel: DataFrame) -> DataFrame:
    """Pollutant family of every panel column by the ordered substring rules."""
    return _columns_frame(panel).select("column_name", classify_by_substring("column_name").alias("family"))


def pollutant_columns(panel: DataFrame) -> DataFrame:
    """Panel columns selected as pollution drivers by name, with their 0-based position."""
    cond = None
    for s in DRIVER_SUBSTRINGS:
        c = F.lower("column_name").contains(s)
        cond = c if cond is None else cond | c
    return _columns_frame(panel).filter(cond).select("column_name", "position")


def region_summary(panel: DataFrame) -> DataFrame:
    """Per region: first and last year, number of years, labels of the earliest row."""
    return panel.groupBy("state_fips").agg(
        F.min_by("state_abbr", "year").alias("state_abbr"),
        F.min_by("state", "year").alias("state"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    )


def panel_csv_export(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as a headed CSV folder and read it back with the panel's own schema."""
    sink_csv(panel, path)
    schema = StructType([StructField(f.name, f.dataType, True) for f in panel.schema.fields])
    return read_csv_with_schema(panel.sparkSession, path, schema)


# Jobs -------------------------------------------------------------------

GRID_YEARS = list(range(2000, 2024))


def pollutant_health_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pollutant_health_correlations(panel_table(spark, base_dir))


def panel_correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_correlation_matrix(panel_table(spark, base_dir))


def resp_state_year_grid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_year_grid(panel_table(spark, base_dir), "resp_rate", GRID_YEARS)


def region_map_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_map_frames(panel_table(spark, base_dir), read_table(spark, base_dir, "region_shapes"))


def measure_value_ranges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_value_ranges(panel_table(spark, base_dir))


def panel_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_years(panel_table(spark, base_dir))


def panel_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_preview(panel_table(spark, base_dir))


def measure_families_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_families(panel_table(spark, base_dir))


def pollutant_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pollutant_columns(panel_table(spark, base_dir))


def state_last_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = region_summary(panel_table(spark, base_dir))
    return s.select("state_fips", "state_abbr", "state", "first_year", "last_year", "n_years")


def panel_csv_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_csv_export(panel_table(spark, base_dir), table_path(spark, base_dir, "state_panel_csv"))

