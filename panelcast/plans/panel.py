"""The region-year panel: spine + readings + both death rates, gap-filled.

Plan shape: every source is aggregated to (state_fips, year) before any join,
so the joins run between small tables (Spark broadcasts them once their
runtime size is known).  The fill is one window partitioned by region; the
panel has one row per region and year, so no window partition grows with the
raw data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.config import PANEL_COLUMNS, PANEL_KEYS, PANEL_MEASURES, SPINE_MEASURES, UNKNOWN_CODE
from panelcast.operators.aggregate import mean_skipping
from panelcast.operators.columns import filter_known_entities, reject_clashes
from panelcast.operators.fill import fill_forward_backward
from panelcast.plans.health import cardio_state_year, resp_state_year
from panelcast.plans.readings import pollution_state_year
from panelcast.plans.spine import build_spine
from panelcast.sources.store import materialized, table_path
from panelcast.sources.tables import RAW_TABLES, read_table, table_files

log = logging.getLogger(__name__)

PANEL_VERSION = "panel-2"
PANEL_INPUTS = ["aqi_files", "aqi_county_year", "region_codes", "pollution_readings", "cardio_deaths", "resp_deaths"]


def merge_spine(spine: DataFrame) -> DataFrame:
    """One row per (state_fips, year): measure means, smallest spelling, the code's abbreviation."""
    return spine.groupBy(*PANEL_KEYS).agg(
        F.min("state_abbr").alias("state_abbr"),
        F.min("state").alias("state"),
        *[mean_skipping(m).alias(m) for m, _, _ in SPINE_MEASURES],
    )


def panel_join(spine: DataFrame, sources: list[DataFrame], keys=PANEL_KEYS) -> DataFrame:
    """Left-join each source to the spine on ``keys``; only spine keys make rows.

    Clashing non-key column names are rejected before joining.
    """
    out = spine
    for src in sources:
        reject_clashes(out, src, list(keys))
        out = out.join(src, list(keys), "left")
    return out


def joined_panel(tables: dict[str, DataFrame], audit=None) -> DataFrame:
    """Merged spine joined with the three sources, unknown regions removed, before filling.

    ``audit``, a pair of :class:`pyspark.sql.Observation`, counts the rows
    before and after the unknown regions are dropped, during whatever action
    runs the plan -- no extra pass over the data.
    """
    spine = build_spine(tables["aqi_files"], tables["aqi_county_year"], tables["region_codes"])
    pollution = pollution_state_year(
        tables["pollution_readings"], tables["region_codes"], tables["aqi_county_year"], tables["aqi_files"]
    )
    joined = panel_join(
        merge_spine(spine),
        [pollution, cardio_state_year(tables["cardio_deaths"]), resp_state_year(tables["resp_deaths"])],
    )
    if audit is not None:
        joined = joined.observe(audit[0], F.count(F.lit(1)).alias("rows"))
    known = filter_known_entities(joined, "state_fips", "state_abbr", UNKNOWN_CODE)
    if audit is not None:
        known = known.observe(audit[1], F.count(F.lit(1)).alias("rows"))
    return known.select(*PANEL_COLUMNS)


def fill_panel(joined: DataFrame) -> DataFrame:
    """Gap-fill every column of the joined panel within each region ordered by year."""
    fill_cols = [c for c in PANEL_COLUMNS if c not in PANEL_KEYS]
    return fill_forward_backward(joined, "state_fips", "year", fill_cols).select(*PANEL_COLUMNS)


def build_panel(tables: dict[str, DataFrame], audit=None) -> DataFrame:
    """The gap-filled panel of known regions.

    Unknown-region rows form their own fill partition, so dropping them
    before the fill gives the same rows as dropping them after it.
    """
    return fill_panel(joined_panel(tables, audit))


def load_tables(spark: SparkSession, base_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def joined_table(spark: SparkSession, base_dir: str, refresh: bool = False, audit=None) -> DataFrame:
    """The written panel before gap filling, rebuilt only when its input files changed."""
    return materialized(
        spark,
        table_path(spark, base_dir, "state_panel_joined"),
        table_files(base_dir, PANEL_INPUTS),
        lambda: joined_panel(load_tables(spark, base_dir), audit),
        PANEL_VERSION,
        refresh=refresh,
    )


def panel_table(spark: SparkSession, base_dir: str, refresh: bool = False, audit=None) -> DataFrame:
    """The written panel of ``base_dir``, rebuilt only when its input files changed.

    The joined rows are written first and the fill reads them back, so the
    gap report and the panel share one pass over the raw sources.
    """
    return materialized(
        spark,
        table_path(spark, base_dir, "state_panel"),
        table_files(base_dir, PANEL_INPUTS),
        lambda: fill_panel(joined_table(spark, base_dir, refresh, audit)),
        PANEL_VERSION,
        refresh=refresh,
    )


def panel_gap_report(joined: DataFrame) -> DataFrame:
    """Per region and measure column: the region's years and how many were null before filling."""
    exprs = [F.count(F.lit(1)).alias("n_years")]
    exprs += [F.count_if(F.col(c).isNull()).alias(c) for c in PANEL_MEASURES]
    per_region = joined.groupBy("state_fips").agg(*exprs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_years")) for c in PANEL_MEASURES])
    return per_region.select("state_fips", "n_years", F.inline(rows)).select(
        "state_fips", "column_name", "n_years", "null_years"
    )


def panel_row_audit(spine: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows before and after each reducing step of the panel build."""
    spark = spine.sparkSession
    s = spine.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_fips", "year").alias("keys"),
    ).first()
    p = panel.count()
    rows = [
        (1, "merge_spine", int(s["rows"]), int(s["keys"])),
        (2, "join_sources", int(s["keys"]), int(s["keys"])),
        (3, "drop_unknown", int(s["keys"]), int(p)),
    ]
    return spark.createDataFrame(rows, "step_no int, step string, before bigint, after bigint")


# Jobs -------------------------------------------------------------------


def state_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the panel and overwrite the panel table; logs the rows dropped as unknown regions."""
    audit = (Observation("panel_before_unknown"), Observation("panel_after_unknown"))
    panel = panel_table(spark, base_dir, refresh=True, audit=audit)
    log.info("panel rows: %s before, %s after dropping unknown regions", audit[0].get["rows"], audit[1].get["rows"])
    return panel


def panel_gap_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_gap_report(joined_table(spark, base_dir))


def panel_row_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = load_tables(spark, base_dir)
    spine = build_spine(tables["aqi_files"], tables["aqi_county_year"], tables["region_codes"])
    return panel_row_audit(spine, panel_table(spark, base_dir))

