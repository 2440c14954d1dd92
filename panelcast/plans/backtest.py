"""How good the five-year forecasts are on years that the models have never seen.

Every source is cut at a year before anything else is done with it, so neither
gap filling nor statistics, windows or training can know what came later.
Forecasts are then held against the later rates as they were reported,
never against filled ones, beside the forecast that nothing changes.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import HORIZON, LOOKBACK, TARGETS
from panelcast.functions.numeric import nonfinite_to_null
from panelcast.functions.text import iso_date, year_from_text
from panelcast.model.train import NoTrainingSamples
from panelcast.plans.forecast import forecast
from panelcast.plans.health import cardio_state_year, resp_state_year
from panelcast.plans.panel import PANEL_INPUTS, build_panel, load_tables
from panelcast.plans.reports import region_summary
from panelcast.plans.training import MODEL_VERSION, VARIANTS, train_variant
from panelcast.sources.store import materialized, run_path, table_path, write_parquet
from panelcast.sources.tables import table_files

CUT_OFF = 2015

#: The year of a row in each dated source, read as the panel reads it.
SOURCE_YEARS = {
    "aqi_county_year": lambda: F.col("year"),
    "pollution_readings": lambda: F.year(iso_date("reading_date")),
    "cardio_deaths": lambda: year_from_text("year"),
    "resp_deaths": lambda: F.col("year_id"),
}


def tables_until(tables: dict[str, DataFrame], year: int) -> dict[str, DataFrame]:
    """The sources as they stood after ``year``; rows without a year never reach a panel and go too."""
    return {name: df.where(SOURCE_YEARS[name]() <= year) if name in SOURCE_YEARS else df for name, df in tables.items()}


def forecasts_as_of(spark: SparkSession, tables: dict[str, DataFrame], year: int, path: str, **training) -> DataFrame:
    """``target, state_fips, step, forecast, last_value`` for each region whose panel ends in ``year`` with a full window.

    Trains both forecasters on the panel as of ``year`` and stores everything
    under ``path``.  Without training samples ``forecast`` is null.
    ``last_value`` is the region's rate in ``year``.
    """
    panel = write_parquet(build_panel(tables_until(tables, year)), f"{path}/panel")
    ends = region_summary(panel).where((F.col("last_year") == year) & (F.col("n_years") >= LOOKBACK)).select("state_fips")
    current = panel.join(ends, "state_fips", "left_semi")
    last = current.where(F.col("year") == year)
    steps = F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step")
    parts = []
    for target in TARGETS:
        rows = last.select(F.lit(target).alias("target"), "state_fips", steps, F.col(target).alias("last_value"))
        ahead = None
        if _has_windows(panel, target):
            with suppress(NoTrainingSamples):
                model = train_variant(spark, panel, VARIANTS[target], f"{path}/{target}", **training)
                ahead = forecast(current, {target: model}).select("state_fips", (F.col("year") - year).alias("step"), F.col(f"pred_{target}").alias("forecast"))
        parts.append(rows.join(ahead, ["state_fips", "step"], "left") if ahead else rows.withColumn("forecast", F.lit(None).cast("double")))
    columns = ["target", "state_fips", "step", "forecast", "last_value"]
    return write_parquet(parts[0].select(*columns).unionByName(parts[1].select(*columns)), f"{path}/forecasts")


def _has_windows(panel: DataFrame, target: str) -> bool:
    """Whether any region has enough years with a rate for a training sample."""
    years = panel.where(F.col(target).isNotNull()).groupBy("state_fips").count()
    return not years.where(F.col("count") >= LOOKBACK + HORIZON).isEmpty()


def later_rates(tables: dict[str, DataFrame], year: int) -> DataFrame:
    """``target, state_fips, step, truth``: the reported rates of the years after ``year``."""
    cardio, resp = cardio_state_year(tables["cardio_deaths"]), resp_state_year(tables["resp_deaths"])
    rates = [df.select(F.lit(t).alias("target"), "state_fips", (F.col("year") - year).alias("step"), F.col(t).alias("truth")) for t, df in (("cardio_rate", cardio), ("resp_rate", resp))]
    return rates[0].unionByName(rates[1]).where(F.col("step").between(1, HORIZON))


def step_errors(forecasts: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean absolute errors for each target and step, over regions whose later and last rates are both finite."""
    known = forecasts.join(truth, ["target", "state_fips", "step"], "left")
    known = known.withColumns({c: nonfinite_to_null(F.col(c)) for c in ("truth", "last_value")})
    counted = F.col("truth").isNotNull() & F.col("last_value").isNotNull()
    error = lambda c: F.avg(F.when(counted, F.abs(F.col(c) - F.col("truth"))))
    errors = known.groupBy("target", "step").agg(
        F.count_if(counted).alias("n_regions"), error("forecast").alias("model_mae"), error("last_value").alias("last_value_mae")
    )
    every = forecasts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TARGETS))).alias("target"), F.sequence(F.lit(1), F.lit(HORIZON)).alias("s"))
    every = every.select("target", F.explode("s").alias("step"))
    return every.join(errors, ["target", "step"], "left").fillna(0, ["n_regions"]).select("target", "step", "n_regions", "model_mae", "last_value_mae")


# Jobs -------------------------------------------------------------------


def stored_forecasts(spark: SparkSession, base_dir: str, year: int = CUT_OFF) -> DataFrame:
    """The forecasts made as of ``year``, trained again only when the sources changed."""
    build = lambda: forecasts_as_of(spark, load_tables(spark, base_dir), year, run_path(spark, f"backtest-{year}"))
    return materialized(spark, table_path(spark, base_dir, f"backtest/{year}"), table_files(base_dir, PANEL_INPUTS), build, MODEL_VERSION)


def backtest_forecasters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of both forecasters on the five years after the cut-off, by step, beside the last-value forecast's."""
    tables = load_tables(spark, base_dir)
    return step_errors(stored_forecasts(spark, base_dir), later_rates(tables, CUT_OFF))
