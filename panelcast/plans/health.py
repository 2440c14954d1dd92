"""Death-rate sources -> region-year rates.

Cardiovascular rates arrive as dirty text keyed by county or region codes and
year ranges; respiratory rates are numeric and keyed by numeric codes.  Both
are reduced to one mean per (state_fips, year) over every stratum and sex,
repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import pad_code, parent_code, parse_dirty_number, year_from_text
from panelcast.operators.aggregate import mean_skipping
from panelcast.operators.columns import drop_null_keys
from panelcast.plans.readings import pollution_state_year_job
from panelcast.sources.store import table_path, write_parquet
from panelcast.sources.tables import read_table


def cardio_parsed(cardio: DataFrame) -> DataFrame:
    """Adds the region code, the parsed year and the parsed rate to every row."""
    return cardio.withColumns(
        {
            "__fips": parent_code("locationid", 5, 2),
            "__year": year_from_text("year"),
            "__rate": parse_dirty_number("data_value"),
        }
    )


def cardio_state_year(cardio: DataFrame) -> DataFrame:
    """Mean cardiovascular rate per region code and year; rows without a year are left out."""
    p = cardio_parsed(cardio).filter(F.col("__year").isNotNull())
    return p.groupBy(F.col("__fips").alias("state_fips"), F.col("__year").alias("year")).agg(
        mean_skipping("__rate").alias("cardio_rate")
    )


def cardio_rejected_rows(cardio: DataFrame) -> DataFrame:
    """Rows whose year or rate cannot be read, unchanged, with reason year, value or both."""
    p = cardio_parsed(cardio)
    no_year = F.col("__year").isNull()
    no_rate = F.col("__rate").isNull()
    reason = F.when(no_year & no_rate, "both").when(no_year, "year").when(no_rate, "value")
    return p.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*cardio.columns, "reason")


def resp_state_year(resp: DataFrame) -> DataFrame:
    """Mean respiratory rate per padded region code and year, every sex and repeat included.

    Codes are padded to two characters but never cut, so county codes keep
    their own keys and never match a region.
    """
    r = drop_null_keys(resp, ["fips"])
    return r.groupBy(pad_code(F.col("fips").cast("string"), 2).alias("state_fips"), F.col("year_id").alias("year")).agg(
        mean_skipping("rate").alias("resp_rate")
    )


def county_health_panel(cardio: DataFrame, resp: DataFrame, region_codes: DataFrame, pollution: DataFrame) -> DataFrame:
    """Both death rates per county and year, beside their region's mean pollution of that year.

    Counties are five-digit codes whose first two digits are a known region;
    shorter codes are padded with zeros.  Rates are means over every stratum,
    sex and repeated row, and no gaps are filled.
    """
    county = lambda code: F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code)
    rates = cardio_parsed(cardio).where(F.col("__year").isNotNull()).select(
        county(F.col("locationid")).alias("county_fips"), F.col("__year").alias("year"), F.col("__rate").alias("cardio_rate"), F.lit(None).cast("double").alias("resp_rate")
    )
    rates = rates.unionByName(
        resp.where("year_id is not null").select(
            county(F.col("fips").cast("string")).alias("county_fips"), F.col("year_id").alias("year"), F.lit(None).cast("double").alias("cardio_rate"), F.col("rate").alias("resp_rate")
        )
    )
    rates = rates.where(F.col("county_fips").rlike(r"\A[0-9]{5}\z")).groupBy("county_fips", "year").agg(
        mean_skipping("cardio_rate").alias("cardio_rate"), mean_skipping("resp_rate").alias("resp_rate")
    )
    rates = rates.withColumn("state_fips", F.substring("county_fips", 1, 2))
    known = region_codes.select(F.col("region_code").alias("state_fips")).distinct()
    means = ["o3_mean", "co_mean", "so2_mean", "no2_mean"]
    return (
        rates.join(known, "state_fips", "left_semi")
        .join(pollution.select("state_fips", "year", *means), ["state_fips", "year"], "left")
        .select("county_fips", "state_fips", "year", "cardio_rate", "resp_rate", *means)
    )


# Jobs -------------------------------------------------------------------


def cardio_state_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cardio_state_year(read_table(spark, base_dir, "cardio_deaths"))


def cardio_rejected_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine unreadable cardiovascular rows beside the clean rates."""
    cardio = read_table(spark, base_dir, "cardio_deaths")
    write_parquet(cardio_state_year(cardio), table_path(spark, base_dir, "cardio_state_year"))
    return write_parquet(cardio_rejected_rows(cardio), table_path(spark, base_dir, "cardio_state_year_rejected"))


def resp_state_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resp_state_year(read_table(spark, base_dir, "resp_deaths"))


def county_health_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The county-level panel of death rates and regional pollution."""
    table = lambda name: read_table(spark, base_dir, name)
    return county_health_panel(table("cardio_deaths"), table("resp_deaths"), table("region_codes"), pollution_state_year_job(spark, base_dir))
