"""Dated monitor readings -> coded yearly means, and audits of the raw readings.

Readings are the largest source.  Every job here reads only the columns it
needs (Parquet column pruning), filters row by row, and reduces the rows with
map-side partial aggregation before the first shuffle.  Region coding happens
after that reduction: readings are summed per (lower-cased name, year), the
small partial table is joined with the name lookup, and the final means are
taken per (state_fips, year).  A region holding a third of all readings is
therefore combined inside each map task and never concentrates in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import READING_MEASURES, ROW_INDEX_FEATURE, UNKNOWN_CODE
from panelcast.functions.text import date_status, iso_date, lead_year
from panelcast.operators.aggregate import finish_means, partial_means
from panelcast.operators.quantiles import approx_medians, exact_medians
from panelcast.operators.reshape import unpivot_stats
from panelcast.plans.spine import loaded_rows
from panelcast.sources.tables import read_table

MEAN_COLUMNS = [ROW_INDEX_FEATURE] + READING_MEASURES


def reading_name_codes(region_codes: DataFrame, aqi_rows: DataFrame, aqi_files: DataFrame) -> DataFrame:
    """``(name, state_fips)``: region names with their codes, plus spine-known unknown names as '00'.

    A lower-cased reading name that is no region but appears as a lower-cased
    state of a loaded county file is kept under the unknown code; any other
    name has no row here, so an inner join drops its readings.
    """
    known = region_codes.select(F.col("region_name").alias("name"), F.col("region_code").alias("state_fips"))
    spine_names = loaded_rows(aqi_rows, aqi_files).select(F.lower("state").alias("name")).distinct()
    unknown = spine_names.join(known, "name", "left_anti").withColumn("state_fips", F.lit(UNKNOWN_CODE))
    return known.unionByName(unknown)


def dated_readings(readings: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Readings with a valid ``yyyy-MM-dd`` date, as ``name``, ``date`` and ``year`` plus values."""
    d = iso_date("reading_date")
    return (
        readings.select(
            F.lower("state").alias("name"),
            d.alias("date"),
            F.col("row_index").cast("double").alias(ROW_INDEX_FEATURE),
            *READING_MEASURES,
            *extra,
        )
        .filter(F.col("date").isNotNull())
        .withColumn("year", F.year("date"))
    )


def coded_means(
    readings: DataFrame, lookup: DataFrame, keys: list[str], with_count: bool = False
) -> DataFrame:
    """Means of the row index and the 16 measures per ``state_fips`` plus ``keys``.

    Partial sums per (name, keys) first, then the lookup join on the reduced
    table, then final means.  Means skip null and NaN and keep +infinity.
    """
    dated = dated_readings(readings, extra=[k for k in keys if k not in ("year",)]).filter(F.col("name").isNotNull())
    aggs = partial_means({c: F.col(c) for c in MEAN_COLUMNS})
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_readings"))
    part = dated.groupBy("name", *keys).agg(*aggs)
    coded = part.join(lookup, "name", "inner")
    finals = finish_means(MEAN_COLUMNS)
    if with_count:
        finals = [F.sum("n_readings").alias("n_readings")] + finals
    return coded.groupBy("state_fips", *keys).agg(*finals)


def pollution_state_year(readings, region_codes, aqi_rows, aqi_files) -> DataFrame:
    lookup = reading_name_codes(region_codes, aqi_rows, aqi_files)
    return coded_means(readings, lookup, ["year"]).select("state_fips", "year", *MEAN_COLUMNS)


def county_year_pollution(readings, region_codes, aqi_rows, aqi_files) -> DataFrame:
    lookup = reading_name_codes(region_codes, aqi_rows, aqi_files)
    out = coded_means(readings, lookup, ["county", "year"], with_count=True)
    return out.select("state_fips", "county", "year", "n_readings", *READING_MEASURES)


def state_year_coverage(readings, region_codes, aqi_rows, aqi_files) -> DataFrame:
    """Readings and distinct sites behind each regional yearly mean, with the date span."""
    lookup = reading_name_codes(region_codes, aqi_rows, aqi_files)
    dated = (
        readings.select(F.lower("state").alias("name"), iso_date("reading_date").alias("date"), "site_id")
        .filter(F.col("date").isNotNull() & F.col("name").isNotNull())
        .withColumn("year", F.year("date"))
    )
    per_site = dated.groupBy("name", "year", "site_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1")
    )
    coded = per_site.join(lookup, "name", "inner")
    return coded.groupBy("state_fips", "year").agg(
        F.sum("n").alias("n_readings"),
        F.countDistinct("site_id").alias("n_sites"),
        F.min("d0").alias("first_date"),
        F.max("d1").alias("last_date"),
    )


def reading_date_audit(readings: DataFrame) -> DataFrame:
    """Readings counted by date status and the year their text starts with."""
    return readings.groupBy(
        date_status("reading_date").alias("status"), lead_year("reading_date").alias("lead_year")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def nonfinite_reading_counts(readings: DataFrame) -> DataFrame:
    """Per measure: nulls, NaN values and infinities over all rows."""
    exprs = []
    for c in READING_MEASURES:
        x = F.col(c)
        exprs += [
            F.count_if(x.isNull()).alias(f"{c}|n_null"),
            F.count_if(F.isnan(x)).alias(f"{c}|n_nan"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"{c}|n_inf"),
        ]
    wide = readings.agg(*exprs)
    return unpivot_stats(wide, READING_MEASURES, ["n_null", "n_nan", "n_inf"], "measure")


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Row indexes exported more than once, with their number of copies."""
    return (
        readings.groupBy("row_index")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_readings(readings: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Readings dated before an earlier-exported reading of the same site.

    A reading is late when some reading of its site with a smaller row index
    has a strictly later date; ``prior_max_date`` is the latest such date.

    The running maximum is a prefix scan per site.  To keep a site holding a
    third of all rows from landing in one task, rows are cut into chunks of
    ``chunk_rows`` row indexes: each (site, chunk) reports its maximum date,
    a small window over those chunk maxima carries the maximum of all earlier
    chunks, and the scan inside each (site, chunk) adds it.  Tasks are bounded
    by the chunk size, whatever the skew.
    """
    dated = readings.select("row_index", "site_id", iso_date("reading_date").alias("d")).filter(F.col("d").isNotNull())
    dated = dated.withColumn("chunk", F.expr(f"row_index div {int(chunk_rows)}"))
    chunk_max = dated.groupBy("site_id", "chunk").agg(F.max("d").alias("cmax"))
    w_chunks = Window.partitionBy("site_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.withColumn("carry", F.max("cmax").over(w_chunks)).select("site_id", "chunk", "carry")
    w_rows = Window.partitionBy("site_id", "chunk").orderBy("row_index").rangeBetween(Window.unboundedPreceding, -1)
    scanned = dated.withColumn("inner", F.max("d").over(w_rows)).join(carried, ["site_id", "chunk"], "left")
    prior = F.greatest("inner", "carry")
    late = scanned.withColumn("prior_max_date", prior).filter(F.col("prior_max_date") > F.col("d"))
    return late.select("row_index", "site_id", F.col("d").alias("reading_date"), "prior_max_date").dropDuplicates(["row_index"])


def unknown_region_names(aqi_rows: DataFrame, readings: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Region spellings of both sources that miss the lookup, with their row counts."""
    names = region_codes.select(F.col("region_name").alias("__n"))

    def misses(df, source):
        counts = df.filter(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"))
        miss = counts.join(names, F.lower("state") == F.col("__n"), "left_anti")
        return miss.select(F.lit(source).alias("source"), F.col("state").alias("raw_name"), "n_rows")

    return misses(aqi_rows, "aqi_county_year").unionByName(misses(readings, "pollution_readings"))


# Jobs -------------------------------------------------------------------


def _coding_tables(spark, base_dir):
    return (
        read_table(spark, base_dir, "pollution_readings"),
        read_table(spark, base_dir, "region_codes"),
        read_table(spark, base_dir, "aqi_county_year"),
        read_table(spark, base_dir, "aqi_files"),
    )


def pollution_state_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pollution_state_year(*_coding_tables(spark, base_dir))


def county_year_pollution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_year_pollution(*_coding_tables(spark, base_dir))


def state_year_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_year_coverage(*_coding_tables(spark, base_dir))


def reading_date_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_date_audit(read_table(spark, base_dir, "pollution_readings"))


def nonfinite_reading_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nonfinite_reading_counts(read_table(spark, base_dir, "pollution_readings"))


def repeated_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_readings(read_table(spark, base_dir, "pollution_readings"))


def late_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_readings(read_table(spark, base_dir, "pollution_readings"))


def unknown_region_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_region_names(
        read_table(spark, base_dir, "aqi_county_year"),
        read_table(spark, base_dir, "pollution_readings"),
        read_table(spark, base_dir, "region_codes"),
    )


def exact_measure_medians_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_medians(read_table(spark, base_dir, "pollution_readings"), READING_MEASURES)


def approx_measure_medians_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_medians(read_table(spark, base_dir, "pollution_readings"), READING_MEASURES)
