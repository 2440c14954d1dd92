"""County AQI files -> coded region-year spine.

Each county file is read by its own header: a file is loaded only when its
header names every required column, and a measure counts only when its
file's header carries it.  County rows are averaged per (file, region text,
year) -- a region-year present in two files, or typed in two spellings, stays
as several rows here and is merged by the panel job -- and coded against the
region dimension by the lower-cased, untrimmed name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import AQI_OPTIONAL, AQI_REQUIRED, SPINE_COLUMNS, SPINE_MEASURES, UNKNOWN_ABBR, UNKNOWN_CODE
from panelcast.functions.text import split_header
from panelcast.operators.aggregate import mean_skipping
from panelcast.operators.columns import cast_columns
from panelcast.sources.csv_io import header_lines, scan_csv_files
from panelcast.sources.store import table_path, write_parquet
from panelcast.sources.tables import read_table

log = logging.getLogger(__name__)


def header_check(aqi_files: DataFrame, aqi_rows: DataFrame | None = None) -> DataFrame:
    """One row per county file: parsed header, missing required and present optional names.

    ``loaded`` is true when no required name is missing; ``n_rows`` counts the
    file's county rows, repeats included, when ``aqi_rows`` is given.
    """
    header = split_header("header_line")
    required = F.array(*[F.lit(n) for n in AQI_REQUIRED])
    optional = F.array(*[F.lit(n) for n in AQI_OPTIONAL])
    out = aqi_files.select(
        "file_name",
        header.alias("header"),
    ).select(
        "file_name",
        "header",
        F.filter(required, lambda x: ~F.array_contains(F.col("header"), x)).alias("missing"),
        F.filter(optional, lambda x: F.array_contains(F.col("header"), x)).alias("optional"),
    ).withColumn("loaded", F.size("missing") == 0)
    if aqi_rows is not None:
        counts = aqi_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
        out = out.join(counts, "file_name", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    return out


def require_columns(headers: DataFrame, on_missing: str = "skip") -> DataFrame:
    """Loaded files of a header check; with ``on_missing='fail'`` any skipped file raises.

    Skipped files are always logged.  Only file names and headers reach the
    driver, never rows.
    """
    skipped = [(r.file_name, list(r.missing)) for r in headers.filter(~F.col("loaded")).select("file_name", "missing").collect()]
    for name, missing in skipped:
        log.warning("county file %s lacks %s; skipped", name, ", ".join(missing))
    if skipped and on_missing == "fail":
        raise ValueError(f"county files lack required columns: {skipped}")
    return headers.filter(F.col("loaded"))


def loaded_files(aqi_files: DataFrame) -> DataFrame:
    """File names of loaded files, with one flag per optional measure."""
    hc = header_check(aqi_files)
    return hc.filter("loaded").select(
        "file_name", *[F.array_contains("header", name).alias(f"has_{i}") for i, name in enumerate(AQI_OPTIONAL)]
    )


def loaded_rows(aqi_rows: DataFrame, aqi_files: DataFrame) -> DataFrame:
    """County rows of loaded files only."""
    return aqi_rows.join(loaded_files(aqi_files).select("file_name"), "file_name", "left_semi")


def code_regions(df: DataFrame, name_col: str, region_codes: DataFrame) -> DataFrame:
    """Add ``state_abbr`` and ``state_fips`` by the lower-cased, untrimmed name.

    A name the dimension lacks gets ``('NA', '00')``.  The region dimension is
    a fixed, one-row-per-region table; Spark's size check broadcasts it.
    """
    dim = region_codes.select(
        F.col("region_name").alias("__name"),
        F.col("region_abbr").alias("__abbr"),
        F.col("region_code").alias("__code"),
    )
    joined = df.join(dim, F.lower(F.col(name_col)) == F.col("__name"), "left")
    return joined.withColumns(
        {
            "state_abbr": F.coalesce("__abbr", F.lit(UNKNOWN_ABBR)),
            "state_fips": F.coalesce("__code", F.lit(UNKNOWN_CODE)),
        }
    ).drop("__name", "__abbr", "__code")


def build_spine(aqi_files: DataFrame, aqi_rows: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Coded region-year rows, one per (file, region text, year) of loaded files."""
    flags = loaded_files(aqi_files)
    agg = aqi_rows.groupBy("file_name", "state", "year").agg(
        *[mean_skipping(src).alias(out) for out, src, _ in SPINE_MEASURES]
    )
    with_flags = agg.join(flags, "file_name", "inner")
    measures = {}
    for out, _src, header_name in SPINE_MEASURES:
        if header_name is None:
            continue
        flag = F.col(f"has_{AQI_OPTIONAL.index(header_name)}")
        measures[out] = F.when(flag, F.col(out))
    spine = code_regions(with_flags.withColumns(measures), "state", region_codes)
    return spine.select(*SPINE_COLUMNS)


def duplicate_county_years(aqi_rows: DataFrame, aqi_files: DataFrame) -> DataFrame:
    """County-years reported more than once across loaded files, with the files involved."""
    rows = loaded_rows(aqi_rows, aqi_files)
    g = rows.groupBy(F.lower(F.trim("state")).alias("region"), "county", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
    )
    return g.filter(F.col("n_rows") > 1)


def spine_name_codes(spine: DataFrame) -> DataFrame:
    """Name -> code lookup from the spine: lower-cased state text and its code."""
    return spine.select(F.lower("state").alias("name"), "state_fips").distinct()


# County header names, after trimming and lower-casing, and the column each becomes.
COUNTY_HEADER_COLUMNS = {
    "state": "state",
    "county": "county",
    "year": "year",
    "median aqi": "median_aqi",
    "days with aqi": "days_with_aqi",
    "pm2.5": "pm25",
    "ozone": "ozone",
    "co": "co",
    "no2": "no2",
}


def county_files(spark: SparkSession, paths: list[str], null: str = "NA") -> tuple[DataFrame, DataFrame]:
    """``(files, rows)`` from raw county CSV files whose headers differ in case, padding, order and presence.

    ``files`` has one ``(file_name, header_line)`` row per file, ``rows`` every
    file's rows under canonical column names; ``file_name`` is the base name.
    """
    base_name = F.url_decode(F.regexp_extract("file_path", r"([^/]+)$", 1)).alias("file_name")
    files = header_lines(spark, paths).select(base_name, "header_line")
    types = {name: "string" if name in ("state", "county") else "double" for name in COUNTY_HEADER_COLUMNS}
    rows = scan_csv_files(spark, paths, types, null).withColumnsRenamed(COUNTY_HEADER_COLUMNS)
    return files, cast_columns(rows, {"year": "int"}).select(base_name, *COUNTY_HEADER_COLUMNS.values())


def spine_from_csv_files(spark: SparkSession, paths: list[str], region_codes: DataFrame, on_missing: str = "skip") -> DataFrame:
    """The coded spine straight from raw county CSV files; files lacking required columns are skipped and logged."""
    files, rows = county_files(spark, paths)
    require_columns(header_check(files), on_missing)
    return build_spine(files, rows, region_codes)


# Jobs -------------------------------------------------------------------


def aqi_header_check_job(spark: SparkSession, base_dir: str, on_missing: str = "skip") -> DataFrame:
    """Header report of every county file; ``on_missing='fail'`` raises on a skipped file."""
    report = header_check(read_table(spark, base_dir, "aqi_files"), read_table(spark, base_dir, "aqi_county_year"))
    if on_missing == "fail":
        require_columns(report, on_missing)
    return report.select("file_name", "header", "missing", "optional", "loaded", "n_rows")


def spine_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_spine(
        read_table(spark, base_dir, "aqi_files"),
        read_table(spark, base_dir, "aqi_county_year"),
        read_table(spark, base_dir, "region_codes"),
    )


def state_aqi_spine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the spine, log skipped files, and overwrite the spine table."""
    files = read_table(spark, base_dir, "aqi_files")
    require_columns(header_check(files), "skip")
    spine = spine_from_tables(spark, base_dir)
    return write_parquet(spine, table_path(spark, base_dir, "state_aqi_spine"))


def duplicate_county_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_county_years(read_table(spark, base_dir, "aqi_county_year"), read_table(spark, base_dir, "aqi_files"))


def spine_name_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spine_name_codes(spine_from_tables(spark, base_dir))
