"""Panel -> model inputs: feature specs, scaled training windows, splits, scoring windows.

The panel is small (one row per region and year), so specs are fitted with a
couple of aggregates and every window operator is one window partitioned by
region.  Only statistics reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import HORIZON, LOOKBACK, READING_MEASURES, SCALE_EPS, SEED, WHAT_IF_FACTOR
from panelcast.operators.columns import numeric_columns
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.scaling import (
    FeatureSpec,
    FeatureStat,
    fit_spec,
    raw_array,
    scaled,
    scaled_array,
    transform_window,
)
from panelcast.operators.split import split_samples
from panelcast.operators.windows import latest_window, sliding_samples
from panelcast.plans.panel import PANEL_INPUTS, PANEL_VERSION, panel_table
from panelcast.plans.reports import region_summary
from panelcast.sources.spec_io import load_spec, save_spec
from panelcast.sources.store import input_stamp, is_fresh, mark_fresh, read_stored, table_path, write_parquet
from panelcast.sources.tables import table_files

SAMPLE_KEYS = ["state_fips", "anchor_year"]


def candidate_features(panel: DataFrame, exclude=()) -> list[str]:
    """Every numeric panel column except year, in panel order; targets included."""
    return numeric_columns(panel, exclude=["year", *exclude])


def kept_rows(panel: DataFrame, target: str) -> DataFrame:
    return panel.filter(F.col(target).isNotNull())


def fit_feature_spec(panel: DataFrame, target: str, exclude=()) -> FeatureSpec:
    return fit_spec(kept_rows(panel, target), candidate_features(panel, exclude))


def fit_target_scaler(panel: DataFrame, target: str) -> tuple[int, FeatureStat]:
    """Row count and scaler of one target over the rows where it is present."""
    kept = kept_rows(panel, target)
    spec = fit_spec(kept, [target], drop_constant=False)
    n = kept.count()
    return n, spec.features[0]


def target_scaler_frame(spark: SparkSession, target: str, n: int, stat: FeatureStat) -> DataFrame:
    return spark.createDataFrame([(target, n, stat.mean, stat.scale)], "target string, n bigint, mean double, scale double")


def scaled_target(spec: FeatureSpec, target: str, target_stat: FeatureStat | None = None):
    """The target as the model learns it: by its own scaler, else as scaled in the spec, else raw."""
    if target_stat is not None:
        return scaled(target_stat)
    stat = spec.get(target)
    if stat is not None:
        return scaled(stat)
    return F.col(target).cast("double")


def training_windows(panel: DataFrame, target: str, spec: FeatureSpec, target_stat: FeatureStat | None = None,
                     lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Scaled lookback/horizon samples of the kept rows, per region ordered by year."""
    kept = kept_rows(panel, target)
    return sliding_samples(
        kept,
        "state_fips",
        "year",
        scaled_array(spec),
        scaled_target(spec, target, target_stat),
        lookback,
        horizon,
        anchor_name="anchor_year",
    ).select("state_fips", "anchor_year", "x", "y")


def latest_windows(panel: DataFrame, spec: FeatureSpec, lookback: int = LOOKBACK, eps: float = SCALE_EPS) -> DataFrame:
    """Each region's last ``lookback`` rows, repaired and scaled with the spec, as a scoring input."""
    return latest_window(panel, "state_fips", "year", scaled_array(spec, eps=eps), lookback, last_name="last_year").select(
        "state_fips", "last_year", "x"
    )


def what_if_inputs(panel: DataFrame, spec: FeatureSpec, measures=READING_MEASURES, factor: float = WHAT_IF_FACTOR,
                   lookback: int = LOOKBACK, eps: float = SCALE_EPS) -> DataFrame:
    """Latest windows with one measure raised by ``factor`` before repair and scaling, plus the baseline.

    Scenarios are generated per region with ``explode`` of a fixed list (one
    per measure), so the work is regions x measures, never a join of all pairs.
    """
    raw = latest_window(panel, "state_fips", "year", raw_array(spec), lookback, last_name="last_year")
    names = spec.names
    scenarios = [("baseline", -1)] + [(m, names.index(m) if m in names else -1) for m in measures]
    sc = F.explode(F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(i).alias("j")) for s, i in scenarios]))
    exploded = raw.select("state_fips", "last_year", "x", sc.alias("s")).select("state_fips", "last_year", "x", "s.scenario", "s.j")
    x = transform_window(F.col("x"), spec, eps, factor_at=F.col("j"), factor=factor)
    return exploded.select("state_fips", "scenario", x.alias("x"), "last_year", "j")


def persistence_metrics(samples: DataFrame, spec: FeatureSpec, target: str, horizon: int = HORIZON) -> DataFrame:
    """Metrics of the last-value forecast: every step predicts the last input row's target."""
    pos = spec.index(target)
    last = F.element_at(F.element_at("x", -1), pos + 1)
    scored = samples.withColumn("pred", F.array_repeat(last, horizon))
    return regression_metrics(scored, "y", "pred").select("n_samples", "mae", "rmse", "r2")


def forecast_frame(panel: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Five future years per region with at least ``lookback`` rows, labelled by its earliest row."""
    s = region_summary(panel).filter(F.col("n_years") >= lookback)
    return s.select(
        "state_fips", "state_abbr", "state", F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)).alias("year")
    )


# Jobs -------------------------------------------------------------------

SPEC_VERSION = "spec-1"


def spec_path(spark: SparkSession, base_dir: str, target: str) -> str:
    return table_path(spark, base_dir, f"models/{target}/spec")


def stored_spec(spark: SparkSession, base_dir: str, target: str, panel: DataFrame | None = None,
                refresh: bool = False) -> FeatureSpec:
    """The spec of ``target`` stored beside its model, refitted when the panel's inputs changed."""
    path = spec_path(spark, base_dir, target)
    stamp = input_stamp(spark, table_files(base_dir, PANEL_INPUTS), f"{PANEL_VERSION}/{SPEC_VERSION}")
    if not refresh and is_fresh(spark, path, stamp):
        return load_spec(spark, path)
    spec = fit_feature_spec(panel if panel is not None else panel_table(spark, base_dir), target)
    save_spec(spec, spark, path)
    mark_fresh(spark, path, stamp)
    return spec


def resp_spec(spark: SparkSession, base_dir: str, panel: DataFrame | None = None) -> FeatureSpec:
    return stored_spec(spark, base_dir, "resp_rate", panel)


def feature_spec_resp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the respiratory spec and store it where the respiratory model reads it."""
    stored_spec(spark, base_dir, "resp_rate", refresh=True)
    return read_stored(spark, spec_path(spark, base_dir, "resp_rate")).orderBy("position")


def feature_spec_roundtrip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, write (overwriting) and read back the respiratory spec."""
    stored_spec(spark, base_dir, "resp_rate", refresh=True)
    return read_stored(spark, spec_path(spark, base_dir, "resp_rate")).orderBy("position")


def cardio_target_scaler_job(spark: SparkSession, base_dir: str) -> DataFrame:
    n, stat = fit_target_scaler(panel_table(spark, base_dir), "cardio_rate")
    return target_scaler_frame(spark, "cardio_rate", n, stat)


def training_windows_resp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = panel_table(spark, base_dir)
    return training_windows(panel, "resp_rate", resp_spec(spark, base_dir, panel))


def training_windows_cardio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = panel_table(spark, base_dir)
    spec = stored_spec(spark, base_dir, "cardio_rate", panel)
    _n, tstat = fit_target_scaler(panel, "cardio_rate")
    return training_windows(panel, "cardio_rate", spec, tstat)


def sample_split_resp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/15/15 assignment of the respiratory samples, written beside the model."""
    samples = training_windows_resp_job(spark, base_dir).select(*SAMPLE_KEYS).persist()
    split = split_samples(samples, SAMPLE_KEYS, seed=SEED).select(*SAMPLE_KEYS, "split")
    out = write_parquet(split, table_path(spark, base_dir, "models/resp_rate/sample_split"))
    samples.unpersist()
    return out


def latest_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = panel_table(spark, base_dir)
    return latest_windows(panel, resp_spec(spark, base_dir, panel))


def what_if_inputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = panel_table(spark, base_dir)
    return what_if_inputs(panel, resp_spec(spark, base_dir, panel)).select("state_fips", "scenario", "x")


def persistence_baseline_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = panel_table(spark, base_dir)
    spec = resp_spec(spark, base_dir, panel)
    return persistence_metrics(training_windows(panel, "resp_rate", spec), spec, "resp_rate")


def forecast_frame_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_frame(panel_table(spark, base_dir))

