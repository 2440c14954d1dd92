"""Trained forecasters -> five-year forecasts, what-if scenarios and impact reports.

Each model carries its own feature spec, so each scores windows built with
the statistics it was trained on.  Forecasts are returned in rates per
100,000 (``units='scaled'`` keeps the model's z-score units).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import OUTCOME_LABELS, READING_MEASURES, TARGETS, WHAT_IF_FACTOR
from panelcast.functions.labels import classify_by_substring, effect_sentence, map_labels
from panelcast.functions.numeric import effect_size
from panelcast.model.score import predict_frame
from panelcast.operators.reshape import pivot_mean
from panelcast.operators.scaling import FeatureSpec, scaled_array
from panelcast.operators.stats import corr_pairs
from panelcast.operators.windows import expand_horizon, latest_window
from panelcast.plans.features import forecast_frame, latest_windows, what_if_inputs
from panelcast.plans.panel import PANEL_INPUTS, panel_table
from panelcast.plans.sites import filled_table
from panelcast.plans.training import TrainedModel, site_model, trained_model
from panelcast.sources.model_io import load_model, save_model
from panelcast.sources.spec_io import load_spec
from panelcast.sources.store import materialized, run_path, table_path, write_parquet
from panelcast.sources.tables import read_table, table_files


def forecast(panel: DataFrame, models: dict[str, TrainedModel], units: str = "rates") -> DataFrame:
    """Five future years per region with at least eight rows, one predicted column per target."""
    frame = forecast_frame(panel)
    out = frame
    for target, model in models.items():
        windows = latest_windows(panel, model.spec)
        scored = predict_frame(windows, model.params, model.config)
        pred = model.to_rates(F.col("pred")) if units == "rates" else F.col("pred")
        steps = expand_horizon(scored.select("state_fips", "last_year", pred.alias("__pred")), "last_year", {f"pred_{target}": "__pred"})
        out = out.join(steps, ["state_fips", "year"], "left")
    cols = ["state_fips", "state_abbr", "state", "year"] + [f"pred_{t}" for t in models]
    return out.select(*cols)


def what_if(panel: DataFrame, models: dict[str, TrainedModel], measures=READING_MEASURES, per_region: bool = False,
            factor: float = WHAT_IF_FACTOR) -> DataFrame:
    """Change of each model's output when one measure is raised 10% in every region's latest window.

    Deltas are scenario minus baseline in the model's output units, per
    region and step; they are summarised per (measure, target) by average,
    maximum and minimum over regions and steps, nulls skipped.
    """
    parts = []
    for target, model in models.items():
        inputs = what_if_inputs(panel, model.spec, measures, factor=factor).select("state_fips", "scenario", "x")
        # The baseline is picked before scoring: a filter after it would score every window twice.
        baseline = F.col("scenario") == "baseline"
        base = predict_frame(inputs.filter(baseline), model.params, model.config).select("state_fips", F.col("pred").alias("base"))
        runs = predict_frame(inputs.filter(~baseline), model.params, model.config).join(base, "state_fips")
        deltas = runs.select(
            F.col("scenario").alias("pollutant"),
            F.lit(target).alias("target"),
            "state_fips",
            F.posexplode(F.zip_with("pred", "base", lambda a, b: a - b)).alias("step", "delta"),
        )
        parts.append(deltas)
    deltas = parts[0]
    for p in parts[1:]:
        deltas = deltas.unionByName(p)
    if per_region:
        return deltas
    return deltas.groupBy("pollutant", "target").agg(
        F.avg("delta").alias("avg_delta"), F.max("delta").alias("max_delta"), F.min("delta").alias("min_delta")
    )


def impact_report(deltas: DataFrame) -> DataFrame:
    """Family-level effects from ``(pollutant, target, avg_delta)``: size, direction and a sentence."""
    fam = deltas.select(classify_by_substring("pollutant").alias("family"), "target", "avg_delta")
    g = fam.groupBy("family", "target").agg((F.avg("avg_delta") * 100).alias("change"))
    return g.select(
        "family",
        "target",
        map_labels("target", OUTCOME_LABELS).alias("outcome"),
        "change",
        effect_size("change").alias("magnitude"),
        effect_sentence("family", map_labels("target", OUTCOME_LABELS), "change").alias("sentence"),
    )


def correlation_deltas(panel: DataFrame) -> DataFrame:
    """Stand-in scenario deltas: each measure's correlation with each target over the panel."""
    pairs = [(m, t) for m in READING_MEASURES for t in ["resp_rate", "cardio_rate"]]
    r = corr_pairs(panel, pairs)
    return r.select(F.col("a").alias("pollutant"), F.col("b").alias("target"), F.col("r").alias("avg_delta"))


def scenario_family_slice(report: DataFrame, family: str, outcome: str | None = None) -> DataFrame:
    out = report.filter(F.col("family") == family)
    if outcome is not None:
        out = out.filter(F.col("outcome") == outcome)
    return out


def unimputed_latest_windows(panel: DataFrame, spec: FeatureSpec, eps: float = 1e-9) -> DataFrame:
    """Latest windows scaled without median repair, so missing inputs stay null."""
    from panelcast.operators.scaling import FeatureStat

    raw = FeatureSpec(tuple(FeatureStat(s.feature, None, s.mean, s.scale) for s in spec.features))
    return latest_window(panel, "state_fips", "year", scaled_array(raw, eps=eps), 8, last_name="last_year")


def forecast_map_frames(forecasts: DataFrame, shapes: DataFrame) -> DataFrame:
    """Forecast rows with the ids of the shapes named exactly like their region, and one colour range per outcome.

    The ranges are four numbers over all rows, so that colours mean the same
    in every year.  A region without a shape keeps its rows, with no ids.
    """
    ends = [f(f"pred_{t}") for t in ("resp_rate", "cardio_rate") for f in (F.min, F.max)]
    ranges = zip(("resp_lo", "resp_hi", "cardio_lo", "cardio_hi"), forecasts.agg(*ends).first())
    ids = shapes.where("region_name is not null").groupBy(F.col("region_name").alias("state")).agg(F.sort_array(F.collect_list("feature_id")).alias("ids"))
    return forecasts.join(ids, "state", "left").select(
        "state_fips", "state", "year", "pred_resp_rate", "pred_cardio_rate",
        F.coalesce("ids", F.array().cast("array<string>")).alias("feature_ids"), *(F.lit(v).cast("double").alias(c) for c, v in ranges),
    )


# Jobs -------------------------------------------------------------------


def _models(spark, base_dir):
    return {t: trained_model(spark, base_dir, t) for t in ["resp_rate", "cardio_rate"]}


def forecast_table(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """The written five-year forecast, built again when asked for or when its inputs have changed."""
    path = table_path(spark, base_dir, "forecast_five_years")
    build = lambda: forecast(panel_table(spark, base_dir), _models(spark, base_dir))
    return materialized(spark, path, table_files(base_dir, PANEL_INPUTS), build, "forecast-1", refresh)


def forecast_five_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write five future years of predicted respiratory and cardiovascular rates per region."""
    return forecast_table(spark, base_dir, refresh=True)


def forecast_map_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written forecasts with the shapes to colour; names without a shape go to a table of their own."""
    frames = forecast_map_frames(forecast_table(spark, base_dir), read_table(spark, base_dir, "region_shapes"))
    unmatched = frames.where(F.size("feature_ids") == 0).select("state_fips", "state").distinct()
    write_parquet(unmatched, table_path(spark, base_dir, "forecast_regions_without_shape"))
    return frames


def forecast_scaled_units_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-year forecast in the models' scaled (z-score) output units, for comparing with scaled forecasts."""
    panel = panel_table(spark, base_dir)
    return forecast(panel, _models(spark, base_dir), units="scaled")


def forecast_state_year_grid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-by-year grids of the forecast rates, one block of rows per target."""
    fc = forecast_table(spark, base_dir)
    years = [r.year for r in fc.select("year").distinct().orderBy("year").collect()]
    grids = []
    for t in TARGETS:
        g = pivot_mean(fc.select("state", "year", f"pred_{t}"), "state", "year", f"pred_{t}", years)
        grids.append(g.select(F.lit(t).alias("target"), *g.columns))
    out = grids[0]
    for g in grids[1:]:
        out = out.unionByName(g)
    return out


def what_if_scenarios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = panel_table(spark, base_dir)
    return what_if(panel, _models(spark, base_dir))


def what_if_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and forecast step: the change of each model's output when one measure is raised 10%."""
    panel = panel_table(spark, base_dir)
    return what_if(panel, _models(spark, base_dir), per_region=True)


def impact_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_report(correlation_deltas(panel_table(spark, base_dir)))


def model_impact_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impact report from the trained models' what-if deltas rather than correlations.

    This is the report's intended source: each measure raised 10% in every
    region's latest window and rescored by both forecasters; changes are in
    the models' scaled output units.
    """
    return impact_report(what_if_scenarios_job(spark, base_dir))


def scenario_family_slice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenario_family_slice(impact_report_job(spark, base_dir), "NO₂ (Nitrogen Dioxide)", None)


def score_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every region's latest window, unrepaired, with the respiratory model.

    Windows with a missing input get a null prediction; ``complete`` says
    which windows were whole.
    """
    panel = panel_table(spark, base_dir)
    model = trained_model(spark, base_dir, "resp_rate")
    windows = unimputed_latest_windows(panel, model.spec)
    scored = predict_frame(windows, model.params, model.config)
    return scored.select("state_fips", "last_year", "pred", F.col("pred").isNotNull().alias("complete"))


def model_roundtrip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save final and best weights, reload them, and compare scores before and after per region."""
    panel = panel_table(spark, base_dir)
    model = trained_model(spark, base_dir, "resp_rate")
    windows = latest_windows(panel, model.spec)
    folder = run_path(spark, "roundtrip-resp_rate")
    parts = []
    for which, params in [("final", model.params), ("best", model.best_params)]:
        save_model(spark, params, model.config, f"{folder}/{which}")
        loaded, cfg = load_model(spark, f"{folder}/{which}")
        before = predict_frame(windows, params, model.config).select("state_fips", F.col("pred").alias("before"))
        after = predict_frame(windows, loaded, cfg).select("state_fips", F.col("pred").alias("after"))
        cmp = before.join(after, "state_fips").select(
            F.lit(which).alias("weights"),
            "state_fips",
            F.array_max(F.zip_with("before", "after", lambda a, b: F.abs(a - b))).alias("max_abs_diff"),
            (F.col("before") == F.col("after")).alias("identical"),
        )
        parts.append(cmp)
    return parts[0].unionByName(parts[1])


def site_forecast(filled: DataFrame, params: dict, config, spec: FeatureSpec, target: str = "no2_mean") -> DataFrame:
    """``site_id, month, pred_<target>``: the months after each site's last one, in the readings' own unit."""
    windows = latest_window(filled, "site_id", "month", scaled_array(spec), config.lookback, last_name="last_month")
    steps = predict_frame(windows, params, config).select("site_id", "last_month", F.posexplode("pred").alias("step", "pred"))
    stat = spec.get(target)
    return steps.select(
        "site_id",
        F.add_months("last_month", F.col("step") + 1).alias("month"),
        (F.col("pred") * stat.scale + stat.mean).alias(f"pred_{target}"),
    )


def forecast_site_no2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nitrogen dioxide of the next five months at every site, by the stored site model; written as a table.

    Without a model, because the readings never vary, there are no rows.
    """
    path = site_model(spark, base_dir)
    spec = load_spec(spark, f"{path}/spec")
    if spec.get("no2_mean") is None:
        return spark.createDataFrame([], "site_id bigint, month date, pred_no2_mean double")
    found = site_forecast(filled_table(spark, base_dir), *load_model(spark, f"{path}/final"), spec)
    return write_parquet(found, table_path(spark, base_dir, "site_no2_forecast"))
