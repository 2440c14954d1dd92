"""Forecasters when most region-years hold an infinite reading, which makes the measure's median infinite."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import RAW_TABLES
from panelcast.plans import features, forecast, training

#: A network that trains in seconds.
SMALL = {"hidden1": 8, "hidden2": 6, "dense": 8, "epochs": 3}


@pytest.fixture(scope="module")
def infinite_dir(spark, data_dir, tmp_path_factory):
    """The input folder with made-up infinities in one measure of every second reading, but for a few regions."""
    out = str(tmp_path_factory.mktemp("infinite"))
    for t in RAW_TABLES:
        df = spark.read.parquet(f"{data_dir}/{t}.parquet")
        if t == "pollution_readings":
            spoilt = (F.col("row_index") % 2 == 0) & ~F.lower("state").rlike("^[a-h]")
            df = df.withColumn("so2_1st_max_value", F.when(spoilt, float("inf")).otherwise(F.col("so2_1st_max_value")))
        df.write.parquet(f"{out}/{t}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        default = training.default_config
        patch.setattr(training, "default_config", lambda *args: default(*args, **SMALL))
        yield out


def numbers(value):
    """All numbers in a row, lists included; a null counts as not a number."""
    if isinstance(value, (list, tuple)):
        return [n for v in value for n in numbers(v)]
    return [] if isinstance(value, (str, bool)) else [math.nan if value is None else value]


def check(df):
    """The table has rows, and every number in it is finite."""
    found = df.collect()
    assert found and all(math.isfinite(n) for row in found for n in numbers(row))
    return found


def test_compare_splits(spark, infinite_dir):
    # The panel's own spec counts infinities toward the median, the model's cannot.
    panel_spec = features.resp_spec(spark, infinite_dir)
    assert math.isinf(panel_spec.get("so2_1st_max_value").median)
    assert {r.split for r in check(training.compare_splits_job(spark, infinite_dir))} == {"train", "validation", "test"}
    used = training.trained_model(spark, infinite_dir, "cardio_rate").spec
    assert used.names == features.stored_spec(spark, infinite_dir, "cardio_rate").names
    assert all(math.isfinite(n) for s in used.features for n in (s.median, s.mean, s.scale))


def test_forecast_five_years(spark, infinite_dir):
    found = check(forecast.forecast_five_years_job(spark, infinite_dir))
    assert len(found) == 5 * len({r.state_fips for r in found})


def test_forecast_scaled_units(spark, infinite_dir):
    check(forecast.forecast_scaled_units_job(spark, infinite_dir))


def test_forecast_map_frames(spark, infinite_dir):
    for r in check(forecast.forecast_map_frames_job(spark, infinite_dir)):
        assert r.resp_lo <= r.pred_resp_rate <= r.resp_hi and r.cardio_lo <= r.pred_cardio_rate <= r.cardio_hi


def test_forecast_state_year_grid(spark, infinite_dir):
    # Regions may end in different years, but each has five forecasts.
    found = forecast.forecast_state_year_grid_job(spark, infinite_dir).collect()
    assert found and all(sum(v is not None and math.isfinite(v) for v in r[2:]) == 5 for r in found)


def test_model_impact_report(spark, infinite_dir):
    check(forecast.model_impact_report_job(spark, infinite_dir))


def test_resume_training_from_checkpoint(spark, infinite_dir):
    found = check(training.resume_training_from_checkpoint_job(spark, infinite_dir))
    assert sorted((r.epoch, r.session) for r in found) == [(0, 1), (1, 1), (2, 2)]


def test_model_roundtrip(spark, infinite_dir):
    assert all(r.identical for r in check(forecast.model_roundtrip_job(spark, infinite_dir)))


def test_score_windows(spark, infinite_dir):
    # Windows are scored as they are, so those with an infinite reading have no prediction.
    found = forecast.score_windows_job(spark, infinite_dir)
    check(found.where("complete"))
    assert found.where("not complete and pred is null").count() > 0


def test_split_metrics_table(spark, infinite_dir):
    assert {r.split for r in check(training.split_metrics_table_job(spark, infinite_dir))} == {"validation", "test"}


def test_train_cardio_forecaster(spark, infinite_dir):
    assert {r.epochs for r in check(training.train_cardio_forecaster_job(spark, infinite_dir))} == {3}


def test_train_resp_forecaster(spark, infinite_dir):
    assert {r.epochs for r in check(training.train_resp_forecaster_job(spark, infinite_dir))} == {3}


def test_training_history(spark, infinite_dir):
    found = check(training.training_history_job(spark, infinite_dir))
    assert [r.epoch for r in found] == [0, 1, 2] and any(r.is_best for r in found)


def test_what_if_by_region(spark, infinite_dir):
    found = check(forecast.what_if_by_region_job(spark, infinite_dir))
    # Where the readings are finite, raising the measure still moves the forecast.
    assert any(r.delta != 0.0 for r in found if r.pollutant == "so2_1st_max_value")


def test_what_if_scenarios(spark, infinite_dir):
    assert len(check(forecast.what_if_scenarios_job(spark, infinite_dir))) == 32
