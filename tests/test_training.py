"""Spark training on a small synthetic panel: shards, interruption and resume, model storage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.model.lstm import ModelConfig
from panelcast.model.score import predict_frame
from panelcast.model import lstm, train
from panelcast.model.train import SHARDS_SETTING, fit_forecaster, training_shards
from panelcast.plans import training
from panelcast.sources.model_io import load_model, save_model
from panelcast.sources.store import read_stored


def synthetic_samples(spark, n=96):
    # Made up for the test: the target steps follow the first feature of the last input row.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        x = rng.normal(size=(4, 2))
        y = [float(x[-1, 0]) * (k + 1) * 0.5 for k in range(2)]
        split = "train" if i < 64 else ("validation" if i < 80 else "test")
        rows.append((f"e{i % 7}", i, x.tolist(), y, split))
    return spark.createDataFrame(rows, "state_fips string, anchor_year int, x array<array<double>>, y array<double>, split string")


def config(**kw):
    base = dict(n_features=2, hidden1=6, hidden2=5, dense=6, horizon=2, lookback=4, epochs=4, batch_size=16,
                learning_rate=1e-2, shards=2)
    base.update(kw)
    return ModelConfig(**base)


@pytest.mark.parametrize("shards", [1, 2])
def test_interrupted_run_resumes_with_the_same_history(spark, scratch_dir, shards):
    samples = synthetic_samples(spark)
    keys = ["state_fips", "anchor_year"]
    cfg = config(shards=shards)
    full = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/full", keys)
    first = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/cut", keys, stop_after=2)
    assert len(first.history) == 2
    resumed = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/cut", keys, resume=True)
    assert [h["epoch"] for h in resumed.history] == [0, 1, 2, 3]
    for a, b in zip(full.history, resumed.history):
        assert np.isclose(a["loss"], b["loss"]) and np.isclose(a["val_loss"], b["val_loss"])
    assert full.history[-1]["loss"] < full.history[0]["loss"]


def test_a_session_setting_spreads_training(spark, scratch_dir, monkeypatch):
    keys, samples, losses = ["state_fips", "anchor_year"], synthetic_samples(spark), []
    assert training_shards(spark, 2) == 2 and training_shards(spark) == spark.sparkContext.defaultParallelism
    spark.conf.set(SHARDS_SETTING, "7")
    try:
        cfg = config(shards=training_shards(spark, 2), epochs=2)
    finally:
        spark.conf.unset(SHARDS_SETTING)
    # Two states at each branch need a tree of three levels, eight need none.
    for branches in (2, 8):
        monkeypatch.setattr(train, "BRANCHES", branches)
        fit = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/{branches}", keys)
        losses.append([h["val_loss"] for h in fit.history])
        assert read_stored(spark, f"{scratch_dir}/{branches}/train").select("shard").distinct().count() == 7
    assert np.allclose(*losses)


def test_saved_model_scores_the_same_and_missing_inputs_give_null(spark, scratch_dir):
    samples = synthetic_samples(spark, 40)
    cfg = config(epochs=1, shards=1)
    fit = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/run", ["state_fips", "anchor_year"])
    save_model(spark, fit.params, cfg, f"{scratch_dir}/model")
    params, loaded_cfg = load_model(spark, f"{scratch_dir}/model")
    assert loaded_cfg == cfg
    windows = samples.select("anchor_year", "x").unionByName(
        spark.createDataFrame([(999, [[1.0, None], [0.0, 1.0], [1.0, 1.0], [2.0, 2.0]])], "anchor_year int, x array<array<double>>")
    )
    before = {r.anchor_year: r.pred for r in predict_frame(windows, fit.params, cfg).collect()}
    after = {r.anchor_year: r.pred for r in predict_frame(windows, params, loaded_cfg).collect()}
    assert before == after
    assert before[999] is None
    assert all(v is not None and len(v) == 2 for k, v in before.items() if k != 999)


def test_factor_one_gives_zero_deltas(spark, data_dir):
    from panelcast.model.lstm import init_params
    from panelcast.plans.features import fit_feature_spec
    from panelcast.plans.forecast import what_if
    from panelcast.plans.panel import build_panel, load_tables
    from panelcast.plans.training import TrainedModel

    panel = build_panel(load_tables(spark, data_dir))
    spec = fit_feature_spec(panel, "resp_rate")
    cfg = config(n_features=len(spec.features), hidden1=8, hidden2=6, dense=32, horizon=5, lookback=8)
    model = TrainedModel("resp_rate", cfg, init_params(cfg), None, spec, spec.get("resp_rate"), None, None, "", spark)
    same = what_if(panel, {"resp_rate": model}, factor=1.0).collect()
    assert same and all(r.avg_delta == 0.0 and r.max_delta == 0.0 and r.min_delta == 0.0 for r in same)
    raised = what_if(panel, {"resp_rate": model}).collect()
    kept = set(spec.names)
    # Measures the spec keeps move the forecast; measures it dropped leave the baseline unchanged.
    assert any(r.max_delta != 0.0 for r in raised if r.pollutant in kept)
    assert all(r.max_delta == 0.0 and r.min_delta == 0.0 for r in raised if r.pollutant not in kept)


def test_trained_model_beats_last_value_on_a_signal(spark, scratch_dir):
    # Made up for the test: the target follows a signal one step later, so the
    # signal predicts the next target while the last target does not.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        signal = rng.normal(size=6)
        target = np.concatenate([[0.0], 0.8 * signal[:-1]])
        x = np.stack([signal[:4], target[:4]], axis=1)
        y = [float(target[4]), float(target[5])]
        split = "train" if i < 180 else ("validation" if i < 210 else "test")
        rows.append((f"e{i % 9}", i, x.tolist(), y, split))
    samples = spark.createDataFrame(rows, "state_fips string, anchor_year int, x array<array<double>>, y array<double>, split string")
    cfg = config(epochs=40, hidden1=8, hidden2=8, dense=16, learning_rate=1e-2, dropout1=0.0, dropout2=0.0, dropout3=0.0,
                 stop_patience=40, shards=1)
    fit = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/run", ["state_fips", "anchor_year"])
    test = samples.filter("split = 'test'")
    pred = {r.anchor_year: r.pred for r in predict_frame(test, fit.params, cfg).collect()}
    truth = {r.anchor_year: (r.y, r.x) for r in test.collect()}
    model_mae = np.mean([np.abs(np.array(pred[k]) - np.array(t)).mean() for k, (t, _) in truth.items()])
    persistence_mae = np.mean([np.abs(np.array(t) - x[-1][1]).mean() for k, (t, x) in truth.items()])
    assert model_mae < 0.7 * persistence_mae


def test_site_forecaster_beats_persistence_on_held_out_sites(spark, data_dir):
    from panelcast.plans.training import site_model, train_site_no2_forecaster_job

    rows = {r.split: r for r in train_site_no2_forecaster_job(spark, data_dir).collect()}
    assert set(rows) == {"validation", "test"}
    for r in rows.values():
        assert r.n_samples > 0
        assert r.mae < r.persistence_mae
    # The site model is the same network as the regional ones, trained as long.
    _params, cfg = load_model(spark, f"{site_model(spark, data_dir)}/final")
    full = ModelConfig(n_features=cfg.n_features)
    assert (cfg.hidden1, cfg.hidden2, cfg.dense, cfg.epochs) == (full.hidden1, full.hidden2, full.dense, full.epochs)


def test_shards_are_read_in_batches_and_summed_in_groups(spark, scratch_dir, monkeypatch):
    from panelcast.model import train as trainer

    samples, keys = synthetic_samples(spark), ["state_fips", "anchor_year"]
    cfg = config(epochs=2, shards=5)
    whole = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/whole", keys)
    monkeypatch.setattr(trainer, "SHARDS_A_GROUP", 2)
    grouped = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/grouped", keys)
    for k in whole.params:
        assert np.allclose(whole.params[k], grouped.params[k], rtol=1e-9, atol=1e-12), k
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        batched = fit_forecaster(spark, samples, cfg, f"{scratch_dir}/batched", keys)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(batched.history) == 2 and all(np.isfinite(h["loss"]) for h in batched.history)


def test_site_forecast_continues_each_site_by_months(spark):
    import datetime

    from panelcast.model.lstm import init_params
    from panelcast.operators.scaling import FeatureSpec, FeatureStat
    from panelcast.plans.forecast import site_forecast

    # Made-up months: two equal sites, one with an infinite and a missing value, one too short to forecast.
    months = [datetime.date(2020 + m // 12, m % 12 + 1, 1) for m in range(3, 13)]
    rows = [(s, m, float(k), 1.0 * k) for s in (1, 2) for k, m in enumerate(months)]
    rows += [(3, m, float("inf") if k == 9 else float(k), None) for k, m in enumerate(months)]
    rows += [(4, m, 1.0, 1.0) for m in months[:3]]
    filled = spark.createDataFrame(rows, "site_id long, month date, no2_mean double, o3_mean double")
    spec = FeatureSpec((FeatureStat("no2_mean", 4.0, 5.0, 2.0), FeatureStat("o3_mean", 1.0, 1.0, 3.0)))
    cfg = ModelConfig(n_features=2, hidden1=4, hidden2=4, dense=4, horizon=5, lookback=8)
    found = site_forecast(filled, init_params(cfg), cfg, spec).orderBy("site_id", "month").collect()
    assert [r.site_id for r in found] == [1] * 5 + [2] * 5 + [3] * 5
    assert [str(r.month) for r in found[:5]] == [f"2021-0{m}-01" for m in range(2, 7)]
    values = [r.pred_no2_mean for r in found]
    assert values[:5] == values[5:10] and np.isfinite(values).all()


def test_metric_tables_by_hand(spark, monkeypatch):
    # A network of zeros always predicts its last bias, so every error can be worked out by hand.
    cfg = config()
    params = {k: np.zeros_like(v) for k, v in lstm.init_params(cfg).items()} | {"c2": np.array([1.0, 2.0])}
    x = [[1.0, 1.0]] * 4
    rows = [("validation", x, [1.0, 2.0]), ("validation", x, [3.0, 4.0]), ("test", x, [0.0, 1.0]), ("test", x, [2.0, 3.0]), ("train", x, [9.0, 9.0])]
    samples = spark.createDataFrame(rows, "split string, x array<array<double>>, y array<double>")
    metrics = training.split_metrics(samples, params, cfg)
    history = spark.createDataFrame([(1, 0.7, 0.25), (0, 5.0, 9.0)], "epoch int, loss double, mse double")
    model = training.TrainedModel("cardio_rate", cfg, params, None, None, None, history, metrics, "", spark)
    monkeypatch.setattr(training, "trained_model", lambda *_: model)
    table = {r.split: (r.MAE, r.RMSE, r.R2, r.n_samples) for r in training.split_metrics_table_job(spark, "").collect()}
    assert table == {"validation": pytest.approx((1.0, 2**0.5, -1.0, 2)), "test": pytest.approx((1.0, 1.0, 0.0, 2))}
    compared = {r.split: (r.mae, r.rmse) for r in training.compare_splits_job(spark, "").collect()}
    assert compared == {"train": pytest.approx((0.7, 0.5)), "validation": pytest.approx((1.0, 2**0.5)), "test": pytest.approx((1.0, 1.0))}


def test_every_task_trains_one_shard(spark):
    from panelcast.model.train import by_shard

    sizes = {shard: 2600 + 37 * (shard * 5 % 8) for shard in range(8)}
    samples = spark.createDataFrame([(s, n) for s, size in sizes.items() for n in range(size)], "shard long, id long")
    found = by_shard(samples, 8, ["id"]).groupBy(F.spark_partition_id().alias("part")).agg(F.collect_set("shard").alias("shards")).collect()
    assert sorted(r.shards for r in found) == [[s] for s in range(8)]
