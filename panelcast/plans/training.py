"""Panel -> trained forecasters, with their spec, history and split metrics.

Two variants follow the same plan and differ only by options:

* respiratory: the target is scaled by the feature spec (it is one of the
  features), the holdout is re-ranked before it is cut into validation and
  test, plateau patience 3;
* cardiovascular: the target has its own scaler, the holdout is cut by
  position, plateau patience 4.

Both store their best-epoch weights beside the final ones.

A trained model is written under the input folder's model directory with a
stamp of its inputs and configuration; jobs that only score read it back
instead of training again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import READING_MEASURES, SEED
from panelcast.model.lstm import ModelConfig
from panelcast.model.score import predict_frame
from panelcast.model.train import FitResult, fit_forecaster, training_shards
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.scaling import FeatureSpec, FeatureStat, with_finite_stats
from panelcast.operators.split import split_samples
from panelcast.plans.features import SAMPLE_KEYS, fit_feature_spec, fit_target_scaler, kept_rows, stored_spec, training_windows
from panelcast.plans.panel import PANEL_INPUTS, PANEL_VERSION, panel_table
from panelcast.sources.model_io import load_model, save_model
from panelcast.sources.spec_io import load_spec, save_spec
from panelcast.sources.store import input_stamp, is_fresh, mark_fresh, read_stored, run_path, table_path, write_parquet
from panelcast.sources.tables import table_files

MODEL_VERSION = "forecaster-4"
#: The regional panel has a row for each region and year whatever the size of the
#: sources, so its models train on few shards unless the session asks for more.
REGIONAL_SHARDS = 2


@dataclass(frozen=True)
class Variant:
    target: str
    own_target_scaler: bool
    second_split: str
    plateau_patience: int


VARIANTS = {
    "resp_rate": Variant("resp_rate", False, "shuffle", 3),
    "cardio_rate": Variant("cardio_rate", True, "position", 4),
}


@dataclass
class TrainedModel:
    target: str
    config: ModelConfig
    params: dict
    best: dict | None
    spec: FeatureSpec
    target_stat: FeatureStat
    history: DataFrame
    metrics: DataFrame
    path: str
    spark: SparkSession | None = None

    @property
    def best_params(self) -> dict:
        """Best-epoch weights, read from storage on first use."""
        if self.best is None:
            self.best, _ = load_model(self.spark, f"{self.path}/best")
        return self.best

    def to_rates(self, col):
        """Model output (scaled) back to rates per 100,000."""
        return F.transform(col, lambda v: v * F.lit(self.target_stat.scale) + F.lit(self.target_stat.mean))


def prepare(panel: DataFrame, variant: Variant, spec: FeatureSpec | None = None):
    """Spec, target scaler, split samples and the persisted windows behind them, of one variant.

    Callers write the split samples, then release the windows with ``unpersist``.
    """
    spec = spec if spec is not None else fit_feature_spec(panel, variant.target)
    spec = with_finite_stats(kept_rows(panel, variant.target), spec)
    if variant.own_target_scaler:
        _n, tstat = fit_target_scaler(panel, variant.target)
        samples = training_windows(panel, variant.target, spec, tstat)
    else:
        tstat = spec.get(variant.target)
        samples = training_windows(panel, variant.target, spec)
    # The windows feed three actions of the split (two bucket counts and the
    # write); keep them instead of recomputing the window plan each time.
    samples = samples.persist()
    split = split_samples(samples, SAMPLE_KEYS, seed=SEED, second=variant.second_split)
    return spec, tstat, split, samples


def default_config(spark: SparkSession, spec: FeatureSpec, variant: Variant, **overrides) -> ModelConfig:
    cfg = ModelConfig(
        n_features=len(spec.features),
        plateau_patience=variant.plateau_patience,
        shards=training_shards(spark, REGIONAL_SHARDS),
    )
    return replace(cfg, **overrides) if overrides else cfg


def split_metrics(samples: DataFrame, params: dict, cfg: ModelConfig, splits=("validation", "test")) -> DataFrame:
    """MAE, RMSE and mean per-step R² of ``params`` on each split."""
    chosen = samples.filter(F.col("split").isin(list(splits)))
    scored = predict_frame(chosen, params, cfg, keep=["split", "y"])
    return regression_metrics(scored, "y", "pred", by=["split"]).select("split", "n_samples", "mae", "rmse", "r2")


def train_variant(spark: SparkSession, panel: DataFrame, variant: Variant, path: str, run_dir: str | None = None,
                  spec: FeatureSpec | None = None, **overrides) -> TrainedModel:
    """Train one variant and write model, best weights, spec, scaler, history and metrics under ``path``."""
    spec, tstat, split, windows = prepare(panel, variant, spec)
    samples = write_parquet(split, f"{path}/samples")
    windows.unpersist()
    cfg = default_config(spark, spec, variant, **overrides)
    run_dir = run_dir or run_path(spark, f"train-{variant.target}")
    fit: FitResult = fit_forecaster(spark, samples, cfg, run_dir, SAMPLE_KEYS)
    save_model(spark, fit.params, cfg, f"{path}/final")
    save_model(spark, fit.best_params, cfg, f"{path}/best")
    # Beside the panel's own spec, which may hold features that no model can use.
    save_spec(spec, spark, f"{path}/model_spec")
    save_spec(FeatureSpec((tstat,)), spark, f"{path}/target_scaler")
    history = write_parquet(fit.history_frame(spark), f"{path}/history")
    metrics = write_parquet(split_metrics(samples, fit.params, cfg), f"{path}/metrics")
    return TrainedModel(variant.target, cfg, fit.params, fit.best_params, spec, tstat, history, metrics, path, spark)


def load_trained(spark: SparkSession, path: str, target: str) -> TrainedModel:
    params, cfg = load_model(spark, f"{path}/final")
    spec = load_spec(spark, f"{path}/model_spec")
    tstat = load_spec(spark, f"{path}/target_scaler").features[0]
    return TrainedModel(target, cfg, params, None, spec, tstat, read_stored(spark, f"{path}/history"),
                        read_stored(spark, f"{path}/metrics"), path, spark)


def model_dir(spark: SparkSession, base_dir: str, target: str) -> str:
    return table_path(spark, base_dir, f"models/{target}")


def trained_model(spark: SparkSession, base_dir: str, target: str, refresh: bool = False) -> TrainedModel:
    """The stored model of ``target`` for ``base_dir``, trained first when missing or stale."""
    path = model_dir(spark, base_dir, target)
    stamp = input_stamp(spark, table_files(base_dir, PANEL_INPUTS), f"{PANEL_VERSION}/{MODEL_VERSION}")
    if not refresh and is_fresh(spark, path, stamp):
        return load_trained(spark, path, target)
    panel = panel_table(spark, base_dir)
    model = train_variant(spark, panel, VARIANTS[target], path, spec=stored_spec(spark, base_dir, target, panel))
    mark_fresh(spark, path, stamp)
    return model


# Jobs -------------------------------------------------------------------


def _train_summary(model: TrainedModel) -> DataFrame:
    epochs, best = model.history.agg(F.count(F.lit(1)), F.min_by("epoch", "val_loss")).first()
    return model.metrics.select(
        F.lit(model.target).alias("target"), "split", "n_samples", "mae", "rmse", "r2",
        F.lit(int(epochs)).alias("epochs"), F.lit(best).cast("int").alias("best_epoch"),
    )


def train_resp_forecaster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the respiratory forecaster; returns its validation and test metrics with the epochs run."""
    return _train_summary(trained_model(spark, base_dir, "resp_rate", refresh=True))


def train_cardio_forecaster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the cardiovascular forecaster; returns its validation and test metrics with the epochs run."""
    return _train_summary(trained_model(spark, base_dir, "cardio_rate", refresh=True))


def training_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch losses, learning rate and best-epoch flag of the respiratory model."""
    return trained_model(spark, base_dir, "resp_rate").history.orderBy("epoch")


def split_metrics_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test MAE, RMSE and mean per-step R² of the respiratory model."""
    return trained_model(spark, base_dir, "resp_rate").metrics.select(
        "split", F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"), "n_samples"
    )


def compare_splits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, validation and test errors of the cardiovascular model.

    The train row is the last epoch's training loss and root MSE, as logged
    during training (it includes dropout and the weight penalty); validation
    and test are measured on the stored final weights.
    """
    model = trained_model(spark, base_dir, "cardio_rate")
    last = model.history.agg(F.max_by("loss", "epoch").alias("mae"), F.sqrt(F.max_by("mse", "epoch")).alias("rmse"))
    train = last.select(F.lit("train").alias("split"), "mae", "rmse")
    return train.unionByName(model.metrics.select("split", "mae", "rmse"))


def resume_training_from_checkpoint_job(spark: SparkSession, base_dir: str, interrupt_after: int = 2) -> DataFrame:
    """Train the respiratory model, stop after ``interrupt_after`` epochs, resume from the checkpoint.

    Returns the history of the resumed run, each epoch tagged with the
    session (1 before the interruption, 2 after) that ran it.
    """
    panel = panel_table(spark, base_dir)
    variant = VARIANTS["resp_rate"]
    spec, _tstat, split, windows = prepare(panel, variant, stored_spec(spark, base_dir, "resp_rate", panel))
    run_dir = run_path(spark, "resume-resp_rate")
    samples = write_parquet(split, f"{run_dir}/samples")
    windows.unpersist()
    cfg = default_config(spark, spec, variant)
    first = fit_forecaster(spark, samples, cfg, run_dir, SAMPLE_KEYS, stop_after=interrupt_after)
    second = fit_forecaster(spark, samples, cfg, run_dir, SAMPLE_KEYS, resume=True)
    hist = second.history_frame(spark)
    return hist.withColumn("session", F.when(F.col("epoch") < len(first.history), 1).otherwise(2))


# Site-level forecaster -----------------------------------------------------


def site_samples(filled: DataFrame, spec: FeatureSpec, target: str = "no2_mean") -> DataFrame:
    """Scaled lookback windows of the filled site-month panel, predicting ``target``.

    Inputs are repaired with the spec's medians; samples whose target is
    missing in any horizon month are dropped rather than trained on imputed
    values.
    """
    from panelcast.operators.scaling import scaled, scaled_array
    from panelcast.operators.windows import sliding_samples

    stat = spec.get(target)
    y = F.when(F.col(target).isNotNull(), scaled(stat))
    windows = sliding_samples(filled, "site_id", "month", scaled_array(spec), y, anchor_name="anchor_month")
    return windows.select("site_id", "anchor_month", "x", "y")


def train_site_forecaster(spark: SparkSession, filled: DataFrame, path: str, target: str = "no2_mean") -> DataFrame:
    """Train the site forecaster and return validation/test metrics beside the last-value forecast's.

    The model, its spec and the metrics are stored under ``path``.  When the
    target never varies there is nothing to train, and the metrics are empty.
    """
    from panelcast.operators.scaling import fit_spec

    spec = with_finite_stats(filled, fit_spec(filled, READING_MEASURES, median_method="distributed"), "distributed")
    save_spec(spec, spark, f"{path}/spec")
    if spec.get(target) is None:
        nothing = spark.createDataFrame([], "split string, n_samples bigint, mae double, rmse double, r2 double, "
                                            "persistence_mae double, persistence_rmse double")
        return write_parquet(nothing, f"{path}/metrics")
    keys = ["site_id", "anchor_month"]
    windows = site_samples(filled, spec, target).persist()
    samples = write_parquet(split_samples(windows, keys, seed=SEED), f"{path}/samples")
    windows.unpersist()
    # There are samples for every site and month, and single precision halves the time for each.
    cfg = ModelConfig(n_features=len(spec.features), shards=training_shards(spark), precision="float32")
    fit = fit_forecaster(spark, samples, cfg, run_path(spark, "site-no2"), keys)
    save_model(spark, fit.params, cfg, f"{path}/final")
    metrics = split_metrics(samples, fit.params, cfg)
    pos = spec.index(target) + 1
    held = samples.filter(F.col("split").isin("validation", "test"))
    last = held.withColumn("pred", F.array_repeat(F.element_at(F.element_at("x", -1), pos), cfg.horizon))
    base = regression_metrics(last, "y", "pred", by=["split"]).select(
        "split", F.col("mae").alias("persistence_mae"), F.col("rmse").alias("persistence_rmse")
    )
    return write_parquet(metrics.join(base, "split", "left"), f"{path}/metrics")


def site_model(spark: SparkSession, base_dir: str, refresh: bool = False) -> str:
    """Folder of the stored site forecaster of ``base_dir``, trained first when missing or stale."""
    from panelcast.plans.sites import filled_table

    path = model_dir(spark, base_dir, "site_no2")
    stamp = input_stamp(spark, table_files(base_dir, ["pollution_readings"]), MODEL_VERSION)
    if refresh or not is_fresh(spark, path, stamp):
        train_site_forecaster(spark, filled_table(spark, base_dir), path)
        mark_fresh(spark, path, stamp)
    return path


def train_site_no2_forecaster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a nitrogen-dioxide forecaster on the site-month panel across data-parallel shards."""
    return read_stored(spark, f"{site_model(spark, base_dir, refresh=True)}/metrics")
