"""Data-parallel training of the forecaster on Spark.

One Spark job per epoch trains, one scores the validation split:

* Training samples are written once to the run folder with a shard number
  from a hash of their key (so shards depend on the data, not the cluster),
  which cuts the lineage and lets any lost task re-read its shard.
* The shards are hash-partitioned once and cached (the written table stays
  their lineage), so no training row moves between epochs.  Each epoch
  broadcasts the weights and optimiser moments; every shard runs seeded
  mini-batch AdamW over its samples in ``mapInPandas``, in the
  precision that the configuration names, and returns its updated state.  States are summed in a tree, weighted by sample count, until a
  handful is left, whose mean the driver takes (local SGD with weight averaging).
  The number of shards follows the cluster, never the number of rows; see
  :func:`training_shards`.
* Validation loss and MSE come from a ``mapInArrow`` scoring pass reduced by
  one aggregate.  They drive learning-rate halving on a plateau, early
  stopping with best-weight restore and best-epoch checkpointing.
* After every epoch the full training state is checkpointed to the run
  folder on shared storage, so an interrupted run resumes where it stopped.
"""

from __future__ import annotations

import io
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.model import lstm
from panelcast.model.lstm import ModelConfig
from panelcast.sources.package import ship_package
from panelcast.sources.store import read_bytes, read_stored, write_bytes, write_parquet

log = logging.getLogger(__name__)

#: The most states that reach the driver; more are first added up in a tree.
BRANCHES = 8
#: Shards, or sums of shards, that one task of the tree adds up at most.
SHARDS_A_GROUP = 8
#: The setting that names the number of training shards.
SHARDS_SETTING = "spark.panelcast.trainingShards"
HISTORY_COLUMNS = ["epoch", "loss", "mse", "val_loss", "val_mse", "learning_rate", "is_best"]


def training_shards(spark: SparkSession, default: int | None = None) -> int:
    """Shards that train side by side: the session's setting, else ``default``, else the cluster's cores."""
    return int(spark.conf.get(SHARDS_SETTING, None) or default or spark.sparkContext.defaultParallelism)


class NoTrainingSamples(ValueError):
    """The ``train`` split is empty."""


@dataclass
class TrainingState:
    params: dict
    opt: dict
    lr: float
    epoch: int = 0
    best_val: float = float("inf")
    best_epoch: int = -1
    plateau_best: float = float("inf")
    plateau_wait: int = 0
    stop_wait: int = 0
    stopped: bool = False
    best_params: dict | None = None
    history: list = field(default_factory=list)

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {f"p_{k}": v for k, v in self.params.items()}
        arrays.update({f"m_{k}": v for k, v in self.opt["m"].items()})
        arrays.update({f"v_{k}": v for k, v in self.opt["v"].items()})
        if self.best_params is not None:
            arrays.update({f"b_{k}": v for k, v in self.best_params.items()})
        meta = {
            "t": self.opt["t"], "lr": self.lr, "epoch": self.epoch, "best_val": self.best_val,
            "best_epoch": self.best_epoch, "plateau_best": self.plateau_best, "plateau_wait": self.plateau_wait,
            "stop_wait": self.stop_wait, "stopped": self.stopped, "history": self.history,
        }
        np.savez(buf, meta=np.frombuffer(json.dumps(meta).encode(), dtype=np.uint8), **arrays)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TrainingState":
        z = np.load(io.BytesIO(data))
        meta = json.loads(bytes(z["meta"]).decode())

        def pick(prefix):
            return {k: z[f"{prefix}_{k}"] for k in lstm.PARAM_NAMES if f"{prefix}_{k}" in z}

        best = pick("b")
        return cls(
            params=pick("p"), opt={"m": pick("m"), "v": pick("v"), "t": meta["t"]}, lr=meta["lr"],
            epoch=meta["epoch"], best_val=meta["best_val"], best_epoch=meta["best_epoch"],
            plateau_best=meta["plateau_best"], plateau_wait=meta["plateau_wait"], stop_wait=meta["stop_wait"],
            stopped=meta["stopped"], best_params=best or None, history=meta["history"],
        )


@dataclass
class FitResult:
    config: ModelConfig
    params: dict
    best_params: dict
    best_epoch: int
    history: list
    run_dir: str

    def history_frame(self, spark: SparkSession) -> DataFrame:
        rows = [tuple(h[c] for c in HISTORY_COLUMNS) for h in self.history]
        return spark.createDataFrame(
            rows, "epoch int, loss double, mse double, val_loss double, val_mse double, learning_rate double, is_best boolean"
        )


def end_epoch(state: TrainingState, cfg: ModelConfig, loss: float, mse: float, val_mae: float, val_mse: float) -> None:
    """Record one finished epoch and apply the callbacks, in place.

    Tracks the best validation loss (its weights are kept), halves the
    learning rate after ``plateau_patience`` epochs without an improvement
    above ``plateau_min_delta`` (down to ``min_learning_rate``), and stops
    after ``stop_patience`` epochs without a new best.
    """
    val_loss = val_mae + lstm.penalty(state.params, cfg)
    improved = val_loss < state.best_val
    if improved:
        state.best_val, state.best_epoch = val_loss, state.epoch
        state.best_params = {k: v.copy() for k, v in state.params.items()}
        state.stop_wait = 0
    else:
        state.stop_wait += 1
    state.history.append({
        "epoch": state.epoch, "loss": loss, "mse": mse, "val_loss": val_loss,
        "val_mse": val_mse, "learning_rate": state.lr, "is_best": bool(improved),
    })
    if val_loss < state.plateau_best - cfg.plateau_min_delta:
        state.plateau_best, state.plateau_wait = val_loss, 0
    else:
        state.plateau_wait += 1
        if state.plateau_wait >= cfg.plateau_patience and state.lr > cfg.min_learning_rate:
            state.lr = max(state.lr * cfg.plateau_factor, cfg.min_learning_rate)
            state.plateau_wait = 0
    if state.stop_wait >= cfg.stop_patience:
        state.stopped = True
    state.epoch += 1


def arrays_from_pandas(pdf, lookback: int, n_features: int):
    """``(x [n, T, F], y [n, H])`` from rows holding ``xf`` (the flattened window) or ``x``, and ``y``."""
    if "xf" in pdf.columns:
        x = np.stack(pdf["xf"].to_numpy()).astype(float).reshape(len(pdf), lookback, n_features)
    else:
        x = np.array([np.stack(list(r)) for r in pdf["x"]], dtype=float).reshape(len(pdf), lookback, n_features)
    y = np.stack(pdf["y"].to_numpy()).astype(float)
    return x, y


def by_shard(samples: DataFrame, shards: int, keys: list[str]) -> DataFrame:
    """``samples`` in a fixed order, with exactly one shard in each partition.

    Hash or range partitioning would pair some shards in one task, for which
    all others wait in every epoch.
    """
    parts = samples.repartitionById(shards, F.col("shard").cast("int"))
    return parts.sortWithinPartitions("shard", F.xxhash64(*keys), *keys)


def _train_shards(samples: DataFrame, cfg: ModelConfig, state_bc, layout, epoch: int, lr: float, keys: list[str]) -> tuple:
    """One epoch over all shards; returns (averaged flat state, loss sum, mse sum, samples, steps).

    ``samples`` is partitioned by shard and cached, so an epoch moves no
    training rows.  A shard is read batch by batch and never held as a whole.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        from panelcast.model import lstm as k

        flat, states = state_bc.value, {}
        for number, batch in enumerate(batches):
            for shard, pdf in batch.groupby("shard", sort=True):
                if shard not in states:
                    start, m, v = (k.unpack(part.astype(cfg.precision), layout) for part in np.split(flat[:-1], 3))
                    states[shard] = [start, {"m": m, "v": v, "t": int(flat[-1])}, np.zeros(3)]
                params, opt, sums = states[shard]
                x, y = (a.astype(cfg.precision) for a in arrays_from_pandas(pdf.sort_values(keys), cfg.lookback, cfg.n_features))
                # Each batch shuffles anew, seeded by its place in the shard.
                sums += k.train_epoch(params, opt, x, y, lr, cfg, epoch, int(shard) + (number << 20))
        for shard, (params, opt, (loss, mse, n)) in states.items():
            out = np.concatenate([k.pack(params), k.pack(opt["m"]), k.pack(opt["v"])]).astype(float) * n
            row = int(shard), int(n), out.astype("<f8").tobytes(), loss, mse, opt["t"] - int(flat[-1])
            yield pd.DataFrame([row], columns=STATE_COLUMNS)

    rows = _summed(samples.mapInPandas(run, STATE), max(1, cfg.shards)).collect()
    rows.sort(key=lambda r: r.part)
    n, loss, mse = (sum(r[c] for r in rows) for c in ("n", "loss", "mse"))
    total = np.sum([np.frombuffer(bytes(r["values"]), dtype="<f8") for r in rows], axis=0)
    return total / n, loss, mse, n, max(r.steps for r in rows)


#: A shard's state times its number of samples, or the sum of several.
STATE = "part int, n long, values binary, loss double, mse double, steps long"
STATE_COLUMNS = [column.split()[0] for column in STATE.split(", ")]


def _summed(states: DataFrame, parts: int) -> DataFrame:
    """At most ``BRANCHES`` rows that add up to all ``parts`` states; each task holds two states at a time."""

    def add(batches):
        import numpy as np
        import pandas as pd

        rows, total = [], 0.0
        for batch in batches:
            for row in batch.itertuples(index=False):
                total = total + np.frombuffer(row.values, dtype="<f8")
                rows.append((row.part, row.n, row.loss, row.mse, row.steps))
        if rows:
            part, n, loss, mse, steps = zip(*rows)
            yield pd.DataFrame([(part[0] // group, sum(n), total.tobytes(), sum(loss), sum(mse), max(steps))], columns=STATE_COLUMNS)

    group = min(BRANCHES, SHARDS_A_GROUP)
    while parts > group:
        parts = -(-parts // group)
        branch = F.floor(F.col("part") / group).cast("int")
        states = states.repartitionById(parts, branch).sortWithinPartitions("part").mapInPandas(add, STATE)
    return states


def evaluate(samples: DataFrame, params: dict, cfg: ModelConfig) -> tuple[float, float, int]:
    """(mean absolute error, mean squared error, samples) of ``params`` over ``samples``."""
    from panelcast.model.score import predict_frame

    x_col = "xf" if "xf" in samples.columns else "x"
    scored = predict_frame(samples, params, cfg, x_col=x_col, pred_col="pred", keep=["y"])
    err = F.transform(F.arrays_zip("y", "pred"), lambda z: z["pred"] - z["y"])
    row = scored.select(
        F.aggregate(err, F.lit(0.0), lambda a, e: a + F.abs(e)).alias("sae"),
        F.aggregate(err, F.lit(0.0), lambda a, e: a + e * e).alias("sse"),
        F.size("y").alias("k"),
    ).agg(F.sum("sae"), F.sum("sse"), F.sum("k"), F.count(F.lit(1))).first()
    if not row[3]:
        return float("nan"), float("nan"), 0
    return row[0] / row[2], row[1] / row[2], int(row[3])


def fit_forecaster(
    spark: SparkSession,
    samples: DataFrame,
    cfg: ModelConfig,
    run_dir: str,
    keys: list[str],
    resume: bool = False,
    stop_after: int | None = None,
) -> FitResult:
    """Train on the ``train`` split, monitor the ``validation`` split.

    ``samples`` carries ``keys``, ``x``, ``y`` and ``split``.  With ``resume``
    the run continues from the checkpoint in ``run_dir``; ``stop_after``
    ends the run after that many epochs of this call (an interruption).
    """
    ship_package(spark)
    sc = spark.sparkContext
    ckpt = f"{run_dir}/state.npz"
    shard = F.pmod(F.xxhash64(F.lit(cfg.seed), *[F.col(k) for k in keys]), F.lit(max(1, cfg.shards)))
    train_path, val_path = f"{run_dir}/train", f"{run_dir}/validation"
    state = None
    if resume:
        data = read_bytes(spark, ckpt)
        if data is not None:
            state = TrainingState.from_bytes(data)
    if state is None:
        flat_x = F.flatten("x").alias("xf")
        write_parquet(samples.filter(F.col("split") == "train").select(shard.alias("shard"), *keys, flat_x, "y"), train_path)
        write_parquet(samples.filter(F.col("split") == "validation").select(*keys, flat_x, "y"), val_path)
        params = lstm.init_params(cfg)
        state = TrainingState(params=params, opt=lstm.new_optimizer_state(params), lr=cfg.learning_rate)
    if read_stored(spark, train_path).isEmpty():
        raise NoTrainingSamples(f"no training samples in {run_dir}")
    shards = max(1, cfg.shards)
    train = by_shard(read_stored(spark, train_path), shards, keys).cache()
    val = read_stored(spark, val_path).cache()
    layout = lstm.shapes(state.params)
    n_params = sum(int(np.prod(s)) for _, s in layout)
    ran = 0
    writer = ThreadPoolExecutor(max_workers=1)
    pending = None
    while state.epoch < cfg.epochs and not state.stopped:
        if stop_after is not None and ran >= stop_after:
            break
        before = state.epoch
        flat = np.concatenate([lstm.pack(state.params), lstm.pack(state.opt["m"]), lstm.pack(state.opt["v"]), [state.opt["t"]]])
        bc = sc.broadcast(flat)
        avg, loss_sum, mse_sum, n, steps = _train_shards(train, cfg, bc, layout, state.epoch, state.lr, keys)
        bc.unpersist()
        state.params = lstm.unpack(avg[:n_params], layout)
        state.opt = {"m": lstm.unpack(avg[n_params : 2 * n_params], layout),
                     "v": lstm.unpack(avg[2 * n_params : 3 * n_params], layout), "t": state.opt["t"] + int(steps)}
        val_mae, val_mse, _nv = evaluate(val, state.params, cfg)
        end_epoch(state, cfg, loss_sum / n, mse_sum / n, val_mae, val_mse)
        ran += state.epoch - before
        # The checkpoint is written while the next epochs train; each write
        # finishes before the following one starts.
        if pending is not None:
            pending.result()
        pending = writer.submit(write_bytes, spark, ckpt, state.to_bytes())
        last = state.history[-1]
        log.info("epoch %d loss %.4f val_loss %.4f lr %g", state.epoch, last["loss"], last["val_loss"], state.lr)
    if pending is not None:
        pending.result()
    writer.shutdown()
    train.unpersist()
    val.unpersist()
    # With restore_best, training ends on the best epoch's weights whether or
    # not it stopped early; an interrupted run (stop_after) keeps its last
    # weights so that it resumes where it stopped.
    finished = state.stopped or state.epoch >= cfg.epochs
    final = state.params
    if finished and cfg.restore_best and state.best_params is not None:
        final = state.best_params
    best = state.best_params if state.best_params is not None else state.params
    return FitResult(cfg, final, best, state.best_epoch, list(state.history), run_dir)
