"""Storing forecaster weights as a Parquet table beside their feature spec.

A model is one row per tensor ``(tensor, shape, values)`` plus one row of
configuration; loading reads that small table back to the driver, from
where scoring broadcasts it.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from panelcast.model.lstm import PARAM_NAMES, ModelConfig
from panelcast.sources.store import read_stored, write_parquet

MODEL_SCHEMA = "tensor string, shape array<int>, values array<double>, config string"


def save_model(spark: SparkSession, params: dict, cfg: ModelConfig, path: str) -> None:
    rows = [(k, [int(s) for s in params[k].shape], params[k].ravel().astype(float).tolist(), None) for k in PARAM_NAMES]
    rows.append(("__config__", None, None, json.dumps(cfg.to_dict())))
    write_parquet(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> tuple[dict, ModelConfig]:
    rows = read_stored(spark, path).collect()
    params, cfg = {}, None
    for r in rows:
        if r.tensor == "__config__":
            cfg = ModelConfig(**json.loads(r.config))
        else:
            params[r.tensor] = np.asarray(r["values"], dtype=float).reshape(tuple(r.shape))
    return params, cfg
