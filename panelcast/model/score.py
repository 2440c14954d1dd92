"""Bulk scoring of windows with a trained forecaster.

Weights are broadcast once; ``mapInArrow`` hands each task whole Arrow
batches, which are reshaped to ``[rows, lookback, features]`` without
per-row Python work when the batch is complete.  A window with any missing
input gets a null prediction instead of a guess.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from panelcast.sources.package import ship_package
from panelcast.model.lstm import ModelConfig


def _window_arrays(col, lookback: int, n_features: int):
    """``(x [n, T, F], valid [n])`` from an Arrow column of ``array<array<double>>`` or flattened ``array<double>``."""
    import pyarrow as pa

    n = len(col)
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if not pa.types.is_list(col.type.value_type):
        # A flattened window: lookback * features values per row.
        values = col.flatten()
        width = lookback * n_features
        if col.null_count == 0 and values.null_count == 0 and len(values) == n * width:
            return values.to_numpy(zero_copy_only=False).astype(float).reshape(n, lookback, n_features), np.ones(n, dtype=bool)
        x = np.zeros((n, lookback, n_features))
        valid = np.zeros(n, dtype=bool)
        for i, row in enumerate(col.to_pylist()):
            if row is not None and len(row) == width and all(v is not None for v in row):
                x[i] = np.asarray(row, dtype=float).reshape(lookback, n_features)
                valid[i] = True
        return x, valid
    inner = col.flatten()
    values = inner.flatten()
    uniform = (
        col.null_count == 0
        and inner.null_count == 0
        and values.null_count == 0
        and len(inner) == n * lookback
        and len(values) == n * lookback * n_features
    )
    if uniform:
        x = values.to_numpy(zero_copy_only=False).astype(float).reshape(n, lookback, n_features)
        return x, np.ones(n, dtype=bool)
    x = np.zeros((n, lookback, n_features))
    valid = np.zeros(n, dtype=bool)
    for i, rows in enumerate(col.to_pylist()):
        if rows is None or len(rows) != lookback:
            continue
        if any(r is None or len(r) != n_features or any(v is None for v in r) for r in rows):
            continue
        x[i] = np.asarray(rows, dtype=float)
        valid[i] = True
    return x, valid


def predict_frame(df: DataFrame, params: dict, cfg: ModelConfig, x_col: str = "x", pred_col: str = "pred", keep=None) -> DataFrame:
    """``df``'s ``keep`` columns (default: all but ``x_col``) plus ``pred_col`` ``array<double>``."""
    spark = df.sparkSession
    ship_package(spark)
    keep = [c for c in df.columns if c != x_col] if keep is None else list(keep)
    bc = spark.sparkContext.broadcast({k: np.asarray(v) for k, v in params.items()})
    fields = [df.schema[c] for c in keep] + [StructField(pred_col, ArrayType(DoubleType()), True)]
    schema = StructType(fields)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        from panelcast.model import lstm as k

        weights = bc.value
        for batch in batches:
            x, valid = _window_arrays(batch.column(x_col), cfg.lookback, cfg.n_features)
            preds = np.full((len(x), cfg.horizon), np.nan)
            if valid.any():
                preds[valid] = k.predict(weights, x[valid], cfg)
            pred_list = [p.tolist() if ok else None for p, ok in zip(preds, valid)]
            cols = [batch.column(c) for c in keep] + [pa.array(pred_list, type=pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [pred_col])

    return df.select(*keep, x_col).mapInArrow(run, schema)
