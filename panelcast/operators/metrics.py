"""Multi-step regression metrics in two aggregation levels.

MAE and RMSE pool every sample and step; R² is computed per step, then
averaged over steps -- pooling the steps would give a different number.  A
step whose truth is constant scores 1 when matched exactly, else 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, truth: str, pred: str, by: list[str] = ()) -> DataFrame:
    """``(*by, n_samples, mae, rmse, r2)`` from array columns of truth and prediction."""
    by = list(by)
    steps = df.select(*by, F.posexplode(F.arrays_zip(F.col(truth).alias("t"), F.col(pred).alias("p"))))
    steps = steps.select(*by, "pos", F.col("col.t").alias("t"), F.col("col.p").alias("p"))
    err = F.col("p") - F.col("t")
    per_step = steps.groupBy(*by, "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("sse") / F.col("sst"))
    )
    out = per_step.groupBy(*by).agg(
        F.max("n").alias("n_samples"),
        (F.sum("sae") / F.sum("n")).alias("mae"),
        F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
        F.avg(r2).alias("r2"),
    )
    return out
