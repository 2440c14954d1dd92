"""Window-building jobs against plain pandas loops over the same panel."""

import math

import numpy as np
import pandas as pd
import pytest

from helpers import to_pandas
from panelcast.config import READING_MEASURES
from panelcast.plans import features
from panelcast.plans.panel import panel_table


def spec_of(spark, base):
    return to_pandas(features.feature_spec_resp_job(spark, base)).sort_values("position")


def repaired_scaled(pdf, spec, eps=0.0):
    out = pd.DataFrame(index=pdf.index)
    for _, s in spec.iterrows():
        v = pdf[s.feature].astype(float)
        v = v.where(np.isfinite(v), s["median"])
        out[s.feature] = (v - s["mean"]) / (s["scale"] + eps)
    return out


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(np.ravel(a), np.ravel(b)))


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_training_windows_resp(spark, request, which):
    base = request.getfixturevalue(which)
    spec = spec_of(spark, base)
    pdf = to_pandas(panel_table(spark, base))
    kept = pdf[pdf["resp_rate"].notna()].sort_values(["state_fips", "year"])
    scaled = repaired_scaled(kept, spec)
    target = scaled["resp_rate"]
    expected = {}
    for fips, g in kept.groupby("state_fips"):
        idx = list(g.index)
        for i in range(7, len(idx) - 5):
            x = scaled.loc[idx[i - 7 : i + 1]].to_numpy()
            y = target.loc[idx[i + 1 : i + 6]].to_numpy()
            if np.isnan(x).any() or np.isnan(y).any():
                continue
            expected[(fips, int(g.loc[idx[i], "year"]))] = (x, y)
    got = {(r.state_fips, r.anchor_year): (np.array(r.x), np.array(r.y)) for r in features.training_windows_resp_job(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (x, y) in expected.items():
        assert close(got[k][0], x) and close(got[k][1], y), k


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_latest_windows_and_what_if_inputs(spark, request, which):
    base = request.getfixturevalue(which)
    spec = spec_of(spark, base)
    pdf = to_pandas(panel_table(spark, base)).sort_values(["state_fips", "year"])
    latest = {r.state_fips: (r.last_year, np.array(r.x)) for r in features.latest_windows_job(spark, base).collect()}
    inputs = {(r.state_fips, r.scenario): np.array(r.x) for r in features.what_if_inputs_job(spark, base).collect()}
    n_regions = 0
    for fips, g in pdf.groupby("state_fips"):
        if len(g) < 8:
            assert fips not in latest
            continue
        n_regions += 1
        last8 = g.tail(8)
        assert latest[fips][0] == int(g["year"].max())
        assert close(latest[fips][1], repaired_scaled(last8, spec, 1e-9).to_numpy())
        assert close(inputs[(fips, "baseline")], latest[fips][1])
        for m in READING_MEASURES:
            raised = last8.copy()
            raised[m] = raised[m] * 1.10
            assert close(inputs[(fips, m)], repaired_scaled(raised, spec, 1e-9).to_numpy()), (fips, m)
    assert len(latest) == n_regions
    assert len(inputs) == n_regions * (1 + len(READING_MEASURES))


def test_persistence_metrics(spark, data_dir):
    spec = spec_of(spark, data_dir)
    pos = list(spec["feature"]).index("resp_rate")
    samples = features.training_windows_resp_job(spark, data_dir).collect()
    y = np.array([r.y for r in samples])
    pred = np.array([[r.x[-1][pos]] * 5 for r in samples])
    err = pred - y
    r2 = []
    for k in range(5):
        sst = ((y[:, k] - y[:, k].mean()) ** 2).sum()
        sse = (err[:, k] ** 2).sum()
        r2.append((1.0 if sse == 0 else 0.0) if sst == 0 else 1 - sse / sst)
    got = features.persistence_baseline_metrics_job(spark, data_dir).first()
    assert got.n_samples == len(samples)
    assert math.isclose(got.mae, np.abs(err).mean(), rel_tol=1e-9)
    assert math.isclose(got.rmse, math.sqrt((err**2).mean()), rel_tol=1e-9)
    assert math.isclose(got.r2, float(np.mean(r2)), rel_tol=1e-9)


def test_sample_split_sizes(spark, data_dir):
    split = to_pandas(features.sample_split_resp_job(spark, data_dir))
    n = len(split)
    hold = math.ceil(0.3 * n)
    counts = split["split"].value_counts().to_dict()
    assert counts.get("train", 0) == n - hold
    assert counts.get("validation", 0) == hold // 2
    assert counts.get("test", 0) == hold - hold // 2
    assert not split.duplicated(["state_fips", "anchor_year"]).any()
