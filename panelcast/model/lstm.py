"""NumPy kernel of the stacked recurrent forecaster.

Network: input ``[T, F]`` -> masking -> LSTM ``h1`` (all steps) -> dropout ->
LSTM ``h2`` (last step) -> dropout -> dense ``d`` with ReLU -> dropout ->
dense ``horizon`` (linear).  A step whose features are all exactly zero is
skipped and its state carried over.  Gates use sigmoid, cells tanh, gate
order input, forget, cell, output; the forget bias starts at 1, input
kernels are Glorot-uniform and recurrent kernels orthogonal.

Loss: mean absolute error plus ``l2`` times the squared weights of both
LSTM input kernels and the hidden dense kernel.  Optimiser: AdamW with
decoupled weight decay.

Numbers keep the precision of the arrays given: gradients are exact enough in
single precision, which takes about half of the time.  This module is pure NumPy and runs inside Spark tasks; the Spark side lives
in :mod:`panelcast.model.train` and :mod:`panelcast.model.score`.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np

PARAM_NAMES = ["W1", "U1", "b1", "W2", "U2", "b2", "D1", "c1", "D2", "c2"]
REGULARISED = ["W1", "W2", "D1"]


@dataclass(frozen=True)
class ModelConfig:
    n_features: int
    hidden1: int = 128
    hidden2: int = 64
    dense: int = 128
    horizon: int = 5
    lookback: int = 8
    dropout1: float = 0.3
    dropout2: float = 0.3
    dropout3: float = 0.2
    l2: float = 1e-4
    learning_rate: float = 1e-3
    weight_decay: float = 1e-5
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    batch_size: int = 64
    epochs: int = 40
    plateau_patience: int = 3
    plateau_factor: float = 0.5
    plateau_min_delta: float = 1e-4
    min_learning_rate: float = 1e-5
    stop_patience: int = 6
    restore_best: bool = True
    seed: int = 42
    shards: int = 1
    #: In which training tasks compute; scores are always in double precision.
    precision: str = "float64"

    def to_dict(self) -> dict:
        return asdict(self)


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _glorot(rng, fan_in, fan_out):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_params(cfg: ModelConfig) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(cfg.seed)
    f, h1, h2, d, k = cfg.n_features, cfg.hidden1, cfg.hidden2, cfg.dense, cfg.horizon

    def lstm(inp, h):
        b = np.zeros(4 * h)
        b[h : 2 * h] = 1.0
        return _glorot(rng, inp, 4 * h), _orthogonal(rng, h, 4 * h), b

    W1, U1, b1 = lstm(f, h1)
    W2, U2, b2 = lstm(h1, h2)
    return {
        "W1": W1, "U1": U1, "b1": b1,
        "W2": W2, "U2": U2, "b2": b2,
        "D1": _glorot(rng, h2, d), "c1": np.zeros(d),
        "D2": _glorot(rng, d, k), "c2": np.zeros(k),
    }


def _lstm_forward(x, W, U, b, mask):
    B, T, _ = x.shape
    H = U.shape[0]
    h = np.zeros((B, H), x.dtype)
    c = np.zeros((B, H), x.dtype)
    hs = np.zeros((B, T, H), x.dtype)
    xw = x @ W + b
    caches = []
    for t in range(T):
        z = xw[:, t] + h @ U
        i = _sigmoid(z[:, :H])
        f = _sigmoid(z[:, H : 2 * H])
        g = np.tanh(z[:, 2 * H : 3 * H])
        o = _sigmoid(z[:, 3 * H :])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        m = mask[:, t : t + 1]
        caches.append((h, c, i, f, g, o, tc, m))
        h = np.where(m, h_new, h)
        c = np.where(m, c_new, c)
        hs[:, t] = h
    return hs, h, caches


def _lstm_backward(x, U, caches, dhs, dh_last):
    """``(dz, dW, dU, db)``; the gradient of ``x`` is ``dz @ W.T``."""
    B, T, D = x.shape
    H = U.shape[0]
    dzs = np.empty((B, T, 4 * H), x.dtype)
    before = np.empty((B, T, H), x.dtype)
    dh = dh_last.copy()
    dc = np.zeros((B, H), x.dtype)
    for t in range(T - 1, -1, -1):
        h_prev, c_prev, i, f, g, o, tc, m = caches[t]
        if dhs is not None:
            dh = dh + dhs[:, t]
        mf = m.astype(x.dtype)
        dh_new = dh * mf
        dc_new = dc * mf
        carry_h = dh * (1.0 - mf)
        carry_c = dc * (1.0 - mf)
        do = dh_new * tc
        dc_new = dc_new + dh_new * o * (1.0 - tc * tc)
        di = dc_new * g
        dg = dc_new * i
        dfg = dc_new * c_prev
        dz = np.concatenate([di * i * (1 - i), dfg * f * (1 - f), dg * (1 - g * g), do * o * (1 - o)], axis=1)
        dzs[:, t], before[:, t] = dz, h_prev
        dh = dz @ U.T + carry_h
        dc = dc_new * f + carry_c
    flat = dzs.reshape(B * T, 4 * H)
    return dzs, x.reshape(B * T, D).T @ flat, before.reshape(B * T, H).T @ flat, flat.sum(axis=0)


def _dropout(rng, a, rate):
    if rng is None or rate <= 0:
        return a, None
    keep = (rng.random(a.shape) >= rate).astype(a.dtype) / (1.0 - rate)
    return a * keep, keep


def forward(params, x, cfg: ModelConfig, rng=None):
    """Predictions ``[B, horizon]``; with ``rng`` the dropout of training is applied."""
    mask = np.any(x != 0.0, axis=2)
    hs1, _, c1 = _lstm_forward(x, params["W1"], params["U1"], params["b1"], mask)
    d1, k1 = _dropout(rng, hs1, cfg.dropout1)
    _, hlast, c2 = _lstm_forward(d1, params["W2"], params["U2"], params["b2"], mask)
    a2, k2 = _dropout(rng, hlast, cfg.dropout2)
    z3 = a2 @ params["D1"] + params["c1"]
    r3 = np.maximum(z3, 0.0)
    a3, k3 = _dropout(rng, r3, cfg.dropout3)
    yhat = a3 @ params["D2"] + params["c2"]
    cache = (x, mask, c1, d1, k1, c2, a2, k2, z3, a3, k3)
    return yhat, cache


def penalty(params, cfg: ModelConfig) -> float:
    return cfg.l2 * float(sum(np.sum(params[k] ** 2) for k in REGULARISED))


def loss_and_grads(params, x, y, cfg: ModelConfig, rng=None):
    """(loss, mse, grads) of one batch: MAE plus the weight penalty."""
    yhat, (x, mask, c1, d1, k1, c2, a2, k2, z3, a3, k3) = forward(params, x, cfg, rng)
    err = yhat - y
    n = err.size
    loss = float(np.abs(err).mean()) + penalty(params, cfg)
    mse = float((err * err).mean())
    dy = np.sign(err) / n
    g = {}
    g["D2"] = a3.T @ dy
    g["c2"] = dy.sum(axis=0)
    da3 = dy @ params["D2"].T
    dr3 = da3 * k3 if k3 is not None else da3
    dz3 = dr3 * (z3 > 0)
    g["D1"] = a2.T @ dz3
    g["c1"] = dz3.sum(axis=0)
    da2 = dz3 @ params["D1"].T
    dhlast = da2 * k2 if k2 is not None else da2
    dz2, g["W2"], g["U2"], g["b2"] = _lstm_backward(d1, params["U2"], c2, None, dhlast)
    dd1 = dz2 @ params["W2"].T
    dhs1 = dd1 * k1 if k1 is not None else dd1
    _, g["W1"], g["U1"], g["b1"] = _lstm_backward(x, params["U1"], c1, dhs1, np.zeros((x.shape[0], params["U1"].shape[0]), x.dtype))
    for k in REGULARISED:
        g[k] = g[k] + 2.0 * cfg.l2 * params[k]
    return loss, mse, g


def new_optimizer_state(params) -> dict:
    return {"m": {k: np.zeros_like(v) for k, v in params.items()}, "v": {k: np.zeros_like(v) for k, v in params.items()}, "t": 0}


def adamw_step(params, grads, opt, lr: float, cfg: ModelConfig) -> None:
    """One AdamW update in place: decoupled weight decay, then the bias-corrected Adam step."""
    opt["t"] += 1
    t = opt["t"]
    corr = float(np.sqrt(1.0 - cfg.beta2 ** t) / (1.0 - cfg.beta1 ** t))
    for k in PARAM_NAMES:
        p = params[k]
        p -= lr * cfg.weight_decay * p
        m = opt["m"][k]
        v = opt["v"][k]
        m *= cfg.beta1
        m += (1.0 - cfg.beta1) * grads[k]
        v *= cfg.beta2
        v += (1.0 - cfg.beta2) * grads[k] ** 2
        p -= lr * corr * m / (np.sqrt(v) + cfg.epsilon)


def train_epoch(params, opt, x, y, lr, cfg: ModelConfig, epoch: int, shard: int):
    """One pass of shuffled mini-batches over a shard's samples, updating in place.

    Shuffling and dropout are seeded by (seed, epoch, shard), so a retried task
    repeats exactly.  Returns (sample-weighted loss sum, mse sum, samples).
    """
    rng = np.random.default_rng([cfg.seed, epoch, shard])
    order = rng.permutation(len(x))
    loss_sum = mse_sum = 0.0
    for start in range(0, len(order), cfg.batch_size):
        idx = order[start : start + cfg.batch_size]
        loss, mse, grads = loss_and_grads(params, x[idx], y[idx], cfg, rng)
        adamw_step(params, grads, opt, lr, cfg)
        loss_sum += loss * len(idx)
        mse_sum += mse * len(idx)
    return loss_sum, mse_sum, len(x)


def predict(params, x, cfg: ModelConfig, batch: int = 256) -> np.ndarray:
    """Scores of all windows, in batches that fit the processor's cache.

    Batches are filled up to whole blocks of rows, because matrix products
    round a few last rows differently: equal windows get equal scores.
    """
    n = len(x)
    if not n:
        return np.zeros((0, cfg.horizon))
    x = np.concatenate([x, np.zeros((-n % 64, *x.shape[1:]), x.dtype)])
    return np.concatenate([forward(params, x[i : i + batch], cfg)[0] for i in range(0, len(x), batch)], axis=0)[:n]


# Flat packing of parameters and optimiser moments, for shipping between tasks.


def shapes(params) -> list[tuple[str, tuple[int, ...]]]:
    return [(k, params[k].shape) for k in PARAM_NAMES]


def pack(arrays: dict) -> np.ndarray:
    return np.concatenate([arrays[k].ravel() for k in PARAM_NAMES])


def unpack(flat: np.ndarray, layout) -> dict:
    out, pos = {}, 0
    for k, shp in layout:
        size = int(np.prod(shp))
        out[k] = flat[pos : pos + size].reshape(shp).copy()
        pos += size
    return out
