"""The NumPy forecaster kernel: gradients, masking and the optimiser."""

import numpy as np

from panelcast.model.lstm import ModelConfig, adamw_step, forward, init_params, loss_and_grads, new_optimizer_state, train_epoch


def small_config(**kw):
    base = dict(n_features=3, hidden1=4, hidden2=3, dense=5, horizon=2, lookback=4, l2=1e-3)
    base.update(kw)
    return ModelConfig(**base)


def test_gradients_match_finite_differences():
    cfg = small_config(dropout1=0.0, dropout2=0.0, dropout3=0.0)
    params = init_params(cfg)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6, 4, 3))
    x[1, 2] = 0.0  # a masked step
    y = rng.normal(size=(6, 2))
    _, _, grads = loss_and_grads(params, x, y, cfg)
    eps = 1e-6
    for name in ["W1", "U1", "b1", "W2", "U2", "b2", "D1", "c1", "D2", "c2"]:
        p = params[name]
        for idx in list(np.ndindex(p.shape))[:5]:
            old = p[idx]
            p[idx] = old + eps
            up = loss_and_grads(params, x, y, cfg)[0]
            p[idx] = old - eps
            down = loss_and_grads(params, x, y, cfg)[0]
            p[idx] = old
            num = (up - down) / (2 * eps)
            assert abs(num - grads[name][idx]) < 1e-5 * max(1.0, abs(num)), (name, idx, num, grads[name][idx])


def test_all_zero_step_is_skipped():
    cfg = small_config()
    params = init_params(cfg)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2, 4, 3))
    with_gap = x.copy()
    with_gap[:, 1] = 0.0
    without = np.concatenate([x[:, :1], x[:, 2:]], axis=1)
    a = forward(params, with_gap, cfg)[0]
    b = forward(params, without, cfg)[0]
    assert np.allclose(a, b)


def test_adamw_decays_and_steps():
    cfg = small_config()
    params = init_params(cfg)
    opt = new_optimizer_state(params)
    grads = {k: np.ones_like(v) for k, v in params.items()}
    before = {k: v.copy() for k, v in params.items()}
    adamw_step(params, grads, opt, 1e-3, cfg)
    expected = before["c2"] * (1 - 1e-3 * cfg.weight_decay) - 1e-3 * 1.0 / (1.0 + cfg.epsilon)
    assert np.allclose(params["c2"], expected)
    assert opt["t"] == 1


def test_training_reduces_loss_on_a_learnable_signal():
    cfg = small_config(hidden1=8, hidden2=6, dense=8, batch_size=16, learning_rate=1e-2)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(128, 4, 3))
    y = np.stack([x[:, -1, 0], x[:, -2, 0]], axis=1)
    params = init_params(cfg)
    opt = new_optimizer_state(params)
    first = loss_and_grads(params, x, y, cfg)[0]
    for epoch in range(30):
        train_epoch(params, opt, x, y, cfg.learning_rate, cfg, epoch, 0)
    last = loss_and_grads(params, x, y, cfg)[0]
    assert last < 0.6 * first


def reference_forward(params, x, cfg):
    """The network written out with plain Python loops, for comparison with the vectorised kernel."""
    import math

    def sig(z):
        return 1.0 / (1.0 + math.exp(-z))

    def lstm(seq, W, U, b, mask, h_size):
        h = [0.0] * h_size
        c = [0.0] * h_size
        outs = []
        for t, row in enumerate(seq):
            if mask[t]:
                z = [b[j] + sum(row[i] * W[i][j] for i in range(len(row))) + sum(h[i] * U[i][j] for i in range(h_size))
                     for j in range(4 * h_size)]
                ig = [sig(z[j]) for j in range(h_size)]
                fg = [sig(z[h_size + j]) for j in range(h_size)]
                gg = [math.tanh(z[2 * h_size + j]) for j in range(h_size)]
                og = [sig(z[3 * h_size + j]) for j in range(h_size)]
                c = [fg[j] * c[j] + ig[j] * gg[j] for j in range(h_size)]
                h = [og[j] * math.tanh(c[j]) for j in range(h_size)]
            outs.append(list(h))
        return outs, h

    out = []
    for sample in x.tolist():
        mask = [any(v != 0.0 for v in row) for row in sample]
        seq1, _ = lstm(sample, params["W1"].tolist(), params["U1"].tolist(), params["b1"].tolist(), mask, cfg.hidden1)
        _, last = lstm(seq1, params["W2"].tolist(), params["U2"].tolist(), params["b2"].tolist(), mask, cfg.hidden2)
        d = [max(0.0, params["c1"][j] + sum(last[i] * params["D1"][i][j] for i in range(cfg.hidden2))) for j in range(cfg.dense)]
        out.append([params["c2"][k] + sum(d[j] * params["D2"][j][k] for j in range(cfg.dense)) for k in range(cfg.horizon)])
    return np.array(out)


def test_forward_matches_a_plain_loop_implementation():
    cfg = small_config()
    params = init_params(cfg)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(5, 4, 3))
    x[2, 0] = 0.0  # a skipped step
    assert np.allclose(forward(params, x, cfg)[0], reference_forward(params, x, cfg), atol=1e-12)


def test_single_precision_follows_double_precision():
    cfg = small_config()
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(20, 4, 3)), rng.normal(size=(20, 2))
    trained = []
    for kind in (np.float64, np.float32):
        params = {k: v.astype(kind) for k, v in init_params(cfg).items()}
        grads = loss_and_grads(params, x.astype(kind), y.astype(kind), cfg, np.random.default_rng(6))[2]
        assert {g.dtype for g in grads.values()} == {np.dtype(kind)}
        train_epoch(params, new_optimizer_state(params), x.astype(kind), y.astype(kind), 1e-3, cfg, 0, 0)
        trained.append(params)
    assert {v.dtype for v in trained[1].values()} == {np.dtype(np.float32)}
    assert all(np.allclose(trained[0][k], trained[1][k], atol=1e-5) for k in trained[0])
