"""Network maths: gradients against finite differences, inference, optimizer steps."""

import numpy as np
import pytest

from glycoflow.operators import network as N


def _loss(x, y, params, act):
    # Training-mode loss without dropout, for finite differences.
    loss, _, _ = N.train_step_grads(x, y, params, act, 0.0, np.random.default_rng(0))
    return loss


@pytest.mark.parametrize("act", ["relu", "leaky_relu", "elu", "tanh"])
def test_gradients_match_finite_differences(act):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(9, 5))
    y = (rng.random(9) > 0.5).astype(float)
    params = N.init_params(5, [6, 4, 3], seed=3)
    for k in (1, 2, 3):
        params[f"bn{k}.weight"] = rng.uniform(0.5, 1.5, size=params[f"bn{k}.weight"].shape)
        params[f"bn{k}.bias"] = rng.normal(scale=0.1, size=params[f"bn{k}.bias"].shape)
    _, grads, _ = N.train_step_grads(x, y, params, act, 0.0, rng)
    eps = 1e-6
    for name, g in grads.items():
        flat = params[name].ravel()
        for i in range(0, flat.size, max(1, flat.size // 4)):
            old = flat[i]
            flat[i] = old + eps
            up = _loss(x, y, params, act)
            flat[i] = old - eps
            down = _loss(x, y, params, act)
            flat[i] = old
            num = (up - down) / (2 * eps)
            assert abs(num - g.ravel()[i]) < 1e-5 * max(1.0, abs(num)), (name, i, num, g.ravel()[i])


def test_adam_first_step_moves_by_learning_rate():
    params = {"w": np.array([1.0, -2.0])}
    opt = N.Optimizer("adam", 0.1, 0.0)
    opt.step(params, {"w": np.array([0.5, -3.0])})
    assert np.allclose(params["w"], [0.9, -1.9])


def test_sgd_momentum_and_rmsprop_steps():
    p = {"w": np.array([1.0])}
    opt = N.Optimizer("sgd", 0.1, 0.0)
    opt.step(p, {"w": np.array([1.0])})
    opt.step(p, {"w": np.array([1.0])})
    assert np.allclose(p["w"], [1.0 - 0.1 - 0.1 * 1.9])
    q = {"w": np.array([1.0])}
    rms = N.Optimizer("rmsprop", 0.01, 0.0)
    rms.step(q, {"w": np.array([2.0])})
    assert np.allclose(q["w"], [1.0 - 0.01 * 2.0 / (np.sqrt(0.01 * 4.0) + 1e-8)])


def test_weight_decay_is_added_to_gradient():
    p = {"w": np.array([2.0])}
    opt = N.Optimizer("sgd", 0.1, 0.5)
    opt.step(p, {"w": np.array([0.0])})
    assert np.allclose(p["w"], [2.0 - 0.1 * 1.0])


def test_inference_uses_running_statistics():
    params = N.init_params(3, [4, 4, 2], seed=0)
    x = np.ones((2, 3))
    z1 = N.forward_inference(x, params, "relu")
    params["bn1.running_mean"] = params["bn1.running_mean"] + 1.0
    z2 = N.forward_inference(x, params, "relu")
    assert z1.shape == (2,) and not np.allclose(z1, z2)


def test_bce_is_finite_for_large_logits():
    z = np.array([1000.0, -1000.0])
    y = np.array([0.0, 1.0])
    assert np.allclose(N.bce_loss(z, y), [1000.0, 1000.0])


def test_golden_scores_loss():
    """Row mean of the seven golden logits."""
    z = np.array([2, 1, 1, 0, -1, -2, -3], dtype=float)
    y = np.array([1, 0, 1, 0, 1, 0, 0], dtype=float)
    assert abs(N.bce_loss(z, y).mean() - 0.562197) < 1e-6
