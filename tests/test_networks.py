"""Network maths: gradients against finite differences, layer examples, optimiser steps."""

import numpy as np
import pyarrow as pa
import pytest
from tessera.operators import networks as N


def _numeric_grad(arch, params, x, y, loss, name, idx):
    eps = 1e-6
    p_plus = {k: v.copy() for k, v in params.items()}
    p_minus = {k: v.copy() for k, v in params.items()}
    p_plus[name].flat[idx] += eps
    p_minus[name].flat[idx] -= eps
    lp, _ = N.loss_and_grad(loss, N.forward(arch, p_plus, x), y)
    lm, _ = N.loss_and_grad(loss, N.forward(arch, p_minus, x), y)
    return (lp - lm) / (2 * eps)


CASES = [
    (N.Architecture("mlp", (5, 4, 3, 1), "relu"), "bce", "he_normal", 5),
    (N.Architecture("mlp", (5, 4, 3, 1), "tanh"), "mse", "glorot_normal", 5),
    (N.Architecture("mlp", (5, 4, 3, 1), "relu"), "half_mse", "glorot_uniform", 5),
    (N.Architecture("small_cnn"), "softmax_ce", "normal_0.05", 784),
    (N.Architecture("lenet5"), "softmax_ce", "fan_in_uniform", 784),
]


@pytest.mark.parametrize("arch,loss,init,d", CASES, ids=lambda c: getattr(c, "kind", str(c)))
def test_gradients_match_finite_differences(arch, loss, init, d):
    rng = np.random.default_rng(0)
    params = N.initial_params(arch, init, seed=1)
    x = rng.normal(size=(6, d))
    if loss == "bce":
        y = rng.integers(0, 2, 6).astype(float)
    elif loss == "softmax_ce":
        y = rng.integers(0, 10, 6).astype(float)
    else:
        y = rng.normal(size=6)
    scores, cache = N.forward(arch, params, x, keep=True)
    _, dout = N.loss_and_grad(loss, scores, y)
    grads = N.backward(arch, params, cache, dout)
    assert set(grads) == set(arch.names)
    for name in arch.names:
        for idx in rng.choice(params[name].size, size=min(4, params[name].size), replace=False):
            num = _numeric_grad(arch, params, x, y, loss, name, idx)
            assert grads[name].flat[idx] == pytest.approx(num, rel=1e-4, abs=1e-7), name


def test_parameter_counts():
    assert N.Architecture("small_cnn").n_params == 22034
    assert N.Architecture("lenet5").n_params == 61706


def test_convolution_and_pooling_example():
    img = np.arange(16, dtype=float).reshape(1, 1, 4, 4)
    w = np.zeros((1, 1, 3, 3))
    w[0, 0, 0, 0] = 1.0
    out, _ = N.conv2d(img, w, np.zeros(1))
    assert out.ravel().tolist() == [0, 1, 4, 5]
    assert N.avgpool2(out).ravel().tolist() == [2.5]


def test_pooling_drops_odd_edge():
    x = np.arange(25, dtype=float).reshape(1, 1, 5, 5)
    assert N.avgpool2(x).shape == (1, 1, 2, 2)


def test_flatten_round_trip():
    arch = N.Architecture("lenet5")
    p = N.initial_params(arch, "fan_in_uniform", 3)
    back = N.unflatten(N.flatten(p, arch), arch)
    assert all(np.array_equal(p[k], back[k]) for k in p)


def test_first_argmax_and_softmax_loss_of_equal_scores():
    z = np.zeros((1, 10))
    assert N.first_argmax(z)[0] == 0
    assert N.softmax_loss_rows(z, np.array([3]))[0] == pytest.approx(2.302585, abs=1e-6)
