"""Network maths for the per-task work of the training and scoring jobs.

Forward and backward passes of multilayer perceptrons, the one-convolution image network and
LeNet-5, in NumPy on batches of rows. These functions never see a whole table: Spark hands each
task one partition (or one shard), and the jobs in :mod:`tessera.operators.training` and
:mod:`tessera.operators.scoring` move only weights between the driver and the tasks.

Conventions: convolution is cross-correlation (no kernel flip), stride 1; average pooling takes
non-overlapping 2x2 blocks and drops an odd last row or column; flattening is channel, row,
column order. MLP weights are shaped (inputs, outputs); LeNet-5's dense weights are stored
(outputs, inputs), the small network's (inputs, outputs).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SIGMOID_CLIP = 500.0
PROB_CLIP = 1e-12
LOG_EPSILON = 1e-12
#: Images that are scored at once; their shifted copies fit into a processor's cache and little memory.
IMAGE_BATCH = 64


# ---------------------------------------------------------------- activations and losses

def relu(x):
    return np.maximum(x, 0.0)


def relu_grad(x):
    # The derivative at 0 is 0.
    return (x > 0).astype(x.dtype)


def tanh_grad_from_output(y):
    return 1.0 - y * y


def sigmoid(s):
    return 1.0 / (1.0 + np.exp(-np.clip(s, -SIGMOID_CLIP, SIGMOID_CLIP)))


def softmax(z):
    shifted = z - z.max(axis=1, keepdims=True)
    e = np.exp(shifted)
    return e / e.sum(axis=1, keepdims=True)


def binary_log_loss_rows(p, y):
    p = np.clip(p, PROB_CLIP, 1.0 - PROB_CLIP)
    return -(y * np.log(p) + (1.0 - y) * np.log(1.0 - p))


def softmax_loss_rows(logits, y):
    q = softmax(logits)
    return -np.log(q[np.arange(len(y)), y.astype(np.int64)] + LOG_EPSILON)


def first_argmax(z):
    return np.argmax(z, axis=1)


# ---------------------------------------------------------------- layers

# Image layers keep the images of a batch side by side in the last axis (C, H, W, N), so that every shifted
# view of a convolution or pool copies long runs of memory.

def _conv(x, w, b):
    """x (C, H, W, N), w (K, C, kh, kw), b (K,) -> (K, H', W', N), and the shifted inputs as a matrix."""
    k, c, kh, kw = w.shape
    ho, wo, n = x.shape[1] - kh + 1, x.shape[2] - kw + 1, x.shape[3]
    cols = np.empty((c, kh, kw, ho, wo, n), x.dtype)
    for i in range(kh):
        for j in range(kw):
            cols[:, i, j] = x[:, i:i + ho, j:j + wo]
    cols = cols.reshape(c * kh * kw, -1)
    return (w.reshape(k, -1) @ cols + b[:, None]).reshape(k, ho, wo, n), cols


def _conv_backward(dout, cols, w):
    """Gradients of the kernel and bias of :func:`_conv` given its matrix."""
    d = dout.reshape(len(w), -1)
    return (d @ cols.T).reshape(w.shape), d.sum(axis=1)


def _conv_input_grad(dout, w):
    """Gradient of the input of :func:`_conv`: each kernel offset's part is added where it came from."""
    k, c, kh, kw = w.shape
    _, ho, wo, n = dout.shape
    dcols = (w.reshape(k, -1).T @ dout.reshape(k, -1)).reshape(c, kh, kw, ho, wo, n)
    dx = np.zeros((c, ho + kh - 1, wo + kw - 1, n), dout.dtype)
    for i in range(kh):
        for j in range(kw):
            dx[:, i:i + ho, j:j + wo] += dcols[:, i, j]
    return dx


def _pool(x):
    h, w = x.shape[1] // 2 * 2, x.shape[2] // 2 * 2
    return (x[:, :h:2, :w:2] + x[:, 1:h:2, :w:2] + x[:, :h:2, 1:w:2] + x[:, 1:h:2, 1:w:2]) * 0.25


def _pool_backward(dout, x_shape):
    dx = np.zeros(x_shape, dtype=dout.dtype)
    h, w = x_shape[1] // 2 * 2, x_shape[2] // 2 * 2
    part = dout * 0.25
    for i in range(2):
        for j in range(2):
            dx[:, i:h:2, j:w:2] = part
    return dx


def conv2d(x, w, b, pad=0):
    """x (N, C, H, W), w (K, C, kh, kw), b (K,) -> (N, K, H', W'); cross-correlation, stride 1."""
    if pad:
        x = np.pad(x, ((0, 0), (0, 0), (pad, pad), (pad, pad)))
    out, cols = _conv(np.ascontiguousarray(x.transpose(1, 2, 3, 0)), w, b)
    return out.transpose(3, 0, 1, 2), cols


def avgpool2(x):
    """x (N, C, H, W) -> (N, C, H // 2, W // 2)."""
    return _pool(x.transpose(1, 2, 3, 0)).transpose(3, 0, 1, 2)


# ---------------------------------------------------------------- architectures

@dataclass
class Architecture:
    """A network: its tensors in order, their shapes, and how it maps inputs to scores."""

    kind: str  # 'mlp', 'small_cnn' or 'lenet5'
    sizes: tuple[int, ...] = ()  # MLP layer widths, inputs first
    hidden: str = "relu"  # MLP hidden activation
    output: str = "linear"  # MLP output: 'sigmoid' or 'linear'
    shapes: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def __post_init__(self):
        if not self.shapes:
            self.shapes = tensor_shapes(self)

    @property
    def names(self) -> list[str]:
        return list(self.shapes)

    @property
    def n_params(self) -> int:
        return int(sum(np.prod(s) for s in self.shapes.values()))


def tensor_shapes(arch: Architecture) -> dict[str, tuple[int, ...]]:
    if arch.kind == "mlp":
        shapes = {}
        for i in range(len(arch.sizes) - 1):
            shapes[f"W{i + 1}"] = (arch.sizes[i], arch.sizes[i + 1])
            shapes[f"b{i + 1}"] = (arch.sizes[i + 1],)
        return shapes
    if arch.kind == "small_cnn":
        return {"conv1_w": (4, 1, 3, 3), "conv1_b": (4,), "fc1_w": (676, 32), "fc1_b": (32,),
                "fc2_w": (32, 10), "fc2_b": (10,)}
    if arch.kind == "lenet5":
        return {"conv1_w": (6, 1, 5, 5), "conv1_b": (6,), "conv2_w": (16, 6, 5, 5), "conv2_b": (16,),
                "fc1_w": (120, 400), "fc1_b": (120,), "fc2_w": (84, 120), "fc2_b": (84,),
                "fc3_w": (10, 84), "fc3_b": (10,)}
    raise ValueError(f"unknown architecture {arch.kind}")


def flatten(params: dict[str, np.ndarray], arch: Architecture) -> np.ndarray:
    return np.concatenate([np.asarray(params[n], dtype=np.float64).ravel() for n in arch.names])


def unflatten(vec, arch: Architecture) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for n, s in arch.shapes.items():
        size = int(np.prod(s))
        out[n] = np.asarray(vec[i:i + size], dtype=np.float64).reshape(s)
        i += size
    return out


def initial_params(arch: Architecture, scheme: str, seed: int) -> dict[str, np.ndarray]:
    """Seeded initial weights.

    Schemes: 'he_normal' (sd sqrt(2/fan_in), zero biases), 'glorot_normal' (sd
    sqrt(2/(fan_in+fan_out)), zero biases), 'glorot_uniform' (weights and biases within
    sqrt(6/(fan_in+fan_out))), 'normal_0.05' (sd 0.05, zero biases), 'fan_in_uniform' (weights
    and biases within 1/sqrt(fan_in)).
    """
    rng = np.random.default_rng(seed)
    params = {}
    for name, shape in arch.shapes.items():
        is_bias = name.startswith("b") or name.endswith("_b")
        weight_name = name if not is_bias else (("W" + name[1:]) if name.startswith("b") else name[:-1] + "w")
        wshape = arch.shapes[weight_name]
        if arch.kind == "mlp":
            fan_in, fan_out = wshape[0], wshape[1]
        elif len(wshape) == 4:
            fan_in, fan_out = int(np.prod(wshape[1:])), wshape[0] * wshape[2] * wshape[3]
        elif arch.kind == "lenet5":
            fan_in, fan_out = wshape[1], wshape[0]
        else:
            fan_in, fan_out = wshape[0], wshape[1]
        if scheme == "he_normal":
            value = np.zeros(shape) if is_bias else rng.normal(0.0, np.sqrt(2.0 / fan_in), shape)
        elif scheme == "glorot_normal":
            value = np.zeros(shape) if is_bias else rng.normal(0.0, np.sqrt(2.0 / (fan_in + fan_out)), shape)
        elif scheme == "glorot_uniform":
            bound = np.sqrt(6.0 / (fan_in + fan_out))
            value = rng.uniform(-bound, bound, shape)
        elif scheme == "normal_0.05":
            value = np.zeros(shape) if is_bias else rng.normal(0.0, 0.05, shape)
        elif scheme == "fan_in_uniform":
            bound = 1.0 / np.sqrt(fan_in)
            value = rng.uniform(-bound, bound, shape)
        else:
            raise ValueError(f"unknown initialisation {scheme}")
        params[name] = value.astype(np.float64)
    return params


def _act_in_place(name, x):
    return np.maximum(x, 0.0, out=x) if name == "relu" else np.tanh(x, out=x)


def forward(arch: Architecture, p: dict[str, np.ndarray], x: np.ndarray, keep: bool = False):
    """Scores of a batch: (N,) for a single-output MLP, (N, K) otherwise. ``keep`` saves activations.

    The batch and tensors of an MLP may have a first axis for replicas of the network.
    """
    cache = {}
    if arch.kind == "mlp":
        h = x
        n_layers = len(arch.sizes) - 1
        acts = [h]
        for i in range(1, n_layers + 1):
            z = h @ p[f"W{i}"]
            z += p[f"b{i}"]
            h = _act_in_place(arch.hidden, z) if i < n_layers else z
            acts.append(h)
        cache["acts"] = acts
        out = h[..., 0] if h.shape[-1] == 1 else h
        return (out, cache) if keep else out
    if not keep and len(x) > IMAGE_BATCH:
        return np.concatenate([forward(arch, p, x[i:i + IMAGE_BATCH]) for i in range(0, len(x), IMAGE_BATCH)])
    img = np.ascontiguousarray(x.T).reshape(1, 28, 28, len(x))
    if arch.kind == "small_cnn":
        c1, cols1 = _conv(img, p["conv1_w"], p["conv1_b"])
        f = _pool(relu(c1)).reshape(-1, len(x))
        z1 = p["fc1_w"].T @ f + p["fc1_b"][:, None]
        h1 = relu(z1)
        out = h1.T @ p["fc2_w"] + p["fc2_b"]
        cache.update(c1=c1, cols1=cols1, f=f, z1=z1, h1=h1)
        return (out, cache) if keep else out
    c1, cols1 = _conv(np.pad(img, ((0, 0), (2, 2), (2, 2), (0, 0))), p["conv1_w"], p["conv1_b"])
    a1 = np.tanh(c1)
    c2, cols2 = _conv(_pool(a1), p["conv2_w"], p["conv2_b"])
    a2 = np.tanh(c2)
    f = _pool(a2).reshape(-1, len(x))
    h1 = np.tanh(p["fc1_w"] @ f + p["fc1_b"][:, None])
    h2 = np.tanh(p["fc2_w"] @ h1 + p["fc2_b"][:, None])
    out = h2.T @ p["fc3_w"].T + p["fc3_b"]
    cache.update(cols1=cols1, a1=a1, cols2=cols2, a2=a2, f=f, h1=h1, h2=h2)
    return (out, cache) if keep else out


def backward(arch: Architecture, p: dict[str, np.ndarray], cache: dict, dout: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of every tensor given the gradient at the scores."""
    g = {}
    if arch.kind == "mlp":
        acts = cache["acts"]
        n_layers = len(arch.sizes) - 1
        d = dout.reshape(acts[-1].shape)
        for i in range(n_layers, 0, -1):
            g[f"W{i}"] = acts[i - 1].swapaxes(-1, -2) @ d
            g[f"b{i}"] = d.sum(axis=-2)
            if i > 1:
                d = d @ p[f"W{i}"].swapaxes(-1, -2)
                h = acts[i - 1]
                d *= h > 0 if arch.hidden == "relu" else tanh_grad_from_output(h)
        return g
    if arch.kind == "small_cnn":
        g["fc2_w"] = cache["h1"] @ dout
        g["fc2_b"] = dout.sum(axis=0)
        dz1 = (p["fc2_w"] @ dout.T) * relu_grad(cache["z1"])
        g["fc1_w"] = cache["f"] @ dz1.T
        g["fc1_b"] = dz1.sum(axis=1)
        dp1 = (p["fc1_w"] @ dz1).reshape(4, 13, 13, len(dout))
        dc1 = _pool_backward(dp1, cache["c1"].shape) * relu_grad(cache["c1"])
        g["conv1_w"], g["conv1_b"] = _conv_backward(dc1, cache["cols1"], p["conv1_w"])
        return g
    g["fc3_w"] = dout.T @ cache["h2"].T
    g["fc3_b"] = dout.sum(axis=0)
    dh2 = (p["fc3_w"].T @ dout.T) * tanh_grad_from_output(cache["h2"])
    g["fc2_w"] = dh2 @ cache["h1"].T
    g["fc2_b"] = dh2.sum(axis=1)
    dh1 = (p["fc2_w"].T @ dh2) * tanh_grad_from_output(cache["h1"])
    g["fc1_w"] = dh1 @ cache["f"].T
    g["fc1_b"] = dh1.sum(axis=1)
    dp2 = (p["fc1_w"].T @ dh1).reshape(16, 5, 5, len(dout))
    dc2 = _pool_backward(dp2, cache["a2"].shape) * tanh_grad_from_output(cache["a2"])
    g["conv2_w"], g["conv2_b"] = _conv_backward(dc2, cache["cols2"], p["conv2_w"])
    dp1 = _conv_input_grad(dc2, p["conv2_w"])
    dc1 = _pool_backward(dp1, cache["a1"].shape) * tanh_grad_from_output(cache["a1"])
    g["conv1_w"], g["conv1_b"] = _conv_backward(dc1, cache["cols1"], p["conv1_w"])
    return g


# ---------------------------------------------------------------- losses for training

def loss_and_grad(loss: str, scores: np.ndarray, y: np.ndarray):
    """Mean loss of a batch and its gradient at the scores."""
    return float(row_losses(loss, scores, y).mean()), score_gradient(loss, scores, y)


def score_gradient(loss: str, scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of a batch's mean loss at the scores.

    'bce': sigmoid output, gradient (p - y)/m. 'mse': squared error, gradient 2(s - y)/m.
    'half_mse': half squared error, gradient (s - y)/m. 'softmax_ce': gradient (q - onehot)/m.
    """
    m = y.shape[-1]
    if loss == "bce":
        return (sigmoid(scores) - y) / m
    if loss == "mse":
        return 2.0 * (scores - y) / m
    if loss == "half_mse":
        return (scores - y) / m
    if loss == "softmax_ce":
        q = softmax(scores)
        q[np.arange(m), y.astype(np.int64)] -= 1.0
        return q / m
    raise ValueError(f"unknown loss {loss}")


def row_losses(loss: str, scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row loss used for reporting (probabilities clipped, epsilon inside the logarithm)."""
    if loss == "bce":
        return binary_log_loss_rows(sigmoid(scores), y)
    if loss in ("mse", "half_mse"):
        e = scores - y
        return e * e if loss == "mse" else 0.5 * e * e
    return softmax_loss_rows(scores, y)


def row_correct(loss: str, scores: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    if loss == "bce":
        return ((sigmoid(scores) >= 0.5).astype(np.float64) == y)
    if loss == "softmax_ce":
        return first_argmax(scores) == y.astype(np.int64)
    return None


# ---------------------------------------------------------------- optimisers

@dataclass
class Optimizer:
    """Plain SGD, or Adam (beta1 0.9, beta2 0.999, eps 1e-8) with an optional L2 penalty."""

    name: str = "sgd"
    lr: float = 0.01
    l2: float = 0.0
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8

    def step(self, params, grads, state, batch_rows):
        if self.l2:
            # Penalty alpha/2 * |W|^2 / m on weights (not biases), as in common MLP libraries.
            for k in grads:
                if k.startswith("W") or k.endswith("_w"):
                    grads[k] = grads[k] + self.l2 * params[k] / batch_rows
        if self.name == "sgd":
            for k in params:
                params[k] -= self.lr * grads[k]
            return
        state["t"] = state.get("t", 0) + 1
        t = state["t"]
        for k in params:
            m = state.setdefault("m_" + k, np.zeros_like(params[k]))
            v = state.setdefault("v_" + k, np.zeros_like(params[k]))
            m *= self.beta1
            m += (1 - self.beta1) * grads[k]
            v *= self.beta2
            v += (1 - self.beta2) * grads[k] * grads[k]
            m_hat = m / (1 - self.beta1 ** t)
            v_hat = v / (1 - self.beta2 ** t)
            params[k] -= self.lr * m_hat / (np.sqrt(v_hat) + self.eps)
