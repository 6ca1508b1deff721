"""The feed-forward classifier's maths, on NumPy arrays inside Spark tasks.

Three hidden blocks (linear, batch norm, activation, dropout) and a linear
layer to one logit. Parameters live in a dict keyed by tensor name
(``fc1.weight`` ... ``fc4.bias``, ``bnK.weight/bias/running_mean/running_var``),
weights shaped ``[out, in]`` and stored row-major in tables.
"""

from __future__ import annotations

import numpy as np

BN_EPS = 1e-5
BN_MOMENTUM = 0.1
LEAKY_SLOPE = 0.01
ELU_ALPHA = 1.0

TRAINABLE_BN = ("weight", "bias")
RUNNING_BN = ("running_mean", "running_var")


def tensor_names(n_hidden: int = 3) -> list[str]:
    names = []
    for k in range(1, n_hidden + 2):
        names += [f"fc{k}.weight", f"fc{k}.bias"]
    for k in range(1, n_hidden + 1):
        names += [f"bn{k}.{p}" for p in TRAINABLE_BN + RUNNING_BN]
    return names


def expected_shapes(n_inputs: int, hidden: list[int]) -> dict[str, tuple[int, ...]]:
    """Tensor name -> shape for a network with the given widths."""
    widths = [n_inputs] + list(hidden) + [1]
    shapes = {}
    for k in range(1, len(widths)):
        shapes[f"fc{k}.weight"] = (widths[k], widths[k - 1])
        shapes[f"fc{k}.bias"] = (widths[k],)
    for k in range(1, len(hidden) + 1):
        for p in TRAINABLE_BN + RUNNING_BN:
            shapes[f"bn{k}.{p}"] = (hidden[k - 1],)
    return shapes


def is_trainable(name: str) -> bool:
    return not name.endswith(RUNNING_BN)


def init_params(n_inputs: int, hidden: list[int], seed: int) -> dict[str, np.ndarray]:
    """Uniform(+-1/sqrt(fan_in)) linear layers; batch norm at scale 1, shift 0."""
    rng = np.random.default_rng([seed, 7919])
    params = {}
    for name, shape in expected_shapes(n_inputs, hidden).items():
        if name.startswith("fc"):
            fan_in = expected_shapes(n_inputs, hidden)[name.split(".")[0] + ".weight"][1]
            bound = 1.0 / np.sqrt(fan_in)
            params[name] = rng.uniform(-bound, bound, size=shape)
        elif name.endswith(("weight", "running_var")):
            params[name] = np.ones(shape)
        else:
            params[name] = np.zeros(shape)
    return params


def n_hidden(params: dict) -> int:
    return sum(1 for k in params if k.startswith("bn") and k.endswith(".weight"))


def activate(x: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(x, 0.0)
    if kind == "leaky_relu":
        return np.where(x > 0, x, LEAKY_SLOPE * x)
    if kind == "elu":
        return np.where(x > 0, x, ELU_ALPHA * np.expm1(np.minimum(x, 0.0)))
    if kind == "tanh":
        return np.tanh(x)
    raise ValueError(f"unknown activation {kind!r}")


def activate_grad(x: np.ndarray, y: np.ndarray, kind: str) -> np.ndarray:
    """d act / d x, given the input x and output y."""
    if kind == "relu":
        return (x > 0).astype(x.dtype)
    if kind == "leaky_relu":
        return np.where(x > 0, 1.0, LEAKY_SLOPE).astype(x.dtype)
    if kind == "elu":
        return np.where(x > 0, 1.0, y + ELU_ALPHA)
    if kind == "tanh":
        return 1.0 - y * y
    raise ValueError(f"unknown activation {kind!r}")


def forward_inference(x: np.ndarray, params: dict, activation: str) -> np.ndarray:
    """Logits in evaluation mode: batch norm uses running statistics, no dropout."""
    h = x
    for k in range(1, n_hidden(params) + 1):
        z = h @ params[f"fc{k}.weight"].T + params[f"fc{k}.bias"]
        z = (params[f"bn{k}.weight"] * (z - params[f"bn{k}.running_mean"])
             / np.sqrt(params[f"bn{k}.running_var"] + BN_EPS) + params[f"bn{k}.bias"])
        h = activate(z, activation)
    last = n_hidden(params) + 1
    return (h @ params[f"fc{last}.weight"].T + params[f"fc{last}.bias"])[:, 0]


def bce_loss(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row binary cross-entropy from logits."""
    return np.maximum(z, 0.0) - z * y + np.log1p(np.exp(-np.abs(z)))


def train_step_grads(x, y, params, activation, dropout, rng):
    """Forward in training mode and backward pass for one batch, in the precision of ``x`` and ``params``.

    Returns (mean loss, gradients of trainable tensors, batch statistics per
    batch-norm layer as (mean, unbiased var)). Several networks of one shape
    take a step together if every array has a leading axis for them and
    ``rng`` lists a generator for each; each gets the result it has alone.
    """
    nh = n_hidden(params)
    m = x.shape[-2]
    turned = lambda t: t.swapaxes(-1, -2)
    each_row = lambda t: t[..., None, :]
    cache = []
    stats = {}
    h = x
    for k in range(1, nh + 1):
        a = h @ turned(params[f"fc{k}.weight"])
        a += each_row(params[f"fc{k}.bias"])
        mu = a.mean(axis=-2)
        a -= each_row(mu)
        var = np.einsum("...ij,...ij->...j", a, a) / m
        inv = 1.0 / np.sqrt(var + BN_EPS)
        xhat = np.multiply(a, each_row(inv), out=a)
        z = each_row(params[f"bn{k}.weight"]) * xhat
        z += each_row(params[f"bn{k}.bias"])
        act = activate(z, activation)
        if dropout > 0:
            # At a rate of 1 everything is dropped and there is nothing to scale up.
            kept = _random(rng, act.shape) >= dropout
            keep = np.multiply(kept, 1.0 / (1.0 - dropout) if dropout < 1 else 1.0, dtype=act.dtype)
        else:
            keep = None
        out = act * keep if keep is not None else act
        cache.append((h, xhat, inv, z, act, keep))
        stats[k] = (mu, var * m / (m - 1) if m > 1 else var)
        h = out
    last = nh + 1
    logits = (h @ turned(params[f"fc{last}.weight"]) + each_row(params[f"fc{last}.bias"]))[..., 0]
    loss = bce_loss(logits, y).mean(axis=-1)

    grads = {}
    dz = ((1.0 / (1.0 + np.exp(-logits))) - y)[..., None] / m
    grads[f"fc{last}.weight"] = turned(dz) @ h
    grads[f"fc{last}.bias"] = dz.sum(axis=-2)
    dh = dz @ params[f"fc{last}.weight"]
    for k in range(nh, 0, -1):
        h_in, xhat, inv, z, act, keep = cache[k - 1]
        if keep is not None:
            dh *= keep
        dh *= activate_grad(z, act, activation)
        by_scale, by_shift = np.einsum("...ij,...ij->...j", dh, xhat), dh.sum(axis=-2)
        grads[f"bn{k}.weight"], grads[f"bn{k}.bias"] = by_scale, by_shift
        # Through the batch norm: the batch's mean and spread take part of each change.
        dh -= each_row(by_shift / m)
        dh -= xhat * each_row(by_scale / m)
        dh *= each_row(inv * params[f"bn{k}.weight"])
        grads[f"fc{k}.weight"] = turned(dh) @ h_in
        grads[f"fc{k}.bias"] = dh.sum(axis=-2)
        if k > 1:
            dh = dh @ params[f"fc{k}.weight"]
    return loss, grads, stats


def _random(rng, shape: tuple[int, ...]) -> np.ndarray:
    """Random numbers from one generator, or from a list of them for a leading axis."""
    if not isinstance(rng, list):
        return rng.random(shape, dtype=np.float32)
    found = np.empty(shape, np.float32)
    for own, part in zip(rng, found):
        own.random(out=part, dtype=np.float32)
    return found


class Optimizer:
    """Adam, SGD with momentum 0.9, or RMSprop; weight decay added to the gradient."""

    def __init__(self, kind: str, lr: float, weight_decay: float, state: dict | None = None):
        if kind not in ("adam", "sgd", "rmsprop"):
            raise ValueError(f"unsupported optimizer {kind!r}")
        self.kind, self.lr, self.wd = kind, lr, weight_decay
        self.state = state if state is not None else {"step": 0}

    def step(self, params: dict, grads: dict) -> None:
        st = self.state
        st["step"] = st.get("step", 0) + 1
        t = st["step"]
        for name, g in grads.items():
            g = g + self.wd * params[name] if self.wd else g
            if self.kind == "adam":
                m = st.setdefault(f"m:{name}", np.zeros_like(g))
                v = st.setdefault(f"v:{name}", np.zeros_like(g))
                m *= 0.9
                m += 0.1 * g
                v *= 0.999
                v += 0.001 * g * g
                mhat = m / (1 - 0.9 ** t)
                vhat = v / (1 - 0.999 ** t)
                params[name] -= self.lr * mhat / (np.sqrt(vhat) + 1e-8)
            elif self.kind == "sgd":
                buf = st.get(f"m:{name}")
                buf = g.copy() if buf is None else 0.9 * buf + g
                st[f"m:{name}"] = buf
                params[name] -= self.lr * buf
            else:
                sq = st.setdefault(f"v:{name}", np.zeros_like(g))
                sq *= 0.99
                sq += 0.01 * g * g
                params[name] -= self.lr * g / (np.sqrt(sq) + 1e-8)


def update_running_stats(params: dict, stats: dict) -> None:
    """Move the running statistics towards a batch's, in place."""
    for k, (mu, var) in stats.items():
        for name, new in (("running_mean", mu), ("running_var", var)):
            params[f"bn{k}.{name}"] += BN_MOMENTUM * (new - params[f"bn{k}.{name}"])


# -- flat vectors for shipping state between the driver and tasks ------------

def flatten(params: dict, names: list[str]) -> np.ndarray:
    return np.concatenate([np.asarray(params[n], dtype=np.float64).ravel() for n in names])


def unflatten(vec: np.ndarray, names: list[str], shapes: dict) -> dict:
    out, i = {}, 0
    for n in names:
        size = int(np.prod(shapes[n]))
        out[n] = np.array(vec[i:i + size]).reshape(shapes[n])
        i += size
    return out


def params_to_rows(params: dict) -> list[tuple]:
    """(tensor_name, shape, vals) rows, vals row-major."""
    return [(n, [int(s) for s in np.shape(params[n])], [float(v) for v in np.ravel(params[n])])
            for n in tensor_names(n_hidden(params))]


def params_from_rows(rows) -> dict:
    """Parameters from (tensor_name, shape, vals) rows."""
    return {r["tensor_name"]: np.asarray(r["vals"], dtype=np.float64).reshape(tuple(r["shape"])) for r in rows}
