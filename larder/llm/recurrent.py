"""Numpy networks: a bidirectional gated recurrent network with attention pooling, and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit(weights: Weights, gradient: Callable[[Weights], Weights], steps: int, rate: float = 0.02, decay: float = 1e-3) -> None:
    """Improve weights in place with Adam; decay draws them towards zero."""
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in gradient(weights).items():
            g = g + decay * weights[k]
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def new_network(inputs: int, hidden: int) -> Weights:
    """Small random weights, always the same."""
    random = np.random.default_rng(7)
    shapes = {"query": (2 * hidden,), "out": (2 * hidden,), "bias": (1,)}
    for way in "fb":
        shapes |= {f"in_{way}": (inputs, 3 * hidden), f"state_{way}": (hidden, 3 * hidden), f"gate_{way}": (3 * hidden,)}
    return {k: (0.3 * random.standard_normal(shape)).astype(np.float32) for k, shape in shapes.items()}


def _read(inputs: np.ndarray, present: np.ndarray, state: np.ndarray, order: range, saved: list | None = None) -> np.ndarray:
    """States (hidden, steps, windows) from projected inputs (3 * hidden, steps, windows); absent words change nothing."""
    hidden = state.shape[0]
    h = np.zeros((hidden, inputs.shape[2]), np.float32)
    out = np.empty((hidden, *inputs.shape[1:]), np.float32)
    for t in order:
        inner = state.T @ h
        gates = sigmoid(inputs[: 2 * hidden, t] + inner[: 2 * hidden])
        reset, keep = gates[:hidden], gates[hidden:]
        fresh = np.tanh(inputs[2 * hidden :, t] + reset * inner[2 * hidden :])
        if saved is not None:
            saved.append((t, h, reset, keep, fresh, inner[2 * hidden :]))
        h = h + present[t] * (1 - keep) * (fresh - h)
        out[:, t] = h
    return out


def _both_ways(w: Weights, project: Callable[[np.ndarray], np.ndarray], present: np.ndarray, saved: dict) -> np.ndarray:
    orders = {"f": range(len(present)), "b": range(len(present) - 1, -1, -1)}
    return np.concatenate([
        _read(project(w[f"in_{way}"]) + w[f"gate_{way}"][:, None, None], present, w[f"state_{way}"], order, saved.get(way))
        for way, order in orders.items()])


def _pool(w: Weights, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and logits."""
    scores = np.where(present > 0, np.tensordot(w["query"], states, 1), -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * states).sum(axis=1)
    return attention, pooled, w["out"] @ pooled + w["bias"]


def logits(w: Weights, project: Callable[[np.ndarray], np.ndarray], present: np.ndarray) -> np.ndarray:
    """One logit per window; ``project`` gives the windows' inputs times a weight matrix, features first."""
    return _pool(w, _both_ways(w, project, present, {}), present)[2]


def gradient(w: Weights, x: np.ndarray, present: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the mean log loss over windows x (inputs, steps, windows)."""
    hidden, saved = w["state_f"].shape[0], {"f": [], "b": []}
    states = _both_ways(w, lambda weight: np.tensordot(weight, x, (0, 0)), present, saved)
    attention, pooled, logit = _pool(w, states, present)
    error = (sigmoid(logit) - labels) / len(labels)
    g = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
    to_pooled = w["out"][:, None] * error
    to_score = attention * ((states - pooled[:, None]) * to_pooled[:, None]).sum(axis=0)
    g["query"] = np.einsum("tb,htb->h", to_score, states)
    for k, way in enumerate("fb"):
        state, part = w[f"state_{way}"], slice(k * hidden, (k + 1) * hidden)
        to_h = np.zeros((hidden, x.shape[2]), np.float32)
        g |= {f"{name}_{way}": np.zeros_like(w[f"{name}_{way}"]) for name in ("in", "state", "gate")}
        for t, h, reset, keep, fresh, inner in reversed(saved[way]):
            to_h = to_h + attention[t] * to_pooled[part] + to_score[t] * w["query"][part, None]
            change = to_h * present[t]
            to_fresh = change * (1 - keep) * (1 - fresh**2)
            to_keep = -change * (fresh - h) * keep * (1 - keep)
            to_reset = to_fresh * inner * reset * (1 - reset)
            gates = np.concatenate([to_reset, to_keep, to_fresh])
            through = np.concatenate([to_reset, to_keep, to_fresh * reset])
            g[f"in_{way}"] += x[:, t] @ gates.T
            g[f"gate_{way}"] += gates.sum(axis=1)
            g[f"state_{way}"] += h @ through.T
            to_h = to_h - change * (1 - keep) + state @ through
    return g
