"""A small bidirectional LSTM with CRF transitions, in numpy.

It labels every symbol of equally long windows. Symbols are small integers; the input
projection is a table lookup, since a one-hot symbol times a matrix is one of its rows.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def new_weights(symbols: int, labels: int, hidden: int = 24, seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
    weights = {"out": normal(2 * hidden, labels), "bias": np.zeros(labels, np.float32), "moves": normal(labels, labels)}
    for way in ("ahead", "back"):
        weights |= {f"in_{way}": normal(symbols, 4 * hidden), f"own_{way}": normal(hidden, 4 * hidden)}
        weights[f"in_{way}"][:, hidden : 2 * hidden] += 1  # gates start open, so that cells remember
    return weights


def _lstm(x: np.ndarray, table: np.ndarray, own: np.ndarray):
    """Hidden states of ``x`` (time, windows), and what the gradient needs."""
    size = own.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    states, kept = [], []
    for now in x:
        z = table[now] + h @ own
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        kept.append((h, before, i, f, o, new, squashed))
        h = o * squashed
        states.append(h)
    return np.stack(states), kept


def _lstm_gradient(x: np.ndarray, own: np.ndarray, kept: list, dh_all: np.ndarray, symbols: int):
    d_table, d_own = np.zeros((symbols, own.shape[1]), np.float32), np.zeros_like(own)
    dh = dc = 0
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, new, squashed = kept[t]
        dh = dh + dh_all[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
        np.add.at(d_table, x[t], dz)
        d_own += h.T @ dz
        dh, dc = dz @ own.T, dc * f
    return d_table, d_own


def _emissions(weights: dict, x: np.ndarray):
    ahead, kept_ahead = _lstm(x, weights["in_ahead"], weights["own_ahead"])
    back, kept_back = _lstm(x[::-1], weights["in_back"], weights["own_back"])
    both = np.concatenate([ahead, back[::-1]], 2)
    return both @ weights["out"] + weights["bias"], both, kept_ahead, kept_back


def gradients(weights: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
    """Mean negative log-likelihood of labels ``y`` (time, windows) and its gradients."""
    scores, both, kept_ahead, kept_back = _emissions(weights, x)
    moves, (steps, windows, labels) = weights["moves"], scores.shape
    alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
    alpha[0] = scores[0]
    for t in range(1, steps):
        alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    one_hot = np.eye(labels, dtype=np.float32)[y]
    d_scores = (np.exp(alpha + beta - total[:, None]) - one_hot) / windows
    pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores + beta)[1:, :, None, :] - total[:, None, None])
    d_moves = (pairs.sum((0, 1)) - np.einsum("twa,twb->ab", one_hot[:-1], one_hot[1:])) / windows
    gold = (scores * one_hot).sum() + moves[y[:-1], y[1:]].sum()
    d_both, half = d_scores @ weights["out"].T, both.shape[2] // 2
    found = {"out": np.einsum("twh,twl->hl", both, d_scores), "bias": d_scores.sum((0, 1)), "moves": d_moves}
    symbols = len(weights["in_ahead"])
    found["in_ahead"], found["own_ahead"] = _lstm_gradient(x, weights["own_ahead"], kept_ahead, d_both[:, :, :half], symbols)
    found["in_back"], found["own_back"] = _lstm_gradient(x[::-1], weights["own_back"], kept_back, d_both[::-1, :, half:], symbols)
    return float((total.sum() - gold) / windows), found


def train(weights: dict, x: np.ndarray, y: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01, seed: int = 5) -> dict:
    """Adam over windows ``x`` with labels ``y`` (both windows by time)."""
    rng, step = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            chosen, step = order[at : at + batch], step + 1
            _, found = gradients(weights, x[chosen].T, y[chosen].T)
            for k, g in found.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                weights[k] = (weights[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return weights


def decode(weights: dict, x: np.ndarray) -> np.ndarray:
    """The most likely labels of windows ``x`` (windows by time)."""
    scores = _emissions(weights, x.T)[0]
    best, came = scores[0], []
    for now in scores[1:]:
        options = best[:, :, None] + weights["moves"]
        came.append(options.argmax(1))
        best = options.max(1) + now
    labels = [best.argmax(1)]
    for back in reversed(came):
        labels.append(back[np.arange(len(back)), labels[-1]])
    return np.stack(labels[::-1], 1)
