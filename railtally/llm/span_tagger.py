"""A character-level bidirectional LSTM with CRF transitions, trained in numpy."""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 24
_SYMBOLS = 130  # ASCII, other letters, everything else; 0 pads


def codes(windows: list[str]) -> np.ndarray:
    """Character codes of texts of at most WINDOW characters, padded with 0."""
    out = np.zeros((len(windows), WINDOW), np.int64)
    for i, w in enumerate(windows):
        points = np.frombuffer(w.encode("utf-32-le", "replace"), "<u4")
        out[i, : len(points)] = np.where(points < 128, points, 129)
        for k in np.flatnonzero(points >= 128):
            out[i, k] = 128 if w[k].isalpha() else 129
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def _run(inputs: np.ndarray, recur: np.ndarray, traced: bool) -> tuple[np.ndarray, list]:
    """One LSTM direction over gate inputs (batch, time, 4 * HIDDEN): states and, if ``traced``, what training needs."""
    n, steps, _ = inputs.shape
    h = np.zeros((n, HIDDEN), inputs.dtype)
    c = np.zeros_like(h)
    states, trace = np.empty((n, steps, HIDDEN), inputs.dtype), []
    for t in range(steps):
        z = inputs[:, t] + h @ recur
        gates = _sigmoid(z[:, : 3 * HIDDEN])
        keep, write, show = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        new = np.tanh(z[:, 3 * HIDDEN :])
        before = (h, c)
        c = keep * c + write * new
        seen = np.tanh(c)
        h = show * seen
        states[:, t] = h
        if traced:
            trace.append((before, keep, write, show, new, seen))
    return states, trace


def _unroll(slope: np.ndarray, trace: list, recur: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and the recurrent weights, from those of the states."""
    inputs = np.empty((*slope.shape[:2], 4 * HIDDEN), slope.dtype)
    weights, dh, dc = np.zeros_like(recur), 0, 0
    for t in range(slope.shape[1] - 1, -1, -1):
        (h, c), keep, write, show, new, seen = trace[t]
        dh = dh + slope[:, t]
        dc = dc + dh * show * (1 - seen**2)
        dz = np.hstack([
            dc * c * keep * (1 - keep), dc * new * write * (1 - write), dh * seen * show * (1 - show), dc * write * (1 - new**2),
        ])
        inputs[:, t] = dz
        weights += h.T @ dz
        dh, dc = dz @ recur.T, dc * keep
    return inputs, weights


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Labels each character with a kind: 0 for none, else the kind of span it belongs to."""

    def __init__(self, kinds: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)

        def init(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.kinds = kinds
        self.weights = {
            "in_f": init(_SYMBOLS, 4 * HIDDEN), "in_b": init(_SYMBOLS, 4 * HIDDEN),
            "re_f": init(HIDDEN, 4 * HIDDEN), "re_b": init(HIDDEN, 4 * HIDDEN),
            "out": init(2 * HIDDEN, kinds), "bias": np.zeros(kinds, np.float32), "follow": np.zeros((kinds, kinds), np.float32),
        }

    def _emissions(self, x: np.ndarray, traced: bool) -> tuple:
        w = self.weights
        forward, trace_f = _run(w["in_f"][x], w["re_f"], traced)
        backward, trace_b = _run(w["in_b"][x[:, ::-1]], w["re_b"], traced)
        states = np.concatenate([forward, backward[:, ::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, trace_f, trace_b

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(x)
        scores, states, trace_f, trace_b = self._emissions(x, traced=True)
        follow, steps = w["follow"], x.shape[1]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + follow, 1)
        for t in range(steps - 2, -1, -1):
            behind[:, t] = _log_sum(follow + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        one = np.eye(self.kinds, dtype=np.float32)[y]
        slope = (np.exp(ahead + behind - total[:, None, None]) - one) / n
        joint = ahead[:, :-1, :, None] + follow + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        follow_slope = (np.exp(joint).sum((0, 1)) - np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])) / n
        state_slope = slope @ w["out"].T
        in_f, re_f = _unroll(state_slope[..., :HIDDEN], trace_f, w["re_f"])
        in_b, re_b = _unroll(state_slope[:, ::-1, HIDDEN:], trace_b, w["re_b"])
        seen = np.eye(_SYMBOLS, dtype=np.float32)[x.ravel()].T
        table_f = seen @ in_f.reshape(-1, 4 * HIDDEN)
        table_b = seen @ in_b[:, ::-1].reshape(-1, 4 * HIDDEN)
        return {
            "in_f": table_f, "in_b": table_b, "re_f": re_f, "re_b": re_b,
            "out": np.einsum("nth,ntk->hk", states, slope), "bias": slope.sum((0, 1)), "follow": follow_slope,
        }

    def fit(self, windows: list[str], labels: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.015) -> None:
        """Minimise the CRF's negative log-likelihood with Adam."""
        rng = np.random.default_rng(1)
        x = codes(windows)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, steps + 1):
            rows = rng.integers(0, len(x), min(batch, len(x)))
            pace = rate * min(1.0, 2 * (1 - t / (steps + 1)))
            for k, g in self._gradients(x[rows], labels[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g**2
                self.weights[k] -= (pace * (mean[k] / (1 - 0.9**t)) / (np.sqrt(spread[k] / (1 - 0.99**t)) + 1e-6)).astype(np.float32)

    def label(self, windows: list[str]) -> np.ndarray:
        """The most likely labels of each window's characters (Viterbi over the CRF)."""
        scores = self._emissions(codes(windows), traced=False)[0]
        steps, follow = scores.shape[1], self.weights["follow"]
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + follow
            came[:, t] = options.argmax(1)
            best = options.max(1) + scores[:, t]
        path = np.empty(scores.shape[:2], np.int8)
        path[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            path[:, t - 1] = came[np.arange(len(path)), t, path[:, t]]
        return path
