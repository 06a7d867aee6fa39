"""A character tagger in numpy: bidirectional LSTM with a linear-chain CRF on top.

Tag 0 is "outside"; a span is a run of characters with the same other tag.
"""

from __future__ import annotations

import numpy as np

#: Characters that have a class of their own; digits, small and capital letters and all others share one each.
SIGNS = "@.-+() \n_%,:;/#*"
N_CLASSES = len(SIGNS) + 4
HIDDEN = 12


def _class_table() -> np.ndarray:
    table = np.zeros(128, np.int64)
    for c in range(128):
        ch = chr(c)
        table[c] = SIGNS.index(ch) + 4 if ch in SIGNS else 1 if ch.isdigit() else 2 if ch.islower() else 3 if ch.isupper() else 0
    return table


CLASS_TABLE = _class_table()


def classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 128, CLASS_TABLE[np.minimum(codes, 127)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights and their use on equally long windows of character classes (windows x time)."""

    def __init__(self, n_tags: int, seed: int = 3):
        draw = np.random.default_rng(seed)
        h = HIDDEN
        self.w = {"out": draw.normal(0, 0.2, (2 * h, n_tags)), "bias": np.zeros(n_tags), "move": np.zeros((n_tags, n_tags))}
        for side in "fb":
            start = np.zeros((1, 4 * h))
            start[0, h : 2 * h] = 1  # remember by default
            self.w["in" + side] = draw.normal(0, 0.3, (N_CLASSES, 4 * h)) + start
            self.w["re" + side] = draw.normal(0, 0.2, (h, 4 * h))

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        h, (n, t) = HIDDEN, x.shape
        state = cell = np.zeros((n, h))
        states, trace = np.zeros((t, n, h)), []
        for k in range(t) if side == "f" else range(t - 1, -1, -1):
            z = self.w["in" + side][x[:, k]] + state @ self.w["re" + side]
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            last, held = cell, state
            cell = f * last + i * new
            bent = np.tanh(cell)
            state = o * bent
            states[k] = state
            trace.append((k, i, f, o, new, last, held, bent))
        return states, trace

    def _back(self, x: np.ndarray, side: str, trace: list, d_states: np.ndarray, slope: dict) -> None:
        h = HIDDEN
        d_state = d_cell = np.zeros((x.shape[0], h))
        slope["in" + side], slope["re" + side] = np.zeros((N_CLASSES, 4 * h)), np.zeros((h, 4 * h))
        for k, i, f, o, new, last, held, bent in reversed(trace):
            d = d_states[k] + d_state
            d_cell = d_cell + d * o * (1 - bent**2)
            dz = np.hstack(
                [d_cell * new * i * (1 - i), d_cell * last * f * (1 - f), d * bent * o * (1 - o), d_cell * i * (1 - new**2)]
            )
            np.add.at(slope["in" + side], x[:, k], dz)
            slope["re" + side] += held.T @ dz
            d_state, d_cell = dz @ self.w["re" + side].T, d_cell * f

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Tag scores, time x windows x tags."""
        both = np.concatenate([self._run(x, "f")[0], self._run(x, "b")[0]], axis=2)
        return both @ self.w["out"] + self.w["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag path of each window, windows x time."""
        scores = self.emissions(x)
        best, back = scores[0], []
        for step in scores[1:]:
            paths = best[:, :, None] + self.w["move"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for choice in reversed(back):
            tags.append(choice[np.arange(len(x)), tags[-1]])
        return np.array(tags[::-1]).T

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the given tag paths."""
        n, t = x.shape
        forward, trace_f = self._run(x, "f")
        backward, trace_b = self._run(x, "b")
        both = np.concatenate([forward, backward], axis=2)
        scores, move = both @ self.w["out"] + self.w["bias"], self.w["move"]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for k in range(1, t):
            ahead[k] = _log_sum(ahead[k - 1][:, :, None] + move, 1) + scores[k]
            j = t - 1 - k
            behind[j] = _log_sum(move + (behind[j + 1] + scores[j + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(
            ahead[:-1, :, :, None] + move + (scores + behind)[1:, :, None, :] - total[:, None, None]
        ).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        d[np.arange(t)[:, None], np.arange(n), tags.T] -= 1
        d /= n
        slope = {"move": pairs / n, "bias": d.sum(axis=(0, 1)), "out": np.einsum("tnh,tnk->hk", both, d)}
        d_both = d @ self.w["out"].T
        self._back(x, "f", trace_f, d_both[:, :, :HIDDEN], slope)
        self._back(x, "b", trace_b, d_both[:, :, HIDDEN:], slope)
        return slope

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 96, rate: float = 0.03) -> Tagger:
        """Train with Adam on random batches; without windows the weights stay as they are."""
        if not len(x):
            return self
        draw = np.random.default_rng(5)
        mean, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(x), batch)
            slope = self.slopes(x[chosen], tags[chosen])
            size = np.sqrt(sum((g**2).sum() for g in slope.values()))
            for k, g in slope.items():
                g = g * min(1, 5 / size)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                pace = rate * min(1, 2 - 2 * step / (steps + 1))
                self.w[k] = self.w[k] - pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self
