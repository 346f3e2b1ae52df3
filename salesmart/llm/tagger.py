"""A small character tagger: bidirectional LSTM with conditional random field transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with an input class of their own; the others fall into the classes after these.
OWN_CLASS = "\n\t @._%+-()/:,;'\"=#*&$|!?<>[]{}"
DIGIT, LOWER, UPPER, OTHER = (len(OWN_CLASS) + k for k in range(4))
N_CLASSES = OTHER + 1
_CLASS = np.full(128, OTHER)
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = DIGIT, LOWER, UPPER
for _place, _character in enumerate(OWN_CLASS):
    _CLASS[ord(_character)] = _place


def character_classes(text: str) -> np.ndarray:
    """Input class of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CLASS[np.minimum(points, 127)], OTHER).astype(np.int8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(inputs: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """An LSTM over inputs (time, row): hidden states (time, row, unit), and what the gradient needs."""
    size = u.shape[0]
    hidden = np.zeros((inputs.shape[1], size), w.dtype)
    cell = np.zeros_like(hidden)
    states, kept = np.empty((*inputs.shape, size), w.dtype), []
    for t, classes in enumerate(inputs):
        gates = w[classes] + hidden @ u
        gates[:, : 3 * size] = _sigmoid(gates[:, : 3 * size])
        gates[:, 3 * size :] = np.tanh(gates[:, 3 * size :])
        i, f, o, g = np.split(gates, 4, axis=1)
        after = f * cell + i * g
        bent = np.tanh(after)
        kept.append((hidden, cell, i, f, o, g, bent))
        cell, hidden = after, o * bent
        states[t] = hidden
    return states, kept


def _run_back(inputs: np.ndarray, u: np.ndarray, kept: list, above: np.ndarray, shape: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, given those of the hidden states."""
    du, pushed = np.zeros_like(u), np.empty((*inputs.shape, shape[1]), u.dtype)
    dh = dc = np.zeros_like(above[0])
    for t in range(len(inputs) - 1, -1, -1):
        before, cell, i, f, o, g, bent = kept[t]
        dh = dh + above[t]
        dc = dc + dh * o * (1 - bent * bent)
        gates = np.hstack([dc * g * i * (1 - i), dc * cell * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g * g)])
        pushed[t] = gates
        du += before.T @ gates
        dh, dc = gates @ u.T, dc * f
    chosen = (np.arange(shape[0])[:, None] == inputs.ravel()).astype(u.dtype)
    return chosen @ pushed.reshape(-1, shape[1]), du


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights of both directions, of the output layer and of the transitions between tags."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, n_tags: int, size: int, seed: int = 1) -> Tagger:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) * 0.3).astype(np.float32)
        weights = {"out": draw(2 * size, n_tags), "bias": draw(n_tags), "move": draw(n_tags, n_tags)}
        for side in ("ahead", "back"):
            weights |= {f"w_{side}": draw(N_CLASSES, 4 * size), f"u_{side}": draw(size, 4 * size)}
        return cls(weights)

    def _states(self, inputs: np.ndarray) -> tuple[np.ndarray, list, list]:
        w = self.weights
        ahead, kept_ahead = _run(inputs, w["w_ahead"], w["u_ahead"])
        back, kept_back = _run(inputs[::-1], w["w_back"], w["u_back"])
        return np.concatenate([ahead, back[::-1]], axis=2), kept_ahead, kept_back

    def gradient(self, inputs: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per character of tags (time, row), and its gradient."""
        w, (steps, rows) = self.weights, inputs.shape
        states, kept_ahead, kept_back = self._states(inputs)
        scores = states @ w["out"] + w["bias"]
        move = w["move"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        every, row = np.arange(steps)[:, None], np.arange(rows)
        loss = total.sum() - scores[every, row, tags].sum() - move[tags[:-1], tags[1:]].sum()
        d_scores = np.exp(alpha + beta - total[:, None])
        d_scores[every, row, tags] -= 1
        pairs = alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]
        d_move = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_move, (tags[:-1], tags[1:]), 1)
        d_states = d_scores @ w["out"].T
        size = len(w["u_ahead"])
        found = {"move": d_move, "bias": d_scores.sum((0, 1)), "out": np.einsum("trh,trk->hk", states, d_scores)}
        found["w_ahead"], found["u_ahead"] = _run_back(inputs, w["u_ahead"], kept_ahead, d_states[:, :, :size], w["w_ahead"].shape)
        found["w_back"], found["u_back"] = _run_back(inputs[::-1], w["u_back"], kept_back, d_states[::-1, :, size:], w["w_back"].shape)
        return float(loss) / inputs.size, {name: value / rows for name, value in found.items()}

    def fit(self, inputs: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 32, rate: float = 0.02, seed: int = 1) -> float:
        """Train on windows (row, time) with Adam; returns the last loss."""
        random = np.random.default_rng(seed)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            rows = random.integers(0, len(inputs), batch)
            loss, found = self.gradient(inputs[rows].T, tags[rows].T)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, value in found.items():
                value = np.clip(value, -5, 5)
                first[name] += 0.1 * (value - first[name])
                second[name] += 0.01 * (value * value - second[name])
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
                self.weights[name] -= (pace * change).astype(np.float32)
        return loss

    def tag(self, inputs: np.ndarray) -> np.ndarray:
        """Likeliest tags (row, time) of windows (row, time)."""
        states, _, _ = self._states(inputs.T)
        scores = states @ self.weights["out"] + self.weights["bias"]
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + self.weights["move"]
            came.append(ways.argmax(1))
            best = ways.max(1) + now
        tags = [best.argmax(1)]
        for way in reversed(came):
            tags.append(way[np.arange(len(way)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
