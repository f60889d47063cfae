"""A character tagger: bidirectional LSTM emissions under CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

#: ASCII characters stand for themselves, but digits and letters for their kind.
CODES = np.array([3 if chr(c).isdigit() else 2 if chr(c).isupper() else 1 if chr(c).isalpha() else c for c in range(128)])
PAD, BEYOND_ASCII, SYMBOLS = 0, 127, 128


def encoded(text: str) -> np.ndarray:
    """A text's characters as symbols; code points beyond ASCII share one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 127, CODES[np.minimum(points, 126)], BEYOND_ASCII)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags equally long rows of symbols.  Both directions run side by side."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "input": rng.normal(0, 0.3, (2, SYMBOLS, 4 * hidden)),
            "state": rng.normal(0, 0.3, (2, hidden, 4 * hidden)),
            "out": rng.normal(0, 0.3, (2, hidden, tags)),
            "bias": np.zeros(tags),
            "moves": np.zeros((tags, tags)),
        }
        self.weights["input"][:, :, hidden : 2 * hidden] += 1  # remember at first

    def _run(self, rows: np.ndarray) -> tuple[np.ndarray, list]:
        """Emissions by time, row and tag, and what each step leaves for training."""
        w, size = self.weights, self.hidden
        both = np.stack([rows, rows[:, ::-1]])
        h = c = np.zeros((2, len(rows), size))
        steps, states = [], []
        for t in range(rows.shape[1]):
            z = np.stack([w["input"][0][both[0, :, t]], w["input"][1][both[1, :, t]]]) + h @ w["state"]
            gates = _sigmoid(z)
            new = np.tanh(z[..., 3 * size :])
            i, f, o = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size : 3 * size]
            before, c = (h, c), f * c + i * new
            h = o * np.tanh(c)
            steps.append((both[:, :, t], *before, i, f, o, new, c))
            states.append(h)
        states = np.stack(states)
        scores = states[:, 0] @ w["out"][0] + states[::-1, 1] @ w["out"][1] + w["bias"]
        return scores, [steps, states]

    def _back(self, slope: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        """Gradients of all weights from those of the emissions."""
        (steps, states), w = kept, self.weights
        grad = {name: np.zeros_like(value) for name, value in w.items()}
        sides = np.stack([slope, slope[::-1]], axis=1)
        grad["out"] = np.einsum("tdbh,tdbk->dhk", states, sides)
        grad["bias"] = slope.sum(axis=(0, 1))
        from_out = sides @ w["out"].transpose(0, 2, 1)
        dh = dc = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            symbols, h, c_before, i, f, o, new, c = steps[t]
            dh, squashed = dh + from_out[t], np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                [dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)],
                axis=2,
            )
            for side in (0, 1):
                np.add.at(grad["input"][side], symbols[side], dz[side])
            grad["state"] += h.transpose(0, 2, 1) @ dz
            dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * f
        return grad

    def _slope(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean negative log-likelihood of ``tags`` under the CRF."""
        moves, (steps, rows, size) = self.weights["moves"], scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
            behind[-t - 1] = _log_sum(moves + (scores[-t] + behind[-t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])
        pair = np.exp(
            ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        ).sum(axis=(0, 1))
        slope[np.arange(steps)[:, None], np.arange(rows), tags.T] -= 1
        np.subtract.at(pair, (tags[:, :-1], tags[:, 1:]), 1)
        return slope / rows, pair / rows

    def fit(self, rows: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02) -> None:
        """Maximise the likelihood of ``tags`` by Adam over random batches."""
        rng = np.random.default_rng(1)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(rows), batch)
            scores, kept = self._run(rows[some])
            slope, moves = self._slope(scores, tags[some])
            grad = self._back(slope, kept) | {"moves": moves}
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, value in self.weights.items():
                g = np.clip(grad[name], -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                value -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)

    def tag(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each row."""
        scores, _ = self._run(rows)
        best, came = scores[0], []
        for emitted in scores[1:]:
            options = best[:, :, None] + self.weights["moves"]
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + emitted
        path = [best.argmax(axis=1)]
        for step in reversed(came):
            path.append(step[np.arange(len(rows)), path[-1]])
        return np.stack(path[::-1], axis=1)
