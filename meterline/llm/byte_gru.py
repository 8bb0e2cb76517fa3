"""A small bidirectional gated recurrent network over bytes, in numpy.

It reads words of equal length as a batch, once forwards and once backwards, and gives
every byte a probability per label from both states there. Training is
backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np


class ByteGru:
    """Weights of the network. Gates are stored side by side: update, reset, candidate."""

    def __init__(self, labels: list[str], hidden: int = 12, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = list(labels), hidden
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {
            "out": draw(2 * hidden, len(labels)),
            "out_bias": np.zeros(len(labels), np.float32),
        }
        for side in ("forward", "backward"):
            self.weights |= {
                f"{side}_in": draw(256, 3 * hidden),
                f"{side}_state": draw(hidden, 3 * hidden),
                f"{side}_bias": np.zeros(hidden, np.float32),
            }

    def _run(self, side: str, words: np.ndarray) -> list[tuple]:
        """States of one direction: per step the state before, gates, candidate parts, state after."""
        h, w = self.hidden, self.weights
        state = np.zeros((len(words), h), np.float32)
        steps = []
        for column in words.T:
            given = w[f"{side}_in"][column]
            own = state @ w[f"{side}_state"]
            gates = 0.5 * np.tanh(0.5 * (given[:, : 2 * h] + own[:, : 2 * h])) + 0.5
            update, reset = gates[:, :h], gates[:, h:]
            recalled = own[:, 2 * h :] + w[f"{side}_bias"]
            candidate = np.tanh(given[:, 2 * h :] + reset * recalled)
            after = candidate + update * (state - candidate)
            steps.append((state, update, reset, recalled, candidate, after))
            state = after
        return steps

    def _states(self, words: np.ndarray):
        forward, backward = self._run("forward", words), self._run("backward", words[:, ::-1])
        both = np.stack(
            [np.hstack([f[-1], b[-1]]) for f, b in zip(forward, backward[::-1], strict=True)], axis=1
        )
        return forward, backward, both

    def log_probabilities(self, words: np.ndarray) -> np.ndarray:
        """(words, positions, labels) from a (words, positions) array of bytes."""
        scores = self._states(words)[2] @ self.weights["out"] + self.weights["out_bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    def gradients(self, words: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean loss over all positions, and its gradient for every weight."""
        forward, backward, both = self._states(words)
        scores = both @ self.weights["out"] + self.weights["out_bias"]
        scores -= scores.max(axis=2, keepdims=True)
        chance = np.exp(scores)
        chance /= chance.sum(axis=2, keepdims=True)
        rows = np.arange(len(words))
        loss = -np.log(chance[rows, :, label] + 1e-12).mean()
        chance[rows, :, label] -= 1
        chance /= words.size
        grad = {
            "out": np.tensordot(both, chance, axes=((0, 1), (0, 1))),
            "out_bias": chance.sum(axis=(0, 1)),
        }
        back = chance @ self.weights["out"].T
        h = self.hidden
        self._through_time("forward", words, forward, back[:, :, :h], grad)
        self._through_time("backward", words[:, ::-1], backward, back[:, ::-1, h:], grad)
        return float(loss), grad

    def _through_time(self, side, words, steps, back, grad) -> None:
        h, own = self.hidden, self.weights[f"{side}_state"]
        for part in ("in", "state", "bias"):
            grad[f"{side}_{part}"] = np.zeros_like(self.weights[f"{side}_{part}"])
        later = np.zeros_like(steps[0][0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, recalled, candidate, _ = steps[t]
            d_after = back[:, t] + later
            d_candidate = d_after * (1 - update) * (1 - candidate**2)
            d_recalled = d_candidate * reset
            d_gates = np.hstack(
                [
                    d_after * (state - candidate) * update * (1 - update),
                    d_candidate * recalled * reset * (1 - reset),
                ]
            )
            np.add.at(grad[f"{side}_in"], words[:, t], np.hstack([d_gates, d_candidate]))
            d_own = np.hstack([d_gates, d_recalled])
            grad[f"{side}_state"] += state.T @ d_own
            grad[f"{side}_bias"] += d_recalled.sum(axis=0)
            later = d_after * update + d_own @ own.T


def train(
    model: ByteGru, words: list[bytes], label: np.ndarray, weight: np.ndarray,
    steps: int = 900, batch: int = 256, rate: float = 0.02, seed: int = 0,
) -> ByteGru:
    """Fit ``model`` to labelled words, drawn by ``weight``; a batch has words of one length."""
    rng = np.random.default_rng(seed)
    lengths = np.array([len(w) for w in words])
    groups = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        table = np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), length)
        share = weight[at].cumsum()
        groups.append((table, label[at], share / share[-1], weight[at].sum() * length))
    chance = np.array([g[3] for g in groups]) / sum(g[3] for g in groups)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        table, labels, share, _ = groups[rng.choice(len(groups), p=chance)]
        drawn = np.searchsorted(share, rng.random(batch)).clip(max=len(table) - 1)
        _, grad = model.gradients(table[drawn], labels[drawn])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
            model.weights[k] -= (now * (mean[k] / (1 - 0.9**step)) / scale).astype(np.float32)
    return model
