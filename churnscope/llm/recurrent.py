"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the sum of its own vector, that of its opening letters and the mean of
those of its character trigrams.  Words and openings outside the vocabulary share one vector.  Two recurrent layers read a window of words forwards and backwards,
attention weighs their states, and the weighted mean gives the window's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD_ROWS, TRIGRAM_ROWS = 1 << 13, 1 << 14
_ODD = np.uint64(0x9E3779B97F4A7C15)


def initial_weights(seed: int, inputs: int = 16, states: int = 12) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    return {"vectors": normal(WORD_ROWS + TRIGRAM_ROWS, inputs, scale=0.3),
            "enter": normal(2, inputs, 3 * states, scale=inputs ** -0.5),
            "bias": np.zeros((2, 1, 3 * states), np.float32),
            "recur": normal(2, states, 3 * states, scale=states ** -0.5),
            "attend": normal(2 * states, scale=0.1), "out": normal(2 * states, scale=0.3),
            "out_bias": np.full(1, -1, np.float32)}


class Words(NamedTuple):
    """Rows of ``vectors`` for words: (words, 2) for itself and its opening, and trigrams.

    The trigrams of one word follow another's; ``starts`` says where each word's begin.
    """

    own: np.ndarray
    trigrams: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.r_[self.starts, len(self.trigrams)])

    def take(self, chosen: np.ndarray) -> "Words":
        sizes = self.counts[chosen]
        starts = np.cumsum(sizes) - sizes
        rows = np.repeat(self.starts[chosen] - starts, sizes) + np.arange(sizes.sum())
        return Words(self.own[chosen], self.trigrams[rows], starts)


def opening(word: bytes) -> bytes:
    return b" " + word[:4]


def word_features(words: list[bytes], vocabulary: dict[bytes, int]) -> Words:
    """``vocabulary`` gives the rows of known words and openings, from 1 to ``WORD_ROWS - 1``."""
    text = np.frombuffer(b"".join(b"^" + w + b"$" for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) for w in words])  # a word of n bytes has n trigrams with its marks
    ends = np.cumsum(sizes + 2)
    trigrams = (text[:-2] << np.uint64(16)) | (text[1:-1] << np.uint64(8)) | text[2:]
    within = np.ones(len(text), bool)
    within[ends - 1] = within[ends - 2] = False
    rows = ((trigrams[within[:-2]] * _ODD) >> np.uint64(64 - 14)).astype(np.int64)
    known = vocabulary.get
    own = np.array([[known(w, 0) for w in words], [known(opening(w), 0) for w in words]]).T
    return Words(own, WORD_ROWS + rows, np.cumsum(sizes) - sizes)


def word_vectors(weights: dict, words: Words) -> np.ndarray:
    table = np.ascontiguousarray(weights["vectors"].T)
    counts = words.counts.astype(np.float32)
    letters = np.stack([np.add.reduceat(x[words.trigrams], words.starts) / counts for x in table], axis=1)
    return letters + weights["vectors"][words.own].sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(inputs: np.ndarray, ids: np.ndarray, recur: np.ndarray, keep: list | None) -> np.ndarray:
    """States after each step, of (steps, windows) word numbers, -1 for none."""
    steps, count = ids.shape
    n = len(recur)
    state = np.zeros((count, n), np.float32)
    states = np.empty((steps, count, n), np.float32)
    full = (ids >= 0).all(axis=1)
    for t in range(steps):
        entered, again = inputs[ids[t]], state @ recur
        gates = _sigmoid(entered[:, :2 * n] + again[:, :2 * n])
        hold, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(entered[:, 2 * n:] + reset * again[:, 2 * n:])
        if keep is not None:
            keep.append((state, hold, reset, new, again[:, 2 * n:]))
        after = new + hold * (state - new)
        state = after if full[t] else np.where(ids[t, :, None] >= 0, after, state)
        states[t] = state
    return states


def forward(weights: dict, inputs: np.ndarray, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logit of each window.

    ``inputs`` is (2, words, 3 * states): what each word feeds into both directions' gates.
    ``ids`` is (steps, windows): word numbers, -1 after a window's end.
    """
    kept = ([], []) if keep is not None else (None, None)
    ahead = _read(inputs[0], ids, weights["recur"][0], kept[0])
    back = _read(inputs[1], ids[::-1], weights["recur"][1], kept[1])[::-1]
    n = ahead.shape[2]
    score = ahead @ weights["attend"][:n] + back @ weights["attend"][n:]
    score = np.where(ids >= 0, score, -np.inf)
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.concatenate([(share[:, :, None] * x).sum(axis=0) for x in (ahead, back)], axis=1)
    if keep is not None:
        keep += [kept, np.concatenate([ahead, back], axis=2), share, pooled]
    return pooled @ weights["out"] + weights["out_bias"][0]


def gate_inputs(weights: dict, vectors: np.ndarray) -> np.ndarray:
    return np.stack([vectors @ weights["enter"][k] + weights["bias"][k] for k in (0, 1)])


def _read_back(change: np.ndarray, there: np.ndarray, recur: np.ndarray, kept: list) -> tuple:
    """Gradients of ``entered`` and ``recur``, given those of the states."""
    steps, count, n = change.shape
    entered = np.empty((steps, count, 3 * n), np.float32)
    total, state = np.zeros_like(recur), np.zeros((count, n), np.float32)
    for t in range(steps - 1, -1, -1):
        before, hold, reset, new, again = kept[t]
        state = state + change[t]
        live = state * there[t, :, None]
        inner = live * (1 - hold) * (1 - new * new)
        gates = np.concatenate([live * (before - new) * hold * (1 - hold),
                                inner * again * reset * (1 - reset)], axis=1)
        entered[t] = np.concatenate([gates, inner], axis=1)
        turned = np.concatenate([gates, inner * reset], axis=1)
        total += before.T @ turned
        state = state - live + live * hold + turned @ recur.T
    return entered, total


def gradients(weights: dict, words: Words, ids: np.ndarray, labels: np.ndarray
              ) -> tuple[float, dict[str, np.ndarray]]:
    """Mean log loss of windows and its gradients.

    ``ids`` is (windows, steps): numbers within ``words``, -1 after the end.
    """
    there = (ids >= 0).T
    vectors = word_vectors(weights, words)
    keep: list = []
    logits = forward(weights, gate_inputs(weights, vectors), ids.T, keep)
    kept, states, share, pooled = keep
    chance = _sigmoid(logits)
    loss = -np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-7))
    wrong = ((chance - labels) / len(labels)).astype(np.float32)
    pool = wrong[:, None] * weights["out"]
    value = np.einsum("tbh,bh->tb", states, pool)
    score = share * (value - (share * value).sum(axis=0))
    change = share[:, :, None] * pool + score[:, :, None] * weights["attend"]
    n = states.shape[2] // 2
    ahead, recur0 = _read_back(change[:, :, :n], there, weights["recur"][0], kept[0])
    back, recur1 = _read_back(change[::-1, :, n:], there[::-1], weights["recur"][1], kept[1])
    both = np.stack([ahead, back[::-1]])
    flat = vectors[ids.T].reshape(-1, vectors.shape[1])
    towards = sum(both[k] @ weights["enter"][k].T for k in (0, 1))
    change = np.zeros_like(vectors)
    np.add.at(change, ids.T[there], towards[there])
    table = np.zeros_like(weights["vectors"])
    np.add.at(table, words.own, change[:, None, :])
    counts = words.counts
    np.add.at(table, words.trigrams, np.repeat(change / counts[:, None].astype(np.float32), counts, axis=0))
    return loss, {
        "vectors": table, "enter": np.stack([flat.T @ both[k].reshape(len(flat), -1) for k in (0, 1)]),
        "bias": both.sum(axis=(1, 2))[:, None, :], "recur": np.stack([recur0, recur1]),
        "attend": np.einsum("tb,tbh->h", score, states), "out": pooled.T @ wrong,
        "out_bias": wrong.sum(keepdims=True)}


class Adam:
    def __init__(self, weights: dict, rate: float) -> None:
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, changes: dict[str, np.ndarray]) -> None:
        self.turn += 1
        rate = self.rate * (1 - 0.999 ** self.turn) ** 0.5 / (1 - 0.9 ** self.turn)
        for name, change in changes.items():
            self.mean[name] += 0.1 * (change - self.mean[name])
            self.square[name] += 0.001 * (change * change - self.square[name])
            self.weights[name] -= rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
