"""Character tagger: a bidirectional LSTM with a linear-chain CRF on top, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Printable ASCII characters have a code each; then come white space, other letters and everything else.
N_CODES = 98


def character_codes(text: str) -> np.ndarray:
    """The code of every character of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((points > 32) & (points < 127), points - 32, 0)
    return np.where(points >= 0xC0, 96, np.where(points >= 127, 97, codes)).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of the two reading directions (first axis), of the tag scores and of the tag transitions."""

    letters: np.ndarray  # 2 x codes x 4 units
    memory: np.ndarray  # 2 x units x 4 units
    tags: np.ndarray  # 2 units x tags
    bias: np.ndarray  # tags
    moves: np.ndarray  # tags x tags

    def parts(self) -> list[np.ndarray]:
        return [self.letters, self.memory, self.tags, self.bias, self.moves]


def new_tagger(n_tags: int, units: int, rng: np.random.Generator) -> Tagger:
    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    return Tagger(draw(2, N_CODES, 4 * units), draw(2, units, 4 * units), draw(2 * units, n_tags), draw(n_tags), draw(n_tags, n_tags))


def _read(model: Tagger, codes: np.ndarray, keep: bool = False):
    """Both directions' states at every character (text x place x 2 units), and what the way back needs."""
    n, length = codes.shape
    units = model.memory.shape[1]
    both = np.stack([codes, codes[:, ::-1]])
    state, cell = np.zeros((2, 2, n, units), np.float32)
    states, trace = np.empty((2, n, length, units), np.float32), []
    for t in range(length):
        gates = np.stack([model.letters[d][both[d, :, t]] for d in (0, 1)]) + state @ model.memory
        opened = _sigmoid(gates[..., : 3 * units])
        value = np.tanh(gates[..., 3 * units :])
        before, last = cell, state
        cell = opened[..., :units] * value + opened[..., units : 2 * units] * before
        seen = np.tanh(cell)
        state = opened[..., 2 * units :] * seen
        states[:, :, t] = state
        if keep:
            trace.append((opened, value, before, last, seen))
    return np.concatenate([states[0], states[1][:, ::-1]], axis=2), (both, trace)


def decode(model: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best tag sequence of every text (Viterbi), and each tag's own score at every place."""
    scores = _read(model, codes)[0] @ model.tags + model.bias
    n, length, n_tags = scores.shape
    best, came = scores[:, 0], np.empty((length, n, n_tags), np.int8)
    for t in range(1, length):
        ways = best[:, :, None] + model.moves
        came[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[:, t]
    path = np.empty((n, length), np.int8)
    path[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        path[:, t - 1] = came[t][np.arange(n), path[:, t]]
    return path, scores


def gradients(model: Tagger, codes: np.ndarray, gold: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log-likelihood of the ``gold`` tags, and its gradient for every part of the model."""
    states, (both, trace) = _read(model, codes, keep=True)
    scores = states @ model.tags + model.bias
    n, length, n_tags = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + model.moves, 1) + scores[:, t]
    for t in range(length - 2, -1, -1):
        behind[:, t] = _logsum(model.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    total = _logsum(ahead[:, -1], 1)
    rows, places = np.arange(n)[:, None], np.arange(length)
    on_path = scores[rows, places, gold].sum() + model.moves[gold[:, :-1], gold[:, 1:]].sum()

    # What the model expects less what stands there, per tag and per pair of neighbouring tags.
    error = np.exp(ahead + behind - total[:, None, None])
    error[rows, places, gold] -= 1
    pairs = ahead[:, :-1, :, None] + model.moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
    moves = np.exp(pairs).sum(axis=(0, 1))
    np.subtract.at(moves, (gold[:, :-1], gold[:, 1:]), 1)
    error /= n

    units = model.memory.shape[1]
    back = error @ model.tags.T
    back = np.stack([back[..., :units], back[:, ::-1, units:]])
    letters, memory = np.zeros_like(model.letters), np.zeros_like(model.memory)
    steps = np.empty((2, length, n, 4 * units), np.float32)
    state, cell = np.zeros((2, 2, n, units), np.float32)
    for t in range(length - 1, -1, -1):
        opened, value, before, last, seen = trace[t]
        take, hold, show = opened[..., :units], opened[..., units : 2 * units], opened[..., 2 * units :]
        state = state + back[:, :, t]
        cell = cell + state * show * (1 - seen * seen)
        slopes = np.concatenate([cell * value, cell * before, state * seen], axis=2) * opened * (1 - opened)
        gates = np.concatenate([slopes, cell * take * (1 - value * value)], axis=2)
        memory += last.transpose(0, 2, 1) @ gates
        steps[:, t] = gates
        state, cell = gates @ model.memory.transpose(0, 2, 1), cell * hold
    for d in (0, 1):
        order = np.argsort(both[d].T, axis=None, kind="stable")
        used, first = np.unique(both[d].T.ravel()[order], return_index=True)
        letters[d][used] = np.add.reduceat(steps[d].reshape(-1, 4 * units)[order], first)
    tags = states.reshape(-1, 2 * units).T @ error.reshape(-1, n_tags)
    return float(total.sum() - on_path) / n, [letters, memory, tags, error.sum(axis=(0, 1)), moves / n]


def train(codes: np.ndarray, gold: np.ndarray, n_tags: int, units: int = 16, steps: int = 400, batch: int = 48, rate: float = 0.03, seed: int = 1) -> Tagger:
    """Fit a tagger to labelled texts of one length, by gradient steps of adaptive size that shrink to zero."""
    rng = np.random.default_rng(seed)
    model = new_tagger(n_tags, units, rng)
    moments = [(np.zeros_like(part), np.zeros_like(part)) for part in model.parts()]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(codes), batch)
        _, slopes = gradients(model, codes[rows], gold[rows])
        norm = np.sqrt(sum(float((slope**2).sum()) for slope in slopes))
        size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for part, slope, (first, second) in zip(model.parts(), slopes, moments, strict=True):
            slope = slope / max(1.0, norm / 5)
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            part -= (size * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    return model
