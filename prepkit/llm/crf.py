"""A linear-chain conditional random field over word shapes, trained and decoded in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
TAGS = 3
WEIGHTS = 1 << 13
TEMPLATES = 5
_CLASSES = str.maketrans(
    {c: k for k, chars in (("x", "abcdefghijklmnopqrstuvwxyz"), ("X", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("9", "0123456789"))
     for c in chars}
)
_RUNS = re.compile(r"(.)\1+")


def shape(word: str) -> str:
    """Character classes of a word with runs shortened: ``+1`` gives ``+9``."""
    return _RUNS.sub(r"\1", word[:64].translate(_CLASSES))


def _slot(template: str, value: str) -> int:
    return crc32(f"{template}{value}".encode("utf-8", "surrogatepass")) % WEIGHTS


class WordSlots(dict):
    """Weight rows that a word gives to itself (three), to the next word and to the one before."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        whole = shape(word)
        begin = whole[:4]
        self[word] = slots = (
            _slot("here", begin), _slot("length", str(min(len(word), 40) // 4)), _slot("changes", str(min(len(whole), 20) // 2)),
            _slot("before", begin), _slot("after", begin),
        )
        return slots


def features(words: list[str], known: WordSlots | None = None) -> np.ndarray:
    """The weight rows of each word: how its shape and its neighbours' shapes begin, its length
    and how often its character class changes. ``known`` saves work across calls."""
    known = WordSlots() if known is None else known
    around = np.array([known[w] for w in ("", *words, "")], dtype=np.int64)
    rows = around[1:-1].copy()
    rows[:, 3], rows[:, 4] = around[:-2, 3], around[2:, 4]
    return rows


@dataclass(frozen=True)
class Model:
    """Weights per feature and tag, and per tag and following tag."""

    emit: np.ndarray
    step: np.ndarray


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    ids = np.zeros((len(sequences), lengths.max(), TEMPLATES), dtype=np.int64)
    for row, s in zip(ids, sequences):
        row[: len(s)] = s
    return ids, lengths


def decode(model: Model, sequences: list[np.ndarray], at_once: int = 256) -> list[np.ndarray]:
    """The most probable tags of each non-empty feature sequence, by Viterbi over batches of
    sequences of similar length."""
    tags: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(sequences)
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    for at in range(0, len(order), at_once):
        part = order[at:at + at_once]
        ids, lengths = _padded([sequences[i] for i in part])
        scores = model.emit[ids].sum(axis=2)
        best = scores[:, 0]
        back = np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + model.step
            live = (t < lengths)[:, None]
            back[:, t] = np.where(live, through.argmax(axis=1), np.arange(TAGS))
            best = np.where(live, through.max(axis=1) + scores[:, t], best)
        path = np.empty(scores.shape[:2], dtype=np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = back[np.arange(len(part)), t, path[:, t]]
        for i, row, n in zip(part, path, lengths):
            tags[i] = row[:n]
    return tags


def _sum_out(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(model: Model, ids: np.ndarray, lengths: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus observed counts, by the forward-backward recursion."""
    scores = model.emit[ids].sum(axis=2)
    n, longest, _ = scores.shape
    ahead, behind = np.empty(scores.shape), np.zeros(scores.shape)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, longest):
        nxt = _sum_out(ahead[:, t - 1, :, None] + model.step, 1) + scores[:, t]
        ahead[:, t] = np.where((t < lengths)[:, None], nxt, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        prev = _sum_out(model.step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where((t + 1 < lengths)[:, None], prev, 0.0)
    total = _sum_out(ahead[:, -1], 1)
    inside = np.arange(longest) < lengths[:, None]
    there = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
    np.subtract.at(there, (*np.nonzero(inside), tags[inside]), 1.0)
    emit = np.zeros_like(model.emit)
    for k in range(TEMPLATES):
        np.add.at(emit, ids[..., k][inside], there[inside])
    pairs = inside[:, 1:]
    joint = np.exp(
        ahead[:, :-1, :, None] + model.step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
    )[pairs].sum(axis=0)
    np.subtract.at(joint, (tags[:, :-1][pairs], tags[:, 1:][pairs]), 1.0)
    return emit / n, joint / n


def train(sequences: list[np.ndarray], tags: list[np.ndarray], steps: int = 400, rate: float = 0.1) -> Model:
    """Fit the weights to tagged sequences by at least ``steps`` adaptive gradient steps with a
    small L2 penalty.

    Without sequences the model tags nothing.
    """
    model = Model(np.zeros((WEIGHTS, TAGS)), np.zeros((TAGS, TAGS)))
    model.emit[:, OUTSIDE] = 0.1
    squares = [np.full_like(w, 1e-8) for w in (model.emit, model.step)]
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    parts = [order[at:at + 64] for at in range(0, len(order), 64)]
    for epoch in range(-(-steps // len(parts)) if parts else 0):
        for part in np.random.default_rng(epoch).permutation(len(parts)):
            ids, lengths = _padded([sequences[i] for i in parts[part]])
            known = np.zeros(ids.shape[:2], dtype=np.int64)
            for row, i in zip(known, parts[part]):
                row[: len(tags[i])] = tags[i]
            for weights, square, slope in zip((model.emit, model.step), squares, _gradient(model, ids, lengths, known)):
                slope += 1e-5 * weights
                square += slope * slope
                weights -= rate * slope / np.sqrt(square)
    return model
