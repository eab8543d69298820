"""A small gated recurrent language model in numpy.

The next word is predicted in two steps, first its class and then the word within the
class, so a prediction costs two short softmaxes.  Word ``w`` is number ``w % WIDTH`` of
class ``w // WIDTH``; one more class stands for all words outside the vocabulary.
Training runs over windows of fixed length: the state is carried from window to window,
the gradient is not.
"""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy

import numpy as np

WIDTH = 64
CLASSES = 64
VOCABULARY = WIDTH * CLASSES
OTHER = VOCABULARY  # any word outside the vocabulary
START = VOCABULARY + 1
STATE = 24
BLOCK = 2048  # words whose classes are predicted together, to stay in the processor's cache
LOW = -30.0  # log weight of places in the vocabulary that no word takes


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def log_shares(x: np.ndarray, places: np.ndarray, learn: bool) -> np.ndarray:
    """Log softmax of each row of ``x`` at one place.  With ``learn``, ``x`` then holds the
    gradient of their sum.  Rows are small numbers here, as biases begin as log shares, so
    none overflows."""
    at = np.arange(0, x.size, x.shape[1]) + places
    flat = x.reshape(-1)
    picked = flat[at]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], np.float32)
    if learn:
        x *= (-1 / total)[:, None]
        flat[at] += 1
    return picked - np.log(total)


class GatedModel:
    """Parameters by name; starts as the unigram model of ``counts`` (of the vocabulary's
    words) and ``other`` (all further tokens)."""

    def __init__(self, counts: np.ndarray, other: float, seed: int = 1):
        rng = np.random.default_rng(seed)
        full = np.zeros(VOCABULARY)
        full[:len(counts)] = counts
        full = full.reshape(CLASSES, WIDTH)
        masses = np.append(full.sum(axis=1), other)
        full /= np.maximum(masses[:-1, None], 1)
        masses /= masses.sum()
        with np.errstate(divide="ignore"):
            p = {"inputs": rng.normal(0, 0.1, (VOCABULARY + 2, 3 * STATE)),
                 "recurrent": rng.normal(0, STATE ** -0.5, (STATE, 3 * STATE)),
                 "to_class": np.zeros((STATE, CLASSES + 1)), "class_bias": np.maximum(np.log(masses), LOW),
                 "to_word": np.zeros((CLASSES, STATE, WIDTH)), "word_bias": np.maximum(np.log(full), LOW)}
        self.p = {k: v.astype(np.float32) for k, v in p.items()}

    def step(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one word per row, and what the backward pass needs."""
        given, own = self.p["inputs"][words], state @ self.p["recurrent"]
        gates, own = sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE]), own[:, 2 * STATE:]
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(given[:, 2 * STATE:] + reset * own)
        return new + keep * (state - new), (state, words, keep, reset, new, own)

    def log_chances(self, states: np.ndarray, words: np.ndarray, learn: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log of the probability of each word after each state.  With ``learn`` also
        adds the gradients of its sum there, and returns those of the states."""
        kinds = words // WIDTH
        order = np.argsort(kinds.astype("int16"), kind="stable")
        kinds, sorted_states = kinds[order], states[order]
        places = words[order] - kinds * WIDTH
        out = np.empty(len(words), states.dtype)
        back = np.empty_like(sorted_states) if learn is not None else None
        for at in range(0, len(words), BLOCK):
            own, rows = sorted_states[at:at + BLOCK], slice(at, at + BLOCK)
            pull = own @ self.p["to_class"]
            pull += self.p["class_bias"]
            out[rows] = log_shares(pull, kinds[rows], learn is not None)
            if learn is not None:
                back[rows] = pull @ self.p["to_class"].T
                learn["to_class"] += own.T @ pull
                learn["class_bias"] += pull.sum(axis=0)
        ends = np.searchsorted(kinds, np.arange(CLASSES + 1))
        for kind in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[kind], ends[kind + 1])
            own = sorted_states[rows]
            pull = own @ self.p["to_word"][kind]
            pull += self.p["word_bias"][kind]
            out[rows] += log_shares(pull, places[rows], learn is not None)
            if learn is not None:
                back[rows] += pull @ self.p["to_word"][kind].T
                learn["to_word"][kind] += own.T @ pull
                learn["word_bias"][kind] += pull.sum(axis=0)
        in_place, back_in_place = np.empty_like(out), None if back is None else np.empty_like(back)
        in_place[order] = out
        if back is not None:
            back_in_place[order] = back
        return in_place, back_in_place

    def score(self, texts: list[np.ndarray], together: int = 512) -> np.ndarray:
        """Natural log probability of each whole text, given as word numbers.  Texts of like
        length are read together, few enough at a time to stay in the processor's cache."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        out = np.empty(len(texts))
        for at in range(0, len(texts), together):
            part = order[at:at + together]
            out[part] = self._score([texts[i] for i in part])
        return out

    def _score(self, texts: list[np.ndarray], window: int = 8192) -> np.ndarray:
        """The same for texts in falling order of length: those still running are always
        the first rows."""
        lengths = np.array([len(t) for t in texts])
        words = np.concatenate(texts)
        starts = np.cumsum(lengths) - lengths
        running = np.searchsorted(-lengths, -np.arange(lengths[0]))  # texts longer than each position
        total = np.zeros(len(texts))
        state = np.zeros((len(texts), STATE), np.float32)
        last = np.full(len(texts), START)
        states, read, waiting = [], [], 0
        for at, n in enumerate(running):
            state, _ = self.step(state[:n], last[:n])
            last = words[starts[:n] + at]
            states.append(state)
            read.append(last)
            waiting += n
            if waiting >= window or at + 1 == len(running):
                found, _ = self.log_chances(np.concatenate(states), np.concatenate(read))
                total += np.bincount(np.concatenate([np.arange(len(r)) for r in read]), found, len(texts))
                states, read, waiting = [], [], 0
        return total

    def fit(self, batches: Iterable[list[np.ndarray]], rate: float = 0.01, length: int = 24) -> int:
        """Adam over windows of ``length`` words.  Each batch of texts is laid out in parallel
        lanes, in which every word is predicted once.  Returns the number of words."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        done = read = 0
        for texts in batches:
            stream = np.concatenate([np.concatenate([[START], t]) for t in texts])
            read += len(stream) - len(texts)
            lanes = min(max(16, len(stream) // 2048), 512, len(stream) // length + 1)
            width = -(-len(stream) // lanes)
            stream = np.append(stream, np.full(width * lanes + 1 - len(stream), START))
            # A lane ends with the first word of the next one, which only this lane predicts.
            rows = np.column_stack([stream[:-1].reshape(lanes, width), stream[width::width]])
            state = np.zeros((lanes, STATE), np.float32)
            for at in range(0, width, length):
                grads, state = self._window(state, rows[:, at:at + length + 1])
                done += 1
                scale = np.float32(np.sqrt(1 - 0.99 ** done))
                for k, g in grads.items():  # in place, as the parameters outweigh a window's words
                    first[k] *= 0.9
                    first[k] += 0.1 * g
                    second[k] *= 0.99
                    g *= g
                    g *= 0.01
                    second[k] += g
                    np.sqrt(second[k], out=g)
                    g += 1e-5 * scale
                    np.divide(first[k], g, out=g)
                    g *= rate * scale / (1 - 0.9 ** done)
                    self.p[k] += g
        return read

    def weights(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def with_weights(self, row: np.ndarray) -> GatedModel:
        """A copy of the model with the parameters in ``row``."""
        other = copy(self)
        parts = np.split(row.astype(np.float32), np.cumsum([v.size for v in self.p.values()])[:-1])
        other.p = {k: part.reshape(v.shape) for (k, v), part in zip(self.p.items(), parts)}
        return other

    def _window(self, state: np.ndarray, block: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log probability over one window, and the state after it."""
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        states, trace = [], []
        for words in block[:, :-1].T:
            state, kept = self.step(np.where((words == START)[:, None], np.float32(0), state), words)
            states.append(state)
            trace.append(kept)
        following = block[:, 1:].T
        real = (following != START).ravel()
        flat = np.concatenate(states)
        back = np.zeros_like(flat)
        back[real] = self.log_chances(flat[real], following.ravel()[real], grads)[1]
        back = back.reshape(len(trace), *state.shape)
        ahead = np.zeros_like(state)
        inputs = []
        for (before, words, keep, reset, new, own), here in zip(reversed(trace), back[::-1]):
            d = here + ahead
            d_new = d * (1 - keep) * (1 - new * new)
            d_own = np.concatenate([d * (before - new) * keep * (1 - keep), d_new * own * reset * (1 - reset), d_new], axis=1)
            inputs.append((words, d_own.copy()))
            d_own[:, 2 * STATE:] *= reset
            grads["recurrent"] += before.T @ d_own
            ahead = (d * keep + d_own @ self.p["recurrent"].T) * (words != START)[:, None]
        words = np.concatenate([w for w, _ in inputs])
        order = np.argsort(words, kind="stable")
        starts = np.flatnonzero(np.diff(words[order], prepend=-1))
        grads["inputs"][words[order][starts]] = np.add.reduceat(np.concatenate([d for _, d in inputs])[order], starts)
        share = 1 / max(1, int(real.sum()))
        for g in grads.values():
            g *= share
        return grads, state
