"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. Each word comes as a row of hashed features: the word
itself, and character groups at its start and end. Both inputs have learned
vectors of their own, side by side. A recurrent layer runs over the window in each
direction, attention weighs the words, and one logit comes out per window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 32
STRIDE = 16
BUCKETS = 1 << 18
#: Widths of the word vector, the character vector and one direction's state.
WORD_WIDTH, CHAR_WIDTH, STATE = 8, 8, 8
STARTS, ENDS = (3, 4, 5, 6), (3, 4)
FEATURES = 1 + len(STARTS) + len(ENDS)
MARKS = ".,!?;:\"'()[]{}*#%&$|<>-_/\\+=~@^`、。，．！？；：「」『』（）…·–—“”‘’«»¡¿"
#: Characters of which word_features reads every one.
MOST_CHARS = max(STARTS) + max(ENDS)
#: Parts of a longer word: anything with the marks around it, or marks alone.
PARTS = re.compile("[{0}]{{0,{1}}}[^{0}]+[{0}]{{0,{1}}}|[{0}]{{1,{1}}}".format(re.escape(MARKS), MOST_CHARS))
#: Scripts written without blanks: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def word_pieces(word: str) -> Iterator[str]:
    """A long word cut at marks, so that ``word_features`` reads every character of the pieces.

    A part of ordinary length stays whole and is followed by its middle; a longer one is
    cut after every MOST_CHARS characters.
    """
    for part in PARTS.findall(word):
        core = part.strip(MARKS)
        if len(core) > 2 * MOST_CHARS:
            yield from (core[i : i + MOST_CHARS] for i in range(0, len(core), MOST_CHARS))
        else:
            yield part
            if len(core) > MOST_CHARS:
                yield core[max(STARTS) : -max(ENDS)]


def cut(word: str) -> tuple[str, ...]:
    """The word, or its pieces if it is long."""
    return tuple(word_pieces(word)) if len(word) > MOST_CHARS else (word,)


def spaced(text: str) -> str:
    """The text in lower case, with its words set apart by blanks.

    In scripts without blanks every character is a word, so that a phrase reads the same
    wherever it stands.
    """
    text = text.lower()
    return text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)


def text_words(text: str) -> list[str]:
    """The lower-case words of a text, long ones in pieces."""
    return [piece for word in spaced(text).split() for piece in cut(word)]


def numbered_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``text_words`` of all texts as numbers from 1, the text that each is in, and the words in the order of their numbers.

    Every distinct word is cut into pieces only once.
    """
    split = pc.utf8_split_whitespace(pa.array(map(spaced, texts), pa.string()))
    owner, coded = pc.list_parent_indices(split).to_numpy(), split.flatten().dictionary_encode()
    words = coded.indices.to_numpy()
    numbers: dict[str, int] = defaultdict(count(1).__next__)
    pieces = [cut(word) if word else () for word in coded.dictionary.to_pylist()]  # blanks at either end leave an empty word
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(pieces)), np.int32, int(sizes.sum()))
    each = sizes[words]
    firsts = (np.cumsum(sizes) - sizes)[words] - (np.cumsum(each) - each)
    return flat[np.repeat(firsts, each) + np.arange(each.sum())], np.repeat(owner, each), list(numbers)


def _prefix_hashes(texts: list[str], widths: tuple[int, ...], salt: int) -> list[np.ndarray]:
    """For each width, a hash of that many first characters of every text; short texts count whole."""
    most = max(widths)
    chars = np.array([text[:most] for text in texts], f"U{most}").view(np.uint32).reshape(-1, most)
    found, out = np.full(len(texts), salt, np.uint64), []
    for i in range(most):
        mixed = (found ^ chars[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        found = np.where(chars[:, i] > 0, mixed ^ (mixed >> np.uint64(29)), found)
        if i + 1 in widths:
            out.append(found)
    return out


def word_features(words: list[str]) -> np.ndarray:
    """Buckets of lower-case words and of their first and last characters: (words, FEATURES).

    Bucket 0 stands for padding, 1 for rare features.
    """
    cores = [word.strip(MARKS) or word for word in words]
    whole = np.fromiter((crc32(core.encode()) for core in cores), np.uint64, len(cores))
    starts, ends = _prefix_hashes(cores, STARTS, 1), _prefix_hashes([core[: -max(ENDS) - 1 : -1] for core in cores], ENDS, 2)
    return (np.stack([whole, *starts, *ends], axis=1) % np.uint64(BUCKETS - 2) + np.uint64(2)).astype(np.int32)


def window_starts(n_words: int, stride: int = STRIDE) -> range:
    """Starts of windows that cover all words, each overlapping the one before."""
    return range(0, max(n_words - WINDOW + stride, 1), stride)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNetwork:
    """Parameters, scores, and gradient steps (AdaGrad)."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        width = WORD_WIDTH + CHAR_WIDTH

        def normal(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.vectors = normal(BUCKETS, WORD_WIDTH, scale=0.01)
        self.vectors[0] = 0
        self.layers = {
            "input": normal(2, width, 3 * STATE, scale=width**-0.5),
            "state": normal(2, STATE, 3 * STATE, scale=STATE**-0.5),
            "shift": np.zeros((2, 3 * STATE), np.float32),
            "attention": normal(2 * STATE, scale=0.1),
            "out": normal(2 * STATE, scale=0.3),
            "bias": np.zeros(1, np.float32),
        }
        self.squares = {name: np.full_like(x, 1e-3) for name, x in self.layers.items()}
        self.vector_squares = np.full(BUCKETS, 1e-3, np.float32)

    def word_inputs(self, features: np.ndarray) -> np.ndarray:
        """Vectors of words from their features (…, FEATURES): the word's own beside the mean of its character groups."""
        found = self.vectors[features]
        return np.concatenate([found[..., 0, :], found[..., 1:, :].mean(axis=-2)], axis=-1)

    def projected(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions: (words, 2, 3 * STATE)."""
        return self._gates(self.word_inputs(features))

    def _gates(self, inputs: np.ndarray) -> np.ndarray:
        """Inputs (…, width) times the weights of both directions, as one matrix product: (…, 2, 3 * STATE)."""
        weights = np.concatenate(list(self.layers["input"]), axis=1)
        out = inputs.reshape(-1, len(weights)) @ weights
        return out.reshape(*inputs.shape[:-1], 2, 3 * STATE) + self.layers["shift"]

    def _run(self, gates, n: int, keep: list | None = None) -> np.ndarray:
        """States (n, WINDOW, 2 * STATE); ``gates(t, d)`` gives the input of word t for direction d.

        Inside, windows lie along the last axis, so that each operation runs over long rows.
        """
        states = np.empty((WINDOW, 2 * STATE, n), np.float32)
        for d in (0, 1):
            state, weights = np.zeros((STATE, n), np.float32), np.ascontiguousarray(self.layers["state"][d].T)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                x, h = np.ascontiguousarray(gates(t, d).T), weights @ state
                both = logistic(x[: 2 * STATE] + h[: 2 * STATE])
                reset, update = both[:STATE], both[STATE:]
                new = np.tanh(x[2 * STATE :] + reset * h[2 * STATE :])
                if keep is not None:
                    keep.append((d, t, *(np.ascontiguousarray(part.T) for part in (state, reset, update, new, h[2 * STATE :]))))
                state = new + update * (state - new)
                states[t, d * STATE : (d + 1) * STATE] = state
        return np.ascontiguousarray(states.transpose(2, 0, 1))

    def _pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, attention weights and pooled states; ``real`` is False for padding."""
        weights = np.where(real, states @ self.layers["attention"], np.float32(-1e9))
        weights = np.exp(weights - weights.max(axis=1, keepdims=True))
        weights /= weights.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nts->ns", weights, states)
        return pooled @ self.layers["out"] + self.layers["bias"], weights, pooled

    def logits(self, projected: np.ndarray, windows: np.ndarray, block: int = 2048) -> np.ndarray:
        """A logit per window of word numbers, which point into ``projected``; number 0 is padding."""
        out, rows = [np.zeros(0, np.float32)], np.ascontiguousarray(projected.transpose(1, 0, 2))
        for i in range(0, len(windows), block):
            own = windows[i : i + block]
            out.append(self._pool(self._run(lambda t, d: rows[d].take(own[:, t], axis=0), len(own)), own > 0)[0])
        return np.concatenate(out)

    def step(self, features: np.ndarray, labels: np.ndarray, rate: float = 0.05) -> None:
        """One gradient step on the log loss of windows (n, WINDOW, FEATURES)."""
        n = len(features)
        inputs = self.word_inputs(features)
        gates = self._gates(inputs)
        kept: list = []
        states = self._run(lambda t, d: gates[:, t, d], n, kept)
        logits, weights, pooled = self._pool(states, features[..., 0] > 0)
        slope = (logistic(logits) - labels).astype(np.float32) / n
        layers = self.layers
        to_pool = slope[:, None] * layers["out"]
        to_weights = weights * (np.einsum("nts,ns->nt", states, to_pool) - np.einsum("ns,ns->n", pooled, to_pool)[:, None])
        to_states = weights[..., None] * to_pool[:, None] + to_weights[..., None] * layers["attention"]
        slopes = {name: np.zeros_like(x) for name, x in layers.items()}
        slopes["out"], slopes["bias"] = slope @ pooled, slope.sum(keepdims=True)
        slopes["attention"] = np.einsum("nt,nts->s", to_weights, states)
        to_gates = np.empty_like(gates)
        back = [np.zeros((n, STATE), np.float32), np.zeros((n, STATE), np.float32)]
        for d, t, before, reset, update, new, h in reversed(kept):
            g = back[d] + to_states[:, t, d * STATE : (d + 1) * STATE]
            to_new = g * (1 - update) * (1 - new**2)
            to_reset = to_new * h * reset * (1 - reset)
            to_update = g * (before - new) * update * (1 - update)
            to_h = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
            slopes["state"][d] += before.T @ to_h
            back[d] = g * update + to_h @ layers["state"][d].T
            to_gates[:, t, d] = np.concatenate([to_reset, to_update, to_new], axis=1)
        flat = to_gates.reshape(n * WINDOW, -1)
        both = inputs.reshape(n * WINDOW, -1).T @ flat
        slopes["input"] = np.stack(np.split(both, 2, axis=1))
        slopes["shift"] = to_gates.sum(axis=(0, 1))
        to_inputs = (flat @ np.concatenate(list(layers["input"]), axis=1).T).reshape(inputs.shape)
        for name, gradient in slopes.items():
            self.squares[name] += gradient**2
            layers[name] -= rate * gradient / np.sqrt(self.squares[name])
        self._move_vectors(features, to_inputs, rate)

    def _move_vectors(self, features: np.ndarray, to_inputs: np.ndarray, rate: float) -> None:
        per_feature = np.repeat(to_inputs[..., None, WORD_WIDTH:] / (FEATURES - 1), FEATURES, axis=-2)
        per_feature[..., 0, :] = to_inputs[..., :WORD_WIDTH]
        order = np.argsort(features, axis=None)
        ranked = features.ravel()[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        own = ranked[starts]
        gradient = np.add.reduceat(per_feature.reshape(-1, WORD_WIDTH)[order], starts, axis=0)
        gradient[own == 0] = 0
        self.vector_squares[own] += (gradient**2).mean(axis=1)
        self.vectors[own] -= rate * gradient / np.sqrt(self.vector_squares[own])[:, None]
