"""Vectorized word and word-sequence hashes of a whole Arrow batch of texts.

A word is a run of bytes other than ASCII white space (space and the control
characters 9 to 13). All functions work on the UTF-8 buffer of the batch, so
their cost per text is small and no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Base of the hash over the bytes of a word; odd, so that it has an inverse.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Base of the hash over the words of a sequence.
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the byte base and of its inverse."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets at which each text starts and
    the last one ends. A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``, ``hash`` is one
    64-bit value per word, and the words of text i are those from
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.offsets = text_buffer(texts)
        gap = np.ones(len(self.data) + 1, bool)
        gap[:-1] = _SPACES[self.data]
        begins = ~gap[:-1]
        begins[1:] &= gap[:-2]
        bounds = self.offsets[1:-1]
        bounds = bounds[bounds < len(self.data)]
        begins[bounds] = ~gap[bounds]  # a text starts a new word
        self.start = np.flatnonzero(begins)
        ends = ~gap[:-1] & gap[1:]
        inner = bounds[bounds > 0] - 1
        ends[inner] = ~gap[inner]
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        up, down = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[fold_case][self.data] * up[: len(self.data)], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * down[self.start])

    def sequences(self, n: int) -> np.ndarray:
        """Hash of the n words that start at each word; the last n - 1 of the
        batch are left out, and the caller drops those that cross texts."""
        count = max(0, len(self.hash) - n + 1)
        out = np.zeros(count, np.uint64)
        for i in range(n):
            out = out * _WORD_BASE + self.hash[i : i + count]
        return mix(out)


def slices(texts: pa.Array, most_bytes: int = 1 << 19):
    """Cut a batch into runs of texts of about ``most_bytes``, so that the work
    arrays of a run, some 40 times as large, stay small; a longer single text is
    a run of its own."""
    _, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def shingle_sets(texts: pa.Array, n: int = 5, fold_case: bool = True) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-word sequences of each text. A text with
    fewer words has one, its whole sequence; one without words has none."""
    words = Words(texts, fold_case)
    hashes = words.sequences(n)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            sets.append(np.unique(hashes[a : b - n + 1]))
        else:
            whole = np.full(int(b > a), b - a, np.uint64)
            for i in range(a, b):
                whole = mix(whole * _WORD_BASE + words.hash[i])
            sets.append(whole)
    return sets
