"""Sets of hashed word shingles for whole batches of texts, made with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_random = np.random.default_rng(20240304)
_BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown as texts need them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            cls.up = _powers(_BASE, size)
            cls.down = _powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (case of A-Z ignored), and where each document's words start."""
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    before = np.empty(size, bool)
    before[0], before[1:] = False, word[:-1]
    edges = offsets[(offsets > 0) & (offsets < size)]
    before[edges] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty(size, bool)
    after[-1], after[:-1] = False, word[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    up, down = _Powers.upto(size)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:size], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and where each document's start.

    A document of fewer than ``SHINGLE_WORDS`` words has its whole sequence as
    one shingle; one without words has none.
    """
    words, first = word_hashes(data, offsets)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    windows = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        windows += words[place:place + count] * _PLACES[place]
    windows = mixed(windows)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            short = (words[start:end] * _PLACES[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            sets.append(mixed(np.array([short])))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([0, *map(len, sets)])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


_RAW_VALUES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, as far as they go."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RAW_VALUES[data] * up[:len(data)], out=total[1:])
    return mixed((total[size:] - total[:-size]) * down[:len(data) - size + 1])
