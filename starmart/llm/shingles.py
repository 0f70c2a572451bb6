"""Hashed word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any stretch of ``values`` through ``stretch``."""
    up, _ = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return sums


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the values from ``start`` to ``end``, equal for equal stretches wherever they lie."""
    _, down = powers(len(sums))
    return mixed((sums[end] - sums[start]) * down[start])


def shingle_sets(texts: list[str], words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are what ASCII white space separates.  A text with fewer words is one
    run; a text without words has none.
    """
    bodies = [t.encode("utf-8", "replace") for t in texts]
    flat = np.frombuffer(b" ".join(bodies) + b" ", np.uint8)
    space = (flat == 32) | ((flat >= 9) & (flat <= 13))
    edge = np.diff(space.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    word = stretch(prefix_hashes(flat), starts, ends)
    run = word[: max(0, len(word) - words + 1)].copy()
    for k in range(1, words):
        run = run * np.uint64(_BASE) + word[k : k + len(run)]
    run = mixed(run)
    limits = np.searchsorted(starts, np.cumsum([0] + [len(b) + 1 for b in bodies]))
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        if b - a >= words:
            found = np.sort(run[a : b - words + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = short * np.uint64(_BASE) + word[k]
            yield mixed(short)
        else:
            yield np.zeros(0, np.uint64)
