"""Hashed word shingles of whole texts, in NumPy."""

from __future__ import annotations

import numpy as np

WORDS = 5
CHUNK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240101)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def hash_words(raw: bytes) -> np.ndarray:
    """One 64-bit hash for each run of bytes between ASCII white space."""
    b = np.frombuffer(raw, np.uint8)
    word = np.concatenate(([False], ~_SPACE[b], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_BYTE[b] * _power("up", _BASE, len(b)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(b) + 1)[starts])


def hash_long(raw: bytes) -> np.ndarray:
    """:func:`hash_words` of a text of any length, in pieces cut at white space, so memory stays bounded by the longest word."""
    if len(raw) <= CHUNK:
        return hash_words(raw)
    parts, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + CHUNK)
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        parts.append(hash_words(raw[at:end]))
        at = end
    return np.concatenate(parts)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word; words are separated by ASCII white space and A-Z counts as a-z."""
    return hash_long((text or "").encode("utf-8", "replace").lower())


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, in order; a shorter text is one shingle, a text without words has none."""
    n = min(len(words), WORDS)
    if not n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes(text)))
