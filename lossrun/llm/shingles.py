"""Vectorised word and word-shingle hashes over UTF-8 texts.

A word is a run of bytes other than the six ASCII white-space characters; A-Z
count as a-z unless a caller keeps case apart.  A word's hash is a polynomial over random 64-bit byte codes,
taken from one running sum per block of text, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_UP = _powers(_BASE, 2 * BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK_BYTES)


def _words(data: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of one block; ``fold`` makes A-Z equal to a-z."""
    global _UP, _DOWN
    if len(data) >= len(_UP):  # a single word longer than a block
        _UP, _DOWN = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * _UP[: len(data)], out=total[1:])
    return start, mix((total[end] - total[start]) * _DOWN[start])


def located_words(text: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word of one text, in order."""
    if len(text) <= BLOCK_BYTES:
        return _words(np.frombuffer(text, np.uint8), fold)
    data, parts, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not (gaps := np.flatnonzero(_SPACE[data[end : end + BLOCK_BYTES]])).size:
            end = min(end + BLOCK_BYTES, len(data))
        end = end + int(gaps[0]) if end < len(data) else end
        start, words = _words(data[at:end], fold)
        parts.append((start + at, words))
        at = end
    return np.concatenate([s for s, _ in parts]), np.concatenate([w for _, w in parts])


def iter_word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Word hashes of each text, in order; short texts are hashed together."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) + 1 <= BLOCK_BYTES):
            size += len(texts[end]) + 1
            end += 1
        if end == at + 1:
            yield located_words(texts[at])[1]
        else:
            start, words = _words(np.frombuffer(b"\n".join(texts[at:end]), np.uint8))
            first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts[at:end]])))
            cut = np.searchsorted(start, first)
            for i in range(end - at):
                yield words[cut[i] : cut[i + 1]]
        at = end


def shingle_hashes(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in order; fewer words count as one run, none as no run."""
    n = min(n, len(words))
    if not n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i : len(words) - n + 1 + i]
    return mix(out + np.uint64(n))
