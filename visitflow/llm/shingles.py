"""Word shingles of whole texts as 64-bit hashes, vectorised over many texts.

Words are the runs of bytes other than ASCII white space after lower-casing
A-Z, so UTF-8 text needs no decoding. Arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are hashed in groups of about this many bytes, which bounds the memory
# of the intermediate arrays; a longer text forms a group of its own.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, for exponents 0 to n."""
    global _powers
    if _powers.shape[1] <= n:
        table = np.empty((2, n + 1), dtype=np.uint64)
        table[:, 0] = 1
        table[0, 1:] = _BASE
        table[1, 1:] = _BASE_INVERSE
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    joined = b"\n".join(texts).lower() + b"\n"
    raw = np.frombuffer(joined, dtype=np.uint8)
    space = _IS_SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[0::2], edge[1::2]
    power = _powers_up_to(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(raw * power[0, : len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * power[1, start] + (end - start).astype(np.uint64))
    text_end = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(start, text_end), prepend=0)


def grouped(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about GROUP_BYTES each."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > GROUP_BYTES:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and their number per text.

    A text with fewer than ``width`` words, but at least one, has its whole
    word sequence as its only shingle; one without words has none.
    """
    words, n_words = word_hashes(texts)
    first = np.concatenate([[0], np.cumsum(n_words)])
    n_all = len(words)
    rolled = np.zeros(max(0, n_all - width + 1), dtype=np.uint64)
    for j in range(width if len(rolled) else 0):
        rolled = rolled * _NEXT_WORD + words[j : j + len(rolled)]
    rolled = mix(rolled)
    parts = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            parts.append(own[keep])
        elif b > a:
            value = np.zeros(1, dtype=np.uint64)
            for word in words[a:b]:
                value = value * _NEXT_WORD + word
            parts.append(mix(value + np.uint64(b - a)))
        else:
            parts.append(words[:0])
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else words[:0]), sizes
