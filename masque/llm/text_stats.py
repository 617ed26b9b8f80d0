"""Counts over the words of one text, vectorised over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _factors(n: int) -> np.ndarray:
    """Odd 64-bit factors, one for each position in a word."""
    x = (np.arange(1, n + 1, dtype=np.uint64)) * _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    return (x ^ (x >> np.uint64(27))) * _MIX[2] | np.uint64(1)


_FIRST = _factors(256)


def word_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    if not len(edges):
        return np.zeros(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    begins = np.cumsum(lengths) - lengths
    at = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
    factors = _FIRST if lengths.max() <= len(_FIRST) else _factors(int(lengths.max()))
    return np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * factors[at], begins)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of three words which the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    windows = hashes[:-2] * _MIX[0] + hashes[1:-1] * _MIX[1] + hashes[2:] * _MIX[2]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[k: len(again) + k] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measures(text: str) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The counts, the text's bytes and its words' hashes."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = ~_SPACE[data]
    hashes = word_hashes(data, inside)
    return {
        "n_words": len(hashes), "word_chars": int((inside & (data & 0xC0 != 0x80)).sum()),
        "n_symbols": int(_SYMBOL[data].sum()), "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(hashes),
    }, data, hashes
