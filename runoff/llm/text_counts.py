"""Counts over the words and lines of a text that quality rules use."""

from __future__ import annotations

import numpy as np

SYMBOLS, SPACES, WINDOW = "#*$%&|<>", " \t\n\v\f\r", 8
#: An odd multiplier for hashing windows of words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words in UTF-8; bytes are split at the six ASCII white spaces only."""
    return text.encode().split()


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of 8 words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * FACTOR + ids[i : i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[again] += 1
    starts[again + WINDOW] -= 1
    return int((np.cumsum(starts) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )
