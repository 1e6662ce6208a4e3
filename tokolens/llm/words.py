"""Hashes of words and of runs of words, for finding passages that documents share."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# A random number for each byte; none for white space, which ends a word.
_BYTE = np.where(_SPACE, 0, np.random.default_rng(0).integers(1, 2**63, 256)).astype(np.uint64)


def texts_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts, and where each text's words begin (and the last ones end).

    Words are split at ASCII white space, with ASCII letters in lower case.
    """
    encoded = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    letters = ~_SPACE[data]
    starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    starts = np.concatenate([np.flatnonzero(letters[:1]), starts])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    data, starts = data[starts[0] :], starts - starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _FACTOR, np.uint64))
    return np.add.reduceat(_BYTE[data] * powers[place], starts), bounds


def word_hashes(text: str | None) -> np.ndarray:
    return texts_words([text])[0]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A well-mixed hash for every run of ``length`` words; none when there are fewer words."""
    count = max(0, len(words) - length + 1)
    found = np.zeros(count, np.uint64)
    for i in range(length if count else 0):
        found = found * np.uint64(_FACTOR) + words[i : i + count]
    return mixed(found)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """The values' images under one of many hash functions, chosen by ``seed``."""
    values = (values ^ np.uint64(seed * 0xD6E8FEB86659FD93 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(29))


def window_minima(values: np.ndarray, width: int, starts: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Positions that hold the smallest hash (the first, in a tie) of some ``width`` hashes in a row.

    ``starts`` picks the first positions of the rows that count; by default all do.
    """
    count = len(values)
    if count < width:
        return np.empty(0, np.int64)
    bits = np.uint64(count.bit_length())  # the lowest bits make way for the position
    placed = (values >> bits << bits) | np.arange(count, dtype=np.uint64)
    blocks = np.concatenate([placed, np.full(-count % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(to_come[: count - width + 1], so_far[width - 1 : count])
    at = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at[np.diff(at, prepend=-1) != 0]
