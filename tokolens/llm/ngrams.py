"""Hashed character n-gram features, and a linear classifier over them that is small enough to ship to every task."""

from __future__ import annotations

import numpy as np


def byte_trigrams(text: str, size: int) -> np.ndarray:
    """Counts of the text's byte trigrams (lower case, a space at either end) in ``size`` hash buckets."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(size, np.float32)
    codes = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA6B)) ^ (data[2:] * np.uint32(0xC2B2AE35))
    codes ^= codes >> np.uint32(15)
    return np.bincount(codes % np.uint32(size), minlength=size).astype(np.float32)


def unit_rows(counts: np.ndarray) -> np.ndarray:
    """Square roots of counts, scaled to unit length, so that long and short texts weigh the same."""
    roots = np.sqrt(counts)
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


def minimise(gradient, shape: tuple[int, ...], steps: int = 300, rate: float = 0.3) -> np.ndarray:
    """Weights after ``steps`` of Adam from zero. ``gradient`` maps weights to their gradient."""
    weights = np.zeros(shape, np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights
