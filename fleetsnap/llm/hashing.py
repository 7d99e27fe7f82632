"""Vectorized hashing of words and sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def compute_fingerprints(items: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each slice of ``data`` as a row of two integers. Collisions are negligible."""
    slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, slices)), np.int64
    ).reshape(-1, 2)


def _mix_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(31)
    mixed += second
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _reduce_windows(
    values: np.ndarray, window_size: int, combine_fn: Callable
) -> np.ndarray:
    """Reduce every sliding window in O(log ``window_size``) steps, each combining two shorter windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine_fn(values[:-step], values[step:])
        current_size += step
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    return _reduce_windows(
        values.astype(np.uint64) + GOLDEN_RATIO_64, window_size, _mix_hashes
    )


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    return _reduce_windows(values, window_size, np.minimum)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
