"""Deterministic, hash-based random numbers that depend only on their keys, not on where or when a task runs."""

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash64(*keys: np.ndarray | int) -> np.ndarray:
    """Combine integer keys into 64-bit hashes. Arrays are broadcast against each other."""
    hashes = np.zeros(1, np.uint64)
    for key in keys:
        hashes = splitmix64_mix(
            hashes
            + (np.atleast_1d(key).astype(np.uint64) + np.uint64(1)) * _GOLDEN_GAMMA
        )
    return hashes


def hash_to_uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Map the ``hash64`` of the keys to uniform floats in [0, 1)."""
    return (hash64(*keys) >> np.uint64(11)) / float(1 << 53)
