"""Vectorised hashing and pseudorandom permutations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_FEISTEL_ROUNDS = 6


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def permute(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(size)`` without materialising it.

    A Feistel network permutes a domain rounded up to a power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.random.SeedSequence(list(seed)).generate_state(
        _FEISTEL_ROUNDS, np.uint64
    )
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for key in round_keys:
            left, right = right, left ^ mix64(right + key) & mask
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)
