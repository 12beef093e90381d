"""Dense ranking and factorization of arrays within a task. Sorting plain integers is much faster than an argsort."""

from collections.abc import Sequence

import numpy as np

# Fibonacci hashing: multiplying by the golden ratio as a 64-bit fraction spreads integers evenly over the upper bits.
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


def rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative 64-bit `keys`, their first indices and each key's dense rank."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_index=True, return_inverse=True)
    sorted_keys = keys << index_bits
    sorted_keys |= np.arange(len(keys))
    sorted_keys.sort()
    sort_indices = sorted_keys & ((1 << index_bits) - 1)
    sorted_keys >>= index_bits
    is_group_start = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_group_start[1:])
    ranks = np.empty(len(keys), np.int32)
    group_starts = np.flatnonzero(is_group_start)
    ranks[sort_indices] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return sorted_keys[group_starts], sort_indices[group_starts], ranks


def extend_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with one more 64-bit integer. The empty sequence hashes to 0."""
    mixed = values.view(np.uint64) + (hashes ^ hashes >> 32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def factorize_rows(columns: Sequence[np.ndarray], hash_bits: int = 63) -> np.ndarray:
    """Encode each row of 64-bit integers as a small integer. Rows share a code if and only if they are equal.

    Rows are ranked by hash. The few collisions, which differ from the first row with their hash, are ranked by value.
    """
    hashes = 0
    for column in columns:
        hashes = extend_hashes(hashes, column)
    hashes >>= 64 - min(hash_bits, 63 - len(hashes).bit_length())
    _, first_indices, codes = rank(hashes.view(np.int64))
    first_row = first_indices.astype(np.int32)[codes]
    collisions = np.flatnonzero(
        np.logical_or.reduce([column[first_row] != column for column in columns])
    )
    _, collision_codes = np.unique(
        np.column_stack([column[collisions] for column in columns]),
        axis=0,
        return_inverse=True,
    )
    codes[collisions] = len(first_indices) + collision_codes.ravel()
    return codes
