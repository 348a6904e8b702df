"""Keyed pseudorandom permutations of 0 .. size - 1 that need no lookup table or sort."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.llm.arrays import mix64

_FEISTEL_ROUNDS = 8
_SWAP_ROUNDS = 40


def feistel(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Permute `indices` using a Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network's domain is `size` rounded up to a power of four. Out-of-range results are permuted
    again until they are in range, which takes fewer than four iterations on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    seed = mix64(np.array([key % (1 << 64)], np.uint64))
    round_keys = mix64(seed + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64))
    positions = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)


def swap_or_not(index: Column, size: Column, key: Column) -> Column:
    """Permute `index` using the swap-or-not shuffle (Hoang et al., 2012).

    The number of rounds is fixed for any domain size, so this can be a plain column expression.
    """

    def apply_round(position: Column, round_number: Column) -> Column:
        round_key = xxhash64(key, round_number)
        partner = pmod(pmod(round_key, size) - position, size)
        should_swap = xxhash64(round_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), apply_round
    )
