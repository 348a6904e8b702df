"""Weighted shingles, probability Jaccard similarity and ProbMinHash (Ertl, 2020)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices, concat_ranges
from orderloom.llm.words import Bags, Words, window_hashes

_REGISTER_BITS = 24


class Shingles(NamedTuple):
    """Distinct shingle hashes in ascending order, with their weights, for each text in a chunk."""

    bounds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build lowercase shingles of `shingle_size` words, or one of all words for a shorter text.

        Each shingle has weight 1 + log(count), so that one repeated line cannot dominate a text.
        """
        words = Words(pc.utf8_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, shingle_size)
        for length in range(1, shingle_size):
            starts = words.bounds[:-1][words.counts == length]
            short_text_hashes = word_hashes[
                concat_ranges(starts, np.full(len(starts), length))
            ]
            shingle_hashes[starts] = window_hashes(short_text_hashes, length)[::length]
        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        bags = Bags.of(
            shingle_hashes[concat_ranges(words.bounds[:-1], shingle_counts)],
            shingle_counts,
        )
        return cls(bags.bounds, bags.elements, 1 + np.log(bags.counts))

    def texts(self, start: int, end: int) -> "Shingles":
        offsets = self.bounds[start : end + 1]
        span = slice(offsets[0], offsets[-1])
        return Shingles(offsets - offsets[0], self.hashes[span], self.weights[span])


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the earliest-arriving shingle in each register.

    Each shingle is a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. Both are seeded by the shingle's hash, so the chance that two texts match in a
    register equals their probability Jaccard similarity. Sampling stops for a shingle once all of
    its text's registers hold an earlier arrival, which in long texts nearly always takes one draw.
    """
    num_texts = len(shingles.bounds) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_indices = parent_indices(np.diff(shingles.bounds))
    seeds = mix64(shingles.hashes)
    rates = shingles.weights
    last_times, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        bits = mix64(seeds + GOLDEN_GAMMA * draw_indices[:, None])
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2.0 ** (
            64 - _REGISTER_BITS
        )
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        register_indices = (
            bits & ((1 << _REGISTER_BITS) - 1)
        ) * num_registers >> _REGISTER_BITS
        flat_indices = text_indices * num_registers + register_indices.view(np.int64)

        np.minimum.at(min_times, flat_indices.ravel(), times.ravel())
        is_earliest = times == min_times[flat_indices]
        signatures[flat_indices[is_earliest]] = np.broadcast_to(
            seeds, flat_indices.shape
        )[is_earliest]

        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        seeds = seeds[active]
        rates = rates[active]
        last_times = times[-1, active]
        num_draws += len(draw_indices)
    return signatures.reshape(num_texts, num_registers)


def compute_bitmaps(shingles: Shingles, num_bits: int) -> np.ndarray:
    """Hash each text's shingles into a bitmap, packed into 64-bit integers.

    Each bit set for one text but not another implies an unshared shingle with weight at least 1.
    """
    bits = np.zeros((len(shingles.bounds) - 1, num_bits), bool)
    bits[parent_indices(np.diff(shingles.bounds)), shingles.hashes % num_bits] = True
    return np.packbits(bits, axis=1).view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the probability Jaccard similarity of two individual texts.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). With shingles
    sorted by x / y, the maximum is the second term for j < i and the first for j >= i.
    """
    _, *shared_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.weights[shared_indices[0]]
    y = right.weights[shared_indices[1]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = left.weights.sum() - np.cumsum(x) + x
    y_prefix_sums = right.weights.sum() - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))
