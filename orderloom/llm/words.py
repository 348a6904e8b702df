"""Split a chunk of texts into words, stored as flat arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    to_byte_buffer,
    mix64,
    parent_indices,
    pad_bytes,
    concat_ranges,
    read_bytes,
    find_runs,
    slices,
)
from orderloom.llm.batches import CHUNK_ROW_BITS

_SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool = False) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Byte translation tables that map separators to spaces. NON_SPACE splits on ASCII whitespace;
# ALPHANUMERIC keeps runs of digits, letters and non-ASCII bytes, and lowercases A-Z.
NON_SPACE = _build_translation_table(string.whitespace)
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


class Words:
    """The words of a chunk of texts, indexed consecutively across texts.

    `data` holds each word followed by one space, with word i starting at `offsets[i]`. Text t has
    `counts[t]` words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, kind: bytes = NON_SPACE) -> None:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        raw, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts, empty, space)
        )
        normalized = np.frombuffer(raw.tobytes().translate(kind), np.uint8)
        in_word = normalized != _SPACE
        is_word_end = np.zeros_like(in_word)
        np.greater(in_word[:-1], in_word[1:], out=is_word_end[1:])

        self.data = pad_bytes(normalized[in_word | is_word_end])
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])
        self.counts = np.add.reduceat(
            is_word_end, text_offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        self.bounds = lengths_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = mix64(read_bytes(self.data, starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = read_bytes(
            self.data,
            starts[word_idx] + block_offsets,
            lengths[word_idx] - block_offsets,
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(blocks) + block_offsets.view(np.uint64))
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's `width`-word n-grams, and the count per text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), ngram_counts

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the word ranges `[starts, ends)` as binary values, with a space after each word."""
        return slices(self.data, self.offsets[starts], self.offsets[ends])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word n-gram starting at each word; `Words.windows` gives the valid indices."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-step] += hashes[step:]
    return mix64(combined)


class Bags(NamedTuple):
    """One multiset per text in a chunk: its sorted, distinct `elements` and their counts."""

    bounds: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    @staticmethod
    def shortened(hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to leave room for a text index, so one sort covers the whole chunk."""
        return hashes >> CHUNK_ROW_BITS

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> "Bags":
        hash_bits = 64 - CHUNK_ROW_BITS
        keys = np.sort(
            parent_indices(lengths).view(np.uint64) << hash_bits | cls.shortened(hashes)
        )
        run_starts, counts = find_runs(keys)
        offsets = np.searchsorted(run_starts, lengths_to_offsets(lengths))
        return cls(offsets, keys[run_starts] & ((1 << hash_bits) - 1), counts)
