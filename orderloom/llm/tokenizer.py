"""Byte-level BPE tokenizer that uses a public merge ranks file and encodes distinct words once."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from orderloom.llm.arrays import (
    as_binaries,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex applied before BPE merges, as published with the ranks files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe as a delimiter: `encode` always splits inside this string, so no segment can contain it.
_SEPARATOR = "< >"


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer whose ranks are serialized with tasks, so executors need no ranks file."""

    name: str
    rank_lines: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file, defaulting to `DEFAULT_RANKS_FILE` in `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE)
        )
        return cls(file.name, file.read_bytes())

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text token id, one above the highest rank. Input text never encodes to it."""
        return 1 + max(
            int(line.rpartition(b" ")[2]) for line in self.rank_lines.splitlines()
        )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = (line.rpartition(b" ") for line in self.rank_lines.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        special_tokens = {_SEPARATOR: self.end_of_text}
        return tiktoken.Encoding(
            self.name,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with `end_of_text` after each text, and the per-text offsets.

        `PRETOKENIZE_PATTERN` always splits before a space adjacent to a visible character, so
        pre-splitting there does not change the ids. The resulting segments are mostly repeated
        words, which are deduplicated before encoding.
        """
        data, text_offsets = to_byte_buffer(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = as_binaries(data, segment_offsets).dictionary_encode()

        distinct_text = _SEPARATOR.join(
            [*segments.dictionary.cast(pa.string()).to_numpy(False), ""]
        )
        encoded = self._encoding.encode_to_numpy(distinct_text, allowed_special="all")
        ends = np.flatnonzero(encoded == self.end_of_text)
        dict_indices = segments.indices.to_numpy()
        lengths = (np.diff(ends, prepend=-1) - 1)[dict_indices]
        ids = encoded.astype(self.id_type)[
            concat_ranges(ends[dict_indices] - lengths, lengths)
        ]

        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        return np.insert(ids, offsets[1:], self.end_of_text), offsets + np.arange(
            len(offsets)
        )
