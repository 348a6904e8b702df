"""Building blocks of a partitioned suffix tree: the top tree of prefixes and its subtrees.

Suffixes start at word boundaries and are truncated to a fixed number of words, the tree's depth.
Partitioning follows Mansour et al. (2011); top-down construction follows Giegerich et al. (2003).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    as_binaries,
    to_byte_buffer,
    mix64,
    parent_indices,
    concat_ranges,
    read_bytes,
    find_runs,
)


def extend_prefix_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each prefix hash by one word. The empty prefix hashes to 0."""
    return mix64(prefix_hashes.view(np.uint64) + word_hashes).view(np.int64)


@dataclass(frozen=True)
class PrefixPartitioner:
    """Maps each suffix to its shortest prefix of at least `shortest` words that is not hot.

    `crowded` holds the hashes of the hot prefixes.
    """

    depth: int
    shortest: int
    crowded: pd.Index

    def prefixes(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of suffixes still hot at full depth."""
        prefix_hashes = np.zeros(len(starts), np.int64)
        for length in range(self.shortest):
            prefix_hashes = extend_prefix_hashes(
                prefix_hashes, word_hashes[starts + length]
            )
        hot_indices = np.flatnonzero(self.crowded.get_indexer(prefix_hashes) >= 0)
        for length in range(self.shortest, self.depth):
            extended = extend_prefix_hashes(
                prefix_hashes[hot_indices], word_hashes[starts[hot_indices] + length]
            )
            prefix_hashes[hot_indices] = extended
            hot_indices = hot_indices[self.crowded.get_indexer(extended) >= 0]
        return prefix_hashes, hot_indices


def min_doc_id_per_node(labels: pa.ChunkedArray, doc_ids: np.ndarray) -> np.ndarray:
    """For each suffix, return the minimum document id among the leaves of its full-depth node.

    `labels` holds each suffix's bytes up to that depth and must be prefix-free. The subtree is
    built top-down, one level at a time, by sorting each node's leaves on their next bytes. A node
    whose leaves all belong to one document is pruned, as it cannot contain a cross-document repeat.
    """
    data, offsets = to_byte_buffer(
        pa.concat_arrays([*labels.chunks, pa.array([bytes(16)], labels.type)])
    )
    flat_labels = as_binaries(data, offsets)
    lengths = np.diff(offsets)
    first_doc_ids = doc_ids.copy()
    leaves = np.arange(len(doc_ids))
    node_ids = np.zeros(len(doc_ids), np.uint64)
    depth = 0
    while len(leaves):
        # Fewer active nodes need fewer id bits, leaving more of the sort key for label bytes.
        step = (64 - int(node_ids[-1]).bit_length()) // 8
        edges = read_bytes(
            data, offsets[leaves] + depth, np.minimum(lengths[leaves] - depth, step)
        )
        child_keys = node_ids << 8 * step | edges
        order = np.argsort(child_keys)
        node_starts, sizes = find_runs(child_keys[order])
        leaves = leaves[order[concat_ranges(node_starts[sizes > 1], sizes[sizes > 1])]]
        sizes = sizes[sizes > 1]
        node_starts = np.cumsum(sizes) - sizes
        depth = depth + step

        leaf_doc_ids = doc_ids[leaves]
        min_doc_ids = np.minimum.reduceat(leaf_doc_ids, node_starts)
        is_multi_doc = min_doc_ids < np.maximum.reduceat(leaf_doc_ids, node_starts)
        is_full_depth = is_multi_doc & _all_equal_per_group(
            lengths[leaves], node_starts
        )
        is_full_depth[is_full_depth] = _is_unbranched(
            flat_labels, leaves[np.repeat(is_full_depth, sizes)], sizes[is_full_depth]
        )
        first_doc_ids[leaves[np.repeat(is_full_depth, sizes)]] = np.repeat(
            min_doc_ids[is_full_depth], sizes[is_full_depth]
        )

        should_expand = is_multi_doc & ~is_full_depth
        leaves = leaves[np.repeat(should_expand, sizes)]
        node_ids = parent_indices(sizes[should_expand]).view(np.uint64)
    return first_doc_ids


def _all_equal_per_group(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, group_starts) == np.maximum.reduceat(
        values, group_starts
    )


def _is_unbranched(
    labels: pa.Array, leaves: np.ndarray, leaf_counts: np.ndarray
) -> np.ndarray:
    """Check whether each node reaches full depth without branching (all leaf labels are equal)."""
    node_starts = np.cumsum(leaf_counts) - leaf_counts
    leaf_labels = labels.take(leaves)
    equals_previous = np.ones(len(leaves), bool)
    equals_previous[1:] = pc.equal(leaf_labels[1:], leaf_labels[:-1]).to_numpy(
        zero_copy_only=False
    )
    equals_previous[node_starts] = True
    return np.logical_and.reduceat(equals_previous, node_starts)
