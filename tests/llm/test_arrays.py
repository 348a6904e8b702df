"""The array code that runs inside tasks, against plain Python."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import pad_bytes, slices
from orderloom.llm.batches import CHUNK_ROW_BITS, iter_chunks
from orderloom.llm.permutations import feistel
from orderloom.llm.suffix_trees import min_doc_id_per_node
from orderloom.llm.words import ALPHANUMERIC, Bags, Words
from tests.llm.corpus import split_words

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
TEXTS = st.lists(
    st.text("aB9é😀 \t\n\x0b\x00\x1f .-", max_size=60), min_size=1, max_size=6
)


def split(words):
    spelled = words.spelled(
        np.arange(len(words)), np.arange(len(words)) + 1
    ).to_pylist()
    return [
        [word.decode()[:-1] for word in spelled[a:b]] for a, b in pairwise(words.bounds)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_both_kinds_of_words_match_their_patterns(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert split(Words(sliced)) == [split_words(text) for text in texts]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    folded = [re.findall(pattern, text.replace("B", "b")) for text in texts]
    assert split(Words(sliced, ALPHANUMERIC)) == folded


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_hash_alike_exactly_if_they_are_equal(texts):
    words = Words(pa.array(texts * 2))
    pairs = set(zip(sum(split(words), []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({hashed for _, hashed in pairs})
    bags = Bags.of(words.hashes(), words.counts)
    counts = [sorted(bags.counts[a:b]) for a, b in pairwise(bags.bounds)]
    assert counts == [sorted(Counter(each).values()) for each in split(words)]


def test_slices_may_be_short_long_or_overlapping():
    data = bytes(range(40))
    spans = np.array([(a, b) for a in range(41) for b in range(a, 41)])
    found = slices(pad_bytes(np.frombuffer(data, np.uint8)), spans[:, 0], spans[:, 1])
    assert found.to_pylist() == [data[a:b] for a, b in spans]


def test_portions_cover_all_rows_and_are_bounded_in_number():
    texts = pa.array([""] * 9000 + ["x" * 2_000_000, None, "y"])
    found = list(iter_chunks(texts))
    assert [row for rows in found for row in range(rows.start, rows.stop)] == list(
        range(9003)
    )
    assert max(rows.stop - rows.start for rows in found) < 1 << CHUNK_ROW_BITS


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.text("a\x00", max_size=20), st.integers(-3, 3)), min_size=1)
)
def test_deep_nodes_hold_exactly_the_equal_labels(leaves):
    labels = pa.chunked_array(
        [[f"{text} ".encode() for text, _ in leaves]], pa.large_binary()
    )
    found = min_doc_id_per_node(labels, np.array([doc_id for _, doc_id in leaves]))
    assert found.tolist() == [
        min(d for other, d in leaves if other == text) for text, _ in leaves
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_the_feistel_network_permutes_any_size(size):
    assert sorted(feistel(np.arange(size), size, key=-7)) == list(range(size))


def test_the_feistel_network_scatters_and_depends_on_its_key():
    indices = np.arange(50_000)
    one, other = (feistel(indices, len(indices), key) for key in (1, 2))
    for a, b in [(one, indices), (one, other), (one[1:], one[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.02
    assert feistel(np.array([2**62]), 2**62 + 1, key=0)[0] >= 0
