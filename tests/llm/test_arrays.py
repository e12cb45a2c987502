"""Test the NumPy helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rucklens.llm import arrays

TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\x0b\x00\x1c\xa0aaaaabé😀", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_split_words_matches_ascii_whitespace_split(texts):
    result = arrays.split_words(pa.array(["skipped", *texts])[1:])
    tokens = [
        bytes(result.data[start:end]) for start, end in zip(result.starts, result.ends)
    ]
    tokens_by_text = [
        tokens[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ]
    assert tokens_by_text == [text.encode().split() for text in texts]
    hashes = result.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_batch_slices_cover_all_items_within_budget(sizes, budget):
    batches = [
        sizes[indices] for indices in arrays.batch_slices(np.array(sizes, int), budget)
    ]
    assert sum(batches, []) == sizes
    assert all(len(batch) == 1 or sum(batch) <= budget for batch in batches)


def test_empty_segments_sum_to_zero():
    sums = arrays.segment_sums(np.array([1.0, 2.0, 4.0]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 4, 0]
