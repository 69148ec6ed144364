"""Test vectorized word splitting and hashing against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import slice_by_size
from riskloom.llm.words import Words, window_hashes

TEXT_FRAGMENTS = [*"ab \t\n\x00é\xa0😀", "a" * 7, "b" * 8]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    assert words.counts.tolist() == list(map(len, tokenized))
    assert words.strings().to_pylist() == sum(tokenized, [])

    windows = [
        tuple(doc_words[i : i + width])
        for doc_words in tokenized
        for i in range(len(doc_words) - width + 1)
    ]
    hashes = window_hashes(words.hashes(), width)[words.window_starts(width)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slice_by_size_covers_input_in_bounded_batches():
    sizes = np.array([0, 3, 3, 50, 0, 9, 1, 1])
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(batches).tolist() == sizes.tolist()
    assert all(batch.sum() - batch.max() <= 10 for batch in batches)
    assert slice_by_size(sizes[:0], 10) == []
