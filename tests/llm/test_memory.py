"""Test a worker's peak memory usage for a batch of texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from riskloom.llm.shingles import ShingleSets


def test_shingling_peak_memory_per_word_is_bounded():
    # Synthetic input: 2,000 texts of 400 random numbers each.
    words = np.random.default_rng(1).integers(10**9, size=(2000, 400)).astype(str)
    texts = pa.chunked_array([list(map(" ".join, words.tolist()))])
    tracemalloc.start()
    try:
        shingle_sets = ShingleSets.of(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert shingle_sets.sizes.tolist() == [396] * 2000
    np.testing.assert_array_equal(
        shingle_sets.fingerprints()[-1:], ShingleSets.of(texts[-1:], 5).fingerprints()
    )
    assert peak_bytes < 75 * words.size
