"""Shingle sets for a batch of texts, and an inverted index for counting their overlaps."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    run_start_mask,
)
from riskloom.llm.texts import byte_lengths
from riskloom.llm.words import Words, mix64, sequence_hashes, window_hashes

_BYTES_PER_BATCH = 2**19


def _hash_shingle_batch(
    texts: pa.ChunkedArray, batch_slice: slice, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, hash) arrays for all shingles in a slice of the texts."""
    words = Words.of(pc.ascii_lower(texts[batch_slice]))
    hashes = words.hashes()
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_text_hashes = sequence_hashes(
        hashes, words.offsets[short_rows], words.counts[short_rows]
    )
    shingles = np.r_[
        window_hashes(hashes, width)[words.window_starts(width)], short_text_hashes
    ]
    return (
        np.r_[owners(words.window_counts(width)), short_rows].astype(np.int32)
        + batch_slice.start,
        shingles,
    )


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles per text, sorted by text index. Text `owner[i]` contains `vocabulary[member[i]]`."""

    vocabulary: np.ndarray
    owner: np.ndarray
    member: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build shingle sets in small batches, since splitting and hashing use many times a text's size in memory."""
        slices = slice_by_size(byte_lengths(texts), _BYTES_PER_BATCH) or [slice(0, 0)]
        text_ids, shingles = map(
            np.concatenate,
            zip(*(_hash_shingle_batch(texts, rows, width) for rows in slices)),
        )
        return cls.holding(text_ids, shingles, len(texts))

    @classmethod
    def holding(
        cls, set_ids: np.ndarray, elements: np.ndarray, num_sets: int
    ) -> "ShingleSets":
        """Build `num_sets` sets of arbitrary numbers, where set `set_ids[i]` contains `elements[i]`."""
        vocabulary, member = np.unique(elements, return_inverse=True)
        pairs = np.sort(set_ids.astype(np.int64, copy=False) << 32 | member)
        owner, member = np.divmod(pairs[run_start_mask(pairs)], 2**32)
        return cls(vocabulary, owner, member, np.bincount(owner, minlength=num_sets))

    @property
    def frequencies(self) -> np.ndarray:
        """The document frequency of each shingle in the vocabulary."""
        return np.bincount(self.member)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per text that identify its shingle set."""
        shingles = self.vocabulary[self.member]
        sums = [
            np.r_[np.uint64(0), hashes.cumsum()][lengths_to_offsets(self.sizes)]
            for hashes in (shingles, mix64(shingles))
        ]
        return np.diff(np.column_stack(sums), axis=0)


class InvertedIndex:
    """Posting lists of the sets containing each shingle, stored as the complement when most sets contain it.

    Near-duplicates share almost all their shingles, so the cost of a scan depends only on their differences.
    """

    def __init__(self, sets: ShingleSets):
        self.sets = sets
        self.count = len(sets.sizes)
        self.set_starts = lengths_to_offsets(sets.sizes)
        self.is_common = 2 * sets.frequencies > self.count
        common_shingles = np.flatnonzero(self.is_common)
        is_rare = ~self.is_common[sets.member]
        is_missing = np.ones((len(common_shingles), self.count), bool)
        is_missing[
            np.searchsorted(common_shingles, sets.member[~is_rare]),
            sets.owner[~is_rare],
        ] = False
        missing_idx, complement_set_ids = np.nonzero(is_missing)
        shingles = np.r_[sets.member[is_rare], common_shingles[missing_idx]]
        self.entries = np.r_[sets.owner[is_rare], self.count + complement_set_ids][
            np.argsort(shingles)
        ]
        self.lengths = np.bincount(shingles, minlength=len(sets.vocabulary))
        self.starts = lengths_to_offsets(self.lengths)

    def overlaps(self, set_id: int) -> np.ndarray:
        """Count the shingles each set shares with set `set_id`."""
        query = self.sets.member[self.set_starts[set_id] : self.set_starts[set_id + 1]]
        hits = np.bincount(
            self.entries[concat_ranges(self.starts[query], self.lengths[query])],
            minlength=2 * self.count,
        )
        return hits[: self.count] + self.is_common[query].sum() - hits[self.count :]
