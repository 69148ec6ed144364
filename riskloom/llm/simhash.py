"""SimHash fingerprints of sliding windows, and multi-index hashing for Hamming radius search."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets, concat_ranges


def fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash (Charikar 2002) of each window of weighted features.

    `starts` and `ends` must be in ascending order. Each bit is set by a weighted majority vote of the features.
    Prefix sums over the covered features reduce each window to one subtraction, regardless of its length.
    """
    disjoint_starts = np.maximum(starts, np.r_[0, ends[:-1]])
    covered = concat_ranges(disjoint_starts, ends - disjoint_starts)
    stops = np.cumsum(ends - disjoint_starts)
    result = np.empty((len(starts), 8), np.uint8)
    for byte, values in enumerate(
        hashes[covered].astype("<u8").view(np.uint8).reshape(-1, 8).T
    ):
        signs = (
            np.unpackbits(values[None], axis=0, bitorder="little").astype(np.int8) * 2
            - 1
        )
        votes = np.zeros((8, len(covered) + 1), np.int64)
        np.cumsum(signs * weights[covered], axis=1, out=votes[:, 1:])
        result[:, byte] = np.packbits(
            votes[:, stops] > votes[:, stops - (ends - starts)],
            axis=0,
            bitorder="little",
        )[0]
    return result.view("<u8").ravel()


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash table that indexes fingerprints by each of six bit blocks (Norouzi et al. 2012).

    Two fingerprints within Hamming distance r differ by at most r // 6 bits in some block, so probing every
    block with all such bit flips finds every neighbour.
    """

    stored: np.ndarray
    bucket_offsets: np.ndarray
    entries: np.ndarray

    _BLOCKS = 6
    _BLOCK_BITS = 11

    @classmethod
    def _buckets(cls, simhashes: np.ndarray) -> np.ndarray:
        """Return a bucket key per fingerprint and block: the block index followed by its ten or eleven bits."""
        bounds = np.arange(cls._BLOCKS + 1, dtype=np.uint64) * 64 // cls._BLOCKS
        bits = (simhashes[:, None] >> bounds[:-1]) & ((1 << np.diff(bounds)) - 1)
        return bits.astype(np.int16) | (
            np.arange(cls._BLOCKS, dtype=np.int16) << cls._BLOCK_BITS
        )

    @classmethod
    def of(cls, simhashes: np.ndarray) -> "HammingIndex":
        buckets = cls._buckets(simhashes).ravel()
        offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=cls._BLOCKS << cls._BLOCK_BITS)
        )
        return cls(
            simhashes,
            offsets.astype(np.min_scalar_type(-len(buckets) - 1)),
            np.argsort(buckets) // cls._BLOCKS,
        )

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, stored) indices of all pairs that differ in at most `radius` bits."""
        masks = np.arange(2**self._BLOCK_BITS, dtype=np.int16)
        flip_masks = masks[np.bitwise_count(masks) <= radius // self._BLOCKS]
        probes = (self._buckets(queries)[:, :, None] ^ flip_masks).ravel()
        bucket_sizes = np.diff(self.bucket_offsets).astype(np.int64)
        hits = np.flatnonzero((bucket_sizes > 0)[probes])
        query_idx = np.repeat(
            hits // (self._BLOCKS * len(flip_masks)), bucket_sizes[probes[hits]]
        )
        candidate_idx = self.entries[
            concat_ranges(self.bucket_offsets[probes[hits]], bucket_sizes[probes[hits]])
        ]
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self.stored[candidate_idx]) <= radius
        )
        return np.divmod(
            np.unique(
                query_idx[in_radius] * len(self.stored) + candidate_idx[in_radius]
            ),
            len(self.stored),
        )
