"""Extraction and hashing of words and word n-grams directly on the UTF-8 buffer of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import flatten_strings, lengths_to_offsets, concat_ranges

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

NOT_WHITE_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
# These two masks assume the output of `normalise_texts`, where every non-ASCII byte is part of a word.
LETTERS = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII punctuation, symbol or whitespace character with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` values starting at each position, using recursive doubling. Windows wrap around at the end."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    return combine_hashes(half_hashes, np.roll(half_hashes, -(width // 2)))


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one hash per range of values. Ranges must be non-empty."""
    positions = concat_ranges(np.zeros_like(starts), lengths)
    mixed = combine_hashes(
        positions.astype(np.uint64) + 1, hashes[np.repeat(starts, lengths) + positions]
    )
    return np.add.reduceat(mixed, lengths_to_offsets(lengths)[:-1])


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_WHITE_SPACE
    ) -> "Words":
        """Split texts into maximal runs of `word_bytes`. Texts must be non-null."""
        content, lengths = flatten_strings(texts)
        bounds = lengths_to_offsets(lengths)
        # Pad with one space before each text and eight after the last, so any word can be read as 64-bit values.
        data = np.insert(content, np.r_[bounds, np.full(7, bounds[-1])], ord(" "))
        is_word_byte = np.frombuffer(
            data.tobytes().translate(word_bytes.tobytes()), bool
        )
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_counts(self, width: int) -> np.ndarray:
        """Count the windows of `width` consecutive words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of each `width`-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def read(self, positions: np.ndarray, lengths: np.ndarray | int = 8) -> np.ndarray:
        """Read up to eight bytes of `data` at each position as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word. Different seeds produce unrelated hashes."""
        lengths = self.ends - self.starts
        salt = mix64(np.array([seed + 1], np.uint64))
        heads = self.read(self.starts, lengths)
        hashes = mix64(heads ^ salt) + lengths.astype(np.uint64) * _GOLDEN_GAMMA

        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        offsets = np.repeat(self.starts[long_idx], tail_counts) + 8 * concat_ranges(
            np.ones_like(long_idx), tail_counts
        )
        tails = self.read(
            offsets, np.repeat(self.ends[long_idx], tail_counts) - offsets
        )
        hashes[long_idx] += sequence_hashes(
            mix64(tails ^ salt), lengths_to_offsets(tail_counts)[:-1], tail_counts
        )
        return hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.LargeStringArray:
        """Return the words at `indices` as strings, or all words by default."""
        edges = np.zeros(2 * len(self.starts) + 1, np.int64)
        edges[1::2], edges[2::2] = self.starts, self.ends
        gaps_and_words = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return gaps_and_words.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices) + 1
        )
