"""A byte-pair encoding (BPE) vocabulary with an end-of-word suffix: pre-tokenization, merging and decoding."""

import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from riskloom.llm.arrays import (
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)

# The normalizer and word pattern of the only supported tokenizer configuration.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Printable Latin text is already normalised, and its casing and character classes are stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x{21}-\x{7E}\x{A1}-\x{17F}]"
_MAX_SHORT_WORD_LENGTH = 64


def _bytes_to_unicode() -> list[str]:
    """Map bytes to characters: printable non-space bytes to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(map(model.get, unsupported_options))
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0] == _SPLIT_PRE_TOKENIZER
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or config["decoder"]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and all(
            regex.fullmatch(r"<\S*\w\S*>", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE tokenizers with an end-of-word suffix are supported"
        )


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables. `tokens` is indexed by ID. Sorted pair `pairs[i]` has rank `ranks[i]` and yields `merged[rank]`."""

    tokens: pa.Array
    special_ids: dict[str, int]
    inner_bytes: np.ndarray
    final_bytes: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_json(cls, content: str) -> "Vocabulary":
        """Parse a tokenizer definition in the `tokenizers` library's JSON format."""
        config = json.loads(content)
        _validate_tokenizer_config(config)
        ids = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *special_ids.items()]
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges] + [2**62], np.int64
        )
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            special_ids=special_ids,
            inner_bytes=np.array([ids[char] for char in _bytes_to_unicode()]),
            final_bytes=np.array([ids[char + suffix] for char in _bytes_to_unicode()]),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs),
            merged=np.array([ids[left + right] for left, right in merges]),
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk (text delimited by ASCII whitespace) into normalised words and special tokens.

        Latin chunks are split together in a single regex search. All others use the normalizer and regex
        engine of the `tokenizers` library, whose Unicode tables differ from Python's.
        """
        special_re = (
            "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        is_fallback = pc.match_substring_regex(
            chunks, f"{_NON_LATIN_PATTERN}|{special_re}"
        ).to_numpy(zero_copy_only=False)

        latin = chunks.filter(~is_fallback).cast(pa.string())
        lines = pc.binary_join(to_list_array([0, len(latin)], latin), "\n")[
            0
        ].as_py() + "\n" * bool(len(latin))
        matches = pa.array(
            regex.findall(_WORD_PATTERN + r"|\n", lines.lower()), pa.string()
        )
        is_break = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        latin_words = to_list_array(
            np.r_[0, np.flatnonzero(is_break) - np.arange(len(latin))],
            matches.filter(~is_break),
        )

        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)
        special_splitter = regex.compile(f"({special_re})")

        def split_chunk(chunk: str) -> list[str]:
            words = []
            for part in special_splitter.split(chunk):
                if part in self.special_ids:
                    words.append(part)
                else:
                    words += (
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )
            return words

        fallback_words = pa.array(
            list(map(split_chunk, chunks.filter(is_fallback).to_pylist())),
            latin_words.type,
        )
        indices = (
            np.where(
                is_fallback,
                len(latin_words) + np.cumsum(is_fallback),
                np.cumsum(~is_fallback),
            )
            - 1
        )
        return pa.concat_arrays([latin_words, fallback_words]).take(indices)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges, lowest rank and leftmost pair first, and return (word index, token ID) arrays."""
        content, lengths = flatten_strings(words)
        offsets = lengths_to_offsets(lengths)
        symbols = self.inner_bytes[content]
        symbols[offsets[1:] - 1] = self.final_bytes[content[offsets[1:] - 1]]

        special_idx = (
            pc.index_in(words, pa.array(list(self.special_ids), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        special_words = np.flatnonzero(special_idx >= 0)
        parts = [
            (
                special_words,
                np.array(list(self.special_ids.values()), np.int64)[
                    special_idx[special_words]
                ],
            )
        ]
        short_lengths = lengths * (
            (lengths <= _MAX_SHORT_WORD_LENGTH) & (special_idx < 0)
        )
        parts += self._merge_in_step(
            owners(short_lengths), symbols[concat_ranges(offsets[:-1], short_lengths)]
        )
        long_words = np.flatnonzero(
            (lengths > _MAX_SHORT_WORD_LENGTH) & (special_idx < 0)
        )
        ranks = (
            dict(zip(self.pairs.tolist(), self.ranks.tolist()))
            if len(long_words)
            else {}
        )
        for word_idx in long_words:
            ids = self._merge_by_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist(), ranks
            )
            parts.append((np.full(len(ids), word_idx), ids))
        return tuple(map(np.concatenate, zip(*parts)))

    def _merge_in_step(
        self, word_idx: np.ndarray, symbols: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per word in each vectorised iteration, moving fully merged words to the output."""
        no_merge, finished = len(self.merged), []
        rank = np.empty(len(word_idx), np.int64)
        stale_idx = np.arange(len(word_idx))
        while len(word_idx):
            is_start = run_start_mask(word_idx)
            next_idx = (stale_idx + 1) % len(word_idx)
            pairs = symbols[stale_idx] << 32 | symbols[next_idx]
            pos = np.searchsorted(self.pairs, pairs)
            rank[stale_idx] = np.where(
                (self.pairs[pos] == pairs) & ~is_start[next_idx],
                self.ranks[pos],
                no_merge,
            )

            starts = np.flatnonzero(is_start)
            best_rank, merge_idx = np.divmod(
                np.minimum.reduceat(rank << 32 | np.arange(len(word_idx)), starts),
                2**32,
            )
            is_active = np.repeat(
                best_rank < no_merge, np.diff(starts, append=len(word_idx))
            )
            finished.append((word_idx[~is_active], symbols[~is_active]))
            merge_idx = merge_idx[best_rank < no_merge]
            symbols[merge_idx] = self.merged[rank[merge_idx]]
            is_active[merge_idx + 1] = False
            rank[merge_idx] = rank[merge_idx - 1] = -1
            word_idx = word_idx[is_active]
            symbols = symbols[is_active]
            rank = rank[is_active]
            stale_idx = np.flatnonzero(rank < 0)
        return finished

    def _merge_by_heap(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply BPE merges to a single word of any length in O(n log n). Removed symbols are marked with -1."""
        symbols.append(-1)
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_pair_rank(pos: int) -> int | None:
            return (
                ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if symbols[pos] >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(symbols))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self.merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list into space-separated tokens, skipping null and unknown IDs. Null lists count as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(to_list_array(offsets, tokens), " ")
