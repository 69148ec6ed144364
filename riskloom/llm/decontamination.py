"""Benchmark decontamination using SimHash over sliding windows sized to the benchmark items.

For each item length, a window of that length slides over every document one word at a time. Its SimHash is
looked up in a Hamming index of the items of that length, and candidates within the radius are verified by
exact weighted Jaccard similarity. A window is pruned only when so little of its shingle weight occurs
anywhere in the benchmark that verification is guaranteed to fail.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from riskloom.llm.simhash import HammingIndex, fingerprints
from riskloom.llm.texts import doc_id, make_text_udf_column
from riskloom.llm.words import LETTERS_AND_DIGITS, Words, normalise_texts, window_hashes
from riskloom.runtime import checkpoint, broadcast_with_code, stored

# Target number of benchmark shingles per broadcast index, at about 50 bytes each.
INDEX_SHINGLES_SETTING = "spark.riskloom.llm.indexShingles"

_WEIGHT_SCALE = 16
_PAIRS_PER_BATCH = 2**21
_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "first_word": pa.int64(), "n_words": pa.int64()}
    | {"distance": pa.int32(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document window to a benchmark item.

    A match needs a Hamming distance of at most `radius` and a similarity of at least `threshold` over
    `shingle_words`-word shingles. A verbatim copy has distance 0. At similarity 0.8, fingerprints differ in
    about 10 bits, and in more than 17 bits less than 1% of the time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the shingle count per text, ignoring case and punctuation."""
    words = Words.of(normalise_texts(texts), LETTERS_AND_DIGITS)
    return window_hashes(words.hashes(), width)[
        words.window_starts(width)
    ], words.window_counts(width)


def compute_idf_weights(doc_frequencies: np.ndarray | int, n_items: int) -> np.ndarray:
    """Compute integer IDF weights, which down-weight text shared by many items, such as templates."""
    return np.rint(_WEIGHT_SCALE * np.log1p(n_items / doc_frequencies)).astype(np.int32)


@dataclass(frozen=True)
class _ShingleSequences:
    """Weighted shingles for a batch of texts. Text `t` spans `offsets[t]` to `offsets[t + 1]`."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class _ItemSizeGroup:
    """Benchmark items with exactly `size` shingles."""

    size: int
    members: np.ndarray
    least_weight: int
    index: HammingIndex


class BenchmarkIndex:
    """Search index over a subset of a benchmark's `n_items` items, built from (item_id, shingles, holders) rows."""

    def __init__(self, items: pa.Table, n_items: int, matching: MatchConfig):
        shingles, sizes = flatten_lists(items["shingles"])
        weights = compute_idf_weights(flatten_lists(items["holders"])[0], n_items)
        self.matching = matching
        self.ids = items["item_id"].to_pylist()
        self.items = _ShingleSequences(
            shingles.view(np.uint64), weights, lengths_to_offsets(sizes)
        )
        self.known, first_indices = np.unique(self.items.shingles, return_index=True)
        self.known_weights = weights[first_indices]
        self.unknown_weight = int(compute_idf_weights(1, n_items))
        self.mark_shift = 60 - len(self.known).bit_length()
        self.marks = np.zeros(2 ** (64 - self.mark_shift), bool)
        self.marks[self.known >> self.mark_shift] = True

        starts = self.items.offsets[:-1]
        ends = self.items.offsets[1:]
        item_weights = np.diff(lengths_to_offsets(weights)[self.items.offsets])
        self.classes = []
        for size in np.unique(sizes).tolist():
            members = np.flatnonzero(sizes == size)
            simhashes = fingerprints(
                self.items.shingles, weights, starts[members], ends[members]
            )
            self.classes.append(
                _ItemSizeGroup(
                    size,
                    members,
                    item_weights[members].min(),
                    HammingIndex.of(simhashes),
                )
            )

    def _weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's weight and whether it occurs in an indexed item."""
        candidates = np.flatnonzero(
            self.marks[(shingles >> self.mark_shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.known, shingles[candidates]), len(self.known) - 1
        )
        found = self.known[positions] == shingles[candidates]
        weights = np.full(len(shingles), self.unknown_weight)
        is_known = np.zeros(len(shingles), bool)
        weights[candidates[found]], is_known[candidates[found]] = (
            self.known_weights[positions[found]],
            True,
        )
        return weights, is_known

    def _candidates(
        self, texts: _ShingleSequences, is_known: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text, start, end, item, distance) for each window within the Hamming radius of an item."""
        min_ratio = self.matching.threshold * (1 - 1e-9)
        cum_weight = lengths_to_offsets(texts.weights)
        cum_known_weight = lengths_to_offsets(texts.weights * is_known)
        lengths = np.diff(texts.offsets)
        known_weight_per_text = np.diff(cum_known_weight[texts.offsets])
        for group in self.classes:
            eligible = np.flatnonzero(
                (lengths > 0)
                & (known_weight_per_text >= min_ratio * group.least_weight)
            )
            n_windows = np.maximum(lengths[eligible] - group.size, 0) + 1
            text_idx = np.repeat(eligible, n_windows)
            starts = concat_ranges(texts.offsets[eligible], n_windows)
            ends = np.minimum(starts + group.size, texts.offsets[text_idx + 1])
            min_overlap = min_ratio * np.maximum(
                cum_weight[ends] - cum_weight[starts], group.least_weight
            )
            candidates = np.flatnonzero(
                cum_known_weight[ends] - cum_known_weight[starts] >= min_overlap
            )
            batch_size = max(1, _PAIRS_PER_BATCH // max(len(group.members), 512))
            for batch_start in range(0, len(candidates), batch_size):
                batch = candidates[batch_start : batch_start + batch_size]
                simhashes = fingerprints(
                    texts.shingles, texts.weights, starts[batch], ends[batch]
                )
                hits, member = group.index.within(simhashes, self.matching.radius)
                distances = np.bitwise_count(
                    simhashes[hits] ^ group.index.stored[member]
                )
                columns = (
                    text_idx[batch[hits]],
                    starts[batch[hits]],
                    ends[batch[hits]],
                    group.members[member],
                    distances,
                )
                yield from zip(*(column.tolist() for column in columns))

    def _similarity(self, window: np.ndarray, item_idx: int) -> float:
        """Compute the weighted multiset Jaccard similarity. Shingles absent from the item get the maximum weight."""
        item_slice = slice(*self.items.offsets[item_idx : item_idx + 2])
        item_shingles = self.items.shingles[item_slice].tolist()
        weights = dict(zip(item_shingles, self.items.weights[item_slice].tolist()))

        def sum_weights(counts: Counter) -> int:
            return sum(
                count * weights.get(shingle, self.unknown_weight)
                for shingle, count in counts.items()
            )

        window_counts = Counter(window.tolist())
        item_counts = Counter(item_shingles)
        return sum_weights(window_counts & item_counts) / sum_weights(
            window_counts | item_counts
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's most similar window per matched item, breaking ties by earliest position."""
        shingles, lengths = hash_shingles(texts, self.matching.shingle_words)
        weights, is_known = self._weigh(shingles)
        sequences = _ShingleSequences(shingles, weights, lengths_to_offsets(lengths))
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text, start, end, item, distance in self._candidates(sequences, is_known):
            best_similarity = best[text][item][-1] if item in best[text] else 0.0
            if best_similarity == 1:
                continue
            similarity = self._similarity(shingles[start:end], item)
            if similarity >= self.matching.threshold and similarity > best_similarity:
                n_words = end - start + self.matching.shingle_words - 1
                best[text][item] = (
                    self.ids[item],
                    start - sequences.offsets[text],
                    n_words,
                    distance,
                    similarity,
                )
        return [list(matches_by_item.values()) for matches_by_item in best]


def _build_match_columns(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[Column]:
    """Shard the benchmark into broadcast indexes and yield one column of matches against `text` per shard."""
    spark = benchmark.sparkSession

    def extract_shingles(texts: pa.Array) -> list[pa.Array]:
        shingles, lengths = hash_shingles(texts, matching.shingle_words)
        return [to_list_array(lengths_to_offsets(lengths), shingles.view(np.int64))]

    deduped = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).distinct()
    shingles = make_text_udf_column(
        extract_shingles, {"shingles": pa.list_(pa.int64())}
    )["shingles"]
    items = checkpoint(
        deduped.select(
            "item_id", F.xxhash64("item_id", "text").alias("key"), shingles.alias("all")
        )
    )
    n_items, n_shingles = items.agg(
        F.count_if(F.size("all") > 0), F.sum(F.size("all"))
    ).first()
    if not n_items:
        return
    entries = items.select(
        "item_id", "key", F.posexplode("all").alias("place", "shingles")
    )
    doc_frequencies = checkpoint(
        entries.groupBy("shingles").agg(F.count_distinct("key").alias("holders"))
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", "shingles", "holders"))
    ).alias("entries")
    weighted_items = checkpoint(
        entries.join(doc_frequencies, "shingles")
        .groupBy("item_id", "key")
        .agg(sorted_entries)
    )

    def make_match_column(index: BenchmarkIndex) -> Column:
        index_bc = broadcast_with_code(spark, index)
        return make_text_udf_column(
            lambda texts: [index_bc.value.matches(texts)],
            {"matches": pa.list_(_MATCH_TYPE)},
        )["matches"]

    n_shards = math.ceil(
        n_shingles / int(spark.conf.get(INDEX_SHINGLES_SETTING, "2000000"))
    )
    for shard in range(n_shards):
        shard_items = weighted_items.filter(F.pmod("key", F.lit(n_shards)) == shard)
        table = shard_items.select(
            "item_id", "entries.shingles", "entries.holders"
        ).toArrow()
        if len(table):
            yield make_match_column(BenchmarkIndex(table, n_items, matching))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, matches) for every row, listing the `benchmark` items (item_id, text) found in its text.

    Matches are (item_id, first_word, n_words, distance, similarity) structs, sorted by item. Texts are tokenised
    into lowercase runs of letters and digits. A text shorter than an item is compared in full. The documents
    are not shuffled. A benchmark too large for one broadcast index is sharded, with one pass per shard.

    Null or empty texts and items shorter than one shingle never match. Benchmark items are deduplicated.
    Null or duplicate document and item IDs are passed through.
    """
    empty_matches = F.array().cast(
        "array<struct<item_id: long, first_word: long, n_words: long, distance: int, similarity: double>>"
    )
    result = docs.select(doc_id(), "text", empty_matches.alias("matches"))
    for shard, matches in enumerate(_build_match_columns(benchmark, matching)):
        result = (stored(result) if shard else result).withColumn(
            "matches", F.concat("matches", matches)
        )
    return result.select("doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows for which `find_contamination` finds a match, preserving all columns."""
    for shard, matches in enumerate(_build_match_columns(benchmark, matching)):
        docs = (stored(docs) if shard else docs).filter(F.size(matches) == 0)
    return docs
