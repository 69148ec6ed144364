"""Substring deduplication, using a count-min sketch to prefilter windows before exact grouping.

1. Each block of documents counts its windows in a count-min sketch, and the sketches are summed cell by
   cell. The sketch is sparse and sharded, so it scales with the corpus and is never collected or broadcast.
2. The sketch never underestimates, so a window whose minimum counter is 1 is unique. All other windows are
   grouped by a 128-bit fingerprint of their words to find the first document containing each.
3. Words covered by a window that first occurs in an earlier document are removed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import to_list_array, lengths_to_offsets
from riskloom.llm.blocks import SLICE_SCHEMA, Blocks, ShardedTable
from riskloom.llm.words import Words, mix64, window_hashes

_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "kept_text": pa.string(),
    }
)


def sketch_cells(fingerprints: np.ndarray, depth: int) -> np.ndarray:
    """Return each window's cell in each sketch row, in row-major order. The rows partition the 64-bit range."""
    width = (2**64 - 1) // depth
    return np.concatenate(
        [mix64(fingerprints + row) // depth + row * width for row in range(depth)]
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    sketch_depth: int = 2,
    sketch_cells_per_byte: float = 2,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Returns (doc_id, n_words, n_removed, kept_text) for every row, with the remaining words joined by single spaces.
    Words are split on ASCII whitespace and compared without normalization. Windows are matched on the original
    input, and repeats within a single document are kept. The sketch size affects cost, never the result.

    Null or empty text has no words, and nothing is removed from text shorter than a window. Rows with the same id
    each produce a result and are not deduplicated against each other. Rows with a null id keep all their words
    and never cause removals from other rows.
    """
    blocks = Blocks.of(docs)
    sketch = blocks.counters(sketch_cells_per_byte)
    first_doc_table = ShardedTable(blocks.count, combine=np.minimum)

    def count_windows(block: int, rows: pa.Table) -> pa.Table:
        words = Words.of(rows["text"])
        cells = sketch_cells(
            window_hashes(words.hashes(), window)[words.window_starts(window)],
            sketch_depth,
        )
        return sketch.partial(block, cells, np.ones(len(cells), np.int8))

    def find_candidates(
        words: Words, counters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices and both fingerprint halves of windows with an estimated count above 1."""
        starts = words.window_starts(window)
        hashes = window_hashes(words.hashes(), window)[starts]
        estimates = (
            sketch.look_up(counters, sketch_cells(hashes, sketch_depth))
            .reshape(sketch_depth, -1)
            .min(axis=0)
        )
        starts = starts[estimates > 1]
        hashes = hashes[estimates > 1]
        return starts, hashes, window_hashes(words.hashes(seed=1), window)[starts]

    def index_candidates(block: int, rows: pa.Table, counters: np.ndarray) -> pa.Table:
        words = Words.of(rows["text"])
        starts, hashes, check_hashes = find_candidates(words, counters)
        ids = np.repeat(rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), words.counts)
        return first_doc_table.partial(block, hashes, ids[starts], check_hashes)

    def deduplicate_block(
        block: int, rows: pa.Table, counters: np.ndarray, first_doc_ids: np.ndarray
    ) -> pa.Table:
        words = Words.of(rows["text"])
        starts, hashes, check_hashes = find_candidates(words, counters)
        ids = np.repeat(
            rows["doc_id"].fill_null(-_MAX_DOC_ID - 1).to_numpy(), words.counts
        )
        duplicate_starts = starts[
            first_doc_table.look_up(first_doc_ids, hashes, check_hashes) < ids[starts]
        ]
        return pa.table(
            [
                rows["doc_id"],
                words.counts,
                *_remove_windows(words, duplicate_starts, window),
            ],
            schema=_RESULT_SCHEMA,
        )

    counters = sketch.totals(blocks.apply(count_windows, SLICE_SCHEMA))
    first_doc_ids = first_doc_table.totals(
        blocks.apply(index_candidates, SLICE_SCHEMA, counters)
    )
    return blocks.apply(deduplicate_block, _RESULT_SCHEMA, counters, first_doc_ids)


def _remove_windows(
    words: Words, starts: np.ndarray, window: int
) -> tuple[np.ndarray, pa.Array]:
    """Remove the windows at `starts` and return each document's removed word count and remaining text."""
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    texts = pc.binary_join(
        to_list_array(
            offsets, words.strings(np.flatnonzero(keep_mask)).cast(pa.string())
        ),
        " ",
    )
    return words.counts - np.diff(offsets), texts
