"""Language-model scoring with Stupid Backoff (Brants et al. 2007), implemented as an aggregation and a join.

The n-grams of every order are exploded from the documents and counted in a hash-partitioned table.
That table is joined back to the exploded n-grams, and the word scores are summed per document. No
n-gram is pruned, and the table is never collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import owners, concat_ranges
from riskloom.llm.blocks import SLICE_SCHEMA, Blocks, Groups, ShardedTable
from riskloom.llm.texts import doc_id
from riskloom.llm.words import Words, combine_hashes

# Keys grow by one bit each time the shard count doubles. This keeps the hash collision rate at about
# one n-gram in ten million for any corpus size up to a million shards.
_KEY_BITS_PER_SHARD = 44
_SCORE_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_backed_off": pa.int64(),
        "n_unseen": pa.int64(),
    }
    | {"log10_score": pa.float64()}
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
) -> DataFrame:
    """Return (doc_id, n_words, n_backed_off, n_unseen, log10_score, perplexity) for every row of `docs`.

    N-gram counts come from `corpus`. If it is omitted, scoring is leave-one-out: each document uses the counts
    of all other rows of `docs`, since no word would ever back off if its own n-grams were included.

    Text is lowercased and split into words on ASCII whitespace. A word scores count(n-gram) / count(its first
    n - 1 words) for the longest known n-gram that ends in it, multiplied by `discount` for each backoff step.
    The first words of a text start at the highest order their context allows. An out-of-vocabulary word
    backs off once more, to 1 / (total words counted + 1).

    A null or empty text has no words, a score of 0 and a null perplexity. Ids are only passed through, and
    duplicate rows are treated as separate documents.
    """
    input_df = docs.select(
        doc_id(),
        "text",
        F.lit(corpus is None).alias("counted"),
        F.lit(True).alias("scored"),
    )
    if corpus is not None:
        input_df = input_df.union(
            corpus.select(doc_id(), "text", F.lit(True), F.lit(False))
        )
    blocks = Blocks.of(input_df, "counted", "scored")
    count_table = ShardedTable(
        blocks.count, min(64, _KEY_BITS_PER_SHARD + blocks.count.bit_length())
    )

    def count_ngrams(block_id: int, batch: pa.Table) -> pa.Table:
        words = Words.of(pc.utf8_lower(batch["text"]))
        ngrams, doc_indices, weights = _explode_ngrams(words, order)
        return count_table.partial(
            block_id, ngrams, weights * batch["counted"].to_numpy()[doc_indices]
        )

    def score_block(block_id: int, batch: pa.Table, totals: np.ndarray) -> pa.Table:
        words = Words.of(pc.utf8_lower(batch["text"]))
        ngrams, doc_indices, weights = _explode_ngrams(words, order)
        counts = count_table.look_up(totals, ngrams)
        by_doc_ngram = Groups.by(combine_hashes(doc_indices.astype(np.uint64), ngrams))
        counts -= by_doc_ngram.spread(
            by_doc_ngram.aggregate(
                weights * batch["counted"].to_numpy()[doc_indices], np.add
            )
        )
        sums = _sum_log_scores(words, counts, order, discount)
        return pa.table(
            [batch["doc_id"], words.counts, *sums], schema=_SCORE_SUMS_SCHEMA
        ).filter(batch["scored"])

    sums_df = blocks.apply(
        score_block,
        _SCORE_SUMS_SCHEMA,
        count_table.totals(blocks.apply(count_ngrams, SLICE_SCHEMA)),
    )
    return sums_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _explode_ngrams(
    words: Words, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (hash, document index, weight) arrays for all n-grams, sorted by n-gram order and then position.

    Order 0 comes first: one empty n-gram per document, weighted by the document's word count.
    """
    word_hashes = ngram_hashes = words.hashes()
    ngrams = [np.zeros(len(words.counts), np.uint64)]
    doc_indices = [np.arange(len(words.counts), dtype=np.int32)]
    for length in range(1, order + 1):
        if length > 1:
            ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), word_hashes)
        ngrams.append(ngram_hashes[words.window_starts(length) + length - 1])
        doc_indices.append(owners(words.window_counts(length)))
    weights = np.ones(sum(map(len, ngrams)), np.int32)
    weights[: len(words.counts)] = words.counts
    return np.concatenate(ngrams), np.concatenate(doc_indices), weights


def _sum_log_scores(
    words: Words, counts: np.ndarray, order: int, discount: float
) -> list[np.ndarray]:
    """Return each document's backed-off word count, unseen word count and total log10 score."""
    n_docs = len(words.counts)
    doc_indices = owners(words.counts)
    context_counts = counts[:n_docs][doc_indices]
    counts = counts[n_docs:]
    ratio = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int8)
    for length in range(1, order + 1):
        starts = words.window_starts(length)
        ngram_counts = counts[: len(starts)]
        counts = counts[len(starts) :]
        starts = starts[ngram_counts > 0]
        ngram_counts = ngram_counts[ngram_counts > 0]
        ratio[starts + length - 1] = ngram_counts / np.maximum(
            context_counts[starts], ngram_counts
        )
        matched_order[starts + length - 1] = length
        context_counts[starts] = ngram_counts
    backoff_steps = (
        np.minimum(concat_ranges(np.ones(n_docs, np.int64), words.counts), order)
        - matched_order
    )
    return [
        np.bincount(doc_indices[backoff_steps > 0], minlength=n_docs),
        np.bincount(doc_indices[matched_order == 0], minlength=n_docs),
        np.bincount(
            doc_indices, np.log10(ratio) + backoff_steps * math.log10(discount), n_docs
        ),
    ]
