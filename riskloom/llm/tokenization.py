"""Byte-pair encoding (BPE) of a corpus using a precomputed lexicon of its frequent words.

The first pass counts words across the corpus. The most frequent are encoded once and compiled into a
transducer, which Spark distributes to every node and the workers memory-map. The second pass looks up each
word and falls back to exact BPE merging on a miss, so the lexicon affects performance but never the token IDs.
"""

import math
import os
from collections.abc import Iterator
from itertools import accumulate
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from riskloom.llm.fitting import fit_on_executor
from riskloom.llm.lexicon import Lexicon, compile_lexicon
from riskloom.llm.memory import release_memory
from riskloom.llm.texts import (
    byte_lengths,
    select_document_fields,
    make_text_udf_column,
    text_or_empty,
)
from riskloom.llm.vocabulary import Vocabulary
from riskloom.llm.words import Words
from riskloom.runtime import new_scratch_path, broadcast_with_code, stored
from riskloom.sources import files

_BATCH_BYTES = 4 * 2**20
_MAX_PENDING_CHUNKS = 500_000
_MAX_LEXICON_WORD_LENGTH = 64


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, defaulting to `$TOKENIZER_DIR/word_bpe_49k.json`.

    A path without a scheme is local to the driver. Executors do not need access to it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_json(
        files.read_text(
            spark, path if "://" in path else f"file://{os.path.abspath(path)}"
        )
    )


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (word, count) for the normalised words of all texts. Tasks pre-aggregate before the shuffle."""
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def sum_counts(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("word", use_threads=False).aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"})

    def aggregate_by_word(chunk_counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        parts = []
        release_memory()
        for chunks in sum_counts(pa.concat_tables(chunk_counts)).to_batches(100_000):
            words = broadcast_vocab.value.split(chunks["word"])
            counts = chunks["count"].take(words.value_parent_indices())
            parts.append(pa.table({"word": words.flatten(), "count": counts}))
        yield from sum_counts(pa.concat_tables(parts)).to_batches() if parts else ()

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for batch_slice in slice_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
                chunks = Words.of(batch["text"][batch_slice]).strings().value_counts()
                pending.append(pa.table(chunks.flatten(), ["word", "count"]))
                if sum(map(len, pending)) > _MAX_PENDING_CHUNKS:
                    yield from aggregate_by_word(pending)
                    pending = []
        if pending:
            yield from aggregate_by_word(pending)
        release_memory()

    partial_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition_words, "word string, count long"
    )
    return partial_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> str:
    """Compile the most frequent words of a corpus into a new file in the shared directory and return its path.

    The frequency cutoff is the lowest count that selects at most `max_words` words. It is derived from a
    histogram, so only the words included in the lexicon are ever collected in one place.
    """
    is_candidate = (F.col("count") > 1) & (
        F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH
    )
    counts_df = stored(count_words(docs, vocabulary).filter(is_candidate))
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(max_words)
    )
    cumulative_histogram = zip(histogram, accumulate(size for _, size in histogram))
    min_count = min(
        (count for (count, _), total in cumulative_histogram if total <= max_words),
        default=math.inf,
    )

    def compile_words(frequent_words: pa.Table) -> bytes:
        words = frequent_words["word"].combine_chunks()
        ids = _group_ids_by_word(*vocabulary.merge(words), len(words))
        return compile_lexicon(
            dict(zip(words.cast(pa.binary()).to_pylist(), ids.to_pylist()))
        )

    path = f"{new_scratch_path(docs.sparkSession)}.lexicon"
    files.write_bytes(
        docs.sparkSession,
        path,
        fit_on_executor(counts_df.filter(F.col("count") >= min_count), compile_words),
    )
    return path


def _group_ids_by_word(
    word_idx: np.ndarray, ids: np.ndarray, num_words: int
) -> pa.ListArray:
    """Group (word index, token ID) arrays into one list per word, preserving token order."""
    offsets = lengths_to_offsets(np.bincount(word_idx, minlength=num_words))
    return to_list_array(
        offsets, ids[np.argsort(word_idx, kind="stable")].astype(np.int32)
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.ListArray:
    """Return each text's token IDs, splitting each distinct chunk and encoding each distinct word once per batch."""
    raw_chunks = Words.of(texts)
    chunks = raw_chunks.strings().dictionary_encode()
    chunk_words = vocabulary.split(chunks.dictionary)
    words = chunk_words.flatten().dictionary_encode()

    hits, hit_ids = lexicon.look_up(words.dictionary)
    misses = np.flatnonzero(np.bincount(hits, minlength=len(words.dictionary)) == 0)
    miss_idx, merged_ids = vocabulary.merge(words.dictionary.take(misses))
    word_ids = _group_ids_by_word(
        np.r_[hits, misses[miss_idx]], np.r_[hit_ids, merged_ids], len(words.dictionary)
    )
    chunk_ids = _concat_lists(
        word_ids.take(words.indices), chunk_words.offsets.to_numpy()
    )
    return _concat_lists(chunk_ids.take(chunks.indices), raw_chunks.offsets)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_path: str | None = None,
    decoded: bool = False,
) -> DataFrame:
    """Return (doc_id, ids) for every row, exactly matching the `tokenizers` library without adding special tokens.

    The lexicon is built from `docs` unless `lexicon_path` is given; that file must use the same vocabulary.
    If `decoded` is true, the IDs are also decoded into a `decoded` column in the same pass.
    Null or empty text has no tokens. Document IDs are passed through, including nulls and duplicates.
    """
    lexicon_path = lexicon_path or build_lexicon(docs, vocabulary)
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(
            texts,
            broadcast_vocab.value,
            Lexicon.open(SparkFiles.get(basename(lexicon_path))),
        )
        return [ids, broadcast_vocab.value.decode(ids)] if decoded else [ids]

    fields = {"ids": pa.list_(pa.int32())} | (
        {"decoded": pa.string()} if decoded else {}
    )
    return select_document_fields(
        docs, make_text_udf_column(tokenize, fields, _BATCH_BYTES)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `ids` column into a `decoded` column of space-separated tokens, including special tokens.

    Null and unknown IDs are skipped, and a null list decodes to an empty string.
    """
    broadcast_vocab = broadcast_with_code(encoded_df.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return encoded_df.withColumn("decoded", decode_ids("ids"))
