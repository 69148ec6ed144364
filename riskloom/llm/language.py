"""Language identification with a linear softmax over averaged hashed subword embeddings (Joulin et al. 2017).

The model is trained by stochastic gradient descent on a bounded sample. Part of the sample is held out to
calibrate the scores, so that a score can be read as the probability that the prediction is correct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from riskloom.llm.fitting import fit_on_executor
from riskloom.llm.texts import select_document_fields, make_text_udf_column
from riskloom.llm.words import LETTERS, Words, normalise_texts
from riskloom.runtime import broadcast_with_code

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4)
_MAX_LANGUAGES = 2000
_MIN_CALIBRATION_DOCS = 10
_CALIBRATION_SEGMENTS = 4000
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
_PREDICTION_FIELDS = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "rejected": pa.bool_(),
}


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample contains at most `sample_rows` labelled documents, balanced across languages where possible. Each
    contributes at most `sample_subwords` subwords, evenly spaced over its text. With the defaults that is 32 MB.
    """

    sample_rows: int = 4000
    sample_subwords: int = 2048
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 12_000
    learning_rate: float = 0.3
    seed: int = 0


def _hash_subwords(words: Words, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the subwords starting at each word's leading space and bytes, plus per-word offsets.

    Words must have a space on both sides as boundary markers. The bucket array has one row per subword
    length, with bucket 0 for subwords that would extend past the word boundary.
    """
    n_positions = words.ends - words.starts + 1
    positions = concat_ranges(words.starts - 1, n_positions)
    content = words.read(positions).astype(np.uint32)
    bytes_left = np.repeat(words.ends + 1, n_positions) - positions
    buckets = np.empty((len(_SUBWORD_BYTES), len(positions)), np.intp)
    for row, length in zip(buckets, _SUBWORD_BYTES):
        hashes = (content & np.uint32(256**length - 1)) * _HASH_MULTIPLIER
        row[:] = ((hashes >> (32 - bucket_bits)) + 1) * (bytes_left >= length)
    return buckets, lengths_to_offsets(n_positions)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one `embeddings` row per bucket and one `weights` column per language.

    The logits of a text with n subwords are scaled by `sharpness * n ** length_power`. `usual_familiarity` is the
    vocabulary coverage (fraction of subwords seen in training) that nearly all texts in the known languages reach.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    usual_familiarity: float = 0.0

    @property
    def bucket_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def compact(self) -> "LanguageModel":
        """Return an equivalent model with the linear layer fused into the embeddings, if that reduces their size."""
        if len(self.languages) >= len(self.weights):
            return self
        return replace(
            self,
            embeddings=self.embeddings @ self.weights,
            weights=np.eye(len(self.languages)),
        )

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Compute calibrated language probabilities from each text's mean embedding and subword count."""
        return _softmax(
            mean_embeddings
            @ self.weights
            * (self.sharpness * n_subwords**self.length_power)[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its score, penalised for low vocabulary coverage."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = Words.of(normalise_texts(texts), LETTERS)
        encoded = words.strings().dictionary_encode()
        buckets, offsets = _hash_subwords(
            Words.of(encoded.dictionary), self.bucket_bits
        )
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        has_words = words.counts > 0

        def sum_per_text(per_bucket: np.ndarray) -> np.ndarray:
            per_word = np.add.reduceat(
                per_bucket.astype(np.float32).take(buckets).sum(axis=0), offsets[:-1]
            )
            per_text = np.zeros(len(texts))
            per_text[has_words] = np.add.reduceat(
                per_word[word_ids], words.offsets[:-1][has_words], dtype=float
            )
            return per_text

        sizes = np.maximum(sum_per_text(np.arange(len(self.embeddings)) > 0), 1)
        probs = self.probabilities(
            np.column_stack([sum_per_text(dim) / sizes for dim in self.embeddings.T]),
            sizes,
        )
        coverage_factor = np.minimum(
            sum_per_text(self.familiar) / sizes / max(self.usual_familiarity, 1e-9), 1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, probs.max(axis=1) * coverage_factor * has_letter


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the `text` and `lang` columns. `doc_id` is used only for sampling, which is the same on any cluster.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    fields = fit_on_executor(
        _sample_documents(labelled_docs, config),
        lambda sample: vars(_train_model(sample, config).compact()),
    )
    return LanguageModel(**fields)


def _train_model(sample: pa.Table, config: TrainingConfig) -> LanguageModel:
    buckets, lengths = flatten_lists(sample["buckets"])
    examples = np.split(buckets, lengths_to_offsets(lengths)[1:-1])
    languages, targets = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    # Hold out every fifth example of each language for calibration, unless the language has too few.
    is_holdout = np.zeros(len(targets), bool)
    for language in np.flatnonzero(np.bincount(targets) >= _MIN_CALIBRATION_DOCS):
        is_holdout[np.flatnonzero(targets == language)[::5]] = True

    def sample_segments(
        mask: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield random segments of the selected examples, from one word to full length, to cover short texts too."""
        for idx in rng.choice(np.flatnonzero(mask), count if mask.any() else 0):
            size = min(len(examples[idx]), int(2 ** rng.uniform(3, 12)))
            start = rng.integers(len(examples[idx]) - size + 1)
            yield examples[idx][start : start + size], targets[idx]

    seen_buckets = np.zeros(2**config.bucket_bits + 1, bool)
    for idx in np.flatnonzero(~is_holdout):
        seen_buckets[examples[idx]] = True
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    embeddings = np.zeros((len(seen_buckets), config.dimensions), np.float32)
    _run_sgd(embeddings, weights, sample_segments(~is_holdout, config.steps), config)
    model = LanguageModel(languages.tolist(), embeddings, weights, seen_buckets)
    return (
        _calibrate_model(
            model, list(sample_segments(is_holdout, _CALIBRATION_SEGMENTS))
        )
        if is_holdout.any()
        else model
    )


def _sample_documents(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Draw a sample stratified by language and return each document's subword `buckets` and `lang`."""
    valid_docs = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("lang")
    )
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(valid_docs.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {_MAX_LANGUAGES} values")
    if not lang_counts:
        return valid_docs.select("lang", F.array().cast("array<int>").alias("buckets"))

    def sample_subwords(texts: pa.Array) -> list[list[np.ndarray]]:
        words = Words.of(normalise_texts(texts), LETTERS)
        buckets, offsets = _hash_subwords(Words.of(words.strings()), config.bucket_bits)
        per_text = (
            ids[ids > 0] for ids in np.split(buckets.T, offsets[words.offsets[1:-1]])
        )
        limit = config.sample_subwords
        return [
            [
                ids if len(ids) <= limit else ids[np.arange(limit) * len(ids) // limit]
                for ids in per_text
            ]
        ]

    # `place` is the row's expected rank within its language under a random ordering.
    lang_count = F.create_map(
        *(F.lit(value) for entry in lang_counts.items() for value in entry)
    )[F.col("lang")]
    rank = (
        F.pmod(F.xxhash64("doc_id", "text", F.lit(config.seed)), F.lit(2**52))
        / 2**52
        * lang_count
    )
    sampled = valid_docs.withColumn("place", rank).filter(
        F.col("place") < config.sample_rows / len(lang_counts)
    )
    buckets = make_text_udf_column(sample_subwords, {"buckets": pa.list_(pa.int32())})[
        "buckets"
    ]
    return (
        sampled.select("place", "lang", buckets.alias("buckets"))
        .orderBy("place", "lang")
        .limit(config.sample_rows)
    )


def _run_sgd(
    embeddings: np.ndarray,
    weights: np.ndarray,
    examples: Iterator[tuple[np.ndarray, int]],
    config: TrainingConfig,
) -> None:
    """Minimise cross-entropy with in-place, per-example updates and a learning rate that decays linearly to zero."""
    for step, (subwords, target) in enumerate(examples):
        lr = config.learning_rate * (1 - step / config.steps)
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = counts.astype(np.float32) / len(subwords)
        vectors = embeddings[buckets]
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[target] -= 1
        # L2-normalise so updates do not vanish for long texts, whose relative subword frequencies are tiny.
        embeddings[buckets] = vectors - np.outer(
            frequencies / np.linalg.norm(frequencies), lr * (weights @ error)
        )
        weights -= np.outer(mean_embedding, lr / 10 * error)


def _calibrate_model(
    model: LanguageModel, examples: list[tuple[np.ndarray, int]]
) -> LanguageModel:
    """Calibrate scores with length-dependent temperature scaling.

    As in Platt scaling, soft targets prevent overconfidence when the sample is classified perfectly.
    """
    mean_embeddings = np.array(
        [model.embeddings[subwords].mean(axis=0) for subwords, _ in examples],
        np.float64,
    )
    sizes = np.array([len(subwords) for subwords, _ in examples], np.float64)
    one_hot = np.eye(len(model.languages))[[target for _, target in examples]]
    soft_targets = (one_hot * len(examples) + 1) / (
        len(examples) + len(model.languages)
    )
    param_grid = product(
        np.geomspace(2**-10, 2**6, 65).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0)
    )
    best_model = max(
        (
            replace(model, sharpness=sharpness, length_power=power)
            for sharpness, power in param_grid
        ),
        key=lambda candidate: np.sum(
            soft_targets
            * np.log(candidate.probabilities(mean_embeddings, sizes) + 1e-300)
        ),
    )
    coverage = [model.familiar[subwords].mean() for subwords, _ in examples]
    return replace(best_model, usual_familiarity=float(np.quantile(coverage, 0.005)))


def predict_language(
    spark: SparkSession, model: LanguageModel, least_score: float = 0.5
) -> Column:
    """Return a (lang_pred, score, rejected) struct column computed from the untruncated `text` column.

    A text scoring below `least_score` is `rejected` but still gets its most likely language, with ties broken
    alphabetically. Null texts and texts without letters get 'und' with score 0, as do all texts if the model
    has no languages. The size of the broadcast model is determined by its bucket count and dimensions.
    """
    model_bc = broadcast_with_code(spark, model)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        languages, scores = model_bc.value.predict(texts)
        return [languages, scores, scores < least_score]

    return make_text_udf_column(predict, _PREDICTION_FIELDS)


def identify_languages(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row. Null or duplicate IDs are passed through."""
    return select_document_fields(
        docs, predict_language(docs.sparkSession, model, least_score)
    )
