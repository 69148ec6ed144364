"""Test language identification accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.language import TrainingConfig, fit_language_model, identify_languages
from riskloom.llm.queries import language_report
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql

FAST_TRAINING_CONFIG = TrainingConfig(sample_rows=300, steps=3000)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    """Build an imbalanced training set with 90% of the texts in one language."""
    rng = random.Random(6)
    languages = ["aa"] * 900 + ["bb", "cc"] * 50
    rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate(languages)
    ]
    return [
        *rows,
        rows[0],
        (None, "kato", "aa"),
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, "kato", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(
        make_labelled_df(spark, training_rows), FAST_TRAINING_CONFIG
    )


def test_classifies_short_unseen_texts_in_rare_and_common_languages(model):
    rng = random.Random(7)
    assert model.languages == list(SYLLABLES)
    for language in SYLLABLES:
        predictions, scores = model.predict(
            pa.array([generate_text(rng, 4, language).upper() for _ in range(200)])
        )
        assert (predictions == language).mean() >= 0.99 and (
            scores >= 0.5
        ).mean() >= 0.99


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(8)

    def generate_rows(n_rows: int, n_words: int) -> list[tuple]:
        weights = {"near": [3, 2] * 7 + [1], "far": [2, 3] * 7 + [1]}
        labels = rng.choices(list(weights), k=n_rows)
        texts = [
            " ".join(rng.choices(SYLLABLES["aa"], weights[label], k=n_words))
            for label in labels
        ]
        return list(zip(range(n_rows), texts, labels))

    fitted_model = fit_language_model(
        make_labelled_df(spark, generate_rows(400, 300)), TrainingConfig(steps=6000)
    )
    accuracies = []
    for n_words in (4, 60):
        _, texts, labels = zip(*generate_rows(2000, n_words))
        predictions, scores = fitted_model.predict(pa.array(texts))
        accuracies.append((predictions == np.array(labels)).mean())
        assert scores.mean() == pytest.approx(accuracies[-1], abs=0.05)
    assert accuracies[0] < 0.75 and accuracies[1] > 0.88


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(9)
    mixed_text = f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 200_000, 'bb')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € …́"),
        (4, "ελληνικά και 漢字"),
        (None, "kato nima"),
        *[(5, mixed_text)] * 2,
    ]
    result = identify_languages(make_documents_df(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {by_id[doc_id][1:] for doc_id in (1, 2, 3)} == {("und", 0, True)}
    assert by_id[4].rejected and by_id[4].lang_pred in SYLLABLES
    assert [
        (by_id[doc_id].lang_pred, by_id[doc_id].rejected) for doc_id in (None, 5)
    ] == [("aa", False), ("bb", False)]
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_training_is_independent_of_row_order_and_partitioning(
    spark, training_rows, model
):
    refitted_model = fit_language_model(
        make_labelled_df(spark, training_rows[::-1]).repartition(3),
        FAST_TRAINING_CONFIG,
    )
    np.testing.assert_array_equal(refitted_model.embeddings, model.embeddings)


@pytest.mark.parametrize("rows, language", [([], "und"), ([(1, "k", "aa")], "aa")])
def test_handles_empty_or_single_row_training_set(spark, rows, language):
    fitted_model = fit_language_model(
        make_labelled_df(spark, rows), FAST_TRAINING_CONFIG
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, "kato")]), fitted_model)
        .first()
        .lang_pred
        == language
    )


def test_language_report_is_accurate_on_held_out_documents(spark, medium_tables):
    docs_pdf = run_sql("FROM documents", medium_tables).to_pandas()
    report_pdf = language_report(spark, medium_tables).toPandas().merge(docs_pdf)
    assert report_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in report_pdf["doc_id"]
    ]
    assert (report_pdf["lang"] == report_pdf["lang_pred"])[
        report_pdf["held_out"]
    ].mean() >= 0.98
    assert report_pdf["rejected"].mean() < 0.01
