"""Test the pipeline on a synthetic corpus with a test case for each stage. The password in the corpus is fake."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.operators.frames import create_small_dataframe
from riskloom.runtime import stored
from tests.llm.support import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(random.Random(1), 30)


def table(spark, rows):
    return with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    clean_rows = [
        (doc_id, generate_text(rng, 100, lang), lang, "web", 1)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    cases = {
        100: "12345",
        101: "ελληνικά και άλλα",
        102: clean_rows[0][1],
        103: f"{clean_rows[2][1]} kato",
    }
    cases |= {
        104: f"{generate_text(rng, 50)} {BENCHMARK_TEXT}",
        105: f"{generate_text(rng, 50)} password=made-up-value",
    }
    return clean_rows + [
        (doc_id, text, None, None, None) for doc_id, text in cases.items()
    ]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, rows, data_dir, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()

    remaining_ids = {row[0] for row in rows}
    for stage_output, dropped_ids in zip(
        stage_outputs, [{100, 101}, {102, 103}, {104}, set()]
    ):
        remaining_ids -= dropped_ids
        assert stage_output.columns == list(corpus_pipeline.COLUMNS)
        assert sorted(row.doc_id for row in stage_output.collect()) == sorted(
            remaining_ids
        )
    cleaned = {row.doc_id: row for row in stage_outputs[3].collect()}
    assert cleaned[105].text.endswith(" [ASSIGN]") and cleaned[105].n_chars == len(
        cleaned[105].text
    )
    assert all(cleaned[doc_id].text == text for doc_id, text, *_ in rows[:40])

    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    assert {row.doc_id: row.ids for row in encoded} == {
        doc_id: reference_tokenizer.encode(row.text).ids
        for doc_id, row in cleaned.items()
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("secret_scan", [1, 2, 3, 3, 4, None]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rng = random.Random(3)
    duplicate_row = (3, generate_text(rng, 20), "aa", None, None)
    edge_case_rows = [
        (1, None, "aa", None, 0),
        (2, "", None, "web", None),
        duplicate_row,
        duplicate_row,
    ]
    edge_case_rows += [
        (4, generate_text(rng, 100_000), None, None, None),
        (None, generate_text(rng, 20), "aa", None, None),
    ]
    assert (
        sorted(
            (
                row.doc_id
                for row in stage(
                    spark, table(spark, edge_case_rows), data_dir
                ).collect()
            ),
            key=str,
        )
        == kept
    )
    assert stage(spark, table(spark, []), data_dir).count() == 0


def test_language_filter_without_labels_keeps_texts_with_letters(spark, data_dir):
    docs = table(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["kato", "123", None])
        ],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, data_dir).collect()
    ] == [0]
