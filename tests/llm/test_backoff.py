"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from riskloom.llm.backoff import score_documents
from tests.llm.support import make_documents_df, generate_text


def count_ngrams(texts: list, order: int) -> Counter:
    tokenized = [(text or "").lower().split() for text in texts]
    return Counter(
        tuple(words[end - size : end])
        for words in tokenized
        for end in range(1, len(words) + 1)
        for size in range(min(order, end) + 1)
    )


def brute_force_backoff_score(text: str | None, counts: Counter, order: int) -> tuple:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = (text or "").lower().split()
    ngrams = [
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = sum(math.log10(score(ngram)) for ngram in ngrams)
    unseen_counts = sum(not counts[ngram] for ngram in ngrams), sum(
        not counts[ngram[-1:]] for ngram in ngrams
    )
    return (
        len(words),
        *unseen_counts,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def assert_scores(actual, expected: list[tuple]) -> None:
    sorted_results = (
        sorted(map(tuple, rows), key=lambda row: str(row[0]))
        for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["a", "B", "b", "é", "É", f"rare{i}"], k=i))
        for i in range(25)
    ]
    return [
        *enumerate([*texts, None, " \n", generate_text(rng, 30_000)]),
        (None, "a b c"),
        (40, "x y z"),
        (40, "x y z"),
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(in_small_pieces, rows, order):
    counts = count_ngrams([text for _, text in rows], order)
    expected = [
        (
            doc_id,
            *brute_force_backoff_score(
                text, counts - count_ngrams([text], order), order
            ),
        )
        for doc_id, text in rows
    ]
    assert_scores(
        score_documents(make_documents_df(in_small_pieces, rows), order=order), expected
    )


@pytest.mark.parametrize("corpus_rows", [0, 20])
def test_uses_ngram_counts_from_separate_corpus(spark, rows, corpus_rows):
    counts = count_ngrams([text for _, text in rows[:corpus_rows]], 3)
    actual = score_documents(
        make_documents_df(spark, rows[10:]),
        make_documents_df(spark, rows[:corpus_rows]),
    )
    assert_scores(
        actual,
        [
            (doc_id, *brute_force_backoff_score(text, counts, 3))
            for doc_id, text in rows[10:]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents_df(spark, [])).count() == 0
