"""Test PII detection against reference regexes. All addresses and numbers are synthetic or published test values."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    personal_spans,
    redact_personal_data,
)
from riskloom.llm.spans import span_report
from tests.llm.support import make_documents_df, to_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a_@.. -+(1é😀",
    "b.c",
    "@d.e",
    "0001",
    "256",
    "1.2.",
    "+15550100",
    CARD_NUMBER,
]


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate: str) -> bool:
        luhn_terms = [
            [digit, 2 * digit - 9 * (digit > 4)][i % 2]
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16))
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in personal_spans(text) if span.base
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, found",
    [
        (
            "pay DE89 3704 0044 0532 0130 00 now",
            {"iban": "DE89 3704 0044 0532 0130 00"},
        ),
        ("to BE68 5390 0754 7034 ASAP", {"iban": "BE68 5390 0754 7034"}),
        ("GB82WEST12345698765432.", {"iban": "GB82WEST12345698765432"}),
        ("GB83WEST12345698765432.", {}),
        ("my SSN is 123-45-6789", {"ssn": "123-45-6789"}),
        ("part 123-45-6789", {}),
        ("my SSN is 666-45-6789", {}),
        ("call (202) 555-0143 today", {"national_phone": "(202) 555-0143"}),
        ("call about order 202-555-0143", {}),
        ("call +1 (202) 555-0143", {}),
        ("from 2001:db8::1 at 20:15:30", {"ipv6": "2001:db8::1"}),
        (f"card {CARD_NUMBER} 12 2031", {"grouped_card": CARD_NUMBER}),
    ],
)
def test_extended_kinds_are_validated_by_checksum_and_context(text, found):
    assert {
        span.kind: text[span.start : span.end]
        for span in personal_spans(text)
        if not span.base
    } == found


def test_context_adjusts_scores_without_dropping_base_spans():
    penalized, neutral, boosted = (
        personal_spans(f"{word} {CARD_NUMBER}")[0].score
        for word in ("invoice", "the", "Visa")
    )
    assert penalized < neutral < boosted


def test_handles_edge_case_rows(spark):
    long_text = (
        "a" * 300_000
        + " "
        + "1" * 300_000
        + " x "
        + "1." * 100_000
        + "x "
        + "a@" * 100_000
        + " z@example.org"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.cd"),
        (3, "10.0.0.1"),
        (3, "10.0.0.1"),
        (4, long_text),
    ]
    report = span_report(
        find_personal_data(make_documents_df(spark, rows)), BASE_KINDS
    ).collect()
    expected_counts = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 1, 0),
        (3, 0, 1),
        (3, 0, 1),
        (4, 1, 25_000),
    ]
    assert to_sorted_tuples(row[:3] for row in report) == to_sorted_tuples(
        expected_counts
    )
    assert {row.doc_id: row.spans for row in report}[None] == "email:2:8"
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in report
    )
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_redaction_preserves_rows_and_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, None), (2, "é 1.2.3.4@example.org, +1 202 555 0143!")]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        None,
        "é [EMAIL], [PHONE]!",
    ]
