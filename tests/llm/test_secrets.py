"""Test secret scanning against reference regexes and randomly generated keys. All credentials are fake."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    adjust_p_values,
    infer_encoding,
)
from riskloom.llm.secrets import BASE_KINDS, find_secrets, redact_secrets, secret_spans
from riskloom.llm.spans import span_report
from tests.llm.support import make_documents_df, to_sorted_tuples, generate_words

TEXT_FRAGMENTS = [
    *"\"' :=.xé😀\n",
    "toKen",
    "API_KEY",
    "apikey",
    "passwd",
    "ſecret",
    "toKen",
    "AKIA",
    "AB12CD",
    "0123456789ab",
]
NON_SECRET_TEXT = """
    internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean getElementsByTagNameNS
    /usr/local/lib/python3/site-packages how-to-train-a-model-in-2024-part-1 MAX_CONNECTIONS_PER_HOST
    convertUtf8ToUtf16Buffer abcdefghijklmnopqrstuvwxyz0123456789 ------------------------ aaaaaaaaaaaaaaaaaaaaaaaa
    A1b2A1b2A1b2A1b2A1b2A1b2 31415926535897932384626433 XMLHttpRequestEventTarget test_results_2023_final_v2
"""


def find_reference_spans(text: str) -> list[tuple]:
    rules = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 16),
        "hex": (r"([0-9a-f]+)", 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_len) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_encoded_string(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "token=", "c0ffee" * 4]), max_size=16)
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in secret_spans(text) if span.base
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "encoding", ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
)
def test_detects_random_keys_with_higher_recall_for_longer_keys(encoding):
    rng = random.Random(1)
    detections = {
        n: sum(
            bool(secret_spans(f"use {generate_encoded_string(rng, encoding, n)} here"))
            for _ in range(300)
        )
        for n in (20, 48)
    }
    assert 240 <= detections[20] <= detections[48] and detections[48] >= 294


def test_ordinary_long_words_are_not_flagged():
    rng = random.Random(2)
    compounds = ["".join(generate_words(rng, 6)).capitalize() for _ in range(500)]
    assert [
        word for word in NON_SECRET_TEXT.split() + compounds if secret_spans(word)
    ] == []

    key = "sk_test_" + generate_encoded_string(rng, "base62", 40)
    text = f"{NON_SECRET_TEXT} {key} {NON_SECRET_TEXT}"
    assert [text[span.start : span.end] for span in secret_spans(text)] == [key]


def test_each_randomness_test_detects_its_target_pattern():
    skewed = "0a0a00a0" * 8
    single_class = "abcdef" * 10
    alternating = "081f2a3b4c5d6e79" * 4
    sequential = "0123456789abcdef" * 4
    for i, token in enumerate([skewed, single_class, alternating, sequential]):
        assert run_randomness_tests(token, "hex")[i] < 1e-4
    assert run_randomness_tests(sequential, "hex")[0] == 1

    rng = random.Random(3)
    rejections = Counter(
        i
        for _ in range(1000)
        for i, p in enumerate(
            run_randomness_tests(generate_encoded_string(rng, "hex", 64), "hex")
        )
        if p < 0.05
    )
    assert all(25 <= rejections[i] <= 80 for i in range(4))


def test_infers_narrowest_encoding():
    tokens = [
        "0123",
        "0a1b",
        "0A1B",
        "AZ27",
        "az09",
        "aZ09",
        "word",
        "a+Z/",
        "a-Z_",
        "a-Z/",
    ]
    expected = [
        "decimal",
        "hex",
        "upper_hex",
        "base32",
        "base36",
        "base62",
        "base62",
        "base64",
        "base64url",
        None,
    ]
    assert list(map(infer_encoding, tokens)) == expected


def test_adjusts_p_values_for_false_discovery_rate():
    assert adjust_p_values([0.01, 0.04, 0.03, 0.9], [1] * 4) == pytest.approx(
        [0.04, 0.16 / 3, 0.16 / 3, 0.9]
    )
    assert adjust_p_values([0.03, 0.03], [3, 1]) == pytest.approx([0.04, 0.06])


def test_handles_edge_case_rows(spark):
    long_text = "token" + " " * 300_000 + "f" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 Password: 'made-up-value'"),
        (3, long_text),
        (3, long_text),
    ]
    report_df = span_report(
        find_secrets(make_documents_df(spark, rows)), BASE_KINDS
    ).select("doc_id", "n_assign", "spans")
    expected = [
        (1, 0, ""),
        (2, 0, ""),
        (None, 1, "assign:2:26"),
        *[(3, 0, "hex:300005:600005")] * 2,
    ]
    assert to_sorted_tuples(report_df.collect()) == to_sorted_tuples(expected)
    assert {
        row.text for row in redact_secrets(make_documents_df(spark, rows[:3])).collect()
    } == {None, "", "😀 [ASSIGN]'"}
    assert find_secrets(make_documents_df(spark, [])).count() == 0
