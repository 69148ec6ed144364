"""Secret detection using regex rules for known formats and randomness tests for all other keys."""

import math
import re
from functools import partial

from pyspark.sql import DataFrame

from riskloom.llm.randomness import (
    ordinary_text_p_value,
    adjust_p_values,
    infer_encoding,
)
from riskloom.llm.spans import (
    Span,
    make_containment_check,
    sort_spans,
    redact_documents,
    scan_documents,
)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_SECRET_KEYWORDS = (b"passw", b"secret", b"token", b"key")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_LONG_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_MIN_TOKEN_LENGTH = 20
_TOKEN_BYTE_MASK = bytes(
    bool(re.fullmatch(r"[A-Za-z0-9+/_-]", chr(byte))) for byte in range(256)
)
_TOKEN_MASK_PATTERN = re.compile(b"\x01" * _MIN_TOKEN_LENGTH + b"+")
# Keys often start with a readable prefix such as 'sk_live_', which is not randomly generated.
_TOKEN_PREFIX_PATTERN = re.compile(
    rf"(?:[a-z]{{2,10}}[_-]){{1,3}}(?=.{{{_MIN_TOKEN_LENGTH}}})"
)


def secret_spans(text: str, false_discovery_rate: float = 0.05) -> list[Span]:
    """Return the rule-based spans in a text, plus any tokens outside them that are too random to be ordinary text."""
    # Encoding one byte per code point preserves offsets and allows fast byte searches as a prefilter.
    ascii_bytes = text.encode("ascii", "replace")
    tokens = [
        match.span()
        for match in _TOKEN_MASK_PATTERN.finditer(
            ascii_bytes.translate(_TOKEN_BYTE_MASK)
        )
    ]
    lowered = ascii_bytes.lower()
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text)
        if any(keyword in lowered for keyword in _SECRET_KEYWORDS)
        else ()
    )
    matches = {
        "assign": [match for match in assignments if len(match[1]) >= 8],
        "access": _ACCESS_KEY_PATTERN.finditer(text),
        "hex": [
            match
            for token in tokens
            for match in _LONG_HEX_PATTERN.finditer(text, *token)
        ],
    }
    base_spans = sort_spans(
        (
            Span(kind, *match.span(), 1.0, True)
            for kind in matches
            for match in matches[kind]
        ),
        KINDS,
    )
    is_covered = make_containment_check(base_spans)
    unmatched_tokens = [token for token in tokens if not is_covered(*token)]
    return sort_spans(
        base_spans + _find_random_tokens(text, unmatched_tokens, false_discovery_rate),
        KINDS,
    )


def _find_random_tokens(
    text: str, tokens: list[tuple[int, int]], false_discovery_rate: float
) -> list[Span]:
    """Test a text's tokens as one hypothesis family, upweighting longer tokens, where the tests have more power."""
    candidates, p_values, weights = [], [], []
    for start, end in tokens:
        prefix = _TOKEN_PREFIX_PATTERN.match(text, start, end)
        body = text[prefix.end() if prefix else start : end]
        encoding = infer_encoding(body)
        if encoding not in (None, "decimal"):
            candidates.append((start, end))
            p_values.append(ordinary_text_p_value(body, encoding))
            weights.append(math.log(len(body)))
    adjusted = zip(candidates, adjust_p_values(p_values, weights))
    return [
        Span("random", *token, 1 - q_value, False)
        for token, q_value in adjusted
        if q_value <= false_discovery_rate
    ]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return (doc_id, spans) for every row, in one pass without a shuffle.

    Each span is (kind, start, end, score, base) with code point offsets, sorted by start and then in `KINDS` order.
    The base kinds are an assignment of eight or more characters to a secret keyword (the span includes the
    keyword); a cloud access key; and 32 or more hexadecimal digits. Every other run of 20 or more base64
    characters is tested for randomness, with the false discovery rate controlled per document. Decimal
    numbers are not tested, since ordinary ones look random too.

    Null or empty text has no spans. Document IDs are passed through, including nulls and duplicates.
    """
    return scan_documents(
        docs, partial(secret_spans, false_discovery_rate=false_discovery_rate)
    )


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Replace the spans detected by `find_secrets` with placeholders such as `[ASSIGN]` and `[RANDOM]`."""
    return redact_documents(
        docs, partial(secret_spans, false_discovery_rate=false_discovery_rate)
    )
