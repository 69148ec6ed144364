"""PII detection: patterns find candidate spans, checksums validate them, and context words adjust their score.

The four base kinds are reported whenever they pass validation. The extra kinds are reported only when their
score reaches a threshold, so a number in a common format needs a supporting context word nearby. Every
pattern is written to scan in linear time on any input.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.llm.spans import (
    Span,
    make_containment_check,
    sort_spans,
    redact_documents,
    scan_documents,
)

BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DIGITS = "0123456789"
_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Context words that boost a kind's score (English, German, French and Spanish), and words that lower any score.
_EMAIL_CONTEXT_WORDS = frozenset(
    "email mail contact write kontakt courriel correo".split()
)
_IP_CONTEXT_WORDS = frozenset(
    "ip ipv address host client login adresse dirección".split()
)
_CARD_CONTEXT_WORDS = frozenset(
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta".split()
)
_PHONE_CONTEXT_WORDS = frozenset(
    "phone telephone tel call mobile cell fax telefon handy téléphone teléfono móvil".split()
)
_IBAN_CONTEXT_WORDS = frozenset(
    "iban bank account transfer konto compte virement cuenta".split()
)
_SSN_CONTEXT_WORDS = frozenset("ssn social security taxpayer".split())
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy placeholder version isbn serial order invoice tracking".split()
)


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits (ISO 13616)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_card(text: str, fewest_digits: int) -> bool:
    digits = _extract_digits(text)
    return fewest_digits <= len(digits) <= 19 and passes_luhn(digits)


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text).version == 6
    except ValueError:
        return False


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding outward from each @; matching from the left would rescan every long word."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else start


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN candidates anchored on their check digits, trimming short trailing words that look like a group."""
    for match in re.finditer(
        r"[0-9](?<=\b[A-Z]{2}[0-9])[0-9](?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        text,
    ):
        start = match.start() - 2
        ends = [
            match.end(),
            *(i for i in range(match.end() - 1, start, -1) if text[i] == " "),
        ]
        yield start, next(
            (end for end in ends if _is_iban(text[start:end])), match.end()
        )


def _make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. `score` is the score of a validated span before context adjustment."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting_words: frozenset[str]

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = f"{text[max(0, start - _CONTEXT_CHARS) : start]} {text[end : end + _CONTEXT_CHARS]}"
                words = set(_WORD_PATTERN.findall(context.lower()))
                adjustment = _SUPPORT * bool(
                    words & self.supporting_words
                ) - _DOUBT * bool(words & _NEGATIVE_CONTEXT_WORDS)
                yield Span(
                    self.kind,
                    start,
                    end,
                    min(1.0, max(0.0, self.score + adjustment)),
                    self.kind in BASE_KINDS,
                )


# Lookbehinds come after each pattern's first character so the regex engine can skip ahead to that character.
_IPV4_MATCHER = _make_regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_IPV6_MATCHER = _make_regex_matcher(
    r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_CARD_MATCHER = _make_regex_matcher(r"[0-9](?:[ -]?[0-9])++")
_GROUPED_CARD_MATCHER = _make_regex_matcher(
    r"[2-6](?<!\w.)[0-9]{3}(?:([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{9}|[0-9]{11})(?!\w)"
)
_PHONE_MATCHER = _make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE_MATCHER = _make_regex_matcher(
    r"[(0-9](?<![\w+].)(?:(?<=\()[0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?<!\()[0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
    r"|(?<=0)[1-9](?:[ ./-]?[0-9]){8,10})(?!\w)"
)
_SSN_MATCHER = _make_regex_matcher(
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
)

_EMAIL_RECOGNIZER = Recognizer("email", _find_emails, bool, 0.85, _EMAIL_CONTEXT_WORDS)
_BASE_NUMBER_RECOGNIZERS = (
    Recognizer("ip", _IPV4_MATCHER, _is_ipv4, 0.6, _IP_CONTEXT_WORDS),
    Recognizer(
        "card",
        _CARD_MATCHER,
        partial(_is_card, fewest_digits=14),
        0.65,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _PHONE_MATCHER,
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
)
_EXTRA_NUMBER_RECOGNIZERS = (
    Recognizer("iban", _find_ibans, _is_iban, 0.85, _IBAN_CONTEXT_WORDS),
    Recognizer("ipv6", _IPV6_MATCHER, _is_ipv6, 0.6, _IP_CONTEXT_WORDS),
    Recognizer(
        "grouped_card",
        _GROUPED_CARD_MATCHER,
        partial(_is_card, fewest_digits=13),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone", _NATIONAL_PHONE_MATCHER, bool, 0.3, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "ssn", _SSN_MATCHER, _is_social_security_number, 0.4, _SSN_CONTEXT_WORDS
    ),
)
KINDS = tuple(
    recognizer.kind
    for recognizer in (
        _EMAIL_RECOGNIZER,
        *_BASE_NUMBER_RECOGNIZERS,
        *_EXTRA_NUMBER_RECOGNIZERS,
    )
)


def personal_spans(text: str, least_score: float = 0.5) -> list[Span]:
    """Return all base spans, plus extra spans that reach `least_score` and are not contained in a base span."""
    spans = list(_EMAIL_RECOGNIZER.spans(text))
    if not any(digit in text for digit in _DIGITS):
        return spans
    spans = sort_spans(
        spans
        + [
            span
            for recognizer in _BASE_NUMBER_RECOGNIZERS
            for span in recognizer.spans(text)
        ],
        KINDS,
    )
    is_contained = make_containment_check(spans)
    extra_spans = [
        span
        for recognizer in _EXTRA_NUMBER_RECOGNIZERS
        for span in recognizer.spans(text)
        if span.score >= least_score and not is_contained(span.start, span.end)
    ]
    return sort_spans(spans + extra_spans, KINDS)


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Detect PII and return (doc_id, spans) for every row, in one pass without a shuffle.

    Each span is (kind, start, end, score, base) with code point offsets, sorted by start and then in `KINDS` order.
    Base spans of the same kind never overlap, and substrings of a candidate that fails validation are not retried.
    Null or empty text has no spans. Ids are passed through unchanged, including nulls and duplicates.
    """
    return scan_documents(docs, partial(personal_spans, least_score=least_score))


def redact_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Replace the spans found by `find_personal_data` with placeholders such as `[EMAIL]` and `[CARD]`."""
    return redact_documents(docs, partial(personal_spans, least_score=least_score))
