"""Utilities for scanning documents for text spans, redacting them and reporting on them."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import select_document_fields, make_text_udf_column


class Span(NamedTuple):
    """The half-open code point range [`start`, `end`). A `base` span is detected by a fixed rule alone."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


Scanner = Callable[[str], list[Span]]

_SPAN_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()))
)


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then in `kinds` order."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def make_containment_check(spans: Sequence[Span]) -> Callable[[int, int], bool]:
    """Return a predicate for whether (start, end) lies within a single span. `spans` must be sorted by start."""
    starts = [span.start for span in spans]
    max_ends = [0, *accumulate((span.end for span in spans), max)]
    return lambda start, end: max_ends[bisect_right(starts, start)] >= end


def scan_documents(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return (doc_id, spans) for every row."""
    spans_col = make_text_udf_column(
        lambda texts: [list(map(scanner, texts.to_pylist()))],
        {"spans": pa.list_(_SPAN_TYPE)},
    )
    return select_document_fields(docs, spans_col)


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact_documents(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Redact the detected spans in `text`, preserving all rows and columns. Null text stays null."""
    redacted_col = make_text_udf_column(
        lambda texts: [
            [redact_text(text, scanner(text)) for text in texts.to_pylist()]
        ],
        {"text": pa.string()},
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redacted_col["text"])
    )


def span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's count per base kind, a digest of its base spans, and all its spans and scores.

    Spans are formatted as comma-separated `kind:start:end` entries.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return spans_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_join(
            F.transform("spans", lambda span: F.round(span["score"], 3).cast("string")),
            ",",
        ).alias("scores"),
    )
