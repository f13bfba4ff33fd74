"""Detect and redact PII in a single scan with no shuffle. The model is a few kilobytes and ships in the task closure."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.llm.pii.detector import SPAN_FIELDS, Detector, Span
from riskloom.llm.rows import input_col, restore_input_columns, prefix_input_columns
from riskloom.llm.texts import make_text_udf, with_edited_text


def with_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column of the PII in ``text`` (``kind``, ``start``, ``end``, ``certain``, ``probability``).

    Well-formed email addresses, IPv4 addresses, 16- to 19-digit card numbers and international phone numbers are
    flagged ``certain``. The model detects additional formats and kinds. Spans use code point offsets, are sorted by
    kind and start, and may overlap. Null or empty text yields no spans, and long text is not truncated.

    Rows are processed independently, so duplicate rows get identical spans and empty input gives empty output. Input
    columns are preserved, except that an existing ``spans`` column is overwritten.
    """

    def detect_spans(data: bytes) -> list[Span]:
        return detector.spans(data.decode(errors="replace"))

    detect_udf = make_text_udf(
        detect_spans,
        f"array<struct<{SPAN_FIELDS}, certain: boolean, probability: double>>",
    )
    return docs.withColumn("spans", detect_udf("text"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that ``with_personal_data`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. ``n_chars``, if present, is updated to match the redacted text.
    Documents without spans, including those with null text, are returned unchanged.
    """

    def redact_text(data: bytes) -> str | None:
        text = data.decode(errors="replace")
        spans = detector.spans(text)
        return mask_spans(text, spans) if spans else None

    return restore_input_columns(
        with_edited_text(
            prefix_input_columns(docs),
            make_text_udf(redact_text, "string")(input_col("text")),
        )
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder for the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
