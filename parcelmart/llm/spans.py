"""Text span redaction. Offsets are zero-based code point indices, and `end` is exclusive."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, make_valid_utf8, size, when

from parcelmart.llm.workers import row_udf

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
REDACTION_MARKER = "[REDACTED]"


def redact_spans(
    spark: SparkSession, text: Column, spans: Column, marker: str = REDACTION_MARKER
) -> Column:
    """Replace each group of overlapping spans with one marker. Null text and text without spans are unchanged."""

    def redact(row_text: str | None, row_spans: list[dict] | None) -> str | None:
        if row_text is None:
            return None
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [row_text[cursor : span["start"]], marker]
            cursor = max(cursor, span["end"])
        return "".join([*parts, row_text[cursor:]])

    # Only the few texts that have spans are sent to the Python UDF.
    text_to_redact = when(size(spans) > 0, make_valid_utf8(text))
    return coalesce(row_udf(spark, redact, "string")(text_to_redact, spans), text)
