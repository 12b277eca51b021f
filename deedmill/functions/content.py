"""Predicates for validating downloaded binary content."""

from pyspark.sql import Column
from pyspark.sql.functions import decode, lit, startswith, substring

_TAIL_BYTES = 64


def has_pdf_header(content: Column) -> Column:
    return startswith(content, lit(b"%PDF-"))


def is_complete_pdf(content: Column) -> Column:
    """Check for a PDF header and a trailing EOF marker to detect truncated downloads."""

    def has_eof_marker(data: Column) -> Column:
        return decode(data, "ISO-8859-1").rlike(r"%%EOF\s*\z")

    # Checking the tail is enough for nearly every file; fall back to a full scan for the rest.
    tail = substring(content, -_TAIL_BYTES, _TAIL_BYTES)
    return has_pdf_header(content) & (has_eof_marker(tail) | has_eof_marker(content))
