"""Column expressions for string cleaning and extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, trim

# Captures a trailing "<word> Street" that is preceded by other text. Matching a single leading
# character rather than a sequence keeps the search linear on very long lines.
STREET_PATTERN = r"[^\n]\s+([a-zA-Z]+\s+Street)\z"


def extract_street_name(address_line: Column | str) -> Column:
    """'Vero Street' for '4 Old Vero Street'; '' if the line names no such street."""
    return regexp_extract(address_line, STREET_PATTERN, 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that manually entered values can be compared."""
    return lower(trim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply ``normalize_text`` and convert blank strings to null."""
    return nullif(normalize_text(text), lit(""))
