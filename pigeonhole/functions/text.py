"""Text normalization and fixed-width formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase text, for comparisons that ignore case and surrounding spaces."""
    return F.upper(F.trim(text))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def zero_pad(digits: Column, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike `lpad`, truncation keeps the rightmost digits."""
    return F.right(F.concat(F.lit("0" * width), digits.cast("string")), F.lit(width))


def concat_non_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate the parts that are neither null nor empty. The result is never null."""
    return F.concat_ws(separator, *(F.nullif(part, F.lit("")) for part in parts))
