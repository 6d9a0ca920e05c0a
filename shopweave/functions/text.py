"""String predicates and normalization helpers."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map accented Latin letters to base letters. Letters with a stroke have no NFD decomposition.
_BASE_LETTERS = {"ø": "o", "đ": "d", "ł": "l"} | {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column | str) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return matches(text, r"\s*+")


def is_missing(text: Column | str) -> Column:
    """Return whether the string is null or empty. The result is never null."""
    return F.coalesce(as_column(text) == "", F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_id(text: Column | str) -> Column:
    """Trim surrounding spaces from an ID and lowercase its ASCII letters."""
    return ascii_lower(F.trim(text))


def normalize_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, stripping diacritics and punctuation."""
    folded = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    stripped = F.regexp_replace(folded, r"[\u0300-\u036f'\u2019]", "")
    return F.regexp_extract_all(stripped, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def hash_columns(*columns: Column | str) -> Column:
    """Return a null-safe, 32-byte SHA-256 digest of the column values."""
    values = F.struct(
        *(as_column(column).alias(str(i)) for i, column in enumerate(columns))
    )
    return F.unhex(F.sha2(F.to_json(values), 256))
