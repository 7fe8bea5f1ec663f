"""Text helpers: stripping, trimming, key building and field splitting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator and record terminator of delivered feeds.
FIELD_SEPARATOR = "^%~"
RECORD_DELIMITER = "^*~"


def literal_pattern(text: str) -> str:
    """A regular expression matching ``text`` literally."""
    return re.escape(text)


def strip_chars(c: Column, chars: str = '"[]') -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def trim_spaces(c: Column) -> Column:
    """Trim U+0020 spaces at both ends; tabs and line breaks stay."""
    return F.trim(c, F.lit(" "))


def clean_name(c: Column) -> Column:
    """Quotes and brackets removed, then spaces trimmed."""
    return trim_spaces(strip_chars(c))


def combined_key(*parts: Column, sep: str = "|") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def split_fields(value: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """All fields of a record, trailing empty ones included."""
    return F.split(value, literal_pattern(separator), -1)


def split_tokens(value: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Fields of a record with trailing empty fields dropped.

    Inner empty fields are kept; a record of only separators (or no text)
    gives an empty array.
    """
    sep = literal_pattern(separator)
    trimmed = F.regexp_replace(value, f"({sep})+\\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")
                  ).otherwise(F.split(trimmed, sep, -1))


def is_blank_record(value: Column) -> Column:
    """True for records of only spaces, tabs, CR or LF (empty included)."""
    return value.rlike(r"\A[ \t\r\n]*\z")
