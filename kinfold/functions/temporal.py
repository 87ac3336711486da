"""Lenient date and timestamp parsing, and arithmetic independent of the session time zone."""

import re
from collections.abc import Sequence

from kinfold.functions.cleaning import DIGIT
from kinfold.functions.sql import literal

ISO_DATE = "yyyy-MM-dd"

# Regex for each supported date format field. Year zero is invalid.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)" + DIGIT + "{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": DIGIT + "{2}",
    "M": DIGIT + "{1,2}",
    "dd": DIGIT + "{2}",
    "d": DIGIT + "{1,2}",
}
_TIME_OF_DAY = (
    rf"[ T](?:[01]{DIGIT}|2[0123]):[012345]{DIGIT}:[012345]{DIGIT}(?:\.{DIGIT}+)?"
)
_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that matches strings in the given date format."""
    patterns = []
    for token in re.finditer(r"([A-Za-z])\1*|.", date_format):
        if token[1] and token[0] not in _FIELD_PATTERNS:
            raise ValueError(
                f"Unsupported field {token[0]!r} in date format {date_format!r}"
            )
        patterns.append(_FIELD_PATTERNS.get(token[0], re.escape(token[0])))
    return "".join(patterns)


def parse_date_strict(text: str, date_format: str) -> str:
    """Parse a date, returning null unless the entire string is a valid date in ``date_format``."""
    pattern = literal(rf"\A{_date_format_to_regex(date_format)}\z")
    if date_format == ISO_DATE:
        parsed = f"try_cast({text} AS DATE)"
    else:
        parsed = f"try_to_date({text}, {literal(date_format)})"
    return f"if({text} RLIKE {pattern}, {parsed}, NULL)"


def lenient_date(text: str, formats: Sequence[str] = (ISO_DATE,)) -> str:
    """Parse a date using the first matching format, returning null if none match."""
    return f"coalesce({', '.join(parse_date_strict(text, fmt) for fmt in formats)})"


def lenient_timestamp(text: str) -> str:
    """Parse an ISO date or datetime as ``TIMESTAMP_NTZ``, returning null if it is invalid.

    Any UTC offset is dropped without conversion. Fractional seconds are truncated to microseconds.
    """
    pattern = literal(
        rf"\A({_date_format_to_regex(ISO_DATE)}(?:\z|{_TIME_OF_DAY})){_ZONE}?\z"
    )
    return f"try_cast(regexp_extract({text}, {pattern}, 1) AS TIMESTAMP_NTZ)"


def recency_sort_key(timestamp: str, nulls_first: bool = False) -> str:
    """Build an ascending sort key that orders timestamps newest first, nulls last by default."""
    null_sentinel = f"INTERVAL '{'-' if nulls_first else ''}99999999' DAY"
    return f"coalesce(TIMESTAMP_NTZ'1970-01-01' - {timestamp}, {null_sentinel})"


def seconds_between(start: str, end: str) -> str:
    """Compute the elapsed time between two ``TIMESTAMP_NTZ`` values in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def format_year_month(timestamp: str) -> str:
    """Format a ``TIMESTAMP_NTZ`` value as ``yyyy-MM``."""
    return f"left(string(date({timestamp})), 7)"
