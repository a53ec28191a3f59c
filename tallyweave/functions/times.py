"""Timestamp parsing, formatting and truncation.

Exports contain wall-clock timestamps. Spark's parsing, formatting and truncation functions use the
session time zone and shift timestamps that fall in a daylight-saving gap, so this module relies on
casts and subtraction on ``timestamp_ntz``, which are time zone independent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import as_column, strip_text

UNDATED = "undated"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A date with an optional time. A UTC offset is allowed only after seconds, and is ignored.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\s*+((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?|(?:[ T]\d\d:\d\d)?(?!\S)))"
    r"(?:Z|[+-]\d\d:\d\d)?\s*\z"
)
# day/month/year hour:minute, as in 23/08/24 2:23. The second branch consumes any other text.
_DAY_FIRST_TIMESTAMP_PATTERN = r"(?s)\A(?:(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d?)|.*)\z"
_TWO_DIGIT_YEAR_PIVOT = "69"
_DATE_FIELD_PATTERNS = {
    "yyyy": r"((?!0000)\d{4})",
    **dict.fromkeys(("MM", "dd"), r"(\d\d)"),
    **dict.fromkeys(("M", "d"), r"(\d\d?)"),
}


def parse_timestamp(column: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp, falling back to ``formats`` in order; return null if none match."""
    iso_ts = F.regexp_extract(
        as_column(column).cast("string"), _ISO_TIMESTAMP_PATTERN, 1
    ).try_cast("timestamp_ntz")
    return F.coalesce(iso_ts, *(parse_with_format(column, fmt) for fmt in formats))


def parse_with_format(column: Column | str, fmt: str) -> Column:
    """Parse the entire trimmed value as a timestamp in ``fmt``, or return null if invalid.

    A numeric date, such as ``d/M/yyyy``, may be followed by a space and ``H:mm`` or ``H:mm:ss``.
    Any other format is treated as a Spark datetime pattern.
    """
    text = strip_text(column)
    tokens = re.split(r"([A-Za-z]+)", fmt)
    fields = tokens[1::2]
    field_symbols = [field[0] for field in fields]
    if sorted(field_symbols) != sorted("yMd") or not _DATE_FIELD_PATTERNS.keys() >= set(
        fields
    ):
        pattern = F.lit(fmt)
        is_parseable = F.try_to_timestamp(text, pattern).isNotNull()
        return F.when(is_parseable, F.to_timestamp_ntz(text, pattern))
    date_regex = "".join(
        _DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    # The second branch consumes any other text.
    timestamp_regex = rf"(?s)\A(?:{date_regex}( \d\d?:\d\d(?::\d\d)?)?|.*)\z"
    iso_replacement = "-".join(
        f"${field_symbols.index(symbol) + 1}" for symbol in "yMd"
    )
    return F.regexp_replace(text, timestamp_regex, f"{iso_replacement}$4").try_cast(
        "timestamp_ntz"
    )


def parse_day_first(column: Column | str) -> Column:
    """Parse ``d/M/yy H:m``, or return null. Years 69 to 99 map to 19xx and all others to 20xx."""
    year_first = F.regexp_replace(
        strip_text(column), _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4"
    )
    century = F.when(year_first >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    return F.concat(century, year_first).try_cast("timestamp_ntz")


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def format_date(ts: Column | str) -> Column:
    """Format as ``yyyy-MM-dd``, preserving nulls."""
    return as_column(ts).cast("date").cast("string")


def format_datetime(ts: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds and preserving nulls."""
    return F.substring(as_column(ts).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def format_month(ts: Column | str) -> Column:
    """Format a timestamp, date or date string as ``yyyy-MM``, preserving nulls."""
    return F.substring(as_column(ts).cast("string"), 1, len("yyyy-MM"))


def to_period(ts: Column | str) -> Column:
    """Return the ``yyyy-MM`` partition value, or ``UNDATED`` if the timestamp is null."""
    return F.coalesce(format_month(ts), F.lit(UNDATED))


def format_dates(ts: Column | str) -> tuple[Column, Column]:
    """Return the date and datetime strings used in the cleaned tables."""
    return format_date(ts), format_datetime(ts)


def floor_to_minute(ts: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return _floor_to_day(ts) + F.make_dt_interval(hours=F.hour(ts), mins=F.minute(ts))


def floor_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return _floor_to_day(ts) + F.make_dt_interval(hours=F.hour(ts))


def epoch_micros(ts: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for exact timestamp arithmetic."""
    seconds = (as_column(ts) - timestamp_ntz_literal("1970-01-01")).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("long")


def _floor_to_day(ts: Column | str) -> Column:
    return as_column(ts).cast("date").cast("timestamp_ntz")
