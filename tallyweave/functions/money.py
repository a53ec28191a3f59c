"""Parse and aggregate monetary amounts. Exact decimals keep totals independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import as_column, strip_text

MONEY_TYPE = "decimal(20,4)"
NET_MONEY_TYPE = "decimal(21,4)"
TOTAL_TYPE = "decimal(30,4)"

# Gateway values for an approved response and for the monetary action types.
APPROVED = "Approved"
AUTHORISATION = "Authorisation"
CAPTURE = "Capture"
REFUND = "Refund"

# An unguarded cast would accept non-ASCII digits and take minutes on a ten-digit exponent.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*\z"
_ZERO_BY_EXPONENT_PATTERN = r"\A\s*+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{5,})\s*\z"


def try_number(column: Column | str) -> Column:
    """Parse a decimal with scale 4, or return null. Thousands separators are not accepted."""
    text = as_column(column).cast("string")
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text).try_cast(MONEY_TYPE),
        F.when(text.rlike(_ZERO_BY_EXPONENT_PATTERN), 0),
    )


def try_formatted_number(column: Column | str) -> Column:
    """Apply ``try_number`` after removing thousands separators and quotes, as in ``"1,146.00"``."""
    return try_number(F.replace(F.replace(strip_text(column), F.lit(",")), F.lit('"')))


def to_amount(column: Column | str) -> Column:
    """Parse with ``try_number``, defaulting to 0 for null or invalid values."""
    return or_zero(try_number(column))


def parse_formatted_amount(column: Column | str) -> Column:
    """Parse with ``try_formatted_number``, defaulting to 0 for null or invalid values."""
    return or_zero(try_formatted_number(column))


def or_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def format_amount(column: Column | str) -> Column:
    """Format an amount for keys, trimming zeros past the first decimal (``40.0``, ``10.25``)."""
    return F.regexp_replace(as_column(column).cast("string"), "0{1,3}$", "")


def net_amount(debit: Column | str, credit: Column | str) -> Column:
    """Return debit minus credit."""
    return as_column(debit) - as_column(credit)


def is_approved(response: Column | str) -> Column:
    """Check whether an already trimmed gateway response is an approval; never null."""
    return as_column(response).eqNullSafe(APPROVED)


def settlement_amount(
    action: Column | str, approved: Column | str, amount: Column | str
) -> Column:
    """Return ``amount`` for approved captures, ``-amount`` for approved refunds, otherwise 0."""
    action = as_column(action)
    approved = as_column(approved)
    amount = as_column(amount)
    return (
        F.when(approved & (action == CAPTURE), amount)
        .when(approved & (action == REFUND), -amount)
        .otherwise(0)
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows that satisfy ``where``, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return or_zero(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def signed_totals(column: Column | str) -> tuple[Column, Column, Column]:
    """Aggregate signed amounts into capture (inflow), refund (outflow) and net totals."""
    amount = as_column(column)
    captured = total(amount, amount > 0)
    refunded = -total(amount, amount < 0)
    return (
        captured.alias("capture_amount"),
        refunded.alias("refund_amount"),
        (captured - refunded).cast(TOTAL_TYPE).alias("net_amount"),
    )
