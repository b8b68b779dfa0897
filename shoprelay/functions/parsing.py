"""Parsers for the numbers and dates that the shop stores as strings. Invalid input returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AMOUNT = Decimal("99999999999999.99")

_PLAIN_AMOUNT_PATTERN = r"^-?[0-9]{1,14}(?:\.[0-9]{1,2})?\z"
_AMOUNT_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_OVER_17_DIGITS_PATTERN = r"^[ +\-0.]*+[1-9][0-9.]{17}[0.]*+[1-9]"
_ID_PATTERN = r"^ *+[0-9]++ *+\z"
_INTEGER_PATTERN = r"^ *+-?[0-9]++ *+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _round_to_cents(text: Column) -> Column:
    """Round a valid numeric string half-even to two decimal places, clamping to +/-1e15.

    The cast to double only detects exponents outside the decimal range. A number with more than 17
    significant digits cannot lie exactly halfway between two cents, so it is cast directly: the
    cast's half-up rounding is correct for it and avoids double rounding.
    """
    as_double = text.try_cast("double")
    return (
        F.when(
            F.abs(as_double) >= 1e15, (F.signum(as_double) * 1e15).cast("decimal(18,2)")
        )
        .when(F.abs(as_double) < 1e-3, 0)
        .when(text.rlike(_OVER_17_DIGITS_PATTERN), text.try_cast("decimal(18,2)"))
        .otherwise(F.bround(text.try_cast("decimal(38,22)"), 2))
    )


def read_amount(text: Column) -> Column:
    """Parse money or a quantity, rounded half-even to two places and clamped to +/-`MAX_AMOUNT`."""
    clamped = F.greatest(
        F.least(_round_to_cents(text), F.lit(MAX_AMOUNT)), F.lit(-MAX_AMOUNT)
    )
    return F.when(
        text.rlike(_PLAIN_AMOUNT_PATTERN), text.try_cast("decimal(16,2)")
    ).when(text.rlike(_AMOUNT_PATTERN), clamped.cast("decimal(16,2)"))


def is_amount(text: Column) -> Column:
    """Return whether `read_amount` can parse the text."""
    return text.rlike(_AMOUNT_PATTERN)


def needs_clamping(text: Column) -> Column:
    """Return whether the text is an amount outside +/-`MAX_AMOUNT` after rounding."""
    is_nonstandard = ~text.rlike(_PLAIN_AMOUNT_PATTERN) & is_amount(text)
    return F.when(
        is_nonstandard, F.abs(_round_to_cents(text)) > F.lit(MAX_AMOUNT)
    ).otherwise(False)


def read_id(text: Column) -> Column:
    """Parse a row id: ASCII digits that fit in a bigint, with optional surrounding spaces."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def read_integer(text: Column) -> Column:
    """Parse an integer like `read_id`, but allow negative values."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def read_datetime(text: Column) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-dd HH:mm:ss format, without a time zone."""
    is_well_formed = text.rlike(_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))
