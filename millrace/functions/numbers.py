"""Expressions for parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat, lit, replace, trim, when

_AMOUNT_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z"


def whole_number(text: Column, max_digits: int = 18) -> Column:
    """Trim and parse 1 to ``max_digits`` ASCII digits as a bigint; null if invalid."""
    digits = trim(text)
    return when(
        digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), digits.try_cast("bigint")
    )


def parse_signed_int(text: Column) -> Column:
    """Trim and parse an optional minus sign and 1 to 9 ASCII digits as an int; null if invalid."""
    digits = trim(text)
    return when(digits.rlike(r"\A-?[0-9]{1,9}\z"), digits.try_cast("int"))


def money_amount(text: Column) -> Column:
    """Parse an amount such as ``' -1,000.50'`` as an exact decimal; null if invalid.

    Accepts up to 15 integer digits and 2 decimal places.
    """
    cleaned = replace(trim(text), lit(","), lit(""))
    return when(cleaned.rlike(_AMOUNT_PATTERN), cleaned.try_cast("decimal(17,2)"))


def shortest_text(number: Column) -> Column:
    """Format a decimal without redundant zeros: 123.0 as ``123``, 0.5 as ``.5`` and 0 as ``0``."""
    integer_part = number.try_cast("bigint")
    sign = when(number < 0, "-").otherwise("")
    decimal_text = concat(sign, btrim(F.abs(number).cast("string"), lit("0")))
    return when(number == integer_part, integer_part.cast("string")).otherwise(
        decimal_text
    )


def whole_part(number: Column) -> Column:
    """Return the integer part as :func:`shortest_text` formats it: 12 for 12.7, null for 0.5."""
    integer_part = number.try_cast("bigint")
    return when((integer_part != 0) | (number == 0), integer_part)
