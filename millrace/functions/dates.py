"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    trim,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000

# Date and time formats used by bank statements, landed orders and reports.
_STATEMENT_DATE_FORMAT = "d-MMM-yy"
_ORDER_TIME_FORMAT = "d-MMM-yyyy HH.mm.ss[.SSSSSSSSS]"
_REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def statement_date(text: Column) -> Column:
    """Trim and parse a date such as ``5-Jan-15`` or ``05-JAN-15`` (year 20yy); null if invalid."""
    trimmed = trim(text)
    is_well_formed = trimmed.rlike(r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z")
    return when(is_well_formed, try_to_date(trimmed, _STATEMENT_DATE_FORMAT))


def leading_date(text: Column) -> Column:
    """Parse a string's ``yyyy-MM-dd`` prefix; null if it is not a valid calendar date."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(_ISO_DATE), prefix.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """The timestamp in text such as ``2022-05-14T09:30:00.250Z``, else null."""
    is_well_formed = text.rlike(
        rf"\A{_ISO_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?Z\z"
    )
    return when(is_well_formed, text.try_cast("timestamp"))


def order_time(text: Column) -> Column:
    """The zoneless time in ``04-MAR-1997 13.20.22.123456789``, cut to microseconds, else null."""
    instant = try_to_timestamp(concat(text, lit("Z")), lit(_ORDER_TIME_FORMAT + "X"))
    return to_utc_timestamp_ntz(instant)


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_text(instant: Column) -> Column:
    """Format a timestamp in UTC with second precision, such as ``2024-03-11 23:00:05``."""
    return substring(
        to_utc_timestamp_ntz(instant).cast("string"), 1, len(_REPORT_TIME_FORMAT)
    )


def floor_time(instant: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def hour_number(instant: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / 3600)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return date parts, English month and day names and ISO 8601 week, keyed by column name."""
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "monthname": date_format(date, "MMMM"),
        "dayofweek": date_format(date, "EEEE"),
        "weekofyear": weekofyear(date),
    }
