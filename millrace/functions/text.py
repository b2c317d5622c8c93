"""String expressions. Trimming removes only spaces (U+0020), not other whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    make_valid_utf8,
    replace,
    split,
    substr,
    substring_index,
    trim,
    try_validate_utf8,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other strings untrimmed."""
    return when(trim(text) != "", text)


def trimmed_or_null(text: Column) -> Column:
    """Trim a string, returning null if the result is empty."""
    return empty_to_null(trim(text))


def before_first(text: Column, separator: str) -> Column:
    """Return the substring before the first separator; null if empty or there is no separator."""
    return when(instr(text, separator) > 1, substring_index(text, separator, 1))


def after_first(text: Column, separator: str) -> Column:
    """Return the substring after the first separator (the full string if absent); null if empty."""
    position = instr(text, separator)
    return empty_to_null(
        when(position > 0, substr(text, position + len(separator))).otherwise(text)
    )


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def strict_utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8; null if invalid."""
    return try_validate_utf8(raw.cast("string"))


def split_words(text: Column) -> Column:
    """Split on spaces and line breaks (CRLF, LF or CR), keeping empty tokens."""
    # Splitting on a single literal character bypasses the regex engine.
    for line_break in ("\r\n", "\r", "\n"):
        text = replace(text, lit(line_break), lit(" "))
    return split(text, " ")
