"""DuckDB SQL expression builders shared by the reference queries."""

_UTF8_CONTINUATION_BYTE = "[89AB]."
# Matches a hex-encoded UTF-8 sequence or its longest valid prefix, falling back to a single byte.
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}"
    "|.."
)


def json_object(text: str) -> str:
    """Return the text if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_string(document: str, field: str) -> str:
    """Extract a JSON field if it is a string, otherwise return null."""
    path = f"'$.{field}'"
    return f"CASE WHEN json_type({document}, {path}) = 'VARCHAR' THEN {document} ->> {path} END"


def json_number(value: str) -> str:
    """Cast a JSON value to double if it is numeric, otherwise return null."""
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({value} AS DOUBLE), NULL)"


def parse_unsigned_int(text: str, max_digits: int) -> str:
    """Parse trimmed text of up to ``max_digits`` ASCII digits as a bigint, or null if invalid."""
    is_number = f"trim({text}, ' ') SIMILAR TO '[0-9]{{1,{max_digits}}}'"
    return f"if({is_number}, try_cast({text} AS BIGINT), NULL)"


def decode_utf8(blob: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"""coalesce(try(decode({blob})), array_to_string(
        [coalesce(try(decode(unhex(piece))), chr(65533))
         FOR piece IN regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE_PATTERN}')], ''))"""


def words(text: str) -> str:
    """Split text on spaces and line breaks into one row per token."""
    return rf"unnest(string_split(regexp_replace({text}, '\r\n|\r|\n', ' ', 'g'), ' '))"


def to_utc_timestamp(timestamp: str) -> str:
    """Convert a timestamp, with or without a time zone, to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"
