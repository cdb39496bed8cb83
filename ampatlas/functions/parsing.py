"""SQL expressions for strict parsing of raw text. Malformed values become null.

Spark's casts alone are too permissive, accepting ``1d`` as a number or a bare year as a timestamp.
"""

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?0*\d{1,4})?\s*\z"
_TIMESTAMP = r"^(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_PADDING = r"[\s\u0085\u00a0\ufeff]+"

# A CSV field is either quoted (inner quotes doubled, line breaks allowed) or unquoted up to the next comma.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}"?)?+[^,\r\n]*+'
_RECORD = rf"(?![ \t\ufeff]*+(?:[\r\n]|\z)){_FIELD}(?:,{_FIELD})*+"
# A Unicode noncharacter, reserved for internal use.
_END_SENTINEL = "\ufdd0"


def string_literal(text: str) -> str:
    """Format text as a hex-encoded SQL constant, so quotes and backslashes need no escaping."""
    return f"string(X'{text.encode().hex()}')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace, non-breaking spaces and byte order marks."""
    return rf"regexp_replace({text}, r'^{_PADDING}|{_PADDING}\z', '')"


def strip_bom(text: str) -> str:
    """Strip a leading byte order mark."""
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"


def to_number(text: str, data_type: str = "double") -> str:
    """Parse a number with ``.`` as the decimal separator, allowing an exponent and surrounding whitespace."""
    return f"try_cast(if({text} RLIKE r'{_NUMBER}', {text}, NULL) AS {data_type})"


def to_count(text: str) -> str:
    """Parse a 32-bit integer, allowing spaces or non-breaking spaces as digit separators."""
    digits = rf"regexp_replace({text}, r'[ \u00a0]', '')"
    return rf"try_cast(regexp_extract({digits}, r'^[+-]?\d+\z', 0) AS int)"


def to_timestamp_ntz(text: str) -> str:
    """Parse an ISO datetime as ``timestamp_ntz``. A trailing ``Z`` or offset is ignored."""
    return f"try_cast(regexp_extract({text}, r'{_TIMESTAMP}', 1) AS timestamp_ntz)"


def csv_records(text: str) -> str:
    """Split CSV text into records, skipping blank lines. A line break inside quotes does not end a record."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def first_csv_record(text: str) -> str:
    """Return the first record of ``csv_records``, or null if there is none."""
    return f"regexp_substr({text}, r'{_RECORD}')"


def ends_inside_quotes(line: str) -> str:
    """Check whether a CSV line ends in an unclosed quoted field, so the record continues on the next line."""
    return rf"""(contains({line}, '"') AND {line} RLIKE r'^(?:{_FIELD}[,\r])*+{_QUOTED}\z')"""


def raw_csv_fields(record: str) -> str:
    """Split a CSV record into any number of raw fields, keeping quotes. Slower than ``csv_fields``."""
    return f"regexp_extract_all(',' || {record}, r',({_FIELD})', 1)"


def csv_fields(record: str, max_fields: int, usual: str | None = None) -> str:
    """Parse and unquote the first ``max_fields`` fields of a CSV record.

    ``from_csv`` returns null for both empty and missing fields, so a sentinel is appended after the last field.
    Records with the expected field count, ``usual``, are also padded to avoid a per-record exception in Spark.
    """
    padding = f"repeat(',', {max_fields} - {usual or max_fields})"
    names = [f"f{index}" for index in range(max_fields + 1)]
    schema = ", ".join(f"{name} string" for name in names)
    closed_record = f"""{record} || if({ends_inside_quotes(record)}, '"', '')"""
    parsed = f"""from_csv({closed_record} || ',{_END_SENTINEL}' || {padding}, '{schema}', map('escape', '"'))"""
    fields = f"""transform(array({parsed}), r -> array({", ".join(f"coalesce(r.{name}, '')" for name in names)}))"""
    field_count = (
        f"int(pmod(array_position(fields, '{_END_SENTINEL}') - 1, {max_fields + 1}))"
    )
    return f"if({record} IS NULL, NULL, transform({fields}, fields -> slice(fields, 1, {field_count}))[0])"
