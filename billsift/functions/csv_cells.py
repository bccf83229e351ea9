"""Strict parsing of RFC 4180 records and their fields.

`from_csv` and plain casts are too permissive for ledger data: they repair stray quotes, trim spaces and round off a
third decimal place. These expressions return null for malformed input so that the caller can reject it.

The only lenient option is `inch_marks`, which treats a quote inside an unquoted field as a literal character.
"""

from billsift.schemas import MONEY

# Possessive quantifiers keep long fields from overflowing the regex engine's stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_TEXT_PATTERN = rf'"?((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?,'
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)'
_LENIENT_RECORD_PATTERN = (
    rf"\A{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\z"
)
_UNTERMINATED_RECORD_PATTERN = (
    rf'\A(?:{_LENIENT_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
)

# Required input format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    MONEY: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}


def split_record(record: str, inch_marks: bool = False) -> str:
    """Split a record into unquoted fields with inner quotes escaped. Null if the record is null, empty or malformed."""
    lenient_branch = f"""WHEN {record} <> '' AND {record} RLIKE r'{_LENIENT_RECORD_PATTERN}' THEN transform(
        regexp_extract_all(concat({record}, ','), r'({_LENIENT_FIELD_PATTERN}),', 1),
        cell -> IF(startswith(cell, '"'), substring(cell, 2, length(cell) - 2), replace(cell, '"', '""'))
    )"""
    has_special_chars = " OR ".join(
        f"contains({record}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    return f"""CASE
        WHEN {record} <> '' AND NOT ({has_special_chars}) THEN split({record}, ',')
        WHEN {record} <> '' AND {record} RLIKE r'{_RECORD_PATTERN}'
            THEN regexp_extract_all(concat({record}, ','), r'{_FIELD_TEXT_PATTERN}', 1)
        {lenient_branch if inch_marks else ""}
    END"""


def starts_multiline_record(line: str, inch_marks: bool = False) -> str:
    """Check whether `line`, as the first line of a record, ends inside a quoted field."""
    if inch_marks:
        return f"""(contains({line}, '"') AND {line} RLIKE r'{_UNTERMINATED_RECORD_PATTERN}')"""
    return f"""((octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1)"""


def ends_multiline_record(line: str, inch_marks: bool = False) -> str:
    """Check whether `line`, which starts inside a quoted field, terminates its record, well-formed or not."""
    if inch_marks:
        return f"""(contains({line}, '"') AND NOT concat('"', {line}) RLIKE r'{_UNTERMINATED_RECORD_PATTERN}')"""
    return starts_multiline_record(line)


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return, if any, from a line that was split on a line feed."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in a field returned by `split_record`. Null if the field is empty."""
    return f"""nullif(replace({field}, '""', '"'), '')"""


def get_field_by_name(header: str, fields: str, name: str) -> str:
    """Return the unescaped field for column `name` in `header`. Null if the field is empty or the column is missing."""
    return unescape_field(f"get({fields}, int(array_position({header}, '{name}')) - 1)")


def cast_field(text: str, data_type: str) -> str:
    """Cast a field to the Spark SQL type `data_type`. Null if it does not match the required format for that type."""
    value = f"try_cast({text} AS {data_type})"
    if data_type not in _TYPE_PATTERNS:
        return value
    return rf"IF({text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', {value}, NULL)"
