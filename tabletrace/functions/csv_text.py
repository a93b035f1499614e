"""SQL expressions for parsing CSV lines and inferring field types."""

from __future__ import annotations

# From narrowest to widest. A column takes the first type that fits all of its values.
FIELD_TYPES = ("int", "bigint", "double", "string")

# Fractional amounts are stored exactly, with up to 20 integer digits and 18 decimal places.
DECIMAL_TYPE = "decimal(38,18)"

_FIELD_PATTERN = r'("(?:[^"\\]++|\\"?)*+"|[^,]*+),'
_DOUBLED_BACKSLASH_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_EXACT_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,18}0*)?\z"


def split_fields(line: str, doubled_backslashes: bool = False) -> str:
    r"""Split a CSV line into any number of fields and unquote them. Empty fields become null.

    Inside quotes, `\"` is an escaped quote. With `doubled_backslashes`, `\\` inside quotes is an
    escaped backslash.
    """
    pattern = (
        _DOUBLED_BACKSLASH_FIELD_PATTERN if doubled_backslashes else _FIELD_PATTERN
    )
    escape_pattern = r'\\(["\\])' if doubled_backslashes else r'\\(")'
    unquoted = f"""IF(
        startswith(field, '"') AND endswith(field, '"') AND field != '"',
        regexp_replace(substring(field, 2, length(field) - 2), r'{escape_pattern}', '$1'),
        field)"""
    return f"""IF(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat({line}, ','), r'{pattern}', 1),
            field -> IF(field IN ('', '""'), NULL, {unquoted})),
        transform(split({line}, ','), field -> IF(field = '', NULL, field)))"""


def parse_number(field: str, sql_type: str) -> str:
    """Cast the field to an integer type or `DECIMAL_TYPE`; return null unless it fits exactly.

    An integer is an optional sign followed by digits; a decimal may also have a fractional part.
    """
    pattern = _EXACT_DECIMAL_PATTERN if sql_type == DECIMAL_TYPE else _INTEGER_PATTERN
    return f"IF({field} RLIKE r'{pattern}', try_cast({field} AS {sql_type}), NULL)"


def type_rank(field: str) -> str:
    """Return the `FIELD_TYPES` index of the narrowest type that fits, or null for a null field."""
    return f"""CASE
        WHEN {field} IS NULL THEN NULL
        WHEN NOT {field} RLIKE r'{_NUMBER_PATTERN}' THEN 3
        WHEN contains({field}, '.') OR try_cast({field} AS BIGINT) IS NULL THEN 2
        WHEN CAST({field} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
        ELSE 1 END"""


def type_name(rank: str) -> str:
    """Return the type name for a column's highest rank. All-null columns default to string."""
    names = ", ".join(f"'{name}'" for name in FIELD_TYPES)
    return f"coalesce(get(array({names}), {rank}), 'string')"
