"""Strict parsing and validation of CSV fields.

Spark's CSV reader and casts are permissive: they accept padding, stray quotes, ``NaN``, ``1d``
and many timestamp formats. A malformed line must not reach training as a plausible trip, so
a value is cast only after its format has been validated.

Repeated groups are possessive, which keeps matching linear and avoids stack overflows on very
long lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CONTENT_THEN_COMMA = f'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'

_INTEGER = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def matches_type_pattern(field: str, data_type: str) -> Column:
    """Check that the field matches the pattern for ``data_type``. It may still be out of range."""
    return rlike(field, lit(rf"\A{_TYPE_PATTERNS[data_type]}\z"))


def is_well_formed(line: str, num_fields: int | None = None) -> Column:
    """Check that the line has no stray or unclosed quote and, if given, ``num_fields`` fields."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return rlike(line, lit(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}\z"))


def _append_trailing_comma(line: str) -> Column:
    return concat(line, lit(","))


def split_fields(line: str) -> Column:
    """Split a line into unquoted, unescaped fields; null if a quote is stray or unclosed."""
    raw_fields = regexp_extract_all(
        _append_trailing_comma(line), lit(_CONTENT_THEN_COMMA)
    )
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~col(line).contains('"'), split(line, ",")).when(
        is_well_formed(line), unescaped
    )


def leading_fields(line: str, data_types: Sequence[str]) -> Column:
    """Return the leading fields that are empty or match their type's pattern, without quotes.

    Uses one regex match per line. The last type matches only at the end of the line, so there is
    a field for every type if and only if the whole line matches. The array ends with an extra
    empty string.
    """
    pattern = r"\z"
    for data_type in reversed(data_types):
        type_pattern = _TYPE_PATTERNS[data_type]
        pattern = f'(?:(?:{type_pattern}|"{type_pattern}"|""|),{pattern})?'
    valid_prefix = regexp_extract(_append_trailing_comma(line), rf"\A{pattern}", 0)
    return split(replace(valid_prefix, lit('"')), ",")
