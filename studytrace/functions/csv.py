"""CSV line splitting and strict field parsing.

``from_csv`` needs one schema for all lines and reports neither the field count nor an unclosed
quote, and Spark's casts are too permissive for a validating loader.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is only special at the start of a field. Possessive quantifiers keep matching linear
# and avoid stack overflows, regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

_INTEGER = r"-?[0-9]++"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quote is unclosed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def matches_type_format(text: Column, data_type: str) -> Column:
    """Return whether ``text`` matches the format of the given numeric or timestamp type."""
    return text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Strictly parse ``text`` as ``data_type``. Return null if empty, malformed or out of range."""
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(matches_type_format(text, data_type), text.try_cast(data_type))
