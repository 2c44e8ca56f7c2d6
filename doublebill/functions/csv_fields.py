"""Column expressions for strict RFC 4180 parsing of CSV lines.

Spark's CSV reader tolerates stray and unclosed quotes and applies one column order to all files. These expressions
detect malformed lines and allow each file to have its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# Possessive quantifiers never backtrack, so matching runs in linear time and long lines cannot overflow the stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_text(value: Column) -> Column:
    """Return the value unchanged, or null if it is empty."""
    return when(value != "", value)


def parse_integer(value: Column) -> Column:
    """Parse 1 to 18 digits as a long, ignoring surrounding spaces. Return null for invalid input."""
    trimmed = trim(value)
    return when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("long"))


def parse_decimal(value: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double. Return null for invalid input."""
    trimmed = trim(value)
    return when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))
