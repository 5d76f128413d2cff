"""Expressions for parsing CSV text with one record per line.

Spark's CSV reader silently repairs lines with malformed quoting or the wrong field count. Such
lines must be detected in uploads and manually maintained files, so these expressions validate
each line against RFC 4180.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_BREAK_PATTERN = r"\r?\n"

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def header_line(body: ColumnOrName) -> Column:
    """Return the first line, without its line break or any leading byte-order mark."""
    first_line = F.split(body, LINE_BREAK_PATTERN, 2)[0]
    return F.regexp_replace(first_line, rf"\A{BYTE_ORDER_MARK}", "")


def record_lines(body: ColumnOrName) -> Column:
    """Return the non-empty lines after the header."""
    return F.filter(
        F.split(body, LINE_BREAK_PATTERN),
        lambda line, index: (index > 0) & (line != ""),
    )


def is_valid_record(line: ColumnOrName, field_count: int | None = None) -> Column:
    """Return whether the line is correctly quoted and has `field_count` fields, if specified."""
    if field_count == 0:
        return F.lit(False)
    quantifier = "*+" if field_count is None else f"{{{field_count - 1}}}+"
    return as_column(line).rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){quantifier}\z"
    )


def record_fields(line: ColumnOrName) -> Column:
    """The line's fields, unquoted and untrimmed. A wrongly quoted line has none."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(is_valid_record(line), F.transform(raw_fields, _unquote))
        .otherwise(F.array())
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
