"""Column expressions for parsing CSV lines into fields.

Spark's CSV reader applies one header to every file in a scan and does not expose a line's field count. Parsing with
expressions lets a single scan use each file's own header, and lets bronze flag lines with too few or too many fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf"\G({QUOTED_FIELD_PATTERN}|[^,]*+),"
# A field is quoted only if it starts with a quote. Text between the closing quote and the next comma is literal.
UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+$'
)


def is_blank(line: Column) -> Column:
    """Return true if the line contains only spaces and tabs, and therefore no record."""
    return line.rlike(r"\A[ \t]*+\r?\z")


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Return true if the line ends inside a quoted field, meaning the record continues on the next line."""
    has_unclosed_quote = (concat(lit('"'), line) if starts_in_quotes else line).rlike(
        UNCLOSED_QUOTE_PATTERN
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some exporters write before the header."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a record into unquoted fields, dropping any trailing carriage return."""
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def header_names(header_line: Column) -> Column:
    """Return the header's column names, or an empty array if the line is null or blank."""
    header = strip_byte_order_mark(header_line)
    return when(~is_blank(header), split_fields(header)).otherwise(
        array().cast("array<string>")
    )


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)
