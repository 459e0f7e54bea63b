"""Expressions for cleaning and parsing source file text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions.columns import Expression, column

ASCII_SPACE = " \t\n\x0b\x0c\r"
EMPTY_LINES = r"(?:\r?\n)*+"

# Eighteen digits always fit in a bigint. Spreadsheet exports write integers with a trailing .0, e.g. 30.0.
_INTEGER_PATTERN = r"-?[0-9]{1,18}(?:\.0)?"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]++)?\z"

# Matches one field and its trailing comma. Possessive quantifiers keep matching time linear in the
# field length. An unterminated quoted field ends at the next comma.
_CSV_FIELD = r'\G"?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# Match one record, without and with its line terminator. Quoted fields may contain line breaks.
CSV_RECORD_TEXT = r'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|")*+'
_CSV_RECORD = rf"\G(?!\z)({CSV_RECORD_TEXT})(?:\r\n|\n|\r|\z)"


def strip(text: Expression) -> Column:
    """Strip leading and trailing ASCII whitespace. ``trim`` only removes spaces, but runs first as it is much faster."""
    return F.btrim(F.trim(column(text)), F.lit(ASCII_SPACE))


def empty_to_null(text: Expression) -> Column:
    return F.nullif(column(text), F.lit(""))


def whole_number(text: Expression, allow_padding: bool = False) -> Column:
    """Parse an integer such as ``-12`` or ``12.0`` as a bigint. Other text, e.g. ``1,204`` or ``(NA)``, becomes null."""
    text = column(text)
    padding = r"\s*+" if allow_padding else ""
    is_integer = text.rlike(rf"\A{padding}{_INTEGER_PATTERN}{padding}\z")
    return F.when(is_integer, F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_decimal(text: Expression) -> Column:
    """Parse a decimal string as a double. Like ``whole_number``, but accepts any fractional digits."""
    text = column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def normalize_area_name(name: Expression) -> Column:
    """Trim and lowercase an area name, since padding and case vary from month to month."""
    return empty_to_null(F.lower(F.trim(column(name))))


def split_lines(text: Expression) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(column(text), F.lit("\r\n"), F.lit("\n")), "\n")


def split_csv_records(text: Expression) -> Column:
    """Split CSV text into records, allowing multiline quoted fields."""
    return F.regexp_extract_all(column(text), F.lit(_CSV_RECORD), 1)


def csv_fields(record: Expression) -> Column:
    """Parse a CSV record into a variable-length array of unquoted fields.

    ``from_csv`` requires a fixed schema, so it cannot handle files with differing headers.
    """
    fields = F.regexp_extract_all(
        F.concat(column(record), F.lit(",")), F.lit(_CSV_FIELD), 1
    )
    return F.transform(fields, lambda field: F.replace(field, F.lit('""'), F.lit('"')))


def format_csv_record(fields: Expression) -> Column:
    """Format a string array as a CSV record, quoting every field and writing nulls as empty strings."""
    escaped = F.transform(
        column(fields), lambda field: F.replace(field, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))


def count_comma_separated_fields(line: Expression) -> Column:
    """Count the fields in a line, treating every comma as a delimiter, even inside quotes."""
    line = column(line)
    return (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1
    ).cast("bigint")
