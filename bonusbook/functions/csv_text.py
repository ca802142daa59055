"""Expressions for parsing CSV text stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse status of a line: OK, or the reason it was rejected.
OK = "OK"
BAD_HEADER = "BAD_HEADER"
EXTRA_FIELDS = "EXTRA_FIELDS"
BAD_AMOUNT = "BAD_AMOUNT"
BAD_ROW_ID = "BAD_ROW_ID"

# Tokens that spreadsheets and export tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

# A comma followed by a quoted field (inner quotes doubled) or everything up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# Zero or more complete fields followed by an unterminated quoted field.
_OPEN_QUOTE_PATTERN = r'\A(?:"(?:[^"]++|"")*+",|(?!")[^,]*+,)*+"(?:[^"]++|"")*+\z'
# An amount that fits decimal(18,2) without rounding.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping the line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving whitespace and quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, unescaped).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and the other ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_amount(text: Column) -> Column:
    """Check for a plain amount: no currency symbol, thousands separator or fractional cents."""
    return text.rlike(_AMOUNT_PATTERN)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends in an unterminated quoted field."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE_PATTERN)
