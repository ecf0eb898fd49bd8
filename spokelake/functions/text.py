"""String expressions for raw lines and CSV fields, applied before type casting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokelake.functions.columns import as_column

BLANK_CHARS = " \t"

# Matches a comma and the field after it. A quoted field extends through its closing quote.
_CSV_FIELD_PATTERN = r',([ \t]*+"(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def trim_blanks(text: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs. Spark's ``trim`` does not remove tabs."""
    return F.btrim(text, F.lit(BLANK_CHARS))


def is_blank(text: Column | str) -> Column:
    # The comparison short-circuits on the first byte of most lines, avoiding a full-line trim.
    return (as_column(text) < "!") & (trim_blanks(text) == "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into raw fields, preserving whitespace and quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), as_column(line)), F.lit(_CSV_FIELD_PATTERN), 1
    )


def unquote_field(field: Column) -> Column:
    """Strip surrounding spaces, tabs and enclosing quotes from a raw field."""
    return F.regexp_replace(trim_blanks(field), r'(?s)^"(.*)"\z', "$1")


def parse_field_value(field: Column, null_token: str) -> Column:
    """Like :func:`unquote_field`, but return null for ``null_token`` or an unquoted empty field."""
    text = unquote_field(field)
    return F.when(~is_blank(field) & (text != null_token), text)


def parse_header_names(line: Column | str) -> Column:
    """Parse a header line into lowercase column names without spaces, tabs or enclosing quotes."""
    return F.transform(
        split_csv_fields(line),
        lambda field: lower_ascii(F.translate(unquote_field(field), BLANK_CHARS, "")),
    )
