"""Split, validate, unquote and re-quote CSV lines with JVM-side expressions.

A basket line is one CSV record: fields are separated by commas, and a field
wrapped in double quotes may hold commas, with two quotes standing for one.
Everything here is a ``Column`` expression, so parsing stays inside
whole-stage code generation and never crosses into Python.

The trick: prefix the line with a comma and extract every ``,field`` with one
regular expression. Each match consumes at least the comma, so empty fields and
a leading empty field are kept. A line is well quoted exactly when the
extracted raw fields, joined back with commas, reproduce the line; any stray
quote, unclosed quote or text after a closing quote leaves characters that no
match consumed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One raw field after its leading comma: a quoted field (quotes doubled inside)
# or an unquoted run without commas or quotes. Possessive quantifiers keep the
# Java matcher linear on long lines.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: Column | str) -> Column:
    """Raw fields of a CSV line, quotes still in place; ``''`` gives ``['']``."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)


def is_well_quoted(line: Column | str, fields: Column | str) -> Column:
    """True when ``fields`` (from :func:`csv_fields`) account for every character of ``line``."""
    return F.array_join(_col(fields), ",") == _col(line)


def unquote_field(field: Column) -> Column:
    """Strip the wrapping quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_values(fields: Column | str) -> Column:
    """Unquoted values of all fields, empty ones included, in field order."""
    return F.transform(_col(fields), unquote_field)


def non_empty(values: Column | str) -> Column:
    """Values that are not the empty string, order and repeats kept."""
    return F.filter(_col(values), lambda v: v != F.lit(""))


def quote_field(value: Column) -> Column:
    """Quote a value for CSV output when it holds a comma or a quote."""
    return F.when(
        value.rlike('[,"]'),
        F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(value)


def csv_line(values: Column | str) -> Column:
    """One CSV line from an array of values, quoting only where needed."""
    return F.array_join(F.transform(_col(values), quote_field), ",")
