"""Expressions for parsing CSV lines with RFC 4180 quoting.

Spark's CSV reader applies one header to every file in a scan and tolerates stray quotes. Source
files need per-file headers and strict quoting, so they are read as lines and split here instead.
Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source values that are treated as null.
NULL_MARKERS = ("", "NA")

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'"(?<![^,]"){_INSIDE_QUOTES}"(?![^,])'
_FIELD_AND_COMMA = rf'(?:"({_INSIDE_QUOTES})"|([^",]*+)),'


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if its quoting is malformed."""

    def count_commas(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))

    stripped = F.regexp_replace(line, _QUOTED_FIELD, "")
    return (
        F.when(~line.contains('"'), count_commas(line)).when(
            ~stripped.contains('"'), count_commas(stripped)
        )
        + 1
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed CSV line into unquoted fields."""
    # Values never span lines, so a newline is safe to use as a temporary field delimiter.
    separated = F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_AND_COMMA, "\n$1$2")
    unescaped = F.replace(F.substr(separated, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def nullify_markers(value: Column) -> Column:
    return F.when(~value.isin(*NULL_MARKERS), value)
