"""Text cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def coalesce_as_string(*values: Column, default: str | None = None) -> Column:
    """Return the first non-null value as a string, or ``default`` if all are null."""
    return F.coalesce(
        *(value.try_cast("string") for value in (*values, F.lit(default)))
    )


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing space separators, including non-breaking spaces."""
    # Most values are ASCII, for which the plain trim is equivalent and several times cheaper.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def normalize_text(text: Column) -> Column:
    """Trim and uppercase text, preserving accents and internal spaces."""
    return F.upper(trim_spaces(text))


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    entries = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*entries), key)
