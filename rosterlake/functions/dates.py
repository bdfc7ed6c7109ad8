"""Date parsing for source files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported formats: a four-digit year (0001 or later) and a one- or two-digit day and month.
DATE_FORMAT_PATTERNS = {
    "d/m/y": r"\A\d\d?/\d\d?/(?!0000)\d{4}\z",
    "y-m-d": r"\A(?!0000)\d{4}-\d\d?-\d\d?\z",
    "d-m-y": r"\A\d\d?-\d\d?-(?!0000)\d{4}\z",
}


def _to_year_first(text: Column, separator: str) -> Column:
    year = F.substring_index(text, separator, -1)
    month = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    return F.concat_ws("-", year, month, F.substring_index(text, separator, 1))


def parse_date(text: Column) -> Column:
    """Parse trimmed ``text`` into a timestamp at midnight, or null if invalid or unsupported.

    The text is reordered and cast. Trying each format in turn would throw and catch an exception
    on every mismatch and would depend on the session's time parser policy.
    """
    iso_date = (
        F.when(text.rlike(DATE_FORMAT_PATTERNS["d/m/y"]), _to_year_first(text, "/"))
        .when(text.rlike(DATE_FORMAT_PATTERNS["y-m-d"]), text)
        .when(text.rlike(DATE_FORMAT_PATTERNS["d-m-y"]), _to_year_first(text, "-"))
    )
    return iso_date.try_cast("date").cast("timestamp_ntz")


def classify_date_format(text: Column) -> Column:
    """Return the date format of trimmed ``text``, or ``missing`` or ``unreadable``."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(parse_date(text).isNull(), "unreadable")
        .when(text.contains("/"), "d/m/y")
        .when(F.instr(text, "-") == 5, "y-m-d")
        .otherwise("d-m-y")
    )
