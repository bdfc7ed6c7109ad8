"""Expressions for roster reporting periods: year (``anio``) and month (``mes``)."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_period_from_path(
    path: Column, fallback_year: Column | int
) -> dict[str, Column]:
    """Parse ``anio`` and ``mes`` from a file's parent folder, named ``MMYYYY`` or ``YYYY-MM``.

    Values aren't range-checked, so a misnamed folder shows up as an invalid period. Folders that
    match neither format map to month 0 of ``fallback_year``.
    """
    folder = F.try_element_at(F.split(path, "/"), F.lit(-2))
    is_month_first = folder.rlike(r"\A\d{6}\z")
    is_year_first = folder.rlike(r"\A\d{4}-\d{2}\z")
    year = F.when(is_month_first, folder.substr(3, 4)).when(
        is_year_first, folder.substr(1, 4)
    )
    month = F.when(is_month_first, folder.substr(1, 2)).when(
        is_year_first, folder.substr(6, 2)
    )
    return {
        "anio": F.coalesce(year.cast("int"), F.lit(fallback_year)),
        "mes": F.coalesce(month.cast("int"), F.lit(0)),
    }


def period_label(anio: Column | str = "anio", mes: Column | str = "mes") -> Column:
    """Format the period as zero-padded ``YYYY-MM``."""
    return F.format_string("%04d-%02d", anio, mes)


def parse_period_label(label: Column | str) -> dict[str, Column]:
    """Parse a :func:`period_label` into ``anio`` and ``mes``. Both are null if it is malformed."""
    year, month = (
        F.regexp_extract(label, r"\A(-?\d+)-(-?\d+)\z", group) for group in (1, 2)
    )
    return {"anio": year.try_cast("int"), "mes": month.try_cast("int")}


def period_key() -> Column:
    """Encode the period as a single integer key, even if it isn't a valid calendar month."""
    return F.shiftleft(F.col("anio").cast("long"), 32) + F.col("mes")


def in_periods(periods: Iterable[tuple[int, int]]) -> Column:
    """Check whether a row's period is one of the given (year, month) pairs."""
    return period_key().isin([(anio << 32) + mes for anio, mes in sorted(periods)])


def is_calendar_month() -> Column:
    """Check whether the period is a valid calendar month. Misnamed folders produce invalid ones."""
    return F.col("anio").isNotNull() & F.col("mes").between(1, 12)


def month_number(anio: Column | str = "anio", mes: Column | str = "mes") -> Column:
    """Convert a calendar period to a month index, where consecutive months differ by one."""
    year, month = (
        F.col(part) if isinstance(part, str) else part for part in (anio, mes)
    )
    return year.cast("long") * 12 + month - 1


def calendar_month() -> Column:
    """Return a row's :func:`month_number`. Invalid periods have no adjacent months and get null."""
    return F.when(is_calendar_month(), month_number())


def month_number_to_period(month_index: Column) -> dict[str, Column]:
    """Convert a :func:`month_number` back to ``anio`` and ``mes``."""
    return {
        "anio": F.floor(month_index / 12).cast("int"),
        "mes": (F.pmod(month_index, F.lit(12)) + 1).cast("int"),
    }


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``YYYY-MM``."""
    return period_label(**month_number_to_period(month_index))
