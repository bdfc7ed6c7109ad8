"""Collect the periods a table covers. There are only twelve per year, regardless of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.schema import PERIOD


def collect_periods(df: DataFrame) -> set[tuple[int, int]]:
    return {(row.anio, row.mes) for row in df.select(*PERIOD).distinct().collect()}


def collect_months(df: DataFrame) -> list[int]:
    """Return the distinct values of ``month`` in chronological order."""
    return sorted(row.month for row in df.select("month").distinct().collect())


def month_array(months: list[int]) -> Column:
    return F.lit(months).cast("array<bigint>")
