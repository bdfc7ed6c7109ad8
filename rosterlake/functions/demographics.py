"""Column expressions for gender, age and age band."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.text import map_lookup
from rosterlake.rules import GENDER_LABELS, UNKNOWN_GENDER

# Age band labels from youngest to oldest, and the label for an unknown age.
AGE_BANDS = (
    "Menos de 1 año",
    "1 - 4 años",
    *(f"{start} - {start + 4} años" for start in range(5, 80, 5)),
    "80 y mas años",
)
UNKNOWN_AGE_BAND = "Sin Información"


def normalize_gender(
    gender: Column, labels: Mapping[str, str] = GENDER_LABELS
) -> Column:
    return F.coalesce(map_lookup(labels, gender), F.lit(UNKNOWN_GENDER))


def age_at_cutoff(birth_date: Column | str, cutoff_date: Column | str) -> Column:
    """Return the published age: the difference in calendar years, ignoring month and day."""
    return (F.year(cutoff_date) - F.year(birth_date)).cast("long")


def completed_age(birth_date: Column | str, cutoff_date: Column | str) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    birth_mmdd, cutoff_mmdd = (
        F.month(date) * 100 + F.dayofmonth(date) for date in (birth_date, cutoff_date)
    )
    return age_at_cutoff(birth_date, cutoff_date) - (cutoff_mmdd < birth_mmdd).cast(
        "long"
    )


def age_band(age: Column) -> Column:
    """Return the band label for an age. Negative ages map to the youngest band."""
    band_index = (
        F.when(age < 1, 0)
        .when(age >= 80, len(AGE_BANDS) - 1)
        .otherwise(F.floor(age / 5) + 1)
    )
    return F.coalesce(
        F.get(F.lit(list(AGE_BANDS)), band_index.cast("int")), F.lit(UNKNOWN_AGE_BAND)
    )
