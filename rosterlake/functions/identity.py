"""Row fingerprints, person ids and check digit validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.general import reusable
from rosterlake.schema import DATE_FIELDS, FIELDS, PERIOD


@reusable
def _concat_fields(*columns: str) -> Column:
    parts = (
        (
            F.concat(F.col(name).cast("date").cast("string"), F.lit(" 00:00:00"))
            if name in DATE_FIELDS
            else F.col(name).cast("string")
        )
        for name in columns
    )
    return F.concat_ws("", *parts)


def row_fingerprint() -> Column:
    """Return the SHA-256 of a Silver row's nine fields and period, concatenated without separators.

    An id therefore hashes the same whether its check digit is appended or in a separate field.
    """
    return F.sha2(_concat_fields(*FIELDS, *PERIOD), 256)


def short_fingerprint() -> Column:
    """Return a 64-bit hash of the same input as :func:`row_fingerprint`. Collisions are rare."""
    return F.xxhash64(_concat_fields(*FIELDS, *PERIOD))


def content_text() -> Column:
    """Return the string that :func:`content_fingerprint` hashes."""
    return _concat_fields(*FIELDS)


def content_fingerprint() -> Column:
    """Hash a row like :func:`row_fingerprint`, excluding the period."""
    return F.sha2(content_text(), 256)


def person_id(
    id_number: Column | str = "run", check_digit: Column | str = "dv"
) -> Column:
    """Concatenate the cleaned id and its check digit, keeping only digits and K. May be empty."""
    return F.regexp_replace(F.concat(id_number, check_digit), "[^0-9K]+", "")


@reusable
def expected_check_digit(column: str) -> Column:
    """Return the expected modulo-11 check digit of a :func:`person_id`, or null if it is malformed.

    The preceding digits are weighted 2 to 7 cyclically from the right. Ids of typical length use
    integer arithmetic; only longer ones are split into characters.
    """
    full_id = F.col(column)
    id_body = F.left(full_id, F.length(full_id) - 1)
    id_number = F.when(full_id.rlike(r"\A\d{1,12}[\dK]\z"), id_body).try_cast("long")
    numeric_sum = sum(
        F.call_function("div", id_number, F.lit(10**position)) % 10 * (position % 6 + 2)
        for position in range(12)
    )
    digits = F.when(full_id.rlike(r"\A\d+[\dK]\z"), F.split(F.reverse(id_body), ""))
    terms = F.transform(
        digits, lambda digit, position: digit.try_cast("long") * (position % 6 + 2)
    )
    fallback_sum = F.aggregate(
        terms, F.lit(0).cast("long"), lambda acc, term: acc + term
    )
    remainder = F.pmod(-F.coalesce(numeric_sum, fallback_sum), F.lit(11))
    return F.substr(F.lit("0123456789K"), (remainder + 1).cast("int"), F.lit(1))


def has_valid_check_digit(column: str) -> Column:
    return expected_check_digit(column).eqNullSafe(F.right(column, F.lit(1)))
