"""Bronze to Silver: one projection and one filter, with no shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.dates import parse_date
from rosterlake.functions.general import reusable
from rosterlake.functions.identity import person_id
from rosterlake.functions.text import normalize_text, coalesce_as_string, trim_spaces
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import DATE_FIELDS, FIELDS, KNOWN_HEADERS, OTHER_FIELDS, PERIOD

UNKNOWN_FILE = "Unknown"


def _source_columns(columns: Collection[str], headers: Sequence[str]) -> list[Column]:
    """Resolve ``headers`` to Bronze columns or map lookups, skipping any the schema can't hold."""
    resolved = []
    for header in headers:
        is_known = header in KNOWN_HEADERS
        if is_known and (header in columns or header.lower() in columns):
            resolved.append(F.col(header if header in columns else header.lower()))
        elif not is_known and OTHER_FIELDS in columns:
            resolved.append(F.try_element_at(OTHER_FIELDS, F.lit(header)))
    return resolved


def raw_value(columns: Collection[str], header: str) -> Column:
    """Return the raw value of ``header`` from the given Bronze columns, or null if it is absent."""
    return coalesce_as_string(*_source_columns(columns, [header]))


@reusable
def _raw_field(name: str, headers: tuple[str, ...], columns: frozenset[str]) -> Column:
    return coalesce_as_string(*_source_columns(columns, headers)).alias(name)


@reusable
def _cleaned_fields() -> dict[str, Column]:
    dates = {name: trim_spaces(F.col(name)) for name in DATE_FIELDS}
    return {
        name: F.coalesce(normalize_text(F.col(name)), F.lit("")) for name in FIELDS
    } | dates


@reusable
def _parsed_dates() -> dict[str, Column]:
    return {name: parse_date(F.col(name)) for name in DATE_FIELDS}


def raw_person_id(columns: Collection[str], rules: Rules = DEFAULT_RULES) -> Column:
    """Derive the Gold person id directly from the given Bronze columns."""
    parts = (
        coalesce_as_string(*_source_columns(columns, rules.aliases[f]), default="")
        for f in ("run", "dv")
    )
    return person_id(*map(normalize_text, parts))


def resolve_aliases(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Coalesce the aliases of each of the nine fields into a raw string, keeping lineage columns.

    A blank value isn't null, so it takes precedence over later aliases.
    """
    columns = frozenset(bronze.columns)
    file_name = [F.col("source_file")] if "source_file" in columns else []
    return bronze.select(
        *(_raw_field(name, tuple(rules.aliases[name]), columns) for name in FIELDS),
        *PERIOD,
        coalesce_as_string(*file_name, default=UNKNOWN_FILE).alias("source_file"),
    )


def conform(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conform all Bronze rows to the Silver schema, with cleaned non-null text and parsed dates."""
    raw = resolve_aliases(bronze, rules)
    return raw.withColumns(_cleaned_fields()).withColumns(_parsed_dates())


def has_id() -> Column:
    """Check that a conformed row has a non-empty ``run``, as Silver requires."""
    return F.col("run") != ""


def to_silver(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the conformed rows that have an id, without deduplicating."""
    return conform(bronze, rules).filter(has_id())
