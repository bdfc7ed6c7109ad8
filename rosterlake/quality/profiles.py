"""Profiles of the delivered data: headers, aliases, completeness and date formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.dates import classify_date_format
from rosterlake.functions.general import total, sum_if
from rosterlake.functions.text import map_lookup, normalize_text, trim_spaces
from rosterlake.operators.conform import raw_value, resolve_aliases
from rosterlake.operators.deliveries import Delivery
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import DATE_FIELDS, FIELDS, FILE_KEY, KNOWN_HEADERS, PERIOD


def profile_header_usage(delivery: Delivery, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return usage counts and the mapped field, if any, per period and header in accepted files."""
    populated_counts = delivery.cells().groupBy("file_id", "header_name").count()
    return (
        delivery.accepted()
        .withColumn("header_name", F.explode("header_names"))
        .join(populated_counts, ["file_id", "header_name"], "left")
        .withColumn("campo", map_lookup(rules.field_of_header, F.col("header_name")))
        .groupBy(*PERIOD, "header_name", "campo")
        .agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            total("count").alias("filled"),
        )
    )


def _supplier(columns: Sequence[str]) -> Column:
    """Return the index of the first non-null column in ``columns``."""
    return F.coalesce(
        *(F.when(F.col(name).isNotNull(), idx) for idx, name in enumerate(columns))
    )


def _overrides_blank(columns: Sequence[str]) -> Column:
    """Return whether the coalesced value is blank, or null if no later column conflicts with it."""
    coalesced = normalize_text(F.coalesce(*columns))
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in columns)
    has_conflict = F.exists(
        F.array(*columns), lambda value: ~normalize_text(value).isin("", coalesced)
    )
    return F.when((non_null_count > 1) & has_conflict, coalesced == "")


def profile_alias_usage(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count, per period, the rows each raw column supplies and those where it masks another alias.

    Rows are pre-aggregated by their combination of source columns, which has low cardinality, and
    only those counts are unpivoted by field. An alias with no Bronze column uses its exact header.
    """
    alias_columns = {
        name: [f"{name}_{idx}" for idx in range(len(rules.aliases[name]))]
        for name in FIELDS
    }
    labels = {
        name: [
            header.lower() if header in KNOWN_HEADERS else header for header in headers
        ]
        for name, headers in rules.aliases.items()
    }
    raw_values = (
        raw_value(bronze.columns, header).alias(column)
        for name in FIELDS
        for header, column in zip(rules.aliases[name], alias_columns[name])
    )
    pattern_counts = (
        bronze.select(*PERIOD, *raw_values)
        .groupBy(
            *PERIOD,
            *(
                _supplier(alias_columns[name]).alias(f"{name}_supplier")
                for name in FIELDS
            ),
            *(
                _overrides_blank(alias_columns[name]).alias(f"{name}_blank")
                for name in FIELDS
            ),
        )
        .count()
    )
    field_structs = (
        F.struct(
            F.lit(name).alias("campo"),
            F.get(F.lit(labels[name]), F.col(f"{name}_supplier")).alias(
                "source_column"
            ),
            F.col(f"{name}_blank").alias("blank"),
        )
        for name in FIELDS
    )
    return (
        pattern_counts.select(*PERIOD, "count", F.inline(F.array(*field_structs)))
        .filter(F.col("source_column").isNotNull())
        .groupBy(*PERIOD, "campo", "source_column")
        .agg(
            F.sum("count").alias("supplied"),
            sum_if(F.col("blank")).alias("hiding"),
            sum_if(~F.col("blank")).alias("conflicting"),
        )
    )


def profile_completeness(silver: DataFrame) -> DataFrame:
    """Count missing and distinct values per period and field."""
    epoch_days = {
        name: F.unix_date(F.col(name).cast("date")).cast("string")
        for name in DATE_FIELDS
    }
    is_missing = F.col("value").isNull() | (F.col("value") == "")
    missing_count = sum_if(is_missing)
    return (
        silver.withColumns(epoch_days)
        .unpivot(list(PERIOD), list(FIELDS), "campo", "value")
        .groupBy(*PERIOD, "campo", "value")
        .count()
        .groupBy(*PERIOD, "campo")
        .agg(
            F.sum("count").alias("row_count"),
            missing_count.alias("missing"),
            (missing_count / F.sum("count")).alias("missing_share"),
            F.count_if(~is_missing).alias("distinct_values"),
        )
    )


def profile_date_formats(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rows per file and date field by detected format or parse failure reason."""
    return (
        resolve_aliases(bronze, rules)
        .withColumns({name: trim_spaces(F.col(name)) for name in DATE_FIELDS})
        .groupBy(
            *FILE_KEY,
            *(classify_date_format(F.col(name)).alias(name) for name in DATE_FIELDS),
        )
        .count()
        .unpivot([*FILE_KEY, "count"], list(DATE_FIELDS), "campo", "outcome")
        .groupBy(*FILE_KEY, "campo", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )
