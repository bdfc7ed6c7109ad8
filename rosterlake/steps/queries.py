"""One diagnostic query per rule and intermediate table, for debugging unexpected results.

Queries for value-level rules return each distinct input, its output and the affected row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions import dates, demographics, identity, periods, text
from rosterlake.operators import conform, dedup
from rosterlake.plans.roster import Roster, open_roster
from rosterlake.schema import (
    ARCHIVE_COLUMNS,
    DATE_FIELDS,
    FIELDS,
    FILE_KEY,
    OTHER_FIELDS,
    PERIOD,
)


def _count_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias("row_count"))


def _count_raw_values(roster: Roster, fields: list[str]) -> DataFrame:
    raw_df = conform.resolve_aliases(roster.bronze(), roster.rules)
    return _count_by(
        raw_df.unpivot([], fields, "campo", "raw_value"), "campo", "raw_value"
    )


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox records that would be ingested, parsed using each file's own header."""
    return open_roster(spark, data_dir).delivered().select(*ARCHIVE_COLUMNS)


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values under unrecognized headers, which Bronze stores beside the common columns."""
    bronze_df = open_roster(spark, data_dir).delivery.bronze_rows()
    return bronze_df.select(
        *FILE_KEY, F.explode(OTHER_FIELDS).alias("header_name", "raw_value")
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived rows with column aliases resolved to the nine fields, before cleaning."""
    roster = open_roster(spark, data_dir)
    return conform.resolve_aliases(roster.bronze(), roster.rules)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived rows cleaned and typed, before rows without an id are dropped."""
    roster = open_roster(spark, data_dir)
    return conform.conform(roster.bronze(), roster.rules)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw text value with its normalized form."""
    counts = _count_raw_values(
        open_roster(spark, data_dir), [f for f in FIELDS if f not in DATE_FIELDS]
    )
    cleaned = text.normalize_text(
        text.coalesce_as_string(F.col("raw_value"), default="")
    )
    return counts.withColumn("cleaned", cleaned)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date, or null if it can't be parsed."""
    counts = _count_raw_values(open_roster(spark, data_dir), list(DATE_FIELDS))
    return counts.withColumn(
        "parsed", dates.parse_date(text.trim_spaces(F.col("raw_value")))
    )


def person_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct id and check digit pair in Silver with its derived person id."""
    counts = _count_by(open_roster(spark, data_dir).silver(), "run", "dv")
    return counts.withColumn("id_pcte", identity.person_id())


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender value in Silver with its normalized label."""
    roster = open_roster(spark, data_dir)
    label = demographics.normalize_gender(F.col("genero"), roster.rules.genders)
    return _count_by(roster.silver(), "genero").withColumn("genero_normalizado", label)


def age_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth date and cut-off date pair in Silver with the computed age."""
    counts = _count_by(open_roster(spark, data_dir).silver(), *DATE_FIELDS)
    return counts.withColumn(
        "edad_en_fecha_corte", demographics.age_at_cutoff(*DATE_FIELDS)
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age in Silver with its age band."""
    age = demographics.age_at_cutoff(*DATE_FIELDS).alias("edad_en_fecha_corte")
    counts = _count_by(open_roster(spark, data_dir).silver(), age)
    return counts.withColumn(
        "grupo_etario", demographics.age_band(F.col("edad_en_fecha_corte"))
    )


def flag_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre name in Silver with a flag for whether it is on the allow-list."""
    roster = open_roster(spark, data_dir)
    return roster.allowed.flag(_count_by(roster.silver(), "nombre_centro"))


def filter_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows for allowed centres, including duplicates: the audit baseline for Gold."""
    roster = open_roster(spark, data_dir)
    return roster.allowed.keep(roster.silver())


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows by period and row fingerprint."""
    fingerprint = identity.row_fingerprint().alias("row_hash")
    return _count_by(open_roster(spark, data_dir).silver(), *PERIOD, fingerprint)


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows by a fingerprint of the fields alone, which matches across periods."""
    fingerprint = identity.content_fingerprint().alias("content_hash")
    return _count_by(open_roster(spark, data_dir).silver(), fingerprint)


def keep_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Silver to the top-ranked row per fingerprint, before the scope filter."""
    return dedup.deduplicate_by_fingerprint(open_roster(spark, data_dir).silver())


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows that would be quarantined."""
    ranked_df = dedup.rank_distinct_rows(open_roster(spark, data_dir).silver())
    return dedup.duplicates(ranked_df).agg(F.count("*").alias("duplicates"))


def list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in the stored Silver table with their labels."""
    silver = open_roster(spark, data_dir).lake_with_silver().silver
    counts = _count_by(silver.read(silver.version().periods), *PERIOD)
    return counts.withColumn("periodo", periods.period_label())


def cut_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years that have a September cut, in ascending order."""
    years = open_roster(spark, data_dir).release_with_cuts().cut_years()
    return spark.range(1).select(
        F.explode(F.lit(years).cast("array<int>")).alias("anio")
    )
