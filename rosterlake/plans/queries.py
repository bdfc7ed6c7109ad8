"""The layer jobs exposed as queries over a lake or a folder of roster tables.

Queries that write use the session's shared scratch folder and return the data read back from it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.periods import period_label
from rosterlake.operators.conform import to_silver
from rosterlake.operators.dedup import (
    duplicates,
    rank_distinct_rows,
    rank_duplicates,
    to_gold_prefiltered,
)
from rosterlake.operators.deliveries import build_file_inventory, validate_files
from rosterlake.operators.enrich import enrich
from rosterlake.plans.gold import refresh_gold, write_quarantine
from rosterlake.plans.roster import open_roster
from rosterlake.schema import GOLD_COLUMNS, PERIOD, VERDICT_COLUMNS
from rosterlake.sources.releases import cluster_index
from rosterlake.sources.scratch import materialize, working_tables


def inbox_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster files in the inbox, each with the period parsed from its folder name."""
    roster = open_roster(spark, data_dir)
    files = build_file_inventory(
        roster.table("inbox_files"), roster.run.started_at.year
    )
    label = period_label().alias("periodo")
    return files.select("file_path", "source_file", *PERIOD, label, "size_bytes")


def inbox_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation status and its first malformed line, if any."""
    roster = open_roster(spark, data_dir)
    inbox = roster.inbox()
    files = build_file_inventory(inbox.listing(), roster.run.started_at.year)
    return validate_files(files, inbox.shapes()).select(*VERDICT_COLUMNS)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, partitioned by period.

    Resolves aliases, cleans text, parses dates and drops blank ids.
    """
    return open_roster(spark, data_dir).lake_with_silver().silver.read()


def period_extract(
    spark: SparkSession, data_dir: str, anio: int = 2024, mes: int = 9
) -> DataFrame:
    """Read one period of the stored Silver layer without scanning other partitions."""
    return open_roster(spark, data_dir).lake_with_silver().silver.read({(anio, mes)})


def roster_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every Silver row with its person id, scope flag, gender, age and age band."""
    roster = open_roster(spark, data_dir)
    return enrich(roster.silver(), roster.allowed, roster.rules)


def duplicate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Silver row with its fingerprint and its rank within that fingerprint."""
    return rank_duplicates(open_roster(spark, data_dir).silver())


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Gold release, with quarantine and cuts, from stored Silver; return its snapshot."""
    roster = open_roster(spark, data_dir)
    lake = roster.lake_with_silver()
    refresh_gold(lake, roster.allowed, roster.run, roster.rules)
    return lake.gold.current().snapshot()


def duplicate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the duplicate rows of all centres, with their fingerprint and rank."""
    roster = open_roster(spark, data_dir)
    ranked = rank_distinct_rows(roster.silver())
    duplicate_rows = materialize(
        ranked.filter((F.col("rn") > 1) | (F.col("copies") > 1)), "repeated"
    )
    with roster.new_lake().gold.publishing(roster.run.stamp) as release:
        write_quarantine(
            release, enrich(duplicates(duplicate_rows), roster.allowed, roster.rules)
        )
    return release.quarantine()


def september_cut_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each year's September roster as a separate Parquet dataset."""
    return open_roster(spark, data_dir).release_with_cuts().cuts()


def september_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each year's September roster as CSV files that each fit in one worksheet."""
    roster = open_roster(spark, data_dir)
    with roster.new_lake().gold.publishing(roster.run.stamp) as release:
        release.write_sheets(roster.cut())
    return release.sheets()


def gold_sort_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (centre, cut-off, gender, age band) cluster's position in the stored snapshot."""
    roster = open_roster(spark, data_dir)
    with roster.new_lake().gold.publishing(roster.run.stamp) as release:
        release.write_snapshot(roster.gold())
    return cluster_index(release.snapshot())
