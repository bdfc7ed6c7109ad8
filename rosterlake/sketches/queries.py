"""Approximate queries that run against a lake or a folder of roster tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.conform import to_silver
from rosterlake.plans.roster import open_roster
from rosterlake.sketches import ages, persons
from rosterlake.sketches.known_rows import FingerprintFilter
from rosterlake.sources.folder import Folder
from rosterlake.sources.scratch import scratch_path


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct persons per year, by centre and overall."""
    return persons.estimate_yearly_persons(open_roster(spark, data_dir).gold())


def approx_rolling_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct persons per centre over the trailing 12 months from monthly sketches."""
    path = scratch_path(spark, "monthly-summaries")
    persons.write_monthly_sketches(open_roster(spark, data_dir).gold(), path)
    return persons.estimate_rolling_persons(spark, path)


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the person overlap between monthly rosters to assess turnover and misfiled data."""
    return persons.estimate_month_overlaps(open_roster(spark, data_dir).gold())


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency placeholder ids without computing an exact count for every id."""
    return persons.find_frequent_ids(open_roster(spark, data_dir).silver())


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age distribution of enrolments per year and centre."""
    return ages.estimate_age_quantiles(open_roster(spark, data_dir).gold())


def approx_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows of each new file are already archived, using a Bloom filter."""
    roster = open_roster(spark, data_dir)
    bloom_filter = FingerprintFilter(
        Folder(spark, scratch_path(spark, "fingerprint-filter"))
    )
    bloom_filter.build(roster.silver())
    return bloom_filter.screen(to_silver(roster.delivered(), roster.rules))
