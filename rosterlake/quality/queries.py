"""Query entry points that run the quality checks on a lake or a folder of roster tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.plans.roster import open_roster
from rosterlake.quality import centres, checks, files, overlap, profiles
from rosterlake.sources.scratch import scratch_path


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers used by new deliveries per period, including those Silver would ignore."""
    roster = open_roster(spark, data_dir)
    return profiles.profile_header_usage(roster.delivery, roster.rules)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines that prevent delivered files from being ingested, with their errors."""
    return files.find_malformed_lines(open_roster(spark, data_dir).delivery)


def misfiled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze files whose cut-off dates indicate a different period from their folder's."""
    roster = open_roster(spark, data_dir)
    return files.find_misfiled_files(roster.bronze(), roster.rules)


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per period, how often each alias supplies a field and masks or contradicts another."""
    roster = open_roster(spark, data_dir)
    return profiles.profile_alias_usage(roster.bronze(), roster.rules)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness and cardinality of each Silver field per period."""
    return profiles.profile_completeness(open_roster(spark, data_dir).silver())


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date formats each file uses and the number of dates that fail to parse."""
    roster = open_roster(spark, data_dir)
    return profiles.profile_date_formats(roster.bronze(), roster.rules)


def date_checks(
    spark: SparkSession, data_dir: str, failures_path: str | None = None
) -> DataFrame:
    """Count missing and inconsistent Gold dates per period, and write out the failing rows."""
    path = failures_path or scratch_path(spark, "date-failures")
    return checks.check_dates(open_roster(spark, data_dir).gold(), path)


def invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person IDs that fail modulo-11 check digit validation."""
    return checks.find_invalid_ids(open_roster(spark, data_dir).silver())


def business_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys that remain duplicated in Gold because another column differs."""
    return checks.find_key_conflicts(open_roster(spark, data_dir).gold())


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprints of rows treated as duplicates although their fields differ."""
    return checks.find_fingerprint_collisions(open_roster(spark, data_dir).silver())


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file pairs that share rows within a period, with each file's overlap ratio."""
    return overlap.find_overlapping_files(open_roster(spark, data_dir).silver())


def out_of_scope_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded for each unlisted centre name, with the nearest allowed name."""
    roster = open_roster(spark, data_dir)
    return centres.unlisted_centres(roster.silver(), roster.allowed)


def centre_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each centre's spelling variants and historical names by their shared codes."""
    roster = open_roster(spark, data_dir)
    return centres.group_centre_aliases(roster.silver(), roster.allowed)
