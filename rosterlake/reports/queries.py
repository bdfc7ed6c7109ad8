"""Report queries that run against a lake or a folder of roster tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.plans.roster import open_roster
from rosterlake.reports import population, trends


def september_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated enrolments in each September snapshot by centre, gender and age band."""
    roster = open_roster(spark, data_dir)
    return population.count_yearly_population(roster.cut())


def validated_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each centre's September persons who have a valid id and are accepted only there."""
    roster = open_roster(spark, data_dir)
    return population.count_validated_persons(roster.cut())


def population_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments and persons per period, with subtotals by centre, gender and age band."""
    return population.compute_subtotals(open_roster(spark, data_dir).gold())


def tier_and_rejection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments per period and centre, by insurance tier and by acceptance status."""
    return population.count_tiers_and_rejections(open_roster(spark, data_dir).gold())


def age_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many September enrolments would change band if age were in completed years."""
    roster = open_roster(spark, data_dir)
    return population.compare_age_bands(roster.cut())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible weighted sample of each centre's September roster for manual review."""
    roster = open_roster(spark, data_dir)
    return population.stratified_sample(roster.cut())


def centre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly enrolments per centre, with change, share and rank."""
    return trends.compute_monthly_trend(open_roster(spark, data_dir).gold())


def centre_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a centre's enrolment count is far above or below its baseline."""
    return trends.flag_volume_anomalies(open_roster(spark, data_dir).gold())
