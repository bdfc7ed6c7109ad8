"""Query entry points that run the models on a lake or a directory of roster tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.models.deliveries import score_deliveries
from rosterlake.models.dropout import score_dropouts
from rosterlake.models.forecast import backtest_forecast
from rosterlake.models.headers import suggest_fields
from rosterlake.models.id_match import score_reviews
from rosterlake.models.segments import segment_centres
from rosterlake.models.tiers import impute_tiers
from rosterlake.people.timeline import get_monthly_records
from rosterlake.plans.roster import open_roster


def enrolment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each centre's three-month-ahead enrolment forecast on the latest months."""
    return backtest_forecast(open_roster(spark, data_dir).gold())


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recently enrolled person's risk of being missing from the next month's roster."""
    return score_dropouts(get_monthly_records(open_roster(spark, data_dir).gold()))


def tier_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's insurance tier from centre, age and gender."""
    return impute_tiers(get_monthly_records(open_roster(spark, data_dir).gold()))


def id_match_model(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2024, 12, 9)
) -> DataFrame:
    """Predict the id match probability for reviews that are undecided or opened since the cutoff."""
    roster = open_roster(spark, data_dir)
    return score_reviews(
        roster.silver(), roster.table("id_reviews"), train_cutoff, roster.rules
    )


def header_mapping_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivered column to its most similar field, to suggest aliases for new headers."""
    roster = open_roster(spark, data_dir)
    return suggest_fields(roster.bronze(), roster.delivery, roster.rules)


def centre_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the centres' monthly age and tier distributions into four segments."""
    return segment_centres(open_roster(spark, data_dir).gold())


def suspect_delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score well-formed new deliveries for anomalies against the archive and report what differs."""
    roster = open_roster(spark, data_dir)
    return score_deliveries(roster.bronze(), roster.delivery, roster.rules)
