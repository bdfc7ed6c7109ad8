"""Person-level queries over a lake or a directory of roster tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.people import conflicts, flows, history, identity, linkage
from rosterlake.people.master import PersonMaster
from rosterlake.people.projection import project_headcounts
from rosterlake.people.timeline import (
    Timeline,
    get_monthly_records_with_counts,
    get_monthly_records,
)
from rosterlake.plans.roster import open_roster
from rosterlake.sources.folder import Folder
from rosterlake.sources.scratch import materialize, scratch_path, working_tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_monthly_records(open_roster(spark, data_dir).gold())


def person_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Gold to one record per person and month."""
    with working_tables() as tables:
        records = get_monthly_records_with_counts(open_roster(spark, data_dir).gold())
        return tables.keep(materialize(records, "person-months"))


def person_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person master table from the archive, then upsert the inbox records."""
    roster = open_roster(spark, data_dir)
    delivered_gold = roster.gold_of(roster.delivered())
    master = PersonMaster(Folder(spark, scratch_path(spark, "person-master")))
    master.merge(get_monthly_records(roster.gold()))
    master.merge(get_monthly_records(delivered_gold))
    return master.read()


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each person's centre, tier and acceptance."""
    records = _records(spark, data_dir)
    return history.versions(Timeline.of(records, "tramo", "aceptado_rechazado"))


def enrolment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous enrolment spells and the gaps between them."""
    return history.spells(Timeline.of(_records(spark, data_dir)))


def roster_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the monthly rosters into joined, returned, moved and left events."""
    return history.change_events(Timeline.of(_records(spark, data_dir)))


def centre_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly centre headcounts with arrivals, returns, transfers and departures."""
    return flows.monthly_flows(Timeline.of(_records(spark, data_dir)))


def centre_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly transfers and net flow between each pair of centres."""
    return flows.compute_transfers(Timeline.of(_records(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first enrolment month."""
    return flows.retention(Timeline.of(_records(spark, data_dir)))


def september_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons retained, transferred, gained and lost per centre between September cut-offs."""
    snapshots = materialize(open_roster(spark, data_dir).cut().drop("row_hash"), "cut")
    return flows.yearly_flows(get_monthly_records(snapshots))


def centre_population_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each centre's headcount two years ahead from observed transfer and arrival rates."""
    return project_headcounts(Timeline.of(_records(spark, data_dir)))


def multi_centre_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons listed at more than one centre in the same period."""
    return conflicts.find_multi_centre_persons(open_roster(spark, data_dir).gold())


def person_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with conflicting birth dates or genders, and the most frequent value of each."""
    return conflicts.find_attribute_conflicts(open_roster(spark, data_dir).gold())


def blank_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely ids for rows dropped because of a blank id."""
    roster = open_roster(spark, data_dir)
    records = get_monthly_records(roster.gold())
    return conflicts.suggest_missing_ids(
        roster.bronze(), records, roster.allowed, roster.rules
    )


def id_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of ids that differ in one character and share a birth date and gender."""
    roster = open_roster(spark, data_dir)
    return identity.find_typo_pairs(identity.id_traits(roster.silver(), roster.rules))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids linked directly or transitively by typos or manual reviews."""
    roster = open_roster(spark, data_dir)
    return identity.cluster_ids(
        roster.silver(), roster.table("id_reviews"), roster.rules
    )


def person_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link archived rows to persons, splitting shared ids and merging blank or mistyped ones."""
    roster = open_roster(spark, data_dir)
    return linkage.link_rows(roster.bronze(), roster.rules)
