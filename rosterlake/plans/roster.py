"""Data sources for the built-in queries: a folder of roster tables, or a populated lake."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.identity import row_fingerprint
from rosterlake.functions.periods import in_periods
from rosterlake.operators.calendar import collect_periods
from rosterlake.operators.conform import to_silver
from rosterlake.operators.dedup import (
    find_duplicate_candidates,
    to_gold_prefiltered,
    to_gold,
)
from rosterlake.operators.deliveries import Delivery
from rosterlake.operators.enrich import AllowList
from rosterlake.operators.skew import lookup_join
from rosterlake.plans.bronze import validate_inbox, get_file_listing, upsert_files
from rosterlake.plans.gold import export_cuts, filter_yearly_cut
from rosterlake.plans.lake import Lake
from rosterlake.rules import DEFAULT_RULES, Rules, RunContext
from rosterlake.schema import FILE_KEY
from rosterlake.sources.folder import Folder
from rosterlake.sources.inbox import Inbox, TableInbox, TextInbox
from rosterlake.sources.releases import Release
from rosterlake.sources.scratch import materialize, scratch_path, working_tables
from rosterlake.sources.tables import read_archive, read_table, table_path

# Queries on a folder of tables use a fixed timestamp, user and host so results are reproducible.
FIXED_RUN = RunContext(datetime(2024, 12, 16, 8, 30), user="auditor", host="nodo")


@dataclass(frozen=True)
class Roster:
    """The tables of :mod:`rosterlake.sources.tables`, and the layers computed from them."""

    spark: SparkSession
    folder: str
    run: RunContext = FIXED_RUN
    rules: Rules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def allowed(self) -> AllowList:
        return AllowList(self.table("allowed_centres"))

    def bronze(self) -> DataFrame:
        return self.table("bronze_roster")

    def archive(self) -> DataFrame:
        """Read Bronze with the schema of its files rather than the declared schema."""
        return read_archive(self.spark, table_path(self.folder, "bronze_roster"))

    def silver(self) -> DataFrame:
        return to_silver(self.bronze(), self.rules)

    def gold(self) -> DataFrame:
        return self.gold_of(self.bronze())

    def gold_of(self, bronze: DataFrame) -> DataFrame:
        """Compute Gold from the given Bronze rows, using this roster's rules and allow-list."""
        return to_gold_prefiltered(
            to_silver(bronze, self.rules), self.allowed, self.rules
        )

    def cut(self) -> DataFrame:
        """Return the Gold rows of the cut month without scanning other months."""
        return filter_yearly_cut(
            to_gold(self.silver(), self.allowed, self.rules), self.rules
        )

    def inbox(self) -> Inbox:
        return TableInbox(self.table("inbox_files"), self.table("inbox_lines"))

    @cached_property
    def delivery(self) -> Delivery:
        return Delivery.check(self.inbox(), self.run.started_at.year)

    def delivered(self) -> DataFrame:
        """Return the Bronze rows from the inbox only."""
        return self.delivery.bronze_rows()

    def updated_bronze(self) -> DataFrame:
        """Return Bronze as it will be after the inbox is ingested."""
        return upsert_files(self.bronze(), self.delivered(), self.delivery.accepted())

    def gold_around_landing(self) -> tuple[DataFrame, DataFrame]:
        """Return Gold before and after ingesting the inbox, limited to rows that can differ.

        A fingerprint's survivor can only change if a delivered or replaced row has that fingerprint.
        """
        files = self.delivery.accepted()
        existing = self.silver().filter(in_periods(collect_periods(files)))
        incoming = materialize(to_silver(self.delivered(), self.rules), "silver")
        replaced = lookup_join(
            self.bronze(), files.select(*FILE_KEY), FILE_KEY, "left_semi"
        )
        before = find_duplicate_candidates(
            incoming.unionByName(to_silver(replaced, self.rules)), existing
        )
        after = upsert_files(before, incoming, files)
        return to_gold(before, self.allowed, self.rules), to_gold(
            after, self.allowed, self.rules
        )

    def new_lake(self) -> Lake:
        """Create an empty lake in the session's shared scratch folder."""
        return Lake.at(self.spark, scratch_path(self.spark, "lake"))

    def lake_with_silver(self) -> Lake:
        lake = self.new_lake()
        lake.silver.replace(to_silver(self.archive(), self.rules))
        return lake

    def release_with_cuts(self) -> Release:
        with working_tables(), self.new_lake().gold.publishing(
            self.run.stamp
        ) as release:
            cut = materialize(self.cut(), "cut")
            export_cuts(release, cut, sheets=False)
        return release


@dataclass(frozen=True, kw_only=True)
class PublishedRoster(Roster):
    """A :class:`Roster` backed by a lake, reading stored Silver and Gold instead of recomputing.

    It uses the lake's rules and the inbox folder of the last run. Only ``id_reviews`` has to be
    supplied as a table in the lake folder.
    """

    lake: Lake
    release: Release

    def table(self, name: str) -> DataFrame:
        readers = {
            "bronze_roster": self.lake.bronze.read,
            "ingest_log": self.lake.manifest.read,
            "seen_files": self.lake.listing.read,
            "inbox_files": lambda: get_file_listing(self.delivery),
            "allowed_centres": self.release.allow_list,
        }
        return readers[name]() if name in readers else super().table(name)

    def archive(self) -> DataFrame:
        return self.bronze()

    def silver(self) -> DataFrame:
        return self.lake.silver.read()

    def gold(self) -> DataFrame:
        return self.release.snapshot().withColumn("row_hash", row_fingerprint())

    def cut(self) -> DataFrame:
        return filter_yearly_cut(self.gold(), self.rules)

    def gold_around_landing(self) -> tuple[DataFrame, DataFrame]:
        """Return Gold for the delivered periods, before and after ingesting the inbox.

        The snapshot may lag behind Bronze, so any row in those periods can differ.
        """
        is_affected = in_periods(collect_periods(self.delivery.accepted()))
        return self.gold().filter(is_affected), self.gold_of(
            self.updated_bronze().filter(is_affected)
        )

    def inbox(self) -> TextInbox:
        last_run = self.lake.listing.require().notes
        return TextInbox(Folder(self.spark, last_run["inbox"]), last_run["encoding"])

    @cached_property
    def delivery(self) -> Delivery:
        return validate_inbox(self.lake, self.inbox(), self.run)


def open_roster(spark: SparkSession, folder: str) -> Roster:
    """Open ``folder`` as a lake if Gold has been published there, else as a folder of tables."""
    lake = Lake.at(spark, folder)
    release = lake.gold.current()
    if release is None:
        return Roster(spark, folder)
    return PublishedRoster(
        spark, folder, RunContext(), lake.rules(), lake=lake, release=release
    )
