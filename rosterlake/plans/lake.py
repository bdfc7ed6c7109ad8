"""Storage layout of the lake: all job outputs under one root folder."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rosterlake import schema
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.sources.folder import Folder
from rosterlake.sources.layer import Layer
from rosterlake.sources.releases import GoldFolder
from rosterlake.sources.scratch import empty_dataframe
from rosterlake.sources.sheets import ReportFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """The layers, state tables and reports of a lake.

    ``listing`` is the inbox listing as of the last successful run, ``ingested`` as of the last
    ingest. ``erased`` holds the ids of the persons whose rows must be excluded.
    """

    bronze: Layer
    silver: Layer
    gold: GoldFolder
    listing: Layer
    ingested: Layer
    erased: Layer
    manifest: ReportFolder
    refusals: ReportFolder
    audits: ReportFolder
    completeness: ReportFolder
    refilings: ReportFolder
    logs: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Lake":
        root = Folder(spark, path)
        listing_ddl = schema.ddl(schema.LISTING_COLUMNS)
        return cls(
            bronze=Layer(root / "bronze", schema.BRONZE_SCHEMA),
            silver=Layer(root / "silver", schema.ddl(schema.SILVER_COLUMNS)),
            gold=GoldFolder(root / "gold"),
            listing=Layer(root / "listing", listing_ddl, by_period=False),
            ingested=Layer(
                root / "ingested", f"{listing_ddl}, first_year int", by_period=False
            ),
            erased=Layer(root / "erased", "id_pcte string", by_period=False),
            manifest=ReportFolder(root / "evidence/manifest", schema.MANIFEST_COLUMNS),
            refusals=ReportFolder(root / "evidence/refusals", schema.VERDICT_COLUMNS),
            audits=ReportFolder(root / "evidence/audit", schema.AUDIT_COLUMNS),
            completeness=ReportFolder(
                root / "evidence/completeness", schema.COMPLETENESS_COLUMNS
            ),
            refilings=ReportFolder(
                root / "evidence/refilings", schema.REFILING_COLUMNS
            ),
            logs=root / "logs",
        )

    @property
    def spark(self) -> SparkSession:
        return self.logs.spark

    def rules(self) -> Rules:
        """Return the rules used to build the stored Silver and Gold, or the defaults if none."""
        rules = DEFAULT_RULES
        if aliases := self.silver.version().notes.get("aliases"):
            rules = replace(
                rules, aliases={name: tuple(aliases[name]) for name in aliases}
            )
        release = self.gold.current()
        if settings := release and release.notes().get("rules"):
            rules = replace(
                rules, genders=settings["genders"], cut_month=settings["cut"]
            )
        return rules

    def layers(self) -> dict[str, DataFrame]:
        """Return Bronze, Silver, the current snapshot and its quarantine; missing ones are empty."""
        release = self.gold.current()
        empty_df = empty_dataframe(self.spark, schema.ddl(schema.QUARANTINE_COLUMNS))
        return {
            "bronze": self.bronze.read(),
            "silver": self.silver.read(),
            "gold": (
                release.snapshot() if release else empty_df.select(*schema.GOLD_COLUMNS)
            ),
            "cuarentena": release.quarantine() if release else empty_df,
        }

    def retired_paths(self) -> list[str]:
        """Return the folders that readers no longer use.

        Folders left by earlier jobs should be deleted by the storage owner while no job is running.
        """
        return [path for store in self._stores() for path in store.retired_paths()]

    def reclaim(self) -> int:
        """Delete the retired folders written through this instance and return the bytes freed.

        Current tables and the current release are untouched, but a DataFrame read from an earlier
        version can't be evaluated afterwards.
        """
        freed_bytes = sum(store.reclaim() for store in self._stores())
        log.info("Freed %d bytes", freed_bytes)
        return freed_bytes

    def _stores(self) -> tuple[Layer | GoldFolder, ...]:
        return (
            self.bronze,
            self.silver,
            self.listing,
            self.ingested,
            self.erased,
            self.gold,
        )
