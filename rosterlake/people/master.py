"""A master table with one row per person, maintained by upserting new deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.periods import month_label, month_number
from rosterlake.schema import ddl
from rosterlake.sources.folder import Folder
from rosterlake.sources.layer import Layer

LATEST_ATTRIBUTES = ("nombre_centro", "aceptado_rechazado", "tramo")
_TRACKED_COLUMNS = ("first_month", "last_month", *LATEST_ATTRIBUTES)
_SCHEMA = f"first_month bigint, last_month bigint, {ddl(('id_pcte', *LATEST_ATTRIBUTES, 'outcome'))}"


def summarize_persons(records: DataFrame) -> DataFrame:
    """Aggregate monthly records to each person's first month, last month and latest attributes."""
    latest = F.max(F.struct(month_number().alias("last_month"), *LATEST_ATTRIBUTES))
    return (
        records.groupBy("id_pcte")
        .agg(F.min(month_number()).alias("first_month"), latest.alias("last"))
        .select("id_pcte", "first_month", "last.*")
    )


def merge_persons(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two :func:`summarize_persons` tables, recording each person's ``outcome``.

    Attributes come from the row with the later ``last_month``, and the update wins ties, so a
    late-arriving file for an older month can only change ``first_month``.
    """
    old, new = F.col("old"), F.col("new")
    latest = F.when(
        old.isNull() | (new["last_month"] >= old["last_month"]), new
    ).otherwise(old)
    merged = latest.withField(
        "first_month", F.least(old["first_month"], new["first_month"])
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old.eqNullSafe(F.col("merged")), "unchanged")
        .otherwise("updated")
    )
    return (
        master.select("id_pcte", F.struct(*_TRACKED_COLUMNS).alias("old"))
        .join(
            updates.select("id_pcte", F.struct(*_TRACKED_COLUMNS).alias("new")),
            "id_pcte",
            "full",
        )
        .withColumn("merged", merged)
        .select("id_pcte", "merged.*", outcome.alias("outcome"))
    )


class PersonMaster:
    """The persisted master table. Readers see the previous version until a merge completes."""

    def __init__(self, folder: Folder) -> None:
        self.table = Layer(folder, _SCHEMA, by_period=False)

    def read(self) -> DataFrame:
        """Return one row per person, including the ``outcome`` of the latest merge."""
        return self.table.read().select(
            "id_pcte",
            month_label(F.col("first_month")).alias("first_periodo"),
            month_label(F.col("last_month")).alias("last_periodo"),
            *LATEST_ATTRIBUTES,
            "outcome",
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert monthly records, creating the table on the first merge."""
        self.table.replace(merge_persons(self.table.read(), summarize_persons(records)))
