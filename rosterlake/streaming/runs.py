"""Streaming sessionization of manifest entries into the ingest runs that wrote them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.general import total
from rosterlake.operators.calendar import collect_periods
from rosterlake.operators.manifest import LOGGED_FILE
from rosterlake.operators.skew import Lookup, lookup_join
from rosterlake.schema import PERIOD, ddl
from rosterlake.sources.folder import Folder
from rosterlake.sources.layer import Layer
from rosterlake.sources.scratch import materialize
from rosterlake.streaming.job import StreamJob

GAP_MINUTES = 30

_STATS_TYPE = "struct<entries: bigint, first: timestamp_ntz, last: timestamp_ntz, rows_read: bigint>"
_STATS_SCHEMA = f"slot bigint, {ddl(LOGGED_FILE)}, tally {_STATS_TYPE}, {ddl(PERIOD)}"


def _time_slot(time_col: str) -> Column:
    hours = F.unix_date(F.col(time_col).cast("date")).cast("long") * 24 + F.hour(
        time_col
    )
    return F.floor((hours * 60 + F.minute(time_col)) / GAP_MINUTES)


def _slot_period_columns(slot: Column) -> dict[str, Column]:
    day = F.date_from_unix_date(F.floor(slot * GAP_MINUTES / (24 * 60)).cast("int"))
    return {"anio": F.year(day), "mes": F.month(day)}


def _get_latest_stats(tallies: DataFrame) -> DataFrame:
    """Return the latest stats per slot and file. Entry counts only grow, so take the maximum."""
    return tallies.groupBy("slot", *LOGGED_FILE, *PERIOD).agg(
        F.max("tally").alias("tally")
    )


def _sessionize_runs(tallies: DataFrame) -> DataFrame:
    slot_window = Window.orderBy("slot")
    session_expiry = F.lag("last").over(slot_window) + F.make_dt_interval(
        mins=F.lit(GAP_MINUTES)
    )
    slots = (
        tallies.groupBy("slot")
        .agg(F.min("tally.first").alias("first"), F.max("tally.last").alias("last"))
        .withColumn("starts_run", F.col("first") > session_expiry)
        .select("slot", F.count_if("starts_run").over(slot_window).alias("run"))
    )
    return (
        lookup_join(tallies, slots, ["slot"])
        .groupBy("run")
        .agg(
            F.min("tally.first").alias("run_start"),
            F.max("tally.last").alias("run_end"),
            F.sum("tally.entries").alias("entries"),
            F.count_distinct(*LOGGED_FILE).alias("files"),
            total("tally.rows_read").alias("rows_read"),
        )
        .drop("run")
        .withColumns(_slot_period_columns(_time_slot("run_start")))
    )


class IngestRuns(StreamJob):
    """Groups entries at most :data:`GAP_MINUTES` apart into runs. A late entry may merge two runs.

    A session window would need all entries in one group. Instead, they are aggregated by file and
    time slot. The slot length equals the gap, so a slot never contains two runs. Each batch holds
    only the stats that changed, and only runs in or adjacent to those slots are recomputed. Stats
    and runs are partitioned by month, so other months are not rewritten or scanned for stats.
    """

    schema = (
        "run_start timestamp_ntz, run_end timestamp_ntz, entries bigint, files bigint, "
        f"rows_read bigint, {ddl(PERIOD)}"
    )
    by_period = True
    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.tallies = Layer(folder / "tallies", _STATS_SCHEMA, tidy=_get_latest_stats)

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_bounds = F.min("logged_at"), F.max("logged_at")
        stats = F.struct(F.count("*"), *time_bounds, F.sum("filas_leidas"))
        per_slot = stream.groupBy(_time_slot("logged_at").alias("slot"), *LOGGED_FILE)
        return per_slot.agg(stats.cast(_STATS_TYPE).alias("tally")).withColumns(
            _slot_period_columns(F.col("slot"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*PERIOD)

    def _runs_touched_by(self, tallies: DataFrame) -> DataFrame:
        padded_slots = F.explode(
            F.sequence(_time_slot("run_start") - 1, _time_slot("run_end") + 1)
        )
        run_slots = self.table.read().withColumn("slot", padded_slots)
        affected_runs = run_slots.join(
            tallies.select("slot").distinct(), "slot", "left_semi"
        )
        return affected_runs.select("run_start", "run_end", *PERIOD).distinct()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch, "tallies")
        affected_runs = materialize(self._runs_touched_by(updates), "touched-runs")
        slot_range = F.explode(
            F.sequence(_time_slot("run_start"), _time_slot("run_end"))
        ).alias("slot")
        slots = Lookup.of(affected_runs.select(slot_range), "touched-slots")
        stored = self.tallies.read(
            collect_periods(
                slots.table.withColumns(_slot_period_columns(F.col("slot")))
            )
        )
        stats = _get_latest_stats(
            updates.unionByName(slots.join(stored, ["slot"], "left_semi"))
        )
        runs = materialize(_sessionize_runs(stats), "runs")
        months = collect_periods(
            runs.unionByName(affected_runs, allowMissingColumns=True)
        )
        unaffected_runs = self.table.read(months).join(
            affected_runs, "run_start", "left_anti"
        )
        self.tallies.append(updates.hint("rebalance", *PERIOD))
        self.table.replace(runs.unionByName(unaffected_runs), months, batch_id=batch_id)
