"""Streaming jobs over raw Bronze rows: a live Gold table, running counts, and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.general import with_pushdown_barrier
from rosterlake.functions.identity import person_id, row_fingerprint, short_fingerprint
from rosterlake.operators.calendar import collect_periods
from rosterlake.operators.conform import conform, has_id, to_silver
from rosterlake.operators.dedup import (
    duplicates,
    filter_first_ranked,
    rank_distinct_rows,
)
from rosterlake.operators.enrich import (
    AllowList,
    enrich,
    filter_nonempty_ids,
    is_in_scope,
)
from rosterlake.operators.sieve import Sieve
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import (
    ACCEPTED,
    FINGERPRINT_KEY,
    GOLD_COLUMNS,
    PERIOD,
    QUARANTINE_COLUMNS,
    ddl,
)
from rosterlake.sources.folder import Folder
from rosterlake.sources.scratch import materialize
from rosterlake.streaming.job import StreamJob, is_first_match, track_keys


class RowStreamJob(StreamJob):
    """A job with a fixed allow-list and rules. If either changes, restart in a new folder."""

    def __init__(
        self, folder: Folder, allowed: AllowList, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder)
        self.allowed, self.rules = allowed, rules

    def _persons_in_scope(self, stream: DataFrame) -> DataFrame:
        in_scope = self.allowed.keep(to_silver(stream, self.rules))
        return filter_nonempty_ids(in_scope.withColumn("id_pcte", person_id()))


class LiveGold(RowStreamJob):
    """Maintains Gold and the quarantine, replacing a row when a higher-ranked duplicate arrives.

    Both are views of one ranked table, so a replaced row moves from Gold to the quarantine
    atomically. Each batch is ranked against only the stored rows it duplicates, and appends rows
    only for its own fingerprints. These supersede earlier rows with the same fingerprint, which are
    filtered out on read until their folders are compacted. A row with no duplicates is appended
    without a shuffle, and without a ``row_hash``, which would account for most of its size.
    """

    schema = f"{ddl(QUARANTINE_COLUMNS)}, copies bigint, batch bigint, revises boolean"
    by_period = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_silver(stream, self.rules)

    def current(self, stored: DataFrame) -> DataFrame:
        short_hash = short_fingerprint()
        unaffected, candidates = Sieve.of(stored.filter("revises"), short_hash).split(
            stored, short_hash
        )
        return unaffected.unionByName(self._unrevised(candidates, stored))

    @staticmethod
    def _unrevised(df: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not superseded by a later batch in ``stored``."""
        join_keys = list(FINGERPRINT_KEY)
        revisions = (
            stored.filter("revises")
            .groupBy(join_keys)
            .agg(F.max("batch").alias("latest"))
        )
        is_latest = F.col("batch") >= F.coalesce("latest", "batch")
        hashed = df.withColumn("row_hash", row_fingerprint())
        return (
            hashed.join(revisions, join_keys, "left")
            .filter(is_latest)
            .select(df.columns)
        )

    @staticmethod
    def _repeats(incoming: DataFrame, stored: DataFrame) -> Sieve:
        """Build a filter of incoming short fingerprints that are duplicated or already stored."""
        key = short_fingerprint().alias("key")
        new_keys = incoming.select(key, F.lit(True).alias("new"))
        stored_keys = stored.select(key, F.lit(False))
        is_duplicate = (F.max("new") & (F.count("*") > 1)).alias("repeats")
        duplicate_keys = (
            new_keys.union(stored_keys)
            .groupBy("key")
            .agg(is_duplicate)
            .filter("repeats")
        )
        return Sieve.of(duplicate_keys, F.col("key")).stored()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = list(FINGERPRINT_KEY)
        short_hash = short_fingerprint()
        one = F.lit(1).cast("long")
        incoming = materialize(batch, "arrived").withColumn("copies", one)
        stored = self.table.read(collect_periods(incoming))
        duplicate_filter = self._repeats(incoming, stored)
        unique_rows, new_candidates = duplicate_filter.split(incoming, short_hash)
        new_candidates = materialize(new_candidates, "contested")
        candidate_keys = new_candidates.select(
            row_fingerprint().alias("row_hash"), *PERIOD
        ).distinct()
        stored_candidates = materialize(
            duplicate_filter.split(stored, short_hash)[1], "suspects"
        )
        stored_candidates = stored_candidates.withColumn("row_hash", row_fingerprint())
        matched = materialize(
            stored_candidates.join(candidate_keys.hint("merge"), join_keys, "semi"),
            "rivals",
        )
        rows_to_rank = new_candidates.unionByName(
            self._unrevised(matched, matched).select(incoming.columns)
        )
        ranked = rank_distinct_rows(rows_to_rank, "copies").hint("rebalance", *PERIOD)
        ranked = ranked.unionByName(
            unique_rows.withColumn("rn", one), allowMissingColumns=True
        )
        is_duplicate = (F.col("rn") > 1) | (F.col("copies") > 1)
        metadata_columns = {
            "batch": F.lit(batch_id).cast("long"),
            "revises": is_duplicate,
        }
        updates = enrich(ranked, self.allowed, self.rules).withColumns(metadata_columns)
        self.table.append(updates, batch_id=batch_id)

    def read(self) -> DataFrame:
        deduplicated = filter_first_ranked(self.current(self.table.read()))
        return deduplicated.filter(is_in_scope()).select(*GOLD_COLUMNS)

    def quarantine(self) -> DataFrame:
        return duplicates(self.current(self.table.read())).select(*QUARANTINE_COLUMNS)


class RunningAudit(RowStreamJob):
    """Maintains running counts of Bronze, Silver, in-scope and duplicate rows per period.

    The state has one key per fingerprint to detect duplicates, plus one null-fingerprint key per
    period for the totals. The cost of a batch scales with its size, not with the state size.
    """

    schema = (
        "anio int, mes int, bronze_rows bigint, silver_rows bigint, in_scope_rows bigint, "
        "duplicate_rows bigint"
    )
    output_mode = "update"
    _TOTALS = ("bronze_rows", "silver_rows", "in_scope_rows")

    def prepare(self, stream: DataFrame) -> DataFrame:
        keys = F.when(has_id(), F.array(F.lit(None), F.unhex(row_fingerprint())))
        flagged = self.allowed.flag(conform(stream, self.rules))
        return track_keys(
            flagged.withColumn("fingerprint", F.explode_outer(keys)),
            [*PERIOD, "fingerprint"],
            F.count("*").alias("bronze_rows"),
            F.count_if(has_id()).alias("silver_rows"),
            F.count_if(has_id() & is_in_scope()).alias("in_scope_rows"),
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        is_first = F.col("is_new") & F.col("fingerprint").isNotNull()
        previous_counts = self.read().withColumn(
            "distinct", F.col("silver_rows") - F.col("duplicate_rows")
        )
        counts = (
            previous_counts.unionByName(
                batch.withColumn("distinct", is_first.cast("long")), True
            )
            .groupBy(*PERIOD)
            .agg(
                *(F.max(name).alias(name) for name in self._TOTALS),
                (F.max("silver_rows") - F.sum("distinct")).alias("duplicate_rows"),
            )
        )
        self.table.replace(counts, batch_id=batch_id)


class LivePopulation(RowStreamJob):
    """Maintains exact total and accepted headcounts per centre and cut-off month."""

    schema = "month_start timestamp_ntz, nombre_centro string, persons bigint, accepted_persons bigint"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        month = F.trunc(F.col("fecha_corte").cast("date"), "month").cast(
            "timestamp_ntz"
        )
        is_accepted = F.col("aceptado_rechazado") == ACCEPTED
        persons = (
            self._persons_in_scope(stream)
            .withColumn("month_start", with_pushdown_barrier(month))
            .filter(F.col("month_start").isNotNull())
        )
        keys = ["month_start", "nombre_centro", "id_pcte"]
        return track_keys(
            persons, keys, is_first_match(is_accepted).alias("newly_accepted")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.filter(F.col("is_new") | F.col("newly_accepted")).select(
            "month_start",
            "nombre_centro",
            F.col("is_new").cast("long").alias("persons"),
            F.col("newly_accepted").cast("long").alias("accepted_persons"),
        )
        counts = (
            self.read()
            .unionByName(increments)
            .groupBy("month_start", "nombre_centro")
            .agg(*(F.sum(name).alias(name) for name in ("persons", "accepted_persons")))
        )
        self.table.replace(counts, batch_id=batch_id)


class SecondCentreAlerts(RowStreamJob):
    """Appends one alert per person and period, in the batch where a second centre first appears."""

    schema = "id_pcte string, anio int, mes int, centre_a string, centre_b string"
    by_period = True
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self._persons_in_scope(stream)
            .groupBy("id_pcte", *PERIOD)
            .agg(
                F.min("nombre_centro").alias("centre_a"),
                F.max("nombre_centro").alias("centre_b"),
            )
            .filter(F.col("centre_a") < F.col("centre_b"))
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        alerts = materialize(batch, "alerts")
        new_alerts = alerts.join(
            self.table.read(collect_periods(alerts)), ["id_pcte", *PERIOD], "left_anti"
        )
        self.table.append(new_alerts.hint("rebalance", *PERIOD), batch_id=batch_id)
