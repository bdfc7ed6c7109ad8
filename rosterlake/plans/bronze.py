"""Ingest delivered files into Bronze and record them in the manifest."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.calendar import collect_periods
from rosterlake.operators.changes import NEW_CONTENT, file_changes
from rosterlake.operators.deliveries import OK, Delivery, build_file_inventory
from rosterlake.operators.skew import lookup_join
from rosterlake.plans.erasure import without_erased
from rosterlake.plans.lake import Lake
from rosterlake.rules import RunContext
from rosterlake.schema import FILE_KEY, LISTING_COLUMNS, PERIOD
from rosterlake.session import together
from rosterlake.sources.inbox import TextInbox
from rosterlake.sources.layer import Layer, Transform
from rosterlake.sources.scratch import materialize, working_tables

log = logging.getLogger(__name__)

# Below this average record count per file, compacting into fewer Parquet files is worth a shuffle.
SMALL_FILE_RECORDS = 20_000


class RejectedFilesError(ValueError):
    """Raised when delivered files are rejected and the caller asked to fail on rejections."""


def upsert_files(
    existing: DataFrame, updates: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ``existing`` with all rows from ``files`` replaced by ``updates``."""
    unchanged = lookup_join(existing, files.select(*FILE_KEY), FILE_KEY, "left_anti")
    return updates.unionByName(unchanged, allowMissingColumns=True)


def replace_files(
    layer: Layer,
    df: DataFrame,
    files: DataFrame,
    batch_id: str,
    extra_rows: Transform | None = None,
) -> None:
    """Apply :func:`upsert_files` to a stored layer, unless ``batch_id`` is already committed.

    Only partitions containing rows from a replaced file are rewritten. New files are just appended.
    """
    base_version = layer.version()
    if base_version.notes.get("batch") == batch_id:
        return
    stale_parts = (
        base_version.parts_of(collect_periods(files)) if base_version.parts else []
    )
    if stale_parts:
        stored_files = (
            layer.read_parts(stale_parts).select("part", *FILE_KEY).distinct()
        )
        matched_parts = (
            stored_files.join(files, list(FILE_KEY), "left_semi")
            .select("part")
            .distinct()
        )
        stale_parts = [row.part for row in matched_parts.collect()]
    if stale_parts:
        df = upsert_files(layer.read_parts(stale_parts).drop("part"), df, files)
    layer.swap(base_version, stale_parts, df, {"batch": batch_id}, extra_rows)


def _report_rejected_files(
    lake: Lake, delivery: Delivery, counts: dict[str, int], batch_id: str, stop: bool
) -> None:
    if counts:
        lake.refusals.add_once(batch_id, delivery.refused())
        summary = ", ".join(
            f"{count} {status}" for status, count in sorted(counts.items())
        )
        message = f"Refused files: {summary}; see {lake.refusals.folder.join(batch_id)}"
        if stop:
            raise RejectedFilesError(message)
        log.warning(message)


def _write_bronze(
    lake: Lake, delivery: Delivery, batch_id: str, has_small_files: bool
) -> None:
    if lake.erased.version().number:
        df = without_erased(delivery.bronze_rows(), lake)
        extra_rows = None
    else:
        df = delivery.plain_rows()
        extra_rows = delivery.header_rows
    if has_small_files:
        df = df.hint("rebalance", *PERIOD)
    replace_files(lake.bronze, df, delivery.accepted(), batch_id, extra_rows)


def ingest_delivery(
    lake: Lake,
    delivery: Delivery,
    run: RunContext,
    batch_id: str,
    fail_on_rejected: bool = False,
) -> None:
    """Report rejected files, write accepted files to Bronze, and record them in the manifest.

    Each step is idempotent per ``batch_id``, so a restart creates no duplicates. Records of erased
    persons are counted as read but are not written.
    """
    status_totals = (
        delivery.files.groupBy("verdict").agg(F.count("*"), F.sum("records")).collect()
    )
    counts = {status: num_files for status, num_files, _ in status_totals}
    record_count = sum(
        num_records for status, _, num_records in status_totals if status == OK
    )
    accepted_count = counts.pop(OK, 0)
    if not status_totals:
        log.warning("No roster files were found; nothing is landed")
    if fail_on_rejected:
        _report_rejected_files(lake, delivery, counts, batch_id, stop=True)
    together(
        lake.spark,
        lambda: _report_rejected_files(lake, delivery, counts, batch_id, stop=False),
        lambda: _write_bronze(
            lake, delivery, batch_id, record_count < accepted_count * SMALL_FILE_RECORDS
        ),
    )
    lake.manifest.add_once(batch_id, delivery.manifest_entries(run.started_at))
    log.info("Landed %d files", accepted_count)


@working_tables()
def ingest(
    lake: Lake, inbox: TextInbox, run: RunContext, fail_on_rejected: bool = False
) -> None:
    """Run a full load of the inbox. A rerun changes no rows, but adds new manifest entries."""
    batch_id = f"{run.long_stamp}-{uuid.uuid4().hex[:8]}"
    ingest_delivery(
        lake, validate_inbox(lake, inbox.afresh(), run), run, batch_id, fail_on_rejected
    )


def _with_fallback_years(lake: Lake, listing: DataFrame) -> DataFrame:
    years = lake.ingested.read().select("file_path", "first_year").dropna()
    return listing.join(years, "file_path", "left")


def validate_inbox(lake: Lake, inbox: TextInbox, run: RunContext) -> Delivery:
    """Read every inbox file once to compute its checksum and validate it."""
    return Delivery.check(
        inbox, run.started_at.year, _with_fallback_years(lake, inbox.listing())
    )


def get_file_listing(delivery: Delivery) -> DataFrame:
    """Return the listing of a :func:`validate_inbox` result. Empty files get an empty checksum."""
    return delivery.files.select(*LISTING_COLUMNS).fillna("", ["checksum"])


def _validate_affected_files(
    inbox: TextInbox, inventory: DataFrame, changes: DataFrame, year: int
) -> Delivery:
    """Validate only changed files and those of the same period and name, which may supersede them."""
    changed = inventory.join(changes, "file_path", "left_semi")
    affected = materialize(
        inventory.join(changed, list(FILE_KEY), "left_semi"), "rivals"
    )
    return Delivery.check(inbox.narrowed_to(affected), year, affected)


def _save_ingest_state(lake: Lake, inventory: DataFrame, listing_version: int) -> None:
    """Save the file inventory, retaining fallback years even for files removed from the inbox."""
    fallback_year = F.when(F.col("mes") == 0, F.col("anio")).alias("first_year")
    saved_years = lake.ingested.read().select("file_path", "first_year").dropna()
    removed_files = saved_years.join(inventory, "file_path", "left_anti")
    state = inventory.select(*LISTING_COLUMNS, fallback_year).unionByName(
        removed_files, allowMissingColumns=True
    )
    lake.ingested.replace(state, after=listing_version)


def ingest_changes(
    lake: Lake,
    inbox: TextInbox,
    run: RunContext,
    fail_on_rejected: bool = False,
    listing: DataFrame | None = None,
) -> tuple[bool, DataFrame]:
    """Ingest new and modified files; return whether there were any, and the file listing.

    The baseline is the ingest of the last successful run, or a later one. Changes are detected by
    content, so every file is read unless ``listing`` provides the checksums.
    """
    if not inbox.folder.exists():
        raise FileNotFoundError(f"There is no inbox at {inbox.folder.path}")
    year = run.started_at.year
    listing_version = lake.listing.version()
    ingested_version = lake.ingested.version()
    baseline = (
        lake.ingested
        if ingested_version.notes.get("after") == listing_version.number
        else lake.listing
    )
    inbox = inbox.afresh()
    delivery = validate_inbox(lake, inbox, run) if listing is None else None
    listing = (
        get_file_listing(delivery) if delivery else listing.select(*LISTING_COLUMNS)
    )
    inventory = build_file_inventory(_with_fallback_years(lake, listing), year)
    changes = file_changes(baseline.read().dropna(subset="checksum"), listing)
    changes = changes.filter(F.col("change_kind").isin(*NEW_CONTENT))
    delivery = delivery or _validate_affected_files(inbox, inventory, changes, year)
    if baseline.version().number:
        changed = materialize(
            delivery.files.join(changes, "file_path", "left_semi"), "changed"
        )
        delivery = Delivery(inbox.narrowed_to(changed), changed)
    digest = delivery.files.agg(
        F.hex(F.bit_xor(F.xxhash64("file_path", "checksum")))
    ).first()[0]
    if digest is None and lake.bronze.version().number:
        return False, listing
    ingest_delivery(
        lake,
        delivery,
        run,
        f"changes-{ingested_version.number + 1:06d}-{digest or 0}",
        fail_on_rejected,
    )
    _save_ingest_state(lake, inventory, listing_version.number)
    return True, listing


@working_tables()
def refresh_bronze(
    lake: Lake, inbox: TextInbox, run: RunContext, fail_on_rejected: bool = False
) -> bool:
    """Run only the incremental Bronze ingest; return False if nothing changed."""
    return ingest_changes(lake, inbox, run, fail_on_rejected)[0]
