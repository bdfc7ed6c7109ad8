"""Test that streaming jobs match the batch results when restarted before every micro-batch."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake import AllowList, Lake
from rosterlake.plans import sql
from rosterlake.plans.roster import FIXED_RUN, Roster
from rosterlake.sources.folder import Folder
from rosterlake.sources.inbox import TextInbox
from rosterlake.sources.layer import Layer
from rosterlake.sources.tables import TABLE_SCHEMAS
from rosterlake.streaming.ingest import InboxIngest
from rosterlake.streaming.job import StreamJob
from rosterlake.streaming.rows import (
    LiveGold,
    LivePopulation,
    RunningAudit,
    SecondCentreAlerts,
)
from rosterlake.streaming.runs import IngestRuns
from tests.compare import (
    run_sql,
    assert_same_rows,
    read_file_contents,
    collect_row_counts,
)
from tests.made_up import (
    NORTH,
    SOUTH,
    bronze,
    make_dataframe,
    make_bronze_row,
    write_files,
)


def run_with_crash_and_restart(job: StreamJob, stream_df: DataFrame) -> None:
    """Fail after a micro-batch is merged but before Spark commits it, then restart to replay it."""
    original_merge = job.merge

    def merge_and_fail(batch_df, batch_id):
        original_merge(batch_df, batch_id)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(job, "merge", merge_and_fail)
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs a job on one more micro-batch and returns its updated result."""

    def process_batch(job: StreamJob, batch_df: DataFrame, crash: bool = False) -> set:
        batch_df.write.mode("append").parquet(f"{tmp_path}/arrivals")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/arrivals"
        )
        if crash:
            run_with_crash_and_restart(job, stream_df)
        else:
            job.start(stream_df).awaitTermination()
        row_counts = collect_row_counts(job.read())
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return process_batch


@pytest.fixture
def home(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "job")


@pytest.fixture
def allowed(spark) -> AllowList:
    return AllowList.of(spark, ["ALTO", NORTH, SOUTH])


def test_live_gold_and_quarantine_match_batch_results(spark, awkward, home, feed):
    roster = Roster(spark, awkward)
    job = LiveGold(home, roster.allowed)
    bronze_df = roster.bronze()
    for batch in range(3):
        feed(
            job,
            bronze_df.filter(F.col("_metadata.row_index") % 3 == batch),
            crash=batch == 1,
        )
    assert_same_rows(job.read(), run_sql(awkward, sql.GOLD_PUBLISH))
    assert_same_rows(job.quarantine(), run_sql(awkward, sql.DUPLICATE_QUARANTINE))


def read_last_commit_rows(table: Layer) -> DataFrame:
    """Return the rows written by the table's last commit."""
    version = table.version()
    return table.read_parts(
        [part for part in version.parts if f"v{version.number:06d}" in part]
    )


def test_duplicate_rewrites_only_rows_with_same_fingerprint(spark, home, allowed, feed):
    job = LiveGold(home, allowed)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    old_paths = set(scratch_dir.iterdir())
    feed(
        job, bronze(spark, [make_bronze_row(run=str(number)) for number in range(500)])
    )
    assert (
        len(feed(job, bronze(spark, [make_bronze_row(run="7", source_file="b.txt")])))
        == 500
    )
    assert (
        read_last_commit_rows(job.table).count() == 2
        and set(scratch_dir.iterdir()) == old_paths
    )
    assert job.quarantine().select("run", "source_file").collect() == [("7", "a.txt")]


def test_running_audit_detects_duplicates_across_batches(spark, home, allowed, feed):
    job = RunningAudit(home, allowed)
    first_batch = [
        make_bronze_row(),
        make_bronze_row(),
        make_bronze_row(run=" ", mes=1),
    ]
    second_batch = [
        make_bronze_row(source_file="b.txt"),
        make_bronze_row(nombre_centro="OTRO"),
        make_bronze_row(run=None),
    ]
    assert feed(job, bronze(spark, first_batch)) == {
        (2024, 9, 2, 2, 2, 1),
        (2024, 1, 1, 0, 0, 0),
    }
    assert (2024, 9, 5, 4, 3, 2) in feed(job, bronze(spark, second_batch), crash=True)
    assert feed(job, bronze(spark, second_batch)) == {
        (2024, 9, 8, 6, 4, 4),
        (2024, 1, 1, 0, 0, 0),
    }


def test_live_population_counts_late_and_newly_accepted_persons_once(
    spark, home, allowed, feed
):
    job = LivePopulation(home, allowed)
    september = datetime(2024, 9, 1)
    rejected_row = make_bronze_row(aceptado_rechazado="RECHAZADO")
    assert feed(job, bronze(spark, [rejected_row])) == {(september, NORTH, 1, 0)}
    second_batch = [
        make_bronze_row(),
        make_bronze_row(mes=10),
        make_bronze_row(fecha_corte="1/1/1999"),
        make_bronze_row(fecha_corte=None),
    ]
    expected = {(september, NORTH, 1, 1), (datetime(1999, 1, 1), NORTH, 1, 1)}
    assert feed(job, bronze(spark, second_batch), crash=True) == expected


def test_alert_is_emitted_on_second_centre_and_never_updated(
    spark, home, allowed, feed
):
    job = SecondCentreAlerts(home, allowed)
    alert = ("10014", 2024, 9, NORTH, SOUTH)
    non_alerting_rows = [
        make_bronze_row(),
        make_bronze_row(nombre_centro="OTRO"),
        make_bronze_row(nombre_centro=SOUTH, mes=8),
    ]
    assert feed(job, bronze(spark, non_alerting_rows)) == set()
    assert feed(
        job, bronze(spark, [make_bronze_row(nombre_centro=SOUTH)]), crash=True
    ) == {alert}
    assert feed(job, bronze(spark, [make_bronze_row(nombre_centro="ALTO")])) == {alert}


def test_late_log_entry_merges_two_ingest_runs(spark, home, feed):
    job = IngestRuns(home)
    start = datetime(2024, 9, 7, 23, 45)
    middle = start + timedelta(minutes=30)
    end = start + timedelta(minutes=60)
    after_gap = end + timedelta(minutes=30, microseconds=1)

    def make_ingest_log(*times_and_counts) -> DataFrame:
        rows = [
            ("a.txt", "2024-09", count, "OK", time) for time, count in times_and_counts
        ]
        return make_dataframe(spark, TABLE_SCHEMAS["ingest_log"], rows)

    assert len(feed(job, make_ingest_log((start, 5), (end, 2), (after_gap, None)))) == 3
    expected = {(start, end, 3, 1, 8), (after_gap, after_gap, 1, 1, 0)}
    assert feed(job, make_ingest_log((middle, 1)), crash=True) == expected
    new_year = datetime(2025, 1, 1, 0, 10)
    year_end = datetime(2024, 12, 31, 23, 50)
    feed(job, make_ingest_log((new_year, 1)))
    assert feed(job, make_ingest_log((year_end, 1))) == {
        *expected,
        (year_end, new_year, 2, 1, 2),
    }
    assert (
        read_last_commit_rows(job.table).count()
        == read_last_commit_rows(job.tallies).count()
        == 1
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_ingest_is_independent_of_arrival_order(
    spark, awkward, home, tmp_path: Path, direction
):
    inbox_dir = tmp_path / "inbox"
    lake = Lake.at(spark, tmp_path / "lake")
    job = InboxIngest(
        home, TextInbox(Folder(spark, inbox_dir)), lake, clock=lambda: FIXED_RUN
    )
    files = read_file_contents(awkward)
    preferred_file = {"2024-09/a.txt": files.pop("2024-09/a.txt")}
    first_batch, second_batch = (files, preferred_file)[::direction]
    write_files(inbox_dir, first_batch)
    run_with_crash_and_restart(job, job.arrivals())
    write_files(inbox_dir, second_batch)
    for name in second_batch:
        os.utime(inbox_dir / name, (1e9, 1e9))
    job.start(job.arrivals()).awaitTermination()
    assert_same_rows(
        lake.silver.read(), run_sql(awkward, f"FROM {sql.silver_sql(sql.LANDED)}")
    )
    assert lake.manifest.read().count() == job.read().count()
    assert lake.refusals.read().filter("file_path = '102024/twice.txt'").count() == 1


def test_alternating_jobs_share_lake_and_detect_hidden_and_empty_files(
    spark, tmp_path: Path
):
    lake = Lake.at(spark, tmp_path / "lake")
    hidden_path = "a/b/c/d/e/_old/092024/deep.txt"

    def ingest_files(job_name: str, files: dict[str, str]) -> None:
        job_folder = Folder(spark, tmp_path / job_name)
        write_files(tmp_path / job_name / "inbox", files)
        job = InboxIngest(
            job_folder, TextInbox(job_folder / "inbox"), lake, clock=lambda: FIXED_RUN
        )
        job.start(job.arrivals()).awaitTermination()

    ingest_files("first", {"092024/a.txt": "RUN\n1\n", "092024/10:30.txt": "RUN\n0\n"})
    ingest_files("second", {"102024/new.txt": "RUN\n2\n"})
    ingest_files("first", {hidden_path: "RUN\n3\n", "092024/nothing.txt": ""})
    assert sorted(lake.silver.read().select("run").collect()) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert lake.manifest.read().count() == 3
    assert sorted(lake.refusals.read().select("verdict").collect()) == [
        ("empty",),
        ("unreadable",),
    ]
