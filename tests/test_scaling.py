"""Test on synthetic data that shuffle, scan and state sizes stay small as rosters grow."""

import uuid
from contextlib import ExitStack
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlake import Lake, session
from rosterlake.models.dropout import score_dropouts
from rosterlake.models.tiers import impute_tiers
from rosterlake.operators import skew
from rosterlake.operators.dedup import split_duplicate_candidates, to_gold
from rosterlake.operators.sieve import BLOOM_FILTER_WORDS, Sieve, split_repeated
from rosterlake.people import flows, history
from rosterlake.people.conflicts import suggest_missing_ids
from rosterlake.people.timeline import (
    Timeline,
    get_monthly_records_with_counts,
    get_monthly_records,
)
from rosterlake.plans.gold import export_cuts, refresh_gold
from rosterlake.plans.roster import FIXED_RUN, Roster
from rosterlake.schema import GOLD_COLUMNS
from rosterlake.session import default_settings
from rosterlake.sources.folder import Folder
from rosterlake.sources.releases import cluster_sort
from rosterlake.sources.scratch import materialize
from rosterlake.streaming.rows import LiveGold, LivePopulation
from tests.compare import get_executed_plan, collect_row_counts
from tests.made_up import NORTH, SOUTH, bronze, make_bronze_row, write_tables

ROWS = 400
PERSONS, MONTHS = 50, 36
RECORDS = PERSONS * MONTHS


@pytest.fixture(scope="module")
def roster(spark, tmp_path_factory) -> Roster:
    """Build a roster of distinct persons, one of whom is duplicated in a second file."""
    rows = [make_bronze_row(run=str(number)) for number in range(ROWS)]
    rows.append(make_bronze_row(run="7", source_file="b.txt"))
    folder = tmp_path_factory.mktemp("roster")
    return Roster(
        spark, write_tables(folder, bronze_roster=rows, allowed_centres=[(NORTH, None)])
    )


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory) -> Roster:
    """Build a roster of persons enrolled throughout 2023-2025 who all change centre in July 2025."""
    rows = [
        make_bronze_row(
            run=str(number),
            anio=2023 + month_index // 12,
            mes=month_index % 12 + 1,
            nombre_centro=centre,
        )
        for month_index, centre in enumerate([NORTH] * 30 + [SOUTH] * 6)
        for number in range(PERSONS)
    ]
    folder = tmp_path_factory.mktemp("steady")
    centres = [(NORTH, None), (SOUTH, None)]
    return Roster(
        spark, write_tables(folder, bronze_roster=rows, allowed_centres=centres)
    )


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics of each Spark stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return list(map(store.lastStageAttempt, stage_ids))


def count_shuffled_rows(spark, action) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def test_duplicate_split_shuffles_only_hashes_above_broadcast_threshold(
    spark, roster, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)

    def split() -> None:
        assert [
            len(df.collect()) for df in split_duplicate_candidates(roster.silver())
        ] == [ROWS - 1, 2]

    assert count_shuffled_rows(spark, split) < ROWS + 10


def test_bloom_filter_has_bounded_size_and_no_false_negatives(spark):
    num_keys = 2 * BLOOM_FILTER_WORDS
    key = F.xxhash64("id")
    bloom_filter = Sieve.of(spark.range(num_keys), key).stored()
    unmatched_df, _ = bloom_filter.split(spark.range(num_keys + 1000), key)
    min_id, count = unmatched_df.agg(F.min("id"), F.count("*")).first()
    assert (
        bloom_filter.words.count() <= BLOOM_FILTER_WORDS
        and min_id >= num_keys
        and count > 980
    )


def test_layer_write_partitions_by_period_without_sorting(spark, roster, tmp_path):
    layer = Lake.at(spark, tmp_path).bronze
    stages = collect_stage_metrics(spark, lambda: layer.replace(roster.bronze()))
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    assert layer.read().count() == ROWS + 1


def test_default_settings_apply_until_last_context_exits(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    with ExitStack() as stack:
        with default_settings(spark, {unset_key: "7", configured_key: "77"}):
            stack.enter_context(default_settings(spark, {unset_key: "7"}))
            assert spark.conf.get(configured_key) == original_conf[configured_key]
        assert spark.conf.get(unset_key) == "7"
    assert spark.conf.getAll == original_conf


@pytest.fixture
def tiny_splits(monkeypatch) -> None:
    monkeypatch.setitem(
        session._BULK_SETTINGS, "spark.sql.files.maxPartitionBytes", "512"
    )


def get_min_scan_tasks(spark, action) -> int:
    return min(
        stage.numTasks()
        for stage in collect_stage_metrics(spark, action)
        if stage.inputRecords() >= ROWS
    )


def test_cluster_sort_derives_id_and_age_band_after_shuffle(roster):
    gold = materialize(roster.gold().select(*GOLD_COLUMNS), "gold")
    sorted_df = cluster_sort(gold)
    post_shuffle_plan = get_executed_plan(sorted_df).split(
        "Exchange rangepartitioning"
    )[0]
    assert "AS id_pcte" in post_shuffle_plan and "AS grupo_etario" in post_shuffle_plan
    assert collect_row_counts(sorted_df) == collect_row_counts(gold)


def test_live_gold_shuffles_only_hashes_for_unique_rows(spark, roster, tmp_path):
    job = LiveGold(Folder(spark, tmp_path), roster.allowed)
    assert (
        count_shuffled_rows(
            spark, lambda: job.take_batch(job.prepare(roster.bronze()), 0)
        )
        < ROWS + 20
    )
    assert collect_row_counts(job.read()) == collect_row_counts(
        roster.gold().select(*GOLD_COLUMNS)
    )


def test_cut_and_sheet_exports_share_one_shuffle(spark, roster):
    cut = materialize(roster.gold(), "cut")
    release = roster.new_lake().gold.draft("241216_0830")
    empty_check_rows = count_shuffled_rows(spark, cut.isEmpty)
    assert (
        count_shuffled_rows(spark, lambda: export_cuts(release, cut))
        == ROWS + empty_check_rows
    )
    assert collect_row_counts(release.sheets()) == collect_row_counts(
        cut.select(*GOLD_COLUMNS)
    )


def test_refresh_reads_silver_in_bounded_splits(spark, roster, tiny_splits):
    publish = partial(
        refresh_gold, roster.lake_with_silver(), roster.allowed, FIXED_RUN
    )
    shuffle_stages = [
        stage
        for stage in collect_stage_metrics(spark, publish)
        if stage.shuffleWriteRecords()
    ]
    assert (
        min(
            stage.numTasks() for stage in shuffle_stages if stage.inputRecords() >= ROWS
        )
        > 4
    )


def test_only_duplicate_person_months_are_ranked(spark, roster):
    records = get_monthly_records_with_counts(roster.gold())
    assert count_shuffled_rows(spark, records.collect) < 10
    assert collect_row_counts(records.select("gold_rows")) == {(1,): ROWS}


def test_bloom_filter_false_positives_do_not_change_results(
    spark, awkward, monkeypatch
):
    roster = Roster(spark, awkward)
    gold = to_gold(roster.silver(), roster.allowed)
    expected_records = collect_row_counts(get_monthly_records_with_counts(gold))
    monkeypatch.setattr(Sieve, "split", lambda _, df, key: (df.limit(0), df))
    result = roster.gold()
    assert collect_row_counts(result.select(gold.columns)) == collect_row_counts(gold)
    assert (
        collect_row_counts(get_monthly_records_with_counts(result)) == expected_records
    )


def test_live_population_keeps_one_state_row_per_person_and_month(
    spark, roster, tmp_path
):
    job = LivePopulation(Folder(spark, tmp_path / "job"), roster.allowed)
    bronze_df = roster.bronze()
    bronze_df.write.parquet(f"{tmp_path}/arrivals")
    query = job.start(
        spark.readStream.schema(bronze_df.schema).parquet(f"{tmp_path}/arrivals")
    )
    query.awaitTermination()
    assert (
        sum(batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress)
        == ROWS
    )
    assert job.read().select("persons", "accepted_persons").collect() == [(ROWS, ROWS)]


def test_refresh_reuses_unchanged_cuts_without_scanning_snapshot(steady, monkeypatch):
    lake, input_files = steady.lake_with_silver(), []
    refresh_gold(lake, steady.allowed, FIXED_RUN)
    lake.silver.replace(lake.silver.read({(2024, 9)}).filter("run != '7'"), {(2024, 9)})

    def spy_export_cuts(release, cut):
        input_files.extend(cut.inputFiles())
        export_cuts(release, cut)

    monkeypatch.setattr("rosterlake.plans.gold.export_cuts", spy_export_cuts)
    refresh_gold(lake, steady.allowed, FIXED_RUN)
    release = lake.gold.current()
    expected = collect_row_counts(release.snapshot().filter("mes = 9"))
    assert (
        collect_row_counts(release.cuts()) == expected
        and expected.total() == 3 * PERSONS - 1
    )
    assert input_files and not any("/snapshot/" in path for path in input_files)


def test_refresh_restores_deleted_cut_file(spark, steady, tmp_path):
    lake = Lake.at(spark, tmp_path)
    lake.silver.replace(steady.silver().filter("mes >= 9"))
    refresh_gold(lake, steady.allowed, FIXED_RUN)
    next(tmp_path.rglob("cut_2023_*.parquet")).unlink()
    lake.silver.replace(lake.silver.read({(2024, 10)}), {(2024, 10)})
    assert refresh_gold(lake, steady.allowed, FIXED_RUN)
    assert lake.gold.current().cuts().count() == 3 * PERSONS


def test_monthly_records_use_bounded_splits_and_zstd_compression(
    spark, steady, tiny_splits
):
    paths = []

    def build_records() -> None:
        paths.extend(get_monthly_records(steady.gold()).inputFiles())

    write_stages = [
        stage
        for stage in collect_stage_metrics(spark, build_records)
        if stage.outputRecords() == RECORDS
    ]
    assert min(stage.numTasks() for stage in write_stages) > 4
    footers = [pq.read_metadata(path) for path in paths if "/enriched-" in path]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def count_shuffled_bytes(spark, action) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def test_split_repeated_shuffles_fewer_bytes_than_grouping_by_full_hash(spark):
    df, key = spark.range(100_000), F.xxhash64("id")
    full_hash_bytes = count_shuffled_bytes(
        spark, df.groupBy(key).count().filter("count > 1").collect
    )
    assert (
        count_shuffled_bytes(spark, lambda: split_repeated(df, key))
        < 0.95 * full_hash_bytes
    )


def test_tier_imputation_reads_records_in_bounded_splits(spark, steady, tiny_splits):
    records = materialize(get_monthly_records(steady.gold()).coalesce(1), "records")
    assert get_min_scan_tasks(spark, lambda: impute_tiers(records)) > 4


@pytest.fixture(scope="module")
def steady_records(steady):
    return materialize(get_monthly_records(steady.gold()), "records")


def collect_and_assert_low_shuffle(spark, job) -> list[tuple]:
    """Return the sorted rows of ``job``, asserting it shuffles fewer than ``RECORDS / 3`` rows."""
    rows = []
    assert (
        count_shuffled_rows(spark, lambda: rows.extend(job().collect())) < RECORDS / 3
    )
    return sorted(map(tuple, rows))


def test_dropouts_are_scored_without_shuffling_all_monthly_records(
    spark, steady_records
):
    scored = collect_and_assert_low_shuffle(
        spark, lambda: score_dropouts(steady_records)
    )
    assert [row[1:4] for row in scored] == [
        (2025, mes, False) for mes in (9, 10, 11)
    ] * PERSONS


def test_cluster_sort_derives_age_and_birth_timestamp_after_shuffle(spark, awkward):
    gold = materialize(Roster(spark, awkward).gold().select(*GOLD_COLUMNS), "gold")
    sorted_df = cluster_sort(gold)
    post_shuffle_plan, _ = get_executed_plan(sorted_df).split(
        "Exchange rangepartitioning"
    )
    assert (
        "AS edad_en_fecha_corte" in post_shuffle_plan
        and "AS fecha_nacimiento" in post_shuffle_plan
    )
    assert sorted_df.dtypes == gold.dtypes and collect_row_counts(
        sorted_df
    ) == collect_row_counts(gold)


def test_standalone_snapshot_write_uses_bounded_splits(spark, roster, tiny_splits):
    gold = materialize(roster.gold(), "gold")
    release = roster.new_lake().gold.draft("241216_0830")
    assert get_min_scan_tasks(spark, lambda: release.write_snapshot(gold)) > 4


def test_blank_ids_are_matched_without_shuffling_all_monthly_records(
    spark, steady, steady_records
):
    periods = (2022, 12), (2024, 12), (2025, 1)
    blank_ids_df = bronze(
        spark, [make_bronze_row(run="", anio=anio, mes=mes) for anio, mes in periods]
    )
    suggest = partial(suggest_missing_ids, blank_ids_df, steady_records, steady.allowed)
    candidates = {
        row[:2]: row[-2] for row in collect_and_assert_low_shuffle(spark, suggest)
    }
    assert candidates == dict(zip(periods, (PERSONS, 0, 0)))


@pytest.fixture
def from_stays(spark, steady_records, monkeypatch):
    """Return a function that runs a job on the ``steady`` timeline and asserts low shuffle volume.

    ``Timeline.rows`` is removed so the job cannot use it to explode stay intervals into months.
    """
    monkeypatch.delattr(Timeline, "rows", raising=False)
    build_timeline = partial(Timeline.of, steady_records, "tramo", "aceptado_rechazado")
    return lambda job: collect_and_assert_low_shuffle(
        spark, lambda: job(build_timeline())
    )


def test_versions_are_built_from_stay_intervals(from_stays):
    assert [row[1:] for row in from_stays(history.versions)] == [
        (1, NORTH, "A", "ACEPTADO", "2023-01", "2025-06", False),
        (2, SOUTH, "A", "ACEPTADO", "2025-07", "2025-12", True),
    ] * PERSONS


def test_cohort_retention_is_computed_from_stay_intervals(from_stays):
    assert from_stays(flows.retention) == [
        (
            "2023-01",
            month_index,
            PERSONS,
            PERSONS,
            PERSONS if month_index < 30 else 0,
            1.0,
        )
        for month_index in range(MONTHS)
    ]


def test_spells_are_built_from_stay_intervals(from_stays):
    spell = ("2023-01", "2025-12", MONTHS, 2, None, True)
    assert [row[1:] for row in from_stays(history.spells)] == [spell] * PERSONS


def test_change_events_are_built_from_stay_intervals(from_stays):
    move_event = (2025, 7, "moved", NORTH, SOUTH)
    assert [row[1:] for row in from_stays(history.change_events)] == [
        move_event
    ] * PERSONS
