import codecs
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlake.plans.gold import filter_yearly_cut
from rosterlake.plans.roster import Roster
from rosterlake.schema import GOLD_COLUMNS, MANIFEST_COLUMNS
from rosterlake.sources.folder import Folder
from rosterlake.sources.layer import Layer
from rosterlake.sources.releases import CLUSTER_KEY, GoldFolder
from rosterlake.sources.scratch import materialize, scratch_path
from rosterlake.sources.sheets import ReportFolder
from tests.compare import collect_row_counts
from tests.made_up import make_dataframe

SCHEMA = "value int, anio int, mes int"


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    table = Layer(Folder(spark, tmp_path / "a [table]"), SCHEMA)
    table.replace(
        make_dataframe(spark, SCHEMA, [(1, 2024, 9), (2, 2024, 10), (3, 2023, 0)])
    )
    return table


@pytest.fixture(scope="module")
def gold(spark, awkward):
    return materialize(Roster(spark, awkward).gold().select(*GOLD_COLUMNS), "gold")


@pytest.fixture
def releases(spark, tmp_path) -> GoldFolder:
    return GoldFolder(Folder(spark, tmp_path))


def test_partition_overwrite_preserves_other_partitions_and_existing_readers(
    spark, layer
):
    previous_df = layer.read()
    layer.replace(
        make_dataframe(spark, SCHEMA, [(4, 2024, 9)]), {(2024, 9), (2024, 10)}
    )
    assert set(collect_row_counts(layer.read())) == {(4, 2024, 9), (3, 2023, 0)}
    assert previous_df.count() == 3
    retired_partitions = [path.split("anio=")[1] for path in layer.retired_paths()]
    assert retired_partitions == ["2024/mes=10", "2024/mes=9"]


def test_repeated_appends_trigger_partition_compaction(spark, layer, monkeypatch):
    monkeypatch.setattr("rosterlake.sources.layer.MAX_PARTS", 3)
    for _ in range(3):
        layer.append(make_dataframe(spark, SCHEMA, [(1, 2024, 9)]))
    assert collect_row_counts(layer.read()) == {
        (1, 2024, 9): 4,
        (2, 2024, 10): 1,
        (3, 2023, 0): 1,
    }
    assert len(layer.version().parts) == 3


def test_read_by_period_prunes_partitions(layer):
    assert all(
        "anio=2024/mes=9/" in path for path in layer.read({(2024, 9)}).inputFiles()
    )
    assert layer.read({(1999, 1)}).collect() == []


def test_failed_write_leaves_table_unchanged(layer):
    counts_before = collect_row_counts(layer.read())
    failing_df = layer.read().withColumn(
        "value", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        layer.replace(failing_df)
    assert collect_row_counts(layer.read()) == counts_before


def test_commit_from_stale_version_fails(layer):
    base_version = layer.version()
    layer.append(layer.read())
    with pytest.raises(FileExistsError):
        layer.swap(base_version, base_version.parts, layer.read().limit(1), {})
    assert layer.read().count() == 6


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_snapshot_is_zstd_compressed_and_globally_sorted(
    configure, gold, releases, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    releases.draft("241216_0830").write_snapshot(gold)
    files = sorted(tmp_path.glob("roster_241216_0830/snapshot/*.parquet"))
    assert len(files) > 1
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    snapshot = pq.read_table(files, columns=list(CLUSTER_KEY))
    assert snapshot.equals(
        snapshot.sort_by([(name, "ascending") for name in CLUSTER_KEY])
    )


def test_row_groups_are_capped_at_one_million_rows(
    spark, configure, gold, releases, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in gold.schema
    )
    releases.draft("241216_0830").write_snapshot(
        spark.range(1_000_100).select(*null_columns)
    )
    metadata = pq.read_metadata(next(tmp_path.rglob("*.parquet")))
    assert [metadata.row_group(index).num_rows for index in range(2)] == [
        1_000_000,
        100,
    ]


def test_current_release_is_last_published_in_name_order(releases, tmp_path):
    assert releases.current() is None and releases.snapshot().collect() == []
    releases.draft("241216_0830").finish()
    releases.draft("231215_0900").finish()
    (tmp_path / "roster_241217_0830" / "snapshot").mkdir(parents=True)
    (releases.folder / "september_cuts").create_text("_PUBLISHED")
    assert releases.current().stamp == "241216_0830"


def test_publishing_retires_previous_releases_regardless_of_timestamp(releases):
    for timestamp in ("241216_0830", "241216_0830", "231215_0900"):
        with releases.publishing(timestamp) as release:
            assert releases.current() is None or releases.current().name != release.name
        assert releases.current().name == release.name
    retired_names = [Path(path).name for path in releases.retired_paths()]
    assert retired_names == ["roster_241216_0830", "roster_241216_0830_0002"]


def test_large_year_is_split_into_csv_files_with_headers(gold, releases, tmp_path):
    release = releases.draft("241216_0830")
    yearly_cut_df = filter_yearly_cut(gold)
    release.write_sheets(yearly_cut_df, sheet_rows=10)
    assert collect_row_counts(release.sheets()) == collect_row_counts(yearly_cut_df)
    counts_per_file = (
        release.sheets().groupBy("_metadata.file_path", "anio").count().collect()
    )
    assert max(row["count"] for row in counts_per_file) == 10
    assert all(f"/year={row.anio}/" in row.file_path for row in counts_per_file)
    expected_header = codecs.BOM_UTF8 + ",".join(GOLD_COLUMNS).encode()
    assert all(
        file.read_bytes().startswith(expected_header)
        for file in tmp_path.rglob("*.csv")
    )


def test_reports_are_append_only_and_reads_skip_partial_writes(
    spark, awkward, tmp_path
):
    log_df = Roster(spark, awkward).table("ingest_log")
    manifest = ReportFolder(Folder(spark, tmp_path / "manifest"), MANIFEST_COLUMNS)
    assert manifest.read().collect() == []
    (manifest.folder / "first").create_text("part-00000.csv", "cut,short")
    manifest.add_once("first", log_df)
    manifest.add_once("first", log_df)
    manifest.add("second", log_df)
    assert collect_row_counts(manifest.read()) == collect_row_counts(
        log_df.union(log_df)
    )
