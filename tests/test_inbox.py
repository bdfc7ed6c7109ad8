"""Check that reading text files matches the reference SQL run on the same lines stored in tables."""

from pathlib import Path

import pytest

from rosterlake.operators.deliveries import Delivery
from rosterlake.plans import sql
from rosterlake.schema import ARCHIVE_COLUMNS, VERDICT_COLUMNS
from rosterlake.sources.folder import Folder
from rosterlake.sources.inbox import TextInbox
from rosterlake.sources.scratch import materialize
from tests.compare import (
    run_sql,
    assert_same_rows,
    read_file_contents,
    get_executed_plan,
    collect_row_counts,
)
from tests.made_up import SOUTH, write_files


@pytest.fixture(scope="module")
def inbox_dir(awkward, tmp_path_factory) -> Path:
    directory = tmp_path_factory.mktemp("inbox") / "in+ 100% [x]"
    write_files(directory, read_file_contents(awkward))
    return directory


@pytest.mark.parametrize("split_bytes", [128 << 20, 2_000])
def test_validation_and_parsing_are_independent_of_split_size(
    spark, configure, awkward, inbox_dir, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    delivery = Delivery.check(TextInbox(Folder(spark, inbox_dir)), 2024)
    assert_same_rows(
        delivery.files.select(*VERDICT_COLUMNS), run_sql(awkward, sql.INBOX_VALIDATION)
    )
    bronze_df = delivery.bronze_rows().select(*ARCHIVE_COLUMNS)
    assert_same_rows(bronze_df, run_sql(awkward, f"FROM {sql.LANDED}"))


def test_validation_and_ingestion_each_scan_files_once(spark, inbox_dir):
    delivery = Delivery.check(TextInbox(Folder(spark, inbox_dir)), 2024)
    rows_df = delivery.plain_rows()
    steps = (
        delivery.inbox.shapes(),
        rows_df,
        delivery.header_rows(materialize(rows_df, "rows")),
    )
    assert [get_executed_plan(step).count("FileScan text") for step in steps] == [
        1,
        1,
        0,
    ]


def test_malformed_line_number_is_correct_across_file_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    write_files(
        tmp_path, {"a.txt": "\n" * 1_500 + "RUN,DV\n" + "1,2\n\n" * 900 + "3\n1,2\n4\n"}
    )
    files_df = Delivery.check(TextInbox(Folder(spark, tmp_path)), 2024).files
    assert tuple(files_df.select(*VERDICT_COLUMNS).first()) == (
        "a.txt",
        "malformed",
        903,
        3_302,
    )


def test_filtered_inbox_reads_exactly_the_selected_files(spark, inbox_dir):
    inbox = TextInbox(Folder(spark, inbox_dir))
    selected_df = inbox.listing().filter("file_path RLIKE '[*%]|_old|empty'")
    filtered_inbox = inbox.narrowed_to(selected_df)
    assert collect_row_counts(filtered_inbox.listing()) == collect_row_counts(
        selected_df
    )
    actual_df = filtered_inbox.shapes()
    expected_df = (
        inbox.shapes()
        .join(selected_df, "file_path", "left_semi")
        .select(actual_df.columns)
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_unknown_columns_are_preserved_with_configured_encoding(spark, tmp_path):
    write_files(
        tmp_path, {"a.txt": f"Tramo,NOMBRE_CENTRO,AÑO\nb,{SOUTH},NA\n"}, "latin-1"
    )
    delivery = Delivery.check(TextInbox(Folder(spark, tmp_path), "ISO-8859-1"), 2024)
    row = delivery.bronze_rows().first()
    assert (row.nombre_centro, row.tramo) == (SOUTH, None)
    assert row.other_fields == {"Tramo": "b", "AÑO": None}
    utf8_delivery = Delivery.check(TextInbox(Folder(spark, tmp_path)), 2024)
    assert utf8_delivery.files.first().verdict == "malformed"


def test_checksums_differ_exactly_when_ingested_rows_differ(spark, tmp_path):
    distinct_texts = ["RUN\n1\n2\n", "1\nRUN\n2\n", "RUN\n1\n3\n", "RUN\n1\n2\n2\n2\n"]
    texts = [*distinct_texts, "RUN\r\n2\n\n1"]
    write_files(tmp_path, {f"{i}.txt": text for i, text in enumerate(texts)})
    checksums_df = (
        TextInbox(Folder(spark, tmp_path)).shapes().select("file_path", "checksum")
    )
    checksums = [row.checksum for row in sorted(checksums_df.collect())]
    assert len(set(checksums)) == len(distinct_texts) and checksums[0] == checksums[-1]
