"""Property-based tests. The generated values are intentionally unrealistic."""

from collections import Counter, defaultdict
from datetime import datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from rosterlake import AllowList
from rosterlake.operators.dedup import rank_duplicates, to_gold
from rosterlake.schema import MANIFEST_COLUMNS, SILVER_COLUMNS, ddl
from rosterlake.sources.folder import Folder
from rosterlake.sources.scratch import scratch_path
from rosterlake.sources.sheets import ReportFolder
from tests.compare import collect_row_counts
from tests.made_up import BOM, make_dataframe

hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

# Use few distinct values so that different fields often concatenate to the same key.
ambiguous_key_parts = st.sampled_from(["", "1", "11"])
dates = st.sampled_from([None, datetime(2000, 1, 1)])
blank = st.just("")
silver_rows = st.tuples(
    *(
        ambiguous_key_parts,
        ambiguous_key_parts,
        dates,
        dates,
        ambiguous_key_parts,
        ambiguous_key_parts,
        blank,
        blank,
        blank,
    ),
    *(st.just(2024), st.sampled_from([1, 11]), st.sampled_from(["a", "ab", "B", "ñ"])),
)


def reference_ranks(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row[:9]]
    )
    for row in sorted(sorted_rows, key=lambda row: row[-1], reverse=True):
        groups["".join(str(value or "") for value in row[:9]), row[9:11]].append(row)
    return [
        (*row, rank) for group in groups.values() for rank, row in enumerate(group, 1)
    ]


@hypothesis_settings
@given(st.lists(silver_rows, min_size=120, max_size=200))
def test_ranks_match_reference_and_gold_keeps_top_ranked_allowed_rows(spark, rows):
    silver = make_dataframe(spark, ddl(SILVER_COLUMNS), rows)
    expected = reference_ranks(rows)
    assert collect_row_counts(rank_duplicates(silver).drop("row_hash")) == Counter(
        expected
    )
    gold = to_gold(silver, AllowList.of(spark, ["1"])).select(*SILVER_COLUMNS)
    assert collect_row_counts(gold) == Counter(
        row[:-1] for row in expected if row[-1] == 1 and row[4] == "1"
    )


texts = st.text(f'a,"\\\r\n\t #\0ñ🏥{BOM}', max_size=5)
entries = st.tuples(
    texts, texts, st.none() | st.integers(0, 2**62), texts, st.datetimes()
)


@hypothesis_settings
@given(st.lists(entries, min_size=80, max_size=120))
def test_report_round_trips_through_csv(spark, rows):
    reports = ReportFolder(
        Folder(spark, scratch_path(spark, "reports")), MANIFEST_COLUMNS
    )
    reports.add("report", make_dataframe(spark, ddl(MANIFEST_COLUMNS), rows))
    assert collect_row_counts(reports.read()) == Counter(rows)
