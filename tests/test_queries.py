"""Test that every exact query matches its reference SQL and has a scalable physical plan."""

import re
from importlib import import_module

import pytest

from rosterlake.cli import discover_queries
from tests.compare import (
    run_sql,
    assert_same_rows,
    parametrize_tables,
    get_executed_plan,
)

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper()
    )
    for name, query in QUERIES.items()
    if not re.search("sketches|models", query.__module__)
    and name != "person_record_linkage"
}


@parametrize_tables("small", "awkward")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql(spark, tables, name):
    result = QUERIES[name](spark, tables)
    assert_same_rows(result, run_sql(tables, REFERENCE_SQL[name]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result)
    )


def test_september_population_pushes_down_filter_and_deduplicates_before_shuffle(
    spark, small
):
    plan = get_executed_plan(QUERIES["september_population"](spark, small))
    assert "EqualTo(mes,9)" in plan
    assert re.search(
        r"Exchange hashpartitioning\(row_hash.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "observacion" not in plan


@pytest.mark.parametrize("name", ["duplicate_ranks", "person_months", "audit_sample"])
def test_reused_ranking_shares_one_scan_and_shuffle(spark, small, name):
    result = QUERIES[name](spark, small)
    result.collect()
    assert get_executed_plan(result).split("== Initial Plan")[0].count("FileScan") == 1
