"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import pytest

from rosterlake.people.sql import RECORDS
from rosterlake.plans.sql import (
    ENRICHED,
    GOLD,
    LANDED,
    PERIODO,
    RANKED,
    ranked_sql,
    silver_sql,
)
from rosterlake.sketches import queries
from tests.compare import run_sql, parametrize_tables

pytestmark = parametrize_tables("awkward", "large")

IDENTIFIED_ROWS_SQL = f"(FROM {GOLD} WHERE id_pcte <> '')"


@pytest.fixture
def beside_exact(spark, tables):
    """Return a function that joins estimates to exact results and asserts that their keys match."""

    def join_with_exact(query, exact_sql: str, join_keys: str) -> list[dict]:
        join_condition = " AND ".join(
            f"r.{key} IS NOT DISTINCT FROM e.{key}" for key in join_keys.split()
        )
        sql = f"""SELECT * FROM (SELECT *, true AS estimated FROM result) r
            FULL JOIN (SELECT *, true AS expected FROM ({exact_sql})) e ON {join_condition}"""
        rows = run_sql(tables, sql, result=query(spark, tables)).to_pylist()
        assert rows and all(row["estimated"] and row["expected"] for row in rows)
        return rows

    return join_with_exact


def test_distinct_persons(beside_exact):
    exact_sql = f"""SELECT anio, nombre_centro, count(*) AS n, count(DISTINCT id_pcte) AS ids
        FROM {IDENTIFIED_ROWS_SQL} GROUP BY anio, ROLLUP (nombre_centro)"""
    for row in beside_exact(
        queries.approx_distinct_persons, exact_sql, "anio nombre_centro"
    ):
        assert row["enrolments"] == row["n"]
        assert row["persons"] == pytest.approx(row["ids"], rel=0.05, abs=2)


def test_rolling_persons(beside_exact):
    exact_sql = f"""WITH listed AS (FROM {IDENTIFIED_ROWS_SQL} WHERE mes BETWEEN 1 AND 12)
        SELECT m.*, count(DISTINCT (l.anio, l.mes)) AS n, count(DISTINCT id_pcte) AS ids
        FROM (SELECT DISTINCT anio, mes, nombre_centro FROM listed) m
        JOIN listed l ON l.nombre_centro = m.nombre_centro
            AND (m.anio - l.anio) * 12 + m.mes - l.mes BETWEEN 0 AND 11 GROUP BY ALL"""
    for row in beside_exact(
        queries.approx_rolling_persons, exact_sql, "anio mes nombre_centro"
    ):
        assert row["months_covered"] == row["n"]
        assert row["persons"] == pytest.approx(row["ids"], rel=0.05, abs=2)


def test_month_overlap(beside_exact):
    exact_sql = f"""
        WITH sets AS (SELECT {PERIODO} AS p, list(id_pcte) AS ids FROM {RECORDS} GROUP BY ALL)
        SELECT a.p AS periodo_a, b.p AS periodo_b, len(list_intersect(a.ids, b.ids)) AS in_both,
            len(a.ids) + len(b.ids) - in_both AS in_either
        FROM sets a JOIN sets b ON a.p < b.p"""
    for row in beside_exact(
        queries.approx_month_overlap, exact_sql, "periodo_a periodo_b"
    ):
        assert abs(row["shared_persons"] - row["in_both"]) <= max(
            2, 0.05 * row["in_either"]
        )
        assert row["similarity"] == pytest.approx(
            row["in_both"] / row["in_either"], abs=0.05
        )
        assert 0 <= row["similarity"] <= 1


def test_age_quantiles(beside_exact):
    exact_sql = f"""
        SELECT anio, nombre_centro, list(date_diff('day', fecha_nacimiento, fecha_corte)) AS ages
        FROM {GOLD} WHERE fecha_nacimiento IS NOT NULL AND fecha_corte IS NOT NULL GROUP BY ALL"""
    for row in beside_exact(
        queries.approx_age_quantiles, exact_sql, "anio nombre_centro"
    ):
        assert row["row_count"] == len(row["ages"])
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}_days"]
            count_below = sorted(row["ages"]).index(estimate)
            assert 100 * count_below <= (percentile + 1) * row["row_count"]
            count_at_or_below = count_below + row["ages"].count(estimate)
            assert 100 * count_at_or_below >= (percentile - 1) * row["row_count"]


def test_frequent_ids(spark, tables):
    sql = f"SELECT id_pcte, count(*) FROM {ENRICHED} WHERE id_pcte <> '' GROUP BY ALL"
    exact_counts = dict(zip(*run_sql(tables, sql).to_pydict().values()))
    total = sum(exact_counts.values())
    reported = queries.approx_frequent_ids(spark, tables).collect()
    frequent_ids = {
        person_id for person_id, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_ids and frequent_ids <= {row.id_pcte for row in reported}
    for row in reported:
        assert row.total_rows == total and exact_counts[row.id_pcte] >= 0.0025 * total
        assert abs(row.estimated_rows - exact_counts[row.id_pcte]) <= max(
            1, 0.001 * total
        )


def test_known_rows(beside_exact):
    exact_sql = f"""SELECT anio, mes, source_file, count(*) AS n,
            count(*) FILTER (row_hash IN (SELECT row_hash FROM {RANKED})) AS known
        FROM {ranked_sql(silver_sql(LANDED))} GROUP BY ALL"""
    rows = beside_exact(queries.approx_known_rows, exact_sql, "anio mes source_file")
    for row in rows:
        assert row["known"] <= row["probably_known"] <= row["row_count"] == row["n"]
    false_positives = sum(row["probably_known"] - row["known"] for row in rows)
    assert false_positives <= 10 + 0.005 * sum(row["n"] - row["known"] for row in rows)
