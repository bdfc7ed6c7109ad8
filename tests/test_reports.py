"""Test reports and file checks on a small synthetic dataset against hand-computed results."""

import hashlib
from datetime import datetime

import pytest

from rosterlake.cli import discover_queries
from tests.made_up import NORTH, SOUTH, check_digit, make_bronze_row, write_tables

WOMAN = "FEMENINO"
MAN = "MASCULINO"
THIRTIES = "30 - 34 años"
TWENTIES = "25 - 29 años"


def make_person_row(id_body: str, **overrides) -> dict:
    return make_bronze_row(**{"run": id_body, "dv": check_digit(id_body), **overrides})


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a function that runs a named query and collects its rows as a set of tuples.

    The allowed centres have four persons in September, one of them enrolled at both.
    NORTH also has 4, 4 and 8 persons in May, June and August.
    """
    rows = [
        make_person_row("100"),
        make_person_row("100"),
        make_person_row("100", tramo="B"),
        make_person_row("100", nombre_centro=SOUTH),
        make_person_row("200", aceptado_rechazado="RECHAZADO", tramo="x"),
        make_person_row("300", dv="1", genero="M", fecha_nacimiento="1/10/1994"),
        make_person_row("400", nombre_centro=SOUTH, tramo="D"),
        make_person_row("500", nombre_centro="OTRO"),
    ]
    for mes, count in ((5, 4), (6, 4), (8, 8)):
        cutoff_date = "30/6/2024" if mes < 8 else None
        rows += [
            make_person_row(str(n), mes=mes, fecha_corte=cutoff_date)
            for n in range(1, count + 1)
        ]
    lines = ["RUN,DV", "1,2", "1", "1", "1,2,3", '"1,2']
    folder = write_tables(
        tmp_path_factory.mktemp("reports"),
        bronze_roster=rows,
        allowed_centres=[(NORTH, None), (SOUTH, None)],
        inbox_files=[(1, "a.txt", 0, datetime(2024, 1, 1), "")],
        inbox_lines=[(1, number, line) for number, line in enumerate(lines, 1)],
    )
    return lambda name: set(
        map(tuple, discover_queries()[name](spark, folder).collect())
    )


def test_september_population(ask):
    assert ask("september_population") == {
        (2024, NORTH, WOMAN, THIRTIES, 3, 2, 2),
        (2024, NORTH, MAN, THIRTIES, 1, 1, 1),
        (2024, SOUTH, WOMAN, THIRTIES, 2, 2, 2),
    }


def test_validated_population(ask):
    expected = {(2024, NORTH, 3, 1, 1, 1, 0), (2024, SOUTH, 2, 0, 0, 1, 1)}
    assert ask("validated_population") == expected


def test_subtotals_count_distinct_persons_across_centres(ask):
    september = {row[2:] for row in ask("population_subtotals") if row[1] == 9}
    assert september == {
        (centre, gender, band, enrolments, persons)
        for band in (THIRTIES, None)
        for centre, gender, enrolments, persons in [
            (None, None, 6, 4),
            (None, WOMAN, 5, 3),
            (None, MAN, 1, 1),
            (NORTH, None, 4, 3),
            (NORTH, WOMAN, 3, 2),
            (NORTH, MAN, 1, 1),
            (SOUTH, None, 2, 2),
            (SOUTH, WOMAN, 2, 2),
        ]
    }


def test_tiers_and_rejections(ask):
    assert {row[2:] for row in ask("tier_and_rejection_table") if row[1] == 9} == {
        (NORTH, 4, 2, 1, 0, 0, 1, 3, 1, 0.25),
        (SOUTH, 2, 1, 0, 0, 1, 0, 2, 0, 0.0),
    }


def test_birthday_after_cutoff_changes_age_band(ask):
    assert ask("age_rule_impact") == {
        (2024, THIRTIES, THIRTIES, 5),
        (2024, THIRTIES, TWENTIES, 1),
    }


def test_audit_sample_includes_all_rows_of_small_stratum(ask):
    sample = ask("audit_sample")
    id_pcte = "400" + check_digit("400")
    hash_input = (
        f"{id_pcte}1990-03-05 00:00:002024-09-30 00:00:00{SOUTH}101ACEPTADOFD20249"
    )
    row_hash = hashlib.sha256(hash_input.encode()).hexdigest()
    assert (
        len(sample) == 6 and (2024, SOUTH, row_hash, id_pcte, "a.txt", 2, 1.0) in sample
    )


def test_monthly_trend_does_not_forward_fill_missing_months(ask):
    assert ask("centre_monthly_trend") == {
        (2024, 5, NORTH, 4, None, None, 1.0, 1),
        (2024, 6, NORTH, 4, 0, None, 1.0, 1),
        (2024, 8, NORTH, 8, None, None, 1.0, 1),
        (2024, 9, NORTH, 4, -4, None, 4 / 6, 1),
        (2024, 9, SOUTH, 2, None, None, 2 / 6, 2),
    }


def test_anomalies_require_three_prior_months_and_treat_missing_counts_as_zero(ask):
    rows = {row[1:] for row in ask("centre_volume_anomalies")}
    assert len(rows) == 8 and (8, NORTH, 8, None, False) in rows
    assert {(9, NORTH, 4, 4.0, False), (9, SOUTH, 2, 0.0, True)} < rows


def test_malformed_lines(ask):
    assert ask("malformed_lines") == {
        ("a.txt", "1", "too_few_fields", 1, 2, 2),
        ("a.txt", "1,2,3", "too_many_fields", 3, 2, 1),
        ("a.txt", '"1,2', "broken_quotes", None, 2, 1),
    }


def test_misfiled_files(ask):
    assert ask("misfiled_files") == {(2024, 5, "a.txt", "2024-06", 4, 4)}
