"""Test person-level jobs on small synthetic datasets with hand-verifiable results."""

from collections import Counter
from itertools import product

from rosterlake import AllowList
from rosterlake.operators.conform import to_silver
from rosterlake.operators.dedup import to_gold
from rosterlake.people.history import change_events
from rosterlake.people.master import PersonMaster
from rosterlake.people.projection import project_headcounts
from rosterlake.people.timeline import Timeline, get_monthly_records
from rosterlake.sources.folder import Folder
from tests.compare import collect_row_counts
from tests.made_up import NORTH, SOUTH, bronze, make_dataframe, make_bronze_row


def records(spark, *enrolments: tuple[str, int, str]):
    """Build monthly records for 2024 from (person ID, month, centre) tuples."""
    rows = [
        make_bronze_row(run=run, dv="", mes=mes, nombre_centro=name)
        for run, mes, name in enrolments
    ]
    allowed = AllowList.of(spark, [NORTH, SOUTH])
    return get_monthly_records(to_gold(to_silver(bronze(spark, rows)), allowed))


def test_late_arriving_data_does_not_overwrite_newer_master_records(spark, tmp_path):
    master = PersonMaster(Folder(spark, tmp_path))
    master.merge(records(spark, ("1", 9, NORTH), ("2", 9, NORTH), ("3", 9, NORTH)))
    initial_snapshot = master.read()
    updates = records(spark, ("1", 2, SOUTH), ("2", 9, SOUTH), ("4", 10, SOUTH))
    master.merge(updates)
    assert set(
        collect_row_counts(master.read().drop("aceptado_rechazado", "tramo"))
    ) == {
        ("1", "2024-02", "2024-09", NORTH, "updated"),
        ("2", "2024-09", "2024-09", SOUTH, "updated"),
        ("3", "2024-09", "2024-09", NORTH, "unchanged"),
        ("4", "2024-10", "2024-10", SOUTH, "inserted"),
    }
    master.merge(updates)
    assert collect_row_counts(master.read().select("outcome")) == {("unchanged",): 4}
    assert initial_snapshot.count() == 3


def test_change_events_ignore_months_without_deliveries(spark):
    enrolments = [
        ("1", 1, NORTH),
        ("1", 3, NORTH),
        ("1", 4, SOUTH),
        ("2", 1, NORTH),
        ("2", 4, NORTH),
    ]
    assert set(
        collect_row_counts(change_events(Timeline.of(records(spark, *enrolments))))
    ) == {
        ("1", 2024, 4, "moved", NORTH, SOUTH),
        ("2", 2024, 3, "left", NORTH, None),
        ("2", 2024, 4, "returned", None, NORTH),
    }


def test_headcount_projection_extrapolates_monthly_halving(spark):
    enrolments = [("1", 1, NORTH), ("2", 1, NORTH), ("1", 2, NORTH), ("3", 2, SOUTH)]
    projected = project_headcounts(Timeline.of(records(spark, *enrolments)), horizon=4)
    assert set(collect_row_counts(projected)) == {
        *((NORTH, months_ahead, 0.5**months_ahead) for months_ahead in range(1, 5)),
        *((SOUTH, months_ahead, 1.0) for months_ahead in range(1, 5)),
    }


def test_stay_intervals_cover_exactly_the_enrolled_months_for_all_patterns(spark):
    periods = [(2019, 11), (2019, 12), (2020, 1), (2020, 3), (2024, 12), (2031, 1)]
    enrolments = {
        (str(person), step, centre)
        for person, centres in enumerate(
            product((None, NORTH, SOUTH), repeat=len(periods))
        )
        for step, centre in enumerate(centres)
        if centre
    }
    schema = "id_pcte string, anio int, mes int, nombre_centro string"
    rows = [(person, *periods[step], centre) for person, step, centre in enrolments]
    timeline = Timeline.of(make_dataframe(spark, schema, rows))
    assert collect_row_counts(
        timeline.rows.select("id_pcte", "step", "nombre_centro")
    ) == Counter(enrolments)
    explode_exprs = "id_pcte", "explode(sequence(step, until))", "nombre_centro"
    assert collect_row_counts(timeline.stays.selectExpr(*explode_exprs)) == Counter(
        enrolments
    )
