"""Record linkage tests using synthetic persons and held-out clerical review labels."""

from rosterlake.people.linkage import link_rows
from rosterlake.people.queries import person_record_linkage
from tests.compare import run_sql
from tests.made_up import SOUTH, bronze, check_digit, make_bronze_row


def make_roster_rows(person: str, id_body: str, months, **overrides) -> list[dict]:
    """Build monthly rows for ``id_body``, storing the ground-truth person in ``source_file``."""
    fields = {
        "run": id_body,
        "dv": check_digit(id_body),
        "source_file": person,
        **overrides,
    }
    return [make_bronze_row(mes=month, **fields) for month in months]


def test_linkage_splits_and_merges_rows_to_match_ground_truth(spark):
    rows = [
        *make_roster_rows("ana", "5550100", [1, 2, 4, 7, 9]),
        *make_roster_rows("ana", "5551100", [3], dv=check_digit("5550100")),
        *make_roster_rows("ana", "05550100", [5]),
        *make_roster_rows("ana", "5505100", [6]),
        *make_roster_rows("ana", "", [8]),
        *make_roster_rows("twin", "5550237", range(1, 10)),
        *make_roster_rows("first boy", "7770001", [1, 2], genero="M"),
        *make_roster_rows("second boy", "7770002", [1, 2], genero="M"),
        *make_roster_rows("stranger", "", [8], fecha_nacimiento="1/1/1950"),
        *make_roster_rows(
            "guest 1", "99999999", [3], fecha_nacimiento="1/1/2001", nombre_centro=SOUTH
        ),
    ]
    for day in range(1, 9):
        rows += make_roster_rows(
            f"guest {day}", "99999999", [1, 2], fecha_nacimiento=f"{day}/1/2001"
        )
    linked_rows = link_rows(bronze(spark, rows)).collect()
    matches = {(row.source_file, row.person_key) for row in linked_rows}
    assert len(linked_rows) == len(rows)
    assert len(matches) == len(dict(matches)) == len({key for _, key in matches})
    assert dict(matches)["ana"] == "5550100" + check_digit("5550100")
    match_reasons = {row.basis for row in linked_rows if row.source_file == "ana"}
    assert match_reasons == {"own_id", "similar_id", "absence"}


def test_linkage_uses_valid_months_and_conflicts_instead_of_fixed_thresholds(spark):
    rows = [
        *make_roster_rows("long ago", "5550100", [1], anio=2019),
        *make_roster_rows("65 months later", "", [6]),
        *make_roster_rows("november", "6660100", [11], anio=2023, genero="M"),
        *make_roster_rows("no month", "", [0], genero="M"),
        *make_roster_rows("short id", "12", [1], fecha_nacimiento="1/1/1930"),
        *make_roster_rows("other short id", "345", [1], fecha_nacimiento="1/1/1930"),
        *make_roster_rows("guest", "99999999", [1], fecha_nacimiento="1/1/2001"),
        *make_roster_rows("other guest", "99999999", [1], fecha_nacimiento="2/2/2002"),
        *make_roster_rows(
            "mistyped 64 months on",
            "7770100",
            [1, 1],
            anio=2019,
            fecha_nacimiento="3/3/2003",
        ),
        *make_roster_rows(
            "mistyped 64 months on", "7770200", [5], fecha_nacimiento="3/3/2003"
        ),
        *make_roster_rows(
            "one slip", "8880100", range(1, 7), fecha_nacimiento="4/5/1970"
        ),
        *make_roster_rows("one slip", "8880100", [3], fecha_nacimiento="5/4/1970"),
    ]
    matches = set(
        link_rows(bronze(spark, rows)).select("source_file", "person_key").collect()
    )
    assert len(matches) == len(dict(matches)) == len({key for _, key in matches})


def test_linked_ids_agree_with_clerical_reviews(spark, medium):
    sql = """WITH keys AS (SELECT id_pcte, mode(person_key) AS person FROM result GROUP BY ALL)
        SELECT avg(((a.person = b.person) = same_person)::INT) AS agreement,
            (SELECT count(*) FROM result) - (SELECT count(*) FROM bronze_roster) AS extra_rows
        FROM id_reviews JOIN keys a ON a.id_pcte = id_a JOIN keys b ON b.id_pcte = id_b"""
    (metrics,) = run_sql(
        medium, sql, result=person_record_linkage(spark, medium)
    ).to_pylist()
    assert metrics["extra_rows"] == 0 and metrics["agreement"] >= 0.9
