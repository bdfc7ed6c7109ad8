import csv
import hashlib
import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.functions import dates, delimited, demographics, identity, periods, text
from rosterlake.operators.conform import to_silver
from tests.made_up import NO_BREAK, bronze, check_digit, make_dataframe, make_bronze_row

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def texts(alphabet: str, max_length: int):
    return st.lists(st.text(alphabet, max_size=max_length), min_size=60, max_size=120)


def evaluate_expression(spark, expression, values, dtype="string") -> dict:
    df = make_dataframe(spark, f"value {dtype}", [(value,) for value in values])
    return dict(df.select(F.col("value"), expression).collect())


def test_normalize_text_trims_space_separators_only(spark):
    expected = {
        f"{NO_BREAK} ñire  sur\N{IDEOGRAPHIC SPACE}": "ÑIRE  SUR",
        "\ta\n": "\tA\n",
        " straße ": "STRASSE",
        "  ": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, text.normalize_text(F.col("value")), expected)
        == expected
    )


def test_coalesce_as_string_accepts_non_string_types(spark):
    result = evaluate_expression(
        spark, text.coalesce_as_string(F.col("value"), default=""), [7, None], "int"
    )
    assert result == {7: "7", None: ""}


def test_parse_date_accepts_only_three_formats(spark):
    valid_dates = [
        "5/3/1990",
        "05/03/1990",
        "1990-3-5",
        "1990-03-05",
        "5-3-1990",
        "05-03-1990",
    ]
    invalid_dates = [
        "05/03/90",
        "19900305",
        "1990/03/05",
        "1990-03-05 00:00:00",
        "31/02/1990",
        "",
    ]
    invalid_dates += [
        "29/2/1900",
        "0/1/1990",
        "1/13/1990",
        "1990",
        "5/3/19900",
        "1/1/0000",
        None,
    ]
    expected = dict.fromkeys(valid_dates, datetime(1990, 3, 5)) | dict.fromkeys(
        invalid_dates
    )
    assert (
        evaluate_expression(spark, dates.parse_date(F.col("value")), expected)
        == expected
    )


def test_period_is_parsed_from_parent_directory_only(spark):
    expected = {
        "092024/a.txt": "2024-09",
        "old/2023-02/a.txt": "2023-02",
        "202409/a.txt": "2409-20",
        "092024/extra/a.txt": "2026-00",
        " 092024/a.txt": "2026-00",
        "092024\n/a.txt": "2026-00",
        "a.txt": "2026-00",
    }
    label = periods.period_label(**periods.parse_period_from_path(F.col("value"), 2026))
    assert evaluate_expression(spark, label, expected) == expected


def test_age_band_boundaries(spark):
    expected = {
        -1: "Menos de 1 año",
        0: "Menos de 1 año",
        1: "1 - 4 años",
        4: "1 - 4 años",
        5: "5 - 9 años",
        9: "5 - 9 años",
        10: "10 - 14 años",
        79: "75 - 79 años",
        80: "80 y mas años",
        None: "Sin Información",
    }
    assert (
        evaluate_expression(
            spark, demographics.age_band(F.col("value")), expected, "bigint"
        )
        == expected
    )


def test_age_at_cutoff_ignores_birthdays_and_completed_age_does_not(spark):
    birth_date = F.lit("2020-02-29").cast("timestamp_ntz")
    age_functions = (demographics.age_at_cutoff, demographics.completed_age)
    ages = F.array(*(age_fn(birth_date, "value") for age_fn in age_functions))
    expected = {
        datetime(2023, 2, 28): [3, 2],
        datetime(2023, 3, 1): [3, 3],
        None: [None, None],
    }
    assert evaluate_expression(spark, ages, expected, "timestamp_ntz") == expected


def test_fingerprints_hash_fields_without_separators(spark):
    content = "100141990-03-05 00:00:00CENTRO NORTE101ACEPTADOFA"
    silver_df = to_silver(bronze(spark, [make_bronze_row(fecha_corte=None)]))
    hashes = silver_df.select(
        identity.content_fingerprint(), identity.row_fingerprint()
    ).first()
    expected = (
        hashlib.sha256(payload.encode()).hexdigest()
        for payload in (content, content + "20249")
    )
    assert tuple(hashes) == tuple(expected)


@hypothesis_settings
@given(texts("0123456789", 30), texts("19K", 4))
def test_check_digit_matches_mod_11_reference(spark, numeric_ids, alphanumeric_ids):
    expected = {
        person_id: check_digit(person_id[:-1]) if person_id[:-1].isdigit() else None
        for person_id in (*numeric_ids, *alphanumeric_ids, "9" * 13, "9" * 14)
    }
    assert (
        evaluate_expression(spark, identity.expected_check_digit("value"), expected)
        == expected
    )


@hypothesis_settings
@given(texts('a,," ñ\\$', 9))
def test_split_fields_matches_csv_module(spark, lines):
    parsed = F.struct(
        delimited.field_count(F.col("value")), delimited.split_fields(F.col("value"))
    )
    for line, (count, fields) in evaluate_expression(
        spark, parsed, filter(None, lines)
    ).items():
        if re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', f"{line},"):
            assert fields == next(csv.reader([line], strict=True))
            assert count == len(fields)
        else:
            assert count is None
