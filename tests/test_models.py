"""Test that the models beat simple baselines on held-out data and have no target leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterlake.models import queries
from rosterlake.models.deliveries import score_deliveries
from rosterlake.models.dropout import score_dropouts
from rosterlake.models.forecast import backtest_forecast
from rosterlake.models.id_match import score_reviews
from rosterlake.models.segments import centre_profiles, segment_centres
from rosterlake.models.tiers import impute_tiers
from rosterlake.operators.deliveries import Delivery
from rosterlake.people.queries import person_months
from rosterlake.people.sql import RECORDS, TIMELINE
from rosterlake.plans.roster import FIXED_RUN, Roster
from rosterlake.quality.sql import FILLED_CELLS
from rosterlake.reports.sql import MONTHLY_ENROLMENTS
from rosterlake.sources.folder import Folder
from rosterlake.sources.inbox import TextInbox
from rosterlake.sources.scratch import materialize
from tests.compare import (
    run_sql,
    assert_same_rows,
    parametrize_tables,
    collect_row_counts,
)
from tests.made_up import NORTH, bronze, check_digit, make_dataframe, write_files


def area_under_curve(score: pd.Series, outcome: pd.Series) -> float:
    positives = outcome.sum()
    negatives = (~outcome).sum()
    return (
        (score.rank()[outcome].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@parametrize_tables("medium", "large")
def test_forecast_error_is_comparable_to_naive_baseline(spark, tables):
    sql = f"""WITH counts AS (SELECT *, anio * 12 + mes AS t FROM {MONTHLY_ENROLMENTS})
        SELECT r.*, coalesce(c.enrolments, 0) AS truth, coalesce(l.enrolments, 0) AS last
        FROM result r LEFT JOIN counts c USING (anio, mes, nombre_centro)
        LEFT JOIN counts l ON l.nombre_centro = r.nombre_centro
            AND l.t = (SELECT DISTINCT t FROM counts ORDER BY t DESC LIMIT 1 OFFSET 3)"""
    rows = run_sql(
        tables, sql, result=queries.enrolment_forecast(spark, tables)
    ).to_pandas()
    assert (
        len(rows) == 3 * rows.nombre_centro.nunique()
        and (rows.actual == rows.truth).all()
    )
    error, naive_error = (
        (rows[name] - rows.actual).abs().sum() for name in ("forecast", "last")
    )
    assert error <= 1.5 * naive_error


def test_forecast_ignores_holdout_months(spark, awkward):
    gold = materialize(Roster(spark, awkward).gold(), "gold")
    inflated = gold.union(gold.where("anio * 12 + mes >= 2024 * 12 + 9"))
    forecasts = [
        collect_row_counts(backtest_forecast(df).drop("actual"))
        for df in (gold, inflated)
    ]
    assert forecasts[0] == forecasts[1] and min(row[-1] for row in forecasts[0]) >= 0


@parametrize_tables("medium", "awkward")
def test_dropout_risk_beats_rejection_and_base_rate_baselines(spark, tables, medium):
    sql = f"""WITH {TIMELINE}
        SELECT *, (SELECT max(step) FROM months) - step AS back,
            lead(step) OVER (PARTITION BY id_pcte ORDER BY step) IS DISTINCT FROM step + 1 AS truth
        FROM timeline FULL JOIN result USING (id_pcte, anio, mes)"""
    rows = run_sql(tables, sql, result=queries.dropout_risk(spark, tables)).to_pandas()
    holdout = rows[rows.back.between(1, 3)]
    assert rows.risk.count() == len(holdout) and holdout.risk.between(0, 1).all()
    assert (holdout.dropped == holdout.truth).all()
    if tables == medium:
        rejected = holdout.aceptado_rechazado == "RECHAZADO"
        base_rate = rows[rows.back > 3].truth.mean()
        labels = holdout.truth
        assert area_under_curve(holdout.risk, labels) > area_under_curve(
            rejected, labels
        )
        assert ((holdout.risk - holdout.truth) ** 2).mean() < (
            (base_rate - holdout.truth) ** 2
        ).mean()


def test_tier_imputation_beats_majority_class_baseline(spark, medium):
    result = queries.tier_imputation(spark, medium)
    latest_sql = f"""SELECT id_pcte, if(tramo IN ('A', 'B', 'C', 'D'), tramo, NULL) AS known_tramo
        FROM {RECORDS}
        QUALIFY rank() OVER (PARTITION BY id_pcte ORDER BY anio DESC, mes DESC) = 1"""
    assert_same_rows(result.drop("predicted_tramo"), run_sql(medium, latest_sql))
    rows = result.toArrow().to_pandas()
    labelled = rows.dropna(subset="known_tramo")
    assert rows.predicted_tramo.isin(list("ABCD")).all()
    baseline_accuracy = labelled.known_tramo.value_counts(normalize=True).max()
    assert (
        labelled.predicted_tramo == labelled.known_tramo
    ).mean() >= baseline_accuracy + 0.08


def test_tier_prediction_ignores_own_label(spark, awkward):
    records = materialize(
        person_months(spark, awkward).where("id_pcte < '12002'"), "records"
    )
    predictions = set()
    for tier in "ADX":
        tier_col = F.when(F.col("id_pcte") == "10014", tier).otherwise(F.col("tramo"))
        result = impute_tiers(records.withColumn("tramo", tier_col)).where(
            "id_pcte = '10014'"
        )
        predictions.add(result.first().predicted_tramo)
    assert len(predictions) == 1
    unlabelled = impute_tiers(records.withColumn("tramo", F.lit("")))
    assert set(collect_row_counts(unlabelled.select("predicted_tramo"))) == {(None,)}


def test_id_match_model_is_accurate_and_symmetric_without_target_leakage(spark, medium):
    rows = (
        queries.id_match_model(spark, medium)
        .toArrow()
        .to_pandas()
        .set_index("review_id")
    )
    labelled = rows.dropna(subset="same_person")
    assert ((labelled.match_probability >= 0.5) == labelled.same_person).mean() >= 0.85
    roster = Roster(spark, medium)
    split_time = FIXED_RUN.started_at.replace(day=9, hour=0, minute=0)
    flipped_label = F.expr(
        "same_person = (opened_at < TIMESTAMP_NTZ '2024-12-09 00:00:00')"
    )
    altered = roster.table("id_reviews").withColumns(
        {"id_a": F.col("id_b"), "id_b": F.col("id_a"), "same_person": flipped_label}
    )
    rescored = score_reviews(roster.silver(), altered, split_time).select(
        "review_id", "match_probability"
    )
    assert dict(rescored.collect()) == pytest.approx(
        rows.match_probability.to_dict(), abs=1e-9
    )


@parametrize_tables("medium", "awkward")
def test_header_mapping_is_inferred_from_column_values(spark, tables, medium):
    result = queries.header_mapping_model(spark, tables)
    filled_sql = f"SELECT file_path, header_name, filled FROM {FILLED_CELLS} NATURAL JOIN inbox_files"
    assert_same_rows(
        result.select("file_path", "header_name", "filled"), run_sql(tables, filled_sql)
    )
    rows = result.toArrow().to_pandas()
    assert rows.predicted_campo.notna().all()
    if tables == medium:
        labelled = rows.dropna(subset="known_campo")
        assert (labelled.predicted_campo == labelled.known_campo).mean() >= 0.9


@parametrize_tables("medium", "awkward")
def test_segments_are_a_fixed_point_of_k_means(spark, tables):
    profiles = centre_profiles(Roster(spark, tables).gold())
    result = queries.centre_profile_segments(spark, tables)
    rows = result.join(
        profiles, ["anio", "mes", "nombre_centro", "enrolments"], "full"
    ).collect()
    points = np.array([r.profile for r in rows])
    segments = np.array([r.segment for r in rows])
    assert set(segments) == {1, 2, 3, 4} and points.shape[1] == 23
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(1, 5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        [row.distance for row in rows], distances.min(axis=1), atol=1e-9
    )


def test_fewer_than_k_distinct_profiles_get_separate_segments(spark):
    schema = (
        "anio int, mes int, nombre_centro string, grupo_etario string, tramo string"
    )
    rows = [
        (2024, mes, NORTH, "1 - 4 años", tier) for mes, tier in enumerate("ABABA", 1)
    ]
    result = segment_centres(make_dataframe(spark, schema, rows))
    assert sorted(
        collect_row_counts(result.select("segment", "distance")).values()
    ) == [2, 3]


def test_flags_swapped_columns_and_distribution_shift(spark, medium, tmp_path):
    rng = random.Random(3)
    header = "RUN,DV,FECHA_NACIMIENTO,FECHA_CORTE,NOMBRE_CENTRO,COD_CENTRO,ESTADO,GENERO,TRAMO\n"

    # Generate synthetic person records with birth dates in the given years.
    def make_csv_rows(birth_years: range) -> str:
        id_bodies = (str(rng.randrange(300_000_000, 301_000_000)) for _ in range(60))
        return "".join(
            f"{id_body},{check_digit(id_body)},5/3/{rng.choice(birth_years)},30/11/2024,{NORTH},101,ACEPTADO,"
            f"{rng.choice('FM')},{rng.choice('AABBCD')}\n"
            for id_body in id_bodies
        )

    all_ages_csv = make_csv_rows(range(1945, 2024))
    files = {
        "112024/usual.txt": header + all_ages_csv,
        "112024/swapped.txt": header.replace("GENERO,TRAMO", "TRAMO,GENERO")
        + all_ages_csv,
        "112024/elderly.txt": header + make_csv_rows(range(1930, 1950)),
    }
    write_files(tmp_path, files)
    delivery = Delivery.check(TextInbox(Folder(spark, tmp_path)), 2024)
    scores = score_deliveries(Roster(spark, medium).bronze(), delivery).collect()
    suspects = {row.file_path: row.signal for row in scores if row.is_suspect}
    assert suspects.pop("112024/swapped.txt") in ("unknown_gender", "unknown_tier")
    assert suspects == {"112024/elderly.txt": "from_65"} and len(scores) == 3


def test_flags_ten_percentage_point_shift_in_large_file(spark, tmp_path):
    rng = random.Random(4)

    def sample_genders(count: int, female_share: float) -> list[str]:
        return rng.choices("FM", (female_share, 1 - female_share), k=count)

    sizes = [4000] * 8 + [5] * 100
    archive = [
        {
            "run": "1",
            "genero": gender,
            "anio": 2024,
            "mes": 1,
            "source_file": f"{number}.txt",
        }
        for number, size in enumerate(sizes)
        for gender in sample_genders(size, 0.5)
    ]
    file_specs = {"usual": (20_000, 0.5), "shifted": (4000, 0.6), "small": (30, 0.6)}
    texts = {
        name: "\n1,".join(["RUN,GENERO", *sample_genders(*spec)])
        for name, spec in file_specs.items()
    }
    write_files(tmp_path, {f"{name}.txt": text for name, text in texts.items()})
    delivery = Delivery.check(TextInbox(Folder(spark, tmp_path)), 2024)
    suspects = score_deliveries(bronze(spark, archive), delivery).where("is_suspect")
    assert suspects.select("file_path", "signal").collect() == [
        ("shifted.txt", "female")
    ]


def test_dropout_risk_ignores_future_periods(spark, small):
    records = materialize(person_months(spark, small), "records")
    is_future = F.expr("anio = 2024 AND mes > 7")
    status = F.when(is_future, "RECHAZADO").otherwise(F.col("aceptado_rechazado"))
    altered = records.where(~is_future | (F.crc32("id_pcte") % 2 == 0))
    before, after = (
        dict(score_dropouts(df).where("mes = 7").select("id_pcte", "risk").collect())
        for df in (records, altered.withColumn("aceptado_rechazado", status))
    )
    assert before and after == pytest.approx(before, abs=1e-9)
