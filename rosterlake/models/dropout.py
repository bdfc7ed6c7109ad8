"""Predict which enrolled persons are likely to drop out of the next roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.demographics import age_band
from rosterlake.functions.identity import has_valid_check_digit
from rosterlake.functions.periods import month_number_to_period
from rosterlake.models.logistic import fit_and_score
from rosterlake.people.timeline import Timeline, person_step_window
from rosterlake.schema import PERIOD, REJECTED, TIERS
from rosterlake.sources.scratch import materialize_compact

TEST_MONTHS = 3
SETTLED_AFTER = 3
FEATURES = ("rejected", "tenure", "sound_id", "age_band", "tier", "standing")


def _build_examples(timeline: Timeline) -> DataFrame:
    """Build the features and label for each monthly record.

    Features that do not depend on tenure are computed once per stay.
    """
    step = F.col("step")
    start_step = F.col("since")
    end_step = F.col("until")
    static_features = {
        "rejected": F.col("aceptado_rechazado") == REJECTED,
        "sound_id": has_valid_check_digit("id_pcte"),
        "age_band": age_band(F.col("edad_en_fecha_corte")),
        "tier": F.when(F.col("tramo").isin(*TIERS), F.col("tramo")).otherwise("other"),
    }
    stays = timeline.stays.select(
        "id_pcte",
        step.alias("since"),
        end_step,
        F.sum(end_step - step + 1).over(person_step_window()).alias("seen_by_end"),
        (F.first(step).over(person_step_window()) == 0).alias("from_the_start"),
        F.lead(step)
        .over(person_step_window())
        .eqNullSafe(end_step + 1)
        .alias("goes_on"),
        *(value.cast("string").alias(name) for name, value in static_features.items()),
    )
    months_on_roster = F.col("seen_by_end") - (end_step - step)
    tenure = F.least(
        F.when(~F.col("from_the_start"), months_on_roster), F.lit(SETTLED_AFTER)
    )
    return (
        materialize_compact(stays, "stays")
        .withColumn("step", F.explode(F.sequence(start_step, end_step)))
        .withColumn("tenure", tenure.cast("string"))
        .withColumn("dropped", (step == end_step) & ~F.col("goes_on"))
        .withColumn("standing", F.concat_ws("/", "rejected", "tenure", "sound_id"))
        .select("id_pcte", "step", "dropped", *FEATURES)
    )


def score_dropouts(records: DataFrame, test_months: int = TEST_MONTHS) -> DataFrame:
    """Return each record's ``risk`` and actual outcome for the latest months with known outcomes.

    The model is trained on earlier months only, and its features use no future data: acceptance
    status, tenure, id validity, age band and tier.
    """
    timeline = Timeline.of(
        records, "aceptado_rechazado", "tramo", "edad_en_fecha_corte"
    )
    examples = _build_examples(timeline)
    step = F.col("step")
    first_test_step = timeline.last_step - test_months
    train_df = examples.filter(step < first_test_step)
    test_df = examples.filter(step.between(first_test_step, timeline.last_step - 1))
    return (
        fit_and_score(train_df, "dropped", FEATURES, test_df, "risk")
        .withColumns(month_number_to_period(timeline.month_at(step)))
        .select("id_pcte", *PERIOD, "dropped", "risk")
    )
