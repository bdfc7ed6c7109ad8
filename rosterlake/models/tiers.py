"""Naive Bayes imputation of the insurance tier from centre, age and gender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.demographics import age_band
from rosterlake.operators.skew import lookup_join
from rosterlake.schema import PERIOD, TIERS
from rosterlake.sources.scratch import materialize, materialize_compact

PREDICTORS = ("nombre_centro", "genero_normalizado", "grupo_etario")
# Smoothing strength: a predictor value needs about this many people to outweigh the tier prior.
PRIOR_PERSONS = 8


def _predict_leave_one_out(group_counts: DataFrame) -> DataFrame:
    """Predict the most likely tier for each combination of predictors and ``tier``.

    ``tier`` is the known tier, or ``''`` if unknown. One person from the group is excluded from
    every count, so the prediction exactly matches that of a model trained on everyone else.
    """
    counts = dict(group_counts.groupBy("tier").sum("count").collect())

    def log_score(tier: str) -> Column:
        held_out = (F.col("tier") == tier).cast("long")
        train_count = sum(counts.get(t, 0) for t in TIERS) - (F.col("tier") != "").cast(
            "long"
        )
        prior = (counts.get(tier, 0) - held_out + 1) / (train_count + len(TIERS))
        tier_count = F.sum(held_out * F.col("count"))
        joint_counts = (
            tier_count.over(Window.partitionBy(name)) - held_out for name in PREDICTORS
        )
        return F.log(prior) + sum(
            F.log(count / prior + PRIOR_PERSONS) for count in joint_counts
        )

    best = F.greatest(
        *(F.struct(log_score(tier), F.lit(tier).alias("tier")) for tier in TIERS)
    )
    has_labels = F.lit(any(tier in counts for tier in TIERS))
    predicted = F.when(has_labels, best["tier"])
    return group_counts.select(*PREDICTORS, "tier", predicted.alias("predicted_tramo"))


def impute_tiers(monthly_records: DataFrame) -> DataFrame:
    """Return each person's latest tier, if known, and their predicted tier."""
    attribute_cols = (
        "nombre_centro",
        "genero_normalizado",
        "edad_en_fecha_corte",
        "tramo",
    )
    persons = materialize_compact(
        monthly_records.groupBy("id_pcte")
        .agg(F.max(F.struct(*PERIOD, *attribute_cols)).alias("latest"))
        .select("id_pcte", "latest.*")
        .withColumn("grupo_etario", age_band(F.col("edad_en_fecha_corte")))
        .withColumn(
            "tier", F.when(F.col("tramo").isin(*TIERS), F.col("tramo")).otherwise("")
        )
        .select("id_pcte", *PREDICTORS, "tier"),
        "persons",
    )
    predictions = materialize(
        _predict_leave_one_out(persons.groupBy(*PREDICTORS, "tier").count()), "tiers"
    )
    return lookup_join(persons, predictions, [*PREDICTORS, "tier"]).select(
        "id_pcte", F.nullif("tier", F.lit("")).alias("known_tramo"), "predicted_tramo"
    )
