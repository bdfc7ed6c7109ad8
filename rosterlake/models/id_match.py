"""Predict whether two ids belong to the same person, using manual review decisions as labels."""

from datetime import datetime
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.identity import has_valid_check_digit
from rosterlake.functions.periods import calendar_month
from rosterlake.models.logistic import fit_and_score
from rosterlake.operators.enrich import with_identity
from rosterlake.operators.skew import Lookup
from rosterlake.rules import DEFAULT_RULES, Rules

_COMPARISON_COLUMNS = ("fecha_nacimiento", "genero_normalizado", "cod_centro")


def _evidence(silver: DataFrame, reviews: DataFrame, rules: Rules) -> DataFrame:
    """Return each reviewed id's most frequent (birth date, gender, centre) and roster months."""
    reviewed_ids = reviews.select(
        F.explode(F.array("id_a", "id_b")).alias("id_pcte")
    ).distinct()
    mode = F.max(
        F.struct(F.col("fecha_nacimiento").isNotNull(), "rows", *_COMPARISON_COLUMNS)
    )
    months = F.sort_array(F.collect_set(calendar_month()))
    all_months = F.array_distinct(F.flatten(F.collect_set("months")))
    return (
        with_identity(silver, rules)
        .groupBy("id_pcte", *_COMPARISON_COLUMNS)
        .agg(F.count("*").alias("rows"), months.alias("months"))
        .join(reviewed_ids, "id_pcte", "left_semi")
        .groupBy("id_pcte")
        .agg(mode.withField("months", all_months).alias("evidence"))
    )


def _features() -> dict[str, Column]:
    """Build symmetric features comparing a pair's ids and evidence structs ``a`` and ``b``."""
    a, b = F.col("a"), F.col("b")
    valid_id_count = sum(
        has_valid_check_digit(id_col).cast("int") for id_col in ("id_a", "id_b")
    )
    features = {
        **{f"same_{name}": a[name] == b[name] for name in _COMPARISON_COLUMNS},
        "months_together": F.least(
            F.size(F.array_intersect(a["months"], b["months"])), F.lit(2)
        ),
        "edits": F.levenshtein("id_a", "id_b", 2),
        "sound_ids": valid_id_count,
    }
    return {
        name: F.coalesce(value.cast("string"), F.lit("?"))
        for name, value in features.items()
    }


def score_reviews(
    silver: DataFrame,
    reviews: DataFrame,
    train_cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on labelled reviews opened before ``train_cutoff`` and score all other reviews."""
    evidence = Lookup.of(_evidence(silver, reviews, rules), "id-evidence")
    for side in "ab":
        side_evidence = evidence.view(methodcaller("toDF", f"id_{side}", side))
        reviews = side_evidence.join(reviews, [f"id_{side}"], "left")
    features = _features()
    demographic_match_cols = ("same_fecha_nacimiento", "same_genero_normalizado")
    pattern = F.concat_ws("/", *demographic_match_cols, "months_together")
    pairs = reviews.withColumns(features).withColumn("pattern", pattern)
    is_before_cutoff = F.col("opened_at") < F.lit(train_cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    is_training_row = is_before_cutoff & F.col("same_person").isNotNull()
    return fit_and_score(
        pairs.filter(is_training_row),
        "same_person",
        [*features, "pattern"],
        pairs.filter(~is_training_row),
        "match_probability",
    ).select("review_id", "same_person", "match_probability")
