"""Infer a column's roster field using naive Bayes on the words and shapes of its values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.dates import parse_date
from rosterlake.functions.general import sum_if
from rosterlake.functions.text import map_lookup, normalize_text
from rosterlake.operators.conform import raw_value
from rosterlake.operators.deliveries import Delivery
from rosterlake.operators.skew import spread
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import FIELDS
from rosterlake.sources.scratch import materialize

LABELS = (*FIELDS, "observacion")

# Tokens are hashed into this many buckets, which caps the model size at about 6 MB.
BUCKETS = 2**16
# Probability assigned to a token that was never observed for a field.
PROBABILITY_FLOOR = 1e-7


def _header_to_label_map(rules: Rules) -> dict[str, str]:
    return {"OBSERVACION": "observacion", **rules.field_of_header}


def _explode_tokens(values: DataFrame) -> DataFrame:
    """Explode each ``value`` into ``token`` rows: its shape, words and, for dates, year and day."""
    text, date = F.col("text"), F.col("date")
    shape = F.regexp_replace(
        F.translate(text, "012345678", "9" * 9), r"\p{L}[\p{L} ]*+", "a"
    )
    tokens = F.concat(
        F.array(
            shape, F.concat(F.lit("y"), F.year(date)), F.concat(F.lit("d"), F.day(date))
        ),
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0),
    )
    return (
        spread(values)
        .withColumn("text", normalize_text(F.col("value")))
        .withColumn("date", parse_date(text))
        .select(*values.columns, F.posexplode(tokens).alias("place", "token"))
        .filter(F.col("token").isNotNull())
        .withColumn("token", F.pmod(F.hash("token"), F.lit(BUCKETS)))
    )


def fit_token_log_probs(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate each token's log-probability per label from the values under known headers."""
    header_to_label = _header_to_label_map(rules)
    column_to_label = {
        f"column_{i}": label for i, label in enumerate(header_to_label.values())
    }
    value_counts = (
        bronze.select(
            *(raw_value(bronze.columns, header) for header in header_to_label)
        )
        .toDF(*column_to_label)
        .unpivot([], list(column_to_label), "column", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .count()
        .withColumn("label", map_lookup(column_to_label, F.col("column")))
    )
    token_counts = materialize(
        _explode_tokens(value_counts)
        .groupBy("token")
        .agg(*(sum_if(F.col("label") == label).alias(label) for label in LABELS)),
        "token-counts",
    )
    totals = token_counts.agg(*(F.sum(label) for label in LABELS)).first()
    return token_counts.withColumns(
        {
            label: F.log(F.col(label) / (total or 1) + PROBABILITY_FLOOR)
            for label, total in zip(LABELS, totals)
        }
    )


def suggest_fields(
    bronze: DataFrame, delivery: Delivery, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the most likely field for each non-empty column of the accepted files.

    Each distinct value counts once, so a frequent placeholder cannot dominate the prediction.
    """
    column_key = ["file_id", "header_name"]
    value_counts = delivery.cells().groupBy(*column_key, "value").count()

    def score_label(label: str) -> Column:
        return F.struct(F.sum(label), F.lit(label).alias("label"))

    best_label = F.greatest(*map(score_label, LABELS))["label"]
    predictions = (
        _explode_tokens(value_counts)
        .join(F.broadcast(fit_token_log_probs(bronze, rules)), "token", "left")
        .groupBy(*column_key)
        .agg(
            sum_if(F.col("place") == 0).alias("filled"),
            best_label.alias("predicted_campo"),
        )
    )
    return predictions.join(delivery.files, "file_id").select(
        "file_path",
        "header_name",
        "filled",
        map_lookup(_header_to_label_map(rules), F.col("header_name")).alias(
            "known_campo"
        ),
        "predicted_campo",
    )
