"""Detect files that need manual review because they are malformed or in the wrong folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.delimited import field_count
from rosterlake.functions.general import with_pushdown_barrier
from rosterlake.functions.periods import period_label
from rosterlake.operators.conform import conform
from rosterlake.operators.deliveries import MALFORMED, Delivery
from rosterlake.operators.skew import lookup_join
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import FILE_KEY


def find_malformed_lines(delivery: Delivery) -> DataFrame:
    """Return each distinct line that prevents a file from being ingested, with its ``problem``.

    File validation reports only the first bad line; this lets the sender fix them all at once.
    """
    malformed_files = delivery.files.filter(F.col("verdict") == MALFORMED).select(
        "file_id",
        "file_path",
        "header",
        field_count(F.col("header")).alias("expected_fields"),
        (F.size(F.array_distinct("header_names")) < F.size("header_names")).alias(
            "repeats_name"
        ),
    )
    actual_count = F.col("found_fields")
    expected_count = F.col("expected_fields")
    problem = (
        F.when(actual_count.isNull(), "broken_quotes")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
        .when(
            F.col("repeats_name") & (F.col("line") == F.col("header")),
            "repeated_header_name",
        )
    )
    return (
        lookup_join(delivery.inbox.lines(), malformed_files, ["file_id"])
        .withColumn("found_fields", with_pushdown_barrier(field_count(F.col("line"))))
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .groupBy("file_path", "line", "problem", actual_count, expected_count)
        .agg(F.count("*").alias("occurrences"))
    )


def find_misfiled_files(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return files where most parseable cut-off dates fall in one month other than their period.

    A file's period is derived only from its folder name, so a misnamed folder silently assigns a
    roster to a wrong or invalid month.
    """
    cutoff_month = F.col("cutoff_month")
    suggested_period = period_label(
        F.year("best.cutoff_month"), F.month("best.cutoff_month")
    )
    dated_rows = F.when(cutoff_month.isNotNull(), F.col("count"))
    return (
        conform(bronze, rules)
        .withColumn("cutoff_month", F.trunc(F.col("fecha_corte").cast("date"), "month"))
        .groupBy(*FILE_KEY, cutoff_month)
        .count()
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(dated_rows).alias("dated_rows"),
            F.max(F.struct(dated_rows.alias("agreeing_rows"), cutoff_month)).alias(
                "best"
            ),
        )
        .select(
            *FILE_KEY,
            suggested_period.alias("suggested_periodo"),
            "best.agreeing_rows",
            "dated_rows"
        )
        .filter(F.col("agreeing_rows") * 2 > F.col("dated_rows"))
        .filter(F.col("suggested_periodo") != period_label())
    )
