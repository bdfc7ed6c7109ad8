"""Logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.general import total, sum_if
from rosterlake.sources.scratch import materialize


def fit_and_score(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the positive-class probability to ``df`` as ``output_col``.

    The label is boolean and the features are low-cardinality strings. Identical examples are
    aggregated first, so the optimizer iterates over a small weighted table regardless of the
    training set size. If either class is missing, every row gets the smoothed base rate.
    """
    counts = materialize(train_df.groupBy(label_col, *feature_cols).count(), "examples")
    positive_count, total_count = counts.agg(
        sum_if(F.col(label_col)), total("count")
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(
            output_col, F.lit((positive_count + 1) / (total_count + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=4096
    )
    lr = LogisticRegression(
        weightCol="count", regParam=0.5 / total_count, standardization=False, tol=1e-5
    )
    model = lr.fit(
        hasher.transform(counts.withColumn("label", F.col(label_col).cast("double")))
    )
    scored = model.transform(hasher.transform(df))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )
