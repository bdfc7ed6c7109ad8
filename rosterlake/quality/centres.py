"""Allow-list maintenance: detect misspelt centre names and aliases of the same centre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.identity import person_id
from rosterlake.operators.components import label_components
from rosterlake.operators.dedup import deduplicate_by_fingerprint
from rosterlake.operators.enrich import AllowList, is_in_scope
from rosterlake.operators.skew import with_group_totals
from rosterlake.sources.scratch import materialize

MAX_EDITS = 3
MIN_CODE_SHARE_DENOMINATOR = 10


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def find_nearest_names(
    names: DataFrame, allowed_names: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each ``nombre_centro`` in ``names`` to the nearest allowed name within ``max_edits``.

    Each allowed name is split into ``max_edits + 1`` segments. After up to ``max_edits`` edits, at
    least one segment is unchanged and shifted by at most ``max_edits`` positions, so an equi-join
    on the segments finds every candidate within that Levenshtein distance.
    """
    length = F.col("length")
    segment_idx = F.col("piece")
    start, end = (
        (length * idx / (max_edits + 1)).cast("int")
        for idx in (segment_idx, segment_idx + 1)
    )
    segments = (
        allowed_names.toDF("nearest_name")
        .withColumn("length", F.length("nearest_name"))
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("text", F.substr("nearest_name", start + 1, end - start))
    )
    name_length = F.length("nombre_centro")
    probes = (
        names.select("nombre_centro")
        .withColumn(
            "length", _explode_range(name_length - max_edits, name_length + max_edits)
        )
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("start", _explode_range(start - max_edits, start + max_edits))
        .filter((length >= 0) & (F.col("start") >= 0))
        .withColumn("text", F.substr("nombre_centro", F.col("start") + 1, end - start))
    )
    return (
        probes.join(segments, ["length", "piece", "text"])
        .select("nombre_centro", "nearest_name")
        .distinct()
        .withColumn(
            "distance", F.levenshtein("nombre_centro", "nearest_name", max_edits)
        )
        .filter(F.col("distance") >= 0)
        .groupBy("nombre_centro")
        .agg(F.min(F.struct("distance", "nearest_name")).alias("best"))
        .select("nombre_centro", "best.nearest_name", "best.distance")
    )


def unlisted_centres(silver: DataFrame, allow_list: AllowList) -> DataFrame:
    """Count deduplicated rows and persons per unlisted centre, with the nearest allowed name."""
    unlisted = materialize(
        allow_list.flag(deduplicate_by_fingerprint(silver))
        .filter(~is_in_scope())
        .groupBy("nombre_centro")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.nullif(person_id(), F.lit(""))).alias("persons"),
        ),
        "unlisted-centres",
    )
    return unlisted.join(
        find_nearest_names(unlisted, allow_list.names()), "nombre_centro", "left"
    )


def group_centre_aliases(silver: DataFrame, allow_list: AllowList) -> DataFrame:
    """Group centre names connected by shared codes, labelling each group by its most frequent name.

    A code is linked to a name only if it appears in at least one in
    :data:`MIN_CODE_SHARE_DENOMINATOR` of that name's rows, so outlier codes do not merge groups.
    """
    named_rows = silver.filter(F.col("nombre_centro") != "")
    code_counts = named_rows.groupBy("nombre_centro", "cod_centro").count()
    code_counts = materialize(
        with_group_totals(
            code_counts, ["nombre_centro"], row_count=(F.sum, F.col("count"))
        ),
        "codes",
    )
    frequent_codes = code_counts.filter(
        (F.col("cod_centro") != "")
        & (F.col("count") * MIN_CODE_SHARE_DENOMINATOR >= F.col("row_count"))
    )
    edges = with_group_totals(
        frequent_codes, ["cod_centro"], hub=(F.min, F.col("nombre_centro"))
    )
    names = allow_list.flag(code_counts.select("nombre_centro", "row_count").distinct())
    groups = with_group_totals(
        label_components(
            names, "nombre_centro", edges.select("nombre_centro", "hub"), "group"
        ),
        ["group"],
        commonest=(F.min, F.struct(-F.col("row_count"), "nombre_centro")),
        group_size=(F.sum, F.lit(1)),
        group_allowed=(F.max, is_in_scope()),
    )
    group_name = F.col("commonest.nombre_centro").alias("group_name")
    return groups.select(
        "nombre_centro", "row_count", group_name, "group_size", "group_allowed"
    )
