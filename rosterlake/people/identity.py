"""Cluster ids that belong to the same person, using typo detection and manual reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.components import connected_components
from rosterlake.operators.enrich import filter_nonempty_ids, with_identity
from rosterlake.operators.skew import spread, with_group_totals
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.sources.scratch import materialize

ID_CHARACTERS = "0123456789K"
MATCH_ATTRIBUTES = ("fecha_nacimiento", "genero_normalizado")


def id_traits(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct combinations of non-empty id, birth date and gender."""
    return filter_nonempty_ids(
        with_identity(silver, rules).select("id_pcte", *MATCH_ATTRIBUTES).distinct()
    )


def find_typo_pairs(id_attributes: DataFrame) -> DataFrame:
    """Return all pairs of ids that differ in one character and share a birth date and gender.

    Ids are grouped by their value with one position removed. That position has eleven possible
    characters, so each group has at most eleven members and fits in one bitmask, however common the
    birth date is.
    """
    id_col = F.col("id_pcte")
    position = F.col("differs_at")
    char_index = (
        F.position(F.substr(id_col, position, F.lit(1)), F.lit(ID_CHARACTERS)) - 1
    )
    char_indices = F.sequence(F.lit(0), F.lit(len(ID_CHARACTERS) - 1))
    member_ids = F.transform(
        F.filter(char_indices, lambda bit: F.bit_get("seen", bit) == 1),
        lambda bit: F.concat(
            "head", F.substr(F.lit(ID_CHARACTERS), bit + 1, F.lit(1)), "tail"
        ),
    )
    return (
        spread(id_attributes.filter(F.col("fecha_nacimiento").isNotNull()))
        .withColumn("differs_at", F.explode(F.sequence(F.lit(1), F.length(id_col))))
        .groupBy(
            *MATCH_ATTRIBUTES,
            position,
            F.left(id_col, position - 1).alias("head"),
            F.substr(id_col, position + 1).alias("tail"),
        )
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), char_index)).alias("seen"))
        .filter(F.bit_count("seen") > 1)
        .withColumn("ids", member_ids)
        .withColumn("id_a", F.explode("ids"))
        .withColumn("id_b", F.explode("ids"))
        .filter(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", position)
        .distinct()
    )


def cluster_ids(
    silver: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster ids linked by typos or confirmed reviews, using the smallest as the cluster id."""
    id_attributes = materialize(id_traits(silver, rules), "id-traits")
    ids = id_attributes.select("id_pcte").distinct()
    confirmed_pairs = reviews.filter("same_person").select("id_a", "id_b").distinct()
    for id_col in ("id_a", "id_b"):
        confirmed_pairs = confirmed_pairs.join(ids.toDF(id_col), id_col, "left_semi")
    components = connected_components(
        find_typo_pairs(id_attributes).drop("differs_at").unionByName(confirmed_pairs)
    )
    members = components.select(
        F.explode(F.array("node", "root")).alias("id_pcte"),
        F.col("root").alias("cluster_id"),
    ).distinct()
    clustered = with_group_totals(
        members, ["cluster_id"], cluster_size=(F.sum, F.lit(1))
    )
    return ids.join(clustered, "id_pcte", "left").select(
        "id_pcte",
        F.coalesce("cluster_id", "id_pcte").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
