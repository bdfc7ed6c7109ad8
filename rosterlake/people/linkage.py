"""Unsupervised record linkage that assigns every archived row to a person.

Rows are first grouped into candidate identities called *claimants*: either all rows of an id that
appears to belong to one person, or the rows of a shared placeholder id with the same birth date,
gender and centre. Claimants are then grouped into small blocks by birth date, gender and similar
id. A person is listed once a month, so claimants with no overlapping months are merged, while
twins, whose months overlap, remain separate. Finally, a row without an id is assigned to the person
with the same profile who is missing from that month, if there is exactly one.

Each block is resolved from its aggregates, which avoids pairwise comparison of claimants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.identity import has_valid_check_digit, person_id
from rosterlake.functions.periods import calendar_month
from rosterlake.operators.components import connected_components
from rosterlake.operators.conform import conform
from rosterlake.operators.enrich import with_identity
from rosterlake.operators.skew import Lookup, lookup_join, spread
from rosterlake.people.identity import MATCH_ATTRIBUTES
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import FILE_KEY
from rosterlake.sources.scratch import materialize

PROFILE = (*MATCH_ATTRIBUTES, "nombre_centro")


def _normalized_id() -> Column:
    """Strip leading zeros from the id, returning null if at most a check digit remains."""
    id_body, full_id = (
        F.ltrim(col, F.lit("0")) for col in (person_id("run", F.lit("")), "id_pcte")
    )
    return F.when(id_body.rlike(r"\d") & (F.length(full_id) > 1), full_id)


def _union_months() -> Column:
    """Union a group's ``months`` arrays, deduplicating identical arrays before the shuffle."""
    return F.array_distinct(F.flatten(F.collect_set("months")))


def _find_shared_ids(observations: DataFrame) -> DataFrame:
    """Find ids used by multiple persons, based on conflicting birth dates within a month.

    Typos cause occasional conflicts, so an id counts as a shared placeholder only if at least half
    of its months conflict. One conflict is enough if the check digit is invalid, since such an id
    cannot belong to a real person.
    """
    conflict_count = F.count_if(F.col("earliest") < F.col("latest"))
    return (
        observations.filter(F.col("id").isNotNull())
        .select("id", "fecha_nacimiento", F.explode("months").alias("month"))
        .groupBy("id", "month")
        .agg(
            F.min("fecha_nacimiento").alias("earliest"),
            F.max("fecha_nacimiento").alias("latest"),
        )
        .groupBy("id")
        .agg(conflict_count.alias("contested"), F.count("*").alias("months"))
        .filter(F.col("contested") > 0)
        .filter(
            (2 * F.col("contested") >= F.col("months")) | ~has_valid_check_digit("id")
        )
        .select("id", F.lit(True).alias("shared"))
    )


def _with_claimant(df: DataFrame, shared_ids: Lookup) -> DataFrame:
    """Add the ``claimant`` key: the id, combined with the profile if the id is shared or null."""
    key_parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("id", *PROFILE)
    )
    is_personal_id = F.col("id").isNotNull() & F.col("shared").isNull()
    return shared_ids.join(df, ["id"], "left").withColumn(
        "claimant",
        F.when(is_personal_id, F.col("id")).otherwise(F.concat_ws("|", *key_parts)),
    )


def _blocking_keys() -> Column:
    """Build blocking keys so that ids whose bodies are one edit apart share a key.

    The full id is also a key, since an id missing its check digit equals the correct id's body.
    """
    id_body = F.left("id", F.length("id") - 1)
    deletion_variants = F.transform(
        F.sequence(F.lit(1), F.length(id_body)),
        lambda pos: F.overlay(id_body, F.lit(""), pos, F.lit(1)),
    )
    return F.when(F.col("shared"), F.array(F.concat(F.lit("shared "), "id"))).otherwise(
        F.array_union(F.array("id", id_body), deletion_variants)
    )


def _summarize_claimants(observations: DataFrame) -> DataFrame:
    """Return the most common attributes, months and ``standing`` of each claimant with an id.

    ``standing`` is a sort key that ranks valid check digits first, then higher row counts.
    """
    most_common = F.max(
        F.struct(F.col("fecha_nacimiento").isNotNull(), "rows", *MATCH_ATTRIBUTES)
    )
    sort_key = F.struct(
        (~has_valid_check_digit("id")).alias("doubtful"),
        (-F.col("rows")).alias("fewer_rows"),
        "claimant",
    )
    return (
        observations.filter(F.col("id").isNotNull())
        .groupBy("claimant", "id", "shared")
        .agg(
            most_common.alias("usual"),
            F.sum("rows").alias("rows"),
            _union_months().alias("months"),
        )
        .withColumn("standing", sort_key)
        .select(
            "id",
            "shared",
            "months",
            "standing",
            *(f"usual.{name}" for name in MATCH_ATTRIBUTES),
        )
    )


def _link_claimants(claimants: DataFrame) -> DataFrame:
    """Link claimants to the top-ranked claimant in their block.

    All claimants in a block are linked if none of their months overlap. Otherwise only those with
    an invalid check digit are linked, and only if the block has exactly one valid id.
    """
    is_invalid_id = F.col("standing.doubtful")
    members = spread(claimants.filter(F.col("fecha_nacimiento").isNotNull())).select(
        *MATCH_ATTRIBUTES,
        F.explode(_blocking_keys()).alias("key"),
        "standing",
        "months",
    )
    block_key = [*MATCH_ATTRIBUTES, "key"]
    blocks = (
        members.groupBy(block_key)
        .agg(
            F.count("*").alias("size"),
            F.min("standing").alias("best"),
            F.count_if(~is_invalid_id).alias("sound_ids"),
        )
        .filter(F.col("size") > 1)
    )
    candidates = materialize(lookup_join(members, blocks, block_key), "blocks")
    monthly_counts = (
        candidates.select(*block_key, F.explode("months").alias("month"))
        .groupBy(*block_key, "month")
        .count()
    )
    overlaps = (
        monthly_counts.filter("count > 1")
        .select(*block_key, F.lit(True).alias("together"))
        .distinct()
    )
    is_typo = is_invalid_id & (F.col("sound_ids") == 1)
    return (
        lookup_join(candidates, overlaps, block_key, "left")
        .filter(F.col("together").isNull() | is_typo)
        .select("standing", "best")
    )


def _find_missing_persons(observations: DataFrame) -> DataFrame:
    """Find persons absent in a ``month`` but listed in an adjacent one.

    Only combinations of profile and month with exactly one such person are returned.
    """
    identified = observations.filter(F.col("id").isNotNull())
    adjacent_months = F.flatten(
        F.transform("months", lambda month: F.array(month - 1, month + 1))
    )
    absent_month = F.explode(F.array_except(adjacent_months, "months")).alias("month")
    listed_months = identified.select(
        "person_key", F.explode("months").alias("month")
    ).distinct()
    return (
        identified.select("person_key", *PROFILE, absent_month)
        .distinct()
        .join(listed_months, ["person_key", "month"], "left_anti")
        .groupBy(*PROFILE, "month")
        .agg(F.count("*").alias("candidates"), F.min("person_key").alias("absentee"))
        .filter(F.col("candidates") == 1)
    )


def link_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign a ``person_key`` to every Bronze row and record the match rule in ``basis``.

    The basis is ``own_id``, ``similar_id`` (merged into another id), ``shared_id`` (split from a
    placeholder id), ``absence`` (no id, matched to a missing person) or ``profile`` (no id, no
    match). Periods that are not calendar months are ignored in overlap and adjacency checks.
    """
    records = with_identity(conform(bronze, rules), rules).withColumns(
        {"id": _normalized_id(), "month": calendar_month()}
    )
    observations = materialize(
        records.groupBy("id", *PROFILE).agg(
            F.count("*").alias("rows"),
            F.sort_array(F.collect_set("month")).alias("months"),
        ),
        "sightings",
    )
    shared_ids = Lookup.of(_find_shared_ids(observations), "shared-ids")
    observations = _with_claimant(observations, shared_ids)
    claimants = materialize(_summarize_claimants(observations), "claimants")
    merged_claimants = connected_components(_link_claimants(claimants)).select(
        "node.claimant", F.col("root.claimant").alias("merged_into")
    )
    resolved_observations = observations.join(
        merged_claimants, "claimant", "left"
    ).withColumn("person_key", F.coalesce("merged_into", "claimant"))
    absence_matches = (
        observations.filter(F.col("id").isNull())
        .withColumn("month", F.explode("months"))
        .join(_find_missing_persons(resolved_observations), [*PROFILE, "month"])
        .select("claimant", "month", "absentee")
    )
    basis = (
        F.when(F.col("absentee").isNotNull(), "absence")
        .when(F.col("id").isNull(), "profile")
        .when(F.col("shared"), "shared_id")
        .when(F.col("merged_into").isNotNull(), "similar_id")
        .otherwise("own_id")
    )
    records = lookup_join(
        _with_claimant(records, shared_ids), merged_claimants, ["claimant"], "left"
    )
    return lookup_join(records, absence_matches, ["claimant", "month"], "left").select(
        *FILE_KEY,
        "id_pcte",
        *PROFILE,
        F.coalesce("absentee", "merged_into", "claimant").alias("person_key"),
        basis.alias("basis"),
    )
