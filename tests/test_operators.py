import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rosterlake import AllowList, Rules
from rosterlake.operators import skew
from rosterlake.operators.components import connected_components
from rosterlake.operators.conform import to_silver
from rosterlake.operators.dedup import (
    rank_duplicates,
    split_duplicate_candidates,
    to_gold,
)
from rosterlake.plans.roster import Roster
from rosterlake.quality.centres import find_nearest_names
from rosterlake.quality.checks import check_dates
from rosterlake.quality.overlap import find_overlapping_files
from rosterlake.sources.tables import read_archive
from tests.compare import get_executed_plan, collect_row_counts
from tests.made_up import NORTH, bronze, make_dataframe, make_bronze_row


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_plain_join(spark, monkeypatch, how):
    key = F.nullif(F.least(F.col("id") % 12, F.lit(4)), F.lit(3))
    df = spark.range(300, numPartitions=7).withColumn("key", key)
    lookup = make_dataframe(
        spark, "key bigint, name string", [(0, "a"), (4, "b"), (9, "c")]
    )
    expected = collect_row_counts(df.join(lookup, "key", how))
    assert collect_row_counts(skew.lookup_join(df, lookup, ["key"], how)) == expected
    assert (
        collect_row_counts(skew.salted_join(df, lookup, ["key"], how, rows_per_task=20))
        == expected
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    salted = skew.lookup_join(df, lookup, ["key"], how)
    assert collect_row_counts(salted) == expected and "salt" in get_executed_plan(
        salted
    )


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(200).withColumn("key", F.greatest(F.col("id") % 7, F.lit(4)))
    totals = skew.with_group_totals(
        df, ["key"], low=(F.min, F.col("id")), n=(F.sum, F.lit(1))
    )
    window_exprs = (
        "min(id) OVER (PARTITION BY key)",
        "count(*) OVER (PARTITION BY key)",
    )
    assert collect_row_counts(totals) == collect_row_counts(
        df.selectExpr("key", "id", *window_exprs)
    )


def test_skewed_duplicate_group_is_ranked_without_gaps_across_partitions(spark):
    copies = skew.EXPANSION_CHUNK * 5 + 3
    silver = to_silver(
        bronze(spark, [make_bronze_row(), make_bronze_row(source_file="b.txt")])
    )
    ranked = rank_duplicates(
        silver.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
    )
    rank_stats = ranked.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"), F.count_distinct("rn"), F.max("rn"), F.count_distinct("task") > 2
    )
    assert tuple(rank_stats.first()) == (2 * copies, 2 * copies, 2 * copies, True)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_only_rows_sharing_a_hash_are_duplicate_candidates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    unique_rows = [
        make_bronze_row(mes=10),
        make_bronze_row(tramo=None),
        make_bronze_row(fecha_nacimiento=None),
    ]
    duplicate_rows = [
        make_bronze_row(),
        make_bronze_row(),
        make_bronze_row(source_file="b.txt"),
        make_bronze_row(run="10014", dv=None),
    ]
    unique_df, candidates_df = split_duplicate_candidates(
        to_silver(bronze(spark, unique_rows + duplicate_rows))
    )
    assert collect_row_counts(unique_df) == collect_row_counts(
        to_silver(bronze(spark, unique_rows))
    )
    assert collect_row_counts(candidates_df) == collect_row_counts(
        to_silver(bronze(spark, duplicate_rows))
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_gold_ignores_row_order_and_duplicate_input(spark, awkward):
    roster = Roster(spark, awkward)
    shuffled = (
        roster.bronze()
        .union(roster.bronze())
        .repartition(5)
        .sortWithinPartitions(F.rand(1))
    )
    assert collect_row_counts(
        to_gold(to_silver(shuffled), roster.allowed)
    ) == collect_row_counts(roster.gold())


def test_joined_allow_list_matches_inlined_allow_list(spark, awkward):
    roster = Roster(spark, awkward)
    joined = AllowList(roster.table("allowed_centres"), inline_names=2)
    assert joined.short_list is None
    assert collect_row_counts(joined.flag(roster.silver())) == collect_row_counts(
        roster.allowed.flag(roster.silver())
    )
    assert joined.digest == roster.allowed.digest


def test_silver_handles_schema_drift_in_archive(spark, tmp_path):
    make_dataframe(spark, "RUN int", [(7,)]).write.parquet(
        f"{tmp_path}/anio=2024/mes=09"
    )
    drifted_df = make_dataframe(
        spark, "RUT string, SEXO string, Tramo string", [("8", "f", "a")]
    )
    drifted_df.write.parquet(f"{tmp_path}/anio=2024/mes=10")
    silver = to_silver(read_archive(spark, str(tmp_path)))
    assert set(
        collect_row_counts(
            silver.select("run", "genero", "tramo", "mes", "source_file")
        )
    ) == {
        ("7", "", "", 9, "Unknown"),
        ("8", "F", "", 10, "Unknown"),
    }
    with pytest.raises(FileNotFoundError):
        read_archive(spark, f"{tmp_path}/absent")


def test_rules_reject_incomplete_aliases_and_invalid_months():
    for invalid_kwargs in ({"aliases": {"run": ("RUN",)}}, {"cut_month": 13}):
        with pytest.raises(ValueError):
            Rules(**invalid_kwargs)


def test_rows_failing_date_checks_are_written_with_failed_check_names(spark, tmp_path):
    rows = [
        make_bronze_row(),
        make_bronze_row(run="2", fecha_corte="1/1/1980"),
        make_bronze_row(run="3", fecha_corte=""),
    ]
    gold = to_gold(to_silver(bronze(spark, rows)), AllowList.of(spark, [NORTH]))
    check_dates(gold, f"{tmp_path}/failures")
    failures = spark.read.parquet(f"{tmp_path}/failures").select("run", "failed_checks")
    assert dict(failures.collect()) == {
        "2": ["born_after_cutoff", "cutoff_outside_period"],
        "3": ["no_cutoff"],
    }


def test_finds_all_overlapping_file_pairs_across_tiles(spark):
    names = [f"{number:02d}.txt" for number in range(11)]
    silver = to_silver(
        bronze(spark, [make_bronze_row(source_file=name) for name in names])
    )
    pairs = find_overlapping_files(silver, tile=3).select("file_a", "file_b", "shared")
    assert collect_row_counts(pairs) == Counter(
        (*pair, 1) for pair in combinations(names, 2)
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_nearest_names_match_brute_force_search(spark):
    rng = random.Random(1)
    names, allowed_names = (
        {"".join(rng.choices("ANÑ 🏥", k=rng.randrange(14))) for _ in range(count)}
        for count in (300, 25)
    )
    best_matches = {
        name: min(
            (edit_distance(name, candidate), candidate) for candidate in allowed_names
        )
        for name in names
    }
    dfs = (
        make_dataframe(spark, "nombre_centro string", zip(name_set))
        for name_set in (names, allowed_names)
    )
    result = find_nearest_names(*dfs)
    assert set(collect_row_counts(result)) == {
        (name, nearest, d) for name, (d, nearest) in best_matches.items() if d <= 3
    }


def test_connected_components_match_union_find_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), (5, 5), (5000, 5000)]
    edges += [(999, leaf) for leaf in range(500, 700)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    result = connected_components(make_dataframe(spark, "a int, b int", edges))
    assert collect_row_counts(result) == Counter(
        (node, find_root(node)) for node in parent
    )
