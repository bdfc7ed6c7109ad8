from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlake.llm.sharding import fisher_yates, write_shards
from tests.compare import collect_row_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents


def test_every_row_is_sharded_and_order_depends_only_on_seed(
    spark, configure, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *["text"] * 995]),
        *[(7, "copy")] * 500,
        *[(None, None)] * 3,
    ]

    def run_sharding(name: str, df, seed: int):
        return write_shards(df, f"{tmp_path}/{name}", 4, seed, bucket_bytes=20_000)

    input_df = documents(spark, rows)
    baseline_df = run_sharding("first", input_df.withColumn("shard", F.lit("mine")), 1)
    assert_extra_columns_preserved(baseline_df, input_df)
    sharded_rows = baseline_df.select("shard", "slot", "doc_id", "text").collect()
    assert Counter(row[2:] for row in sharded_rows) == Counter(rows)
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert sorted(shard_sizes.values()) == [376, 376, 377, 377]
    for shard, size in shard_sizes.items():
        files = sorted(tmp_path.glob(f"first/shard={shard}/*.parquet"))
        assert pq.read_table(files, columns=["slot"])["slot"].to_pylist() == list(
            range(size)
        )
    assert (
        min(Counter(row.shard for row in sharded_rows if row.text == "copy").values())
        > 90
    )
    shuffled_ids = [row.doc_id for row in sorted(sharded_rows) if row.text == "text"]
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.1

    configure("spark.sql.shuffle.partitions", 2)
    assert collect_row_counts(
        run_sharding("again", documents(spark, rows[::-1]), 1)
    ) == collect_row_counts(baseline_df)
    assert collect_row_counts(run_sharding("other", input_df, 2)) != collect_row_counts(
        baseline_df
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    input_df = documents(spark, enumerate(["a"] * count))
    sharded_rows = (
        write_shards(input_df, f"{tmp_path}/shards", 8)
        .select("shard", "slot")
        .collect()
    )
    assert (
        len({shard for shard, slot in sharded_rows if slot == 0})
        == len(sharded_rows)
        == count
    )


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(3, -1, bucket)) for bucket in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )
