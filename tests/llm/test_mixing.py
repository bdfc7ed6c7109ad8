import random
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm import mixing
from rosterlake.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.compare import get_executed_plan, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    split_words,
)

RECIPE = MixConfig({"big": 3, "small": 4, None: 2}, volume=0.9, max_copies=2)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    sources = ["big"] * 3000 + ["small"] * 100 + [None] * 900 + ["unweighted"] * 50
    texts = ["word " * round(rng.lognormvariate(3, 1)) for _ in sources]
    generated_rows = [
        (i, text, "en", source) for i, (text, source) in enumerate(zip(texts, sources))
    ]
    edge_case_rows = [
        (-1 - i, text, None, "big") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *generated_rows,
        *edge_case_rows,
        generated_rows[0],
        (None, "no id", "en", "big"),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows) -> list:
    return plan_mix(documents(spark, rows), RECIPE).collect()


def test_excess_over_cap_is_redistributed():
    shares = allocate_capped_shares(
        100, np.array([3.0, 1, 2, 0]), np.array([10, 1000, 50, 1000])
    )
    assert shares.tolist() == [10, 40, 50, 0]
    assert allocate_capped_shares(
        100, np.array([1.0, 1]), np.array([5, 0])
    ).tolist() == [5, 0]


def test_rates_meet_targets_and_sampled_size_is_within_half_a_document(rows, plan):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    word_counts = Counter()
    for row in plan:
        word_counts[row.source] += row.size
    remaining = 0.9 * word_counts.total() - 2 * word_counts["small"]
    targets = {
        "big": remaining * 0.6,
        None: remaining * 0.4,
        "small": 2 * word_counts["small"],
        "unweighted": 0,
    }
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            word_counts[source],
            pytest.approx(target),
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in plan)
    assert {row.copies for row in plan if not row.size} == {0}


def test_rates_are_exponential_in_size_and_copies_match_rates(plan):
    source_rows = [row for row in plan if row.source == "big" and row.size]
    multipliers = np.log([row.rate for row in source_rows]) / [
        row.size for row in source_rows
    ]
    np.testing.assert_allclose(multipliers, multipliers[0])
    for subset in (
        [r for r in source_rows if r.size < 20],
        [r for r in source_rows if r.size >= 20],
    ):
        assert sum(r.copies for r in subset) == pytest.approx(
            sum(r.rate for r in subset), rel=0.06
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, plan):
    input_df = documents(spark, rows[::-1]).coalesce(1)
    mixed_df = mix_sources(input_df, RECIPE)
    expected = Counter()
    for row in plan:
        expected[(row.doc_id,)] += row.copies
    assert collect_row_counts(mixed_df.select("doc_id")) == expected
    assert_extra_columns_preserved(mixed_df, input_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)


@pytest.mark.parametrize("doc_id", [7, None])
def test_source_of_identical_rows_meets_target(spark, doc_id):
    input_df = documents(spark, [(doc_id, "the same words", "en", "s")] * 1000)
    config = MixConfig({"s": 1}, volume=1.5, max_copies=2)
    assert collect_row_counts(plan_mix(input_df, config).select("copies")) == {
        (1,): 500,
        (2,): 500,
    }
    assert collect_row_counts(mix_sources(input_df, config).select("doc_id")) == {
        (doc_id,): 1500
    }


def test_zero_tilt_gives_uniform_rate_within_source(spark):
    input_df = documents(spark, [(1, "a", "en", "s"), (2, "a b c", "en", "s")])
    plan = plan_mix(input_df, MixConfig({"s": 1}, volume=2.5, tilt=0)).collect()
    assert [row.rate for row in plan] == pytest.approx([2.5, 2.5])


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, monkeypatch):
    input_df = documents(
        spark, [(1, "", "", source) for source in ("b", None, "🏥", "B", "～", "b")]
    )
    assert assign_cyclic_weights(input_df, (3, 1, 2)) == {
        "B": 3,
        "b": 1,
        "～": 2,
        "🏥": 3,
        None: 1,
    }
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="more than 4 sources"):
        assign_cyclic_weights(input_df, (1,))


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), RECIPE).collect() == []
