import random

import pytest

from rosterlake.llm.line_dedup import (
    LineDedupConfig,
    find_repeated_runs,
    remove_repeated_runs,
)
from rosterlake.operators import skew
from tests.compare import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_words,
)


def brute_force_line_dedup(
    texts: list[str | None], config: LineDedupConfig
) -> list[str | None]:
    """Enumerate every run of lines and drop repeats that meet the line or word threshold."""
    seen, cleaned = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices, dropped = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[i].encode().strip() for i in nonblank_indices[start:stop]
                )
                word_count = sum(len(line.split()) for line in run)
                if run in seen and (
                    len(run) >= config.min_lines or word_count >= config.min_words
                ):
                    dropped.update(
                        range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                    )
                seen.add(run)
        cleaned.append(
            text and "\n".join(line for i, line in enumerate(lines) if i not in dropped)
        )
    return cleaned


@pytest.mark.parametrize(
    ("rule", "broadcast_bytes"),
    [(LineDedupConfig(), 1 << 20), (LineDedupConfig(5, 70), 0)],
)
def test_removes_only_later_occurrences_of_runs(
    spark, monkeypatch, rule, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(13)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        *(generate_text(rng, count) for count in (1, 2, 9, 24, 25, 49, 50, 80)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[3], "same\n" * 30]
    result = find_repeated_runs(documents(spark, list(enumerate(texts))[::-1]), rule)
    assert [row.text for row in sorted(result.collect())] == brute_force_line_dedup(
        texts, rule
    )


def test_detects_repeated_run_when_its_lines_first_occur_elsewhere(spark):
    texts = ["d\nc\nb\na", "a\nb\nc\nd", "x\na\n\nb\nc\nd\ny", "again\n" * 50_000]
    runs = sorted(find_repeated_runs(documents(spark, enumerate(texts))).collect())
    assert [row.removed_runs for row in runs] == [[], [], [(1, 5)], [(1, 49_999)]]


def test_preserves_columns_and_drops_only_fully_duplicated_documents(spark):
    passage = generate_text(random.Random(14), 51)
    rows = [
        (None, passage),
        (1, f"own\n{passage}"),
        (1, f"own\n{passage}"),
        (2, f"{passage}\n"),
    ]
    input_df = documents(spark, [*rows, (3, None), (4, "")])
    result = remove_repeated_runs(input_df)
    expected = {(None, passage): 1, (1, "own"): 2, (3, None): 1, (4, ""): 1}
    assert collect_row_counts(result.select("doc_id", "text")) == expected
    assert_extra_columns_preserved(result, input_df)


def test_handles_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
