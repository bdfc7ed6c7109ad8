"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

1. Each line starts a window: the shortest run of lines that meets the removal threshold. The
   window's minimum line hash is its fingerprint. Any repeated run that meets the threshold contains
   a full window, so all of its occurrences are guaranteed to select the same line.
2. Positions are joined on fingerprint to keep only those whose fingerprint occurs more than once.
3. Each remaining position is extended backwards and forwards over its neighbouring lines.
   Extensions are grouped by hash, which finds all earlier occurrences without pairwise comparison.
4. All but the first occurrence of each extension are removed; overlapping ones merge into one run.

Only hashes and positions are shuffled, and counts are pre-aggregated before each shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rosterlake.functions.general import let
from rosterlake.llm.tasks import map_slices, map_texts
from rosterlake.llm.words import WORD_PATTERN
from rosterlake.operators.skew import Lookup, lookup_join
from rosterlake.sources.scratch import materialize, working_tables

_OUTLINE_SCHEMA = """struct<
    lines: array<struct<hash: binary, words: int, number: int>>,
    selected: array<struct<fingerprint: bigint, position: int>>>"""
_EXTENSIONS_SCHEMA = "array<struct<content: binary, first: int, last: int>>"
_RUNS_SCHEMA = "array<struct<first: int, last: int>>"

# Wide enough to make accidental line hash collisions negligible in any corpus.
_HASH_BYTES = 12


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for removing a repeated run: at least ``min_lines`` lines or ``min_words`` words.

    Lines are compared with surrounding whitespace stripped. Blank lines are ignored when matching,
    and are removed only if they fall inside a removed run.
    """

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("A run must have at least one line and one word")

    def _window_end(self, word_counts: Sequence[int], start: int) -> int | None:
        """Return the exclusive end of the window at ``start``, or None if the text ends first."""
        total_words = 0
        for length, count in enumerate(word_counts[start : start + self.min_lines], 1):
            total_words += count
            if total_words >= self.min_words or length == self.min_lines:
                return start + length
        return None

    def outline(self, text: bytes) -> tuple[list, list]:
        """Return each non-blank line's hash, word count and line number, plus the fingerprints."""
        lines = [
            (
                xxh3_128_digest(line)[:_HASH_BYTES],
                len(line.split(None, self.min_words)),
                line_number,
            )
            for line_number, line in enumerate(map(bytes.strip, text.split(b"\n")))
            if line
        ]
        hashes = [line[0] for line in lines]
        word_counts = [line[1] for line in lines]
        min_positions = {
            min(range(start, end), key=hashes.__getitem__)
            for start in range(len(lines))
            if (end := self._window_end(word_counts, start))
        }
        return lines, [
            (int.from_bytes(hashes[pos][:8], signed=True), pos)
            for pos in sorted(min_positions)
        ]

    def extensions(
        self, lines: list[dict], positions: Sequence[int]
    ) -> Iterator[tuple]:
        """Yield (content hash, first line, last line) for candidate runs around ``positions``.

        Each run is assigned to the fingerprint of its first window. Runs are capped at
        ``min_lines`` lines, since a longer repeat is covered by the shorter runs it contains.
        """
        hashes, word_counts, line_numbers = zip(*(line.values() for line in lines))
        for position in positions:
            for start in range(position, max(position - self.min_lines, -1), -1):
                end = self._window_end(word_counts, start)
                if end and min(range(start, end), key=hashes.__getitem__) == position:
                    for stop in range(end, min(start + self.min_lines, len(lines)) + 1):
                        content_hash = xxh3_128_digest(b"".join(hashes[start:stop]))
                        yield content_hash, line_numbers[start], line_numbers[stop - 1]


def _document_key() -> Column:
    """Build a sortable document key that distinguishes different texts with the same ID."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _find_repeated_positions(outlines: DataFrame) -> DataFrame:
    fingerprints = outlines.select("document", F.inline("selected"))
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return (
        lookup_join(fingerprints, repeated_fingerprints, ["fingerprint"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
    )


def _extend_matches(outlines: DataFrame, config: LineDedupConfig) -> DataFrame:
    def extend_batch(rows: pa.Array) -> list:
        return [list(config.extensions(**row)) for row in rows.to_pylist()]

    extensions = map_slices(
        F.struct("lines", "positions"), _EXTENSIONS_SCHEMA, lambda: extend_batch
    )
    # Drop duplicate rows before the shuffle; otherwise they would all land in one task.
    matched = outlines.dropDuplicates(["document"]).join(
        _find_repeated_positions(outlines), "document"
    )
    return matched.select("document", F.inline(extensions))


def _find_runs_to_remove(extensions: DataFrame) -> DataFrame:
    """Return the merged ``removed_runs`` for each document that repeats earlier content."""
    occurrence = F.struct("document", "first")
    first_occurrences = (
        extensions.groupBy("content")
        .agg(F.min(occurrence).alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    document_window = Window.partitionBy("document").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup_join(extensions, first_occurrences, ["content"])
        .filter(occurrence != F.col("original"))
        .select("document", "first", "last")
        .distinct()
        .withColumn(
            "begins", F.when(F.col("first") <= prev_max_end + 1, 0).otherwise(1)
        )
        .withColumn("run", F.sum("begins").over(document_window))
        .groupBy("document", "run")
        .agg(
            F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "span"
            )
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("span")).alias("removed_runs"))
    )


def _text_without_runs(lines: Column, runs: Column) -> Column:
    """Rebuild the text from the lines outside ``runs``."""
    retained_segments = F.zip_with(
        F.array_prepend(runs.last, -1),
        F.array_append(runs.first, F.size(lines)),
        lambda prev_end, next_start: F.slice(
            lines, prev_end + 2, next_start - prev_end - 1
        ),
    )
    return F.array_join(F.flatten(retained_segments), "\n")


def _deduplicate_lines(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each original ``row`` with its deduplicated ``text`` and its ``removed_runs``."""
    outline = map_texts("text", _OUTLINE_SCHEMA, config.outline).alias("outline")
    with working_tables() as scratch:
        outlines = materialize(
            documents.select(_document_key(), outline).select("document", "outline.*"),
            "outlines",
        )
        extensions = materialize(_extend_matches(outlines, config), "extensions")
        removals = Lookup.of(_find_runs_to_remove(extensions), "removed-runs")
        scratch.keep(removals.table)
    keyed_documents = documents.select(F.struct("*").alias("row"), _document_key())
    text = F.col("row.text")
    runs = F.col("removed_runs")
    deduplicated_text = let(
        F.split(text, "\n"), lambda lines: _text_without_runs(lines, runs)
    )
    return removals.join(keyed_documents, ["document"], "left").select(
        "row",
        F.when(runs.isNull(), text).otherwise(deduplicated_text).alias("text"),
        F.coalesce(runs, F.array().cast(_RUNS_SCHEMA)).alias("removed_runs"),
    )


def find_repeated_runs(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed_runs``.

    A run is given by its zero-based ``first`` and ``last`` line numbers. A line is removed if and
    only if it is in a run that meets the threshold and also occurs earlier: in a document with a
    smaller ID (nulls first), or earlier in the same document. Null and empty texts are unchanged.
    Rows with the same ID and text count as one document and get the same result; different texts
    with the same ID are ordered by hash.
    """
    deduplicated = _deduplicate_lines(documents.select("doc_id", "text"), config)
    return deduplicated.select("row.doc_id", "text", "removed_runs")


def remove_repeated_runs(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs`; drop documents that lose all words."""
    return (
        _deduplicate_lines(documents, config)
        .filter((F.size("removed_runs") == 0) | F.col("text").rlike(WORD_PATTERN))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
