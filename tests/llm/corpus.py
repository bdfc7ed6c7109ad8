"""Synthetic texts for the corpus tests, including deliberate edge cases."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "no\N{NO-BREAK SPACE}break \x1c\x85 \x00 İß ÉÉ",
    "日本語のテキスト🏥 e\N{COMBINING ACUTE ACCENT}\N{LINE SEPARATOR}x",
    "x" * 30_000,
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row size count copies rate key bucket position group root kept name index col document digest"
    " text_hash removed_runs toxic scope vector salt a.b"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` rows, adding conflicting columns."""
    return make_dataframe(spark, SCHEMA, rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(result: DataFrame, input_df: DataFrame) -> None:
    assert result.columns[: len(input_df.columns)] == input_df.columns
    assert list(result.first()[4 : len(input_df.columns)]) == CONFLICTING_COLUMNS
