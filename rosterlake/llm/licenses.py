"""Licence scans by sentence rules (German, Manabe and Inoue, 2010), in built-in functions alone.

A text is cut into sentences. Those with a legal term are normalised and mapped to the identifiers
of known licence sentences, and the sequence of identifiers is matched against ordered rules. So a
licence is recognised however its lines are wrapped or commented, and texts that differ by a clause,
such as the BSD variants, are told apart. Nothing is shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.general import with_pushdown_barrier
from rosterlake.llm.license_rules import (
    CATEGORIES,
    CLAUSE_PATTERNS,
    NEGATED_GRANT_PATTERN,
    GRANT_PATTERNS,
    LEGAL_TERMS,
    RULES,
    UNKNOWN_NOTICE_PATTERN,
    LicenseRule,
)

# A stop before white space, unless it shortens "version"; or a line of comment marks at most.
_SENTENCE_END = r"[.!?\n](?:(?<=[.!?])(?<!\sv\.)\s|(?<=\n)[ \t\r*#/;-]*+\n)"


def _contains_legal_terms(text: Column) -> Column:
    return reduce(or_, map(text.contains, LEGAL_TERMS))


def _normalize_sentence(sentence: Column) -> Column:
    plain = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}.]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """All known sentences within a normalised one, which may have lost a stop, joined by spaces."""

    def found(patterns: dict[str, str]) -> Column:
        hits = (
            F.when(sentence.rlike(rf"\b(?:{p})\b"), name)
            for name, p in patterns.items()
        )
        return F.concat_ws(" ", *hits)

    unknown = F.when(sentence.rlike(UNKNOWN_NOTICE_PATTERN), "unknown")
    grants = F.coalesce(F.nullif(found(GRANT_PATTERNS), F.lit("")), unknown)
    return F.trim(
        F.concat_ws(
            " ",
            found(CLAUSE_PATTERNS),
            F.when(~sentence.rlike(NEGATED_GRANT_PATTERN), grants),
        )
    )


def _sentence_id_sequence(lowered: Column) -> Column:
    """The identifiers of a text's sentences in order, joined by spaces."""
    legal = F.transform(
        F.filter(F.split(lowered, _SENTENCE_END), _contains_legal_terms),
        _normalize_sentence,
    )
    identifiers = F.array_join(
        F.array_remove(F.transform(legal, _match_sentence_ids), ""), " "
    )
    return F.when(_contains_legal_terms(lowered), identifiers).otherwise("")


def _step_pattern(step: str) -> str:
    """Repeats are possessive, so that a long series of them needs no stack."""
    times = {"?": "?", "*": "*+"}.get(step[-1], "")
    return rf"(?: \Q{step.rstrip('?*')}\E(?!\S)){times}"


def _match_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """The numbers of the rules that match. Each replaces its sentences by its number."""
    marked = F.concat(F.lit(" "), sequence)
    for number, rule in enumerate(rules):
        pattern = "".join(map(_step_pattern, rule.sentences.split()))
        marked = F.regexp_replace(marked, pattern, f" #{number}")
    numbers = F.regexp_extract_all(marked, F.lit(r"#(\d+)")).cast("array<int>")
    return F.when(sequence != "", numbers).otherwise(F.array())


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """For each row ``doc_id``, its ``licenses`` by name, their strictest ``category``, and the
    identifiers of the ``sentences`` that they rest on.

    A notice that names no known licence is reported as ``Unknown``. A text that is null, empty or
    without a notice has no licences and the category ``none``. Every row is scanned by itself, so
    repeated rows and null ids need no care.
    """
    names = F.lit([rule.license for rule in rules])
    strictness = F.lit([CATEGORIES.index(rule.category) for rule in rules])
    matched = F.col("matched")
    strictest = F.coalesce(
        F.array_max(F.transform(matched, lambda i: strictness[i])), F.lit(0)
    )
    return (
        documents.select(
            "doc_id", with_pushdown_barrier(F.lower("text")).alias("lowered")
        )
        .select(
            "doc_id",
            with_pushdown_barrier(_sentence_id_sequence(F.col("lowered"))).alias(
                "sequence"
            ),
        )
        .withColumn(
            "matched", with_pushdown_barrier(_match_rules(F.col("sequence"), rules))
        )
        .select(
            "doc_id",
            F.sort_array(
                F.array_distinct(F.transform(matched, lambda i: names[i]))
            ).alias("licenses"),
            F.lit(list(CATEGORIES))[strictest].alias("category"),
            F.array_remove(F.split("sequence", " "), "").alias("sentences"),
        )
    )
