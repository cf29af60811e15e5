"""Quality filters with adaptive limits per language and source.

A fixed threshold on word length or symbol rate suits one kind of text and misclassifies others. Instead, each
rule's rate is summarized per language and source in a mergeable quantile sketch. The limits are Tukey's fences
around the sketch's quartiles, and each document is joined with the limits of its group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from loadprism.functions.sql import named_expressions
from loadprism.llm.batches import (
    EncodedWords,
    dictionary_encode_words,
    map_texts,
    splitmix64_mix,
    split_words,
)
from loadprism.llm.corpus import row_key, sanitize_text, exclude_rejected_keys
from loadprism.sources.scratch import prepare_lookup_table, materialize
from loadprism.sources.tables import union_by_name


class Rule(NamedTuple):
    """A quality rule that limits the ratio ``count / per`` of two signal columns."""

    count: str
    per: str
    #: Floor on the interquartile range (IQR), for groups with very little variation.
    min_spread: float
    #: Absolute tolerance on ``count``, so that a single address or formula doesn't get a short text rejected.
    grace: int
    has_lower_limit: bool = False


RULES = (
    Rule("word_chars", "n_words", min_spread=0.5, grace=60, has_lower_limit=True),
    Rule("n_symbols", "n_words", min_spread=0.03, grace=2),
    Rule("n_dup_lines", "n_lines", min_spread=0.1, grace=2),
    Rule("n_repeat_words", "n_words", min_spread=0.06, grace=30),
)

#: Matches documents that are too short or too repetitive, regardless of language and source.
BASE_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_QUALITY_INPUT_COLUMNS = ("text", "lang", "source")

#: Growth factor between sketch buckets, which bounds the relative error of a quantile at 1%.
_BUCKET_GROWTH = 1.02


def _flag_repeated_words(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices = words.text_numbers()
    starts = np.flatnonzero(
        text_indices[: 1 - _WINDOW_WORDS] == text_indices[_WINDOW_WORDS - 1 :]
    )
    key_fields = [
        text_indices[starts],
        *(words.codes[starts + offset] for offset in range(_WINDOW_WORDS)),
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for field in key_fields:
        hashes = splitmix64_mix(hashes + field.astype(np.uint64))
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left = order[hash_matches]
    right = order[hash_matches + 1]
    is_equal = np.all([field[left] == field[right] for field in key_fields], axis=0)
    repeated_starts = starts[np.concatenate((left[is_equal], right[is_equal]))]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(_WINDOW_WORDS):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of non-blank lines and how many of them duplicate an earlier line."""
    raw_lines = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_words(
        raw_lines,
        pc.and_not(
            pc.not_equal(raw_lines.values, ""), pc.ascii_is_space(raw_lines.values)
        ),
    )
    distinct_keys = np.unique(lines.text_numbers() << 32 | lines.codes)
    n_lines = np.diff(lines.bounds)
    return n_lines, n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    n_lines, n_dup_lines = _count_lines(texts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": words.sum_per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": words.sum_per_text(_flag_repeated_words(words)),
    }


def quality_signals(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated 5-gram, including its first occurrence.
    """
    texts = docs.select(
        "doc_id", row_key(*_QUALITY_INPUT_COLUMNS), "lang", "source", sanitize_text()
    )
    return map_texts(texts, _compute_signals, _SIGNALS_SCHEMA)


def build_rate_sketches(signals: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the documents (``n``) in each logarithmic ``bucket``, per ``lang``, ``source`` and ``rule``.

    Implements DDSketch (Masson, Rim and Lee, 2019) with one row per bucket; zero rates go to the null bucket.
    Counts are partially aggregated before the shuffle, so a dominant source causes no skew. Texts without
    words have no rates and are excluded.
    """
    rate_exprs = ", ".join(
        f"{index}, {rule.count} / {rule.per}" for index, rule in enumerate(rules)
    )
    return (
        signals.filter("n_words > 0")
        .selectExpr(
            "lang", "source", f"stack({len(rules)}, {rate_exprs}) AS (rule, rate)"
        )
        .groupBy(
            "lang",
            "source",
            "rule",
            expr(f"int(rint(log({_BUCKET_GROWTH}, rate))) AS bucket"),
        )
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches. The result is identical to sketching all the underlying documents together."""
    return (
        union_by_name(*sketches)
        .groupBy("lang", "source", "rule", "bucket")
        .agg(F.sum("n").alias("n"))
    )


def _estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Merge the sketches per ``scope`` and ``rule``, and return ``q1``, ``q3`` and ``n_docs`` for each."""
    quartiles_expr = (
        f"percentile(coalesce(pow({_BUCKET_GROWTH}, bucket), 0), array(0.25, 0.75), n)"
    )
    merged = sketches.groupBy("scope", "rule").agg(
        *named_expressions(quartiles=quartiles_expr, n_docs="sum(n)")
    )
    return merged.selectExpr(
        "scope", "rule", "quartiles[0] AS q1", "quartiles[1] AS q3", "n_docs"
    )


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return one row per ``lang`` and ``source``, with ``lower_<i>`` and ``upper_<i>`` for the rule at index ``i``.

    The limits lie ``fence`` IQRs beyond the quartiles, so they are robust to outliers, and a group without
    outliers loses no documents. A group with fewer than ``min_docs`` documents falls back to the merged sketch
    of its language, then to that of the corpus. A null language or source is treated as a regular value.
    """
    scopes_expr = "array(array(lang, source), array(lang), array())"
    scoped_sketches = sketches.selectExpr("*", f"explode({scopes_expr}) AS scope")
    eligible_quartiles = _estimate_quartiles(scoped_sketches).filter(
        f"n_docs >= {min_docs} OR size(scope) = 0"
    )
    limit_exprs = {}
    for index, rule in enumerate(rules):
        margin = f"{fence} * greatest(q3 - q1, {rule.min_spread})"
        rule_filter = f"FILTER (WHERE rule = {index})"
        limit_exprs[f"lower_{index}"] = (
            f"max_by(q1 - {margin}, size(scope)) {rule_filter}"
            if rule.has_lower_limit
            else "0D"
        )
        limit_exprs[f"upper_{index}"] = (
            f"max_by(q3 + {margin}, size(scope)) {rule_filter}"
        )
    groups = scoped_sketches.select("lang", "source", "scope").distinct()
    return (
        groups.join(eligible_quartiles, "scope")
        .groupBy("lang", "source")
        .agg(*named_expressions(**limit_exprs))
    )


def apply_limits(
    signals: DataFrame, limits: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (signals outside their group's limits) and ``kept`` (passes both checks).

    Groups missing from ``limits``, as can happen with stored limits, are checked against the base rules only.
    """
    group_key = struct("lang", "source").alias("group")
    limits_lookup = prepare_lookup_table(
        limits.select(group_key, *limits.drop("lang", "source").columns),
        "quality-limits",
    )
    outlier_exprs = ", ".join(
        f"IF({rule.count} NOT BETWEEN lower_{index} * {rule.per} - {rule.grace}"
        f" AND upper_{index} * {rule.per} + {rule.grace}, '{rule.count}', NULL)"
        for index, rule in enumerate(rules)
    )
    return (
        signals.select("*", group_key)
        .join(limits_lookup, "group", "left")
        .select(
            *signals.columns,
            *named_expressions(
                base_failed=BASE_FAILED_SQL,
                outliers=f"array_compact(array({outlier_exprs}))",
            ),
        )
        .selectExpr("*", "NOT base_failed AND size(outliers) = 0 AS kept")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return quality signals and a pass/fail result for every row, using limits fitted on all of ``docs``.

    Texts are read once and never shuffled. An empty text has zero counts and fails the base rules.
    """
    signals = materialize(quality_signals(docs), "quality-signals")
    return apply_limits(
        signals,
        compute_adaptive_limits(
            build_rate_sketches(signals, rules), rules, fence, min_docs
        ),
        rules,
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected in ``quality_results``, preserving all columns."""
    return exclude_rejected_keys(
        docs, row_key(*_QUALITY_INPUT_COLUMNS), quality_results.filter("NOT kept")
    )
