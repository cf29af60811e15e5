from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadprism.llm import quality_rules, queries
from tests.builders import make_table, sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_prose,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "b ", "é#", "\n", "\t", " "]), max_size=40
        ).map("".join)
    )
)
def test_signals_match_reference_implementation(texts):
    actual = pa.table(
        quality_rules._compute_signals(pa.array(["sliced off", *texts, ""])[1:])
    ).select(SIGNALS)
    assert list(zip(*actual.to_pydict().values())) == [
        reference_signals(text) for text in [*texts, ""]
    ]


def test_outlier_limits_adapt_to_language_and_source(spark):
    def make_code(seed: int) -> str:
        return make_prose(seed, 120).replace(" ", " && ")

    text_factories = {
        ("xx", "web"): lambda seed: make_prose(seed, 120),
        ("xx", "code"): make_code,
    }
    text_factories["yy", "web"] = lambda seed: make_prose(seed, 120, max_syllables=12)
    rows = [
        (0, make_text(seed), *group)
        for group, make_text in text_factories.items()
        for seed in range(60)
    ]
    rows += [(1, make_code(99), "xx", "web"), (2, make_code(99), "xx", "code")]
    long_words = make_prose(99, 120, max_syllables=12)
    rows += [(3, long_words, "xx", "web"), (4, long_words, "yy", "web")]
    # A source with only two documents falls back to the language-level limits.
    rows += [(5, long_words, "yy", "rare"), (6, make_prose(99, 120), "yy", "rare")]
    quality_df = quality_rules.evaluate_quality(
        make_table(spark, DOCUMENTS_SCHEMA, rows)
    )
    rejected = sorted_rows(
        quality_df.where("NOT kept").select("doc_id", "base_failed", "outliers")
    )
    assert rejected == [
        (1, False, ["n_symbols"]),
        (3, False, ["word_chars"]),
        (6, False, ["word_chars"]),
    ]


def test_sketches_merge_losslessly_and_approximate_quartiles(spark):
    signals_df = quality_rules.quality_signals(
        make_documents(
            spark, [make_prose(seed, 50, 1 + seed % 9) for seed in range(101)]
        )
    )
    partial_sketches = [
        quality_rules.build_rate_sketches(signals_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged_df = quality_rules.merge_sketches(*partial_sketches)
    assert sorted_rows(merged_df) == sorted_rows(
        quality_rules.build_rate_sketches(signals_df)
    )
    limits = quality_rules.compute_adaptive_limits(merged_df, fence=0).first()
    rates = [row.word_chars / row.n_words for row in signals_df.collect()]
    assert [limits.lower_0, limits.upper_0] == pytest.approx(
        np.quantile(rates, [0.25, 0.75]), rel=0.011
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    quality_df = quality_rules.evaluate_quality(docs_df)
    expected = [(row[0], *reference_signals(row[1])) for row in make_edge_case_rows()]
    expected_kept = [
        n_words >= 10 and 5 * n_repeats <= n_words and not n_symbols
        for _, n_words, _, n_symbols, _, n_repeats in expected
    ]
    actual_df = quality_df.select("doc_id", *SIGNALS, "kept")
    assert sorted_rows(actual_df) == sorted_rows(
        (*row, kept) for row, kept in zip(expected, expected_kept)
    )
    filtered_df = quality_rules.drop_rejected(docs_df, quality_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(row[:4] for row in filtered_df.collect()) == sorted_rows(
        row for row, kept in zip(make_edge_case_rows(), expected_kept) if kept
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert [
        row.kept
        for row in quality_rules.evaluate_quality(
            make_documents(spark, texts)
        ).collect()
    ] == [False] * len(texts)


def test_query_matches_reference_sql_and_quality_labels(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.QUALITY_SIGNALS_SQL).fetchall()
    assert sorted_rows(quality_df.drop("kept", "outliers")) == sorted_rows(expected)
    labelled_df = quality_df.where("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = labelled_df.toPandas().groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.2
