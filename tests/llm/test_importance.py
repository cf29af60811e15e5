from __future__ import annotations

import math

import numpy as np
import pytest

from loadprism.llm import importance, queries
from tests.builders import sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_prose,
)

# Deliberate text corruptions: all caps with exclamation marks, inserted symbols, and repeated words.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:15] for _ in range(10)),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark,
        [
            (
                make_prose(n, 150)
                if n < 150
                else TEXT_CORRUPTIONS[n % 3](make_prose(n, 150))
            )
            for n in range(195)
        ],
    )


@pytest.fixture(scope="module")
def log_ratios(corpus):
    return importance.fit_log_ratios(corpus, corpus.where("doc_id < 50"))


def test_ngram_counts_cover_all_words_regardless_of_partitioning(corpus):
    counts = importance.ngram_counts(corpus, 1024)
    assert counts.sum() == 4 * sum(len(row.text.split()) for row in corpus.collect())
    assert (counts == importance.ngram_counts(corpus.repartition(7), 1024)).all()


def test_importance_weight_equals_log_likelihood_ratio(spark, log_ratios):
    for n_words, scale in ((100, 1), (512, 4)):
        doc_df = make_documents(spark, [make_prose(500, n_words)])
        expected = importance.ngram_counts(doc_df, len(log_ratios)) @ log_ratios / scale
        assert importance.importance_weights(
            doc_df, log_ratios
        ).first().log_weight == pytest.approx(expected, abs=1e-3)


def test_filtering_keeps_unlabelled_clean_text_and_drops_corrupted_text(
    corpus, log_ratios
):
    filtered_df = importance.filter_sampled_docs(
        corpus, importance.resample(corpus, log_ratios)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(150))


def test_gumbel_top_k_samples_exactly_k_in_proportion_to_weights(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS row_key", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    ranked_pdf = (
        importance.gumbel_top_k(weights_df, 1000).toPandas().sort_values("rank")
    )
    assert (
        ranked_pdf["rank"].tolist() == list(range(1, 40_001))
        and ranked_pdf["priority"].is_monotonic_decreasing
    )
    assert ranked_pdf["kept"].sum() == 1000
    assert (ranked_pdf["row_key"][ranked_pdf["kept"]] % 2).mean() == pytest.approx(
        0.75, abs=0.04
    )


def test_handles_edge_case_rows(spark, log_ratios):
    docs_df = make_edge_case_documents(spark)
    resampled_df = importance.resample(
        docs_df, log_ratios, k=len(make_edge_case_rows()) + 5
    )
    rows = resampled_df.collect()
    assert sorted(row.rank for row in rows) == list(
        range(1, len(make_edge_case_rows()) + 1)
    )
    assert [row.log_weight for row in rows if row.doc_id in (0, 1, 2)] == [0.0] * 3
    assert sorted_rows(
        importance.filter_sampled_docs(docs_df, resampled_df)
    ) == sorted_rows(docs_df)


def test_handles_empty_input(spark, corpus):
    empty_df = make_documents(spark, [])
    assert not importance.fit_log_ratios(corpus, empty_df).any()
    assert importance.resample(empty_df, np.zeros(8)).isEmpty()


def test_query_agrees_with_quality_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled_df = queries.resampled_documents(spark, data_dir).join(labels_df, "doc_id")
    keep_rates = labelled_df.toPandas().groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
