from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadprism.llm import queries, token_counts
from loadprism.llm.corpus import read_tokenizer
from tests.builders import sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_executed_plan,
)

MODEL = queries.COUNTING_TOKENIZER
FRAGMENTS = [
    " ",
    " " * 9,
    "▁",
    "\n",
    "\r",
    "the",
    "ing",
    "ation",
    "a",
    "aaaa",
    "-",
    "=====",
    ".",
    "1",
    "é",
    "漢",
    "<s>",
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_tokenizer(MODEL))


@pytest.fixture(scope="module")
def counter():
    return token_counts._PrefixCounter(read_tokenizer(MODEL))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_match_encoding_each_prefix(processor, counter, texts):
    actual = [
        counts
        for batch in counter.tables([pa.array(texts), pa.array(texts)[-1:]])
        for counts in batch.to_pylist()
    ]
    assert actual == [
        [len(processor.encode(text[:end])) for end in range(len(text) + 1)]
        for text in texts + texts[-1:]
    ]


def test_truncates_to_any_budget_from_stored_non_monotonic_counts(
    spark, processor, tmp_path
):
    text = "Internationalization is extraordinarily straightforward 🙂."
    counts = [len(processor.encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    token_counts.prefix_token_counts(
        make_documents(spark, [text]), MODEL
    ).write.parquet(str(tmp_path / "tables"))
    truncated_df = spark.read.parquet(str(tmp_path / "tables")).select(
        [token_counts.truncate_to_budget(budget) for budget in range(15)]
    )
    max_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(15)
    ]
    assert list(truncated_df.first()) == [text[:end] for end in max_lengths]


def test_edge_case_rows(spark, processor):
    prefix_counts_df = token_counts.prefix_token_counts(
        make_edge_case_documents(spark), MODEL
    )
    actual_df = prefix_counts_df.select(
        "doc_id", token_counts.total_tokens(), token_counts.max_prefix_length(10**6)
    )
    expected = [
        (doc_id, len(processor.encode(text or "")), len(text or ""))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_empty_input(spark):
    assert token_counts.prefix_token_counts(make_documents(spark, []), MODEL).isEmpty()


def test_query_matches_sentencepiece_and_has_no_shuffle(spark, data_dir, processor):
    counts_df = queries.document_token_counts(spark, data_dir)
    expected = []
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        n_tokens = len(processor.encode(row.text))
        expected.append(
            (
                row.doc_id,
                len(row.text.encode()),
                n_tokens,
                n_tokens > queries.TOKEN_LIMIT,
            )
        )
    assert sorted_rows(counts_df.drop("chars_within_limit")) == sorted_rows(expected)
    assert "Exchange" not in get_executed_plan(counts_df)
