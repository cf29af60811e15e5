"""Tests for toxicity scoring. The insults and threats below are synthetic test data and target no one."""

from __future__ import annotations

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadprism.llm import clause_grammar as grammar
from loadprism.llm import queries, toxicity
from tests.builders import make_table, sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_prose,
)

LABELS_SCHEMA = "doc_id long, label int"
SUBGRAMMARS = [
    grammar.build_negation_transducer(),
    grammar.build_threat_transducer(),
    grammar.build_insult_transducer(),
    grammar.build_target_transducer(),
    grammar.build_reported_speech_transducer(),
]
COMPOSED_GRAMMAR = grammar.build_abuse_grammar()

EXPECTED_TOXICITY = {
    "You are an idiot.": True,
    "What a stupid moron!": True,
    "I will really hurt you.": True,
    "You aren't stupid, you're a jerk.": True,
    'He said "hello". You idiot!': True,
    "You are not an idiot.": False,
    "You aren’t a loser.": False,
    "I will never hurt you.": False,
    "This will hurt a little.": False,
    "They beat you at chess.": False,
    "The witness said, you idiot.": False,
    'The phrase "you idiot" is rude.': False,
    "A stupid mistake.": False,
    "The idiom is scummy.": False,
}


@given(st.lists(st.sampled_from(grammar.SYMBOLS), max_size=30))
def test_composed_transducer_matches_applying_subgrammars_sequentially(symbols):
    output, weight = symbols, 1.0
    for subgrammar in SUBGRAMMARS:
        arcs = list(grammar.transduce(subgrammar, output))
        output = [arc.output for arc in arcs]
        weight = weight * math.prod(arc.weight for arc in arcs)
    arcs = list(grammar.transduce(COMPOSED_GRAMMAR, symbols))
    assert [arc.output for arc in arcs] == output and math.prod(
        arc.weight for arc in arcs
    ) == pytest.approx(weight)


def test_score_depends_on_clause_context_not_keywords(spark):
    scores = (
        toxicity.score_toxicity(make_documents(spark, EXPECTED_TOXICITY))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(EXPECTED_TOXICITY, (row.score >= 0.5 for row in scores)))
        == EXPECTED_TOXICITY
    )


def test_clause_offsets_are_correct_at_end_of_long_text(spark):
    text = make_prose(0, 50_000) + ". İyi, you idiot, goodbye"
    (clause,) = toxicity.score_toxicity(make_documents(spark, [text])).first().clauses
    assert text[clause.start : clause.end] == " you idiot" and clause.weight == 4 * 2.5


def test_learns_toxic_stems_without_overfitting_to_duplicated_text(spark):
    def make_toxic_text(seed: int) -> str:
        return f"{make_prose(seed, 40)} zorg{'abcdefg'[seed % 7]} blarf zorgx {make_prose(-seed, 40)}"

    texts = [
        *map(make_toxic_text, range(30)),
        *[make_toxic_text(1) + " teapot garden"] * 8,
        *(make_prose(seed, 80) for seed in range(100, 300)),
    ]
    labels_df = make_table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 38)) for doc_id in range(len(texts))],
    )
    model = toxicity.fit_toxicity(make_documents(spark, texts), labels_df)
    unseen_docs = make_documents(
        spark,
        [
            f"zorgi {make_prose(500, 80)} zorgu",
            f"teapot garden {make_prose(500, 80)}",
            make_prose(501, 80),
        ],
    )
    assert [
        row.score >= 0.5
        for row in toxicity.score_toxicity(unseen_docs, model).collect()
    ] == [True, False, False]


def test_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels_df = make_table(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (1, None), (None, 1), (100, 0), (100, 0), (3, 1), (999, 1)],
    )
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels_df)
    ).collect()
    assert sorted_rows(row[:1] for row in scores) == sorted_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 < row.score < 0.5 and row.clauses == [] for row in scores)


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        toxicity.fit_toxicity(docs, make_table(spark, LABELS_SCHEMA, []))
        == toxicity.ToxicityModel()
    )
    assert toxicity.score_toxicity(docs).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    scored_pdf = (
        queries.toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rate = scored_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.93 and positive_rate[0] < 0.01
    # Corrupted documents can be labeled toxic after losing their insults, so require higher accuracy on clean text.
    clean_pdf = scored_pdf[scored_pdf["quality"] == 1]
    assert (clean_pdf["predicted"] == clean_pdf["toxic"]).mean() > 0.995


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores = (
        sorted_rows(queries.toxicity_scores(spark, input_dir))
        for input_dir in (data_dir, str(tmp_path))
    )
    assert next(scores) == next(scores)
