from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import make_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_prose,
)

#: Documents injected into the corpus, by id. The first three are deliberately corrupted; the rest duplicate document 0.
INJECTED_DOCUMENTS = {
    900: "too short",
    901: make_prose(901, 200).replace(" ", " ### "),
    902: make_prose(902, 200).upper(),
    903: make_prose(0, 200),
    904: make_prose(0, 200).capitalize(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write three sources of 60 documents, one of 420, and all-caps negative examples for the classifier."""
    root = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, make_prose(doc_id, 200), "xx", "abcd"[min(doc_id // 60, 3)])
        for doc_id in range(600)
    ]
    rows += [
        (doc_id, make_prose(doc_id, 200).upper(), "xx", "d")
        for doc_id in range(700, 720)
    ]
    rows += [(doc_id, text, "xx", "a") for doc_id, text in INJECTED_DOCUMENTS.items()]
    make_table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{root}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in range(0, 600, 3)]
    make_table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{root}/labels.parquet"
    )
    return str(root)


def test_packed_sequences_reflect_every_stage(spark, folder):
    packed_pdf = corpus_pipeline.run(spark, folder).toPandas()
    assert set(range(180)) <= set(packed_pdf["doc_id"]) <= set(range(600))
    assert 145 <= (packed_pdf["doc_id"] >= 180).sum() <= 160
    sequence_lengths = packed_pdf.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 1024 and len(sequence_lengths) < len(packed_pdf)
    assert (packed_pdf["ids"].map(len) == 4 * packed_pdf["length"]).all()


def test_failed_job_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs_df, folder):
        calls.append("first")
        return docs_df.where("doc_id < 10")

    def second_stage(spark, docs_df, folder):
        calls.append("second")
        return docs_df.where(
            "doc_id < 5"
            if calls.count("second") > 1
            else "assert_true(doc_id < 5, 'stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline_stages(spark, folder, str(tmp_path))
    for _ in range(2):
        docs_df = corpus_pipeline.run_pipeline_stages(spark, folder, str(tmp_path))
        assert docs_df.columns == ["doc_id", "text", "lang", "source"]
        assert sorted(row.doc_id for row in docs_df.collect()) == list(range(5))
    assert calls == ["first", "second", "second"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, folder, name, stage
):
    docs_df = make_edge_case_documents(spark)
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter() < Counter(filtered_df.collect()) <= Counter(docs_df.collect())


def test_packing_stage_includes_every_edge_case_row(spark, folder):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents(spark), folder
    )
    assert Counter(
        row.doc_id for row in packed_df.where("piece = 0").collect()
    ) == Counter(row[0] for row in make_edge_case_rows())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents(spark, []), folder).isEmpty()
