"""End-to-end tests for the five-stage pipeline, using edge-case rows with injected toxic words and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_toxic_corpus,
    create_labels_df,
    generate_text,
    list_scratch_tables,
)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(rows, labels):
        create_documents_df(spark, rows).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        create_labels_df(spark, labels).withColumnRenamed(
            "label", "toxic"
        ).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    texts, labels = generate_toxic_corpus(range(100, 400))
    duplicate_rows = [
        (500, generate_text(1, 300)),
        (501, generate_text(1, 300)),
        (502, generate_text(1, 295)),
    ]
    sf_dir = folder_of(
        [*EDGE_CASE_ROWS, *texts.items(), *duplicate_rows], labels.items()
    )
    docs, id_counts = spark.read.parquet(f"{sf_dir}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        docs = spark.read.parquet(f"{sf_dir}/{name}")
        id_counts[name] = Counter(
            row.doc_id
            for row in docs.filter(
                "piece = 0" if name == "packing" else "true"
            ).collect()
        )

    assert id_counts["toxicity"] == Counter(
        [
            *EDGE_CASE_TEXTS,
            *(doc_id for doc_id, is_toxic in labels.items() if not is_toxic),
            500,
            501,
            502,
        ]
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([2, 6, 501])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter(
        [502, 2**63 - 1]
    )
    assert (
        id_counts["source_mix"].keys() <= id_counts["near_dedup"].keys()
        and id_counts["source_mix"][500] == 3
    )
    assert id_counts["packing"] == id_counts["source_mix"]


def test_only_input_checkpoint_exists_when_stage_starts(spark, folder_of, monkeypatch):
    tables_before = list_scratch_tables(spark)
    checkpoint_counts = []

    def drop_one(spark, docs, sf_dir):
        checkpoint_counts.append(len(list_scratch_tables(spark) - tables_before))
        return docs.filter(f"doc_id <> {len(checkpoint_counts)}")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_one", drop_one)] * 4)
    input_dir = folder_of([(doc_id, "text") for doc_id in range(6)], [])
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, input_dir).collect()
    ) == [0, 5]
    assert (
        checkpoint_counts == [0, 1, 1, 1]
        and len(list_scratch_tables(spark) - tables_before) == 1
    )
    assert spark.read.parquet(f"{input_dir}/documents.parquet").count() == 6


def test_empty_input_returns_no_sequences(spark, folder_of):
    packed_df = corpus_pipeline.run(spark, folder_of([], []))
    assert (packed_df.columns[-2:], packed_df.collect()) == (
        ["sequence_id", "offset"],
        [],
    )
