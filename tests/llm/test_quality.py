"""Tests for co-training, using synthetic pages where each view initially detects only part of the low-quality data."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    create_labels_df,
    read_sample_column,
)
from tests.support import get_sample_folder
from tillhouse.llm import queries
from tillhouse.llm.quality import score_quality


def make_document_row(doc_id, alphabet, source):
    rng = Random(doc_id)
    return (
        doc_id,
        " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(40)),
        source,
    )


def test_each_view_learns_from_pseudo_labels_of_other_view(spark):
    doc_types = [
        ("abcdefgh", "press"),
        ("#$%&*+@", "farm"),
        ("ABCDEFGH", "farm"),
        ("#$%&*+@", "mill"),
    ]
    docs = create_documents_df(
        spark,
        [make_document_row(doc_id, *doc_types[doc_id // 100]) for doc_id in range(400)],
    )
    labels_df = create_labels_df(
        spark, ((doc_id, int(doc_id < 100)) for doc_id in range(200))
    )
    baseline, co_trained = (
        collect_by_doc_id(
            score_quality(docs, labels_df, metadata=["source"], exchanges=n, growth=0.5)
        )
        for n in (0, 2)
    )

    uppercase_doc_id, unseen_source_doc_id = 250, 350
    assert (
        co_trained[uppercase_doc_id].content_score
        < 0.1
        < baseline[uppercase_doc_id].content_score
    )
    assert (
        co_trained[unseen_source_doc_id].page_score
        < 0.1
        < baseline[unseen_source_doc_id].page_score
    )
    assert all(
        (row.score >= 0.5) == (doc_id < 100) for doc_id, row in co_trained.items()
    )
    assert {
        doc_id // 100 for doc_id, row in co_trained.items() if row.pseudo_labelled
    } == {2, 3}


@pytest.mark.parametrize(
    "labels",
    [[(1, 0), (2, 0), (5, 1), (5, 1), (7, 1), (4, None), (None, 0)], [(5, 1)], []],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, odd_docs, labels):
    metadata = ["source", "n_chars", "content"]
    rows = collect_by_doc_id(
        score_quality(
            odd_docs, create_labels_df(spark, labels), metadata=metadata, exchanges=1
        )
    )
    assert rows.keys() == EDGE_CASE_TEXTS.keys()
    assert all(
        0 <= score <= 1 if labels else score == 0.5
        for row in rows.values()
        for score in row[1:4]
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert score_quality(no_docs, create_labels_df(spark, [(1, 1)])).collect() == []


def test_held_out_accuracy_is_high_and_each_view_is_calibrated(spark):
    true_labels = read_sample_column("labels", "quality", "sf0.1")
    scored_rows = queries.quality_scores(spark, get_sample_folder("sf0.1")).collect()
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.98
    )
    for score_column in ("score", "content_score", "page_score"):
        assert np.mean(
            [row[score_column] - true_labels[row.doc_id] for row in held_out_rows]
        ) == pytest.approx(0, abs=0.02)
