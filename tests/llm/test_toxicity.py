"""Tests for the noisy-OR toxicity classifier on synthetic text and held-out sample documents."""

import numpy as np
import pytest

from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_toxic_corpus,
    create_labels_df,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, get_sample_folder
from tillhouse.llm import queries, recipe
from tillhouse.llm.labels import held_out, stratified_sample
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_toxic_corpus(range(100, 500))
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (5, 0),
        (5, 0),
        (8, 0),
        (77, 1),
    ]
    docs_df = create_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS])
    return fit_toxicity(
        docs_df, create_labels_df(spark, [*labels.items(), *edge_case_labels])
    )


def test_learns_toxic_sentences_from_document_labels(spark, model):
    texts, labels = generate_toxic_corpus(range(1000, 1100))
    texts[1100], labels[1100] = (
        f"İ🙂 été… w1 w2.\n«{TOXIC_WORDS[2].upper()}» w3 w4! w5",
        1,
    )
    scored = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, texts.items()), model)
    )
    assert {doc_id: int(row.score >= 0.5) for doc_id, row in scored.items()} == labels
    for doc_id, row in scored.items():
        flagged_sentences = [
            texts[doc_id][span.start : span.end].lower() for span in row.offending
        ]
        assert all(
            any(word in sentence for word in TOXIC_WORDS)
            for sentence in flagged_sentences
        )
        assert sum(map(" ".join(flagged_sentences).count, TOXIC_WORDS)) == sum(
            map(texts[doc_id].lower().count, TOXIC_WORDS)
        )
    assert [texts[1100][span.start : span.end] for span in scored[1100].offending] == [
        "DÜMMLING» w3 w4"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    low_confidence_model = model._replace(weights=model.weights * 0.7)
    texts = [*TOXIC_WORDS, "w1 w2", "\n".join([*TOXIC_WORDS, "w1 w2"])]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts)), low_confidence_model
    )
    *sentence_scores, document_score = [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ]
    assert document_score == pytest.approx(
        1 - np.prod([1 - score for score in sentence_scores])
    )
    assert max(sentence_scores) < document_score < 1


def test_scores_edge_cases_and_does_not_truncate_long_text(
    spark, model, odd_docs, no_docs
):
    scored = collect_by_doc_id(score_toxicity(odd_docs, model))
    assert scored.keys() == EDGE_CASE_TEXTS.keys()
    assert [scored[doc_id].score for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert score_toxicity(no_docs, model).collect() == []

    filtered_df = drop_toxic(
        odd_docs.union(
            create_documents_df(
                spark, [(50, f"{generate_text(1, 100_000)} {TOXIC_WORDS[0]}")]
            )
        ),
        model,
    )
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_by_doc_id(filtered_df).keys() == EDGE_CASE_TEXTS.keys()


def test_untrained_model_drops_no_documents(spark, no_docs):
    untrained_model = fit_toxicity(no_docs, create_labels_df(spark, []))
    assert drop_toxic(
        create_documents_df(spark, enumerate(TOXIC_WORDS)), untrained_model
    ).count() == len(TOXIC_WORDS)


def test_stratified_sample_keeps_minority_class_and_reweights_majority_class(spark):
    labels_df = create_labels_df(
        spark, ((doc_id, int(doc_id < 20)) for doc_id in range(600))
    )
    sample_df = stratified_sample(spark.range(520).toDF("doc_id"), labels_df, 50)
    assert collect_sorted_rows(sample_df.groupBy("label", "weight").count()) == [
        (0, 10.0, 50),
        (1, 1.0, 20),
    ]


def test_classifies_held_out_documents_accurately_without_label_leakage(spark):
    folder = get_sample_folder("sf0.1")
    true_labels = read_sample_column("labels", "toxic", "sf0.1")
    assert (
        recipe.read_training_labels(spark, folder, "toxic").filter(held_out()).isEmpty()
    )
    held_out_rows = [
        row
        for row in queries.toxicity(spark, folder).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted for row in held_out_rows if true_labels[row.doc_id]])
        >= 0.9
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not true_labels[row.doc_id]])
        <= 0.01
    )
