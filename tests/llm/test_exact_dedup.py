"""Tests for sort-based exact deduplication against a dict-based reference implementation."""

from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assert_query_matches_its_sql,
    collect_by_doc_id,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    fold_case_and_spaces,
)


def reference_exact_duplicates(texts, select_id):
    ids_by_text = {
        text: [other_id for other_id in texts if texts[other_id] == text]
        for text in texts.values()
    }
    return sorted(
        (
            doc_id,
            select_id(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == select_id(ids_by_text[text]),
            sha256(text.encode()).digest(),
        )
        for doc_id, text in texts.items()
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_range_partitions(spark, keep, best):
    rng = Random(2)
    texts = {
        doc_id: f"a start that all texts share {rng.choice([0, rng.randrange(40)])}"
        for doc_id in range(200)
    }
    assert collect_sorted_rows(
        exact_duplicates(create_documents_df(spark, texts.items()), keep=keep)
    ) == reference_exact_duplicates(texts, best)


def test_normalises_texts_before_comparing(spark):
    docs = create_documents_df(
        spark, enumerate([" Été\xa0 DEUX\n", "été deux", "étédeux"])
    )
    groups_df = exact_duplicates(docs, normalise=fold_case_and_spaces)
    assert collect_sorted_rows(groups_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    with pytest.raises(ValueError, match="smallest"):
        exact_duplicates(docs, keep="first")


def test_treats_null_as_empty_and_compares_long_texts_in_full(odd_docs, no_docs):
    assert collect_sorted_rows(
        exact_duplicates(odd_docs)
    ) == reference_exact_duplicates(EDGE_CASE_TEXTS, min)
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_by_doc_id(deduplicated_df).keys() == EDGE_CASE_TEXTS.keys() - {2, 6}
    assert exact_duplicates(no_docs).collect() == []


def test_query_matches_reference_sql(spark):
    assert_query_matches_its_sql(spark, queries.exact_dedup)
