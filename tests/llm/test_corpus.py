"""Tests for document preparation, checkpoint cleanup, text batching and vectorised word hashing."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, list_scratch_tables
from tillhouse.llm.corpus import (
    checkpoint,
    prepare_documents,
    deduplicate_by_doc_id,
    checkpoint_with_cleanup,
    iter_text_batches,
)
from tillhouse.llm.words import WordBatch, compute_ngram_hashes


def test_prepare_documents_deduplicates_by_id_and_drops_null_ids(odd_docs, no_docs):
    assert dict(prepare_documents(odd_docs).collect()) == EDGE_CASE_TEXTS
    assert prepare_documents(odd_docs).count() == len(EDGE_CASE_TEXTS)
    assert deduplicate_by_doc_id(odd_docs).dtypes == odd_docs.dtypes
    assert prepare_documents(no_docs, "a.b").columns == ["doc_id", "text", "a.b"]


def test_cleanup_keeps_only_result_and_preexisting_checkpoints(spark):
    input_df = checkpoint(spark.range(5))
    tables_before = list_scratch_tables(spark)
    result_df = checkpoint_with_cleanup(
        spark, lambda: checkpoint(input_df.filter("id > 1")).filter("id < 4")
    )
    tables_after = list_scratch_tables(spark)
    assert sorted(row.id for row in result_df.collect()) == [2, 3]
    assert tables_before < tables_after and len(tables_after - tables_before) == 1

    def fail_after_checkpoint():
        checkpoint(input_df)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        checkpoint_with_cleanup(spark, fail_after_checkpoint)
    assert list_scratch_tables(spark) == tables_after


def test_text_batches_yield_every_row_once_in_order():
    texts = pa.array(["x" * 30, None, "é", "y" * 9, "", "z" * 9])
    batches = list(iter_text_batches(texts, pa.array(range(6)), size=10))
    assert len(batches) > 2
    assert [row for batch in batches for row in zip(*batch)] == [
        ((text or "").encode(), index) for index, text in enumerate(texts.to_pylist())
    ]
    assert list(iter_text_batches(texts[:0])) == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaab\0é \t\n\x0b\x1c\xa0", max_size=60), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [text.encode().split() for text in texts]
    batch = WordBatch([text.encode() for text in texts])
    assert batch.counts.tolist() == [len(words) for words in words_per_text]
    pairs = set(
        zip(
            (word for words in words_per_text for word in words),
            batch.hashes().tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_ngram_hash_depends_on_word_order():
    ngram_hashes = compute_ngram_hashes(WordBatch([b"a b a b c"]).hashes(), 2)
    assert ngram_hashes[0] == ngram_hashes[2] and len(np.unique(ngram_hashes)) == 3
    assert len(compute_ngram_hashes(ngram_hashes, 9)) == 0
