"""Tests for content-defined chunking against a bytewise rolling hash, and for containment of edited texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows
from tillhouse.frames import create_local_df
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    compare_texts,
    containment_in_corpus,
    fingerprint_documents,
    split_chunks,
)


def reference_chunks(text, target_size):
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(text, start=1):
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 65536
        length = end - start
        threshold = (
            65536 // target_size // 2
            if length <= target_size
            else 65536 // target_size * 2
        )
        if (
            length >= target_size // 4
            and rolling_hash < threshold
            or length == 4 * target_size
            or end == len(text)
        ):
            chunks = [*chunks, text[start:end]]
            start = end
            rolling_hash = 0
    return chunks


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.binary(max_size=300), max_size=4), st.sampled_from([64, 256]))
def test_chunks_match_rolling_hash_reference(texts, target_size):
    texts = [*texts, generate_text(len(texts), 600).encode(), b"a" * 2000]
    assert list(split_chunks(texts, target_size)) == [
        reference_chunks(text, target_size) for text in texts
    ]


def test_containment_is_robust_to_shifts_and_tracks_overlap_fraction(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    cases = [
        (text, text, 1),
        (text, f"é{text}", 1),
        (text, other_text[:999] + text + other_text, 1),
        (text + other_text, text, 0.5),
        (text, text[9000:] + text[:9000], 1),
        (text, other_text, 0),
        (text, None, 0),
        ("", text, 0),
        (None, "", 1),
    ]
    cases_df = create_local_df(
        spark, cases, "text string, other string, fingerprint double"
    )
    for row in compare_texts(
        cases_df.selectExpr("*", "fingerprint AS share"), ["other"]
    ).collect():
        assert row.other_containment == pytest.approx(row.share, abs=0.03)
        assert (row.fingerprint == row.other_fingerprint) == (
            (row.text or "") == (row.other or "")
        )
    with pytest.raises(ValueError, match="chunk_bytes"):
        compare_texts(cases_df, ["other"], chunk_bytes=100)


def test_corpus_containment_combines_matches_from_multiple_documents(spark):
    parts = [generate_text(seed, 2000) for seed in range(4)]
    corpus_df = fingerprint_documents(
        create_documents_df(spark, enumerate([parts[0], parts[1], parts[1]]))
    )
    texts = [parts[1] + parts[0], parts[0] + parts[2], parts[3], None]
    probes_df = fingerprint_documents(create_documents_df(spark, enumerate(texts)))
    actual = [
        containment
        for _, containment in collect_sorted_rows(
            containment_in_corpus(probes_df, corpus_df)
        )
    ]
    assert actual == pytest.approx([1, 0.5, 0, 0], abs=0.03)


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(odd_docs, no_docs):
    actual = dict(fingerprint_documents(odd_docs).collect())
    assert actual.keys() == EDGE_CASE_TEXTS.keys() and actual[1] == ""
    assert (
        len({(EDGE_CASE_TEXTS[doc_id], actual[doc_id]) for doc_id in actual})
        == len(set(actual.values()))
        == len(set(EDGE_CASE_TEXTS.values()))
    )
    assert fingerprint_documents(no_docs).collect() == []
