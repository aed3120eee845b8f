"""Tests for the suffix automaton against brute-force search, and substring deduplication against an n-gram set."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assert_query_matches_its_sql,
    collect_by_doc_id,
    generate_text,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def assert_removal_matches_reference(result_df, texts, min_words):
    rows = collect_by_doc_id(result_df)
    seen_ngrams = set()
    assert rows.keys() == texts.keys()
    for doc_id, row in sorted(rows.items()):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - min_words + 1):
            ngram = " ".join(words[start : start + min_words])
            removed_positions.update(
                range(start, start + min_words) if ngram in seen_ngrams else ()
            )
            seen_ngrams.add(ngram)
        assert {
            position for span in row.spans for position in range(*span)
        } == removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=15), min_size=1, max_size=4))
def test_matching_statistics_return_longest_previously_seen_suffix_lengths(passages):
    automaton = SuffixAutomaton()
    for index, passage in enumerate(passages):
        automaton.add(passage, 100 * index)
    for index, passage in enumerate(passages):
        expected = [
            max(
                n
                for n in range(end + 1)
                if passage[end - n : end]
                in "|".join([*passages[:index], passage[: end - 1]])
            )
            for end in range(1, len(passage) + 1)
        ]
        assert list(automaton.matching_statistics(passage, 100 * index)) == expected


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("length", [1, 6, 20])
def test_finds_all_duplicate_substrings_across_small_shards_and_blocks(spark, length):
    rng = Random(length)
    passages = [generate_text(seed, 700).split() for seed in range(3)]

    def generate_segment():
        start = rng.randrange(100)
        excerpt = rng.choice(passages)[
            start : start + rng.choice([length - 1, length, length + 1, 50, 600])
        ]
        return rng.choice(
            [excerpt, excerpt, ["la"] * rng.randrange(45), rng.choices("ab", k=30)]
        )

    texts = {
        doc_id: rng.choice([" ", "\n", " \t"]).join(
            [
                *generate_segment(),
                f"own{doc_id}",
                *generate_segment(),
                *generate_segment(),
            ]
        )
        for doc_id in rng.sample(range(-50, 50), 60)
    }
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, texts.items()),
        min_words=length,
        shard_passages=5,
        block_passages=10,
    )
    assert_removal_matches_reference(result_df, texts, length)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_by_doc_id(
        remove_duplicate_substrings(
            create_documents_df(
                spark, enumerate(["a b c", " x\n\na\tb  c y\nz a b c\n"])
            ),
            min_words=3,
        )
    )
    assert (rows[0].text, rows[1].text) == ("a b c", " x\n\ny\nz ")


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_removal_matches_reference(
        remove_duplicate_substrings(odd_docs), EDGE_CASE_TEXTS, 20
    )
    assert remove_duplicate_substrings(no_docs).collect() == []


def test_query_matches_reference_sql(spark):
    assert_query_matches_its_sql(spark, queries.substring_dedup)
