"""Tests for source mixing: targets against a water-filling reference, and properties of weighted sampling."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    read_sample_column,
    split_words,
)
from tests.support import collect_sorted_rows, get_sample_folder
from tillhouse.frames import create_local_df
from tillhouse.llm import queries, recipe
from tillhouse.llm.mixing import mix_sources, repeat_documents


def run_mix_sources(spark, rows, weights, **options):
    doc_sizes_df = create_local_df(
        spark, rows, "doc_id bigint, source string, size bigint, quality double"
    )
    return mix_sources(
        doc_sizes_df,
        create_local_df(spark, list(weights.items()), "source string, weight double"),
        **options,
    )


def assert_follows_weights(rows, weights):
    sizes, targets = Counter(), {}
    for row in rows:
        sizes[row.source] += row.size
    while uncapped := [source for source in weights if source not in targets]:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: size_per_weight * weights[source] for source in uncapped
        }

    for source, size in sizes.items():
        source_rows, target = [
            row for row in rows if row.source == source
        ], targets.get(source, 0)
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.mark.usefixtures("scattered")
def test_redistributes_excess_of_capped_sources_and_ignores_row_order(spark):
    rng = Random(1)
    sources = (
        ["hot"] * 400 + ["mid"] * 62 + ["tiny"] * 3 + [None] * 100 + ["unweighted"] * 5
    )
    rows = [
        (doc_id, source, rng.randrange(50), rng.choice([None, 0.0, 0.5, 1.0]))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(1000, "wordless", 0, 1.0), (1001, "hot", None, 1.0)]
    weights = {"hot": 1.0, "mid": 2.0, "tiny": 3.0, None: 2.0, "wordless": 5.0}
    mix_df = run_mix_sources(spark, rows, weights)
    assert_follows_weights(mix_df.collect(), weights)
    assert {
        row.copies for row in mix_df.filter("source IN ('mid', 'tiny')").collect()
    } == {3}
    assert collect_sorted_rows(mix_df) == collect_sorted_rows(
        run_mix_sources(spark, rows[::-1], weights)
    )


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [(doc_id, "web", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(40_000)]
    sampled_ids = [
        row.doc_id
        for row in run_mix_sources(spark, rows, {"web": 1.0}, budget=1000)
        .filter("copies = 1")
        .collect()
    ]
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(800, abs=45)


def test_edge_case_rows_are_sized_and_repeated_with_schema_preserved(odd_docs):
    mix_df = recipe.build_standard_mix(odd_docs)
    rows = collect_by_doc_id(mix_df)
    assert {doc_id: row.size for doc_id, row in rows.items()} == {
        doc_id: len(split_words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert_follows_weights(
        rows.values(), {"books": 1, "livres é": 2, "web": 3, None: 1}
    )
    repeated_df = repeat_documents(odd_docs, mix_df)
    assert repeated_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in repeated_df.collect()) == +Counter(
        {doc_id: row.copies for doc_id, row in rows.items()}
    )


def test_empty_input_returns_empty_mix(no_docs):
    assert repeat_documents(no_docs, recipe.build_standard_mix(no_docs)).collect() == []


def test_sample_data_source_weights_cycle_from_one_to_three(spark):
    sources = sorted(set(read_sample_column("documents", "source").values()))
    rows = queries.source_mix(spark, get_sample_folder("sf0.001")).collect()
    assert_follows_weights(
        rows, {source: index % 3 + 1 for index, source in enumerate(sources)}
    )
