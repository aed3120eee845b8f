"""Tests for near-deduplication: signatures against textbook SuperMinHash, clusters against an all-pairs comparison."""

from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, get_sample_folder
from tillhouse.frames import create_local_df
from tillhouse.llm import near_dedup, queries
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillhouse.llm.superminhash import draw_swaps_and_values, compute_signatures
from tillhouse.llm.union_find import union_find


def reference_near_duplicates(texts, shingle_words):
    words_by_id = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            b" ".join(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_early_termination_matches_full_permutation_signature():
    rng, num_slots = np.random.default_rng(1), 16
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 7, 40, 300)]
    for elements, signature in zip(sets, compute_signatures(sets, num_slots)):
        expected = [num_slots << 32] * num_slots
        for element in elements[:, None]:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                swap_index, hash_value = (
                    int(value[0])
                    for value in draw_swaps_and_values(element, rank, num_slots)
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], hash_value
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (1500, 60), np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :45]), 128)
        == compute_signatures(list(unions[:, 15:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.usefixtures("scattered")
def test_union_find_connects_chain_and_star_graphs_across_batches(spark):
    chain = Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 440)),
        (2, 1),
        (1, 2),
        (9, 9),
    ]
    Random(4).shuffle(edges)
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(401, 440), 500], 400)
        | {2: 1}
    )
    assert collect_sorted_rows(
        union_find(create_local_df(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected.items())


@pytest.mark.parametrize("small_bucket", [1, 8])
def test_finds_all_near_duplicates_in_clusters_chains_and_boilerplate(
    spark, small_bucket
):
    rng = Random(5)
    boilerplate = generate_text("boilerplate", 100)
    texts = [
        apply_random_edits(generate_text("family", 120), rng, n % 5) for n in range(60)
    ]
    texts += [f"{boilerplate} {generate_text(n, 8 + n)}" for n in range(40)]
    texts += [
        generate_text("exact", 103),
        generate_text("exact", 83),
        generate_text("short", 103),
        generate_text("short", 82),
        "A b",
        "a\nB",
        "É",
        "é",
    ]
    texts.append(generate_text("chain", 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = near_duplicates(
        create_documents_df(spark, texts_by_id.items()),
        shingle_words=4,
        small_bucket=small_bucket,
    )
    assert collect_sorted_rows(result_df) == reference_near_duplicates(texts_by_id, 4)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of pairs in each exact comparison of shingle sets."""
    pair_counts = []
    original_compare = near_dedup._compared

    def compare_and_count(*args):
        result_df = original_compare(*args)
        pair_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(near_dedup, "_compared", compare_and_count)
    return pair_counts


def test_large_buckets_need_few_comparisons_per_document(spark, compared):
    texts = [
        apply_random_edits(generate_text("family", 200), Random(n), 1)
        for n in range(1000)
    ]
    texts += [
        f"{generate_text('boilerplate', 100)} {generate_text(n, 20)}"
        for n in range(1000)
    ]
    assert (
        near_duplicates(create_documents_df(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 1001
    )
    assert sum(compared) < 10 * len(texts)


def test_clusters_sharing_rarest_shingles_avoid_all_pairs_comparison(spark, compared):
    templates = (
        [("x", "y")] * 150
        + [("x", "z")] * 150
        + [("y", "v")] * 200
        + [("z", "w")] * 200
    )
    texts = [
        f"{generate_text(head, 100)} {generate_text(tail, 100)} page{doc_id}"
        for doc_id, (head, tail) in enumerate(templates)
    ]
    result_df = near_duplicates(create_documents_df(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, templates.index(template)) for doc_id, template in enumerate(templates)
    ]
    assert sum(compared) < 5 * len(texts)


def test_merges_clusters_with_dissimilar_roots_via_single_edge(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_ROWS", 1)
    # Sliding windows over one text, where only adjacent windows match. The first and last are the cluster roots.
    words = generate_text("sliding", 200).split()
    doc_ids = [0, 2, 3, 4, 7, 6, 5, 1]
    rows = [
        (doc_id, 100, " ".join(words[10 * position :][:104]))
        for position, doc_id in enumerate(doc_ids)
    ]
    candidates_df = create_local_df(
        spark, rows, "doc_id bigint, size bigint, text string"
    )
    groups_df = create_local_df(
        spark,
        [(node, int(node > 4)) for node in range(2, 8)],
        "node bigint, root bigint",
    )
    compare = partial(near_dedup._compared, candidates_df, 5, 80)
    merged_df = near_dedup._merge_groups(
        groups_df, near_dedup._select_prefix_shingles(candidates_df, 5, 80), compare, 80
    )
    assert collect_sorted_rows(merged_df) == [(node, 0) for node in range(1, 8)]


def test_keeps_blank_texts_and_deduplicates_long_texts(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_by_doc_id(deduplicated_df).keys() == EDGE_CASE_TEXTS.keys() - {
        6,
        2**63 - 1,
    }
    assert near_duplicates(no_docs).collect() == []


def test_sample_data_clusters_match_all_pairs_reference(spark):
    actual = collect_sorted_rows(
        queries.near_dedup(spark, get_sample_folder("sf0.001"))
    )
    assert actual == reference_near_duplicates(
        read_sample_column("documents", "text"), 4
    )
