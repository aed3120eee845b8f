"""Tests for shard assignment: groups are never split, byte sizes are balanced and slots are contiguous."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, get_sample_folder
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards


def validate_and_get_shard_sizes(assignments_df, texts):
    """Validate sizes, checksums, slots and co-location of identical texts, then return each shard's size in bytes."""
    rows = collect_by_doc_id(assignments_df)
    shard_sizes = Counter()
    assert {doc_id: (row.size, row.text_crc32) for doc_id, row in rows.items()} == {
        doc_id: (len(text.encode()) + 16, crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert len({(texts[doc_id], row.shard) for doc_id, row in rows.items()}) == len(
        set(texts.values())
    )
    row_counts = Counter(row.shard for row in rows.values())
    assert {(row.shard, row.slot) for row in rows.values()} == {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }
    for row in rows.values():
        shard_sizes[row.shard] += row.size
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


@pytest.mark.usefixtures("scattered")
def test_oversized_group_gets_dedicated_shard_and_others_are_balanced(spark):
    texts = {
        doc_id: (
            generate_text(doc_id, doc_id % 50) if doc_id % 3 else generate_text(0, 30)
        )
        for doc_id in range(900)
    }
    largest_size, *other_sizes = validate_and_get_shard_sizes(
        assign_shards(create_documents_df(spark, texts.items()), shards=8), texts
    )
    assert largest_size == 300 * (len(texts[0]) + 16)
    assert len(other_sizes) == 7 and max(other_sizes) <= 1.01 * min(other_sizes)


def test_fixed_capacity_minimises_shard_count_without_splitting_groups(spark, tmp_path):
    lengths_by_source = {
        "a": [30, 30],
        "b": [50],
        "c": [20, 20],
        "d": [25, 25],
        None: [100],
    }
    doc_specs = [
        (source, length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    docs = create_documents_df(
        spark,
        [
            (doc_id, "x" * length, source)
            for doc_id, (source, length) in enumerate(doc_specs)
        ],
    )
    assignments_df = assign_shards(
        docs, capacity=100, group=F.col("source"), overhead=0
    )
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.select("shard", "source").distinct()) == [
        (0, None),
        (1, "a"),
        (1, "c"),
        (2, "b"),
        (2, "d"),
    ]
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs, capacity=100, shards=2)


def test_handles_edge_case_rows_and_fewer_groups_than_shards(odd_docs, no_docs):
    assert len(
        validate_and_get_shard_sizes(
            assign_shards(odd_docs, shards=40), EDGE_CASE_TEXTS
        )
    ) == len(set(EDGE_CASE_TEXTS.values()))
    assert assign_shards(no_docs, shards=40).collect() == []


def test_sample_data_is_balanced_across_forty_shards(spark):
    assignments_df = queries.shard_assignment(spark, get_sample_folder("sf0.01"))
    shard_sizes = validate_and_get_shard_sizes(
        assignments_df, read_sample_column("documents", "text", "sf0.01")
    )
    assert len(shard_sizes) == 40 and max(shard_sizes) <= 1.01 * min(shard_sizes)
