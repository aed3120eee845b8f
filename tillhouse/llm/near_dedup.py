"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. The remaining signatures are split
into bands, and documents that match in a band share a bucket. Candidate pairs are verified on
their full shingle sets, and union-find merges the verified pairs into groups.

Small buckets emit all their pairs. An oversized bucket holds either a large cluster of near
duplicates or unrelated documents with the same boilerplate. It is handled without enumerating all
pairs or truncating the bucket:

- Similar sets must share one of their rarest shingles (prefix and position filtering, Xiao et al.,
  2008). This prunes documents that only have boilerplate in common.
- All documents sharing a prefix shingle are compared with one hub document, which connects a
  cluster in linear time.
- Groups that still share a prefix shingle are compared by their roots. Jaccard distance satisfies
  the triangle inequality, so only members far enough from their roots can link two groups.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.corpus import (
    checkpoint,
    prepare_documents,
    filter_documents,
    make_struct_array,
    make_text_udf,
)
from tillhouse.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.union_find import union_find
from tillhouse.operators.joins import lookup_join

_SIZE_FILTER_SQL = "size_a <= reach_b AND size_b <= reach_a"
# Approximate number of right-side rows per block in a salted join.
_BLOCK_ROWS = 256
# Tolerance that prevents floating-point rounding of distances from dropping a match.
_EPSILON = 1e-9


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    band_rows: int = 4,
    small_bucket: int = 8,
) -> DataFrame:
    """Group documents into connected components, linking pairs with at least ``percent`` Jaccard similarity.

    Shingle sets come from ``superminhash.compute_shingle_sets``. There are no false positives. With the
    default bands, the false negative rate is below 1 in 20 million at exactly 80 percent similarity, and
    far lower for more similar pairs. ``small_bucket`` is the largest bucket size for which all pairs are
    generated; it does not affect the result.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its
    group) and ``kept``. Null, empty and wordless texts never match, and long texts are not truncated.
    IDs and extra columns are handled as in ``corpus.prepare_documents``. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, got {percent}")
    texts = prepare_documents(docs)
    sketches = _deduplicate_shingle_sets(texts, shingle_words, bands, band_rows)

    doc_buckets = sketches.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    shared_buckets = checkpoint(
        shared_buckets.select(
            "bucket", (F.col("count") > small_bucket).alias("crowded")
        )
    )
    bucket_members = checkpoint(
        lookup_join(doc_buckets, shared_buckets, "bucket", "inner")
    )
    colliding_docs = bucket_members.groupBy("doc_id", "size").agg(
        F.max("crowded").alias("crowded")
    )
    candidate_docs = checkpoint(texts.join(colliding_docs, "doc_id"))
    compare_pairs = partial(_compared, candidate_docs, shingle_words, percent)

    prefixes = _select_prefix_shingles(
        candidate_docs.filter("crowded"), shingle_words, percent
    )
    hub_pairs = prefixes.filter("doc_id <> hub AND hub_size <= reach").selectExpr(
        "doc_id AS a", "hub AS b"
    )
    candidate_pairs = _generate_candidate_pairs(
        bucket_members.filter("NOT crowded"), percent
    ).unionByName(hub_pairs)
    groups = _merge_groups(
        union_find(compare_pairs(candidate_pairs).filter("linked")),
        prefixes,
        compare_pairs,
        percent,
    )

    with_groups = lookup_join(
        sketches, groups.withColumnRenamed("node", "leader"), "leader"
    )
    component_id = F.coalesce("root", "leader", "doc_id").alias("component_id")
    is_kept = (component_id == F.col("doc_id")).alias("kept")
    return with_groups.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, is_kept
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ID in each ``near_duplicates`` group, preserving all columns."""
    return filter_documents(partial(near_duplicates, **options), docs)


def _deduplicate_shingle_sets(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    """Return each document's shingle set ``size`` and ``leader``, the smallest ID with an identical set.

    ``buckets`` is populated only for leaders.
    """
    return_type = "struct<size long, digest binary, buckets array<long>>"
    sketch_udf = make_text_udf(
        partial(_compute_sketches, shingle_words, bands, band_rows), return_type
    )
    sketches = checkpoint(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    leaders = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"))
    )
    with_leaders = lookup_join(sketches, leaders, "digest")
    return checkpoint(
        with_leaders.selectExpr(
            "doc_id", "size", "leader", "IF(doc_id = leader, buckets, NULL) AS buckets"
        )
    )


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, texts: list[bytes]
) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingle_sets, bands * band_rows), bands
    )
    return make_struct_array(
        size=[len(shingles) for shingles in shingle_sets],
        digest=[xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        buckets=pa.FixedSizeListArray.from_arrays(
            band_keys.reshape(-1).view(np.int64), bands
        ),
    )


def _generate_candidate_pairs(bucket_members: DataFrame, percent: int) -> DataFrame:
    """Generate the pairs in each small bucket that pass the size filter, deduplicating identical buckets."""
    buckets = bucket_members.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id"))).alias("sets")
    )
    exploded = (
        buckets.select("sets")
        .distinct()
        .select("sets", F.posexplode("sets").alias("place", "larger"))
    )
    pairs = exploded.selectExpr("larger", "explode(slice(sets, 1, place)) AS smaller")
    filtered_pairs = pairs.filter(f"100 * smaller.size >= {percent} * larger.size")
    return filtered_pairs.selectExpr("smaller.doc_id AS a", "larger.doc_id AS b")


def _select_prefix_shingles(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Select every ``shingle`` that could be the rarest one a document shares with a near duplicate.

    Two sets can only overlap in their rarest shared shingle and more frequent ones. This gives ``reach``,
    an upper bound on the size of a matching set. A shingle's ``hub`` is the document with the largest
    ``reach``.
    """
    shingle_udf = make_text_udf(
        partial(_compute_signed_shingle_sets, shingle_words), "array<long>"
    )
    shingles = docs.select(
        "doc_id", "size", F.explode(shingle_udf("text")).alias("shingle")
    )
    shared_shingles = lookup_join(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    with_size_bounds = shared_shingles.withColumn("overlap", max_overlap).selectExpr(
        "shingle",
        "doc_id",
        "size",
        f"overlap * {100 + percent}L div {percent} - size AS reach",
    )
    prefixes = checkpoint(with_size_bounds.filter(f"100 * reach >= {percent} * size"))

    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max(F.struct("reach", "doc_id", "size")).alias("best"),
        F.min("size").alias("smallest"),
        F.count("*").alias("count"),
    )
    hubs = shingle_stats.filter("count > 1").selectExpr(
        "shingle",
        "smallest",
        "best.reach AS furthest",
        "best.doc_id AS hub",
        "best.size AS hub_size",
    )
    filtered_prefixes = lookup_join(
        prefixes,
        hubs,
        "shingle",
        "inner",
        condition="smallest <= reach AND size <= furthest",
    )
    return checkpoint(filtered_prefixes.drop("smallest", "furthest"))


def _compute_signed_shingle_sets(
    shingle_words: int, texts: list[bytes]
) -> list[np.ndarray]:
    return [
        shingles.view(np.int64)
        for shingles in compute_shingle_sets(texts, shingle_words)
    ]


def _merge_groups(
    groups: DataFrame,
    prefixes: DataFrame,
    compare_pairs: Callable[[DataFrame], DataFrame],
    percent: int,
) -> DataFrame:
    """Merge groups connected by a near-duplicate pair that shares a prefix shingle.

    Group pairs are generated before member pairs, which avoids all-pairs comparisons within a group.
    """
    with_roots = lookup_join(
        prefixes, groups.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    members = with_roots.selectExpr(
        "shingle", "coalesce(root, doc_id) AS root", "doc_id", "size", "reach"
    )
    group_pairs = checkpoint(_find_candidate_group_pairs(members))
    if group_pairs.isEmpty():
        return groups

    candidate_groups = group_pairs.selectExpr(
        "shingle", "explode(array(root_a, root_b)) AS root"
    ).distinct()
    members = checkpoint(
        lookup_join(members, candidate_groups, ["shingle", "root"], "left_semi")
    )
    root_member_pairs = members.filter("doc_id <> root").selectExpr(
        "root AS a", "doc_id AS b"
    )
    distances = compare_pairs(
        root_member_pairs.union(group_pairs.select("root_a", "root_b"))
    )
    radii = distances.selectExpr("a AS root", "b AS doc_id", "distance AS radius")
    gaps = distances.filter("NOT linked").selectExpr(
        "a AS root_a",
        "b AS root_b",
        f"distance - {1 - percent / 100 + _EPSILON}D AS gap",
    )
    members = checkpoint(
        lookup_join(members, radii, ["root", "doc_id"]).fillna(0.0, "radius")
    )
    member_pairs = checkpoint(
        _find_candidate_member_pairs(
            lookup_join(group_pairs, gaps, ["root_a", "root_b"], "inner"), members
        )
    )
    edges = (
        distances
        if member_pairs.isEmpty()
        else distances.union(compare_pairs(member_pairs))
    ).filter("linked")
    return (
        groups if edges.isEmpty() else union_find(edges.select("a", "b").union(groups))
    )


def _find_candidate_group_pairs(members: DataFrame) -> DataFrame:
    """Return the group pairs (``root_a``, ``root_b``) that pass the size filter for each ``shingle``."""
    grouped = members.groupBy("shingle", "root")
    group_bounds = checkpoint(
        grouped.agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    colliding_groups = lookup_join(
        group_bounds,
        group_bounds.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    left = _add_column_suffix(colliding_groups, "a").withColumnRenamed(
        "count_a", "count_b"
    )
    join_condition = f"root_a < root_b AND {_SIZE_FILTER_SQL}"
    group_pairs = _salted_join(
        left,
        _add_column_suffix(colliding_groups, "b"),
        ["shingle"],
        "count_b",
        join_condition,
    )
    return group_pairs.select("shingle", "root_a", "root_b")


def _find_candidate_member_pairs(
    group_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Find member pairs that could link two groups whose root distance exceeds the threshold by ``gap``.

    A member's ``radius`` is its distance from its root. By the triangle inequality, the two radii must
    sum to at least ``gap``.
    """
    grouped = members.groupBy("shingle", "root")
    group_stats = checkpoint(
        grouped.agg(F.max("radius").alias("widest"), F.count("*").alias("count"))
    )
    members_with_counts = lookup_join(
        members, group_stats.drop("widest"), ["shingle", "root"], "inner"
    )
    for side in "ab":
        group_pairs = lookup_join(
            group_pairs,
            _add_column_suffix(group_stats, side),
            ["shingle", f"root_{side}"],
            "inner",
        )
    pairs = group_pairs.filter("widest_a + widest_b >= gap")
    conditions = {
        "a": "radius_a + widest_b >= gap",
        "b": f"radius_a + radius_b >= gap AND {_SIZE_FILTER_SQL}",
    }
    for side, condition in conditions.items():
        pairs = _salted_join(
            pairs,
            _add_column_suffix(members_with_counts, side),
            ["shingle", f"root_{side}"],
            f"count_{side}",
            condition,
        )
    return pairs.selectExpr("doc_id_a AS a", "doc_id_b AS b")


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != "shingle"}
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    count_col: str,
    condition: str,
) -> DataFrame:
    """Inner join by salting each key's right rows into blocks and replicating its left rows to every block.

    On both sides, ``count_col`` must hold the number of right rows for the key. AQE splits skewed keys by
    input size and a broadcast join does not split them at all, so with either one, a few rows that
    produce many pairs would end up in a single task.
    """
    num_blocks = F.ceil(F.col(count_col) / _BLOCK_ROWS)
    salted_right = (
        right.withColumn("block", F.pmod(F.xxhash64(*right.columns), num_blocks))
        .drop(count_col)
        .hint("merge")
    )
    replicated_left = left.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return lookup_join(
        replicated_left,
        salted_right,
        [*join_keys, "block"],
        "inner",
        condition=condition,
    ).drop("block")


def _compared(
    texts: DataFrame, shingle_words: int, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return each distinct pair, smaller ID first, with its exact Jaccard ``distance`` and ``linked`` flag.

    The result is checkpointed because running union-find in the same task would start a second Python
    worker per core.
    """
    pairs = checkpoint(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            texts.selectExpr(f"doc_id AS {side}", f"text AS text_{side}"),
            side,
            "inner",
        )
    overlap_udf = make_text_udf(
        partial(_compute_overlap_sizes, shingle_words),
        "struct<shared long, either long>",
    )
    overlaps = pairs.select(
        "a", "b", overlap_udf("text_a", "text_b").alias("overlap")
    ).select("a", "b", "overlap.*")
    return checkpoint(
        overlaps.selectExpr(
            "a",
            "b",
            "1 - shared / either AS distance",
            f"100 * shared >= {percent} * either AS linked",
        )
    )


def _compute_overlap_sizes(
    shingle_words: int, left: list[bytes], right: list[bytes]
) -> list[tuple[int, int]]:
    unique_texts = list({*left, *right})
    shingles_by_text = dict(
        zip(unique_texts, compute_shingle_sets(unique_texts, shingle_words))
    )
    sizes = []
    for a, b in zip(map(shingles_by_text.get, left), map(shingles_by_text.get, right)):
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        sizes.append((intersection_size, len(a) + len(b) - intersection_size))
    return sizes
