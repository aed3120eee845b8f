"""Sharding by best-fit-decreasing bin packing.

Documents with the same group key are never split across shards. Groups are assigned, largest first,
to the shard with the least remaining capacity that fits them. Sizes are rounded up to a few
significant bits, which limits the histogram collected for planning to 55,000 rows for any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.llm.best_fit import (
    BestFitPacker,
    Histogram,
    best_fit_decreasing,
    apply_packing,
    collect_size_histogram,
)
from tillhouse.llm.corpus import checkpoint, deduplicate_by_doc_id
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_number

# Keeps each rounded size less than 0.1% above the actual size.
_SIGNIFICANT_BITS = 11
# The capacity search stops at this many bits of precision.
_CAPACITY_BITS = 14


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    overhead: int = 16,
) -> DataFrame:
    """Bin-pack documents into shards of ``capacity`` bytes, or into ``shards`` shards of roughly equal size.

    A document's size is the UTF-8 byte length of its text plus ``overhead``. Documents with the same
    ``group`` value (the text by default) share a shard. A group that exceeds the capacity gets its
    own shard. If there are fewer groups than shards, the trailing shards are empty.

    Returns one row per document: ``doc_id``, ``size``, ``text_crc32`` (for a manifest), the zero-based
    ``shard`` and ``slot``, the zero-based position within the shard. Null texts and group values are
    treated as empty strings. Ties are broken by group digest and id. Ids and extra columns are
    handled as in ``corpus.prepare_documents``. Empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    group_key = (
        text_bytes if group is None else F.coalesce(group.cast("string"), F.lit(""))
    )
    members_df = checkpoint(
        deduplicate_by_doc_id(docs).select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + overhead).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.sha2(group_key, 256)).alias("group"),
        )
    )
    groups_df = checkpoint(
        members_df.groupBy("group").agg(
            _round_up_size(F.greatest(F.sum("size"), F.lit(1))).alias("size")
        )
    )
    histogram = collect_size_histogram(groups_df)
    packing = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else _find_min_capacity_packing(histogram, shards)
    )
    group_shards_df = apply_packing(packing, groups_df, "group").select(
        "group", F.col("bin").cast("int").alias("shard")
    )

    assigned_df = checkpoint(
        lookup_join(members_df, group_shards_df, "group", "inner").drop("group")
    )
    numbered_df = with_row_number(assigned_df, ["shard", "doc_id"], "number")
    # Safe to broadcast: one row per shard, so no larger than the packing plan.
    shard_offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return numbered_df.join(shard_offsets_df, "shard").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "number - first AS slot"
    )


def write_shards(docs: DataFrame, assignment_df: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot.

    Large shards span multiple files. Existing ``shard`` or ``slot`` columns in ``docs`` are replaced.
    """
    deduplicated_df = deduplicate_by_doc_id(docs).drop("shard", "slot")
    assigned_df = deduplicated_df.join(
        assignment_df.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select(
        *map(quoted, deduplicated_df.columns), "slot", "shard"
    ).write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    granularity = F.pow(
        2, F.greatest(F.length(F.bin(size)) - _SIGNIFICANT_BITS, F.lit(0))
    ).cast("long")
    return size + F.pmod(-size, granularity)


def _find_min_capacity_packing(histogram: Histogram, shards: int) -> BestFitPacker:
    """Return the packing with approximately the smallest capacity that needs at most ``shards`` bins."""
    lower_bound = _compute_target_shard_size(histogram, shards) - 1
    step = tolerance = max(lower_bound >> _CAPACITY_BITS, 1)
    while (best := best_fit_decreasing(histogram, lower_bound + step)).bins > shards:
        lower_bound, step = lower_bound + step, 2 * step
    while best.capacity - lower_bound > tolerance:
        candidate = best_fit_decreasing(histogram, (lower_bound + best.capacity) // 2)
        lower_bound, best = (
            (lower_bound, candidate)
            if candidate.bins <= shards
            else (candidate.capacity, best)
        )
    return best


def _compute_target_shard_size(histogram: Histogram, shards: int) -> int:
    """Return the mean size of the remaining shards after each group above that mean gets its own shard."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * shards <= total_size:
            break
        total_size = total_size - size * count
        shards = shards - count
    return max(-(-total_size // shards), 1)
