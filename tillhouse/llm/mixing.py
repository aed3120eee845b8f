"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source is allocated a word budget and first contributes as many full epochs as fit in it. To
fill the remainder, each document gets an exponential random key divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the remaining budget. This
is weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Only IDs and sizes are shuffled. Cumulative sums use range partitioning, so large sources are spread
across tasks, and the sources are never collected to the driver. A mix reduces to one cutoff key
per source, so the texts can be sampled without shuffling them.
"""

from __future__ import annotations

from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.llm.corpus import (
    checkpoint,
    prepare_documents,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
    make_struct_array,
    make_text_udf,
    hash_to_uniform,
)
from tillhouse.llm.words import WHITE_SPACE, WordBatch, flag_run_starts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_number, with_running_totals

_PROSE_BYTES = ascii_lowercase.encode() + WHITE_SPACE + bytes(range(128, 256))


def measure(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size`` in words and heuristic ``quality`` from 0 to 1.

    Quality is the fraction of bytes that are not ASCII uppercase letters, digits or symbols, multiplied
    by the fraction of words that differ from the previous word. Null and empty texts have size and
    quality 0. IDs and extra columns are handled as in ``corpus.prepare_documents``.
    """
    metrics = prepare_documents(docs, "source").select(
        "doc_id", "source", _text_metrics_column().alias("measures")
    )
    return checkpoint(metrics.select("doc_id", "source", "measures.*"))


def assign_cyclic_weights(
    doc_metrics: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = with_row_number(
        doc_metrics.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    doc_metrics: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``doc_metrics`` has the schema returned by ``measure``, but may use any size unit or quality weight.
    ``weights`` has a ``weight`` per ``source``. ``budget`` is split across the sources and defaults to
    the total size. Each source is capped at ``most_epochs`` times its size, and the excess is
    redistributed to the other sources by weight.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``copies``,
    ``taken`` (copies times size), and the sampling ``key`` and ``seed``. Documents are never split, so
    a source can miss its target by up to half a document. The result is deterministic for the same IDs
    and ``seed``, with ties broken by ID.

    A null source is treated as a source of its own. Sources with no positive weight or no words
    contribute nothing. Null sizes count as 0, and documents without a positive quality are sampled
    last. Empty input returns no rows.
    """
    keyed_docs = doc_metrics.select(
        "doc_id",
        "source",
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        _key(F.lit(seed), F.col("quality")).alias("key"),
    )
    targets = _compute_source_targets(keyed_docs, weights, budget, most_epochs)
    with_targets = lookup_join(
        _add_cumulative_size(keyed_docs), targets, "source", "inner", match_nulls=True
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("before") + F.col("size") / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = (epochs + is_sampled.cast("long")).alias("copies")
    sampled_size = (copies * F.col("size")).alias("taken")
    sampling_cols = ("key", F.lit(seed).alias("seed"))
    return with_targets.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies,
        sampled_size,
        *sampling_cols,
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Apply any mix to ``docs``, repeating each document ``copies`` times with all its columns.

    This joins on ID, which shuffles a large corpus. ``sample_documents`` avoids that join.
    """
    rows = deduplicate_by_doc_id(docs).select(
        "doc_id", F.struct(*map(quoted, docs.columns)).alias("row")
    )
    sampled_rows = rows.join(
        checkpoint(mix.filter("copies > 0").select("doc_id", "copies")), "doc_id"
    )
    return _explode_copies(sampled_rows)


def sample_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return the same rows as ``repeat_documents`` without joining on ID.

    ``mix`` must be an unmodified mix of ``measure(docs)``. Within a source, documents up to a cutoff key
    get one extra copy, so each document's key is recomputed and compared with the cutoff. The cutoffs
    are checkpointed so the planner knows their size, and texts are only shuffled if there are too many
    sources to broadcast.

    A null source is treated as a source of its own, and null texts as empty. IDs are handled as in
    ``corpus.prepare_documents``, and all columns pass through unchanged. Empty input returns no rows.
    """
    cutoff = F.max(F.struct("copies", F.struct("key", "doc_id").alias("place"))).alias(
        "last"
    )
    source_cutoffs = checkpoint(
        mix.groupBy("source", "seed").agg(F.min("copies").alias("fewest"), cutoff)
    )
    row = F.struct(*map(quoted, docs.columns)).alias("row")
    rows = deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long"),
        "source",
        _text_metrics_column()["quality"].alias("quality"),
        row,
    )
    sort_key = F.struct(_key(F.col("seed"), F.col("quality")).alias("key"), "doc_id")
    copies = F.when(sort_key <= F.col("last.place"), F.col("last.copies")).otherwise(
        F.col("fewest")
    )
    return _explode_copies(
        lookup_join(rows, source_cutoffs, "source", match_nulls=True).withColumn(
            "copies", copies
        )
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each ``row`` struct ``copies`` times and expand its fields into columns."""
    return df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _key(seed: Column, quality: Column) -> Column:
    return F.when(
        quality > 0, -F.log(hash_to_uniform(seed, "doc_id")) / quality
    ).otherwise(float("inf"))


def _text_metrics_column() -> Column:
    return make_text_udf(_compute_text_metrics, "struct<size long, quality double>")(
        "text"
    )


def _compute_text_metrics(texts: list[bytes]) -> pa.Array:
    words = WordBatch(texts)
    non_repeat_ratio = words.sum_per_text(
        flag_run_starts(words.hashes()) | flag_run_starts(words.owners())
    ) / words.counts.clip(min=1)
    prose_ratio = np.array(
        [
            1 - len(text.translate(None, _PROSE_BYTES)) / max(len(text), 1)
            for text in texts
        ]
    )
    return make_struct_array(size=words.counts, quality=non_repeat_ratio * prose_ratio)


def _compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, budget: float | None, most_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming all earlier
    ones are capped gives a candidate number of words per unit weight. The true rate is the maximum.
    """
    source_sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = lookup_join(source_sizes, positive_weights, "source", match_nulls=True)
    sources = checkpoint(sources.withColumn("cap", F.col("source_size") * most_epochs))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    order_by = [F.col("cap") / F.col("weight"), "source"]
    running_totals = with_running_totals(
        sources.filter("weight > 0"), order_by, {"caps": "cap", "weights": "weight"}
    )
    remaining_budget = F.lit(float(budget)) - F.expr("caps - cap")
    words_per_weight = (
        running_totals.agg(
            F.max(remaining_budget / F.expr("weights_overall - weights + weight"))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        F.col("cap").cast("double"), F.coalesce("weight", F.lit(0.0)) * words_per_weight
    )
    return sources.select("source", "source_size", target.alias("target"))


def _add_cumulative_size(keyed_docs: DataFrame) -> DataFrame:
    """Add ``before``, the total size of the same source's preceding documents in key order."""
    num_partitions = get_shuffle_partitions(keyed_docs)
    partitioned = keyed_docs.repartitionByRange(
        num_partitions, "source", "key", "doc_id"
    ).withColumn("range", F.spark_partition_id())
    partitioned = checkpoint(partitioned)

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    partition_totals = partitioned.groupBy("range", "source").agg(
        F.sum("size").alias("size")
    )
    partition_offsets = partition_totals.select(
        "range",
        "source",
        sum_preceding_sizes(Window.partitionBy("source").orderBy("range")).alias(
            "carry"
        ),
    )
    local_offset = sum_preceding_sizes(
        Window.partitionBy("range", "source").orderBy("key", "doc_id")
    )
    with_local_offsets = partitioned.repartitionById(
        num_partitions, "range"
    ).withColumn("inside", local_offset)
    # Only a partition's first source can continue from the previous partition, so the broadcast
    # holds at most one row per shuffle partition.
    joined = lookup_join(
        with_local_offsets,
        F.broadcast(partition_offsets.filter("carry > 0")),
        ["range", "source"],
        match_nulls=True,
    )
    return joined.select(
        "doc_id",
        "source",
        "size",
        "key",
        F.expr("inside + coalesce(carry, 0) AS before"),
    )
