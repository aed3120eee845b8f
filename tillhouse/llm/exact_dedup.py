"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled bounds, Spark's external sort makes duplicates adjacent,
and each text is compared in full with its neighbour. Hash collisions therefore cannot cause false matches.

The id is the last part of the sort key, so a large duplicate group can span partitions instead of causing skew.
Only the first and last run of a sorted batch can continue in another batch. These boundary runs keep their
content and are merged in a second, much smaller step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint, prepare_documents, filter_documents
from tillhouse.operators.joins import lookup_join

# Range partition keys use a text prefix of this length plus the digest, so the sample stays small for long texts.
_SPLITTER_BYTES = 16
_RUNS_SCHEMA = (
    "doc_id long, digest binary, leader long, run_size long, edge_content binary"
)


def fold_case_and_spaces(text: Column) -> Column:
    """Normalise text by lowercasing it, collapsing whitespace to single spaces and trimming it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def exact_duplicates(
    docs_df: DataFrame,
    *,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents whose texts are identical after applying the optional ``normalise`` function.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's retained document), ``group_size``,
    ``kept`` and ``digest`` (the SHA-256 of the normalised text). Null and empty texts form one group, and long
    texts are compared in full. Ids and extra columns are handled as in ``corpus.prepare_documents``, so a
    repeated row counts once. Empty input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', got {keep!r}")
    id_order, keep_agg = (
        (F.asc("doc_id"), F.min) if keep == "smallest" else (F.desc("doc_id"), F.max)
    )
    text = normalise(F.col("text")) if normalise else F.col("text")
    content_df = prepare_documents(docs_df).select(
        "doc_id", F.coalesce(text, F.lit("")).cast("binary").alias("content")
    )
    hashed_df = content_df.withColumn("digest", F.unhex(F.sha2("content", 256)))

    range_keys = [F.substring("content", 1, _SPLITTER_BYTES), "digest"]
    sorted_df = hashed_df.repartitionByRange(
        *range_keys, id_order
    ).sortWithinPartitions(*range_keys, "content", id_order)
    runs_df = checkpoint(sorted_df.mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA))

    boundary_df = runs_df.filter("edge_content IS NOT NULL").select(
        "leader", "run_size", "digest", "edge_content"
    )
    groups_df = boundary_df.groupBy(
        "digest", F.col("edge_content").alias("content")
    ).agg(keep_agg("leader").alias("keep_id"), F.sum("run_size").alias("group_size"))
    merged_df = lookup_join(
        boundary_df,
        groups_df,
        "digest",
        "inner",
        condition="edge_content = content AND run_size < group_size",
    )
    resolved_df = lookup_join(
        runs_df,
        checkpoint(merged_df.select("leader", "keep_id", "group_size")),
        "leader",
    )
    return resolved_df.selectExpr(
        "doc_id",
        "coalesce(keep_id, leader) AS keep_id",
        "coalesce(group_size, run_size) AS group_size",
        "doc_id = coalesce(keep_id, leader) AS kept",
        "digest",
    )


def drop_exact_duplicates(docs_df: DataFrame, **options) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, with all their columns."""
    return filter_documents(partial(exact_duplicates, **options), docs_df)


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each sorted row with the first id and size of its run of identical content within the batch."""
    for batch in filter(len, batches):
        content = batch["content"]
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.append(True, content_changed))
        run_sizes = np.diff(run_starts, append=len(batch))
        indices = np.arange(len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "leader": batch["doc_id"].take(np.repeat(run_starts, run_sizes)),
                "run_size": np.repeat(run_sizes, run_sizes),
                "edge_content": content.take(
                    pa.array(indices, mask=(indices != 0) & (indices != run_starts[-1]))
                ),
            }
        )
