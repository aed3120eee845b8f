"""Queries that apply each operator to the ``documents`` table in a Parquet directory.

Each query takes ``(spark, data_dir)`` and returns a report with one narrow row per document or piece.
Texts, spans and token ids appear as digests; call the operators directly for the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.labels import held_out
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.quality import score_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.storage.scratch import create_scratch_dir


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Training excludes the 20% holdout."""
    docs = recipe.read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, recipe.read_training_labels(spark, data_dir, "toxic"))
    )
    offending_sentences = _format_spans(F.col("offending"), "start", "end").alias(
        "offending_sentences"
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        _prediction_column(),
        offending_sentences,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    mix_df = recipe.build_standard_mix(recipe.read_documents(spark, data_dir))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the document with the largest id is kept."""
    groups_df = exact_duplicates(recipe.read_documents(spark, data_dir), keep="largest")
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires repacking.
    """
    assignment_df = assign_shards(recipe.read_documents(spark, data_dir), shards=40)
    return assignment_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and blended quality scores. Training excludes the 20% holdout."""
    scored_df = score_quality(
        recipe.read_documents(spark, data_dir),
        recipe.read_training_labels(spark, data_dir, "quality"),
    )
    is_kept = (_prediction_column() == 1).alias("kept")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        _prediction_column(),
        is_kept,
        "content_score",
        "page_score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 20 or more words that occur earlier."""
    deduplicated_df = remove_duplicate_substrings(
        recipe.read_documents(spark, data_dir), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 1024-token sequences."""
    return recipe.build_packing_manifest(recipe.read_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return near_duplicates(
        recipe.read_documents(spark, data_dir), shingle_words=4, percent=80
    )


def _prediction_column() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
