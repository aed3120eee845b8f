"""Label preparation, sampling and numerical helpers shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.llm.corpus import checkpoint, hash_to_uniform


def held_out(folds: int = 5) -> Column:
    """Return a boolean column that is true when ``doc_id`` is in the held-out evaluation fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and other values. Conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def stratified_sample(
    df: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample at most ``max_per_class`` rows per label, adding ``label`` and ``weight`` columns.

    Sampling is deterministic by ID. The weight is the number of labelled rows each sampled row
    represents, so a rare class can be included in full without distorting the class distribution.
    """
    matched_labels = checkpoint(
        clean_labels(labels).join(df.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    sample_key = hash_to_uniform("doc_id")

    def sample_class(label: int) -> DataFrame:
        weight = max(class_counts.get(label, 0) / max_per_class, 1.0)
        candidates = matched_labels.filter(
            (F.col("label") == label) & (sample_key * weight < 2)
        )
        return (
            candidates.orderBy(sample_key, "doc_id")
            .limit(max_per_class)
            .withColumn("weight", F.lit(weight))
        )

    return df.join(F.broadcast(union_all(map(sample_class, (0, 1)))), "doc_id")


def softplus(logits: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(logits))``, the negative log probability of the negative class."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-softplus(-logits))
