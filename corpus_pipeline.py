"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. Every stage except the last preserves the schema of ``docs``, including extra columns. Stages
drop rows with a null ``doc_id``, treat rows that share a ``doc_id`` as one document, treat null text as empty,
never truncate long text, and return no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import recipe
from tillhouse.llm.corpus import checkpoint_with_cleanup
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import sample_documents
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Texts with no words are kept."""
    model = fit_toxicity(
        recipe.read_documents(spark, sf_dir),
        recipe.read_training_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, model)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the smallest ``doc_id``. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of near-duplicates. Texts with no words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source, including null, meets its target size."""
    return sample_documents(docs, recipe.build_standard_mix(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for all rows, including repeats. Null or empty text becomes a single end token."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet for the next.

    Each checkpoint is deleted once the next is written, so scratch space holds at most two stage outputs.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return recipe.read_documents(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return checkpoint_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder that receives the place of every piece as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
