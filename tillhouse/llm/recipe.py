"""Table readers and production settings shared by the standalone queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.labels import held_out
from tillhouse.llm.mixing import assign_cyclic_weights, measure, mix_sources
from tillhouse.llm.packing import tokenize_and_split, pack_pieces, get_tokenizer_path

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read one column of the ``labels`` table as ``label``, excluding held-out documents."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.filter(~held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix with the same word count as the corpus, cycling source weights through 1, 2 and 3."""
    sized_df = measure(docs)
    return mix_sources(
        sized_df,
        assign_cyclic_weights(sized_df, SOURCE_WEIGHTS),
        most_epochs=MAX_EPOCHS,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces_df = tokenize_and_split(
        docs,
        get_tokenizer_path(TOKENIZER_FILENAME),
        end_id=EOS_TOKEN_ID,
        capacity=SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_LENGTH,
    )
