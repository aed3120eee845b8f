"""Small synthetic corpora, shared test helpers and pure Python reference implementations."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_sample_folder
from tillhouse.definitions import get_query_sql
from tillhouse.frames import create_local_df
from tillhouse.storage.filesystem import glob_paths
from tillhouse.storage.scratch import get_checkpoint_dir

# Extra columns added to every synthetic documents table, named to collide with output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "kept",
    "label",
    "weight",
    "count",
    "row",
    "key",
    "digest",
    "content",
    "shard",
    "start",
    "length",
    "copies",
    "spans",
    "fingerprint",
    "component_id",
    "blob",
    "quality",
    "a.b",
)
TOXIC_WORDS = ("grumblewart", "snotgoblin", "dümmling")


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text with ten words per sentence."""
    rng = Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}" + "." * (position % 10 == 9)
        for position in range(num_words)
    )


LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n", "web"),
    (4, "one", "books"),
    (5, generate_text(5, 60), "web"),
    (5, generate_text(5, 60), "web"),
    (6, generate_text(5, 60), None),
    (7, "Été 🙂 İ\xa0x\0y " + generate_text(7, 40), "livres é"),
    (8, LONG_TEXT, "books"),
    (9, "an earlier text", "web"),
    (9, "the greatest text", "web"),
    (None, generate_text("none", 30), "web"),
    (-(2**63), generate_text("low", 25), "web"),
    (2**63 - 1, LONG_TEXT + " and one more thing", "books"),
]
# Expected text per doc_id after the operators handle the nulls and duplicate IDs in EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    df = create_local_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    conflicting_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    standard_columns = {
        "lang": F.nullif("source", F.lit("web")),
        "n_chars": F.length("text"),
    }
    return df.withColumns(standard_columns | conflicting_columns).coalesce(3)


def create_labels_df(spark: SparkSession, labels: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(labels), "doc_id bigint, label int")


def generate_toxic_corpus(doc_ids: range) -> tuple[dict[int, str], dict[int, int]]:
    """Generate texts and toxicity labels. Every fourth document has a toxic word inserted into each half."""
    texts, rng = {}, Random(doc_ids.start)
    for doc_id in doc_ids:
        words = generate_text(doc_id, 80, vocabulary=300).split()
        for position in (
            (rng.randrange(40), rng.randrange(40, 80)) if doc_id % 4 == 0 else ()
        ):
            words.insert(position, rng.choice(TOXIC_WORDS))
        texts[doc_id] = " ".join(words)
    return texts, {doc_id: int(doc_id % 4 == 0) for doc_id in doc_ids}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_column(table: str, column: str, scale: str = "sf0.001") -> dict:
    """Read one column of a sample table into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(f"{get_sample_folder(scale)}/{table}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the paths of the tables currently in the checkpoint directory."""
    return glob_paths(spark, f"{get_checkpoint_dir(spark)}/*/data")


def assert_query_matches_its_sql(spark: SparkSession, query) -> None:
    sf_dir = get_sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    expected = connection.sql(get_query_sql("llm", query.__name__))
    result_df = query(spark, sf_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
