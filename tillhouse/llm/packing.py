"""Pack tokenised documents into fixed-length training sequences.

``tokenize_and_split`` splits documents into tokenised pieces, ``pack_pieces`` assigns each piece a
sequence and offset using the linear grouping scheme, and ``assemble_sequences`` concatenates the
token IDs. A single packing plan covers the whole corpus. It is built from a histogram of piece
lengths, which has at most ``capacity`` entries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.text import quoted
from tillhouse.llm.best_fit import apply_packing, collect_size_histogram
from tillhouse.llm.corpus import checkpoint, iter_text_batches
from tillhouse.llm.linear_grouping import plan_packing
from tillhouse.llm.tokenizing import CachingEncoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Each slice costs one pass over the cached fragments, so slices are larger here than elsewhere.
_SLICE_BYTES = 6 << 20


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: Path | str, *, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder, so the end of a document always has full context.
    Returns one row per piece with ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces only ``end_id``. Rows with null or duplicate
    IDs are processed too, because a mix repeats documents intentionally. Extra columns are ignored.
    Empty input returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for texts, doc_ids in iter_text_batches(
                batch["text"], batch["doc_id"], size=_SLICE_BYTES
            ):
                encoded = zip(doc_ids, broadcast_state.value["encoder"].encode(texts))
                rows = [
                    (doc_id, *piece)
                    for doc_id, token_ids in encoded
                    for piece in _split_token_ids(token_ids, end_id, capacity)
                ]
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=arrow_schema
                )
        # Release Arrow memory so an idle worker does not retain the hash tables from its last slices.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, schema
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 1024,
    groups: int = 200,
    small_shares: Sequence[float] = (0.25, 0.4),
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Pieces longer than a
    threshold fraction of the capacity are rounded up to at most ``groups`` sizes, and smaller pieces fill
    the remaining space. The best threshold depends on the length distribution, so a plan is built for
    each fraction in ``small_shares`` and the one with the fewest sequences is applied.

    Sequence IDs and offsets are zero-based and contiguous. Pieces of equal length are ordered by
    ``doc_id`` and ``piece``, and duplicate rows are placed separately.
    """
    row = F.struct(*map(quoted, pieces.drop("sequence_id", "offset").columns))
    # The tiebreaker column distinguishes duplicate rows so they can also be spread across tasks.
    items = pieces.select(
        F.col("length").alias("size"),
        row.alias("row"),
        F.monotonically_increasing_id().alias("tie"),
    )
    items = checkpoint(items)
    histogram = collect_size_histogram(
        items.selectExpr(f"IF(size BETWEEN 1 AND {capacity}, size, 0) AS size")
    )
    if histogram and not histogram[-1][0]:
        raise ValueError(
            f"{histogram[-1][1]} pieces have no length from 1 to {capacity}"
        )
    plans = (
        plan_packing(histogram, capacity, groups, int(capacity * fraction))
        for fraction in small_shares
    )
    packed = apply_packing(
        min(plans, key=lambda plan: plan.bins), items, "row.doc_id", "row.piece", "tie"
    )
    return packed.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``length``, token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_token_ids(
    token_ids: np.ndarray, end_id: int, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    token_bytes = token_ids.tobytes() + end_id.to_bytes(token_ids.itemsize, "little")
    for piece_index, stop in enumerate(
        range(len(token_ids) % capacity + 1, len(token_ids) + 2, capacity)
    ):
        start = max(stop - capacity, 0)
        yield piece_index, start, stop - start, token_bytes[
            start * token_ids.itemsize : stop * token_ids.itemsize
        ]
