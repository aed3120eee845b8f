"""Document fingerprinting with content-defined chunking.

A rolling gear hash is computed over the bytes of a text, and a chunk boundary is placed where its
top bits are zero. As in FastCDC (Xia et al., 2016), chunking is normalised: more bits must be zero
before the target size than after it, which narrows the chunk size distribution. Boundaries depend
on content, so an insertion only affects nearby chunks. A fingerprint is the set of chunk digests
and their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tillhouse.functions.text import quoted
from tillhouse.llm.corpus import prepare_documents, make_text_udf
from tillhouse.llm.words import GOLDEN_GAMMA, mix64
from tillhouse.operators.joins import flag_matches

# The hash window spans one byte per hash bit. The minimum chunk size covers a full window, so a
# boundary never depends on bytes from the previous chunk.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_NORMALISATION_BITS = 1
# Field widths in hex digits. Each chunk is encoded as its digest followed by its length.
_DIGEST_DIGITS, _LENGTH_DIGITS = 16, 4
_VALID_CHUNK_SIZES = [1 << bits for bits in range(6, 14)]


def fingerprint_documents(docs: DataFrame, *, chunk_bytes: int = 64) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint``: its distinct chunks, sorted and hex-encoded.

    ``chunk_bytes`` is the target chunk size, a power of two from 64 to 8192. Chunks range from a quarter
    to four times that size, though a text's last chunk may be shorter. Null and empty texts get an
    empty fingerprint, and long texts are not truncated. IDs and extra columns are handled as in
    ``corpus.prepare_documents``. Empty input returns no rows.
    """
    return compare_texts(prepare_documents(docs), (), chunk_bytes=chunk_bytes).select(
        "doc_id", "fingerprint"
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], *, chunk_bytes: int = 64
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the texts in ``other_cols``.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and ``<name>_containment``.
    Containment is the length-weighted fraction of the distinct chunks of ``text`` that also occur in
    the other text. Nulls are treated as empty, and an empty text is contained only in another empty
    text. All rows are preserved, and existing columns with the same names are overwritten.
    """
    if chunk_bytes not in _VALID_CHUNK_SIZES:
        raise ValueError(
            f"chunk_bytes must be one of {_VALID_CHUNK_SIZES}, got {chunk_bytes}"
        )
    compare_udf = make_text_udf(
        partial(_compare_text_batch, chunk_bytes),
        "array<struct<fingerprint string, containment double>>",
    )
    results = compare_udf("text", *map(quoted, other_cols))
    columns = {"fingerprint": results[0]["fingerprint"]}
    for index, name in enumerate(other_cols, 1):
        columns |= {
            f"{name}_{field}": results[index][field]
            for field in ("fingerprint", "containment")
        }
    return df.withColumns(columns)


def containment_in_corpus(fingerprints: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute the ``containment`` of each ``doc_id`` in ``fingerprints`` against the whole ``corpus``.

    Both inputs come from ``fingerprint_documents``. The join is on chunks rather than document pairs,
    so a common chunk costs only one row per document containing it. Empty texts have containment 0.
    """
    flagged_chunks = flag_matches(
        _explode_chunks(fingerprints), _explode_chunks(corpus), "chunk", "shared"
    )
    length = F.conv(
        F.substring("chunk", _DIGEST_DIGITS + 1, _LENGTH_DIGITS), 16, 10
    ).cast("long")
    containment = F.try_divide(F.sum(F.when(F.col("shared"), length)), F.sum(length))
    return flagged_chunks.groupBy("doc_id").agg(
        F.coalesce(containment, F.lit(0.0)).alias("containment")
    )


def split_chunks(texts: Sequence[bytes], target_size: int) -> Iterator[list[bytes]]:
    """Yield the content-defined chunks of each text, in order."""
    hashes = _GEAR_TABLE.take(np.frombuffer(b"".join(texts), np.uint8))
    # Doubling the window on each pass is a vectorised equivalent of rolling the hash byte by byte.
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    threshold = (1 << _HASH_BITS) // target_size
    strict_mask = (hashes < threshold >> _NORMALISATION_BITS).tobytes()
    loose_mask = (hashes < threshold << _NORMALISATION_BITS).tobytes()

    offset = 0
    for text in texts:
        find_strict, find_loose = (
            mask[offset : offset + len(text)].find for mask in (strict_mask, loose_mask)
        )
        chunks, start = [], 0
        while start < len(text):
            max_end = start + 4 * target_size
            end = (
                find_strict(1, start + target_size // 4 - 1, start + target_size) + 1
                or find_loose(1, start + target_size, max_end) + 1
                or max_end
            )
            chunks.append(text[start:end])
            start = end
        offset += len(text)
        yield chunks


def _compare_text_batch(
    target_size: int, *columns: list[bytes]
) -> list[list[tuple[str, float]]]:
    results = []
    for row_chunks in zip(*(split_chunks(column, target_size) for column in columns)):
        fingerprints = [
            {xxh3_64_digest(chunk): len(chunk) for chunk in chunks}
            for chunks in row_chunks
        ]
        results.append(
            [
                (
                    _encode_fingerprint(lengths),
                    _compute_containment(fingerprints[0], lengths),
                )
                for lengths in fingerprints
            ]
        )
    return results


def _encode_fingerprint(lengths: dict[bytes, int]) -> str:
    return b"".join(
        [
            digest + lengths[digest].to_bytes(_LENGTH_DIGITS // 2, "big")
            for digest in sorted(lengths)
        ]
    ).hex()


def _compute_containment(query: dict[bytes, int], reference: dict[bytes, int]) -> float:
    if not query:
        return float(not reference)
    return sum(map(query.get, query.keys() & reference.keys())) / sum(query.values())


def _explode_chunks(fingerprints: DataFrame) -> DataFrame:
    chunks = F.regexp_extract_all(
        "fingerprint", F.lit(f".{{{_DIGEST_DIGITS + _LENGTH_DIGITS}}}"), 0
    )
    return fingerprints.select("doc_id", F.explode_outer(chunks).alias("chunk"))
