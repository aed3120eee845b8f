"""Substring deduplication with suffix automata.

Passages that contain the first occurrence of some text are partitioned into fixed-size reference
shards. Each shard is replicated to the blocks of documents that may duplicate it. Each block builds
the shard's suffix automaton and streams its documents through it. The matching statistics give the
maximal spans that occur earlier, and spans of at least ``min_words`` words are removed.

Comparing every shard with every document would be quadratic in corpus size, so two hash-based passes
generate candidates. They remove no text; only the automaton, which compares actual words, does.

1. Every window of ``min_words`` words selects its lowest-hash n-gram as an anchor (a minimizer). Equal
   windows select equal anchors, so only passages around a repeated anchor can contain duplicates.
2. Each candidate passage is routed to the shards that hold the first occurrences of its window hashes.

Both passes deduplicate within each batch before the shuffle, so even the most frequent n-gram emits
one row per batch. A shard needed by many documents is replicated to as many blocks as they fill.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    checkpoint,
    prepare_documents,
    make_text_udf,
    iter_text_batches,
)
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.words import (
    WordBatch,
    flag_run_starts,
    concat_ranges,
    distinct,
    mix64,
    compute_ngram_hashes,
)
from tillhouse.operators.joins import lookup_join

_SPANS_TYPE = "array<struct<start int, end int>>"
# Longer passages are split into chunks of at most this many windows.
_WINDOWS_PER_PASSAGE = 256
_LOW_32_BITS_MASK = (1 << 32) - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_passages: int = 200,
    block_passages: int = 1000,
) -> DataFrame:
    """Remove every word in a substring of at least ``min_words`` words that also starts at an earlier position.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a
    document with a smaller id or earlier in the same document, and is evaluated on the original
    input. A shard holds about ``shard_passages`` passages of a few hundred words each, and is matched
    against about ``block_passages`` passages per task; neither setting affects the result.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its original whitespace, the
    removed ``spans`` as end-exclusive word offsets, ``n_words`` and ``n_removed``. Null texts are
    treated as empty, short texts are unchanged, and long texts are not truncated. Ids and extra
    columns are handled as in ``corpus.prepare_documents``, so a duplicated row does not match
    itself. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, got {min_words}")
    texts_df = prepare_documents(docs)
    passages_df = _find_candidate_passages(texts_df, min_words)
    blocks_df = _assign_blocks(
        _link_first_occurrences(passages_df, min_words), shard_passages, block_passages
    )
    matches_df = (
        lookup_join(blocks_df, passages_df, ["doc_id", "start"], "inner")
        .groupBy("shard", "block")
        .applyInArrow(
            lambda block: _match_block(min_words, block),
            "doc_id long, start int, end int",
        )
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"struct<text string, spans {_SPANS_TYPE}, n_words long, n_removed long>",
    )
    texts_with_spans_df = texts_df.join(
        checkpoint(_group_spans_by_document(matches_df)), "doc_id", "left"
    )
    return texts_with_spans_df.select(
        "doc_id", remove_spans_udf("text", "spans").alias("cut")
    ).select("doc_id", "cut.*")


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect each document's spans, packing each into a long with its start in the high 32 bits."""
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    return spans_df.groupBy("doc_id").agg(F.collect_list(packed_span).alias("spans"))


def _merge_spans(spans: Iterable[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent packed spans into sorted ``(start, end)`` pairs."""
    merged: list[tuple[int, int]] = []
    for span in sorted(spans):
        start, end = span >> 32, span & _LOW_32_BITS_MASK
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def _find_candidate_passages(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``text`` for passages that together cover every repeated window."""
    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, min_words),
        "anchor long, doc_id long, start int, end int",
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor"))
    candidate_spans_df = checkpoint(
        _group_spans_by_document(
            anchors_df.withColumn("uses", anchor_count).filter("uses > 1")
        )
    )
    extract_passages_udf = make_text_udf(
        partial(_extract_passages, min_words), "array<struct<start int, text string>>"
    )
    return checkpoint(
        texts_df.join(candidate_spans_df, "doc_id").select(
            "doc_id", F.inline(extract_passages_udf("text", "spans"))
        )
    )


def _get_window_starts(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and its starting word offset within that text."""
    window_counts = (words.counts - min_words + 1).clip(min=0)
    return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
        window_counts
    )


def _compute_anchor_spans(texts: list[bytes], min_words: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, text index, start and end of each run of windows that share an anchor."""
    words = WordBatch(texts)
    ngram_size = max(2 * min_words // 5, 1)
    ngram_hashes = compute_ngram_hashes(words.hashes(), ngram_size)
    # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going leftmost.
    rolling_min = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = min_words - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    text_index, start = _get_window_starts(words, min_words)
    anchor_positions = (
        rolling_min[words.bounds[text_index] + start] & _LOW_32_BITS_MASK
    ).view(np.int64)
    run_starts = np.flatnonzero(flag_run_starts(anchor_positions))
    span_lengths = np.diff(run_starts, append=len(anchor_positions)) + min_words - 1
    return (
        ngram_hashes[anchor_positions[run_starts]],
        text_index[run_starts],
        start[run_starts],
        start[run_starts] + span_lengths,
    )


def _emit_anchors(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each anchor once per batch. Spans whose anchor repeats in the batch are emitted twice under a synthetic key."""
    for batch in filter(len, batches):
        parts = []
        for texts, doc_ids in iter_text_batches(batch["text"], batch["doc_id"]):
            anchor, text_index, start, end = _compute_anchor_spans(texts, min_words)
            parts.append(
                (
                    anchor,
                    np.array(doc_ids)[text_index],
                    start.astype(np.int32),
                    end.astype(np.int32),
                )
            )
        anchor, doc_id, start, end = map(np.concatenate, zip(*parts))
        _, first_indices, inverse, counts = np.unique(
            anchor, return_index=True, return_inverse=True, return_counts=True
        )
        first_indices.sort()
        yield _make_keyed_batch(
            "anchor",
            anchor[first_indices],
            doc_id=doc_id[first_indices],
            start=start[first_indices],
            end=end[first_indices],
        )

        doc_id, start, end = (
            values[counts[inverse] > 1] for values in (doc_id, start, end)
        )
        is_span_start = flag_run_starts(doc_id) | (start > np.roll(end, 1))
        doc_id, start, end = (
            doc_id[is_span_start],
            start[is_span_start],
            end[np.roll(is_span_start, -1)],
        )
        yield from [
            _make_keyed_batch(
                "anchor",
                _make_synthetic_keys(doc_id, start),
                doc_id=doc_id,
                start=start,
                end=end,
            )
        ] * 2


def _make_synthetic_keys(*columns: np.ndarray) -> np.ndarray:
    keys = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        keys = mix64(keys + column.astype(np.uint64))
    return keys


def _make_keyed_batch(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({key_name: keys.view(np.int64), **columns})


def _extract_passages(
    min_words: int, texts: list[bytes], spans: list[list[int]]
) -> list[list[tuple[int, str]]]:
    words = WordBatch(texts)

    def decode_word_range(start: int, end: int) -> str:
        return (
            words.data[words.starts[start] : words.ends[end - 1]]
            .tobytes()
            .decode(errors="replace")
        )

    return [
        [
            (
                start,
                decode_word_range(
                    doc_offset + start,
                    doc_offset
                    + min(start + _WINDOWS_PER_PASSAGE + min_words - 1, span_end),
                ),
            )
            for span_start, span_end in _merge_spans(doc_spans)
            for start in range(
                span_start, span_end - min_words + 1, _WINDOWS_PER_PASSAGE
            )
        ]
        for doc_offset, doc_spans in zip(words.bounds.tolist(), spans)
    ]


def _link_first_occurrences(passages_df: DataFrame, min_words: int) -> DataFrame:
    """Link each passage to the passages (``first_id``, ``first_start``) where its repeated windows first occur."""
    window_hashes_df = passages_df.mapInArrow(
        partial(_emit_window_hashes, min_words), "window long, doc_id long, start int"
    )
    window_spec = (
        Window.partitionBy("window")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    links_df = window_hashes_df.withColumns(
        {
            "first_id": F.first("doc_id").over(window_spec),
            "first_start": F.first("start").over(window_spec),
            "use": F.row_number().over(window_spec),
        }
    )
    return checkpoint(links_df.filter("use > 1").drop("window", "use").distinct())


def _emit_window_hashes(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each window hash once per batch with its first passage. Synthetic keys pair later passages with that one."""
    for batch in filter(len, batches):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_id = batch["doc_id"].to_numpy()
        start = batch["start"].to_numpy()
        parts = []
        for texts, rows in iter_text_batches(
            batch["text"], pa.array(np.arange(len(batch)))
        ):
            words = WordBatch(texts)
            text_index, offset = _get_window_starts(words, min_words)
            parts.append(
                (
                    compute_ngram_hashes(words.hashes(), min_words)[
                        words.bounds[text_index] + offset
                    ],
                    text_index + rows[0],
                )
            )
        hashes, passage_rows = map(np.concatenate, zip(*parts))
        sort_order = np.argsort(hashes)
        group_starts = np.flatnonzero(flag_run_starts(hashes[sort_order]))
        first_per_group = np.minimum.reduceat(sort_order, group_starts)
        first_indices = np.sort(first_per_group)
        yield _make_keyed_batch(
            "window",
            hashes[first_indices],
            doc_id=doc_id[passage_rows[first_indices]],
            start=start[passage_rows[first_indices]],
        )

        first_occurrence = np.repeat(
            first_per_group, np.diff(group_starts, append=len(sort_order))
        )
        is_duplicate = first_occurrence != sort_order
        earlier_rows, later_rows = np.divmod(
            distinct(
                passage_rows[first_occurrence[is_duplicate]] * len(batch)
                + passage_rows[sort_order[is_duplicate]]
            ),
            len(batch),
        )
        keys = _make_synthetic_keys(
            doc_id[earlier_rows],
            start[earlier_rows],
            doc_id[later_rows],
            start[later_rows],
        )
        for rows in (earlier_rows, later_rows):
            yield _make_keyed_batch(
                "window", keys, doc_id=doc_id[rows], start=start[rows]
            )


def _assign_blocks(
    links_df: DataFrame, shard_passages: int, block_passages: int
) -> DataFrame:
    """Assign each ``shard`` and ``block`` all of the shard's reference passages (``in_shard``) and the query passages to match."""
    num_shards = (
        links_df.select("first_id", "first_start").distinct().count() // shard_passages
        + 1
    )
    routed_df = links_df.withColumn(
        "shard", F.pmod(F.xxhash64("first_id", "first_start"), F.lit(num_shards))
    )
    references_df = routed_df.selectExpr(
        "shard", "first_id AS doc_id", "first_start AS start"
    ).distinct()
    queries_df = routed_df.select("shard", "doc_id", "start").distinct()
    block_counts_df = checkpoint(
        routed_df.groupBy("shard").agg(
            F.ceil(F.count("*") / block_passages).alias("blocks")
        )
    )

    replicated_references_df = lookup_join(
        references_df, block_counts_df, "shard", "inner"
    ).selectExpr(
        "shard",
        "explode(sequence(0, blocks - 1)) AS block",
        "true AS in_shard",
        "doc_id",
        "start",
    )
    salted_queries_df = lookup_join(
        queries_df, block_counts_df, "shard", "inner"
    ).selectExpr(
        "shard",
        "pmod(xxhash64(doc_id, start, shard), blocks) AS block",
        "false AS in_shard",
        "doc_id",
        "start",
    )
    return replicated_references_df.unionByName(salted_queries_df)


def _match_block(min_words: int, block: pa.Table) -> pa.Table:
    """Build a suffix automaton from the block's reference passages and match its query passages against it."""
    sorted_block = block.sort_by(
        [("in_shard", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    columns = (
        sorted_block[name].to_pylist() for name in ("in_shard", "doc_id", "start")
    )
    automaton, duplicate_spans = SuffixAutomaton(), []
    for in_shard, doc_id, start, text in zip(
        *columns, sorted_block["text"].cast(pa.large_binary()).to_pylist()
    ):
        words = text.split()
        position = (doc_id << 32) + start
        if in_shard:
            automaton.add(words, position)
        else:
            matches = automaton.maximal_matches(words, position, min_words)
            duplicate_spans += [
                (doc_id, start + match_start, start + match_end)
                for match_start, match_end in matches
            ]
    span_type = pa.struct(
        {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    )
    return pa.Table.from_struct_array(pa.array(duplicate_spans, span_type))


def _remove_spans(
    texts: list[bytes], spans: list[list[int] | None]
) -> list[tuple[str, list[tuple[int, int]], int, int]]:
    """Remove each span and its trailing whitespace from the corresponding text."""
    words, results = WordBatch(texts), []
    for row, (text, doc_spans) in enumerate(zip(texts, spans)):
        removed_spans, kept_segments, position = _merge_spans(doc_spans or ()), [], 0
        word_starts = (
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.text_starts[row]
        )
        for start, end in removed_spans:
            kept_segments.append(text[position : word_starts[start]])
            position = word_starts[end] if end < len(word_starts) else len(text)
        remaining_text = b"".join([*kept_segments, text[position:]]).decode(
            errors="replace"
        )
        results.append(
            (
                remaining_text,
                removed_spans,
                len(word_starts),
                sum(end - start for start, end in removed_spans),
            )
        )
    return results
