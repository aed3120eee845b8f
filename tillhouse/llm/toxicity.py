"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences, and is toxic if any sentence is. A logistic model over word
features gives each sentence a probability, and the document score is their noisy-OR,
``1 - prod(1 - p)``. Only documents are labelled, but fitting the noisy-OR also trains the
sentence model to locate the toxic sentences.

Spark selects the features (called cues in the schemas) and converts the examples to sparse bags.
Only these are collected to the driver for training. Scoring reads each full text once and does
not shuffle any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    checkpoint,
    prepare_documents,
    deduplicate_by_doc_id,
    make_struct_array,
    make_text_udf,
    iter_text_batches,
)
from tillhouse.llm.labels import stratified_sample, sigmoid, softplus
from tillhouse.llm.words import ALPHANUMERIC_MASK, WordBatch, flag_run_starts, mix64

# A word's features are the word itself and its prefixes of these lengths, which its inflections share.
_STEM_BYTES = (5, 7)
# Non-ASCII punctuation and spaces: the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = re.compile("[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")
_SENTENCE_TERMINATORS = list(b".!?")
_FILTER_BITS = 20
# A feature must be at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 3
_STEPS = 500
_STEP_SIZE = 0.3
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99
# Log odds of a sentence with no features. It takes about 100,000 such sentences to flag a document.
_BIAS = -12.0
# Noisy-OR leak: the probability of a toxic label that no sentence explains. It avoids fitting label noise.
_LEAK = 0.02
# Fraction of a toxic example's sentences masked at each step. Without dropout, the first few toxic
# terms would explain every example and the rest would never be learned.
_DROPOUT_RATE = 0.65


class ToxicityModel(NamedTuple):
    """A sentence's log odds are ``bias`` plus its feature ``weights``; ``cues`` holds the sorted feature hashes."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 20_000,
    max_example_bytes: int = 250_000,
    max_features: int = 20_000,
    l1_penalty: float = 0.05,
) -> ToxicityModel:
    """Train a sentence model from ``labels``, which has ``doc_id`` and ``label`` columns (1 is toxic).

    Training samples at most ``examples_per_class`` documents per label, drops those larger than
    ``max_example_bytes``, and selects at most ``max_features`` features. ``l1_penalty`` is the L1
    regularisation strength. Null labels are ignored. With no toxic examples, the model flags nothing.
    """
    texts = prepare_documents(docs)
    sample = stratified_sample(texts, labels, examples_per_class).filter(
        F.octet_length("text") <= max_example_bytes
    )
    sample = checkpoint(sample)
    features = _select_top_features(sample, max_features)
    bag_udf = make_text_udf(
        partial(_build_feature_bags, features),
        "struct<sentences long, sentence array<int>, cue array<int>>",
    )
    bags = (
        sample.select("doc_id", "label", "weight", bag_udf("text").alias("bag"))
        .toArrow()
        .flatten()
    )
    return _fit_noisy_or(
        features,
        bags.filter(pc.field("bag.sentences") > 0).sort_by("doc_id"),
        l1_penalty,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and ``offending`` sentences.

    Each offending sentence has a ``start`` and an exclusive ``end`` in code points, and its own ``score``.
    They are the sentences that reach the threshold or, if only the document does, its top-scoring ones.
    Null, empty and wordless texts score 0, and long texts are not truncated. Ids and extra columns
    are handled as in ``corpus.prepare_documents``. Empty input returns no rows.
    """
    return (
        prepare_documents(docs)
        .select("doc_id", _toxicity_score_column(model, threshold).alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return deduplicate_by_doc_id(docs).filter(
        _toxicity_score_column(model, threshold)["score"] < threshold
    )


class _SentenceBatch:
    """A batch of texts split into sentences, at line breaks and at terminators followed by whitespace."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = WordBatch(
            [_normalise_text(text) for text in texts], ALPHANUMERIC_MASK
        )
        spaces = np.flatnonzero(words.data <= ord(" "))
        sentence_breaks = spaces[
            (words.data[spaces] == ord("\n"))
            | np.isin(words.data[spaces - 1], _SENTENCE_TERMINATORS)
        ]
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[0] = is_sentence_start[
            np.searchsorted(words.starts, sentence_breaks)
        ] = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every feature occurrence."""
        sentence_idx = [self.of_word]
        hashes = [self.words.hashes()]
        for length in _STEM_BYTES:
            long_word_idx = np.flatnonzero(
                self.words.ends - self.words.starts >= length
            )
            sentence_idx.append(self.of_word[long_word_idx])
            hashes.append(
                mix64(self.words.read(self.words.starts[long_word_idx], length))
            )
        return np.concatenate(sentence_idx), np.concatenate(hashes)

    def hits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of the distinct matches with ``features``, in sentence order."""
        sentence_idx, hashes = self.cues()
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[features >> 64 - _FILTER_BITS] = True
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        feature_idx = np.searchsorted(features, hashes[candidates]).clip(
            max=len(features) - 1
        )
        is_match = features[feature_idx] == hashes[candidates]
        return np.divmod(
            np.unique(
                sentence_idx[candidates[is_match]] * len(features)
                + feature_idx[is_match]
            ),
            max(len(features), 1),
        )

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        continuation_offsets = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.words.text_starts[self.owners[sentence_idx]],
                self.words.starts[self.word_bounds[sentence_idx]],
                self.words.ends[self.word_bounds[sentence_idx + 1] - 1],
            )
        )
        return start - text_start, end - text_start


def _normalise_text(text: bytes) -> bytes:
    """Lowercase the text and replace non-ASCII punctuation with spaces, preserving the code point count."""
    if text.isascii():
        return text.lower()
    # The dotted capital I is the only letter that gains a code point when lowercased.
    return _UNICODE_PUNCTUATION_PATTERN.sub(
        " ", text.decode(errors="replace").replace("İ", "i").lower()
    ).encode()


def _select_top_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic examples."""
    label_counts = dict(sample.groupBy("label").count().collect())
    num_toxic = label_counts.get(1, 0)
    num_clean = label_counts.get(0, 0)
    toxic_rate = num_toxic / max(num_toxic + num_clean, 1)
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_features_by_class, "cue long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = counts.filter(
        f"toxic > 1 AND toxic * {num_clean} >= {_MIN_LIFT} * clean * {num_toxic}"
    )
    association_score = F.expr(
        f"(toxic - {toxic_rate}D * (toxic + clean)) / sqrt(toxic + clean)"
    )
    top_features = (
        candidates.orderBy(association_score.desc(), "cue")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(top_features["cue"].to_numpy().view(np.uint64))


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield, per batch of examples, the number of toxic and clean documents containing each feature."""
    for batch in batches:
        for texts, labels in iter_text_batches(batch["text"], batch["label"]):
            sentences = _SentenceBatch(texts)
            sentence_idx, hashes = sentences.cues()
            features, inverse = np.unique(hashes, return_inverse=True)
            pair_keys = np.sort(inverse * len(texts) + sentences.owners[sentence_idx])
            feature_idx, text_idx = np.divmod(
                pair_keys[flag_run_starts(pair_keys)], len(texts)
            )
            counts = np.bincount(
                2 * feature_idx + np.array(labels)[text_idx],
                minlength=2 * len(features),
            )
            yield pa.record_batch(
                {
                    "cue": features.view(np.int64),
                    "toxic": counts[1::2],
                    "clean": counts[::2],
                }
            )


def _build_feature_bags(features: np.ndarray, texts: list[bytes]) -> pa.Array:
    sentences = _SentenceBatch(texts)
    sentence_idx, feature_idx = sentences.hits(features)
    offsets = np.searchsorted(sentence_idx, sentences.bounds)
    return make_struct_array(
        sentences=np.diff(sentences.bounds),
        sentence=pa.ListArray.from_arrays(offsets, sentence_idx),
        cue=pa.ListArray.from_arrays(offsets, feature_idx),
    )


def _fit_noisy_or(
    features: np.ndarray, bags: pa.Table, l1_penalty: float
) -> ToxicityModel:
    """Maximise the likelihood of the document labels with Adam, constraining weights to be non-negative."""
    labels, sample_weights, sentence_counts = (
        bags[name].to_numpy() for name in ("label", "weight", "bag.sentences")
    )
    if not labels.any():
        return ToxicityModel(features[:0], np.zeros(0), _BIAS)
    hit_feature = pc.list_flatten(bags["bag.cue"]).to_numpy().astype(np.int64)
    hit_bag = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["bag.cue"]).to_numpy()
    )
    is_sentence_start = flag_run_starts(hit_bag) | flag_run_starts(
        pc.list_flatten(bags["bag.sentence"]).to_numpy()
    )
    hit_sentence = np.cumsum(is_sentence_start) - 1
    sentence_bag = hit_bag[is_sentence_start]
    # Sentences with no features all have the same probability, so each bag only needs their count.
    featureless_counts = sentence_counts - np.bincount(
        sentence_bag, minlength=len(bags)
    )
    keep_prob = np.where(labels[sentence_bag], 1 - _DROPOUT_RATE, 1)
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        keep_mask = rng.random(len(sentence_bag)) < keep_prob
        sentence_hazards = softplus(
            bias
            + keep_mask
            * np.bincount(hit_sentence, weights[hit_feature], len(sentence_bag))
        )
        bag_hazards = (
            np.bincount(sentence_bag, sentence_hazards, len(bags))
            + featureless_counts * softplus(bias)
            + _LEAK
        )
        bag_grad = sample_weights * np.where(
            labels, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1
        )
        sentence_grad = (
            keep_mask * bag_grad[sentence_bag] * -np.expm1(-sentence_hazards)
        )
        return (
            np.bincount(hit_feature, sentence_grad[hit_sentence], len(features))
            + l1_penalty
        )

    # Start the bias at the log base rate so that features get a gradient, then anneal it as they are learned.
    initial_bias = np.log(
        (sample_weights * labels).sum() / (sample_weights * sentence_counts).sum()
    )
    weights, first_moment, second_moment = np.zeros((3, len(features)))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(
            weights, np.interp(step, [0, _STEPS / 2], [initial_bias, _BIAS])
        )
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (grad**2 - second_moment)
        # An epsilon of 1 damps updates to features with little evidence, so that frequent ones are fitted first.
        weights = (
            weights
            - _STEP_SIZE
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1)
        ).clip(min=0)
    return ToxicityModel(features[weights > 0], weights[weights > 0], _BIAS)


def _toxicity_score_column(model: ToxicityModel, threshold: float) -> Column:
    return_type = "struct<score double, offending array<struct<start long, end long, score double>>>"
    return make_text_udf(partial(_score_texts, model, threshold), return_type)("text")


def _score_texts(
    model: ToxicityModel, threshold: float, texts: list[bytes]
) -> pa.Array:
    sentences = _SentenceBatch(texts)
    text_idx = sentences.owners
    sentence_idx, feature_idx = sentences.hits(model.cues)
    logits = model.bias + np.bincount(
        sentence_idx, model.weights[feature_idx], len(text_idx)
    )
    scores = 1 - np.exp(-np.bincount(text_idx, softplus(logits), len(texts)))

    sentence_probs = sigmoid(logits)
    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, text_idx, sentence_probs)
    offending_idx = np.flatnonzero(
        (scores[text_idx] >= threshold)
        & (sentence_probs >= max_probs.clip(max=threshold)[text_idx])
    )
    start, end = sentences.spans(offending_idx)
    offending = make_struct_array(
        start=start, end=end, score=sentence_probs[offending_idx]
    )
    offsets = np.searchsorted(offending_idx, sentences.bounds)
    return make_struct_array(
        score=scores, offending=pa.ListArray.from_arrays(offsets, offending)
    )
