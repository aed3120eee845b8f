"""Feature extraction and logistic models for the two views used by the quality classifier.

The content view holds character class frequencies and word repetition statistics. The page view
holds features that do not depend on the wording: metadata, size and layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.functions.text import quoted
from tillhouse.llm.corpus import prepare_documents, make_text_udf
from tillhouse.llm.labels import sigmoid, softplus
from tillhouse.llm.words import (
    WordBatch,
    flag_run_starts,
    distinct,
    compute_ngram_hashes,
)

VIEWS = ("content", "page")

# Character classes whose frequencies are content features. Non-ASCII bytes count as lowercase letters.
_CHARACTER_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"|/\\<>=_~^",
    b"#$%&*+@",
    b"()[]{}\"'`-",
)
_CHARACTER_CLASS_MATRIX = np.array(
    [[byte in char_class for byte in range(256)] for char_class in _CHARACTER_CLASSES],
    float,
)
_SHORT_WORD_LENGTH = 3
_CATEGORY_HASH_BUCKETS = 128
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.7, 0.9, 0.98, 1)
_MAX_NEWTON_STEPS = 25


def extract_view_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and one struct column per view, holding ``numbers`` and hashed ``categories``.

    Numeric metadata columns become numeric features, with null and non-finite values set to 0. All
    other metadata columns become categorical features, with null as its own category.
    """
    texts_df = prepare_documents(docs, *metadata)
    numeric_columns = [
        name
        for name in metadata
        if isinstance(texts_df.schema[name].dataType, NumericType)
    ]
    scaled_values = (F.asinh(quoted(name)) for name in numeric_columns)
    numeric_features = F.array(
        *(
            F.when(F.abs(value) < float("inf"), value).otherwise(0)
            for value in scaled_values
        )
    )
    category_buckets = (
        F.pmod(F.xxhash64(F.lit(name), quoted(name)), _CATEGORY_HASH_BUCKETS)
        for name in metadata
        if name not in numeric_columns
    )
    text_features = make_text_udf(
        _extract_text_features, "struct<content array<float>, layout array<float>>"
    )("text")
    view_schema = "struct<numbers array<float>, categories array<int>>"
    return texts_df.select(
        "doc_id",
        F.struct(text_features["content"], F.array())
        .cast(view_schema)
        .alias("content"),
        F.struct(
            F.concat(text_features["layout"], numeric_features.cast("array<float>")),
            F.array(*category_buckets),
        )
        .cast(view_schema)
        .alias("page"),
    )


class ViewModel(NamedTuple):
    """A logistic model that is piecewise linear in each numeric feature, with ``knots`` at quantiles."""

    knots: np.ndarray
    weights: np.ndarray

    def logits(self, view: pa.StructArray) -> np.ndarray:
        """Return the log odds that each row is high quality."""
        return compute_logits(build_design_matrix(view, self.knots), self.weights)


def compute_quantile_knots(view: pa.StructArray) -> np.ndarray:
    """Compute quantile knots for each numeric feature. The view must not be empty."""
    return np.quantile(_field_to_matrix(view, "numbers"), _KNOT_QUANTILES, axis=0)


def build_design_matrix(view: pa.StructArray, knots: np.ndarray) -> np.ndarray:
    """Build model inputs: a piecewise linear encoding of numeric features and an indicator per category."""
    numeric_features = _field_to_matrix(view, "numbers")
    categories = _field_to_matrix(view, "categories")
    linear_basis = (
        (numeric_features[:, None] - knots[:-1]) / np.diff(knots, axis=0).clip(min=1e-6)
    ).clip(0, 1)
    indicators = np.zeros((len(view), _CATEGORY_HASH_BUCKETS if categories.size else 0))
    np.put_along_axis(indicators, categories, 1, axis=1)
    return np.hstack([linear_basis.reshape(len(view), -1), indicators])


def compute_logits(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the logits of a logistic model. The last weight is the intercept."""
    return (inputs * weights[:-1]).sum(axis=1) + weights[-1]


def fit_logistic(
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method with step halving, and return its weights."""
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.append(np.full(inputs.shape[1], ridge), ridge / 100)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            sample_weights @ (softplus(logits) - labels * logits)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (sample_weights * (probabilities - labels))
            + penalty * weights
        )
        weighted_design = (
            design_matrix
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _field_to_matrix(view: pa.StructArray, field: str) -> np.ndarray:
    return view.field(field).flatten().to_numpy().reshape(len(view), -1)


def _extract_text_features(texts: list[bytes]) -> list[tuple[list[float], list[float]]]:
    words = WordBatch(texts)
    word_hashes = words.hashes()
    word_lengths = words.ends - words.starts
    trigram_hashes = compute_ngram_hashes(word_hashes, 3)
    features = []
    for text, (start, end) in zip(texts, pairwise(words.bounds.tolist())):
        content_features = _extract_content_features(
            text,
            word_hashes[start:end],
            trigram_hashes[start : max(end - 2, 0)],
            word_lengths[start:end],
        )
        features.append((content_features, _extract_layout_features(text, end - start)))
    return features


def _extract_content_features(
    text: bytes,
    word_hashes: np.ndarray,
    trigram_hashes: np.ndarray,
    word_lengths: np.ndarray,
) -> list[float]:
    char_class_ratios = (
        _CHARACTER_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    word_frequencies = np.diff(
        np.flatnonzero(flag_run_starts(np.sort(word_hashes))), append=len(word_hashes)
    )
    counts = (
        len(word_frequencies),
        word_frequencies.max(initial=0),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(trigram_hashes) - len(distinct(trigram_hashes)),
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH),
    )
    return [
        *char_class_ratios.tolist(),
        *(float(count) / max(len(word_hashes), 1) for count in counts),
    ]


def _extract_layout_features(text: bytes, num_words: int) -> list[float]:
    line_lengths = [len(line) for line in text.split(b"\n")]
    return np.log1p(
        [
            len(text),
            len(line_lengths),
            max(line_lengths),
            len(text) / len(line_lengths),
            len(text) / max(num_words, 1),
        ]
    ).tolist()
