"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses page features. In each co-training round,
both score all unlabelled documents, and each one's most confident predictions become pseudo-labels
for the other. Finally, each view is calibrated on out-of-fold predictions, and a logistic
regression blends the two calibrated views.

Text is read once. The rounds run on checkpointed features and collect only the selected rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import create_local_df
from tillhouse.llm.corpus import checkpoint, make_struct_array
from tillhouse.llm.labels import clean_labels, stratified_sample
from tillhouse.llm.quality_views import (
    VIEWS,
    ViewModel,
    extract_view_features,
    build_design_matrix,
    fit_logistic,
    compute_logits,
    compute_quantile_knots,
)

_NUM_FOLDS = 3
# Up to this rank, Spark applies a window's top-k limit before the shuffle as well as after it.
_MAX_PSEUDO_LABELS_PER_CLASS = 1000
# Sample weight of a pseudo-label relative to a ground-truth label.
_PSEUDO_LABEL_WEIGHT = 0.5


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    examples_per_class: int = 5_000,
    exchanges: int = 3,
    growth: float = 0.1,
    confidence: float = 0.9,
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and ``label``, where 1 is high quality) and score every document.

    ``metadata`` lists the columns used by the page view. Training uses at most ``examples_per_class``
    labelled documents per class and runs ``exchanges`` co-training rounds. In each round, a view adds
    up to ``growth`` times a class's labelled count as pseudo-labels, capped at 1,000, all with a
    predicted probability of at least ``confidence``.

    Returns one row per document: ``doc_id``, ``score``, ``content_score`` and ``page_score`` (scores
    range from 0 to 1), and ``pseudo_labelled``. Null and empty texts are scored normally, and long
    texts are not truncated. Null labels are ignored; with no labels, all scores are 0.5. Confidence
    ties are broken by id. Ids and extra columns are handled as in ``corpus.prepare_documents``.
    Empty input returns no rows.
    """
    features_df = checkpoint(extract_view_features(docs, metadata))
    labelled = (
        stratified_sample(features_df, labels, examples_per_class)
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(labelled):
        default_scores = (
            F.lit(0.5).alias(name) for name in ("score", "content_score", "page_score")
        )
        return features_df.select(
            "doc_id", *default_scores, F.lit(False).alias("pseudo_labelled")
        )

    learners = {view: _ViewLearner(view, labelled) for view in VIEWS}
    class_counts = np.bincount(labelled["label"].to_numpy(), minlength=2)
    quotas = [
        min(math.ceil(growth * count), _MAX_PSEUDO_LABELS_PER_CLASS)
        for count in class_counts
    ]
    unlabelled_df = checkpoint(
        features_df.join(clean_labels(labels), "doc_id", "left_anti")
    )
    pseudo_labelled_ids: set[int] = set()

    def build_pseudo_labelled_df() -> DataFrame:
        rows = [(doc_id, True) for doc_id in pseudo_labelled_ids]
        return F.broadcast(
            create_local_df(
                docs.sparkSession, rows, "doc_id long, pseudo_labelled boolean"
            )
        )

    for _ in range(exchanges):
        models = {view: learner.fit() for view, learner in learners.items()}
        pseudo_labels = _select_most_confident(
            unlabelled_df.join(build_pseudo_labelled_df(), "doc_id", "left_anti"),
            models,
            quotas,
            confidence,
        )
        for view, learner in learners.items():
            learner.add(pseudo_labels.filter(pc.field("teacher") != view))
        pseudo_labelled_ids.update(pseudo_labels["doc_id"].to_pylist())

    scored_df = _calibrate_and_blend(features_df, learners, labelled)
    return scored_df.join(build_pseudo_labelled_df(), "doc_id", "left").fillna(
        {"pseudo_labelled": False}
    )


class _ViewLearner:
    """Trains one view's model on the labelled rows, followed by pseudo-labelled rows from the other view."""

    def __init__(self, view: str, labelled: pa.Table):
        self._view = view
        self._knots = compute_quantile_knots(labelled[view].combine_chunks())
        self._inputs = build_design_matrix(labelled[view].combine_chunks(), self._knots)
        self._labels = labelled["label"].to_numpy()
        self._weights = labelled["weight"].to_numpy()
        # Assign rows round-robin in label order so that the folds are stratified.
        self._folds = np.argsort(np.argsort(self._labels, kind="stable")) % _NUM_FOLDS

    def add(self, pseudo_labels: pa.Table) -> None:
        if len(pseudo_labels):
            self._inputs = np.vstack(
                [
                    self._inputs,
                    build_design_matrix(
                        pseudo_labels[self._view].combine_chunks(), self._knots
                    ),
                ]
            )
            self._labels = np.append(self._labels, pseudo_labels["label"].to_numpy())
            self._weights = np.append(
                self._weights, np.full(len(pseudo_labels), _PSEUDO_LABEL_WEIGHT)
            )

    def fit(self) -> ViewModel:
        return ViewModel(
            self._knots, fit_logistic(self._inputs, self._labels, self._weights)
        )

    def unseen_logits(self) -> np.ndarray:
        """Return the out-of-fold logit for each labelled row."""
        logits = np.zeros(len(self._folds))
        for fold in range(_NUM_FOLDS):
            fold_indices = np.flatnonzero(self._folds == fold)
            train_data = (
                np.delete(values, fold_indices, axis=0)
                for values in (self._inputs, self._labels, self._weights)
            )
            logits[fold_indices] = compute_logits(
                self._inputs[fold_indices], fit_logistic(*train_data)
            )
        return logits


def _predict_view_logits(models: Mapping[str, ViewModel]) -> Column:
    @F.arrow_udf("struct<content double, page double>")
    def predict_logits(content: pa.Array, page: pa.Array) -> pa.Array:
        return make_struct_array(
            content=models["content"].logits(content), page=models["page"].logits(page)
        )

    return predict_logits(*VIEWS)


def _select_most_confident(
    unlabelled_df: DataFrame,
    models: Mapping[str, ViewModel],
    quotas: list[int],
    confidence: float,
) -> pa.Table:
    """Collect the most confident predictions for each view (``teacher``) and predicted ``label``."""
    predictions_df = unlabelled_df.withColumn(
        "logits", _predict_view_logits(models)
    ).selectExpr(
        *unlabelled_df.columns,
        "stack(2, 'content', logits.content, 'page', logits.page) AS (teacher, logit)",
    )
    confident_df = predictions_df.filter(
        F.abs("logit") >= math.log(confidence / (1 - confidence))
    )
    rank = F.row_number().over(
        Window.partitionBy("teacher", "label").orderBy(F.abs("logit").desc(), "doc_id")
    )
    ranked_df = confident_df.withColumn(
        "label", (F.col("logit") > 0).cast("int")
    ).withColumn("rank", rank)
    selected_df = ranked_df.filter(
        (F.col("rank") <= max(quotas))
        & (F.col("rank") <= F.lit(quotas)[F.col("label")])
    )
    return selected_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("teacher", "ascending")]
    )


def _calibrate_and_blend(
    features_df: DataFrame, learners: Mapping[str, _ViewLearner], labelled: pa.Table
) -> DataFrame:
    """Score all rows with each view, calibrated by Platt scaling, and with a blend of the two."""
    labels_and_weights = labelled["label"].to_numpy(), labelled["weight"].to_numpy()
    blend_inputs, calibrated_logits = [], []
    for view, learner in learners.items():
        out_of_fold_logits = learner.unseen_logits()[:, None]
        slope, intercept = calibration = fit_logistic(
            out_of_fold_logits, *labels_and_weights
        )
        blend_inputs.append(compute_logits(out_of_fold_logits, calibration))
        calibrated_logits.append(
            F.col("logits")[view] * float(slope) + float(intercept)
        )
    *view_weights, intercept = fit_logistic(
        np.column_stack(blend_inputs), *labels_and_weights
    ).tolist()
    blended_logit = (
        sum(logit * weight for logit, weight in zip(calibrated_logits, view_weights))
        + intercept
    )

    score_names = ["score", *(f"{view}_score" for view in learners)]
    probabilities = (
        (1 / (1 + F.exp(-logit))).alias(name)
        for logit, name in zip([blended_logit, *calibrated_logits], score_names)
    )
    models = {view: learner.fit() for view, learner in learners.items()}
    return features_df.withColumn("logits", _predict_view_logits(models)).select(
        "doc_id", *probabilities
    )
