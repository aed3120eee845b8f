"""Predict the probability that an order line is returned, using features available at order time."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import create_local_df
from tillhouse.models import logistic
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

# Prices and quantities are bucketed on a log scale, so that training rows aggregate into few groups.
_FEATURES = {
    "category": "lower(category)",
    "channel": "channel",
    "price_level": "round(ln(1 + greatest(double(unit_price), 0)), 1) - 3",
    "quantity_level": "round(ln(1 + double(quantity)), 0)",
    "discount_level": "round(10 * least(greatest(double(discount_pct), 0), 1), 1)",
}


def build_line_examples(first_sales: DataFrame) -> DataFrame:
    """Build one row per line id in the star schema's ``first_sales``, with features and the ``returned`` label."""
    lines = first_sales.filter("order_item_id IS NOT NULL")
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return lines.selectExpr(
        "order_item_id", "order_date", "qty_returned > 0 AS returned", *feature_exprs
    )


def train(examples: DataFrame, path: str) -> None:
    """Train on the output of ``build_line_examples`` and save the model as a new version under ``path``.

    Earlier versions are retained, and the ``latest`` pointer is updated only after the save completes.
    """
    spark = examples.sparkSession
    version = f"v{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    logistic.fit(examples, list(_FEATURES), "returned").save(f"{path}/{version}")
    Table(spark, f"{path}/latest").replace(
        create_local_df(spark, [(version,)], "version string")
    )
    log.info("return risk model saved as %s/%s", path, version)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Add ``return_probability`` to the output of ``build_line_examples``, using the latest model under ``path``."""
    latest_pointer = Table(examples.sparkSession, f"{path}/latest")
    if not latest_pointer.exists():
        raise FileNotFoundError(f"no model has been saved under {path}")
    model = PipelineModel.load(f"{path}/{latest_pointer.read().first().version}")
    return logistic.with_probability(examples, model, "return_probability").drop(
        *_FEATURES
    )
