"""Tests for the number of times staging scans the order lines export."""

from tests import shop
from tests.support import collect_sorted_rows
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse import curation


def test_staging_scans_order_lines_at_most_four_times(spark, curated):
    expected = collect_sorted_rows(curated.staging("order_items").checked())
    lines_df = materialize(shop.exports(spark)["order_items"])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    curation.stage(
        curated,
        Exports(lambda _: lines_df.mapInArrow(count_rows, lines_df.schema)),
        ["order_items"],
    )
    assert collect_sorted_rows(curated.staging("order_items").checked()) == expected
    assert rows_read.value <= 4 * lines_df.count()
