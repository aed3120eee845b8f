"""Best-fit bin packing, planned on the driver from a size histogram and applied in Spark.

Items of equal size are interchangeable, as are bins with equal free space. The plan run-length
encodes both, so its length depends on the number of distinct sizes rather than the number of items.
Spark numbers the items by descending size, and each row then looks up its bin in the broadcast plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.balanced_tree import Tree, insert, pop_ceiling
from tillhouse.llm.corpus import make_struct_array
from tillhouse.operators.ordering import with_row_number

# (size, item count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """Assignment of a run of equal-sized items to consecutive bins.

    ``item`` and ``bin`` are the first item and bin indices. Each bin gets ``per_bin`` items, starting at ``offset``.
    """

    item: int
    size: int
    bin: int
    per_bin: int
    offset: int


class BestFitPacker:
    """Incremental best-fit packer. Runs of open bins are kept in an AVL tree as (free space, first bin, count)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self.placements: list[Placement] = []
        self._open: Tree | None = None

    def place(self, item_index: int, size: int, count: int) -> None:
        """Place each of ``count`` items in the fullest bin that fits it. An oversized item gets its own bin."""
        while count:
            best_fit, self._open = pop_ceiling(self._open, (size,))
            free_space, first_bin, num_bins = best_fit or self._new_bins(
                -(-count // max(self.capacity // size, 1))
            )
            # The selected bin remains the best fit until no more items fit in it.
            per_bin = min(max(free_space // size, 1), count)
            num_filled = min(num_bins, count // per_bin)
            self.placements.append(
                Placement(
                    item_index, size, first_bin, per_bin, self.capacity - free_space
                )
            )
            self._keep_open(free_space - per_bin * size, first_bin, num_filled)
            self._keep_open(free_space, first_bin + num_filled, num_bins - num_filled)
            item_index = item_index + num_filled * per_bin
            count = count - num_filled * per_bin

    def start_bins(self, count: int, item_runs: Iterable[tuple[int, int]]) -> None:
        """Open ``count`` bins, each with one item from every (first item index, size) run in ``item_runs``."""
        free_space, first_bin, _ = self._new_bins(count)
        for item_index, size in item_runs:
            self.placements.append(
                Placement(item_index, size, first_bin, 1, self.capacity - free_space)
            )
            free_space -= size
        self._keep_open(free_space, first_bin, count)

    def _new_bins(self, count: int) -> tuple[int, int, int]:
        self.bins += count
        return self.capacity, self.bins - count, count

    def _keep_open(self, free_space: int, first_bin: int, count: int) -> None:
        if free_space > 0 and count:
            self._open = insert(self._open, (free_space, first_bin, count))


def best_fit_decreasing(histogram: Histogram, capacity: int) -> BestFitPacker:
    """Plan a best-fit decreasing packing, equivalent to placing the items one at a time, largest first."""
    packer, item_index = BestFitPacker(capacity), 0
    for size, count in histogram:
        packer.place(item_index, size, count)
        item_index += count
    return packer


def collect_size_histogram(items_df: DataFrame) -> Histogram:
    """Collect the item count for each ``size``. The caller must bound the number of distinct sizes."""
    return sorted(map(tuple, items_df.groupBy("size").count().collect()), reverse=True)


def apply_packing(
    packer: BestFitPacker, items_df: DataFrame, *tiebreakers: str
) -> DataFrame:
    """Add ``bin`` and ``offset`` columns to the materialised items that the packing was planned for.

    Items of equal ``size`` are ordered by the ``tiebreakers`` columns.
    """
    placements = np.array(sorted(packer.placements), np.int64).reshape(
        -1, len(Placement._fields)
    )
    broadcast_plan = items_df.sparkSession.sparkContext.broadcast(placements.T.copy())

    @F.arrow_udf("struct<bin long, offset long>")
    def assign_bins(item_indices: pa.Array) -> pa.Array:
        indices = item_indices.to_numpy()
        run = Placement(
            *broadcast_plan.value[
                :, np.searchsorted(broadcast_plan.value[0], indices, "right") - 1
            ]
        )
        bin_delta, index_in_bin = np.divmod(indices - run.item, run.per_bin)
        return make_struct_array(
            bin=run.bin + bin_delta, offset=run.offset + index_in_bin * run.size
        )

    numbered_df = with_row_number(items_df, [F.desc("size"), *tiebreakers], "number")
    return numbered_df.withColumn("place", assign_bins(F.col("number") - 1)).select(
        *items_df.columns, "place.*"
    )
