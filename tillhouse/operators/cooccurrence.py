"""Exact top-N item co-occurrence across baskets, even when some baskets contain most of the items.

The number of pairs is quadratic in basket size. Three optimisations limit the cost without
changing any count:

* Items in fewer baskets than the minimum support are pruned first.
* A pair with a support of at least n also occurs outside the n - 1 largest baskets, so these are not
  expanded. Each item carries a membership bitmask for them, and a pair found elsewhere adds the
  number of shared bits to its count.
* All other baskets are split into blocks, and each pair of blocks is expanded independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

# Maximum number of baskets excluded from expansion: one per bit of a non-negative bigint.
_MAX_EXCLUDED_ITEMS = 63


def rank_cooccurring_items(
    basket_items: DataFrame, top_n: int, min_support: int, block_items: int = 250
) -> DataFrame:
    """Rank, for each ``item``, the ``top_n`` items that share at least ``min_support`` baskets with it.

    ``basket_items`` must hold distinct, non-null (``basket``, ``item``) rows and is read several times. The
    result has ``item``, ``companion``, ``shared`` and ``rank``; ties are broken by ascending ``companion``.
    """
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(F.desc("count"), "basket")
    )
    largest_baskets = [
        row.basket
        for row in basket_sizes.take(min(min_support - 1, _MAX_EXCLUDED_ITEMS))
    ]
    basket_bits = (
        (F.col("basket") == basket).cast("long") * (1 << position)
        for position, basket in enumerate(largest_baskets)
    )
    basket_mask = sum(basket_bits, F.lit(0))
    item_stats = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(basket_mask).alias("in_largest")
    )
    frequent_items = item_stats.filter(F.col("baskets") >= min_support).drop("baskets")
    items_to_pair = materialize(
        lookup_join(
            basket_items.filter(basket_mask == 0), frequent_items, "item", "inner"
        )
    )

    grouped_pairs = generate_basket_pairs(items_to_pair, block_items).groupBy(
        "a.item", F.col("b.item").alias("companion")
    )
    pair_counts = grouped_pairs.agg(
        F.expr("count(*) + max(bit_count(a.in_largest & b.in_largest)) AS shared")
    )
    symmetric_pairs = pair_counts.filter(F.col("shared") >= min_support).selectExpr(
        "stack(2, item, companion, companion, item) AS (item, companion)", "shared"
    )
    # Spark also applies this rank limit before the shuffle, so a popular item does not cause a skewed task.
    window = Window.partitionBy("item").orderBy(F.desc("shared"), "companion")
    return symmetric_pairs.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_n
    )


def generate_basket_pairs(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Return every pair of rows within a ``basket`` as structs ``a`` and ``b``, with ``a.item < b.item``."""
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_items).cast("int").alias("blocks")
    )
    with_block_counts = lookup_join(
        basket_items, materialize(block_counts.filter("blocks > 1")), "basket"
    ).fillna({"blocks": 1})
    replicated = with_block_counts.withColumn(
        "block", F.pmod(F.hash("item"), "blocks")
    ).select(
        "basket",
        F.struct(
            *(name for name in basket_items.columns if name != "basket"), "block"
        ).alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    keyed = replicated.selectExpr(
        "basket",
        "least(row.block, other) AS low",
        "greatest(row.block, other) AS high",
        "row",
    )
    # An explicit partition count stops AQE from coalescing a large basket's blocks, which are small in bytes, into one task.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_pair_key = ("basket", "low", "high")
    block_pairs = (
        keyed.repartition(num_partitions, *block_pair_key)
        .groupBy(*block_pair_key)
        .agg(F.collect_list("row").alias("rows"))
    )
    pairs = block_pairs.withColumn("a", F.explode("rows")).withColumn(
        "b", F.explode("rows")
    )
    return pairs.filter(
        "a.item < b.item AND (low = high OR a.block <> b.block)"
    ).select("a", "b")
