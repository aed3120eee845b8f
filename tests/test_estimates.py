"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import get_sample_folder, query_star_schema
from tillhouse.reports import queries


@pytest.fixture(params=["sample", "odd"])
def folder(request, folders):
    return get_sample_folder("sf0.1") if request.param == "sample" else folders["odd"]


def is_count_within_tolerance(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_order_counts_are_within_tolerance(spark, folder):
    sql = """SELECT year_month, segment_at_order, sum(montant_net_de_retours)::DOUBLE, count(DISTINCT order_id)
                FROM fact GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in query_star_schema(folder, sql)}
    estimates = queries.approx_average_basket(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        revenue, order_count = exact[row[:2]]
        assert is_count_within_tolerance(row.nb_commandes, order_count)
        assert (row.ca_net_total, row.panier_moyen) == pytest.approx(
            (revenue, revenue / row.nb_commandes)
        )


def test_rollup_deduplicates_buyers_across_months(spark, folder):
    sql = """SELECT category, period, count(*), count(DISTINCT customer_id)
                FROM (SELECT *, unnest([year_month, year_quarter, year_month[:4], 'all']) AS period FROM fact)
                JOIN latest_products USING (product_id) WHERE customer_id IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in query_star_schema(folder, sql)}
    estimates = queries.approx_buyers_rollup(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        fact_row_count, buyer_count = exact[row[:2]]
        assert row.fact_rows == fact_row_count and is_count_within_tolerance(
            row.buyers, buyer_count
        )


def test_basket_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """SELECT segment_at_order, list(value ORDER BY value) FROM (
                    SELECT segment_at_order, sum(montant_net_de_retours) AS value
                    FROM fact GROUP BY segment_at_order, order_id, order_date, customer_id
                ) GROUP BY ALL"""
    baskets = {
        segment: list(map(float, values))
        for segment, values in query_star_schema(folder, sql)
    }
    estimates = queries.approx_basket_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * len(baskets)
    for segment, percentile, count, value in estimates:
        assert count == len(baskets[segment])
        assert (
            bisect_left(baskets[segment], value)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(baskets[segment], value)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_detects_all_heavy_hitters_and_excludes_rare_keys(spark, folder):
    sql = """SELECT source, key, count(*), sum(count(*)) OVER (PARTITION BY source) FROM (
                    SELECT 'orders' AS source, customer_id AS key FROM orders
                    UNION ALL SELECT 'order_items', product_id FROM order_items
                ) WHERE key IS NOT NULL GROUP BY source, key"""
    exact = {row[:2]: row[2:] for row in query_star_schema(folder, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_dominant_keys(spark, folder).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, (estimate, source_rows) in estimates.items():
        count, total = exact[key]
        assert (
            source_rows == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.0025 * total
        )
