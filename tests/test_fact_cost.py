"""Tests for the cost of loading the fact table."""

import pytest

from tests.support import get_final_plan
from tillhouse.warehouse import loading


@pytest.mark.usefixtures("as_if_large")
def test_orders_are_joined_last_and_returns_join_does_not_shuffle_order_lines(curated):
    shuffles = [
        line
        for line in get_final_plan(loading.build_fact(curated)).splitlines()
        if "Exchange hash" in line
    ]
    assert "order_id#" in shuffles[0]
    assert not any("order_item_id#" in shuffle for shuffle in shuffles)
