"""Pairs of products in the same orders, by hand and against SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import baskets


def test_pairs_by_hand(spark):
    rows = [("1", "p"), ("1", "q"), ("1", "q"), ("2", "q"), ("2", "p"), ("3", "p"), ("4", "r")]
    pairs = baskets.product_pairs(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert_same_rows(spark_rows(pairs), [("p", "q", 2, 3, 2, 2 * 4 / 6)])


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_pairs_match_sql(spark, folder, request):
    source = request.getfixturevalue(folder)
    result = baskets.products_bought_together(spark, source)
    assert_same_rows(spark_rows(result), duck_rows(source, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL))
