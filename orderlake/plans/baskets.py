"""Which products are ordered together, for bundles and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.staged import STAGING_CTES, staged, with_ctes
from orderlake.sources.tables import stored


def product_pairs(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than chance they do.

    An order counts once per product, whatever the quantity or number of lines.
    ``lift`` is the share of orders with both products over the share expected
    if they were bought independently.
    """
    baskets = stored(lines.select("order_id", "product_id").distinct(), "baskets")
    total = baskets.select("order_id").distinct().count()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (baskets.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    together = (
        first.join(second, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        together.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") / F.col("orders_a") * F.lit(float(total)) / F.col("orders_b")).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same orders, over all order lines."""
    return product_pairs(staged(spark, source_dir, "order_lines"))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(
    STAGING_CTES
    + [
        ("baskets", "SELECT DISTINCT order_id, product_id FROM stg_order_lines"),
        ("sold", "SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id"),
    ],
    """
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(sa.n) AS orders_a, ANY_VALUE(sb.n) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM baskets)::DOUBLE / (ANY_VALUE(sa.n) * ANY_VALUE(sb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold sa ON sa.product_id = a.product_id JOIN sold sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id""",
)
