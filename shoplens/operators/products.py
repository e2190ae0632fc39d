"""Product and category reports over the loaded order lines.

Line revenue is quantity × unit_price in exact decimals.  Categories and
products are grouped with partial aggregation, so a product on a large share
of all lines is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import year_month
from shoplens.functions.exact import mean, money, pct
from shoplens.functions.windows import whole_result
from shoplens.schemas import MONEY_SUM

TOP_K = 10


def _line_revenue() -> F.Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)


def category_performance(lines: DataFrame) -> DataFrame:
    """Per category: orders, revenue, share of revenue, mean line price and units."""
    per_cat = lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(_line_revenue()).alias("rev"),
        F.sum("unit_price").alias("price_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
    )
    total = F.sum("rev").over(whole_result())
    return per_cat.select(
        "category",
        "orders",
        money("rev", 0).alias("revenue"),
        pct(F.col("rev"), total, 1, num_scale=2, den_scale=2).alias("revenue_share_pct"),
        mean("price_sum", "line_count").alias("avg_unit_price"),
        "units_sold",
    ).orderBy(F.col("revenue").desc())


def top_products(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` (product_id, category) pairs with most revenue; ties by product_id, category.

    Output values are finished inside the aggregate, so only a plain projection
    sits between the sort and the limit: Spark plans that as a per-task top-k
    (TakeOrderedAndProject) instead of a global sort of every product.
    """
    per_product = lines.groupBy("product_id", "category").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.sum(_line_revenue()).alias("rev"),
        money(F.sum(_line_revenue())).alias("total_revenue"),
        mean(F.sum("unit_price"), F.count(F.lit(1))).alias("avg_price"),
    )
    ranked = per_product.orderBy(F.col("rev").desc(), "product_id", "category")
    return ranked.select("product_id", "category", "times_ordered", "units_sold", "total_revenue", "avg_price").limit(k)


def category_order_value(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category: mean total of the parent order over the category's lines, orders, mean price.

    An order with two lines in a category counts twice in that mean.  Lines
    are first reduced to one row per (category, order) with their line count,
    so the join with the orders carries one row per pair, not per line.
    """
    per_pair = lines.groupBy("category", "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("unit_price").alias("price_sum")
    )
    joined = per_pair.join(orders.select("order_id", "total_amount"), "order_id")
    per_cat = joined.groupBy("category").agg(
        F.sum((F.col("total_amount") * F.col("n_lines")).cast(MONEY_SUM)).alias("order_value_sum"),
        F.sum("n_lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price_sum").alias("price_sum"),
    )
    return per_cat.select(
        "category",
        mean("order_value_sum", "line_count").alias("avg_order_value"),
        "order_count",
        mean("price_sum", "line_count").alias("avg_unit_price"),
    ).orderBy(F.col("avg_order_value").desc())


def category_monthly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar month (yyyy-MM, of the order time) and category: orders, units,
    revenue and the category's share of that month's revenue.

    Lines are first summed per (order, category), which also folds any order
    with very many lines on the map side, so the join with the orders carries
    at most one row per order and category.
    """
    per_order = lines.groupBy("order_id", "category").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum(_line_revenue()).alias("rev")
    )
    months = orders.select("order_id", year_month("order_ts").alias("month"))
    per_month = (
        per_order.join(months, "order_id")
        .groupBy("month", "category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").alias("units_sold"),
            F.sum("rev").cast(MONEY_SUM).alias("rev"),
        )
    )
    month_total = F.sum("rev").over(Window.partitionBy("month"))
    return per_month.select(
        "month",
        "category",
        "orders",
        "units_sold",
        money("rev").alias("revenue"),
        pct(F.col("rev"), month_total, 1, num_scale=2, den_scale=2).alias("month_share_pct"),
    ).orderBy("month", F.col("revenue").desc(), "category")


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT month, category, orders, units_sold, CAST(rev AS DOUBLE) / 100 AS revenue,
       CAST((2000 * rev + total) // (2 * total) AS DOUBLE) / 10 AS month_share_pct
FROM (SELECT strftime(o.order_ts, '%Y-%m') AS month, l.category,
             count(DISTINCT l.order_id) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
             CAST(sum(l.quantity * l.unit_price) * 100 AS HUGEINT) AS rev,
             sum(CAST(sum(l.quantity * l.unit_price) * 100 AS HUGEINT)) OVER (PARTITION BY strftime(o.order_ts, '%Y-%m')) AS total
      FROM l_order_lines l JOIN l_shop_orders o ON l.order_id = o.order_id
      GROUP BY 1, 2)
ORDER BY month, revenue DESC, category
"""


CATEGORY_PERFORMANCE_SQL = """
SELECT category, orders, CAST((2 * rev + 100) // 200 AS DOUBLE) AS revenue,
       CAST((2000 * rev + total) // (2 * total) AS DOUBLE) / 10 AS revenue_share_pct,
       CAST((2 * price + n) // (2 * n) AS DOUBLE) / 100 AS avg_unit_price,
       units_sold
FROM (SELECT category, count(DISTINCT order_id) AS orders,
             CAST(sum(quantity * unit_price) * 100 AS HUGEINT) AS rev,
             sum(CAST(sum(quantity * unit_price) * 100 AS HUGEINT)) OVER () AS total,
             CAST(sum(unit_price) * 100 AS HUGEINT) AS price, count(*) AS n,
             CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM l_order_lines GROUP BY category)
ORDER BY revenue DESC
"""

TOP_PRODUCTS_SQL = """
SELECT product_id, category, times_ordered, units_sold, CAST(rev AS DOUBLE) / 100 AS total_revenue,
       CAST((2 * price + n) // (2 * n) AS DOUBLE) / 100 AS avg_price
FROM (SELECT product_id, category, count(DISTINCT order_id) AS times_ordered, CAST(sum(quantity) AS BIGINT) AS units_sold,
             CAST(sum(quantity * unit_price) * 100 AS HUGEINT) AS rev,
             CAST(sum(unit_price) * 100 AS HUGEINT) AS price, count(*) AS n
      FROM l_order_lines GROUP BY product_id, category)
ORDER BY rev DESC, product_id, category
LIMIT 10
"""

CATEGORY_ORDER_VALUE_SQL = """
SELECT category,
       CAST((2 * ov + n) // (2 * n) AS DOUBLE) / 100 AS avg_order_value,
       order_count,
       CAST((2 * price + n) // (2 * n) AS DOUBLE) / 100 AS avg_unit_price
FROM (SELECT l.category, CAST(sum(o.total_amount) * 100 AS HUGEINT) AS ov, count(*) AS n,
             count(DISTINCT l.order_id) AS order_count, CAST(sum(l.unit_price) * 100 AS HUGEINT) AS price
      FROM l_order_lines l JOIN l_shop_orders o ON o.order_id = l.order_id
      GROUP BY l.category)
ORDER BY avg_order_value DESC
"""
