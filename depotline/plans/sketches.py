"""Approximate summaries and item pairs of orders and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.times import month_start
from depotline.plans.orders import closed_order_items, closed_orders, latest_orders
from depotline.plans.reports import delivery_minutes

# Binary logarithm of the distinct-count sketch's buckets: its relative standard
# deviation is below 1%, so the 10% bound holds by a wide margin.
DISTINCT_LOG_BUCKETS = 14
# Below this estimate a group is counted exactly: small groups are cheap to
# count and must be exact.
EXACT_BELOW = 200
# Rank accuracy of the quantile sketch: 1/10,000 of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(order_docs: DataFrame) -> DataFrame:
    """Distinct customers per restaurant and month of closed orders.

    Large groups keep a HyperLogLog estimate, whose sketch takes only as much
    memory as a group has customers; groups whose estimate is small
    are recounted exactly, over their own rows only. Orders without a customer
    count none, but keep their restaurant and month in the result.
    """
    closed = closed_orders(order_docs).select(
        "restaurant_id", month_start(F.col("order_ts")).alias("month_start"), "user_id")
    keys = ["restaurant_id", "month_start"]
    est = closed.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_LOG_BUCKETS)).alias("estimate"))
    small = est.where(F.col("estimate") < EXACT_BELOW).select(*keys)
    exact = (closed.join(small, [closed[k].eqNullSafe(small[k]) for k in keys], "left_semi")
             .groupBy(*keys).agg(F.count_distinct("user_id").alias("exact")))
    j = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left").select(
        *[est[k] for k in keys], "estimate", "exact")
    return j.select(*keys, F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("customers_estimate"))


def approx_delivery_time_quantiles(delivery_feed: DataFrame) -> DataFrame:
    mins = delivery_minutes(delivery_feed)
    q = F.percentile_approx("minutes", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY)
    return mins.groupBy("courier_id", "month_start").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q")).select(
        "courier_id", "month_start", "deliveries", F.col("q")[0].cast("double").alias("p50_minutes"),
        F.col("q")[1].cast("double").alias("p90_minutes"))


def top_products(order_docs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling items of each month by quantity.

    Item-month totals are exact: a partial aggregation per (month, item) is
    already as small as any sketch would be, since items times months is tiny
    next to the order lines; the top ``n`` then come from a window over one
    month's items.
    """
    items = closed_order_items(order_docs).where(F.col("product_id").isNotNull())
    totals = items.groupBy(month_start(F.col("order_ts")).alias("month_start"), "product_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("quantity_estimate"))
    w = Window.partitionBy("month_start").orderBy(F.desc("quantity_estimate"), F.asc("product_id"))
    ranked = totals.where(F.col("month_start").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("month_start", F.col("rank").cast("int").alias("rank"),
                                                   "product_id", "quantity_estimate")


def basket_pairs(order_docs: DataFrame, min_orders: int = 5) -> DataFrame:
    """Item pairs held together by at least ``min_orders`` closed orders.

    The pairs are made inside each order from its sorted distinct items, and
    counted on the map side before they are shuffled.
    """
    baskets = latest_orders(order_docs).where(F.col("final_status") == "CLOSED").select(
        F.array_sort(F.array_distinct(F.filter(F.transform("order_items", lambda x: x["id"]), lambda x: x.isNotNull())))
        .alias("items"))
    first = baskets.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders)


# DuckDB statements: the exact pair counts and item totals the summaries above
# reproduce.
BASKET_PAIRS_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                 FROM order_docs WHERE _id IS NOT NULL) WHERE rn = 1),
items AS (SELECT DISTINCT _id, unnest(order_items).id AS item FROM latest WHERE final_status = 'CLOSED')
SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders
FROM items a JOIN items b ON a._id = b._id AND a.item < b.item
WHERE a.item IS NOT NULL AND b.item IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
"""

TOP_PRODUCTS_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                 FROM order_docs WHERE _id IS NOT NULL) WHERE rn = 1),
lines AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, unnest(order_items) AS it
          FROM latest WHERE final_status = 'CLOSED'),
totals AS (SELECT month_start, it.id AS product_id, CAST(sum(coalesce(it.quantity, 0)) AS BIGINT) AS q
           FROM lines WHERE it.id IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL)
SELECT month_start, CAST(rank AS INTEGER) AS rank, product_id, q AS quantity_estimate FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY q DESC, product_id) AS rank FROM totals)
WHERE rank <= 20
"""

# Below the recount threshold the estimate is the exact count.
DISTINCT_CUSTOMERS_EXACT_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                 FROM order_docs WHERE _id IS NOT NULL) WHERE rn = 1)
SELECT restaurant.id AS restaurant_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(DISTINCT "user".id) AS customers_estimate
FROM latest WHERE final_status = 'CLOSED' GROUP BY ALL
"""
