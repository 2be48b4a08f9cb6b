"""Prices charged to customers, checked against the menus they ordered from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.times import month_start
from depotline.plans.orders import LATEST_ORDERS_SQL, latest_orders


def menus_by_month(order_restaurants: DataFrame, last_month) -> DataFrame:
    """Every menu version once for each month in which it was in force, up to ``last_month``.

    Versions are numbered without their menus, since a window would hold all of
    a restaurant's menus at once.
    """
    versions = order_restaurants.where(F.col("_id").isNotNull()).groupBy("_id", "update_ts").agg(F.first("menu").alias("menu"))
    following = F.lead("update_ts").over(Window.partitionBy("_id").orderBy("update_ts"))
    spans = order_restaurants.where(F.col("_id").isNotNull()).select("_id", "update_ts").distinct().withColumn("until", following)
    end = F.least(F.coalesce(month_start(F.col("until")), last_month), last_month)
    months = spans.where(month_start(F.col("update_ts")) <= last_month).withColumn(
        "month", F.explode(F.sequence(month_start(F.col("update_ts")), end, F.expr("INTERVAL 1 MONTH"))))
    return months.join(versions, ["_id", "update_ts"]).select(
        F.col("_id").alias("restaurant_id"), "month", F.col("update_ts").alias("since"), "until", "menu")


def price_audit(order_docs: DataFrame, order_restaurants: DataFrame) -> DataFrame:
    """Order lines whose price differs from the menu in force when the order was placed, or that it lacks.

    Orders meet the menus of their restaurant and month only, so a restaurant
    with many orders is split by month, and by Spark where that isn't enough.
    """
    orders = latest_orders(order_docs).where(F.col("date").isNotNull() & F.col("restaurant.id").isNotNull()).select(
        F.col("_id").alias("order_key"), F.col("restaurant.id").alias("restaurant_id"), "date",
        month_start(F.col("date")).alias("month"), "order_items")
    menus = menus_by_month(order_restaurants, order_docs.agg(month_start(F.max("date"))).scalar())
    in_force = ((orders["restaurant_id"] == menus["restaurant_id"]) & (orders["month"] == menus["month"])
                & (menus["since"] <= orders["date"]) & (menus["until"].isNull() | (orders["date"] < menus["until"])))
    lines = orders.join(menus, in_force, "left").select("order_key", "menu", F.posexplode("order_items").alias("position", "line"))
    listed = F.get(F.filter("menu", lambda item: item["_id"] == F.col("line.id")), F.lit(0))
    found = lines.select("order_key", "position", F.col("line.id").alias("product_id"), F.col("line.price").alias("charged_price"),
                         F.col("menu").isNull().alias("no_menu"), listed.alias("listed"))
    issue = (F.when(F.col("no_menu"), "no_menu").when(F.col("listed").isNull(), "not_on_menu")
             .when(~F.col("charged_price").eqNullSafe(F.col("listed.price")), "price"))
    return found.select("order_key", "position", "product_id", "charged_price",
                        F.when(issue == "price", F.col("listed.price")).alias("menu_price"), issue.alias("issue")).where("issue IS NOT NULL")


# DuckDB statement of the same report.
PRICE_AUDIT_SQL = LATEST_ORDERS_SQL + r""",
lines AS (
  SELECT _id AS order_key, restaurant.id AS restaurant_id, date, order_items[p + 1] AS line, p AS position
  FROM (SELECT *, unnest(range(len(order_items))) AS p FROM latest WHERE date IS NOT NULL AND restaurant.id IS NOT NULL)),
menus AS (SELECT DISTINCT ON (_id, update_ts) _id, update_ts, menu FROM order_restaurants WHERE _id IS NOT NULL),
matched AS (
  SELECT l.*, m.menu, list_filter(m.menu, lambda x: x._id = l.line.id)[1] AS listed
  FROM lines l ASOF LEFT JOIN menus m ON l.restaurant_id = m._id AND l.date >= m.update_ts),
judged AS (
  SELECT *, CASE WHEN menu IS NULL THEN 'no_menu' WHEN listed IS NULL THEN 'not_on_menu'
                 WHEN line.price IS DISTINCT FROM listed.price THEN 'price' END AS issue
  FROM matched)
SELECT order_key, CAST(position AS INTEGER) AS position, line.id AS product_id, line.price AS charged_price,
       CASE WHEN issue = 'price' THEN listed.price END AS menu_price, issue
FROM judged WHERE issue IS NOT NULL
"""
