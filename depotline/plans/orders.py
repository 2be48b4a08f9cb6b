"""Order documents read as history: latest versions, closed orders, funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.times import month_start
from depotline.operators.merge import pick_per_key


def latest_orders(order_docs: DataFrame) -> DataFrame:
    """The latest version (greatest update_ts) of every order; rows equal in
    (_id, update_ts) are copies."""
    return pick_per_key(order_docs.where(F.col("_id").isNotNull()), ["_id"], ["update_ts"])


def closed_orders(order_docs: DataFrame) -> DataFrame:
    """Orders whose latest version is 'CLOSED', with amounts and item count."""
    items = F.aggregate(F.coalesce(F.col("order_items"), F.array()), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("bigint"))
    return latest_orders(order_docs).where(F.col("final_status") == "CLOSED").select(
        F.col("_id").alias("order_key"), F.col("restaurant.id").alias("restaurant_id"),
        F.col("user.id").alias("user_id"), F.col("date").alias("order_ts"), F.col("update_ts").alias("closed_at"),
        "cost", "payment", "bonus_payment", items.alias("items"))


def closed_order_items(order_docs: DataFrame) -> DataFrame:
    """One row per item line of each closed order."""
    latest = latest_orders(order_docs).where(F.col("final_status") == "CLOSED")
    return latest.select(F.col("_id").alias("order_key"), F.col("date").alias("order_ts"),
                         F.explode("order_items").alias("item")).select(
        "order_key", "order_ts", F.col("item.id").alias("product_id"), F.col("item.quantity").alias("quantity"))


def order_status_funnel(order_docs: DataFrame) -> DataFrame:
    """Per restaurant and month: orders placed, closed, cancelled, unfinished."""
    latest = latest_orders(order_docs)
    status = F.col("final_status")
    return latest.groupBy(F.col("restaurant.id").alias("restaurant_id"),
                          month_start(F.col("date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count_if(status == "CLOSED").alias("closed"),
        F.count_if(status == "CANCELLED").alias("cancelled"),
        F.count_if(~F.coalesce(status.isin("CLOSED", "CANCELLED"), F.lit(False))).alias("unfinished"))


def customer_summary(order_docs: DataFrame, bonus_users: DataFrame) -> DataFrame:
    closed = closed_orders(order_docs).where(F.col("user_id").isNotNull())
    per_user = closed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.sum("payment").cast("decimal(29,5)").alias("total_payment"),
        F.sum("bonus_payment").cast("decimal(29,5)").alias("total_bonus_payment"))
    accounts = bonus_users.where(F.col("order_user_id").isNotNull()).groupBy(
        F.col("order_user_id").alias("user_id")).agg(F.min("id").alias("bonus_account_id"))
    return per_user.join(accounts, "user_id", "left")


def cohort_retention(order_docs: DataFrame) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    active = closed_orders(order_docs).where(F.col("user_id").isNotNull()).select(
        "user_id", month_start(F.col("order_ts")).alias("month")).where(F.col("month").isNotNull()).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id")
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "customers", "cohort_size")


# DuckDB statements of the order reports over the raw ``order_docs`` table.
LATEST_ORDERS_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                 FROM order_docs WHERE _id IS NOT NULL) WHERE rn = 1)
"""

CLOSED_ORDERS_SQL = LATEST_ORDERS_SQL + r"""
SELECT _id AS order_key, restaurant.id AS restaurant_id, "user".id AS user_id, date AS order_ts,
       update_ts AS closed_at, cost, payment, bonus_payment,
       CAST(coalesce(list_sum([coalesce(x.quantity, 0) FOR x IN order_items]), 0) AS BIGINT) AS items
FROM latest WHERE final_status = 'CLOSED'
"""

ORDER_STATUS_FUNNEL_SQL = LATEST_ORDERS_SQL + r"""
SELECT restaurant.id AS restaurant_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) AS placed, count(*) FILTER (WHERE final_status = 'CLOSED') AS closed,
       count(*) FILTER (WHERE final_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE final_status IS NULL OR final_status NOT IN ('CLOSED', 'CANCELLED')) AS unfinished
FROM latest GROUP BY ALL
"""

CUSTOMER_SUMMARY_SQL = LATEST_ORDERS_SQL + r"""
, closed AS (SELECT * FROM latest WHERE final_status = 'CLOSED' AND "user".id IS NOT NULL)
SELECT c."user".id AS user_id, count(*) AS orders, min(date) AS first_order_ts, max(date) AS last_order_ts,
       CAST(sum(payment) AS DECIMAL(29,5)) AS total_payment,
       CAST(sum(bonus_payment) AS DECIMAL(29,5)) AS total_bonus_payment,
       (SELECT min(id) FROM bonus_users b WHERE b.order_user_id = c."user".id) AS bonus_account_id
FROM closed c GROUP BY c."user".id
"""

COHORT_RETENTION_SQL = LATEST_ORDERS_SQL + r"""
, active AS (SELECT DISTINCT "user".id AS u, CAST(date_trunc('month', date) AS DATE) AS m FROM latest
             WHERE final_status = 'CLOSED' AND "user".id IS NOT NULL AND date IS NOT NULL),
cohorts AS (SELECT u, min(m) AS c FROM active GROUP BY u),
counts AS (SELECT c AS cohort_month, CAST(datediff('month', c, m) AS INTEGER) AS month_offset,
                  count(*) AS customers FROM active JOIN cohorts USING (u) GROUP BY ALL)
SELECT cohort_month, month_offset, customers,
       (SELECT customers FROM counts z WHERE z.cohort_month = counts.cohort_month AND z.month_offset = 0)
         AS cohort_size
FROM counts
"""

ORDER_STATUS_SQL = r"""
SELECT _id AS order_key, arg_max(final_status, update_ts) AS order_status, max(update_ts) AS status_ts,
       count(DISTINCT update_ts) AS versions
FROM order_docs WHERE _id IS NOT NULL GROUP BY _id
"""
