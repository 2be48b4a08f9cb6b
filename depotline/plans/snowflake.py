"""The snowflake schema built in one pass from the raw sources.

:class:`Snowflake` wires the staging, dimension and fact loads together in
dependency order over :class:`~depotline.sources.tables.RawSources`. Every
table is a lazy DataFrame computed on first use; only the order load runs a
job of its own, to find the first unresolved order.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from depotline.plans import dimensions as dims
from depotline.plans import facts, marts, staging
from depotline.sources.tables import RawSources


class Snowflake:
    """``share`` checkpoints the fact loads' intermediate rows, for callers that
    use a load's held-back or rejected rows as well as its facts."""

    def __init__(self, raw: RawSources, share: bool = False):
        self.raw = raw
        self.share = share

    # staging ------------------------------------------------------------
    @cached_property
    def staged_deliveries(self) -> staging.Staged:
        return staging.stage_deliveries(self.raw.table("delivery_feed"), typed=True)

    # dimensions -----------------------------------------------------------
    @cached_property
    def users(self) -> dims.Loaded:
        return dims.dm_users(self.raw.table("order_users"))

    @cached_property
    def restaurants(self) -> dims.Loaded:
        return dims.dm_restaurants(self.raw.table("restaurant_feed"))

    @cached_property
    def couriers(self) -> dims.Loaded:
        return dims.dm_couriers(self.raw.table("courier_feed"))

    @cached_property
    def timestamps(self) -> DataFrame:
        return dims.dm_timestamps(self.raw.table("order_docs"), self.raw.table("delivery_feed"))

    @cached_property
    def products(self) -> dims.Loaded:
        return dims.dm_products(self.raw.table("order_restaurants"), self.restaurants.rows)

    @cached_property
    def orders(self) -> dims.Loaded:
        return dims.dm_orders(self.raw.table("order_docs"), self.users.rows, self.restaurants.rows)

    # facts ----------------------------------------------------------------
    @cached_property
    def product_sales(self) -> facts.FactLoad:
        return facts.fct_product_sales(self.raw.table("bonus_outbox"), self.orders.rows, self.products.rows,
                                       share=self.share, carry=("order_status", "restaurant_id", "order_ts"))

    @cached_property
    def deliveries(self) -> facts.FactLoad:
        return facts.fct_deliveries(self.staged_deliveries.rows, self.orders.rows, self.couriers.rows,
                                    share=self.share, carry=("order_ts",))

    # marts ----------------------------------------------------------------
    def courier_ledger(self) -> DataFrame:
        return marts.courier_ledger(self.deliveries.rows, self.orders.rows, self.couriers.rows)

    def courier_ledger_spec(self) -> DataFrame:
        return marts.courier_ledger_spec(self.deliveries.rows, self.orders.rows, self.couriers.rows)

    def restaurant_settlement(self) -> DataFrame:
        return marts.restaurant_settlement(self.product_sales.rows, self.orders.rows, self.restaurants.rows)

    def restaurant_settlement_spec(self) -> DataFrame:
        return marts.restaurant_settlement_spec(self.product_sales.rows, self.orders.rows, self.restaurants.rows)


# The same snowflake stated in DuckDB SQL over the raw tables, as common table
# expressions; the mart statements below append their final SELECT to it.
SNOWFLAKE_SQL = r"""
WITH
dm_users AS (
  SELECT user_id, user_name, user_login FROM (
    SELECT _id AS user_id, name AS user_name, login AS user_login,
           row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS rn
    FROM order_users WHERE _id IS NOT NULL AND name IS NOT NULL AND login IS NOT NULL) WHERE rn = 1),
restaurant_records AS (
  SELECT DISTINCT _id, name, fetched_at FROM restaurant_feed WHERE _id IS NOT NULL AND name IS NOT NULL),
dm_restaurants AS (
  SELECT _id AS restaurant_id, name AS restaurant_name, fetched_at AS active_from,
         coalesce(lead(fetched_at) OVER (PARTITION BY _id ORDER BY fetched_at),
                  TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM restaurant_records),
courier_records AS (
  SELECT DISTINCT _id, name, fetched_at FROM courier_feed WHERE _id IS NOT NULL AND name IS NOT NULL),
dm_couriers AS (
  SELECT _id AS courier_id, name AS courier_name, fetched_at AS active_from,
         coalesce(lead(fetched_at) OVER (PARTITION BY _id ORDER BY fetched_at),
                  TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM courier_records),
order_latest AS (
  SELECT * FROM (
    SELECT _id, final_status, restaurant.id AS restaurant_id, "user".id AS user_id, date,
           row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn,
           min(update_ts) OVER (PARTITION BY _id) AS first_update_ts
    FROM order_docs WHERE _id IS NOT NULL) WHERE rn = 1),
order_flags AS (
  SELECT o.*,
         (o.user_id IN (SELECT user_id FROM dm_users) AND
          o.restaurant_id IN (SELECT restaurant_id FROM dm_restaurants) AND o.date IS NOT NULL) AS resolved
  FROM order_latest o),
order_gap AS (
  SELECT first_update_ts AS gap_ts, _id AS gap_id FROM order_flags
  WHERE NOT coalesce(resolved, false) ORDER BY first_update_ts, _id LIMIT 1),
dm_orders AS (
  SELECT _id AS order_key, final_status AS order_status, restaurant_id, user_id,
         date_trunc('second', date) AS order_ts, CAST(NULL AS VARCHAR) AS courier_id
  FROM order_flags LEFT JOIN order_gap ON true
  WHERE gap_id IS NULL OR first_update_ts < gap_ts OR (first_update_ts = gap_ts AND _id < gap_id)),
readable_deliveries AS (
  SELECT * FROM delivery_feed
  WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL
    AND regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND regexp_full_match(delivery_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND try_cast(order_ts AS TIMESTAMP) IS NOT NULL AND try_cast(delivery_ts AS TIMESTAMP) IS NOT NULL),
staged_deliveries AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, delivery_id, courier_id ORDER BY fetched_at DESC) AS rn
    FROM readable_deliveries) WHERE rn = 1),
fct_deliveries AS (
  SELECT delivery_id, order_key, courier_id, delivery_ts, rate, tip_sum, order_sum FROM (
    SELECT delivery_id, order_id AS order_key, courier_id,
           date_trunc('second', CAST(delivery_ts AS TIMESTAMP)) AS delivery_ts, rate, tip_sum, sum AS order_sum,
           row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, order_id DESC, courier_id DESC) AS rn
    FROM staged_deliveries
    WHERE rate BETWEEN 1 AND 5 AND sum >= 0 AND tip_sum >= 0
      AND order_id IN (SELECT order_key FROM dm_orders)
      AND courier_id IN (SELECT courier_id FROM dm_couriers)) WHERE rn = 1),
menu_items AS (
  SELECT _id AS restaurant_id, update_ts, i AS position, menu[i + 1]._id AS product_id,
         menu[i + 1].name AS product_name, menu[i + 1].price AS product_price
  FROM (SELECT _id, update_ts, menu, unnest(range(CAST(len(menu) AS BIGINT))) AS i FROM order_restaurants
        WHERE _id IS NOT NULL AND menu IS NOT NULL)),
dm_products AS (
  SELECT product_id, product_name, product_price, update_ts AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to, restaurant_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY update_ts, restaurant_id, position) AS rn
    FROM menu_items WHERE product_id IS NOT NULL)
  WHERE rn = 1 AND restaurant_id IN (SELECT restaurant_id FROM dm_restaurants)),
transactions AS (
  SELECT id AS event_id, event_value AS ev FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END),
transaction_heads AS (
  SELECT event_id, ev, json_extract_string(ev, '$.order_id') AS order_id,
         list_contains(json_keys(ev), 'order_id') AS has_order,
         coalesce(json_type(ev, '$.product_payments') = 'ARRAY', false) AS has_lines
  FROM transactions),
transaction_lines AS (
  SELECT event_id, order_id, i AS position, json_extract(ev, '$.product_payments[' || i || ']') AS line
  FROM (SELECT *, unnest(range(CAST(json_array_length(ev, '$.product_payments') AS BIGINT))) AS i
        FROM transaction_heads WHERE has_order AND has_lines)),
typed_lines AS (
  SELECT event_id, order_id, position, json_extract_string(line, '$.product_id') AS product_id,
         TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(json_extract_string(line, '$.price') AS DECIMAL(19,5)) AS price,
         TRY_CAST(json_extract_string(line, '$.product_cost') AS DECIMAL(19,5)) AS product_cost,
         TRY_CAST(json_extract_string(line, '$.bonus_payment') AS DECIMAL(19,5)) AS bonus_payment,
         TRY_CAST(json_extract_string(line, '$.bonus_grant') AS DECIMAL(19,5)) AS bonus_grant,
         list_has_all(json_keys(line), ['product_id', 'product_name', 'price', 'quantity', 'product_cost',
                                        'bonus_payment', 'bonus_grant']) AS complete,
         (order_id IN (SELECT order_key FROM dm_orders)) AS order_known,
         (json_extract_string(line, '$.product_id') IN (SELECT product_id FROM dm_products)) AS product_known
  FROM transaction_lines),
loadable_events AS (
  SELECT event_id FROM typed_lines GROUP BY event_id
  HAVING bool_and(complete) AND bool_and(coalesce(order_known, false)) AND bool_and(coalesce(product_known, false))),
fct_product_sales AS (
  SELECT order_id AS order_key, product_id, quantity AS count, price, product_cost AS total_sum, bonus_payment,
         bonus_grant FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY event_id DESC, position DESC) AS rn
    FROM typed_lines
    WHERE event_id IN (SELECT event_id FROM loadable_events)
      AND quantity >= 0 AND price >= 0 AND product_cost >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0)
  WHERE rn = 1)
"""

DM_USERS_SQL = SNOWFLAKE_SQL + "SELECT user_id, user_name, user_login FROM dm_users"
DM_RESTAURANTS_SQL = SNOWFLAKE_SQL + "SELECT restaurant_id, restaurant_name, active_from, active_to FROM dm_restaurants"
DM_COURIERS_SQL = SNOWFLAKE_SQL + "SELECT courier_id, courier_name, active_from, active_to FROM dm_couriers"
CURRENT_COURIERS_SQL = SNOWFLAKE_SQL + (
    "SELECT courier_id, courier_name, active_from FROM dm_couriers "
    "WHERE active_to = TIMESTAMP '2099-12-31 00:00:00'")
DM_PRODUCTS_SQL = SNOWFLAKE_SQL + (
    "SELECT product_id, product_name, product_price, active_from, active_to, restaurant_id FROM dm_products")
DM_ORDERS_SQL = SNOWFLAKE_SQL + (
    "SELECT order_key, order_status, restaurant_id, user_id, order_ts, courier_id FROM dm_orders")
FCT_DELIVERIES_SQL = SNOWFLAKE_SQL + (
    "SELECT delivery_id, order_key, courier_id, delivery_ts, rate, tip_sum, order_sum FROM fct_deliveries")
FCT_PRODUCT_SALES_SQL = SNOWFLAKE_SQL + (
    "SELECT order_key, product_id, count, price, total_sum, bonus_payment, bonus_grant FROM fct_product_sales")
DM_TIMESTAMPS_SQL = r"""
WITH t AS (
  SELECT date AS t FROM order_docs
  UNION ALL SELECT try_cast(order_ts AS TIMESTAMP) FROM delivery_feed
    WHERE regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  UNION ALL SELECT try_cast(delivery_ts AS TIMESTAMP) FROM delivery_feed
    WHERE regexp_full_match(delivery_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')),
s AS (SELECT DISTINCT date_trunc('second', t) AS ts FROM t WHERE t IS NOT NULL)
SELECT ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date FROM s
"""


def cut_sql(statement: str, as_of: str) -> str:
    """A snowflake statement over the sources as they stood at ``as_of``:
    rows stored, fetched or committed later are left out."""
    ts = f"TIMESTAMP '{as_of}'"
    cuts = ",\n".join(
        f"{t} AS (SELECT * FROM main.{t} WHERE {c} <= {ts})"
        for t, c in [("order_users", "update_ts"), ("order_restaurants", "update_ts"), ("order_docs", "update_ts"),
                     ("courier_feed", "fetched_at"), ("restaurant_feed", "fetched_at"),
                     ("delivery_feed", "fetched_at"), ("bonus_outbox", "event_ts")])
    head, _, rest = statement.partition("WITH")
    return f"{head}WITH\n{cuts},{rest}"


PENDING_ORDERS_SQL = SNOWFLAKE_SQL + r"""
SELECT _id AS order_key, first_update_ts,
       coalesce(nullif(concat_ws(',',
         CASE WHEN user_id IN (SELECT user_id FROM dm_users) IS NOT TRUE THEN 'user' END,
         CASE WHEN restaurant_id IN (SELECT restaurant_id FROM dm_restaurants) IS NOT TRUE THEN 'restaurant' END,
         CASE WHEN date IS NULL THEN 'date' END), ''), 'blocked') AS reason
FROM order_flags WHERE _id NOT IN (SELECT order_key FROM dm_orders)
"""

PENDING_DELIVERIES_SQL = SNOWFLAKE_SQL + r"""
SELECT order_id, delivery_id, courier_id,
       concat_ws(',', CASE WHEN order_id NOT IN (SELECT order_key FROM dm_orders) THEN 'order' END,
                 CASE WHEN courier_id NOT IN (SELECT courier_id FROM dm_couriers) THEN 'courier' END) AS reason
FROM staged_deliveries
WHERE rate BETWEEN 1 AND 5 AND sum >= 0 AND tip_sum >= 0
  AND (order_id NOT IN (SELECT order_key FROM dm_orders) OR courier_id NOT IN (SELECT courier_id FROM dm_couriers))
"""

PENDING_PAYMENT_EVENTS_SQL = SNOWFLAKE_SQL + r"""
, readable AS (SELECT event_id FROM typed_lines GROUP BY event_id HAVING bool_and(complete))
SELECT event_id, any_value(order_id) AS order_id,
       concat_ws(',', CASE WHEN NOT bool_and(coalesce(order_known, false)) THEN 'order' END,
                 CASE WHEN NOT bool_and(coalesce(product_known, false)) THEN 'product' END) AS reason,
       CAST(count(DISTINCT CASE WHEN NOT coalesce(product_known, false) THEN product_id END) AS INTEGER)
         AS missing_products
FROM typed_lines WHERE event_id IN (SELECT event_id FROM readable)
GROUP BY event_id
HAVING NOT bool_and(coalesce(order_known, false)) OR NOT bool_and(coalesce(product_known, false))
UNION ALL
SELECT event_id, order_id, 'order', 0 FROM transaction_heads
WHERE has_order AND has_lines AND json_array_length(ev, '$.product_payments') = 0
  AND (order_id IN (SELECT order_key FROM dm_orders)) IS NOT TRUE
"""

COMPACTED_COURIERS_SQL = SNOWFLAKE_SQL + r"""
, opened AS (
  SELECT *, lag(courier_name) OVER (PARTITION BY courier_id ORDER BY active_from) AS prev,
         row_number() OVER (PARTITION BY courier_id ORDER BY active_from) AS n FROM dm_couriers)
SELECT courier_id, courier_name, active_from,
       coalesce(lead(active_from) OVER (PARTITION BY courier_id ORDER BY active_from),
                TIMESTAMP '2099-12-31 00:00:00') AS active_to
FROM opened WHERE n = 1 OR prev IS DISTINCT FROM courier_name
"""

REFRESH_COUNTS_SQL = SNOWFLAKE_SQL + r"""
SELECT 'dm_users' AS table_name, count(*) AS row_count FROM dm_users
UNION ALL SELECT 'dm_restaurants', count(*) FROM dm_restaurants
UNION ALL SELECT 'dm_couriers', count(*) FROM dm_couriers
UNION ALL SELECT 'dm_timestamps', (SELECT count(*) FROM (""" + DM_TIMESTAMPS_SQL + r"""))
UNION ALL SELECT 'dm_products', count(*) FROM dm_products
UNION ALL SELECT 'dm_orders', count(*) FROM dm_orders
UNION ALL SELECT 'fct_product_sales', count(*) FROM fct_product_sales
UNION ALL SELECT 'fct_deliveries', count(*) FROM fct_deliveries
"""

NEXT_CURSORS_SQL = SNOWFLAKE_SQL + r"""
SELECT 'stg_bonus_events' AS workflow_key, CAST(coalesce(max(id), -1) AS VARCHAR) AS cursor FROM bonus_outbox
UNION ALL SELECT 'dds_product_sales', CAST(coalesce(max(id), -1) AS VARCHAR) FROM bonus_outbox
  WHERE event_type = 'bonus_transaction'
UNION ALL SELECT 'dds_couriers', coalesce(strftime(max(fetched_at), '%Y-%m-%d %H:%M:%S.%f'),
                                          '2022-01-01 00:00:00.000000') FROM courier_feed
UNION ALL SELECT 'dds_restaurants', coalesce(strftime(max(fetched_at), '%Y-%m-%d %H:%M:%S.%f'),
                                             '2022-01-01 00:00:00.000000') FROM restaurant_feed
UNION ALL SELECT 'dds_deliveries', coalesce(strftime(max(fetched_at), '%Y-%m-%d %H:%M:%S.%f'),
                                            '2022-01-01 00:00:00.000000') FROM staged_deliveries
"""

CLOSED_COURIER_VERSIONS_SQL = SNOWFLAKE_SQL + r"""
SELECT courier_id, courier_name, active_from, active_to FROM dm_couriers
WHERE active_to <> TIMESTAMP '2099-12-31 00:00:00'
"""

STAGING_COUNTS_SQL = r"""
WITH deliveries AS (
  SELECT DISTINCT order_id, delivery_id, courier_id FROM delivery_feed
  WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL
    AND regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND regexp_full_match(delivery_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND try_cast(order_ts AS TIMESTAMP) IS NOT NULL AND try_cast(delivery_ts AS TIMESTAMP) IS NOT NULL)
SELECT 'bonussystem_ranks' AS table_name, count(*) AS row_count FROM bonus_ranks
  WHERE id IS NOT NULL AND name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0
UNION ALL SELECT 'bonussystem_users', count(DISTINCT id) FROM bonus_users WHERE order_user_id IS NOT NULL
UNION ALL SELECT 'bonussystem_events', count(*) FROM bonus_outbox
UNION ALL SELECT 'ordersystem_users', count(DISTINCT _id) FROM order_users
UNION ALL SELECT 'ordersystem_restaurants', count(DISTINCT _id) FROM order_restaurants
UNION ALL SELECT 'ordersystem_orders', count(DISTINCT _id) FROM order_docs
UNION ALL SELECT 'deliverysystem_couriers', count(DISTINCT _id) FROM courier_feed
UNION ALL SELECT 'deliverysystem_restaurants', count(DISTINCT _id) FROM restaurant_feed
UNION ALL SELECT 'deliverysystem_deliveries', count(*) FROM deliveries
"""
