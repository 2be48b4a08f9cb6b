"""Reports over the raw sources and the snowflake: data quality, courier
history, delivery timing and event streams."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from depotline.functions.times import micros_text, minutes_between, month_start, open_end, parse_api_time
from depotline.operators.merge import pick_per_key
from depotline.plans.dimensions import first_seen_items, menu_items
from depotline.plans.events import parsed_transactions, payment_lines, transaction_readable, with_payload
from depotline.plans.orders import LATEST_ORDERS_SQL, latest_orders
from depotline.plans.staging import latest_fetch

# Natural key of every source table.
SOURCE_KEYS = {
    "bonus_ranks": ["id"],
    "bonus_users": ["id"],
    "bonus_outbox": ["id"],
    "order_users": ["_id", "update_ts"],
    "order_restaurants": ["_id", "update_ts"],
    "order_docs": ["_id", "update_ts"],
    "courier_feed": ["_id", "fetched_at"],
    "restaurant_feed": ["_id", "fetched_at"],
    "delivery_feed": ["delivery_id", "fetched_at"],
}


def _key_text(df: DataFrame, keys: list[str]):
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for k in keys:
        c = F.col(k)
        text = micros_text(c) if isinstance(types[k], (TimestampNTZType, TimestampType)) else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    keys = SOURCE_KEYS[table]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select(
        F.lit(table).alias("table_name"), _key_text(df, keys).alias("key_text"), "copies")


def repeat_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows and distinct rows (every column, nested values, nulls equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).select(
        F.lit(table).alias("table_name"), "rows", "distinct_rows")


def orphans(relation: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Missing parent ids of a relation: ``child`` has column ``ref``,
    ``parent`` column ``key``, both text."""
    keys = parent.select(F.col("key")).where(F.col("key").isNotNull()).distinct()
    refs = child.where(F.col("ref").isNotNull())
    missing = refs.join(keys, refs["ref"] == keys["key"], "left_anti")
    return missing.groupBy(F.col("ref").alias("missing_id")).agg(F.count(F.lit(1)).alias("child_rows")).select(
        F.lit(relation).alias("relation"), "missing_id", "child_rows")


def orphan_references(t) -> DataFrame:
    """``t(name)`` returns a source table."""
    def ref(df, c):
        return df.select(F.col(c).alias("ref"))

    def key(df, c):
        return df.select(F.col(c).cast("string").alias("key"))

    events = with_payload(t("bonus_outbox")).where(F.col("payload").isNotNull())
    lines = payment_lines(t("bonus_outbox"))
    menu = t("order_restaurants").select(F.explode("menu").alias("m")).select(F.col("m._id").alias("key"))
    parts = [
        orphans("delivery_feed.order_id>order_docs._id", ref(t("delivery_feed"), "order_id"), key(t("order_docs"), "_id")),
        orphans("delivery_feed.courier_id>courier_feed._id", ref(t("delivery_feed"), "courier_id"),
                key(t("courier_feed"), "_id")),
        orphans("order_docs.restaurant.id>order_restaurants._id", ref(t("order_docs"), "restaurant.id"),
                key(t("order_restaurants"), "_id")),
        orphans("order_docs.user.id>order_users._id", ref(t("order_docs"), "user.id"), key(t("order_users"), "_id")),
        orphans("order_restaurants._id>restaurant_feed._id", ref(t("order_restaurants"), "_id"),
                key(t("restaurant_feed"), "_id")),
        orphans("bonus_users.order_user_id>order_users._id", ref(t("bonus_users"), "order_user_id"),
                key(t("order_users"), "_id")),
        orphans("bonus_outbox.user_id>bonus_users.id", events.select(F.col("payload")["user_id"].alias("ref")),
                key(t("bonus_users"), "id")),
        orphans("bonus_outbox.order_id>order_docs._id", events.select(F.col("payload")["order_id"].alias("ref")),
                key(t("order_docs"), "_id")),
        orphans("bonus_outbox.product_id>order_restaurants.menu._id", ref(lines, "product_id"), menu),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def readable_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """The latest fetch of every delivery with both times read from text."""
    latest = latest_fetch(delivery_feed, "delivery_id")
    return latest.select("delivery_id", "order_id", "courier_id",
                         parse_api_time(F.col("order_ts")).alias("order_ts"),
                         parse_api_time(F.col("delivery_ts")).alias("delivery_ts"))


def cross_midnight(delivery_feed: DataFrame) -> DataFrame:
    d = readable_deliveries(delivery_feed).where(F.col("order_ts").isNotNull() & F.col("delivery_ts").isNotNull())
    return d.where(F.to_date("order_ts") != F.to_date("delivery_ts")).select(
        "delivery_id", "order_id", "courier_id", "order_ts", "delivery_ts",
        (month_start(F.col("order_ts")) != month_start(F.col("delivery_ts"))).alias("crosses_month"))


def delivery_minutes(delivery_feed: DataFrame) -> DataFrame:
    d = readable_deliveries(delivery_feed).where(F.col("order_ts").isNotNull() & F.col("delivery_ts").isNotNull())
    return d.select("courier_id", month_start(F.col("order_ts")).alias("month_start"),
                    minutes_between(F.col("order_ts"), F.col("delivery_ts")).alias("minutes"))


def delivery_duration(delivery_feed: DataFrame) -> DataFrame:
    return delivery_minutes(delivery_feed).groupBy("courier_id", "month_start").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"))


def deliveries_courier_asof(delivery_feed: DataFrame, couriers: DataFrame) -> DataFrame:
    """The courier version valid at each delivery time, by an equi-join on
    (courier, month) followed by the interval test.

    Each version is copied to the months it overlaps, capped at the last
    delivery month, so every delivery meets only the few versions of its
    courier's month instead of the courier's whole history.
    """
    d = readable_deliveries(delivery_feed).where(F.col("delivery_ts").isNotNull()).select(
        "delivery_id", "courier_id", "delivery_ts", month_start(F.col("delivery_ts")).alias("bucket"))
    last_month = d.agg(F.max("bucket")).collect()[0][0]
    versions = couriers.select("courier_id", "courier_name", "active_from", "active_to")
    if last_month is None:
        spans = versions.select("courier_id", "courier_name", "active_from", "active_to",
                                F.lit(None).cast("date").alias("bucket")).limit(0)
    else:
        end = F.least(month_start(F.col("active_to") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last_month))
        spans = versions.where(month_start(F.col("active_from")) <= F.lit(last_month)).select(
            "courier_id", "courier_name", "active_from", "active_to",
            F.explode(F.sequence(month_start(F.col("active_from")), end, F.expr("INTERVAL 1 MONTH"))).alias("bucket"))
    cond = ((d["courier_id"] == spans["courier_id"]) & (d["bucket"] == spans["bucket"])
            & (spans["active_from"] <= d["delivery_ts"]) & (d["delivery_ts"] < spans["active_to"]))
    then = d.join(spans, cond, "left").select(d["delivery_id"], d["courier_id"], d["delivery_ts"],
                                              spans["courier_name"].alias("courier_name_then"))
    current = couriers.where(F.col("active_to") == open_end()).select(
        "courier_id", F.col("courier_name").alias("current_name"))
    return then.join(current, "courier_id", "left").select(
        "delivery_id", "courier_id", "delivery_ts", "courier_name_then", "current_name")


def _normal_name(c):
    collapsed = F.regexp_replace(F.lower(c), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def courier_renames(compacted: DataFrame) -> DataFrame:
    w = Window.partitionBy("courier_id").orderBy("active_from")
    prev = compacted.withColumn("old_name", F.lag("courier_name").over(w)).withColumn(
        "_n", F.row_number().over(w))
    renames = prev.where(F.col("_n") > 1)
    return renames.select("courier_id", F.col("active_from").alias("changed_at"), "old_name",
                          F.col("courier_name").alias("new_name"),
                          (_normal_name(F.col("old_name")) == _normal_name(F.col("courier_name"))).alias("cosmetic"))


def restaurant_name_mismatch(restaurant_feed: DataFrame, order_restaurants: DataFrame) -> DataFrame:
    feed = latest_fetch(restaurant_feed, "_id").select(
        F.col("_id").alias("restaurant_id"), F.col("name").alias("feed_name"), F.col("fetched_at").alias("feed_ts"))
    docs = pick_per_key(order_restaurants.where(F.col("_id").isNotNull()).select("_id", "name", "update_ts"),
                        ["_id"], ["update_ts"]).select(
        F.col("_id").alias("restaurant_id"), F.col("name").alias("doc_name"), F.col("update_ts").alias("doc_ts"))
    j = feed.join(docs, "restaurant_id", "inner")
    return j.where(~F.col("feed_name").eqNullSafe(F.col("doc_name"))).select(
        "restaurant_id", "feed_name", "doc_name", "feed_ts", "doc_ts")


def delivery_order_gaps(order_docs: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    orders = latest_orders(order_docs).select(F.col("_id").alias("order_id"), F.col("final_status").alias("status"))
    deliveries = latest_fetch(delivery_feed, "delivery_id").select("delivery_id", "order_id")
    delivered = deliveries.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    undelivered = orders.where(F.col("status") == "CLOSED").join(delivered, "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("string").alias("delivery_id"), F.lit("closed_without_delivery").alias("issue"))
    marked = orders.withColumn("_known", F.lit(True))
    j = deliveries.join(marked, "order_id", "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("delivery_without_order"))
             .when(F.col("status") == "CANCELLED", F.lit("delivery_of_cancelled"))
             .when(F.coalesce(F.col("status") != "CLOSED", F.lit(True)), F.lit("delivery_of_unfinished")))
    found = j.select("order_id", "delivery_id", issue.alias("issue")).where(F.col("issue").isNotNull())
    return undelivered.unionByName(found)


def late_events(outbox: DataFrame, blocks: int = 2000) -> DataFrame:
    """Events committed after a later business time: for each event, the
    greatest event_ts of all events with a smaller id, if it is later.

    The running maximum is computed in blocks of ids, cut at quantiles so that
    each holds about as many events: one aggregate gives each block's maximum,
    a prefix over the ``blocks`` rows what precedes each block, and a window
    inside each block finishes the job.
    """
    ev = outbox.select("id", "event_type", "event_ts").where(F.col("id").isNotNull())
    cuts = ev.approxQuantile("id", [k / blocks for k in range(1, blocks)], 0.5 / blocks)
    splits = [-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf]
    ev = Bucketizer(splits=splits, inputCol="at", outputCol="block").transform(
        ev.withColumn("at", F.col("id").cast("double"))).drop("at")
    block_max = ev.groupBy("block").agg(F.max("event_ts").alias("bmax"))
    w_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("block", F.max("bmax").over(w_blocks).alias("before"))
    w = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    inside = ev.withColumn("inside", F.max("event_ts").over(w))
    j = inside.join(F.broadcast(carried), "block", "left")
    high = F.greatest(F.col("inside"), F.col("before"))
    return j.where(F.col("event_ts") < high).select(
        "id", "event_type", "event_ts",
        F.timestamp_diff("MICROSECOND", F.col("event_ts"), high).alias("lateness_us"))


def rank_history(ranks: DataFrame) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    return ranks.select("event_id", "user_id", "rank_id", "rank_name", "rank_award",
                        F.col("event_ts").alias("valid_from"), F.lead("event_ts").over(w).alias("valid_to"))


def balance_latest(balances: DataFrame) -> DataFrame:
    latest = pick_per_key(balances.select("user_id", "event_ts", "event_id", "balance"), ["user_id"],
                          ["event_ts", "event_id"])
    return latest.select("user_id", "balance", F.col("event_ts").alias("balance_ts"), "event_id")


def menu_price_history(order_restaurants: DataFrame) -> DataFrame:
    """Periods of unchanged price per menu item over its restaurant's versions."""
    versions = order_restaurants.where(F.col("_id").isNotNull()).dropDuplicates(["_id", "update_ts"])
    wv = Window.partitionBy("_id").orderBy("update_ts")
    numbered = versions.select(F.col("_id").alias("restaurant_id"), "update_ts", "menu",
                               F.row_number().over(wv).alias("version_no"))
    items = numbered.select("restaurant_id", "update_ts", "version_no",
                            F.posexplode("menu").alias("pos", "item")).select(
        "restaurant_id", "update_ts", "version_no", "pos", F.col("item._id").alias("product_id"),
        F.col("item.price").alias("price")).where(F.col("product_id").isNotNull())
    listed = pick_per_key(items, ["restaurant_id", "version_no", "product_id"], ["pos"], last=False)
    wi = Window.partitionBy("restaurant_id", "product_id").orderBy("version_no")
    prev_no = F.lag("version_no").over(wi)
    prev_price = F.lag("price").over(wi)
    starts = (prev_no.isNull() | (prev_no != F.col("version_no") - 1) | ~prev_price.eqNullSafe(F.col("price")))
    runs = listed.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy("restaurant_id", "product_id", "_run").agg(
        F.min_by("price", "version_no").alias("price"), F.min("update_ts").alias("valid_from"),
        F.max("version_no").alias("last_no"))
    nxt = numbered.select("restaurant_id", F.col("version_no").alias("next_no"),
                          F.col("update_ts").alias("valid_to"))
    j = periods.join(nxt, (periods["restaurant_id"] == nxt["restaurant_id"])
                     & (nxt["next_no"] == periods["last_no"] + 1), "left")
    return j.select("product_id", periods["restaurant_id"], "price", "valid_from", "valid_to")


def payment_reconcile(order_docs: DataFrame, outbox: DataFrame) -> DataFrame:
    """Finished orders against their latest bonus transaction: orders without
    an event, events without an order, and amounts that disagree."""
    latest = latest_orders(order_docs)
    finished = latest.where(F.col("final_status").isin("CLOSED", "CANCELLED")).select(
        F.col("_id").alias("order_key"), F.col("cost").alias("doc_cost"),
        F.col("bonus_payment").alias("doc_bonus_payment"), F.lit(True).alias("_finished"))
    tx = parsed_transactions(outbox)
    readable = transaction_readable(F.col("payload"), F.col("lines")) & F.col("payload")["order_id"].isNotNull()
    lines = F.col("lines")
    zero = F.lit(0).cast("decimal(29,5)")

    def total(field):
        return F.aggregate(lines, zero, lambda acc, m: (acc + F.coalesce(
            m[field].try_cast("decimal(19,5)"), F.lit(0))).cast("decimal(29,5)"))

    sums = tx.select("id", F.col("payload")["order_id"].alias("order_key"), total("product_cost").alias("event_cost"),
                     total("bonus_payment").alias("event_bonus_payment"), readable.alias("_event")).where("_event")
    events = pick_per_key(sums, ["order_key"], ["id"]).drop("id")
    known = latest.select(F.col("_id").alias("order_key"), F.lit(True).alias("_exists"))
    j = finished.join(events, "order_key", "full_outer").join(known, "order_key", "left")
    issue = (F.when(F.col("_finished") & F.col("_event").isNull(), F.lit("no_event"))
             .when(F.col("_event") & F.col("_exists").isNull(), F.lit("no_order"))
             .when(F.col("_finished") & F.col("_event")
                   & (~F.col("doc_cost").eqNullSafe(F.col("event_cost"))
                      | ~F.col("doc_bonus_payment").eqNullSafe(F.col("event_bonus_payment"))),
                   F.lit("amount_mismatch")))
    return j.select("order_key", "doc_cost", "event_cost", "doc_bonus_payment", "event_bonus_payment",
                    issue.alias("issue")).where(F.col("issue").isNotNull())


def courier_month_tips(delivery_feed: DataFrame) -> DataFrame:
    """Deliveries and tips per courier and order month, latest fetch per delivery."""
    latest = latest_fetch(delivery_feed, "delivery_id")
    rows = latest.select("courier_id", month_start(parse_api_time(F.col("order_ts"))).alias("month_start"),
                         "tip_sum").where(F.col("courier_id").isNotNull() & F.col("month_start").isNotNull())
    return rows.groupBy("courier_id", "month_start").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("tip_sum").cast("decimal(24,5)").alias("tips"))


# DuckDB statements of the reports over the raw tables.
_API_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'"

LATEST_DELIVERY_SQL = r"""
SELECT delivery_id, order_id, courier_id, address, order_ts, delivery_ts, rate, sum, tip_sum, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) AS rn
  FROM delivery_feed WHERE delivery_id IS NOT NULL) WHERE rn = 1
"""

READABLE_DELIVERIES_SQL = r"""
WITH latest AS (""" + LATEST_DELIVERY_SQL + r"""),
timed AS (
  SELECT delivery_id, order_id, courier_id,
         CASE WHEN regexp_full_match(order_ts, """ + _API_TIME + r""") THEN try_cast(order_ts AS TIMESTAMP) END
           AS o_ts,
         CASE WHEN regexp_full_match(delivery_ts, """ + _API_TIME + r""") THEN try_cast(delivery_ts AS TIMESTAMP) END
           AS d_ts
  FROM latest)
"""

CROSS_MIDNIGHT_SQL = READABLE_DELIVERIES_SQL + r"""
SELECT delivery_id, order_id, courier_id, o_ts AS order_ts, d_ts AS delivery_ts,
       date_trunc('month', o_ts) <> date_trunc('month', d_ts) AS crosses_month
FROM timed WHERE o_ts IS NOT NULL AND d_ts IS NOT NULL AND CAST(o_ts AS DATE) <> CAST(d_ts AS DATE)
"""

DELIVERY_DURATION_SQL = READABLE_DELIVERIES_SQL + r"""
SELECT courier_id, CAST(date_trunc('month', o_ts) AS DATE) AS month_start, count(*) AS deliveries,
       avg(epoch_us(d_ts) - epoch_us(o_ts)) / 60000000.0 AS mean_minutes,
       max(epoch_us(d_ts) - epoch_us(o_ts)) / 60000000.0 AS max_minutes
FROM timed WHERE o_ts IS NOT NULL AND d_ts IS NOT NULL GROUP BY ALL
"""

USER_BALANCE_LATEST_SQL = r"""
SELECT user_id, balance, event_ts AS balance_ts, id AS event_id FROM (
  SELECT id, event_ts, TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(event_value, '$.balance') AS DECIMAL(19,5)) AS balance
  FROM bonus_outbox WHERE event_type = 'user_balance' AND CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END)
WHERE user_id IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
"""

USER_RANK_HISTORY_SQL = r"""
SELECT id AS event_id, user_id, rank_id, rank_name, rank_award, event_ts AS valid_from,
       lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS valid_to FROM (
  SELECT id, event_ts, TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(event_value, '$.rank_id') AS BIGINT) AS rank_id,
         json_extract_string(event_value, '$.rank_name') AS rank_name,
         TRY_CAST(json_extract_string(event_value, '$.rank_award') AS DECIMAL(19,5)) AS rank_award
  FROM bonus_outbox WHERE event_type = 'user_rank' AND CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END)
WHERE user_id IS NOT NULL AND rank_id IS NOT NULL
"""

LATE_OUTBOX_EVENTS_SQL = r"""
SELECT id, event_type, event_ts, epoch_us(high) - epoch_us(event_ts) AS lateness_us FROM (
  SELECT *, max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM bonus_outbox) WHERE event_ts < high
"""

FEED_REPEAT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in ["bonus_ranks", "bonus_users", "bonus_outbox", "order_users", "order_restaurants", "order_docs",
              "courier_feed", "restaurant_feed", "delivery_feed"])

DELIVERY_ORDER_GAPS_SQL = r"""
WITH o AS (
  SELECT _id AS order_id, final_status AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs
    WHERE _id IS NOT NULL) WHERE rn = 1),
d AS (""" + LATEST_DELIVERY_SQL + r""")
SELECT order_id, CAST(NULL AS VARCHAR) AS delivery_id, 'closed_without_delivery' AS issue FROM o
WHERE status = 'CLOSED' AND order_id NOT IN (SELECT order_id FROM d WHERE order_id IS NOT NULL)
UNION ALL
SELECT d.order_id, d.delivery_id,
       CASE WHEN o.order_id IS NULL THEN 'delivery_without_order' WHEN o.status = 'CANCELLED'
            THEN 'delivery_of_cancelled' ELSE 'delivery_of_unfinished' END
FROM d LEFT JOIN o ON d.order_id = o.order_id
WHERE o.order_id IS NULL OR o.status IS DISTINCT FROM 'CLOSED'
"""

COURIER_VERSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT _id, name, fetched_at FROM courier_feed WHERE _id IS NOT NULL AND name IS NOT NULL),
v AS (SELECT _id AS courier_id, name AS courier_name, fetched_at AS active_from,
             coalesce(lead(fetched_at) OVER (PARTITION BY _id ORDER BY fetched_at),
                      TIMESTAMP '2099-12-31 00:00:00') AS active_to FROM r)
"""

DELIVERIES_COURIER_ASOF_SQL = READABLE_DELIVERIES_SQL.replace("WITH latest AS", COURIER_VERSIONS_SQL + ", latest AS", 1) + r"""
SELECT t.delivery_id, t.courier_id, t.d_ts AS delivery_ts, v.courier_name AS courier_name_then,
       c.courier_name AS current_name
FROM timed t
LEFT JOIN v ON v.courier_id = t.courier_id AND v.active_from <= t.d_ts AND t.d_ts < v.active_to
LEFT JOIN v c ON c.courier_id = t.courier_id AND c.active_to = TIMESTAMP '2099-12-31 00:00:00'
WHERE t.d_ts IS NOT NULL
"""

RESTAURANT_NAME_MISMATCH_SQL = r"""
WITH f AS (SELECT _id, name, fetched_at FROM restaurant_feed WHERE _id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC) = 1),
d AS (SELECT _id, name, update_ts FROM order_restaurants WHERE _id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT f._id AS restaurant_id, f.name AS feed_name, d.name AS doc_name, f.fetched_at AS feed_ts, d.update_ts AS doc_ts
FROM f JOIN d USING (_id) WHERE f.name IS DISTINCT FROM d.name
"""

CHECK_DELIVERY_CONSTRAINTS_SQL = r"""
WITH s AS (SELECT * FROM delivery_feed
  WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL
    AND regexp_full_match(order_ts, """ + _API_TIME + r""") AND try_cast(order_ts AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(delivery_ts, """ + _API_TIME + r""") AND try_cast(delivery_ts AS TIMESTAMP) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, delivery_id, courier_id ORDER BY fetched_at DESC) = 1)
SELECT order_id, delivery_id, courier_id, rule FROM (
  SELECT *, unnest([CASE WHEN rate IS NULL THEN 'rate_null' END, CASE WHEN sum IS NULL THEN 'sum_null' END,
                    CASE WHEN tip_sum IS NULL THEN 'tip_sum_null' END,
                    CASE WHEN rate < 1 OR rate > 5 THEN 'rate_range' END,
                    CASE WHEN sum < 0 THEN 'sum_negative' END, CASE WHEN tip_sum < 0 THEN 'tip_sum_negative' END])
         AS rule FROM s) WHERE rule IS NOT NULL
"""

COURIER_RENAMES_SQL = COURIER_VERSIONS_SQL + r""",
c AS (SELECT *, lag(courier_name) OVER (PARTITION BY courier_id ORDER BY active_from) AS prev,
             row_number() OVER (PARTITION BY courier_id ORDER BY active_from) AS n FROM v),
k AS (SELECT * FROM c WHERE n = 1 OR prev IS DISTINCT FROM courier_name),
renames AS (SELECT *, lag(courier_name) OVER (PARTITION BY courier_id ORDER BY active_from) AS old_name,
                   row_number() OVER (PARTITION BY courier_id ORDER BY active_from) AS m FROM k)
SELECT courier_id, active_from AS changed_at, old_name, courier_name AS new_name,
       trim(regexp_replace(lower(old_name), '\s+', ' ', 'g')) = trim(regexp_replace(lower(courier_name), '\s+', ' ', 'g'))
         AS cosmetic
FROM renames WHERE m > 1
"""

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(e)}) AS key_text, count(*) AS copies FROM {t} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k, e in [
        ("bonus_ranks", ["id"], ["coalesce(CAST(id AS VARCHAR), '')"]),
        ("bonus_users", ["id"], ["coalesce(CAST(id AS VARCHAR), '')"]),
        ("bonus_outbox", ["id"], ["coalesce(CAST(id AS VARCHAR), '')"]),
    ] + [
        (t, [a, b], [f"coalesce({a}, '')", f"coalesce(strftime({b}, '%Y-%m-%d %H:%M:%S.%f'), '')"])
        for t, a, b in [("order_users", "_id", "update_ts"), ("order_restaurants", "_id", "update_ts"),
                        ("order_docs", "_id", "update_ts"), ("courier_feed", "_id", "fetched_at"),
                        ("restaurant_feed", "_id", "fetched_at"), ("delivery_feed", "delivery_id", "fetched_at")]
    ])

MENU_PRICE_HISTORY_SQL = r"""
WITH v AS (SELECT DISTINCT ON (_id, update_ts) _id, update_ts, menu FROM order_restaurants WHERE _id IS NOT NULL),
n AS (SELECT _id AS restaurant_id, update_ts, menu,
             row_number() OVER (PARTITION BY _id ORDER BY update_ts) AS no FROM v),
i AS (SELECT restaurant_id, update_ts, no, p AS pos, menu[p + 1]._id AS product_id, menu[p + 1].price AS price
      FROM (SELECT *, unnest(range(CAST(len(menu) AS BIGINT))) AS p FROM n WHERE menu IS NOT NULL)),
f AS (SELECT * FROM i WHERE product_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY restaurant_id, no, product_id ORDER BY pos) = 1),
s AS (SELECT *, CASE WHEN lag(no) OVER w IS NULL OR lag(no) OVER w <> no - 1
                          OR lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS st
      FROM f WINDOW w AS (PARTITION BY restaurant_id, product_id ORDER BY no)),
r AS (SELECT *, sum(st) OVER (PARTITION BY restaurant_id, product_id ORDER BY no) AS run FROM s),
p AS (SELECT restaurant_id, product_id, run, arg_min(price, no) AS price, min(update_ts) AS valid_from,
             max(no) AS last_no FROM r GROUP BY ALL)
SELECT p.product_id, p.restaurant_id, p.price, p.valid_from, n.update_ts AS valid_to
FROM p LEFT JOIN n ON n.restaurant_id = p.restaurant_id AND n.no = p.last_no + 1
"""

PAYMENT_RECONCILE_SQL = r"""
WITH latest AS (SELECT * FROM order_docs WHERE _id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
fin AS (SELECT _id AS order_key, cost AS doc_cost, bonus_payment AS doc_bonus_payment FROM latest
        WHERE final_status IN ('CLOSED', 'CANCELLED')),
tx AS (SELECT id, json_extract_string(event_value, '$.order_id') AS order_key, event_value AS ev FROM bonus_outbox
       WHERE event_type = 'bonus_transaction' AND CASE WHEN json_valid(event_value) THEN
           coalesce(json_type(event_value, '$.product_payments') = 'ARRAY', false)
           AND coalesce(list_bool_and(list_transform(
             range(CAST(json_array_length(event_value, '$.product_payments') AS BIGINT)),
             lambda i: list_has_all(json_keys(json_extract(event_value, '$.product_payments[' || i || ']')),
                               ['product_id', 'product_name', 'price', 'quantity', 'product_cost', 'bonus_payment',
                                'bonus_grant']))), true) ELSE false END
         AND json_extract_string(event_value, '$.order_id') IS NOT NULL),
last_tx AS (SELECT * FROM tx QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY id DESC) = 1),
lines AS (SELECT order_key, json_extract(ev, '$.product_payments[' || i || ']') AS line
          FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(ev, '$.product_payments'), 0) AS BIGINT))) AS i
                FROM last_tx)),
ev AS (SELECT t.order_key,
              CAST(coalesce(sum(coalesce(TRY_CAST(json_extract_string(l.line, '$.product_cost') AS DECIMAL(19,5)), 0)), 0)
                   AS DECIMAL(29,5)) AS event_cost,
              CAST(coalesce(sum(coalesce(TRY_CAST(json_extract_string(l.line, '$.bonus_payment') AS DECIMAL(19,5)), 0)), 0)
                   AS DECIMAL(29,5)) AS event_bonus_payment
       FROM last_tx t LEFT JOIN lines l USING (order_key) GROUP BY t.order_key)
SELECT coalesce(f.order_key, e.order_key) AS order_key, f.doc_cost, e.event_cost, f.doc_bonus_payment,
       e.event_bonus_payment,
       CASE WHEN f.order_key IS NOT NULL AND e.order_key IS NULL THEN 'no_event'
            WHEN e.order_key IS NOT NULL AND e.order_key NOT IN (SELECT _id FROM latest) THEN 'no_order'
            WHEN f.order_key IS NOT NULL AND (f.doc_cost IS DISTINCT FROM e.event_cost
                 OR f.doc_bonus_payment IS DISTINCT FROM e.event_bonus_payment) THEN 'amount_mismatch' END AS issue
FROM fin f FULL JOIN ev e ON f.order_key = e.order_key
WHERE issue IS NOT NULL
"""


def _orphans_sql(relation: str, child: str, ref: str, parent: str, key: str) -> str:
    return (f"SELECT '{relation}' AS relation, CAST({ref} AS VARCHAR) AS missing_id, count(*) AS child_rows "
            f"FROM {child} WHERE {ref} IS NOT NULL AND CAST({ref} AS VARCHAR) NOT IN "
            f"(SELECT CAST({key} AS VARCHAR) FROM {parent} WHERE {key} IS NOT NULL) GROUP BY ALL")


ORPHAN_REFERENCES_SQL = r"""
WITH ev AS (
  SELECT id, event_type, event_value AS v,
         CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END AS ok
  FROM main.bonus_outbox),
events AS (SELECT id, CASE WHEN ok THEN json_extract_string(v, '$.user_id') END AS user_id,
                  CASE WHEN ok THEN json_extract_string(v, '$.order_id') END AS order_id,
                  CASE WHEN ok AND event_type = 'bonus_transaction'
                       THEN CASE WHEN json_type(v, '$.product_payments') = 'ARRAY'
                                 THEN json_extract(v, '$.product_payments') END END AS pp
           FROM ev WHERE ok),
lines AS (SELECT json_extract_string(pp, '$[' || i || '].product_id') AS product_id
          FROM (SELECT *, unnest(range(CAST(json_array_length(pp) AS BIGINT))) AS i FROM events WHERE pp IS NOT NULL)),
menu AS (SELECT unnest(menu)._id AS item_id FROM order_restaurants),
docs AS (SELECT restaurant.id AS restaurant_id, "user".id AS user_id FROM order_docs)
""" + "\nUNION ALL\n".join([
    _orphans_sql("delivery_feed.order_id>order_docs._id", "delivery_feed", "order_id", "order_docs", "_id"),
    _orphans_sql("delivery_feed.courier_id>courier_feed._id", "delivery_feed", "courier_id", "courier_feed", "_id"),
    _orphans_sql("order_docs.restaurant.id>order_restaurants._id", "docs", "restaurant_id", "order_restaurants",
                 "_id"),
    _orphans_sql("order_docs.user.id>order_users._id", "docs", "user_id", "order_users", "_id"),
    _orphans_sql("order_restaurants._id>restaurant_feed._id", "order_restaurants", "_id", "restaurant_feed", "_id"),
    _orphans_sql("bonus_users.order_user_id>order_users._id", "bonus_users", "order_user_id", "order_users", "_id"),
    _orphans_sql("bonus_outbox.user_id>bonus_users.id", "events", "user_id", "bonus_users", "id"),
    _orphans_sql("bonus_outbox.order_id>order_docs._id", "events", "order_id", "order_docs", "_id"),
    _orphans_sql("bonus_outbox.product_id>order_restaurants.menu._id", "lines", "product_id", "menu", "item_id"),
])

_MONTH_TIPS_SQL = r"""
  SELECT courier_id, CAST(date_trunc('month', o) AS DATE) AS month_start, count(*) AS deliveries,
         CAST(sum(tip_sum) AS DECIMAL(24,5)) AS tips FROM (
    SELECT *, CASE WHEN regexp_full_match(order_ts, """ + _API_TIME + r""") THEN try_cast(order_ts AS TIMESTAMP) END AS o
    FROM delivery_feed WHERE delivery_id IS NOT NULL <cut>
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1)
  WHERE courier_id IS NOT NULL AND o IS NOT NULL GROUP BY ALL"""

MART_MERGE_SQL = (
    "WITH target AS (" + _MONTH_TIPS_SQL.replace("<cut>", "AND fetched_at < TIMESTAMP '2024-07-01 00:00:00'")
    + "),\nbatch AS (SELECT * FROM (" + _MONTH_TIPS_SQL.replace("<cut>", "")
    + ") WHERE month_start >= DATE '2024-06-01')\n"
    "SELECT * FROM target WHERE (courier_id, month_start) NOT IN (SELECT (courier_id, month_start) FROM batch)\n"
    "UNION ALL SELECT * FROM batch")


def menu_coverage(order_docs: DataFrame, order_restaurants: DataFrame, restaurant_feed: DataFrame) -> DataFrame:
    """Share of the items sold per restaurant and month that the product
    dimension held by the month's end. An item is in it from when both its first
    menu and a named record of that menu's restaurant have arrived."""
    items = latest_orders(order_docs).where((F.col("final_status") == "CLOSED") & F.col("date").isNotNull()).select(
        F.col("restaurant.id").alias("restaurant_id"), month_start(F.col("date")).alias("month_start"),
        F.explode("order_items.id").alias("product_id"))
    sold = items.where(F.col("product_id").isNotNull()).distinct()
    named = restaurant_feed.where(F.col("_id").isNotNull() & F.col("name").isNotNull()).groupBy(
        F.col("_id").alias("restaurant_id")).agg(F.min("fetched_at").alias("named_from"))
    known = first_seen_items(menu_items(order_restaurants)).join(named, "restaurant_id").select(
        "product_id", F.greatest("update_ts", "named_from").alias("known_from"))
    held = F.count_if(F.col("known_from") < F.add_months("month_start", 1).cast("timestamp_ntz"))
    return sold.join(known, "product_id", "left").groupBy("restaurant_id", "month_start").agg(
        F.count(F.lit(1)).alias("sold_items"), held.alias("known_items")).withColumn(
        "coverage", F.col("known_items") / F.col("sold_items"))


MENU_COVERAGE_SQL = LATEST_ORDERS_SQL + r""",
sold AS (
  SELECT DISTINCT restaurant_id, month_start, item FROM (
    SELECT restaurant.id AS restaurant_id, CAST(date_trunc('month', date) AS DATE) AS month_start, unnest(order_items).id AS item
    FROM latest WHERE final_status = 'CLOSED' AND date IS NOT NULL) WHERE item IS NOT NULL),
menus AS (
  SELECT _id AS restaurant_id, update_ts, unnest(menu)._id AS item, unnest(range(len(menu))) AS position
  FROM order_restaurants WHERE _id IS NOT NULL),
first_menus AS (
  SELECT * FROM menus WHERE item IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item ORDER BY update_ts, restaurant_id, position) = 1),
months AS (
  SELECT m.month_start, f.item FROM (SELECT DISTINCT month_start FROM sold) m JOIN first_menus f
    ON f.update_ts < m.month_start + INTERVAL 1 MONTH
  WHERE EXISTS (SELECT 1 FROM restaurant_feed r WHERE r._id = f.restaurant_id AND r.name IS NOT NULL
                AND r.fetched_at < m.month_start + INTERVAL 1 MONTH))
SELECT restaurant_id, month_start, count(*) AS sold_items, count(months.item) AS known_items,
       count(months.item) / count(*) AS coverage
FROM sold LEFT JOIN months USING (month_start, item) GROUP BY ALL
"""
