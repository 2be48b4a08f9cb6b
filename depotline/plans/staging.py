"""Staging loads: copy the three source systems into the staging layer.

Each load is ``(staged, batch) -> Staged(rows, rejects)``: the new staged
table and the batch rows refused by its checks. With ``staged`` None the
load starts from an empty table. Order-system documents are written as JSON
envelopes; courier-service records likewise; bonus tables are copied typed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.payloads import json_object
from depotline.functions.times import api_time_unreadable, parse_api_time
from depotline.operators.merge import append_rows, insert_if_absent, pick_per_key, upsert


class Staged(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _any_null(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


# --- bonus system -----------------------------------------------------------

RANK_COLUMNS = ["id", "name", "bonus_percent", "min_payment_threshold"]


def stage_ranks(ranks: DataFrame, staged: DataFrame | None = None) -> Staged:
    """Upsert ranks by id; reject rows with a null or a negative amount."""
    ranks = ranks.select(*RANK_COLUMNS)
    bad = _any_null(RANK_COLUMNS) | (F.col("bonus_percent") < 0) | (F.col("min_payment_threshold") < 0)
    good = ranks.where(~bad)
    target = staged if staged is not None else good.limit(0)
    return Staged(upsert(target, good, ["id"], order=["name", "bonus_percent", "min_payment_threshold"]),
                  ranks.where(bad))


def stage_bonus_users(users: DataFrame, staged: DataFrame | None = None) -> Staged:
    """Add accounts whose id is not staged yet; reject rows with a null."""
    users = users.select("id", "order_user_id")
    bad = _any_null(["id", "order_user_id"])
    good = users.where(~bad)
    target = staged if staged is not None else good.limit(0)
    return Staged(insert_if_absent(target, good, ["id"], order=["order_user_id"]), users.where(bad))


EVENT_COLUMNS = ["id", "event_ts", "event_type", "event_value"]


def new_events(outbox: DataFrame, cursor: int) -> DataFrame:
    """Outbox events past the id cursor; the filter reaches the Parquet scan."""
    return outbox.where(F.col("id") > F.lit(cursor)).select(*EVENT_COLUMNS)


def stage_events(outbox: DataFrame, staged: DataFrame | None = None, cursor: int = -1) -> Staged:
    """Append events past the cursor verbatim; an id already staged raises."""
    batch = new_events(outbox, cursor)
    target = staged if staged is not None else batch.limit(0)
    return Staged(append_rows(target, batch, ["id"]), batch.limit(0))


# --- order system documents ---------------------------------------------------

USER_FIELDS = ["_id", "name", "login", "update_ts"]
RESTAURANT_FIELDS = ["_id", "name", "menu", "update_ts"]
ORDER_FIELDS = ["_id", "date", "final_status", "restaurant", "user", "order_items", "cost", "payment",
                "bonus_payment", "statuses", "update_ts"]


def document_envelopes(versions: DataFrame, fields: list[str]) -> DataFrame:
    """One envelope per document version: object_id, object_value, update_ts."""
    return versions.select(
        F.col("_id").alias("object_id"),
        json_object(*[F.col(f) for f in fields]).alias("object_value"),
        F.col("update_ts"),
    )


def stage_documents(versions: DataFrame, fields: list[str], staged: DataFrame | None = None) -> Staged:
    """Merge envelopes by object_id: the payload is the latest version's, while
    update_ts stays the first version's time. ``version_ts``, the payload's own
    time, keeps a late older version from replacing a newer one.

    Rows equal in (_id, update_ts) are copies, so update_ts orders versions.
    """
    good = versions.where(F.col("_id").isNotNull() & F.col("update_ts").isNotNull())
    bad = versions.where(F.col("_id").isNull() | F.col("update_ts").isNull())
    env = document_envelopes(good, fields).withColumn("version_ts", F.col("update_ts"))
    return Staged(merged_envelopes(env if staged is None else staged.unionByName(env)), bad)


def merged_envelopes(envelopes: DataFrame) -> DataFrame:
    """One envelope per document: the latest payload with the first version's time."""
    return envelopes.groupBy("object_id").agg(
        F.max_by("object_value", "version_ts").alias("object_value"), F.min("update_ts").alias("update_ts"),
        F.max("version_ts").alias("version_ts"))


# --- courier service feed -----------------------------------------------------

def stage_feed_records(records: DataFrame, id_name: str, json_name: str,
                       staged: DataFrame | None = None) -> Staged:
    """Latest fetch per record id as JSON {_id, name}; update_ts = fetched_at."""
    bad = F.col("_id").isNull()
    good = records.where(~bad).select(
        F.col("_id").alias(id_name),
        json_object(F.col("_id"), F.col("name")).alias(json_name),
        F.col("fetched_at").alias("update_ts"),
    )
    rows = good if staged is None else staged.unionByName(good)
    return Staged(pick_per_key(rows, [id_name], ["update_ts", json_name]), records.where(bad))


DELIVERY_KEY = ["order_id", "delivery_id", "courier_id"]
DELIVERY_PAYLOAD = ["delivery_id", "order_id", "courier_id", "address", "order_ts", "delivery_ts", "rate",
                    "sum", "tip_sum"]
STAGED_DELIVERY_COLUMNS = DELIVERY_KEY + ["delivery_json", "order_ts", "delivery_ts", "update_ts"]


def delivery_rows(feed: DataFrame, typed: bool = False) -> DataFrame:
    """Feed rows with parsed times and a ``_reject`` reason (null if stageable).
    With ``typed`` the rate and amounts also stay as typed columns, so a load
    that runs in the same plan need not parse them back from the JSON."""
    order_ts = parse_api_time(F.col("order_ts"))
    delivery_ts = parse_api_time(F.col("delivery_ts"))
    reason = (F.when(_any_null(DELIVERY_KEY), F.lit("null_id"))
              .when(order_ts.isNull(), F.lit("order_ts"))
              .when(delivery_ts.isNull(), F.lit("delivery_ts")))
    return feed.select(
        *DELIVERY_KEY,
        json_object(*[F.col(c) for c in DELIVERY_PAYLOAD]).alias("delivery_json"),
        order_ts.alias("order_ts"),
        delivery_ts.alias("delivery_ts"),
        F.col("fetched_at").alias("update_ts"),
        reason.alias("_reject"),
        *([F.col("rate").alias("_rate"), F.col("sum").alias("_sum"), F.col("tip_sum").alias("_tip_sum")]
          if typed else []),
    )


def stage_deliveries(feed: DataFrame, staged: DataFrame | None = None, typed: bool = False) -> Staged:
    """Upsert on (order_id, delivery_id, courier_id), latest fetch wins; rows
    with a null id or a time that does not read are quarantined. ``typed`` as
    for :func:`delivery_rows`."""
    rows = delivery_rows(feed, typed)
    good = rows.where(F.col("_reject").isNull()).drop("_reject")
    order = ["update_ts", "delivery_json"]
    merged = pick_per_key(good, DELIVERY_KEY, order) if staged is None else upsert(staged, good, DELIVERY_KEY, order)
    return Staged(merged, rows.where(F.col("_reject").isNotNull()))


def latest_fetch(feed: DataFrame, keys, fetched: str = "fetched_at") -> DataFrame:
    """The newest fetched row per non-null key, all columns unchanged. Rows
    equal in key and fetch time are copies, so the fetch time decides."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    keyed = feed
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return pick_per_key(keyed, keys, [fetched])


def conform_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows cast to staged types; ``bad_columns`` names the time columns
    whose non-null text did not convert (a null text is not bad)."""
    bad = F.filter(F.array(*[F.when(api_time_unreadable(F.col(c)), F.lit(c)) for c in ("order_ts", "delivery_ts")]),
                   lambda x: x.isNotNull())
    return feed.select("delivery_id", "order_id", "courier_id",
                       parse_api_time(F.col("order_ts")).alias("order_ts"),
                       parse_api_time(F.col("delivery_ts")).alias("delivery_ts"),
                       "rate", "sum", "tip_sum", "fetched_at", bad.alias("bad_columns"))


def delivery_window(feed: DataFrame, run_date, days: int = 7) -> DataFrame:
    """Deliveries whose order time lies in [run_date - days, run_date), the
    latest fetch per (order_id, delivery_id, courier_id)."""
    end = F.lit(str(run_date)[:10]).cast("date").cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    rows = feed.select(*DELIVERY_KEY, parse_api_time(F.col("order_ts")).alias("order_ts"),
                       parse_api_time(F.col("delivery_ts")).alias("delivery_ts"),
                       "rate", "sum", "tip_sum", "fetched_at")
    inside = rows.where((F.col("order_ts") >= start) & (F.col("order_ts") < end))
    return latest_fetch(inside, DELIVERY_KEY).drop("fetched_at")


def changed_within(docs: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Documents of a collection as it stood at ``as_of`` that changed within
    the look-back: per id its latest version stored by then."""
    at = F.lit(str(as_of)).cast("timestamp_ntz")
    seen = docs.where(F.col("update_ts") <= at)
    current = pick_per_key(seen.where(F.col("_id").isNotNull()), ["_id"], ["update_ts"])
    return current.where(F.col("update_ts") > at - F.make_dt_interval(F.lit(days)))


def lookback_batch(docs: DataFrame, as_of, days: int = 8, limit: int = 10_000) -> DataFrame:
    """The ``limit`` oldest of the changed documents, by (update_ts, _id)."""
    return changed_within(docs, as_of, days).orderBy("update_ts", "_id").limit(limit)


# DuckDB statements of staging loads that copy columns unchanged.
STAGED_EVENTS_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox"
STAGED_RANKS_SQL = (
    "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks WHERE id IS NOT NULL AND name IS NOT "
    "NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0")
STAGED_BONUS_USERS_SQL = "SELECT id, order_user_id FROM bonus_users WHERE id IS NOT NULL AND order_user_id IS NOT NULL"
EVENTS_BY_TYPE_SQL = "SELECT id, event_ts, event_value FROM bonus_outbox WHERE event_type = 'user_rank' AND id > -1"

_API_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'"

CONFORM_DELIVERIES_SQL = r"""
SELECT delivery_id, order_id, courier_id,
       CASE WHEN regexp_full_match(order_ts, """ + _API_TIME + r""") THEN try_cast(order_ts AS TIMESTAMP) END AS order_ts,
       CASE WHEN regexp_full_match(delivery_ts, """ + _API_TIME + r""") THEN try_cast(delivery_ts AS TIMESTAMP) END
         AS delivery_ts,
       rate, sum, tip_sum, fetched_at,
       list_filter(['order_ts', 'delivery_ts'], lambda c: CASE c
         WHEN 'order_ts' THEN order_ts IS NOT NULL AND NOT coalesce(regexp_full_match(order_ts, """ + _API_TIME + r""")
                                                              AND try_cast(order_ts AS TIMESTAMP) IS NOT NULL, false)
         ELSE delivery_ts IS NOT NULL AND NOT coalesce(regexp_full_match(delivery_ts, """ + _API_TIME + r""")
                                                       AND try_cast(delivery_ts AS TIMESTAMP) IS NOT NULL, false)
         END) AS bad_columns
FROM delivery_feed
"""

DELIVERY_WINDOW_SQL = r"""
WITH t AS (
  SELECT order_id, delivery_id, courier_id,
         CASE WHEN regexp_full_match(order_ts, """ + _API_TIME + r""") THEN try_cast(order_ts AS TIMESTAMP) END AS o,
         CASE WHEN regexp_full_match(delivery_ts, """ + _API_TIME + r""") THEN try_cast(delivery_ts AS TIMESTAMP) END
           AS d, rate, sum, tip_sum, fetched_at
  FROM delivery_feed
  WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL)
SELECT order_id, delivery_id, courier_id, o AS order_ts, d AS delivery_ts, rate, sum, tip_sum FROM t
WHERE o >= TIMESTAMP '2024-03-08 00:00:00' AND o < TIMESTAMP '2024-03-15 00:00:00'
QUALIFY row_number() OVER (PARTITION BY order_id, delivery_id, courier_id ORDER BY fetched_at DESC) = 1
"""

OLDEST_DOCUMENTS_SQL = r"""
SELECT _id, update_ts, final_status FROM (
  SELECT * FROM order_docs WHERE update_ts <= TIMESTAMP '2024-03-01 00:00:00' AND _id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
WHERE update_ts > TIMESTAMP '2024-02-22 00:00:00'
ORDER BY update_ts, _id LIMIT 10000
"""

_SPLIT = "TIMESTAMP '2024-01-01 00:00:00'"
_FEED_SPLIT_SQL = r"""
WITH feed AS (SELECT DISTINCT * FROM delivery_feed),
target AS (SELECT * FROM feed WHERE fetched_at < """ + _SPLIT + r"""
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at) = 1),
batch AS (SELECT * FROM feed WHERE fetched_at >= """ + _SPLIT + r""" AND delivery_id IS NOT NULL),
first_b AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at) = 1),
last_b AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1)
"""

MERGE_INSERT_IF_ABSENT_SQL = _FEED_SPLIT_SQL + r"""
SELECT delivery_id, rate, tip_sum, fetched_at FROM target
UNION ALL
SELECT delivery_id, rate, tip_sum, fetched_at FROM first_b WHERE delivery_id NOT IN (SELECT delivery_id FROM target)
"""

MERGE_UPSERT_SQL = _FEED_SPLIT_SQL + r"""
SELECT delivery_id, rate, tip_sum, fetched_at FROM target WHERE delivery_id NOT IN (SELECT delivery_id FROM last_b)
UNION ALL
SELECT delivery_id, rate, tip_sum, fetched_at FROM last_b
"""

MERGE_UPSERT_COLUMNS_SQL = _FEED_SPLIT_SQL + r"""
SELECT coalesce(t.delivery_id, f.delivery_id) AS delivery_id,
       CASE WHEN t.delivery_id IS NOT NULL THEN t.rate ELSE f.rate END AS rate,
       CASE WHEN l.delivery_id IS NOT NULL THEN l.tip_sum ELSE t.tip_sum END AS tip_sum,
       CASE WHEN t.delivery_id IS NOT NULL THEN t.fetched_at ELSE f.fetched_at END AS fetched_at
FROM target t FULL JOIN last_b l ON t.delivery_id = l.delivery_id
LEFT JOIN first_b f ON f.delivery_id = l.delivery_id
"""

MERGE_UPSERT_COMPOSITE_SQL = r"""
WITH feed AS (SELECT DISTINCT * FROM delivery_feed),
complete AS (SELECT * FROM feed WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL),
target AS (SELECT * FROM complete WHERE fetched_at < """ + _SPLIT + r"""
           QUALIFY row_number() OVER (PARTITION BY order_id, delivery_id, courier_id ORDER BY fetched_at) = 1),
last_b AS (SELECT * FROM complete WHERE fetched_at >= """ + _SPLIT + r"""
           QUALIFY row_number() OVER (PARTITION BY order_id, delivery_id, courier_id ORDER BY fetched_at DESC) = 1)
SELECT order_id, delivery_id, courier_id, rate, tip_sum, fetched_at FROM target
WHERE (order_id, delivery_id, courier_id) NOT IN (SELECT (order_id, delivery_id, courier_id) FROM last_b)
UNION ALL SELECT order_id, delivery_id, courier_id, rate, tip_sum, fetched_at FROM last_b
UNION ALL SELECT order_id, delivery_id, courier_id, rate, tip_sum, fetched_at FROM feed
WHERE order_id IS NULL OR delivery_id IS NULL OR courier_id IS NULL
"""
