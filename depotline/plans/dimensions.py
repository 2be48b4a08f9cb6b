"""Dimension loads of the snowflake schema.

Each function takes source versions (or staged rows parsed back into the same
columns) and returns the dimension rows plus the rows it left out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.times import parse_api_time, time_of_day, truncate_to_second
from depotline.operators.history import compact_history, current_versions, history_from_records, scd2_merge
from depotline.operators.merge import insert_if_absent, pick_per_key, upsert
from depotline.operators.resolve import Lookup, flag_references, is_resolved, resolve_until_gap


class Loaded(NamedTuple):
    rows: DataFrame
    held: DataFrame


USER_COLUMNS = ["user_id", "user_name", "user_login"]


def dm_users(versions: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Customers, insert-if-absent: the earliest version with both a name and a
    login; later renames never change a row. Versions lacking either are held."""
    usable = F.col("name").isNotNull() & F.col("login").isNotNull() & F.col("_id").isNotNull()
    batch = versions.where(usable).select(
        F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
        F.col("login").alias("user_login"), "update_ts")
    empty = batch.select(*USER_COLUMNS).limit(0)
    base = target if target is not None else empty
    rows = insert_if_absent(base.withColumn("update_ts", F.lit(None).cast("timestamp_ntz")),
                            batch, ["user_id"], order=["update_ts"]).select(*USER_COLUMNS)
    return Loaded(rows, versions.where(~usable))


def _name_history(records: DataFrame, id_name: str, name_name: str, target: DataFrame | None) -> Loaded:
    named = F.col("name").isNotNull() & F.col("_id").isNotNull()
    batch = records.where(named).select(
        F.col("_id").alias(id_name), F.col("name").alias(name_name), F.col("fetched_at").alias("active_from"))
    if target is None:
        rows = history_from_records(batch, id_name)
    else:
        rows = scd2_merge(target, batch, id_name)
    return Loaded(rows.select(id_name, name_name, "active_from", "active_to"), records.where(~named))


def dm_restaurants(feed: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Type-2 restaurant names from the courier service feed: every distinct
    (_id, fetched_at) record opens a version. Records without a name are held."""
    return _name_history(feed, "restaurant_id", "restaurant_name", target)


def dm_couriers(feed: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Type-2 courier names, one version per distinct fetched record."""
    return _name_history(feed, "courier_id", "courier_name", target)


def dm_couriers_compacted(feed: DataFrame) -> DataFrame:
    """Courier names with a version opened only when the name changes."""
    return compact_history(dm_couriers(feed).rows, "courier_id", "courier_name")


PRODUCT_COLUMNS = ["product_id", "product_name", "product_price", "active_from", "active_to", "restaurant_id"]


def menu_items(versions: DataFrame) -> DataFrame:
    """One row per menu item per restaurant version, with its position."""
    return versions.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("restaurant_id"), "update_ts",
        F.posexplode("menu").alias("position", "item"),
    ).select("restaurant_id", "update_ts", "position",
             F.col("item._id").alias("product_id"), F.col("item.name").alias("product_name"),
             F.col("item.price").alias("product_price"))


def dm_products(versions: DataFrame, restaurants: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Each menu item once, as first seen (earliest version, then first
    position); items of restaurants unknown to the restaurant dimension wait."""
    return dm_products_from_items(menu_items(versions), restaurants, target)


def first_seen_items(items: DataFrame) -> DataFrame:
    """The first sighting of every item: earliest version, then restaurant id,
    then position."""
    return pick_per_key(items.where(F.col("product_id").isNotNull()), ["product_id"],
                        ["update_ts", "restaurant_id", "position"], last=False)


def dm_products_from_items(items: DataFrame, restaurants: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Products from menu item rows; ``held`` are the first sightings of items
    whose restaurant is not known yet, in the shape of ``items``."""
    first = first_seen_items(items)
    known = restaurants.select("restaurant_id").distinct()
    held = first.join(known, "restaurant_id", "left_anti").select(*items.columns)
    first = first.select("product_id", "product_name", "product_price", F.col("update_ts").alias("active_from"),
                         F.lit("2099-12-31 00:00:00").cast("timestamp_ntz").alias("active_to"), "restaurant_id")
    ready = first.join(known, "restaurant_id", "left_semi").select(*PRODUCT_COLUMNS)
    if target is not None:
        ready = insert_if_absent(target, ready, ["product_id"], order=["active_from"])
    return Loaded(ready, held)


TIMESTAMP_COLUMNS = ["ts", "year", "month", "day", "time", "date"]


def event_seconds(order_docs: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """Distinct whole seconds of order times and delivery order/delivery times."""
    orders = order_docs.select(F.col("date").alias("t"))
    deliveries = delivery_feed.select(F.explode(F.array(parse_api_time(F.col("order_ts")),
                                                        parse_api_time(F.col("delivery_ts")))).alias("t"))
    return orders.unionByName(deliveries).where(F.col("t").isNotNull()).select(
        truncate_to_second(F.col("t")).alias("ts")).distinct()


def dm_timestamps(order_docs: DataFrame, delivery_feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The time dimension: one row per distinct second with calendar parts."""
    secs = event_seconds(order_docs, delivery_feed)
    if target is not None:
        secs = secs.join(target.select("ts"), "ts", "left_anti")
    rows = secs.select(
        "ts", F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        time_of_day(F.col("ts")).alias("time"), F.to_date("ts").alias("date"))
    return rows if target is None else target.unionByName(rows)


ORDER_COLUMNS = ["order_key", "order_status", "restaurant_id", "user_id", "order_ts", "courier_id"]


def order_states(order_docs: DataFrame) -> DataFrame:
    """Per order: its latest version's fields and its first arrival time."""
    latest = F.max_by(F.struct(F.col("final_status"), F.col("restaurant.id").alias("restaurant_id"),
                               F.col("user.id").alias("user_id"), F.col("date")), F.col("update_ts"))
    return order_docs.where(F.col("_id").isNotNull()).groupBy("_id").agg(
        latest.alias("v"), F.min("update_ts").alias("first_update_ts"),
        F.max("update_ts").alias("last_update_ts")).select(
        F.col("_id").alias("order_key"), F.col("v.final_status").alias("order_status"),
        F.col("v.restaurant_id").alias("restaurant_id"), F.col("v.user_id").alias("user_id"),
        F.col("v.date").alias("date"), "first_update_ts", "last_update_ts")


def merge_order_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine order states seen in different runs: the earliest arrival and
    the fields of the latest version win."""
    both = old.unionByName(new)
    latest = F.max_by(F.struct("order_status", "restaurant_id", "user_id", "date"), F.col("last_update_ts"))
    return both.groupBy("order_key").agg(latest.alias("v"), F.min("first_update_ts").alias("first_update_ts"),
                                         F.max("last_update_ts").alias("last_update_ts")).select(
        "order_key", "v.order_status", "v.restaurant_id", "v.user_id", "v.date", "first_update_ts",
        "last_update_ts")


def order_rows(states: DataFrame, *carry: str) -> DataFrame:
    """Rows of the order dimension; columns named in ``carry`` are kept with an underscore before them."""
    return states.select("order_key", "order_status", "restaurant_id", "user_id",
                         truncate_to_second(F.col("date")).alias("order_ts"),
                         F.lit(None).cast("string").alias("courier_id"), *[F.col(c).alias(f"_{c}") for c in carry])


ARRIVAL_ORDER = ["first_update_ts", "order_key"]


def flag_orders(states: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    flagged = flag_references(states, [
        Lookup("user", "user_id", users, "user_id", unique=True),
        Lookup("restaurant", "restaurant_id", restaurants, "restaurant_id"),
    ])
    date_missing = F.when(F.col("date").isNull(), F.array(F.lit("date"))).otherwise(F.array())
    return flagged.withColumn("_missing", F.concat(F.col("_missing"), date_missing))


def dm_orders(order_docs: DataFrame, users: DataFrame, restaurants: DataFrame,
              target: DataFrame | None = None) -> Loaded:
    """Orders with their latest status, loaded in arrival order (first
    update_ts, then id) up to the first order whose customer, restaurant or
    time is unknown; that order and all later ones are held for the next run.
    Rows are upserted by order key."""
    states = order_states(order_docs)
    waiting = states if target is None else states.join(target.select("order_key"), "order_key", "left_anti")
    loaded, held = resolve_until_gap(flag_orders(waiting, users, restaurants), ARRIVAL_ORDER)
    rows = order_rows(loaded)
    if target is not None:
        rows = upsert(target.select(*ORDER_COLUMNS), rows, ["order_key"])
    return Loaded(rows, held)


def pending_order_reasons(held: DataFrame) -> DataFrame:
    """Why each held order waits: all that keeps it from resolving (its customer,
    its restaurant, its own time), or being blocked behind an earlier order."""
    reason = F.when(is_resolved(), F.lit("blocked")).otherwise(F.concat_ws(",", "_missing"))
    return held.select("order_key", "first_update_ts", reason.alias("reason"))


def current_couriers(couriers: DataFrame) -> DataFrame:
    return current_versions(couriers).select("courier_id", "courier_name", "active_from")
