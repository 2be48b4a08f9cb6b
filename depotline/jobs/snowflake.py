"""Dimension and fact jobs over the whole input, and what they hold back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.times import open_end
from depotline.operators.history import scd2_merge
from depotline.operators.keys import surrogate_key
from depotline.plans import dimensions as dims
from depotline.plans import facts
from depotline.plans.snowflake import Snowflake
from depotline.plans.writes import TableStore
from depotline.session import run_folder
from depotline.sources.tables import RawSources

# Default cut-off of the pending reports.
PENDING_AS_OF = "2024-06-30 23:59:59"


def _snowflake(spark: SparkSession, source_dir: str, as_of=None, share: bool = False) -> Snowflake:
    return Snowflake(RawSources(spark, source_dir, as_of), share)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, run_folder(spark, purpose), fresh=True)


def load_dm_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers appended insert-if-absent; versions lacking a name or login
    are written to a report table."""
    sf = _snowflake(spark, source_dir)
    store = _store(spark, "dm_users")
    store.write("dm_users_skipped", sf.users.held)
    return store.write("dm_users", sf.users.rows)


def load_dm_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 restaurant names merged into the dimension; nameless records reported."""
    sf = _snowflake(spark, source_dir)
    store = _store(spark, "dm_restaurants")
    store.write("dm_restaurants_skipped", sf.restaurants.held)
    return store.write("dm_restaurants", sf.restaurants.rows)


def load_dm_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 courier names merged into the dimension; nameless records reported."""
    sf = _snowflake(spark, source_dir)
    store = _store(spark, "dm_couriers")
    store.write("dm_couriers_skipped", sf.couriers.held)
    return store.write("dm_couriers", sf.couriers.rows)


def dm_couriers_compacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier names with versions opened only on an actual change."""
    return dims.dm_couriers_compacted(RawSources(spark, source_dir).table("courier_feed"))


def current_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every courier."""
    return dims.current_couriers(_snowflake(spark, source_dir).couriers.rows)


def load_dm_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu items appended as first seen; items of unknown restaurants pending."""
    sf = _snowflake(spark, source_dir)
    store = _store(spark, "dm_products")
    store.write("dm_products_pending", sf.products.held)
    return store.write("dm_products", sf.products.rows)


def load_dm_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct seconds of order and delivery times with calendar parts."""
    sf = _snowflake(spark, source_dir)
    return _store(spark, "dm_timestamps").write("dm_timestamps", sf.timestamps)


def load_dm_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders upserted up to the first unresolved one; the rest stay pending."""
    sf = _snowflake(spark, source_dir)
    store = _store(spark, "dm_orders")
    store.write("dm_orders_pending", dims.pending_order_reasons(sf.orders.held))
    return store.merge("dm_orders", sf.orders.rows, ["order_key"])


def load_fct_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sales facts upserted on (order, product); unreadable events and
    rejected lines reported; events with unknown parents pending."""
    sf = _snowflake(spark, source_dir, share=True)
    store = _store(spark, "fct_product_sales")
    load = sf.product_sales
    store.write("unreadable_transactions", load.unreadable)
    store.write("product_sales_rejected", load.rejected.select("event_id", "position", "order_id", "product_id",
                                                               "reason"))
    store.write("product_sales_pending", facts.pending_event_reasons(load.pending))
    return store.merge("fct_product_sales", facts.public(load.rows), ["order_key", "product_id"])


def load_fct_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery facts upserted by delivery id; failing rows quarantined;
    deliveries with unknown order or courier pending."""
    sf = _snowflake(spark, source_dir, share=True)
    store = _store(spark, "fct_deliveries")
    load = sf.deliveries
    store.write("deliveries_quarantine", load.rejected)
    store.write("deliveries_pending", facts.pending_delivery_reasons(load.pending))
    return store.merge("fct_deliveries", facts.public(load.rows), ["delivery_id"])


def pending_orders(spark: SparkSession, source_dir: str, as_of: str = PENDING_AS_OF) -> DataFrame:
    """Orders the order load holds back at ``as_of``, and why."""
    sf = _snowflake(spark, source_dir, as_of)
    return dims.pending_order_reasons(sf.orders.held)


def pending_deliveries(spark: SparkSession, source_dir: str, as_of: str = PENDING_AS_OF) -> DataFrame:
    """Staged deliveries at ``as_of`` whose order or courier is not known yet."""
    sf = _snowflake(spark, source_dir, as_of)
    return facts.pending_delivery_reasons(sf.deliveries.pending)


def pending_payment_events(spark: SparkSession, source_dir: str, as_of: str = PENDING_AS_OF) -> DataFrame:
    """Bonus transactions at ``as_of`` held back for an unknown order or product."""
    sf = _snowflake(spark, source_dir, as_of)
    return facts.pending_event_reasons(sf.product_sales.pending)


def scd2_merge_batches(spark: SparkSession, source_dir: str, split: str = "2024-01-01 00:00:00") -> DataFrame:
    """The courier history built from records fetched before ``split`` and then
    merged with the later records; equal to one load of all records."""
    feed = RawSources(spark, source_dir).table("courier_feed")
    cut = F.lit(split).cast("timestamp_ntz")
    target = dims.dm_couriers(feed.where(F.col("fetched_at") < cut)).rows
    later = feed.where((F.col("fetched_at") >= cut) & F.col("name").isNotNull() & F.col("_id").isNotNull())
    batch = later.select(F.col("_id").alias("courier_id"), F.col("name").alias("courier_name"),
                         F.col("fetched_at").alias("active_from"))
    return scd2_merge(target, batch, "courier_id")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stable generated key for every courier version."""
    versions = _snowflake(spark, source_dir).couriers.rows
    return versions.select("courier_id", "active_from",
                           surrogate_key(versions, "courier_id", "active_from").alias("courier_key"))


def closed_courier_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed versions of the courier history (those with a successor)."""
    versions = _snowflake(spark, source_dir).couriers.rows
    return versions.where(F.col("active_to") != open_end())
