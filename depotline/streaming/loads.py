"""The streaming loads: outbox staging, delivery facts with a running ledger,
order status and courier history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.plans import dimensions as dims
from depotline.plans import facts, marts, staging
from depotline.plans.warehouse import Warehouse
from depotline.plans.writes import TableStore
from depotline.sources.streams import stream_table
from depotline.sources.tables import RawSources
from depotline.streaming.runner import drain


def outbox_to_staging(raw: RawSources, store: TableStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append new outbox events to the staging events table as they arrive.
    An event already staged is skipped, so a replay changes nothing."""
    events = stream_table(raw.spark, raw.folder, "bonus_outbox", max_files).select(*staging.EVENT_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = store.read("bonussystem_events")
        fresh = batch if staged is None else batch.join(staged.select("id"), "id", "left_anti")
        store.append("bonussystem_events", fresh.dropDuplicates(["id"]))

    drain(events, store, "outbox", apply, checkpoint)
    return store.read("bonussystem_events")


def order_status(raw: RawSources, store: TableStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Current status of every order from its stream of versions.

    A streaming aggregation keeps, per order, the status of the greatest
    update_ts and the set of update_ts seen; a late version never overwrites a
    newer one. Changed orders are upserted each micro-batch.
    """
    docs = stream_table(raw.spark, raw.folder, "order_docs", max_files)
    state = docs.where(F.col("_id").isNotNull()).groupBy(F.col("_id").alias("order_key")).agg(
        F.max_by("final_status", "update_ts").alias("order_status"),
        F.max("update_ts").alias("status_ts"),
        F.size(F.collect_set("update_ts")).cast("bigint").alias("versions"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge("order_status", batch, ["order_key"])

    drain(state, store, "order_status", apply, checkpoint, output_mode="update")
    return store.read("order_status")


def courier_history(raw: RawSources, store: TableStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Type-2 courier history merged from each micro-batch of fetches."""
    feed = stream_table(raw.spark, raw.folder, "courier_feed", max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = store.read("dm_couriers")
        store.write("dm_couriers", dims.dm_couriers(batch, current).rows)

    drain(feed, store, "courier_history", apply, checkpoint)
    return store.read("dm_couriers")


def deliveries_to_facts(raw: RawSources, store: TableStore, checkpoint: str, max_files: int | None = None,
                        keep_ledger: bool = False) -> DataFrame:
    """Stage fetched deliveries and upsert delivery facts as they stream in.

    Before each micro-batch the customer, restaurant, courier and order
    dimensions catch up with their sources up to the batch's last fetch, so
    parents that exist by then resolve; deliveries still missing a parent
    wait and are retried with every later batch. With ``keep_ledger`` the
    documented courier ledger is kept current from the sums per courier-month,
    of which a batch changes only those of the orders that it touches.
    """
    wh = Warehouse(raw.spark, store.root)
    wh.store = store  # share the store, and with it the commits of this stream
    feed = stream_table(raw.spark, raw.folder, "delivery_feed", max_files)

    def catch_up(cut: RawSources) -> None:
        for source, table, fields in (("order_users", "ordersystem_users", staging.USER_FIELDS),
                                      ("order_docs", "ordersystem_orders", staging.ORDER_FIELDS)):
            wh.stage_collection(cut, source, table, fields)
        wh.stage_feed(cut, "courier_feed", "deliverysystem_couriers", "courier_id", "courier_json")
        wh.stage_feed(cut, "restaurant_feed", "deliverysystem_restaurants", "restaurant_id", "restaurant_json")

    def load(batch: DataFrame | None, cut: RawSources) -> None:
        catch_up(cut)
        if batch is not None:
            wh.stage_delivery_batch(batch)
        wh.load_users()
        wh.load_names("deliverysystem_restaurants_records", "dm_restaurants", dims.dm_restaurants)
        wh.load_names("deliverysystem_couriers_records", "dm_couriers", dims.dm_couriers)
        with wh.keeping_courier_months():
            wh.load_orders()
            wh.load_deliveries()
        months = store.read("dm_courier_months")
        if keep_ledger and months is not None:
            store.write("dm_courier_ledger_spec", marts.documented_ledger(months, store.read("dm_couriers")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = batch.agg(F.max("fetched_at")).collect()[0][0]
        if last is not None:
            load(batch, raw.at(last))

    drain(feed, store, "deliveries", apply, checkpoint)
    with store.step():
        # A source without any delivery still gives an empty table.
        empty = raw.table("delivery_feed").limit(0) if store.read("deliverysystem_deliveries") is None else None
        load(empty, raw)
    return facts.public(store.read("fct_deliveries"))
