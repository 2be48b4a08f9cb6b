"""Jobs that land the live sources in staging: the courier service API, the
order system's collection exports and the bonus database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.plans import staging
from depotline.plans.warehouse import Warehouse
from depotline.session import run_folder
from depotline.sources import api, bonus_db, documents
from depotline.sources.tables import ts_literal

COURIER_RECORD = "_id string, name string"
DELIVERY_RECORD = ("delivery_id string, order_id string, courier_id string, address string, order_ts string, "
                   "delivery_ts string, rate smallint, sum decimal(14,5), tip_sum decimal(14,5)")


def _read_api(spark: SparkSession, options: dict, endpoint: str, schema: str, **extra) -> DataFrame:
    api.register(spark)
    opts = dict(options, url=f"{options['url'].rstrip('/')}/{endpoint}", **extra)
    return spark.read.format("courier_api").schema(schema).options(**opts).load()


def _fetched(records: DataFrame, at=None) -> DataFrame:
    """Records as received, written once so that no page is requested again."""
    spark = records.sparkSession
    folder = run_folder(spark, "fetched")
    records.withColumn("fetched_at", F.localtimestamp() if at is None else ts_literal(at)).write.parquet(folder)
    return spark.read.parquet(folder)


def land_courier_api(spark: SparkSession, options: dict, run_date: str, root: str, days: int = 7,
                     fresh: bool = False) -> DataFrame:
    """Fetch couriers, restaurants and the deliveries ordered in the ``days``
    before ``run_date`` from the courier service, page by page in parallel,
    and merge them into the staging tables under ``root``.

    ``options`` holds the service ``url`` and ``headers`` (a JSON object), or a
    ``fetcher``; see :mod:`depotline.sources.api`. ``fresh`` says ``root`` is new.
    """
    wh = Warehouse(spark, root, fresh)
    end = f"{str(run_date)[:10]} 00:00:00"
    start_date = F.date_sub(F.lit(str(run_date)[:10]).cast("date"), days)
    start = spark.range(1).select(F.date_format(start_date, "yyyy-MM-dd 00:00:00")).collect()[0][0]
    couriers = _fetched(_read_api(spark, options, "couriers", COURIER_RECORD, sort_field="_id"))
    restaurants = _fetched(_read_api(spark, options, "restaurants", COURIER_RECORD, sort_field="_id"))
    deliveries = _fetched(_read_api(spark, options, "deliveries", DELIVERY_RECORD, sort_field="date",
                                        **{"from": start, "to": end}))
    with wh.store.step():
        wh.stage_feed_batch(couriers, "deliverysystem_couriers", "courier_id", "courier_json")
        wh.stage_feed_batch(restaurants, "deliverysystem_restaurants", "restaurant_id", "restaurant_json")
        wh.stage_delivery_batch(deliveries)
    return wh.row_counts(["deliverysystem_couriers", "deliverysystem_restaurants", "deliverysystem_deliveries"])


def resume_courier_api(spark: SparkSession, options: dict, run_at, root: str, fresh: bool = False) -> DataFrame:
    """Upsert the couriers and restaurants that the service lists from the
    offset on where the last run ended. An offset is committed together with
    the records up to it. Returns the staged records: ``feed``, ``record_id``,
    ``name`` as last received and ``loaded_at``."""
    wh, staged = Warehouse(spark, root, fresh), []
    for feed, one in (("couriers", "courier"), ("restaurants", "restaurant")):
        table, start = f"deliverysystem_{feed}", int(wh.store.cursor(f"api_{feed}", "0"))
        records = _fetched(_read_api(spark, options, feed, COURIER_RECORD, sort_field="_id", start=start), run_at)
        with wh.store.step():
            wh.stage_feed_batch(records, table, f"{one}_id", f"{one}_json")
            wh.store.save_cursor(f"api_{feed}", str(start + records.count()))
        name = F.from_json(f"{one}_json", COURIER_RECORD)["name"]
        staged.append(wh.store.read(table).select(F.lit(feed).alias("feed"), F.col(f"{one}_id").alias("record_id"), name.alias("name"),
                                                  F.col("update_ts").alias("loaded_at")))
    return staged[0].unionByName(staged[1])


def backfill_deliveries(spark: SparkSession, options: dict, start: str, end: str, root: str, fresh: bool = False) -> DataFrame:
    """Load the deliveries ordered in ``[start, end)`` from the courier service
    in slices of time and merge them into staging. Returns every slice that was
    not split, with its number of deliveries."""
    wh = Warehouse(spark, root, fresh)
    options = dict(options, url=f"{options['url'].rstrip('/')}/deliveries", sort_field="date")
    found = api.fetch_slices(spark, options, DELIVERY_RECORD, start, end, run_folder(spark, "slices"))
    with wh.store.step():
        wh.stage_delivery_batch(_fetched(found.where("record is not null").select("record.*")))
    return found.groupBy("slice_from", "slice_to").agg(F.count("record").alias("deliveries"))


def copy_order_collections(spark: SparkSession, export_dir: str, as_of: str, root: str,
                           fresh: bool = False) -> DataFrame:
    """Copy the users, restaurants and orders changed within the look-back
    before ``as_of`` from their exports (``<export_dir>/<collection>``) into
    the staging tables under ``root``."""
    wh = Warehouse(spark, root, fresh)
    targets = {"users": ("ordersystem_users", staging.USER_FIELDS),
               "restaurants": ("ordersystem_restaurants", staging.RESTAURANT_FIELDS),
               "orders": ("ordersystem_orders", staging.ORDER_FIELDS)}
    with wh.store.step():
        for collection, (table, fields) in targets.items():
            batch = documents.changed_documents(spark, f"{export_dir.rstrip('/')}/{collection}", collection, as_of)
            wh.stage_document_batch(batch, table, fields)
    return wh.row_counts([t for t, _ in targets.values()])


def read_bonus_database(spark: SparkSession, url: str, properties: dict, root: str, partitions: int = 8) -> DataFrame:
    """Stage ranks and accounts whole and the outbox events past the saved
    cursor, reading the events as parallel id ranges."""
    wh = Warehouse(spark, root)
    st = wh.store
    ranks = bonus_db.read_whole(spark, url, "ranks", staging.RANK_COLUMNS, properties)
    users = bonus_db.read_whole(spark, url, "users", ["id", "order_user_id"], properties)
    cursor = int(st.cursor("stg_bonus_events", "-1"))
    last = bonus_db.max_id(spark, url, properties)
    with st.step():
        st.write("bonussystem_ranks", staging.stage_ranks(ranks, st.read("bonussystem_ranks")).rows)
        st.write("bonussystem_users", staging.stage_bonus_users(users, st.read("bonussystem_users")).rows)
        if last is not None and last > cursor:
            events = bonus_db.read_events(spark, url, properties, cursor, last, partitions)
            st.append("bonussystem_events", events, cursors={"stg_bonus_events": str(last)})
    return wh.row_counts(["bonussystem_ranks", "bonussystem_users", "bonussystem_events"])
