"""Deliveries loaded batch by batch give the facts of a single load. All rows are made up for the tests."""

import uuid

from helpers import d, rows_of, ts
from pyspark.sql import functions as F

from depotline.plans import facts, staging
from depotline.plans.warehouse import Warehouse
from depotline.plans.writes import TableStore
from depotline.session import shared_folder

FEED = ("delivery_id string, order_id string, courier_id string, address string, order_ts string, delivery_ts string, "
        "rate smallint, sum decimal(14,5), tip_sum decimal(14,5), fetched_at timestamp_ntz")


def fetched(delivery, when, at="2024-03-05", rate=5, order="o1"):
    return (delivery, order, "c1", None, f"{at} 10:00:00", f"{at} 11:00:00", rate, d("100"), d("5"), ts(when))


BATCHES = [
    [],
    [fetched("same time 1", "2024-04-01"), fetched("becomes invalid", "2024-04-01"),
     fetched("moves", "2024-04-01"), fetched("waits for its order", "2024-04-01", order="o2"),
     fetched("alone in its month", "2024-04-01", at="2023-12-30")],
    [fetched("same time 2", "2024-04-01"), fetched("becomes invalid", "2024-04-02", rate=6),
     fetched("moves", "2024-04-02", at="2024-02-07"), fetched("alone in its month", "2024-04-02", at="2023-12-30", rate=0)],
]


def test_the_first_load_looks_up_no_changes(spark, monkeypatch):
    wh = Warehouse(spark, f"{shared_folder(spark)}/test-first-{uuid.uuid4().hex}", fresh=True)
    wh.store.write("dm_couriers", spark.createDataFrame([("c1",)], "courier_id string"))
    wh.store.write("dm_orders", spark.createDataFrame([("o1",)], "order_key string"))
    wh.stage_delivery_batch(spark.createDataFrame(BATCHES[1], FEED))
    monkeypatch.delattr(Warehouse, "_changed_deliveries")
    wh.load_deliveries()
    assert (wh.store.read("fct_deliveries").count(), wh.store.read("deliveries_pending").count()) == (4, 1)


def test_batches_equal_one_load(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/test-repeated-{uuid.uuid4().hex}", fresh=True)
    orders = spark.createDataFrame([("o1",)], "order_key string")
    couriers = spark.createDataFrame([("c1",)], "courier_id string")
    wh.store.write("dm_couriers", couriers)
    wh.store.write("dm_orders", orders)
    for batch in BATCHES:
        wh.stage_delivery_batch(spark.createDataFrame(batch, FEED))
        wh.load_deliveries()
    assert wh.store.read("deliveries_pending").count() == 1
    orders = wh.store.write("dm_orders", spark.createDataFrame([("o1",), ("o2",)], "order_key string"))
    wh.load_deliveries()
    feed = spark.createDataFrame([row for batch in BATCHES for row in batch], FEED)
    once = facts.fct_deliveries(staging.stage_deliveries(feed).rows, orders, couriers)
    found = rows_of(wh.store.read("fct_deliveries"))
    assert found == rows_of(once.rows)
    assert [row[0] for row in found] == ["moves", "same time 1", "same time 2", "waits for its order"]
    assert wh.store.read("deliveries_pending").count() == 0


def test_table_in_parts_can_become_empty(spark):
    store = TableStore(spark, f"{shared_folder(spark)}/test-parts-{uuid.uuid4().hex}", fresh=True)
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id int, part string, n int")
    store.merge_parts("t", rows, ["id"], F.col("part"), ["n"])
    store.merge_parts("t", rows.limit(0), ["id"], F.col("part"), ["n"], replaced=rows.select("id"))
    assert store.read("t").columns == rows.columns and store.read("t").count() == 0
    store.merge_parts("t", rows, ["id"], F.col("part"), ["n"])
    assert rows_of(store.read("t")) == rows_of(rows)
