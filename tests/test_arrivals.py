"""Repeated staging runs over growing sources. All rows are made up for the tests."""

import uuid

import pytest
from helpers import d, ts

from depotline.plans.warehouse import Warehouse
from depotline.session import shared_folder

DOCUMENT = "_id string, name string, login string, update_ts timestamp_ntz"
RESTAURANT = "_id string, name string, menu array<struct<_id string, name string, price decimal(19,5), category string>>, update_ts timestamp_ntz"
ORDER = ("_id string, date timestamp_ntz, final_status string, restaurant struct<id: string>, user struct<id: string>, "
         "order_items array<struct<id: string, name: string, price: decimal(19,5), quantity: int>>, cost decimal(19,5), payment decimal(19,5), "
         "bonus_payment decimal(19,5), statuses array<struct<status: string, dttm: timestamp_ntz>>, update_ts timestamp_ntz")
FEED = "_id string, name string, fetched_at timestamp_ntz"
DELIVERY = ("delivery_id string, order_id string, courier_id string, address string, order_ts string, delivery_ts string, "
            "rate smallint, sum decimal(14,5), tip_sum decimal(14,5), fetched_at timestamp_ntz")


def order(key, at):
    return (key, ts(at), "CLOSED", ("r",), ("u",), [], d("1"), d("1"), d("0"), [], ts(at))


def delivery(key, at):
    return (key, "o", "c", None, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 5, d("1"), d(at[8:10]), ts(at))


SOURCES = {
    "order_users": (DOCUMENT, "ordersystem_users", lambda k, at: (k, at, "login", ts(at))),
    "order_restaurants": (RESTAURANT, "ordersystem_restaurants", lambda k, at: (k, at, [], ts(at))),
    "order_docs": (ORDER, "ordersystem_orders", order),
    "courier_feed": (FEED, "deliverysystem_couriers", lambda k, at: (k, at, ts(at))),
    "restaurant_feed": (FEED, "deliverysystem_restaurants", lambda k, at: (k, at, ts(at))),
    "delivery_feed": (DELIVERY, "deliverysystem_deliveries", delivery),
}


class Sources:
    """Tables that a test fills, as the warehouse reads them."""

    as_of = None

    def __init__(self, spark, rows):
        self.tables = {name: spark.createDataFrame([make(*r) for r in rows], schema) for name, (schema, _, make) in SOURCES.items()}

    def table(self, name):
        return self.tables[name]


def test_late_records_are_staged_once(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/test-arrivals-{uuid.uuid4().hex}", fresh=True)
    first = [("a", "2024-03-05 00:00:00"), ("b", "2024-03-01 00:00:00"), ("a", "2024-03-05 00:00:00")]
    # New: one at the latest time staged so far, one before it, one older version of a known id, one in a month of its own.
    later = [("c", "2024-03-05 00:00:00"), ("d", "2024-03-02 00:00:00"), ("a", "2024-03-03 00:00:00"), ("e", "2023-01-31 23:59:59.999999")]
    for rows in (first, first + later, first + later, later + first[:1]):
        wh.stage_time_stamped(Sources(spark, rows))
    found = [tuple(r) for r in wh.arrivals().orderBy("source", "arrival_no").select("source", "record_id", "record_ts").collect()]
    order = [first[1], first[0], later[3], later[1], later[2], later[0]]
    assert found == [(source, key, ts(at)) for source in sorted(SOURCES) for key, at in order]
    # The older version came last, yet the newest stays.
    assert '"2024-03-05' in wh.store.read("deliverysystem_couriers").where("courier_id = 'a'").first()["courier_json"]
    users = wh.store.read("ordersystem_users").where("object_id = 'a'").first()
    assert '"name":"2024-03-05' in users["object_value"] and users["update_ts"] == ts("2024-03-03 00:00:00")
    assert '"tip_sum":5' in wh.store.read("deliverysystem_deliveries").where("delivery_id = 'a'").first()["delivery_json"]
    assert wh.store.read("ordersystem_orders").count() == 5


def test_stopped_run_stages_the_same_records(spark):
    root = f"{shared_folder(spark)}/test-arrivals-{uuid.uuid4().hex}"
    sources = Sources(spark, [("a", "2024-03-05 00:00:00")])
    wh = Warehouse(spark, root, fresh=True)
    with pytest.raises(RuntimeError), wh.store.step():
        wh.stage_feed(sources, "courier_feed", "deliverysystem_couriers", "courier_id", "courier_json")
        raise RuntimeError("stop")
    for _ in range(2):
        Warehouse(spark, root).stage_time_stamped(sources)
    assert Warehouse(spark, root).arrivals().count() == 6


def test_a_late_version_changes_only_its_month(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/test-arrivals-{uuid.uuid4().hex}", fresh=True)
    rows, parts = [("u", "2024-01-05 00:00:00"), ("r", "2024-01-06 00:00:00"), ("a", "2024-03-05 00:00:00")], []
    for late in ([], [("a", "2024-03-03 00:00:00")]):
        wh.stage_time_stamped(Sources(spark, rows + late))
        wh.load_snowflake(deliveries_only=True)
        parts.append(wh.store._parts("ordersystem_orders"))
    assert [month for month in parts[0] if parts[0][month] != parts[1][month]] == ["2024-03"]
    # The older version came last, yet the order keeps its newest one.
    assert {r.order_key: r.order_ts for r in wh.store.read("dm_orders").collect()} == {key: ts(at) for key, at in rows}
