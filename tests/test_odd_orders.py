"""Orders and payments at the edges of the rules. All rows are made up for the tests."""

import json

import pytest
from helpers import rows_of, ts
from pyspark.sql import functions as F

from depotline.plans import dimensions as dims
from depotline.plans import facts, reports, sketches

ORDER = ("_id string, date timestamp_ntz, final_status string, restaurant struct<id:string>, user struct<id:string>, "
         "order_items array<struct<id:string,name:string,price:decimal(19,5),quantity:int>>, cost decimal(19,5), "
         "payment decimal(19,5), bonus_payment decimal(19,5), "
         "statuses array<struct<status:string,dttm:timestamp_ntz>>, update_ts timestamp_ntz")


def order(key, restaurant, user, items=()):
    return (key, ts("2024-03-05"), "CLOSED", (restaurant,), (user,), [(i, i, None, 1) for i in items], None, None, None,
            [], ts("2024-03-06"))


def test_months_without_known_customers_count_none(spark):
    docs = spark.createDataFrame([order("1", "r1", None), order("2", "r2", "u1"), order("3", "r2", None)], ORDER)
    found = {r["restaurant_id"]: r["customers_estimate"] for r in sketches.approx_distinct_customers(docs).collect()}
    assert found == {"r1": 0, "r2": 1}


def test_pairs_count_once_per_order(spark):
    docs = spark.createDataFrame([order("1", "r", "u", "baab"), order("2", "r", "u", "abc"), order("3", "r", "u", "c")], ORDER)
    assert rows_of(sketches.basket_pairs(docs, 2)) == [("a", "b", 2)]


def test_event_without_lines_waits_for_its_order(spark):
    events = spark.createDataFrame(
        [(i, ts("2024-03-05"), "bonus_transaction", '{"order_id": "%s", "product_payments": []}' % key)
         for i, key in ((1, "known"), (2, "unknown"))], "id long, event_ts timestamp_ntz, event_type string, event_value string")
    load = facts.fct_product_sales(events, spark.createDataFrame([("known",)], "order_key string"),
                                   spark.createDataFrame([("p",)], "product_id string"))
    assert load.rows.count() == 0
    assert rows_of(facts.pending_event_reasons(load.pending)) == [(2, "unknown", "order", 0)]


def test_repeated_products_are_settled_with_the_lookups(spark):
    def event(number, order, *lines):
        payments = [{"product_id": p, "product_name": p, "price": price, "quantity": 1, "product_cost": price, "bonus_payment": 0,
                     "bonus_grant": 0} for p, price in lines]
        payload = {"user_id": 1, "order_id": order, "order_date": "2024-03-05 10:00:00", "product_payments": payments}
        return number, ts("2024-03-05"), "bonus_transaction", json.dumps(payload)

    events = spark.createDataFrame([event(1, "a", ("p", 1), ("q", 2), ("p", 3)), event(2, "a", ("p", 4)), event(3, "a", ("q", -5)),
                                    event(4, "a", ("p", 6), ("unknown", 7)), event(5, "b", ("p", 8))],
                                   "id long, event_ts timestamp_ntz, event_type string, event_value string")
    orders = spark.createDataFrame([("a",), ("b",)], "order_key string")
    products = spark.createDataFrame([("p",), ("q",)], "product_id string")
    load = facts.fct_product_sales(events, orders, products, share=True)
    assert "Exchange" not in load.rows._jdf.queryExecution().executedPlan().toString()
    found = {(r.order_key, r.product_id): int(r.price) for r in load.rows.collect()}
    assert found == {("a", "p"): 4, ("a", "q"): 2, ("b", "p"): 8}
    assert rows_of(load.rows) == rows_of(facts.fct_product_sales(events, orders, products).rows)


@pytest.mark.parametrize("blocks", [2, 2000])
def test_late_events_with_uneven_ids(spark, blocks):
    seconds = {1: 5, 2: 4, 3: 9, 10**12: 7, 10**12 + 1: 9, 10**15: 8}
    events = spark.createDataFrame([(i, "t", s) for i, s in seconds.items()], "id long, event_type string, s int").select(
        "id", "event_type", F.timestamp_seconds("s").cast("timestamp_ntz").alias("event_ts"))
    late = {r["id"]: r["lateness_us"] for r in reports.late_events(events, blocks).collect()}
    assert late == {2: 1_000_000, 10**12: 2_000_000, 10**15: 1_000_000}
    assert reports.late_events(events.limit(0), blocks).count() == 0


def test_all_reasons_of_a_waiting_order(spark):
    shape = ("_id string, final_status string, restaurant struct<id: string>, user struct<id: string>, date timestamp_ntz, "
             "update_ts timestamp_ntz")
    rows = [("a", "OPEN", ("r",), ("unknown",), None, ts("2024-01-02")), ("b", "OPEN", ("r",), ("u",), ts("2024-01-01"), ts("2024-01-03")),
            ("c", "OPEN", None, None, None, ts("2024-01-04")), ("d", "OPEN", ("r",), ("u",), ts("2024-01-01"), ts("2024-01-01"))]
    load = dims.dm_orders(spark.createDataFrame(rows, shape), spark.createDataFrame([("u",)], "user_id string"),
                          spark.createDataFrame([("r",)], "restaurant_id string"))
    assert [r.order_key for r in load.rows.collect()] == ["d"]
    assert {r.order_key: r.reason for r in dims.pending_order_reasons(load.held).collect()} == {
        "a": "user,date", "b": "blocked", "c": "user,restaurant,date"}
