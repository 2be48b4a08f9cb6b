"""Plans for couriers and customers: hand-written cases, and their quality on the orders that followed."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from helpers import d, rows_of, ts

from depotline.jobs import reports as jobs
from depotline.plans.planning import peak_load
from depotline.plans.prices import price_audit


def test_peak_load_carries_deliveries_over_midnight_and_quiet_days(spark):
    spans = [("2024-01-01 10:00:00", "2024-01-01 10:30:00"), ("2024-01-01 10:30:00", "2024-01-01 11:00:00"),  # never both
             ("2024-01-01 23:50:00", "2024-01-02 00:00:00"),  # over when the next day begins
             ("2024-01-05 12:00:00.25", "2024-01-08 09:00:00"), ("2024-01-05 12:00:00.5", "2024-01-06 00:00:01"),
             ("2024-01-08 08:59:59", "2024-01-08 09:00:01"), ("2024-01-09 10:00:00", "2024-01-09 10:00:00"), ("soon", "2024-01-10 10:00:00")]
    feed = spark.createDataFrame([(str(i), "o", "c", a, b, ts("2024-02-01 00:00:00")) for i, (a, b) in enumerate(spans)] * 2,
                                 "delivery_id string, order_id string, courier_id string, order_ts string, delivery_ts string, fetched_at timestamp_ntz")
    day = lambda n: dt.date(2024, 1, n)
    assert rows_of(peak_load(feed)) == [
        (day(1), 1, ts("2024-01-01 10:00:00")), (day(5), 2, ts("2024-01-05 12:00:00.5")), (day(6), 2, ts("2024-01-06 00:00:00")),
        (day(7), 1, ts("2024-01-07 00:00:00")), (day(8), 2, ts("2024-01-08 08:59:59"))]
    assert rows_of(peak_load(feed.limit(0))) == []


def test_price_audit_uses_the_menu_at_order_time(spark):
    item = "struct<_id string, name string, price decimal(19,5), category string>"
    menus = spark.createDataFrame([
        ("r", ts("2024-01-10 00:00:00"), [("a", "A", d("1"), None), ("a", "A", d("9"), None), ("b", "B", None, None)]),
        ("r", ts("2024-03-05 12:00:00"), [("a", "A", d("2"), None)]), ("r", ts("2024-03-07 00:00:00"), None),
    ], f"_id string, update_ts timestamp_ntz, menu array<{item}>")
    lines = [("a", "A", d("1"), 1), ("b", "B", None, 1), ("c", "C", d("1"), 1), None]
    orders = spark.createDataFrame([
        (name, ts(at), ("r",), "OPEN", lines, ts("2024-05-01 00:00:00")) for name, at in (
            ("early", "2024-01-09 23:59:59"), ("first", "2024-03-05 11:59:59"), ("second", "2024-03-05 12:00:00"), ("gone", "2024-04-01 00:00:00"))
    ], "_id string, date timestamp_ntz, restaurant struct<id string>, final_status string, "
       "order_items array<struct<id string, name string, price decimal(19,5), quantity int>>, update_ts timestamp_ntz")
    found = {(r.order_key, r.position): (r.issue, r.menu_price) for r in price_audit(orders, menus).collect()}
    nothing = {(o, k): ("no_menu", None) for o in ("early", "gone") for k in range(4)}
    missing = {(o, k): ("not_on_menu", None) for o, k in (("first", 2), ("first", 3), ("second", 1), ("second", 2), ("second", 3))}
    assert found == nothing | missing | {("second", 0): ("price", d("2"))}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def later_orders(folder):
    """(day, restaurant, customer, status) of the orders that were placed after the plans were made."""
    return duckdb.sql(f"""
        SELECT CAST(date AS DATE), restaurant.id, "user".id, final_status FROM '{folder}/order_docs.parquet'
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1 AND date >= DATE '2024-12-01'""").fetchall()


def test_forecast_is_close_to_the_orders_that_followed(spark, folder):
    forecast = jobs.restaurant_demand_forecast(spark, folder).collect()
    planned = {r.restaurant_id for r in forecast}
    placed = [(day, r) for day, r, _, _ in later_orders(folder) if r in planned]
    weekdays, restaurants = Counter(day.weekday() for day, _ in placed), Counter(r for _, r in placed)
    by_weekday, by_restaurant = Counter(), Counter()
    for r in forecast:
        assert r.expected_orders >= 0 and math.isfinite(r.expected_orders)
        by_weekday[r.day.weekday()] += r.expected_orders
        by_restaurant[r.restaurant_id] += r.expected_orders
    assert all(abs(by_weekday[k] - weekdays[k]) <= 0.05 * weekdays[k] + 4 * math.sqrt(weekdays[k] + 1) for k in range(7))
    off = sum(abs(by_restaurant[r] - restaurants[r]) for r in planned)
    assert off <= sum(0.05 * restaurants[r] + 1.5 * math.sqrt(restaurants[r] + 1) for r in planned)


def test_suggestions_beat_the_most_popular_restaurants(spark, folder):
    suggested = {}
    for r in jobs.recommend_restaurants(spark, folder).collect():
        suggested.setdefault(r.user_id, {})[r.rank] = r.restaurant_id
    assert all(sorted(s) == [1, 2, 3, 4, 5] and len(set(s.values())) == 5 for s in suggested.values())
    popular = [r for r, in duckdb.sql(f"""
        WITH latest AS (SELECT * FROM '{folder}/order_docs.parquet' QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
        SELECT restaurant.id FROM latest WHERE final_status = 'CLOSED' AND date < DATE '2024-12-01'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5""").fetchall()]
    orders = [(u, r) for _, r, u, status in later_orders(folder) if status == "CLOSED" and u in suggested]
    hits, plain = sum(r in suggested[u].values() for u, r in orders), sum(r in popular for _, r in orders)
    assert hits >= plain - 2 * math.sqrt(plain + 1)
