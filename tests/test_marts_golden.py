"""Worked examples of the marts: band edges, minimums, half-cent rounding and
a delivery after midnight that settles in its order's month."""

from decimal import Decimal

from helpers import d, rows_of, ts

from depotline.plans import marts

ORDERS_SCHEMA = "order_key string, order_status string, restaurant_id string, user_id string, order_ts timestamp_ntz"
FACTS_SCHEMA = ("delivery_id string, order_key string, courier_id string, delivery_ts timestamp_ntz, rate smallint,"
                " tip_sum decimal(14,5), order_sum decimal(14,5)")
COURIERS_SCHEMA = "courier_id string, courier_name string, active_from timestamp_ntz, active_to timestamp_ntz"

# Deliveries per courier: (order sum, rate, tip), all ordered in May 2023.
DELIVERIES = {
    "c1": [("1000", 3, "100"), ("500", 4, "0")],
    "c2": [("1000", 4, "0"), ("3000", 4, "50")],
    "c3": [("2000", 4, "10"), ("2500.50", 5, "0.10")],
    "c4": [("1000", 5, "0")] * 9 + [("1000", 4, "0")],
    "c5": [("3000", 5, "20")],
}


def _ledger_inputs(spark):
    orders, facts = [], []
    n = 0
    for courier, rows in DELIVERIES.items():
        for amount, rate, tip in rows:
            n += 1
            key = f"o{n}"
            when = "2023-05-31 23:50:00" if courier == "c5" else "2023-05-10 12:00:00"
            delivered = "2023-06-01 00:20:00" if courier == "c5" else "2023-05-10 13:00:00"
            orders.append((key, "CLOSED", "r1", "u1", ts(when)))
            facts.append((f"d{n}", key, courier, ts(delivered), rate, d(tip), d(amount)))
    couriers = [(c, f"Courier {c}", ts("2023-01-01 00:00:00"), ts("2099-12-31 00:00:00")) for c in DELIVERIES]
    return (spark.createDataFrame(facts, FACTS_SCHEMA), spark.createDataFrame(orders, ORDERS_SCHEMA),
            spark.createDataFrame(couriers, COURIERS_SCHEMA))


def _by_courier(df):
    return {r["courier_id"]: r for r in df.collect()}


def test_coded_ledger(spark):
    led = _by_courier(marts.courier_ledger(*_ledger_inputs(spark)))
    expect = {  # orders, total, fee, tips, order sum, reward
        "c1": (2, "1500.00", "375.00", "100.00", "100.00", "95.00"),
        "c2": (2, "4000.00", "1000.00", "50.00", "280.00", "47.50"),
        "c3": (2, "4500.50", "1125.13", "10.10", "360.04", "9.60"),
        "c4": (10, "10000.00", "2500.00", "0.00", "1000.00", "0.00"),
        "c5": (1, "3000.00", "750.00", "20.00", "300.00", "19.00"),
    }
    for c, (n, total, fee, tips, pay, reward) in expect.items():
        r = led[c]
        assert (r["settlement_year"], r["settlement_month"]) == (2023, 5)
        assert r["orders_count"] == n
        assert r["orders_total_sum"] == Decimal(total)
        assert r["order_processing_fee"] == Decimal(fee)
        assert r["courier_tips_sum"] == Decimal(tips)
        assert r["courier_order_sum"] == Decimal(pay)
        assert r["courier_reward_sum"] == Decimal(reward)


def test_documented_ledger(spark):
    led = _by_courier(marts.courier_ledger_spec(*_ledger_inputs(spark)))
    expect = {"c1": ("200.00", "295.00"), "c2": ("360.00", "407.50"), "c3": ("375.04", "384.64"),
              "c4": ("2000.00", "2000.00"), "c5": ("300.00", "319.00")}
    for c, (pay, reward) in expect.items():
        assert led[c]["courier_order_sum"] == Decimal(pay)
        assert led[c]["courier_reward_sum"] == Decimal(reward)
    assert led["c4"]["rate_avg"] == Decimal("4.90000")


def test_rating_bands_edges(spark):
    bands = {(r["band"]): (r["couriers"], r["deliveries"])
             for r in marts.courier_rating_bands(*_ledger_inputs(spark)[:2]).collect()}
    assert bands == {"below_4": (1, 2), "from_4": (1, 2), "from_4_5": (1, 2), "from_4_9": (2, 11)}


SALES_SCHEMA = ("order_key string, product_id string, count int, price decimal(19,5), total_sum decimal(19,5),"
                " bonus_payment decimal(19,5), bonus_grant decimal(19,5)")
RESTAURANTS_SCHEMA = ("restaurant_id string, restaurant_name string, active_from timestamp_ntz,"
                      " active_to timestamp_ntz")


def _settlement_inputs(spark):
    orders = [("A", "CLOSED", "r1", "u1", ts("2023-05-10 10:00:00")),
              ("B", "CANCELLED", "r1", "u1", ts("2023-05-10 11:00:00")),
              ("C", "CLOSED", "r1", "u2", ts("2023-05-11 10:00:00"))]
    sales = [("A", "p1", 2, d("100"), d("200"), d("20"), d("10")),
             ("A", "p2", 1, d("50.50"), d("50.50"), d("0"), d("2.50")),
             ("B", "p1", 1, d("100"), d("100"), d("0"), d("5")),
             ("C", "p3", 3, d("100"), d("300"), d("0"), d("15"))]
    rest = [("r1", "Old name", ts("2023-01-01 00:00:00"), ts("2023-03-01 00:00:00")),
            ("r1", "New name", ts("2023-03-01 00:00:00"), ts("2099-12-31 00:00:00"))]
    return (spark.createDataFrame(sales, SALES_SCHEMA), spark.createDataFrame(orders, ORDERS_SCHEMA),
            spark.createDataFrame(rest, RESTAURANTS_SCHEMA))


def test_daily_settlement_subtracts_fee_before_rounding(spark):
    rows = {str(r["settlement_date"]): r for r in marts.restaurant_settlement(*_settlement_inputs(spark)).collect()}
    may10 = rows["2023-05-10"]
    assert may10["restaurant_name"] == "New name"
    assert may10["orders_count"] == 3
    assert may10["orders_total_sum"] == Decimal("250.50")
    assert may10["order_processing_fee"] == Decimal("62.63")
    assert may10["restaurant_reward_sum"] == Decimal("167.88")
    assert rows["2023-05-11"]["restaurant_reward_sum"] == Decimal("225.00")


def test_monthly_settlement_counts_orders(spark):
    (r,) = marts.restaurant_settlement_spec(*_settlement_inputs(spark)).collect()
    assert (r["orders_count"], r["orders_total_sum"], r["order_processing_fee"], r["restaurant_reward_sum"]) == (
        2, Decimal("550.50"), Decimal("137.63"), Decimal("392.88"))


def test_payout_run_takes_previous_month(spark):
    ledger = marts.courier_ledger_spec(*_ledger_inputs(spark))
    june = rows_of(marts.courier_payouts(ledger, "2023-06-15").select("courier_id", "payout_date"))
    assert [c for c, _ in june] == ["c1", "c2", "c3", "c4", "c5"]
    assert str(june[0][1]) == "2023-06-10"
    assert marts.courier_payouts(ledger, "2023-07-15").count() == 0


def test_january_run_pays_december():
    assert marts.previous_month("2024-01-03") == (2023, 12)


def test_mart_violations_name_rules_and_periods(spark):
    import datetime as dt

    ledger = spark.createDataFrame(
        [("c1", "A", 2022, 5, 1, d("10"), d("4"), d("2.5"), d("1"), d("0"), d("1")),
         ("c2", "B", 2023, 13, 1, d("-1"), None, d("0"), d("1"), d("0"), None)],
        "courier_id string, courier_name string, settlement_year int, settlement_month int, orders_count int, "
        "orders_total_sum decimal(14,2), rate_avg decimal(14,5), order_processing_fee decimal(14,2), "
        "courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2), courier_reward_sum decimal(14,2)")
    settlement = spark.createDataFrame(
        [(None, "R", dt.date(2050, 1, 1), 1, d("1"), d("0"), d("0"), d("0"), d("-0.01"))],
        "restaurant_id string, restaurant_name string, settlement_date date, orders_count int, "
        "orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2), "
        "orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2), "
        "restaurant_reward_sum decimal(14,2)")
    got = rows_of(marts.mart_violations(ledger, settlement))
    assert got == sorted([
        ("courier_ledger", "c1", "2022-05", "settlement_year"),
        ("courier_ledger", "c2", "2023-13", "settlement_month"),
        ("courier_ledger", "c2", "2023-13", "orders_total_sum"),
        ("courier_ledger", "c2", "2023-13", "not_null:courier_reward_sum"),
        ("restaurant_settlement", None, "2050-01-01", "not_null:restaurant_id"),
        ("restaurant_settlement", None, "2050-01-01", "settlement_date"),
        ("restaurant_settlement", None, "2050-01-01", "restaurant_reward_sum"),
    ], key=repr)


def test_violation_statement_reports_rules():
    import duckdb

    sql = marts._rule_sql("courier_ledger", "ledger", "courier_id", "'p'",
                          [("settlement_month", "settlement_month BETWEEN 1 AND 12")]
                          + marts._amount_rules(["courier_reward_sum"]))
    con = duckdb.connect()
    con.execute("CREATE VIEW ledger AS SELECT * FROM (VALUES ('c1', 13, 1.0), ('c2', 5, NULL), ('c3', 5, -1.0)) "
                "AS t(courier_id, settlement_month, courier_reward_sum)")
    got = sorted(con.execute(sql).fetchall())
    assert got == [("courier_ledger", "c1", "p", "settlement_month"),
                   ("courier_ledger", "c2", "p", "not_null:courier_reward_sum"),
                   ("courier_ledger", "c3", "p", "courier_reward_sum")]
