"""Outbox payloads: broken JSON, missing fields, exact decimals."""

from decimal import Decimal

from helpers import rows_of, ts

from depotline.plans import events, facts

SCHEMA = "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
LINE = ('{"product_id": "p1", "product_name": "Борщ chef\'s", "price": 780.0, "quantity": 4, '
        '"product_cost": 3120.0, "bonus_payment": 0.1, "bonus_grant": 1e-05}')
LACKING = '{"product_id": "p2", "price": 1, "quantity": 1, "product_cost": 1, "bonus_payment": 0}'


def _events(spark):
    t = ts("2023-01-01 10:00:00")
    # Payloads made up for the test, including a truncated one.
    return spark.createDataFrame([
        (1, t, "bonus_transaction", '{"user_id": 7, "order_id": "o1", "order_date": "2023-01-01 09:59:00", '
                                    '"product_payments": [' + LINE + ']}'),
        (2, t, "bonus_transaction", '{"user_id": 7, "order_id": "o2", "product_payments": [' + LACKING + "]}"),
        (3, t, "bonus_transaction", '{"user_id": 7, "order_id": "o3", "product_pay'),
        (4, t, "user_balance", '{"user_id": 7, "balance": null}'),
        (5, t, "user_rank", '{"user_id": 7, "rank_id": 2}'),
        (6, t, "user_login", "not json"),
    ], SCHEMA)


def test_problems(spark):
    assert rows_of(events.payload_problems(_events(spark))) == [
        (2, "bonus_transaction", "missing:order_date"),
        (2, "bonus_transaction", "missing:product_payments.bonus_grant"),
        (2, "bonus_transaction", "missing:product_payments.product_name"),
        (3, "bonus_transaction", "broken_json"),
        (5, "user_rank", "missing:rank_award"),
        (5, "user_rank", "missing:rank_name"),
    ]


def test_lines_are_exact(spark):
    (line,) = events.payment_lines(_events(spark)).where("event_id = 1").collect()
    assert line["price"] == Decimal("780.00000")
    assert line["bonus_payment"] == Decimal("0.10000")
    assert line["bonus_grant"] == Decimal("0.00001")
    assert line["product_name"] == "Борщ chef's"
    assert line["order_date"] == ts("2023-01-01 09:59:00")


def test_unreadable_transactions_are_skipped(spark):
    ids = sorted(r["id"] for r in facts.unreadable_transactions(_events(spark)).collect())
    assert ids == [2, 3]


def test_sorted_json(spark):
    from pyspark.sql import functions as F

    from depotline.functions.payloads import sorted_json

    df = spark.createDataFrame([('{"b": 1, "a": {"d": null, "c": "x"}}',)], "j string")
    assert df.select(sorted_json(F.col("j"))).collect()[0][0] == '{"a":{"c":"x","d":null},"b":1}'
