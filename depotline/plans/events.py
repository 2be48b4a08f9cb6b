"""Bonus-system outbox events decoded into typed rows.

Payloads are JSON text. A payload that is not a JSON object is "broken"; a
field that is absent is "missing", while a field present with value null is
present. Numbers are cast from their JSON text to decimals, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.payloads import (decimal_field, has_fields, int_field, long_field, object_fields,
                                          object_list)
from depotline.functions.times import parse_seconds_time

# Fields each event type must carry, as the bonus system writes them.
TRANSACTION_FIELDS = ["user_id", "order_id", "order_date", "product_payments"]
PAYMENT_LINE_FIELDS = ["product_id", "product_name", "price", "quantity", "product_cost", "bonus_payment",
                       "bonus_grant"]
BALANCE_FIELDS = ["user_id", "balance"]
RANK_FIELDS = ["user_id", "rank_id", "rank_name", "rank_award"]
REQUIRED_FIELDS = {
    "bonus_transaction": TRANSACTION_FIELDS,
    "user_balance": BALANCE_FIELDS,
    "user_rank": RANK_FIELDS,
}


def events_of_type(events: DataFrame, event_type: str, cursor: int | None = None) -> DataFrame:
    """Events of one type (exact comparison) past an optional id cursor."""
    out = events.where(F.col("event_type") == F.lit(event_type))
    if cursor is not None:
        out = out.where(F.col("id") > F.lit(cursor))
    return out


def with_payload(events: DataFrame) -> DataFrame:
    """Add ``payload``: the top-level fields as a text map, null if broken."""
    return events.withColumn("payload", object_fields(F.col("event_value")))


def payload_problems(events: DataFrame) -> DataFrame:
    """One row per (event, problem) for the checked event types:
    'broken_json', or 'missing:<field>' / 'missing:product_payments.<field>'."""
    ev = with_payload(events.where(F.col("event_type").isin(*REQUIRED_FIELDS)))
    p = F.col("payload")
    checks = []
    for etype, fields in REQUIRED_FIELDS.items():
        for f in fields:
            checks.append(F.when((F.col("event_type") == etype) & ~F.map_contains_key(p, F.lit(f)),
                                 F.lit(f"missing:{f}")))
    lines = object_list(p["product_payments"])
    def lacks_field(name):
        return lambda m: ~F.map_contains_key(m, F.lit(name))

    for f in PAYMENT_LINE_FIELDS:
        lacks = F.exists(lines, lacks_field(f))
        checks.append(F.when((F.col("event_type") == "bonus_transaction") & F.coalesce(lacks, F.lit(False)),
                             F.lit(f"missing:product_payments.{f}")))
    problems = F.when(p.isNull(), F.array(F.lit("broken_json"))).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return ev.select("id", "event_type", F.explode(problems).alias("problem"))


def transaction_readable(payload, lines) -> "F.Column":
    """A bonus transaction the fact load can read: an object holding order_id
    and a product_payments array whose every line has all line fields."""
    ok = (payload.isNotNull() & F.map_contains_key(payload, F.lit("order_id")) & lines.isNotNull()
          & F.forall(lines, lambda m: has_fields(m, PAYMENT_LINE_FIELDS)))
    return F.coalesce(ok, F.lit(False))


def parsed_transactions(events: DataFrame) -> DataFrame:
    """Bonus transactions with ``payload`` and ``lines`` parsed once each.

    Later steps must not filter on these columns before using them: a filter
    pushed below this projection would parse the JSON again.
    """
    ev = with_payload(events_of_type(events, "bonus_transaction"))
    return ev.select("id", "event_ts", "payload", object_list(F.col("payload")["product_payments"]).alias("lines"))


def payment_lines(events: DataFrame, every_event: bool = False) -> DataFrame:
    """One typed row per product payment line of bonus transactions whose
    payload holds a product_payments array; an empty array gives no rows.
    ``_readable`` says whether the whole event can be loaded as facts. With
    ``every_event`` an event without lines still gives one row, with a null
    position, so one parse serves both the lines and the unreadable events."""
    p, lines = F.col("payload"), F.col("lines")
    explode = F.posexplode_outer if every_event else F.posexplode
    ev = parsed_transactions(events).select(
        F.col("id").alias("event_id"),
        "event_ts",
        transaction_readable(p, lines).alias("_readable"),
        long_field(p, "user_id").alias("user_id"),
        p["order_id"].alias("order_id"),
        parse_seconds_time(p["order_date"]).alias("order_date"),
        explode(lines).alias("position", "line"),
    )
    line = F.col("line")
    return ev.select(
        "event_id", "event_ts", "_readable",
        F.col("position").cast("int").alias("position"),
        "user_id", "order_id", "order_date",
        line["product_id"].alias("product_id"),
        line["product_name"].alias("product_name"),
        decimal_field(line, "price").alias("price"),
        int_field(line, "quantity").alias("quantity"),
        decimal_field(line, "product_cost").alias("product_cost"),
        decimal_field(line, "bonus_payment").alias("bonus_payment"),
        decimal_field(line, "bonus_grant").alias("bonus_grant"),
    )


def rank_events(events: DataFrame) -> DataFrame:
    ev = with_payload(events_of_type(events, "user_rank"))
    p = F.col("payload")
    return ev.select(
        F.col("id").alias("event_id"), "event_ts",
        long_field(p, "user_id").alias("user_id"),
        long_field(p, "rank_id").alias("rank_id"),
        p["rank_name"].alias("rank_name"),
        decimal_field(p, "rank_award").alias("rank_award"),
    ).where(F.col("user_id").isNotNull() & F.col("rank_id").isNotNull())


def balance_events(events: DataFrame) -> DataFrame:
    ev = with_payload(events_of_type(events, "user_balance"))
    p = F.col("payload")
    return ev.select(
        F.col("id").alias("event_id"), "event_ts",
        long_field(p, "user_id").alias("user_id"),
        decimal_field(p, "balance").alias("balance"),
    ).where(F.col("user_id").isNotNull() & F.col("balance").isNotNull())


# DuckDB statement of the payment lines.
PAYMENT_LINES_SQL = r"""
WITH tx AS (
  SELECT id, event_value AS ev FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END
    AND json_type(event_value, '$.product_payments') = 'ARRAY'),
lines AS (
  SELECT id, ev, i, json_extract(ev, '$.product_payments[' || i || ']') AS line
  FROM (SELECT *, unnest(range(CAST(json_array_length(ev, '$.product_payments') AS BIGINT))) AS i FROM tx))
SELECT id AS event_id, CAST(i AS INTEGER) AS position,
       TRY_CAST(json_extract_string(ev, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(ev, '$.order_id') AS order_id,
       CASE WHEN regexp_full_match(json_extract_string(ev, '$.order_date'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(json_extract_string(ev, '$.order_date') AS TIMESTAMP) END AS order_date,
       json_extract_string(line, '$.product_id') AS product_id,
       json_extract_string(line, '$.product_name') AS product_name,
       TRY_CAST(json_extract_string(line, '$.price') AS DECIMAL(19,5)) AS price,
       TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) AS quantity,
       TRY_CAST(json_extract_string(line, '$.product_cost') AS DECIMAL(19,5)) AS product_cost,
       TRY_CAST(json_extract_string(line, '$.bonus_payment') AS DECIMAL(19,5)) AS bonus_payment,
       TRY_CAST(json_extract_string(line, '$.bonus_grant') AS DECIMAL(19,5)) AS bonus_grant
FROM lines
"""

INVALID_PAYLOADS_SQL = r"""
WITH raw AS (SELECT id, event_type, event_value AS v,
                    CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END AS ok
             FROM bonus_outbox WHERE event_type IN ('bonus_transaction', 'user_balance', 'user_rank')),
ev AS (SELECT id, event_type, ok, CASE WHEN ok THEN json_keys(v) END AS keys,
              CASE WHEN ok THEN CASE WHEN json_type(v, '$.product_payments') = 'ARRAY'
                                     THEN json_extract(v, '$.product_payments') END END AS pp
       FROM raw),
req AS (SELECT * FROM (VALUES
  ('bonus_transaction', 'user_id'), ('bonus_transaction', 'order_id'), ('bonus_transaction', 'order_date'),
  ('bonus_transaction', 'product_payments'), ('user_balance', 'user_id'), ('user_balance', 'balance'),
  ('user_rank', 'user_id'), ('user_rank', 'rank_id'), ('user_rank', 'rank_name'), ('user_rank', 'rank_award'))
  AS t(event_type, field)),
line_fields AS (SELECT unnest(['product_id', 'product_name', 'price', 'quantity', 'product_cost', 'bonus_payment',
                               'bonus_grant']) AS field),
lines AS (SELECT id, json_extract(pp, '$[' || i || ']') AS line
          FROM (SELECT *, unnest(range(CAST(json_array_length(pp) AS BIGINT))) AS i FROM ev
                WHERE event_type = 'bonus_transaction' AND pp IS NOT NULL))
SELECT id, event_type, 'broken_json' AS problem FROM ev WHERE NOT ok
UNION ALL
SELECT ev.id, ev.event_type, 'missing:' || req.field FROM ev JOIN req USING (event_type)
WHERE ev.ok AND NOT list_contains(ev.keys, req.field)
UNION ALL
SELECT DISTINCT l.id, 'bonus_transaction', 'missing:product_payments.' || f.field FROM lines l CROSS JOIN line_fields f
WHERE NOT list_contains(json_keys(l.line), f.field)
"""
