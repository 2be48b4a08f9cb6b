"""Bonus accounts: their balances checked, owed at each month's end, and the rank they have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.payloads import has_fields, long_field
from depotline.functions.times import month_start
from depotline.operators.merge import pick_per_key
from depotline.plans.events import (INVALID_PAYLOADS_SQL, PAYMENT_LINE_FIELDS, TRANSACTION_FIELDS, balance_events,
                                    parsed_transactions, rank_events)
from depotline.plans.orders import CLOSED_ORDERS_SQL, closed_orders
from depotline.plans.reports import USER_BALANCE_LATEST_SQL, USER_RANK_HISTORY_SQL, balance_latest


def order_bonuses(outbox: DataFrame) -> DataFrame:
    """What each complete bonus transaction granted less what it spent (``net``).

    An event without a list of payments has nothing to add, but still counts as
    the latest word on its order.
    """
    p, lines = F.col("payload"), F.col("lines")
    complete = has_fields(p, TRANSACTION_FIELDS) & F.coalesce(
        F.forall(lines, lambda m: has_fields(m, PAYMENT_LINE_FIELDS)), F.lit(True))

    def amount(line, field):
        return F.coalesce(line[field].try_cast("decimal(19,5)"), F.lit(0))

    net = F.aggregate(F.coalesce(lines, F.array().cast("array<map<string,string>>")), F.lit(0).cast("decimal(30,5)"),
                      lambda sum_, m: (sum_ + amount(m, "bonus_grant") - amount(m, "bonus_payment")).cast("decimal(30,5)"))
    return parsed_transactions(outbox).select(
        "id", "event_ts", long_field(p, "user_id").alias("user_id"), p["order_id"].alias("order_key"), net.alias("net"),
        F.coalesce(complete, F.lit(False)).alias("complete")).where("complete").drop("complete")


def balance_reconcile(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Each account's reported balance beside the one its completed orders add up to by then."""
    latest = balance_latest(balance_events(outbox)).drop("event_id")
    seen = order_bonuses(outbox).join(latest.select("user_id", "balance_ts"), "user_id").where(
        F.col("event_ts") <= F.col("balance_ts"))
    # A transaction that was sent again counts once, as last sent.
    once = seen.groupBy("user_id", "order_key").agg(F.max_by("net", "id").alias("net"))
    closed = closed_orders(order_docs).select("order_key")
    sums = once.join(closed, "order_key", "left_semi").groupBy("user_id").agg(F.sum("net").alias("net"))
    computed = F.coalesce("net", F.lit(0)).cast("decimal(30,5)")
    return latest.join(sums, "user_id", "left").select(
        "user_id", "balance", "balance_ts", computed.alias("computed_balance"),
        (F.col("balance") - computed).cast("decimal(31,5)").alias("difference"))


def liability_by_month(outbox: DataFrame) -> DataFrame:
    """Positive and negative balances of all accounts at the end of every month.

    Each account adds only its changes from month to month, so a balance that
    stays for years is one row; the months then add up what came before.
    """
    month = month_start(F.col("event_ts"))
    ends = balance_events(outbox).groupBy("user_id", month.alias("month_start")).agg(
        F.max_by("balance", F.struct("event_ts", "event_id")).alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("user_id").orderBy("month_start"))
    steps = ends.withColumn("before", before)
    zero = F.lit(0).cast("decimal(19,5)")

    def change(part):
        return F.sum(part("balance", zero) - F.coalesce(part("before", zero), zero))

    # From here on there is one row a month.
    months = steps.groupBy("month_start").agg(
        F.count_if(F.col("before").isNull()).alias("accounts"), change(F.greatest).alias("liability"),
        change(F.least).alias("overdrawn"))
    so_far, following = Window.orderBy("month_start"), F.lead("month_start").over(Window.orderBy("month_start"))
    last = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    totals = [F.sum(c).over(so_far).cast(t).alias(c) for c, t in (
        ("accounts", "bigint"), ("liability", "decimal(29,5)"), ("overdrawn", "decimal(29,5)"))]
    return months.select("month_start", last.alias("last"), *totals).select(
        F.explode(F.sequence("month_start", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        "accounts", "liability", "overdrawn")


def rank_review(bonus_users: DataFrame, bonus_ranks: DataFrame, outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """The rank that each account's lifetime spend has earned, beside the one it was last given.

    The loyalty programme's few ranks go into the plan as one value.
    """
    spend = closed_orders(order_docs).where(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("order_user_id")).agg(F.sum("payment").alias("spend"))
    given = pick_per_key(rank_events(outbox).select("user_id", "rank_id", "event_ts", "event_id"), ["user_id"],
                         ["event_ts", "event_id"]).select("user_id", F.col("rank_id").alias("current_rank_id"))
    ranks = bonus_ranks.agg(F.collect_set(F.struct("min_payment_threshold", "id"))).scalar()
    lifetime = F.coalesce("spend", F.lit(0)).cast("decimal(29,5)")
    accounts = bonus_users.select(F.col("id").alias("user_id"), "order_user_id").join(spend, "order_user_id", "left").select(
        "user_id", lifetime.alias("lifetime_spend"), ranks.alias("ranks"))
    earned = F.array_max(F.filter("ranks", lambda r: r["min_payment_threshold"] <= F.col("lifetime_spend")))["id"]
    return accounts.join(given, "user_id", "left").select(
        "user_id", "lifetime_spend", earned.alias("earned_rank_id"), "current_rank_id")


# DuckDB statements of the same reports.
BALANCE_RECONCILE_SQL = r"""
WITH balances AS (""" + USER_BALANCE_LATEST_SQL + r"""),
closed AS (""" + CLOSED_ORDERS_SQL + r"""),
invalid AS (""" + INVALID_PAYLOADS_SQL + r"""),
sent AS (
  SELECT id, event_ts, event_value AS v, TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id,
         json_extract_string(event_value, '$.order_id') AS order_key
  FROM bonus_outbox WHERE event_type = 'bonus_transaction' AND id NOT IN (SELECT id FROM invalid)),
used AS (
  SELECT s.* FROM sent s JOIN balances b ON s.user_id = b.user_id AND s.event_ts <= b.balance_ts
  WHERE order_key IN (SELECT order_key FROM closed)
  QUALIFY row_number() OVER (PARTITION BY s.user_id, order_key ORDER BY id DESC) = 1),
lines AS (
  SELECT user_id, unnest(CAST(json_extract(v, '$.product_payments[*]') AS JSON[])) AS line FROM used),
sums AS (
  SELECT user_id, sum(coalesce(TRY_CAST(json_extract_string(line, '$.bonus_grant') AS DECIMAL(19,5)), 0)
                      - coalesce(TRY_CAST(json_extract_string(line, '$.bonus_payment') AS DECIMAL(19,5)), 0)) AS net
  FROM lines GROUP BY user_id)
SELECT user_id, balance, balance_ts, coalesce(net, 0) AS computed_balance, balance - coalesce(net, 0) AS difference
FROM balances LEFT JOIN sums USING (user_id)
"""

LIABILITY_BY_MONTH_SQL = r"""
WITH events AS (
  SELECT id, event_ts, TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(event_value, '$.balance') AS DECIMAL(19,5)) AS balance
  FROM bonus_outbox
  WHERE event_type = 'user_balance' AND CASE WHEN json_valid(event_value) THEN json_type(event_value) = 'OBJECT' ELSE false END),
usable AS (SELECT * FROM events WHERE user_id IS NOT NULL AND balance IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(event_ts)), max(event_ts), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM usable),
ends AS (
  SELECT month_start, balance FROM months JOIN usable ON event_ts < month_start + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month_start, user_id ORDER BY event_ts DESC, id DESC) = 1)
SELECT month_start, count(*) AS accounts, sum(greatest(balance, 0)) AS liability, sum(least(balance, 0)) AS overdrawn
FROM ends GROUP BY month_start
"""

RANK_REVIEW_SQL = r"""
WITH closed AS (""" + CLOSED_ORDERS_SQL + r"""),
history AS (""" + USER_RANK_HISTORY_SQL + r"""),
spend AS (
  SELECT b.id AS user_id, coalesce(sum(c.payment), 0) AS lifetime_spend
  FROM bonus_users b LEFT JOIN closed c ON c.user_id = b.order_user_id GROUP BY b.id)
SELECT user_id, lifetime_spend,
       (SELECT arg_max(id, (min_payment_threshold, id)) FROM bonus_ranks WHERE min_payment_threshold <= lifetime_spend) AS earned_rank_id,
       (SELECT arg_max(rank_id, (valid_from, event_id)) FROM history h WHERE h.user_id = spend.user_id) AS current_rank_id
FROM spend
"""
