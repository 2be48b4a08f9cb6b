"""Finance marts: the monthly courier ledger and the restaurant settlement.

Each exists twice: as the original loader computed it ("coded") and as the
business requirements state it ("spec"); they differ in how couriers are paid
and in the restaurant grain. All money is exact decimal arithmetic, rounded
once at the end, half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.money import (PROCESSING_FEE, RATING_BANDS, TIP_SHARE, band_share, dec, mean_at_least,
                                       mean_rate, money, rating_band)
from depotline.operators.history import current_versions
from depotline.operators.quality import rule_violations

LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]
LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum",
                  "courier_tips_sum", "courier_reward_sum"]


def with_order(rows: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Facts with columns of their order, which they may carry already."""
    if {f"_{c}" for c in columns} <= set(rows.columns):
        return rows.withColumnsRenamed({f"_{c}": c for c in columns})
    return rows.join(orders.select("order_key", *columns), "order_key")


def courier_months(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregates per courier and order month (never the delivery month).

    Besides the sums it carries, for every rating band, the month's pay if
    that band applied: the sum over deliveries of max(share * order, minimum).
    The band is known only after the month is aggregated, but with four bands
    all candidates fit in one partial aggregation, so no second pass over
    the deliveries and no window over a courier's month is needed.
    """
    facts = with_order(deliveries, orders, "order_ts")
    aggs = [
        F.count_distinct("order_key").alias("orders_count"),
        F.sum("order_sum").alias("total"),
        F.sum("tip_sum").alias("tips"),
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rate_count"),
        F.count(F.lit(1)).alias("deliveries"),
    ]
    for name, _, share, minimum in RATING_BANDS:
        aggs.append(F.sum(F.greatest(F.col("order_sum") * dec(share), dec(minimum))).alias(f"pay_{name}"))
    return facts.groupBy("courier_id", F.year("order_ts").alias("settlement_year"),
                         F.month("order_ts").alias("settlement_month")).agg(*aggs)


def merge_courier_months(months: DataFrame, added: DataFrame, taken: DataFrame) -> DataFrame:
    """Courier-months after the sums of some orders' deliveries were taken out
    and others put in. All sums add up, also the count of distinct orders, as
    long as an order's deliveries are taken and put together."""
    sums = [f for f in added.schema.fields if f.name not in LEDGER_KEY]
    less = taken.select(*LEDGER_KEY, *[(-F.col(f.name)).alias(f.name) for f in sums])
    merged = months.unionByName(added).unionByName(less).groupBy(*LEDGER_KEY).agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums])
    return merged.where(F.col("deliveries") > 0)


def _ledger(months: DataFrame, couriers: DataFrame, order_sum: Column, reward: Column) -> DataFrame:
    names = current_versions(couriers).select("courier_id", "courier_name")
    out = months.join(names, "courier_id", "inner")
    return out.select(
        "courier_id", "courier_name",
        F.col("settlement_year").cast("int").alias("settlement_year"),
        F.col("settlement_month").cast("int").alias("settlement_month"),
        F.col("orders_count").cast("int").alias("orders_count"),
        money(F.col("total")).alias("orders_total_sum"),
        mean_rate(F.col("rate_sum"), F.col("rate_count")).alias("rate_avg"),
        money(F.col("total") * dec(PROCESSING_FEE)).alias("order_processing_fee"),
        money(order_sum).alias("courier_order_sum"),
        money(F.col("tips")).alias("courier_tips_sum"),
        money(reward).alias("courier_reward_sum"),
    )


def courier_ledger(deliveries: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    return coded_ledger(courier_months(deliveries, orders), couriers)


def coded_ledger(m: DataFrame, couriers: DataFrame) -> DataFrame:
    """The ledger as coded: the band's share of the month total, with a
    minimum of 100 in the lowest band only; reward = 95% of tips."""
    rs, rc = F.col("rate_sum"), F.col("rate_count")
    lowest = RATING_BANDS[0]
    pay = F.when(~mean_at_least(rs, rc, RATING_BANDS[1][1]),
                 F.greatest(F.col("total") * dec(lowest[2]), dec(lowest[3]))).otherwise(
        F.col("total") * band_share(rs, rc))
    return _ledger(m, couriers, pay, F.col("tips") * dec(TIP_SHARE))


def _spec_pay() -> Column:
    rs, rc = F.col("rate_sum"), F.col("rate_count")
    expr = None
    for name, bound, _, _ in reversed(RATING_BANDS[1:]):
        cond = mean_at_least(rs, rc, bound)
        expr = F.when(cond, F.col(f"pay_{name}")) if expr is None else expr.when(cond, F.col(f"pay_{name}"))
    return expr.otherwise(F.col(f"pay_{RATING_BANDS[0][0]}"))


def courier_ledger_spec(deliveries: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    return documented_ledger(courier_months(deliveries, orders), couriers)


def documented_ledger(m: DataFrame, couriers: DataFrame) -> DataFrame:
    """The ledger as documented: each delivery earns max(share * order, minimum)
    by the month's rating band; reward = that pay + 95% of tips."""
    pay = _spec_pay()
    return _ledger(m, couriers, pay, pay + F.col("tips") * dec(TIP_SHARE))


def courier_rating_bands(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Couriers and deliveries per month in each payment band."""
    m = courier_months(deliveries, orders)
    return m.groupBy(F.col("settlement_year").cast("int").alias("settlement_year"),
                     F.col("settlement_month").cast("int").alias("settlement_month"),
                     rating_band(F.col("rate_sum"), F.col("rate_count")).alias("band")).agg(
        F.count(F.lit(1)).alias("couriers"), F.sum("deliveries").cast("bigint").alias("deliveries"))


def ledger_code_vs_spec(coded: DataFrame, spec: DataFrame) -> DataFrame:
    c = coded.select(*LEDGER_KEY, F.col("courier_order_sum").alias("coded_order_sum"),
                     F.col("courier_reward_sum").alias("coded_reward_sum"))
    s = spec.select(*LEDGER_KEY, F.col("courier_order_sum").alias("spec_order_sum"),
                    F.col("courier_reward_sum").alias("spec_reward_sum"))
    j = c.join(s, LEDGER_KEY, "full_outer")
    return j.select(*LEDGER_KEY, "coded_order_sum", "spec_order_sum", "coded_reward_sum", "spec_reward_sum",
                    (F.col("spec_reward_sum") - F.col("coded_reward_sum")).cast("decimal(15,2)").alias("reward_gap"))


def previous_month(run_date) -> tuple[int, int]:
    d = dt.date.fromisoformat(str(run_date)[:10])
    return (d.year - 1, 12) if d.month == 1 else (d.year, d.month - 1)


def courier_payouts(ledger: DataFrame, run_date) -> DataFrame:
    """Last month's ledger rows, paid on the 10th of the run month."""
    y, m = previous_month(run_date)
    d = dt.date.fromisoformat(str(run_date)[:10])
    return ledger.where((F.col("settlement_year") == y) & (F.col("settlement_month") == m)).select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "courier_reward_sum",
        F.make_date(F.lit(d.year), F.lit(d.month), F.lit(10)).alias("payout_date"))


def amounts_owed(ledger: DataFrame, paid: DataFrame | None, run_date) -> DataFrame:
    """What a run on ``run_date`` owes for the months before its own: each
    courier-month's reward less all that earlier runs paid for it."""
    day, (year, month) = dt.date.fromisoformat(str(run_date)[:10]), previous_month(run_date)
    due = ledger.select(*LEDGER_KEY, F.col("courier_reward_sum").alias("amount"))
    if paid is not None:
        due = due.unionByName(paid.select(*LEDGER_KEY, (-F.col("amount")).alias("amount")))
    owed = due.groupBy(*LEDGER_KEY).agg(F.sum("amount").cast("decimal(14,2)").alias("amount"))
    past = F.col("settlement_year") * 12 + F.col("settlement_month") < day.year * 12 + day.month
    latest = (F.col("settlement_year") == year) & (F.col("settlement_month") == month)
    return owed.where(past & (F.col("amount") != 0)).select(
        F.lit(day).alias("payout_date"), *LEDGER_KEY, "amount", (~latest).alias("back_pay"))


SETTLEMENT_COLUMNS = ["restaurant_id", "restaurant_name", "settlement_date", "orders_count", "orders_total_sum",
                      "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
                      "restaurant_reward_sum"]


def closed_sales(sales: DataFrame, orders: DataFrame) -> DataFrame:
    return with_order(sales, orders, "order_status", "restaurant_id", "order_ts").where(F.col("order_status") == "CLOSED")


def _settlement_sums(grouped, count: Column) -> DataFrame:
    return grouped.agg(count.alias("orders_count"), F.sum("total_sum").alias("total"),
                       F.sum("bonus_payment").alias("bonus_paid"), F.sum("bonus_grant").alias("bonus_granted"))


def _settlement_money(df: DataFrame, restaurants: DataFrame, period: list) -> DataFrame:
    names = current_versions(restaurants).select("restaurant_id", "restaurant_name")
    fee = F.col("total") * dec(PROCESSING_FEE)
    return df.join(names, "restaurant_id", "inner").select(
        "restaurant_id", "restaurant_name", *period,
        F.col("orders_count").cast("int").alias("orders_count"),
        money(F.col("total")).alias("orders_total_sum"),
        money(F.col("bonus_paid")).alias("orders_bonus_payment_sum"),
        money(F.col("bonus_granted")).alias("orders_bonus_granted_sum"),
        money(fee).alias("order_processing_fee"),
        money(F.col("total") - fee - F.col("bonus_paid")).alias("restaurant_reward_sum"),
    )


def restaurant_settlement(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily settlement as coded: closed orders only; orders_count sums item
    quantities; reward = total - 25% fee - bonuses paid, before rounding."""
    s = closed_sales(sales, orders)
    g = s.groupBy("restaurant_id", F.to_date("order_ts").alias("settlement_date"))
    return _settlement_money(_settlement_sums(g, F.sum("count")), restaurants, ["settlement_date"])


def restaurant_settlement_spec(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Monthly settlement as documented, counting distinct orders."""
    s = closed_sales(sales, orders)
    g = s.groupBy("restaurant_id", F.year("order_ts").cast("int").alias("settlement_year"),
                  F.month("order_ts").cast("int").alias("settlement_month"))
    return _settlement_money(_settlement_sums(g, F.count_distinct("order_key")), restaurants,
                             ["settlement_year", "settlement_month"])


def restaurant_payouts(settlement: DataFrame, run_date) -> DataFrame:
    y, m = previous_month(run_date)
    return settlement.where((F.col("settlement_year") == y) & (F.col("settlement_month") == m)).select(
        "restaurant_id", "restaurant_name", "settlement_year", "settlement_month", "orders_count",
        "restaurant_reward_sum")


def top_per_month(mart: DataFrame, value: str, entity: str, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` largest ``value`` rows per month, ties by ``entity`` ascending.
    A window over one month's mart rows: as many rows as entities that month."""
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(F.desc(value), F.asc(entity))
    ranked = mart.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("settlement_year", "settlement_month", F.col("rank").cast("int").alias("rank"), *columns)


def _money_rules(columns) -> dict:
    rules = {}
    for c in columns:
        rules[f"not_null:{c}"] = F.col(c).isNotNull()
        rules[c] = F.col(c) >= 0
    return rules


LEDGER_AMOUNTS = ["orders_count", "orders_total_sum", "order_processing_fee", "courier_order_sum",
                  "courier_tips_sum", "courier_reward_sum"]
SETTLEMENT_AMOUNTS = ["orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
                      "order_processing_fee", "restaurant_reward_sum"]


def ledger_rules() -> dict:
    """Declared checks of the courier ledger: keys not null, the period in
    range, counts and money present and non-negative."""
    rules = {"not_null:courier_id": F.col("courier_id").isNotNull(),
             "not_null:settlement_year": F.col("settlement_year").isNotNull(),
             "not_null:settlement_month": F.col("settlement_month").isNotNull(),
             "settlement_year": F.col("settlement_year").between(2023, 2499),
             "settlement_month": F.col("settlement_month").between(1, 12)}
    rules.update(_money_rules(LEDGER_AMOUNTS))
    return rules


def settlement_rules() -> dict:
    """Declared checks of the settlement report: keys not null, the date in
    range, counts and money present and non-negative."""
    rules = {"not_null:restaurant_id": F.col("restaurant_id").isNotNull(),
             "not_null:settlement_date": F.col("settlement_date").isNotNull(),
             "settlement_date": (F.col("settlement_date") > F.lit(dt.date(2022, 1, 1)))
             & (F.col("settlement_date") < F.lit(dt.date(2050, 1, 1)))}
    rules.update(_money_rules(SETTLEMENT_AMOUNTS))
    return rules


def mart_violations(ledger: DataFrame, settlement: DataFrame) -> DataFrame:
    """Mart rows breaking the marts' declared checks, one row per rule."""
    lv = rule_violations(ledger.withColumn("period", F.format_string("%04d-%02d", "settlement_year",
                                                                       "settlement_month")),
                         ledger_rules(), [F.col("courier_id").alias("entity_id"), "period"])
    sv = rule_violations(settlement.withColumn("period", F.date_format("settlement_date", "yyyy-MM-dd")),
                         settlement_rules(), [F.col("restaurant_id").alias("entity_id"), "period"])
    return (lv.select(F.lit("courier_ledger").alias("mart"), "entity_id", "period", "rule")
            .unionByName(sv.select(F.lit("restaurant_settlement").alias("mart"), "entity_id", "period", "rule")))


# DuckDB statements of the marts, appended to the snowflake's common table
# expressions (``depotline.plans.snowflake.SNOWFLAKE_SQL``).
COURIER_MONTHS_SQL = r""",
courier_facts AS (
  SELECT d.*, year(o.order_ts) AS y, month(o.order_ts) AS m FROM fct_deliveries d
  JOIN dm_orders o ON o.order_key = d.order_key),
courier_month_rates AS (
  SELECT courier_id, y, m, CAST(sum(rate) AS BIGINT) AS rs, count(rate) AS rc FROM courier_facts GROUP BY ALL),
courier_bands AS (
  SELECT *, CASE WHEN rs * 10 >= rc * 49 THEN 0.10 WHEN rs * 2 >= rc * 9 THEN 0.08
                 WHEN rs >= rc * 4 THEN 0.07 ELSE 0.05 END AS share,
            CASE WHEN rs * 10 >= rc * 49 THEN 200 WHEN rs * 2 >= rc * 9 THEN 175
                 WHEN rs >= rc * 4 THEN 150 ELSE 100 END AS minimum
  FROM courier_month_rates),
courier_month_sums AS (
  SELECT f.courier_id, f.y, f.m, count(DISTINCT f.order_key) AS orders_count, sum(f.order_sum) AS total,
         sum(f.tip_sum) AS tips, any_value(b.rs) AS rs, any_value(b.rc) AS rc, any_value(b.share) AS share,
         any_value(b.minimum) AS minimum,
         sum(greatest(f.order_sum * b.share, b.minimum)) AS spec_pay
  FROM courier_facts f JOIN courier_bands b USING (courier_id, y, m) GROUP BY ALL),
current_names AS (
  SELECT courier_id, courier_name FROM dm_couriers WHERE active_to = TIMESTAMP '2099-12-31 00:00:00')
"""

COURIER_LEDGER_SQL = r"""
SELECT s.courier_id, n.courier_name, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(orders_count AS INTEGER) AS orders_count, CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(CAST(rs AS DECIMAL(38,20)) / rc AS DECIMAL(14,5)) AS rate_avg,
       CAST(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(greatest(total * share, CASE WHEN share = 0.05 THEN 100 ELSE 0 END) AS DECIMAL(14,2))
         AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum, CAST(tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM courier_month_sums s JOIN current_names n USING (courier_id)
"""

#: The coded ledger after a second run; {first} and {second} are the ledger statements of both runs.
COURIER_LEDGER_RERUN_SQL = r"""
WITH first_run AS ({first}), second_run AS ({second})
SELECT s.* REPLACE (CASE WHEN f.courier_id IS NULL THEN s.courier_reward_sum ELSE s.courier_tips_sum END AS courier_reward_sum)
FROM second_run s LEFT JOIN first_run f USING (courier_id, settlement_year, settlement_month)
UNION ALL
SELECT * FROM first_run ANTI JOIN second_run USING (courier_id, settlement_year, settlement_month)
"""

COURIER_LEDGER_SPEC_SQL = r"""
SELECT s.courier_id, n.courier_name, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(orders_count AS INTEGER) AS orders_count, CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(CAST(rs AS DECIMAL(38,20)) / rc AS DECIMAL(14,5)) AS rate_avg,
       CAST(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(spec_pay AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum, CAST(spec_pay + tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM courier_month_sums s JOIN current_names n USING (courier_id)
"""

SETTLEMENT_SQL = r""",
closed_sales AS (
  SELECT s.*, o.restaurant_id, o.order_ts FROM fct_product_sales s JOIN dm_orders o USING (order_key)
  WHERE o.order_status = 'CLOSED'),
restaurant_names AS (
  SELECT restaurant_id, restaurant_name FROM dm_restaurants WHERE active_to = TIMESTAMP '2099-12-31 00:00:00')
"""

RESTAURANT_SETTLEMENT_SQL = r"""
SELECT restaurant_id, n.restaurant_name, CAST(order_ts AS DATE) AS settlement_date,
       CAST(sum(count) AS INTEGER) AS orders_count, CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM closed_sales JOIN restaurant_names n USING (restaurant_id)
GROUP BY restaurant_id, n.restaurant_name, CAST(order_ts AS DATE)
"""

RESTAURANT_SETTLEMENT_SPEC_SQL = r"""
SELECT restaurant_id, n.restaurant_name, CAST(year(order_ts) AS INTEGER) AS settlement_year,
       CAST(month(order_ts) AS INTEGER) AS settlement_month,
       CAST(count(DISTINCT order_key) AS INTEGER) AS orders_count,
       CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM closed_sales JOIN restaurant_names n USING (restaurant_id)
GROUP BY ALL
"""

_SF_SPEC = COURIER_MONTHS_SQL + r""",
spec AS (""" + COURIER_LEDGER_SPEC_SQL + r"""),
coded AS (""" + COURIER_LEDGER_SQL + r""")
"""

TOP_COURIERS_SQL = _SF_SPEC + r"""
SELECT settlement_year, settlement_month, CAST(rank AS INTEGER) AS rank, courier_id, courier_name, courier_reward_sum,
       orders_count FROM (
  SELECT *, row_number() OVER (PARTITION BY settlement_year, settlement_month
                               ORDER BY courier_reward_sum DESC, courier_id) AS rank FROM spec)
WHERE rank <= 10
"""

LEDGER_CODE_VS_SPEC_SQL = _SF_SPEC + r"""
SELECT coalesce(c.courier_id, s.courier_id) AS courier_id, coalesce(c.settlement_year, s.settlement_year) AS settlement_year,
       coalesce(c.settlement_month, s.settlement_month) AS settlement_month, c.courier_order_sum AS coded_order_sum,
       s.courier_order_sum AS spec_order_sum, c.courier_reward_sum AS coded_reward_sum,
       s.courier_reward_sum AS spec_reward_sum,
       CAST(s.courier_reward_sum - c.courier_reward_sum AS DECIMAL(15,2)) AS reward_gap
FROM coded c FULL JOIN spec s USING (courier_id, settlement_year, settlement_month)
"""

RATING_BANDS_SQL = COURIER_MONTHS_SQL + r"""
SELECT CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CASE WHEN rs * 10 >= rc * 49 THEN 'from_4_9' WHEN rs * 2 >= rc * 9 THEN 'from_4_5'
            WHEN rs >= rc * 4 THEN 'from_4' ELSE 'below_4' END AS band,
       count(DISTINCT courier_id) AS couriers, CAST(count(*) AS BIGINT) AS deliveries
FROM courier_facts JOIN courier_month_rates USING (courier_id, y, m) GROUP BY ALL
"""

COURIER_PAYOUT_RUN_SQL = _SF_SPEC + r"""
SELECT courier_id, courier_name, settlement_year, settlement_month, courier_reward_sum,
       DATE '2024-06-10' AS payout_date FROM spec WHERE settlement_year = 2024 AND settlement_month = 5
"""

_SF_SETTLE = SETTLEMENT_SQL + r""",
spec AS (""" + RESTAURANT_SETTLEMENT_SPEC_SQL + r""")
"""

TOP_RESTAURANTS_SQL = _SF_SETTLE + r"""
SELECT settlement_year, settlement_month, CAST(rank AS INTEGER) AS rank, restaurant_id, restaurant_name,
       orders_total_sum, orders_count FROM (
  SELECT *, row_number() OVER (PARTITION BY settlement_year, settlement_month
                               ORDER BY orders_total_sum DESC, restaurant_id) AS rank FROM spec)
WHERE rank <= 10
"""

RESTAURANT_PAYOUT_RUN_SQL = _SF_SETTLE + r"""
SELECT restaurant_id, restaurant_name, settlement_year, settlement_month, orders_count, restaurant_reward_sum
FROM spec WHERE settlement_year = 2024 AND settlement_month = 5
"""


def payout_schedule(ledger: DataFrame) -> DataFrame:
    """Every ledger row with the date it is paid: the 10th of the next month."""
    paid = F.add_months(F.make_date(F.col("settlement_year"), F.col("settlement_month"), F.lit(10)), 1)
    return ledger.select("courier_id", "courier_name", "settlement_year", "settlement_month",
                         "courier_reward_sum", paid.alias("payout_date"))


def settlement_rounding_drift(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per restaurant and month, the daily statements' rounded totals summed,
    against the monthly statement: the cents that rounding each day moves."""
    days = daily.groupBy("restaurant_id", F.year("settlement_date").cast("int").alias("settlement_year"),
                         F.month("settlement_date").cast("int").alias("settlement_month")).agg(
        F.sum("orders_total_sum").alias("daily_total"), F.sum("restaurant_reward_sum").alias("daily_reward"))
    keys = ["restaurant_id", "settlement_year", "settlement_month"]
    j = monthly.select(*keys, "orders_total_sum", "restaurant_reward_sum").join(days, keys, "full_outer")
    return j.select(*keys, F.col("orders_total_sum").alias("monthly_total"),
                    F.col("daily_total").cast("decimal(16,2)").alias("daily_total"),
                    F.col("restaurant_reward_sum").alias("monthly_reward"),
                    F.col("daily_reward").cast("decimal(16,2)").alias("daily_reward"),
                    (F.col("daily_reward") - F.col("restaurant_reward_sum")).cast("decimal(16,2)")
                    .alias("reward_drift"))


PAYOUT_SCHEDULE_SQL = _SF_SPEC + r"""
SELECT courier_id, courier_name, settlement_year, settlement_month, courier_reward_sum,
       CAST(make_date(settlement_year, settlement_month, 10) + INTERVAL 1 MONTH AS DATE) AS payout_date FROM spec
"""

ROUNDING_DRIFT_SQL = SETTLEMENT_SQL + r""",
daily AS (""" + RESTAURANT_SETTLEMENT_SQL + r"""),
monthly AS (""" + RESTAURANT_SETTLEMENT_SPEC_SQL + r"""),
days AS (SELECT restaurant_id, CAST(year(settlement_date) AS INTEGER) AS settlement_year,
                CAST(month(settlement_date) AS INTEGER) AS settlement_month,
                sum(orders_total_sum) AS daily_total, sum(restaurant_reward_sum) AS daily_reward
         FROM daily GROUP BY ALL)
SELECT coalesce(m.restaurant_id, d.restaurant_id) AS restaurant_id,
       coalesce(m.settlement_year, d.settlement_year) AS settlement_year,
       coalesce(m.settlement_month, d.settlement_month) AS settlement_month,
       m.orders_total_sum AS monthly_total, CAST(d.daily_total AS DECIMAL(16,2)) AS daily_total,
       m.restaurant_reward_sum AS monthly_reward, CAST(d.daily_reward AS DECIMAL(16,2)) AS daily_reward,
       CAST(d.daily_reward - m.restaurant_reward_sum AS DECIMAL(16,2)) AS reward_drift
FROM monthly m FULL JOIN days d USING (restaurant_id, settlement_year, settlement_month)
"""


def _rule_sql(mart: str, source: str, entity: str, period: str, rules: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{mart}' AS mart, {entity} AS entity_id, {period} AS period, '{name}' AS rule FROM {source} "
        f"WHERE NOT coalesce({cond}, true)" for name, cond in rules)


def _amount_rules(columns) -> list[tuple[str, str]]:
    out = []
    for c in columns:
        out += [(f"not_null:{c}", f"{c} IS NOT NULL"), (c, f"{c} >= 0")]
    return out


MART_VIOLATIONS_SQL = COURIER_MONTHS_SQL + r""",
ledger AS (""" + COURIER_LEDGER_SQL + r"""),
""" + SETTLEMENT_SQL.lstrip(",\n") + r""",
daily AS (""" + RESTAURANT_SETTLEMENT_SQL + r""")
""" + _rule_sql(
    "courier_ledger", "ledger", "courier_id",
    "lpad(CAST(settlement_year AS VARCHAR), 4, '0') || '-' || lpad(CAST(settlement_month AS VARCHAR), 2, '0')",
    [("not_null:courier_id", "courier_id IS NOT NULL"), ("not_null:settlement_year", "settlement_year IS NOT NULL"),
     ("not_null:settlement_month", "settlement_month IS NOT NULL"),
     ("settlement_year", "settlement_year BETWEEN 2023 AND 2499"),
     ("settlement_month", "settlement_month BETWEEN 1 AND 12")] + _amount_rules(LEDGER_AMOUNTS)) + "\nUNION ALL\n" + _rule_sql(
    "restaurant_settlement", "daily", "restaurant_id", "strftime(settlement_date, '%Y-%m-%d')",
    [("not_null:restaurant_id", "restaurant_id IS NOT NULL"),
     ("not_null:settlement_date", "settlement_date IS NOT NULL"),
     ("settlement_date", "settlement_date > DATE '2022-01-01' AND settlement_date < DATE '2050-01-01'")]
    + _amount_rules(SETTLEMENT_AMOUNTS))
