"""Plan ahead for couriers and customers: peak load, expected orders and restaurants to suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.plans.orders import CLOSED_ORDERS_SQL, LATEST_ORDERS_SQL, closed_orders, latest_orders
from depotline.plans.reports import READABLE_DELIVERIES_SQL, readable_deliveries
from depotline.sources.tables import ts_literal

# Orders before this time are known; what follows is planned.
PLANNED_FROM = "2024-12-01"
PLANNED_TO = "2024-12-31"


def peak_load(delivery_feed: DataFrame) -> DataFrame:
    """The most deliveries under way at one moment of each day, and since when.

    Starts and ends are added up inside each minute, then over the minutes of a
    day, then over the days, so no task holds more than one minute's moments,
    one day's minutes or the list of days.
    """
    spans = readable_deliveries(delivery_feed).where(F.col("order_ts") < F.col("delivery_ts"))
    midnight = lambda c: F.to_date(c).cast("timestamp_ntz")
    moments = F.array(*[F.struct(at.alias("at"), F.lit(change).alias("change")) for at, change in (
        (F.col("order_ts"), 1), (F.col("delivery_ts"), -1), (midnight("order_ts"), 0), (midnight("delivery_ts"), 0))])
    changes = spans.select(F.explode(moments).alias("m")).groupBy(F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change"))
    # Of equal levels the earliest moment is the greatest, since its distance to the epoch is counted downwards.
    earlier = F.timestamp_diff("MICROSECOND", F.col("at"), ts_literal("1970-01-01 00:00:00"))
    minute = F.date_trunc("minute", "at").cast("timestamp_ntz")
    level = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    minutes = changes.withColumn("minute", minute).select(
        "minute", "change", F.struct(level.alias("level"), earlier.alias("earlier"), "at").alias("top")).groupBy("minute").agg(
        F.sum("change").alias("change"), F.max("top").alias("top"))

    def onto(earlier_rows):
        """The highest moment, with what the rows before it left under way."""
        carried = F.coalesce(F.sum("change").over(earlier_rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return F.struct((F.col("top.level") + carried).alias("level"), F.col("top.earlier").alias("earlier"), F.col("top.at").alias("at"))

    days = minutes.withColumn("day", F.to_date("minute")).select(
        "day", "change", onto(Window.partitionBy("day").orderBy("minute")).alias("top")).groupBy("day").agg(
        F.sum("change").alias("change"), F.max("top").alias("top"))
    by_day = Window.orderBy("day")
    days = days.select("day", onto(by_day).alias("top"), F.sum("change").over(by_day).alias("left"),
                       F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day").alias("last"))
    # On days without a start or an end, the deliveries left by the day before are under way all day.
    quiet = F.col("at_day") > F.col("day")
    return days.withColumn("at_day", F.explode(F.sequence("day", "last"))).select(
        F.col("at_day").alias("day"), F.when(quiet, F.col("left")).otherwise(F.col("top.level")).alias("peak"),
        F.when(quiet, F.col("at_day").cast("timestamp_ntz")).otherwise(F.col("top.at")).alias("peak_from")).where("peak > 0")


def demand_forecast(order_docs: DataFrame, first: str = PLANNED_FROM, last: str = PLANNED_TO, weeks: int = 13) -> DataFrame:
    """Expected orders of each restaurant on every day from ``first`` to ``last``.

    A restaurant's daily orders over the last ``weeks`` weeks, or since its first
    order if that is later, times the weekday's share of all orders in the last
    year. Each weekday starts with five orders, which steadies small tables.
    """
    begin = F.lit(first).cast("date")
    known = latest_orders(order_docs).select(F.col("restaurant.id").alias("restaurant_id"), F.to_date("date").alias("day")).where(
        F.col("restaurant_id").isNotNull() & (F.col("day") < begin)).groupBy("restaurant_id", "day").agg(F.count("*").alias("orders"))
    recent = F.date_sub(begin, 7 * weeks)
    opened = F.min("day")
    # The order that shows the opening says nothing about how often others follow.
    new = opened > recent
    orders = F.sum(F.when(F.col("day") >= recent, F.col("orders")).otherwise(0)) - new.cast("int")
    rates = known.groupBy("restaurant_id").agg((orders / F.datediff(begin, F.greatest(opened, recent))).alias("rate"))
    # Seven rows at most.
    weekday = F.weekday("day").alias("weekday")
    shares = known.where(F.col("day") >= F.date_sub(begin, 364)).groupBy(weekday).agg(F.sum("orders").alias("orders"))
    counts = shares.agg(F.map_from_entries(F.collect_list(F.struct("weekday", "orders")))).scalar()
    days = rates.withColumn("counts", counts).withColumn("day", F.explode(F.sequence(begin, F.lit(last).cast("date"))))
    total = F.aggregate(F.map_values("counts"), F.lit(35).cast("bigint"), lambda a, n: a + n)
    share = (F.coalesce(F.col("counts")[F.weekday("day")], F.lit(0)) + 5) / total
    return days.select("restaurant_id", "day", (F.col("rate") * 7 * share).alias("expected_orders"))


def suggested_restaurants(order_docs: DataFrame, before: str = PLANNED_FROM, most: int = 5) -> DataFrame:
    """The ``most`` restaurants that each customer is likeliest to order from next.

    A restaurant's score is its share of all orders plus, for every order of the
    customer there, ``loyalty``: how much likelier than chance two orders of one
    customer go to the same restaurant. It is learnt from all customers and is 0
    where they show no habits. Restaurants that a customer hasn't tried keep the
    order of their popularity; of those only the first ``most`` can be suggested.
    """
    past = closed_orders(order_docs).where(
        F.col("user_id").isNotNull() & F.col("restaurant_id").isNotNull() & (F.col("order_ts") < ts_literal(before + " 00:00:00")))
    own = past.groupBy("user_id", "restaurant_id").agg(F.count("*").alias("orders"))
    popular = own.groupBy("restaurant_id").agg(F.sum("orders").alias("all_orders"))
    total = popular.agg(F.sum("all_orders").cast("double")).scalar()
    share = F.col("all_orders") / total
    chance = popular.agg(F.sum(share * share)).scalar()
    customers = own.groupBy("user_id").agg(F.sum("orders").alias("n"), F.sum(F.col("orders") * (F.col("orders") - 1)).alias("same"))
    repeats = customers.where("n > 1").agg(F.sum(F.col("same") / (F.col("n") - 1)) / F.sum("n")).scalar()
    loyalty = F.greatest(F.coalesce((repeats - chance) / (1 - chance), F.lit(0.0)), F.lit(0.0))
    top = popular.orderBy(F.desc("all_orders"), "restaurant_id").limit(most).agg(F.collect_list("restaurant_id")).scalar()
    untried = own.select("user_id").distinct().select("user_id", F.explode(top).alias("restaurant_id"), F.lit(0).cast("bigint").alias("orders"))
    options = own.unionByName(untried).groupBy("user_id", "restaurant_id").agg(F.sum("orders").alias("orders"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "restaurant_id")
    return options.join(popular, "restaurant_id").withColumn("score", F.round(loyalty * F.col("orders") + share, 12)).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most).select("user_id", "rank", "restaurant_id")


# DuckDB statements of the same plans.
PEAK_LOAD_SQL = READABLE_DELIVERIES_SQL + r""",
spans AS (SELECT o_ts, d_ts FROM timed WHERE o_ts < d_ts),
days AS (
  SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', o_ts), d_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans),
moments AS (
  SELECT day, CAST(day AS TIMESTAMP) AS moment FROM days UNION SELECT CAST(o_ts AS DATE), o_ts FROM spans),
loads AS (
  SELECT day, moment, count(*) AS load FROM moments JOIN spans ON o_ts <= moment AND moment < d_ts GROUP BY day, moment)
SELECT day, load AS peak, moment AS peak_from FROM loads
QUALIFY row_number() OVER (PARTITION BY day ORDER BY load DESC, moment) = 1
"""

DEMAND_FORECAST_SQL = LATEST_ORDERS_SQL + r""",
known AS (
  SELECT restaurant.id AS restaurant_id, CAST(date AS DATE) AS day FROM latest
  WHERE restaurant.id IS NOT NULL AND date < DATE '2024-12-01'),
rates AS (
  SELECT restaurant_id,
         (count(*) FILTER (WHERE day >= DATE '2024-09-01') - CAST(min(day) > DATE '2024-09-01' AS INTEGER))
           / (DATE '2024-12-01' - greatest(min(day), DATE '2024-09-01')) AS rate
  FROM known GROUP BY restaurant_id),
year AS (SELECT isodow(day) AS weekday FROM known WHERE day >= DATE '2023-12-03'),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
shares AS (
  SELECT day, ((SELECT count(*) FROM year WHERE weekday = isodow(day)) + 5) / ((SELECT count(*) FROM year) + 35) AS share FROM days)
SELECT restaurant_id, day, rate * 7 * share AS expected_orders FROM rates CROSS JOIN shares
"""

SUGGESTED_RESTAURANTS_SQL = r"""
WITH closed AS (""" + CLOSED_ORDERS_SQL + r"""),
past AS (
  SELECT user_id, restaurant_id FROM closed
  WHERE user_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_ts < TIMESTAMP '2024-12-01 00:00:00'),
popular AS (SELECT restaurant_id, count(*) AS all_orders FROM past GROUP BY restaurant_id),
own AS (SELECT user_id, restaurant_id, count(*) AS orders FROM past GROUP BY ALL),
customers AS (SELECT user_id, sum(orders) AS n, sum(orders * (orders - 1)) AS same FROM own GROUP BY user_id HAVING sum(orders) > 1),
shares AS (SELECT restaurant_id, all_orders / (SELECT count(*) FROM past) AS share FROM popular),
habits AS (
  SELECT greatest(coalesce((repeats - chance) / (1 - chance), 0), 0) AS loyalty
  FROM (SELECT sum(same / (n - 1)) / sum(n) AS repeats FROM customers), (SELECT sum(share * share) AS chance FROM shares)),
scored AS (
  SELECT u.user_id, p.restaurant_id, round(coalesce(orders, 0) * (SELECT loyalty FROM habits) + share, 12) AS score
  FROM (SELECT DISTINCT user_id FROM past) u CROSS JOIN shares p
  LEFT JOIN own o ON o.user_id = u.user_id AND o.restaurant_id = p.restaurant_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, restaurant_id) AS INTEGER) AS rank, restaurant_id
FROM scored QUALIFY rank <= 5
"""
