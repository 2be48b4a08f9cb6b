"""Report jobs over the raw sources: events, orders, deliveries, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.merge import (append_rows, insert_if_absent, key_is_complete, merge_groups, pick_per_key,
                                      upsert, upsert_columns)
from depotline.plans import bonuses, cancellation, events, orders, planning, prices, reports, sketches, staging
from depotline.plans.dimensions import dm_couriers_compacted
from depotline.plans.facts import delivery_violations
from depotline.session import run_folder
from depotline.sources.tables import SOURCE_TABLES, RawSources


def _raw(spark: SparkSession, source_dir: str) -> RawSources:
    return RawSources(spark, source_dir)


def payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per product payment line of bonus transactions."""
    return events.payment_lines(_raw(spark, source_dir).table("bonus_outbox")).drop("_readable", "event_ts")


def invalid_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbox events whose payload is broken or lacks a required field."""
    return events.payload_problems(_raw(spark, source_dir).table("bonus_outbox"))


def user_rank_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank history of each bonus account with validity periods."""
    return reports.rank_history(events.rank_events(_raw(spark, source_dir).table("bonus_outbox")))


def user_balance_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bonus balance of every account."""
    return reports.balance_latest(events.balance_events(_raw(spark, source_dir).table("bonus_outbox")))


def late_outbox_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbox events committed after events with a later business time."""
    return reports.late_events(_raw(spark, source_dir).table("bonus_outbox"))


def closed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders with their amounts, from each order's latest version."""
    return orders.closed_orders(_raw(spark, source_dir).table("order_docs"))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, completed, cancelled and unfinished per restaurant and month."""
    return orders.order_status_funnel(_raw(spark, source_dir).table("order_docs"))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per customer with completed orders, money and bonus account."""
    raw = _raw(spark, source_dir)
    return orders.customer_summary(raw.table("order_docs"), raw.table("bonus_users"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month ordering again in later months."""
    return orders.cohort_retention(_raw(spark, source_dir).table("order_docs"))


def basket_product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Item pairs bought together in at least ``min_orders`` completed orders."""
    return sketches.basket_pairs(_raw(spark, source_dir).table("order_docs"), min_orders)


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per restaurant and month."""
    return sketches.approx_distinct_customers(_raw(spark, source_dir).table("order_docs"))


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile delivery minutes per courier-month."""
    return sketches.approx_delivery_time_quantiles(_raw(spark, source_dir).table("delivery_feed"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best-selling menu items of each month."""
    return sketches.top_products(_raw(spark, source_dir).table("order_docs"))


def cancellation_model(spark: SparkSession, source_dir: str,
                       split: str = cancellation.DEFAULT_SPLIT) -> DataFrame:
    """Train a cancellation model on orders placed before ``split``, save it,
    and write the scores of the orders placed from then on."""
    feats = cancellation.order_features(_raw(spark, source_dir).table("order_docs"))
    folder = run_folder(spark, "cancellation")
    model = cancellation.train(feats, split)
    model.write().save(f"{folder}/model")
    cancellation.score(model, feats, split).write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def cross_midnight_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that arrive on a later day or month than their order."""
    return reports.cross_midnight(_raw(spark, source_dir).table("delivery_feed"))


def delivery_duration_by_courier_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean and longest order-to-delivery minutes per courier and month."""
    return reports.delivery_duration(_raw(spark, source_dir).table("delivery_feed"))


def deliveries_courier_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery with the courier name valid when it was delivered."""
    raw = _raw(spark, source_dir)
    return reports.deliveries_courier_asof(raw.table("delivery_feed"), dm_couriers_compacted(raw.table("courier_feed")))


def courier_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier name changes, marking those that only change case or spacing."""
    return reports.courier_renames(dm_couriers_compacted(_raw(spark, source_dir).table("courier_feed")))


def restaurant_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants named differently by the courier feed and the order system."""
    raw = _raw(spark, source_dir)
    return reports.restaurant_name_mismatch(raw.table("restaurant_feed"), raw.table("order_restaurants"))


def delivery_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders never delivered and deliveries of cancelled, unfinished or unknown orders."""
    raw = _raw(spark, source_dir)
    return reports.delivery_order_gaps(raw.table("order_docs"), raw.table("delivery_feed"))


def order_payment_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished orders whose amounts disagree with their bonus transaction."""
    raw = _raw(spark, source_dir)
    return reports.payment_reconcile(raw.table("order_docs"), raw.table("bonus_outbox"))


def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of unchanged price of every menu item."""
    return reports.menu_price_history(_raw(spark, source_dir).table("order_restaurants"))


def restaurant_menu_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each restaurant's sold items in the product dimension by the end of the month."""
    raw = _raw(spark, source_dir)
    return reports.menu_coverage(raw.table("order_docs"), raw.table("order_restaurants"), raw.table("restaurant_feed"))


def bonus_balance_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported bonus balances beside those that the accounts' completed orders add up to."""
    raw = _raw(spark, source_dir)
    return bonuses.balance_reconcile(raw.table("bonus_outbox"), raw.table("order_docs"))


def bonus_liability_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus money owed to customers at the end of each month."""
    return bonuses.liability_by_month(_raw(spark, source_dir).table("bonus_outbox"))


def bonus_rank_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loyalty rank each account has earned beside the one it was last given."""
    raw = _raw(spark, source_dir)
    return bonuses.rank_review(*[raw.table(t) for t in ("bonus_users", "bonus_ranks", "bonus_outbox", "order_docs")])


def order_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered items charged at another price than the menu showed, or missing from it."""
    raw = _raw(spark, source_dir)
    return prices.price_audit(raw.table("order_docs"), raw.table("order_restaurants"))


def delivery_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most deliveries under way at once on each day."""
    return planning.peak_load(_raw(spark, source_dir).table("delivery_feed"))


def restaurant_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected orders of each restaurant on every day of the month to plan."""
    return planning.demand_forecast(_raw(spark, source_dir).table("order_docs"))


def recommend_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five restaurants to suggest to each customer."""
    return planning.suggested_restaurants(_raw(spark, source_dir).table("order_docs"))


def check_delivery_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged deliveries breaking the delivery fact rules, one row per rule."""
    staged = staging.stage_deliveries(_raw(spark, source_dir).table("delivery_feed")).rows
    return delivery_violations(staged)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys found on more than one raw row, per source table."""
    raw = _raw(spark, source_dir)
    parts = [reports.duplicate_keys(t, raw.table(t)) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_repeat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct rows of every source table."""
    raw = _raw(spark, source_dir)
    parts = [reports.repeat_rows(t, raw.table(t)) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between source tables whose target is missing."""
    raw = _raw(spark, source_dir)
    return reports.orphan_references(raw.table)


# --- merges over a split of the delivery feed ------------------------------------

SPLIT = "2024-01-01 00:00:00"
_MERGE_COLUMNS = ["delivery_id", "rate", "tip_sum", "fetched_at"]


def _split_feed(spark: SparkSession, source_dir: str, keys):
    """Target: per key its earliest fetch before the split; batch: later rows,
    exact repeats once."""
    feed = _raw(spark, source_dir).table("delivery_feed").dropDuplicates()
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    before = feed.where(F.col("fetched_at") < cut)
    complete = before.where(key_is_complete(keys))
    target = pick_per_key(complete, keys, ["fetched_at"], last=False).unionByName(
        before.where(~key_is_complete(keys)))
    batch = feed.where(F.col("fetched_at") >= cut)
    return target, batch


def merge_append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the later outbox events to the earlier ones; a repeated id fails."""
    outbox = _raw(spark, source_dir).table("bonus_outbox").select(*staging.EVENT_COLUMNS)
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    return append_rows(outbox.where(F.col("event_ts") < cut), outbox.where(~(F.col("event_ts") < cut)), ["id"])


def merge_insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    target, batch = _split_feed(spark, source_dir, ["delivery_id"])
    return insert_if_absent(target.select(*_MERGE_COLUMNS), batch.where(F.col("delivery_id").isNotNull())
                            .select(*_MERGE_COLUMNS), ["delivery_id"], order=["fetched_at"])


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    target, batch = _split_feed(spark, source_dir, ["delivery_id"])
    return upsert(target.select(*_MERGE_COLUMNS), batch.where(F.col("delivery_id").isNotNull())
                  .select(*_MERGE_COLUMNS), ["delivery_id"], order=["fetched_at"])


def merge_upsert_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = ["order_id", "delivery_id", "courier_id"]
    cols = keys + ["rate", "tip_sum", "fetched_at"]
    target, batch = _split_feed(spark, source_dir, keys)
    return upsert(target.select(*cols), batch.select(*cols), keys, order=["fetched_at"], null_keys_match=False)


def merge_upsert_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    target, batch = _split_feed(spark, source_dir, ["delivery_id"])
    return upsert_columns(target.select(*_MERGE_COLUMNS), batch.where(F.col("delivery_id").isNotNull())
                          .select(*_MERGE_COLUMNS), ["delivery_id"], ["tip_sum"], order=["fetched_at"])


def merge_mart_upsert(spark: SparkSession, source_dir: str, split: str = "2024-07-01 00:00:00",
                      from_month: str = "2024-06-01") -> DataFrame:
    """A courier-month aggregate over rows fetched before ``split`` merged with
    the aggregate over all rows from ``from_month`` on; older groups stay."""
    feed = _raw(spark, source_dir).table("delivery_feed")
    target = reports.courier_month_tips(feed.where(F.col("fetched_at") < F.lit(split).cast("timestamp_ntz")))
    batch = reports.courier_month_tips(feed).where(F.col("month_start") >= F.lit(from_month).cast("date"))
    return merge_groups(target, batch, ["courier_id", "month_start"])
