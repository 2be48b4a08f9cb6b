"""Fact loads: product sales from bonus transactions, deliveries from staging."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.times import truncate_to_second
from depotline.operators.merge import pick_per_key
from depotline.operators.resolve import Lookup, flag_references, is_resolved, resolve_all_or_nothing
from depotline.plans.events import parsed_transactions, payment_lines, transaction_readable
from depotline.session import computed_once


class FactLoad(NamedTuple):
    rows: DataFrame        # the fact table after the load, with the columns
                           # that order competing rows (prefixed "_")
    pending: DataFrame     # rows waiting for a parent
    rejected: DataFrame    # rows refused by a check, with the reason
    unreadable: DataFrame | None = None  # source records that could not be read


SALES_COLUMNS = ["order_key", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]


def public(rows: DataFrame) -> DataFrame:
    """A fact table without its ordering columns."""
    return rows.drop(*[c for c in rows.columns if c.startswith("_")])
LINE_VALUES = ["price", "quantity", "product_cost", "bonus_payment", "bonus_grant"]


def unreadable_transactions(events: DataFrame) -> DataFrame:
    """Bonus transactions the fact load cannot read; they are reported and skipped."""
    tx = parsed_transactions(events).select(
        "id", "event_ts", transaction_readable(F.col("payload"), F.col("lines")).alias("_readable"))
    return tx.where(~F.col("_readable")).drop("_readable")


def fct_product_sales(events: DataFrame, orders: DataFrame, products: DataFrame,
                      target: DataFrame | None = None, share: bool = False, carry: tuple[str, ...] = ()) -> FactLoad:
    """One fact per (order, product) from readable bonus transactions.

    An event loads only when its order and every one of its products are
    known; otherwise all its lines wait. Lines with a negative or null amount
    are rejected. A repeated product is overwritten by the line of the
    greatest event id, then the later position, never added up. ``carry`` names
    columns of the order that its facts keep, with an underscore before them.
    """
    lines = payment_lines(events, every_event=True).drop("user_id", "order_date", "product_name")
    if share:
        # Dealt by order once: looking up the order, grouping an event's lines
        # and finding an order's repeated products then move nothing more.
        lines = lines.repartition("order_id")
    flagged = flag_references(lines, [
        Lookup("order", "order_id", orders, "order_key", unique=True, carry=carry),
        Lookup("product", "product_id", products, "product_id", unique=True),
    ])
    # An event has one order.
    grouped = resolve_all_or_nothing(flagged, "order_id", "event_id")
    bad = F.lit(False)
    for c in LINE_VALUES:
        bad = bad | F.col(c).isNull() | (F.col(c) < 0)
    if share:
        loads = F.col("_readable") & F.col("position").isNotNull() & F.col("_group_resolved") & ~bad
        latest = Window.partitionBy("order_id", "product_id").orderBy(loads.desc(), F.desc("event_id"), F.desc("position"))
        grouped = computed_once(grouped.withColumn("_latest", F.row_number().over(latest) == 1), "payment-lines")
    unreadable = grouped.where(~F.col("_readable")).select(F.col("event_id").alias("id"), "event_ts").distinct()
    # An event without lines has no product to wait for, only its order.
    has_lines = F.col("position").isNotNull()
    grouped = grouped.where("_readable")
    ready = grouped.where(has_lines & F.col("_group_resolved"))
    pending = grouped.where(F.when(has_lines, ~F.col("_group_resolved")).otherwise(~F.col("_found_order")))
    good = ready.where(~bad & F.col("_latest") if share else ~bad)
    rejected = ready.where(bad).withColumn("reason", F.lit("negative_or_null_amount"))
    lines = good.select(F.col("order_id").alias("order_key"), "product_id", F.col("quantity").alias("count"),
                        "price", F.col("product_cost").alias("total_sum"), "bonus_payment", "bonus_grant",
                        F.col("event_id").alias("_event_id"), F.col("position").alias("_position"), *[f"_{c}" for c in carry])
    if target is not None:
        lines = target.unionByName(lines)
    rows = lines if share and target is None else pick_per_key(lines, ["order_key", "product_id"], ["_event_id", "_position"])
    return FactLoad(rows, pending, rejected, unreadable)


def pending_event_reasons(pending: DataFrame) -> DataFrame:
    """One row per held event: which parents are missing and how many
    distinct product ids are unknown."""
    per_event = pending.groupBy("event_id").agg(
        F.first("order_id").alias("order_id"),
        F.bool_or(~F.col("_found_order")).alias("no_order"),
        F.bool_or(F.col("position").isNotNull() & ~F.col("_found_product")).alias("no_product"),
        F.count_distinct(F.when(~F.col("_found_product"), F.col("product_id"))).alias("missing_products"),
    )
    reason = F.concat_ws(",", F.filter(F.array(F.when(F.col("no_order"), F.lit("order")),
                                               F.when(F.col("no_product"), F.lit("product"))),
                                       lambda x: x.isNotNull()))
    return per_event.select("event_id", "order_id", reason.alias("reason"),
                            F.col("missing_products").cast("int").alias("missing_products"))


DELIVERY_FACT_COLUMNS = ["delivery_id", "order_key", "courier_id", "delivery_ts", "rate", "tip_sum", "order_sum"]
DELIVERY_VALUES = "rate smallint, sum decimal(14,5), tip_sum decimal(14,5)"


def delivery_values(staged: DataFrame) -> DataFrame:
    """Staged deliveries with rate and amounts read from their JSON, exactly,
    or taken from typed columns when the staging step kept them."""
    if "_rate" in staged.columns:
        return staged.select("order_id", "delivery_id", "courier_id", "delivery_ts", "update_ts",
                             F.col("_rate").alias("rate"), F.col("_sum").alias("sum"),
                             F.col("_tip_sum").alias("tip_sum"))
    v = F.from_json(F.col("delivery_json"), DELIVERY_VALUES)
    return staged.select("order_id", "delivery_id", "courier_id", "delivery_ts", "update_ts",
                         v["rate"].alias("rate"), v["sum"].alias("sum"), v["tip_sum"].alias("tip_sum"))


def delivery_check_failures() -> dict:
    """Rules of the delivery fact table, as failure conditions."""
    r, s, t = F.col("rate"), F.col("sum"), F.col("tip_sum")
    return {
        "rate_null": r.isNull(),
        "sum_null": s.isNull(),
        "tip_sum_null": t.isNull(),
        "rate_range": r.isNotNull() & ((r < 1) | (r > 5)),
        "sum_negative": s < 0,
        "tip_sum_negative": t < 0,
    }


def delivery_violations(staged: DataFrame) -> DataFrame:
    """One row per (staged delivery, broken rule)."""
    vals = delivery_values(staged)
    rules = delivery_check_failures()
    failed = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]),
                      lambda x: x.isNotNull())
    return vals.select("order_id", "delivery_id", "courier_id", F.explode(failed).alias("rule"))


def fct_deliveries(staged: DataFrame, orders: DataFrame, couriers: DataFrame,
                   target: DataFrame | None = None, share: bool = False, carry: tuple[str, ...] = ()) -> FactLoad:
    """Delivery facts bound to a known order and courier.

    Rows failing the rate or amount rules are quarantined; rows whose order or
    courier is unknown wait. Per delivery id the row with the greatest fetch
    time, then order id and courier id, wins. ``share`` and ``carry`` as for product sales.
    """
    vals = delivery_values(staged)
    failing = F.lit(False)
    for cond in delivery_check_failures().values():
        failing = failing | F.coalesce(cond, F.lit(False))
    flagged = flag_references(vals.withColumn("_failing", failing), [
        Lookup("order", "order_id", orders, "order_key", unique=True, carry=carry),
        Lookup("courier", "courier_id", couriers, "courier_id"),
    ])
    if share:
        flagged = computed_once(flagged, "flagged-deliveries")
    rejected = flagged.where("_failing").select(*vals.columns).withColumn("reason", F.lit("check"))
    checked = flagged.where(~F.col("_failing")).drop("_failing")
    ready = checked.where(is_resolved())
    pending = checked.where(~is_resolved())
    winners = pick_per_key(ready.select("delivery_id", "update_ts", "order_id", "courier_id", "delivery_ts",
                                        "rate", "tip_sum", "sum", *[f"_{c}" for c in carry]),
                           ["delivery_id"], ["update_ts", "order_id", "courier_id"])
    rows = winners.select("delivery_id", F.col("order_id").alias("order_key"), "courier_id",
                          truncate_to_second(F.col("delivery_ts")).alias("delivery_ts"), "rate", "tip_sum",
                          F.col("sum").alias("order_sum"), F.col("update_ts").alias("_update_ts"), *[f"_{c}" for c in carry])
    if target is not None:
        rows = pick_per_key(target.unionByName(rows), ["delivery_id"], ["_update_ts", "order_key", "courier_id"])
    return FactLoad(rows, pending, rejected)


def pending_delivery_reasons(pending: DataFrame) -> DataFrame:
    return pending.select("order_id", "delivery_id", "courier_id",
                          F.concat_ws(",", F.col("_missing")).alias("reason"))

