"""Load cursors: the high-water mark each workflow saves after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.times import FIRST_CURSOR_TIME, micros_text
from depotline.operators.merge import pick_per_key


def max_id_cursor(df: DataFrame, column: str = "id", default: int = -1) -> DataFrame:
    return df.agg(F.coalesce(F.max(column), F.lit(default)).cast("string").alias("cursor"))


def max_time_cursor(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.coalesce(micros_text(F.max(column)),
                             F.lit(FIRST_CURSOR_TIME + ".000000")).alias("cursor"))


def next_cursors(outbox: DataFrame, courier_feed: DataFrame, restaurant_feed: DataFrame,
                 staged_deliveries: DataFrame) -> DataFrame:
    """The cursors saved after a complete load, one row per workflow."""
    parts = [
        ("stg_bonus_events", max_id_cursor(outbox)),
        ("dds_product_sales", max_id_cursor(outbox.where(F.col("event_type") == "bonus_transaction"))),
        ("dds_couriers", max_time_cursor(courier_feed, "fetched_at")),
        ("dds_restaurants", max_time_cursor(restaurant_feed, "fetched_at")),
        ("dds_deliveries", max_time_cursor(staged_deliveries, "update_ts")),
    ]
    out = None
    for key, df in parts:
        row = df.select(F.lit(key).alias("workflow_key"), "cursor")
        out = row if out is None else out.unionByName(row)
    return out


def later_cursors(saved: DataFrame, new: DataFrame) -> DataFrame:
    """The greater cursor of each workflow: ids compare as numbers, times as text."""
    both = saved.unionByName(new).withColumn("_id", F.coalesce(F.col("cursor").try_cast("bigint"), F.lit(0)))
    return pick_per_key(both, ["workflow_key"], ["_id", "cursor"]).drop("_id")
