"""The bonus system's relational database, read over JDBC in parallel.

Ranks and accounts are read whole; outbox events past the saved id cursor
are read in ``partitions`` id ranges at once. The cursor condition is a
filter Spark pushes into each range's query, so the database returns only
new events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole(spark: SparkSession, url: str, table: str, columns: list[str], properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties).select(*columns)


def read_events(spark: SparkSession, url: str, properties: dict, cursor: int, last_id: int,
                partitions: int = 8, table: str = "outbox") -> DataFrame:
    """Events with ``cursor < id <= last_id``, read as ``partitions`` id ranges.
    ``last_id`` comes from ``SELECT max(id)`` and bounds the ranges."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=cursor + 1, upperBound=last_id + 1,
                         numPartitions=partitions, properties=properties)
    return df.where((F.col("id") > F.lit(cursor)) & (F.col("id") <= F.lit(last_id))).select(
        "id", "event_ts", "event_type", "event_value")


def max_id(spark: SparkSession, url: str, properties: dict, table: str = "outbox") -> int | None:
    """The greatest event id, from a one-row query the database answers."""
    q = f"(SELECT max(id) AS id FROM {table}) AS m"
    return spark.read.jdbc(url, q, properties=properties).collect()[0]["id"]
