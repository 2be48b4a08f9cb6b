"""Raw source tables as exported by the three source systems.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. A
:class:`RawSources` can be cut at a point in time, so that a load sees only
what the sources held then: rows stored, fetched or committed after ``as_of``
are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotline.session import prepare_session

# Source tables of the bonus system, the order system and the courier service.
BONUS_TABLES = ("bonus_ranks", "bonus_users", "bonus_outbox")
ORDER_TABLES = ("order_users", "order_restaurants", "order_docs")
FEED_TABLES = ("courier_feed", "restaurant_feed", "delivery_feed")
SOURCE_TABLES = BONUS_TABLES + ORDER_TABLES + FEED_TABLES

# The column that says when a row reached its source; cuts in time use it.
ARRIVAL_COLUMN = {
    "bonus_outbox": "event_ts",
    "order_users": "update_ts",
    "order_restaurants": "update_ts",
    "order_docs": "update_ts",
    "courier_feed": "fetched_at",
    "restaurant_feed": "fetched_at",
    "delivery_feed": "fetched_at",
}


# Keys that spread a table evenly: no value repeats more than a few times
# (a document's versions, a delivery's fetches), so hashing on them is
# free of skew.
SPREAD_KEYS = {
    "bonus_outbox": "id",
    "order_docs": "_id",
    "delivery_feed": "delivery_id",
}


def ts_literal(value) -> Column:
    """A timestamp without zone from text or a ``datetime``."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """``schema``, if known, saves looking it up in the files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str | None, partitions: int | None = None) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has
    cores, so parsing and aggregating it runs on every core. A large input
    already has enough partitions and is left alone. ``partitions`` is the
    scan's number of them, if known."""
    if key is None:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df.rdd.getNumPartitions() if partitions is None else partitions) >= cores:
        return df
    return df.repartition(cores, key)


class RawSources:
    """Lazily opened source tables, optionally cut at ``as_of`` (inclusive)."""

    def __init__(self, spark: SparkSession, folder: str, as_of=None):
        self.spark = prepare_session(spark)
        self.folder = folder
        self.as_of = as_of
        self._tables: dict[str, DataFrame] = {}
        # What the files say about each table, looked up once for all cuts.
        self._schemas: dict[str, StructType] = {}
        self._partitions: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = read_table(self.spark, self.folder, name, self._schemas.get(name))
            self._schemas[name] = df.schema
            if name in SPREAD_KEYS and name not in self._partitions:
                self._partitions[name] = df.rdd.getNumPartitions()
            column = ARRIVAL_COLUMN.get(name)
            if self.as_of is not None and column is not None:
                df = df.where(F.col(column) <= ts_literal(self.as_of))
            self._tables[name] = spread(df, SPREAD_KEYS.get(name), self._partitions.get(name))
        return self._tables[name]

    def size(self) -> int:
        """Rows of the three largest tables, which their files state."""
        return sum(read_table(self.spark, self.folder, name).count() for name in SPREAD_KEYS)

    def at(self, as_of) -> "RawSources":
        """The same sources cut at another time."""
        cut = RawSources(self.spark, self.folder, as_of)
        cut._schemas, cut._partitions = self._schemas, self._partitions
        return cut
