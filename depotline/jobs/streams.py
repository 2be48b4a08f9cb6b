"""Streaming jobs: each drains its source stream into its tables and returns
the resulting one.

``root`` is where a stream keeps its tables and its checkpoint: the next run
with the same one goes on where the last one stopped. Without it a run starts
anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.plans.writes import TableStore
from depotline.session import run_folder
from depotline.sources.tables import RawSources
from depotline.streaming import loads


def _setup(spark: SparkSession, source_dir: str, purpose: str, root: str | None):
    store = TableStore(spark, root or run_folder(spark, purpose), fresh=root is None)
    return RawSources(spark, source_dir), store, f"{store.root}/_checkpoint"


def stream_outbox_to_staging(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Outbox events appended to staging as they are committed."""
    raw, store, cp = _setup(spark, source_dir, "stream-outbox", root)
    return loads.outbox_to_staging(raw, store, cp)


def stream_deliveries_to_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Delivery facts upserted as fetched deliveries stream in."""
    raw, store, cp = _setup(spark, source_dir, "stream-deliveries", root)
    return loads.deliveries_to_facts(raw, store, cp)


def stream_order_status(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current status of every order from the stream of its versions."""
    raw, store, cp = _setup(spark, source_dir, "stream-orders", root)
    return loads.order_status(raw, store, cp)


def stream_courier_ledger_running(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The documented courier ledger kept current as deliveries stream in."""
    raw, store, cp = _setup(spark, source_dir, "stream-ledger", root)
    loads.deliveries_to_facts(raw, store, cp, keep_ledger=True)
    return store.read("dm_courier_ledger_spec")


def stream_courier_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The type-2 courier history merged from the stream of fetches."""
    raw, store, cp = _setup(spark, source_dir, "stream-couriers", root)
    return loads.courier_history(raw, store, cp)
