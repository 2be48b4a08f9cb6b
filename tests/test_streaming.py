"""Streams equal their batch loads, also after a stop and a replayed batch."""

import os
import uuid

from helpers import rows_of

from depotline.jobs import snowflake as sj
from depotline.plans.writes import TableStore
from depotline.session import shared_folder
from depotline.sources.tables import RawSources
from depotline.streaming import loads
from depotline.streaming.runner import exactly_once


def _split(spark, small_dir, table, key, parts, folder):
    """Write a source table as ``parts`` files, in key order, to a new folder."""
    df = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    ranked = df.repartitionByRange(parts, key).sortWithinPartitions(key)
    ranked.write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    return sorted(p for p in os.listdir(os.path.join(folder, f"{table}.parquet")) if p.endswith(".parquet"))


def test_replayed_batch_is_skipped(spark, small_dir):
    store = TableStore(spark, f"{shared_folder(spark)}/test-stream-{uuid.uuid4().hex}", fresh=True)
    batch = spark.read.parquet(os.path.join(small_dir, "bonus_outbox.parquet")).limit(5)
    seen = []
    run = exactly_once(store, "replay", lambda df, i: seen.append(i))
    run(batch, 0)
    run(batch, 0)
    run(batch, 1)
    assert seen == [0, 1]


def test_courier_history_stream(spark, small_dir):
    base = f"{shared_folder(spark)}/test-stream-{uuid.uuid4().hex}"
    _split(spark, small_dir, "courier_feed", "fetched_at", 3, base)
    store = TableStore(spark, f"{base}/store", fresh=True)
    out = loads.courier_history(RawSources(spark, base), store, f"{base}/checkpoint", max_files=1)
    assert rows_of(out) == rows_of(sj.load_dm_couriers(spark, small_dir))
