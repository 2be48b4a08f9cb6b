"""Jobs run twice on one root keep their tables: periods are replaced, streams resume, cursors don't move back."""

import os
import uuid

import pytest
from helpers import rows_of

from depotline.jobs import marts, streams
from depotline.plans import cursors
from depotline.plans.writes import TableStore
from depotline.session import shared_folder


@pytest.fixture
def root(spark):
    return f"{shared_folder(spark)}/test-reruns-{uuid.uuid4().hex}"


def test_payouts_of_a_month_are_replaced(spark, small_dir, root):
    first = rows_of(marts.courier_payout_run(spark, small_dir, root=root))
    assert first and rows_of(marts.courier_payout_run(spark, small_dir, root=root)) == first
    store = TableStore(spark, root)
    assert store.version("courier_payouts_2024_06") == 2
    assert rows_of(store.read("courier_payouts_2024_06")) == first


def test_stream_resumes_on_its_root(spark, small_dir, root):
    first = streams.stream_outbox_to_staging(spark, small_dir, root).count()
    version = TableStore(spark, root).version("bonussystem_events")
    assert first and streams.stream_outbox_to_staging(spark, small_dir, root).count() == first
    assert TableStore(spark, root).version("bonussystem_events") == version


def test_cursors_never_move_back(spark):
    shape = "workflow_key string, cursor string"
    saved = spark.createDataFrame([("ids", "9"), ("times", "2024-02-01 00:00:00"), ("none", "-1")], shape)
    new = spark.createDataFrame([("ids", "10"), ("times", "2024-01-01 00:00:00"), ("none", "5")], shape)
    kept = [("ids", "10"), ("none", "5"), ("times", "2024-02-01 00:00:00")]
    assert rows_of(cursors.later_cursors(saved, new)) == kept
    assert rows_of(cursors.later_cursors(new, saved)) == kept
