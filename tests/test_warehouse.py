"""The resumable warehouse: reruns change nothing, a stopped run resumes."""

import uuid

import pytest
from depotline.plans.warehouse import  Warehouse
from depotline.session import shared_folder
from depotline.sources.tables import RawSources


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_interrupted_step_leaves_no_trace(spark, small_dir):
    root = f"{shared_folder(spark)}/test-warehouse-{uuid.uuid4().hex}"
    wh = Warehouse(spark, root, fresh=True)
    raw = RawSources(spark, small_dir)
    with pytest.raises(RuntimeError):
        with wh.store.step():
            wh.stage_ranks(raw)
            raise RuntimeError("stop")
    again = Warehouse(spark, root)
    assert again.store.read("bonussystem_ranks") is None


def test_restaging_an_event_fails(spark, small_dir):
    from depotline.operators.merge import DuplicateKeyError

    root = f"{shared_folder(spark)}/test-warehouse-{uuid.uuid4().hex}"
    wh = Warehouse(spark, root, fresh=True)
    raw = RawSources(spark, small_dir)
    with wh.store.step():
        wh.stage_events(raw)
    # A cursor moved back by hand would stage events a second time.
    wh.store.save_cursor("stg_bonus_events", "-1")
    with pytest.raises(DuplicateKeyError):
        with wh.store.step():
            wh.stage_events(raw)
