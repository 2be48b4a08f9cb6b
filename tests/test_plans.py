"""Plan checks: the hot paths stay in the JVM and filters reach the scans."""

import os

from pyspark.sql import functions as F

from depotline.operators.quality import ConstraintViolation, check_rules, conform
from depotline.plans.snowflake import Snowflake
from depotline.plans.staging import new_events
from depotline.sources.tables import RawSources


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_has_no_python(spark, small_dir):
    plan = _plan(Snowflake(RawSources(spark, small_dir)).courier_ledger_spec())
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_cursor_filter_reaches_scan(spark, small_dir):
    outbox = spark.read.parquet(os.path.join(small_dir, "bonus_outbox.parquet"))
    plan = _plan(new_events(outbox, 10_000_100))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,10000100)]" in plan


def test_cut_in_time_reaches_scan(spark, small_dir):
    df = RawSources(spark, small_dir, "2024-01-01 00:00:00").table("courier_feed")
    assert "LessThanOrEqual(fetched_at" in _plan(df)


def test_conform_casts_and_fills(spark):
    df = spark.createDataFrame([("1", "x", None)], "id string, name string, note string")
    out = conform(df, "id bigint, name string, note string, flag boolean", {"flag": False, "note": "n/a"})
    assert out.collect()[0].asDict() == {"id": 1, "name": "x", "note": None, "flag": False}


def test_check_rules_raises(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    check_rules(df, {"v": F.col("v") >= -1}, "t")
    try:
        check_rules(df, {"v": F.col("v") >= 0}, "t")
    except ConstraintViolation as exc:
        assert "'v': 1" in str(exc)
    else:
        raise AssertionError("expected a violation")


def test_store_refuses_rows_breaking_rules(spark):
    import uuid

    import pytest

    from depotline.plans.writes import TableStore
    from depotline.session import shared_folder

    store = TableStore(spark, f"{shared_folder(spark)}/test-rules-{uuid.uuid4().hex}", fresh=True)
    df = spark.createDataFrame([(1,), (-1,)], "v int")
    assert store.write("ok", df, rules={"v": F.col("v") >= -1}).count() == 2
    with pytest.raises(ConstraintViolation, match="bad: v .*'v': 1"):
        store.write("bad", df, rules={"not_null:v": F.col("v").isNotNull(), "v": F.col("v") >= 0})
    assert store.read("bad") is None
