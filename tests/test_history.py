"""Type-2 history: intervals, replays, batch splits and compaction."""

import datetime as dt
import random

import pytest
from helpers import rows_of, ts

from depotline.operators.history import compact_history, history_from_records, scd2_merge
from depotline.operators.keys import surrogate_key

SCHEMA = "courier_id string, courier_name string, active_from timestamp_ntz"
END = ts("2099-12-31 00:00:00")
T1, T2, T3 = ts("2023-01-01 00:00:00"), ts("2023-01-16 00:00:00"), ts("2023-02-01 00:00:00")


def test_every_record_opens_a_version(spark):
    recs = spark.createDataFrame([("c", "Ann", T1), ("c", "Ann", T2), ("c", "Anna", T3), ("c", "Anna", T3)], SCHEMA)
    assert rows_of(history_from_records(recs, "courier_id")) == [
        ("c", "Ann", T1, T2), ("c", "Ann", T2, T3), ("c", "Anna", T3, END)]


def test_compaction_opens_only_on_change(spark):
    recs = spark.createDataFrame([("c", "Ann", T1), ("c", "Ann", T2), ("c", "Anna", T3)], SCHEMA)
    assert rows_of(compact_history(history_from_records(recs, "courier_id"), "courier_id", "courier_name")) == [
        ("c", "Ann", T1, T3), ("c", "Anna", T3, END)]


def test_split_and_replay(spark):
    recs = [("c", "Ann", T1), ("d", "Dan", T2), ("c", "Anna", T3), ("c", "Ann", T2)]
    whole = rows_of(history_from_records(spark.createDataFrame(recs, SCHEMA), "courier_id"))
    first = history_from_records(spark.createDataFrame(recs[:1], SCHEMA), "courier_id")
    batch = spark.createDataFrame(recs[1:], SCHEMA)
    merged = scd2_merge(first, batch, "courier_id")
    assert rows_of(merged) == whole
    assert rows_of(scd2_merge(merged, batch, "courier_id")) == whole


@pytest.mark.parametrize("seed", range(2))
def test_batches_in_any_order_equal_one_load(spark, seed):
    pick = random.Random(seed)
    recs = [(key, f"{key}{n}", T1 + dt.timedelta(hours=n)) for key, most in (("a", 30), ("b", 3), ("c", 1)) for n in range(most)]
    whole = rows_of(history_from_records(spark.createDataFrame(recs, SCHEMA), "courier_id"))
    pick.shuffle(recs)
    batches = [recs[:9], recs[5:15], recs[15:16], [], recs[12:]]
    merged = history_from_records(spark.createDataFrame(batches[0], SCHEMA), "courier_id")
    for batch in batches[1:]:
        merged = scd2_merge(merged, spark.createDataFrame(batch * 2, SCHEMA), "courier_id").checkpoint()
    assert rows_of(merged) == whole


def test_surrogate_key_depends_only_on_version(spark):
    a = spark.createDataFrame([("c", "x", T1), ("d", "y", T2)], SCHEMA)
    b = spark.createDataFrame([("d", "other", T2), ("c", "z", T1), ("e", "w", T3)], SCHEMA)
    ka = dict(((r[0], r[1]), r[2]) for r in a.select("courier_id", "active_from",
                                                     surrogate_key(a, "courier_id", "active_from")).collect())
    kb = dict(((r[0], r[1]), r[2]) for r in b.select("courier_id", "active_from",
                                                     surrogate_key(b, "courier_id", "active_from")).collect())
    assert ka[("c", T1)] == kb[("c", T1)] and ka[("d", T2)] == kb[("d", T2)]
    assert len(set(kb.values())) == 3
