"""Keyed merges: worked examples, replays and batch splits."""

import pytest
from helpers import rows_of, ts
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotline.operators.merge import (DuplicateKeyError, append_rows, insert_if_absent, merge_groups, pick_per_key, upsert,
                                       upsert_columns, upsert_with)

SCHEMA = "k string, v int, t timestamp_ntz"


@pytest.fixture(scope="module")
def frames(spark):
    target = spark.createDataFrame([("a", 1, ts("2023-01-01 00:00:00"))], SCHEMA)
    batch = spark.createDataFrame([("a", 2, ts("2023-01-02 00:00:00")), ("b", 3, ts("2023-01-03 00:00:00")),
                                   ("b", 4, ts("2023-01-04 00:00:00"))], SCHEMA)
    return target, batch


def test_append_refuses_known_key(frames):
    target, batch = frames
    with pytest.raises(DuplicateKeyError):
        append_rows(target, batch, ["k"])


def test_append_refuses_key_repeated_in_batch(spark, frames):
    target, _ = frames
    batch = spark.createDataFrame([("c", 1, None), ("c", 2, None)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        append_rows(target, batch, ["k"])


def test_insert_if_absent(frames):
    target, batch = frames
    out = rows_of(insert_if_absent(target, batch, ["k"], ["t"]))
    assert out == [("a", 1, ts("2023-01-01 00:00:00")), ("b", 3, ts("2023-01-03 00:00:00"))]


def test_upsert_last_row_wins(frames):
    target, batch = frames
    out = rows_of(upsert(target, batch, ["k"], ["t"]))
    assert out == [("a", 2, ts("2023-01-02 00:00:00")), ("b", 4, ts("2023-01-04 00:00:00"))]


def test_upsert_columns_keeps_first_values(frames):
    target, batch = frames
    out = rows_of(upsert_columns(target, batch, ["k"], ["v"], ["t"]))
    assert out == [("a", 2, ts("2023-01-01 00:00:00")), ("b", 4, ts("2023-01-03 00:00:00"))]


def test_upsert_columns_null_overwrites(spark, frames):
    target, _ = frames
    batch = spark.createDataFrame([("a", None, ts("2023-01-05 00:00:00"))], SCHEMA)
    assert rows_of(upsert_columns(target, batch, ["k"], ["v"], ["t"])) == [("a", None, ts("2023-01-01 00:00:00"))]


def test_null_key_parts_match_nothing(spark):
    schema = "a string, b string, v int"
    target = spark.createDataFrame([("x", None, 1), ("x", "y", 1)], schema)
    batch = spark.createDataFrame([("x", None, 2), ("x", "y", 2)], schema)
    out = rows_of(upsert(target, batch, ["a", "b"], ["v"], null_keys_match=False))
    assert out == sorted([("x", None, 1), ("x", None, 2), ("x", "y", 2)], key=repr)


def test_mart_merge_keeps_vanished_groups(spark):
    schema = "k string, total int"
    target = spark.createDataFrame([("a", 1), ("b", 1)], schema)
    batch = spark.createDataFrame([("a", 5), ("c", 7)], schema)
    assert rows_of(merge_groups(target, batch, ["k"])) == [("a", 5), ("b", 1), ("c", 7)]


def test_replay_changes_nothing(frames):
    target, batch = frames
    once = upsert(target, batch, ["k"], ["t"])
    assert rows_of(upsert(once, batch, ["k"], ["t"])) == rows_of(once)
    once = insert_if_absent(target, batch, ["k"], ["t"])
    assert rows_of(insert_if_absent(once, batch, ["k"], ["t"])) == rows_of(once)


rows_strategy = st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 9)), min_size=1, max_size=12,
                         unique_by=lambda r: r[1])


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, cut=st.integers(0, 12))
def test_ordered_batches_equal_one_batch(spark, rows, cut):
    """Rows are (key, arrival); merging two consecutive batches equals one merge."""
    schema = "k string, v int, t int"
    data = [(k, t * 10, t) for k, t in sorted(rows, key=lambda r: r[1])]
    empty = spark.createDataFrame([], schema)
    first = spark.createDataFrame(data[:cut], schema)
    second = spark.createDataFrame(data[cut:], schema)
    whole = spark.createDataFrame(data, schema)
    for merge in (lambda t, b: upsert(t, b, ["k"], ["t"]), lambda t, b: insert_if_absent(t, b, ["k"], ["t"]),
                  lambda t, b: upsert_columns(t, b, ["k"], ["v"], ["t"])):
        assert rows_of(merge(merge(empty, first), second)) == rows_of(merge(empty, whole))


def test_update_rules_per_column(spark):
    """One merge adds to a column, keeps one, replaces one and derives one from another column."""
    shape = "k string, total int, first string, last string, note string"
    table = spark.createDataFrame([("a", 1, "x", "x", "old"), ("b", 2, "y", "y", None)], shape)
    batch = spark.createDataFrame([("a", 10, "z", "z", None), ("c", 5, "w", "w", "new")], shape)
    merged = upsert_with(table, batch, "k", {
        "total": lambda old, new: old.total + new.total, "first": lambda old, new: old.first,
        "note": lambda old, new: F.concat(old.note, new.last)})
    assert rows_of(merged) == rows_of(spark.createDataFrame(
        [("a", 11, "x", "z", "oldz"), ("b", 2, "y", "y", None), ("c", 5, "w", "w", "new")], shape))
    assert merged.schema["total"].dataType == table.schema["total"].dataType


def test_rows_equal_in_their_order_are_picked_alike(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "c")]
    for some in (rows, rows[::-1]):
        df = spark.createDataFrame(some, "k int, at int, v string").coalesce(1)
        assert [tuple(r) for last in (True, False) for r in pick_per_key(df, "k", "at", last).collect()] == [(1, 5, "b"), (1, 4, "c")]
