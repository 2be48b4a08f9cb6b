"""Three policies for a missing parent, and retrying once it arrives."""

from helpers import rows_of

from depotline.operators.resolve import (Lookup, flag_references, is_resolved, resolve_all_or_nothing,
                                         resolve_until_gap)


def _rows(spark):
    child = spark.createDataFrame([(1, "p1", "x1"), (2, "p2", "x2"), (3, "p3", "x1")], "id int, parent string, product string")
    return child


def test_until_gap_stops_at_first_missing(spark):
    parents = spark.createDataFrame([("p1",), ("p3",)], "key string")
    flagged = flag_references(_rows(spark), [Lookup("parent", "parent", parents, "key")])
    loaded, held = resolve_until_gap(flagged, ["id"])
    assert [r["id"] for r in loaded.collect()] == [1]
    assert sorted(r["id"] for r in held.collect()) == [2, 3]
    parents = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "key string")
    loaded, held = resolve_until_gap(flag_references(_rows(spark), [Lookup("parent", "parent", parents, "key")]),
                                     ["id"])
    assert loaded.count() == 3 and held.count() == 0


def test_skip_policy_keeps_others(spark):
    parents = spark.createDataFrame([("p1",), ("p3",)], "key string")
    flagged = flag_references(_rows(spark), [Lookup("parent", "parent", parents, "key")])
    assert sorted(r["id"] for r in flagged.where(is_resolved()).collect()) == [1, 3]
    assert [tuple(r["_missing"]) for r in flagged.where(~is_resolved()).collect()] == [("parent",)]


def test_all_or_nothing_holds_whole_group(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "zz")], "event int, product string")
    products = spark.createDataFrame([("a",), ("b",)], "key string")
    flagged = resolve_all_or_nothing(flag_references(lines, [Lookup("product", "product", products, "key")]),
                                     "event")
    assert rows_of(flagged.where("_group_resolved").select("event", "product")) == [(1, "a"), (1, "b")]
    assert rows_of(flagged.where("not _group_resolved").select("event", "product")) == [(2, "a"), (2, "zz")]


def test_null_reference_is_missing(spark):
    child = spark.createDataFrame([(1, None)], "id int, parent string")
    parents = spark.createDataFrame([("p1",)], "key string")
    flagged = flag_references(child, [Lookup("parent", "parent", parents, "key")])
    assert flagged.where(is_resolved()).count() == 0
