"""Planning of the paged API reader: the end of the feed is found with a few
requests and split into page ranges that cover every record once."""

import helpers
import pytest
from helpers import ts
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotline.sources import api
from depotline.sources.api import PagedApiReader

SCHEMA = StructType([StructField("_id", StringType()), StructField("name", StringType())])


@pytest.mark.parametrize("size", [0, 1, 49, 50, 51, 1000, 1234])
def test_ranges_cover_feed(size):
    reader = PagedApiReader(SCHEMA, {"fetcher": "helpers:fake_pages", "size": str(size), "pages_per_task": "3"})
    ids = [row[0] for part in reader.partitions() for row in reader.read(part)]
    assert ids == [f"id{i:05d}" for i in range(size)]


@pytest.mark.parametrize("size", [0, 29, 30, 31, 1000])
def test_short_pages_are_not_the_end(size):
    import helpers
    helpers.short_pages = lambda o, params: helpers.fake_pages(o, {**params, "limit": min(30, params["limit"])})
    reader = PagedApiReader(SCHEMA, {"fetcher": "helpers:short_pages", "size": str(size), "pages_per_task": "3"})
    ids = [row[0] for part in reader.partitions() for row in reader.read(part)]
    assert ids == [f"id{i:05d}" for i in range(size)]


def test_few_requests():
    calls = []

    def counting(options, params):
        from helpers import fake_pages
        calls.append(params["offset"])
        return fake_pages(options, params)

    import helpers
    helpers.counting_pages = counting
    reader = PagedApiReader(SCHEMA, {"fetcher": "helpers:counting_pages", "size": "100000"})
    reader.partitions()
    assert len(calls) < 30


def test_start_skips_what_an_earlier_run_read(monkeypatch):
    asked = []

    def recorded(options, params):
        asked.append(params["offset"])
        return helpers.fake_pages(options, params)

    monkeypatch.setattr(helpers, "recorded_pages", recorded, raising=False)
    for start in (120, 170):
        reader = PagedApiReader(SCHEMA, {"fetcher": "helpers:recorded_pages", "size": "170", "start": str(start)})
        ids = [row[0] for part in reader.partitions() for row in reader.read(part)]
        assert ids == [f"id{i:05d}" for i in range(start, 170)]
    assert min(asked) == 120


def test_full_slices_are_split(spark, tmp_path):
    spark.sparkContext.addPyFile(helpers.__file__)
    options = {"url": "x", "fetcher": "helpers:fake_seconds", "limit": "50"}
    found = api.fetch_slices(spark, options, "_id string", "2024-01-01 00:00:00", "2024-01-01 00:16:00", str(tmp_path))
    got = sorted(map(tuple, found.groupBy("slice_from", "slice_to").agg(F.count("record").alias("n")).collect()))
    assert got[0][0] == ts("2024-01-01 00:00:00") and got[-1][1] == ts("2024-01-01 00:16:00")
    assert all(a[1] == b[0] for a, b in zip(got, got[1:]))
    # One second holds 120 records, every tenth second one.
    assert [n for a, b, n in got if (b - a).total_seconds() == 1 and n > 50] == [120] and sum(n for *_, n in got) == 96 + 120
