"""The courier service's paged API as a Spark data source.

The service returns records sorted by a field, ``limit`` at a time from an
``offset``, and gives no total. The driver finds the end with doubling probes
and a binary search (a few requests), then hands each task a range of pages;
tasks fetch their pages in parallel. The option ``start`` is the offset to begin
at, such as one saved by an earlier run; nothing before it is requested. Records
that shift between pages while the feed changes are absorbed by the staging upsert.

Where a service limits a request to its first records, :func:`fetch_slices` loads
a span of time in slices instead, splitting those that come back full.

Pages are fetched over HTTP by default. The ``fetcher`` option names another
function as ``module:function``, called as ``fetch(options, params)`` and
returning a list of dicts; it must be importable on the executors.
"""

from __future__ import annotations

import importlib
import json
import urllib.parse
import urllib.request
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from depotline.session import ship_package

# Page size of the courier service.
PAGE_SIZE = 50


def http_fetch(options: dict, params: dict) -> list[dict]:
    """GET ``<url>?<params>`` with the headers given as a JSON object."""
    query = urllib.parse.urlencode(params)
    req = urllib.request.Request(f"{options['url']}?{query}", headers=json.loads(options.get("headers", "{}")))
    with urllib.request.urlopen(req, timeout=float(options.get("timeout", "60"))) as resp:
        return json.loads(resp.read().decode("utf-8"), parse_float=Decimal)


def _fetcher(options: dict):
    spec = options.get("fetcher")
    if not spec:
        return http_fetch
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def _params(options: dict, offset: int, limit: int) -> dict:
    params = {"sort_field": options.get("sort_field", "_id"), "sort_direction": options.get("sort_direction", "asc"),
              "limit": limit, "offset": offset}
    for key in ("from", "to"):
        if key in options:
            params[key] = options[key]
    return params


def _decimal(value):
    if value is None or isinstance(value, Decimal):
        return value
    return Decimal(str(value))


class PageRange(InputPartition):
    """Records from offset ``first`` up to ``last``, exclusive."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = options
        self.limit = int(options.get("limit", PAGE_SIZE))

    def _page(self, offset: int, limit: int) -> list[dict]:
        return _fetcher(self.options)(self.options, _params(self.options, offset, limit))

    def _page_count(self, start: int, size: int) -> int:
        """Pages of ``size`` records from ``start`` up to the first empty one, found in O(log n) requests."""
        hi = 1
        while self._page(start + hi * size, self.limit):
            hi *= 2
        lo = hi // 2  # page lo holds records, page hi doesn't
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if self._page(start + mid * size, self.limit):
                lo = mid
            else:
                hi = mid
        return hi

    def partitions(self):
        # A service may return fewer records at a time than it is asked for.
        start = int(self.options.get("start", "0"))
        size = len(self._page(start, self.limit))
        if not size:
            return [PageRange(start, start)]
        end, step = start + self._page_count(start, size) * size, int(self.options.get("pages_per_task", "20")) * size
        return [PageRange(at, min(at + step, end)) for at in range(start, end, step)]

    def read(self, partition: PageRange):
        fields = [(f.name, f.dataType.typeName() == "decimal") for f in self.schema.fields]
        at = partition.first
        while at < partition.last:
            records = self._page(at, min(self.limit, partition.last - at))
            if not records:
                break
            for rec in records:
                yield tuple(_decimal(rec.get(n)) if dec else rec.get(n) for n, dec in fields)
            at += len(records)


class PagedApiSource(DataSource):
    """``spark.read.format("courier_api").schema(ddl).option("url", ...)``"""

    @classmethod
    def name(cls) -> str:
        return "courier_api"

    def schema(self):
        return self.options.get("schema", "_id string, name string")

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedApiReader(schema, self.options)


def register(spark) -> None:
    ship_package(spark)
    spark.dataSource.register(PagedApiSource)


def _ask_slices(options: dict, shape: StructType):
    """The records of each slice, or ``full`` and no records if it must be split.
    A slice without records gives one row without a ``record``."""
    fetch, limit, schema = _fetcher(options), int(options.get("limit", PAGE_SIZE)), to_arrow_schema(shape)

    def page(start, end, offset: int) -> list[dict]:
        times = {"from": start.isoformat(sep=" "), "to": end.isoformat(sep=" ")}
        return fetch(options, _params(options | times, offset, limit))

    def run(batches):
        for batch in batches:
            for start, end in zip(*(c.to_pylist() for c in batch.select(["slice_from", "slice_to"]).columns)):
                records, more = [], page(start, end, 0)
                full = len(more) == limit
                split = full and (end - start).total_seconds() > 1
                while more and not split:
                    records += more
                    more = page(start, end, len(records)) if full else []
                rows = [{"slice_from": start, "slice_to": end, "full": split, "record": r} for r in records or [None]]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def fetch_slices(spark, options: dict, record: str, start: str, end: str, folder: str) -> DataFrame:
    """Load the records of ``[start, end)`` slice by slice, all slices of a round in parallel.

    A slice that fills a request is halved, at a whole second, and both parts
    are asked anew; one of a single second is read to its end. Rounds are
    written under ``folder``, so a lost task costs its own slices. Returns
    ``slice_from``, ``slice_to`` and the struct ``record``, null for an empty slice.
    """
    ship_package(spark)
    shape = _parse_datatype_string(f"slice_from timestamp_ntz, slice_to timestamp_ntz, full boolean, record struct<{record}>")
    moment = lambda text: F.lit(text).cast("timestamp_ntz")
    slices, rounds = spark.range(1).select(moment(start).alias("slice_from"), moment(end).alias("slice_to")), 0
    while not slices.isEmpty():
        cores = spark.sparkContext.defaultParallelism
        # Neighbouring slices are asked by one task, so a service can answer them from the same pages.
        near = slices.repartitionByRange(cores, "slice_from").sortWithinPartitions("slice_from")
        near.mapInArrow(_ask_slices(options, shape), shape).write.parquet(f"{folder}/{rounds}")
        full = spark.read.parquet(f"{folder}/{rounds}").where("full")
        half = F.expr("slice_from + make_dt_interval(0, 0, 0, timestampdiff(SECOND, slice_from, slice_to) div 2)")
        slices = full.select(F.inline(F.array(F.struct("slice_from", half.alias("slice_to")),
                                              F.struct(half.alias("slice_from"), "slice_to"))))
        rounds += 1
    return spark.read.parquet(*[f"{folder}/{k}" for k in range(rounds)]).where("not full").drop("full")
