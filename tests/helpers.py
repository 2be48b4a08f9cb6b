"""Helpers shared by the tests: building small DataFrames and comparing rows."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return Decimal(text)


def normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(df):
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(normal(v) for v in r) for r in cur.fetchall()), key=repr)


def fake_pages(options, params):
    """Pages of a made-up feed of ``options['size']`` records, for tests."""
    size = int(options["size"])
    start = params["offset"]
    return [{"_id": f"id{i:05d}", "name": f"n{i}"} for i in range(start, min(start + params["limit"], size))]


def fake_seconds(options, params):
    """Records of a made-up service: one in every tenth second, and 120 more in second 433."""
    begin = dt.datetime(2024, 1, 1)
    times = sorted([*range(0, 960, 10), *[433] * 120])
    found = [{"_id": f"{k}"} for k, t in enumerate(times) if params["from"] <= str(begin + dt.timedelta(seconds=t)) < params["to"]]
    return found[params["offset"]: params["offset"] + params["limit"]]
