"""Writing warehouse tables and load cursors.

A :class:`TableStore` keeps each table as numbered Parquet folders
``<root>/<table>/v=<n>-<attempt>`` written with the ordinary writer, and a
small commit log ``<root>/_commits`` that names the current folder of each
table and the current value of each load cursor. A table write becomes
visible only when its commit row is appended, after the data and its checks;
a cursor is committed after the data it covers. Every attempt writes a folder
of its own, so nothing is ever overwritten or deleted: a run that stops part
way leaves an unreferenced folder behind, and the next attempt simply writes
another. Merges read the current folder and write the next one, so a table is
never rewritten while it is being read.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotline.operators.merge import pick_per_key, upsert, with_keys
from depotline.operators.quality import counting_broken, refuse_broken
from depotline.session import computed_once, run_folder, write_table

_COMMIT_SCHEMA = "kind string, name string, version bigint, value string, committed_at timestamp_ntz"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` says the root was just created, so there is no log to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict[tuple[str, str], tuple[int, str | None]] | None = {} if fresh else None
        self._schemas: dict[str, StructType] = {}
        self._buffer: list | None = None
        self._lock = threading.RLock()

    def as_it_is(self) -> TableStore:
        """This store for reading, which later commits leave as it is now."""
        then = TableStore(self.spark, self.root, fresh=True)
        with self._lock:
            then._state, then._schemas = dict(self._load()), self._schemas
        return then

    # commit log -------------------------------------------------------------
    def _load(self) -> dict:
        with self._lock:
            return self._load_locked()

    def _load_locked(self) -> dict:
        if self._state is None:
            self._state = {}
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
                latest = log.groupBy("kind", "name").agg(
                    F.max_by(F.struct("version", "value"), F.struct("version", "committed_at")).alias("c"))
                for r in latest.collect():
                    self._state[(r["kind"], r["name"])] = (r["c"]["version"], r["c"]["value"])
            except Exception as exc:  # a store that has never committed has no log yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
        return self._state

    def _commit(self, rows: list[tuple[str, str, int, str | None]]) -> None:
        with self._lock:
            state = self._load()
            for k, n, v, val in rows:
                state[(k, n)] = (v, val)
            if self._buffer is not None:
                self._buffer.extend(rows)
                return
        self._write_commits(rows)

    def _write_commits(self, rows) -> None:
        if not rows:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        kinds, names, versions, values = zip(*rows)
        # An Arrow table reaches Spark without a Python worker.
        table = pa.table([pa.array(kinds), pa.array(names), pa.array(versions, pa.int64()), pa.array(values, pa.string()),
                          pa.array([now] * len(rows), pa.timestamp("us"))], ["kind", "name", "version", "value", "committed_at"])
        df = self.spark.createDataFrame(table, _COMMIT_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    @contextmanager
    def step(self):
        """Group the commits of several loads into one durable commit at the
        end of the step. Inside the step every load already sees the others'
        results; a stop before the end leaves the store as it was before the
        step, and the step is simply run again."""
        if self._buffer is not None:
            yield self
            return
        self._buffer = []
        try:
            yield self
            rows, self._buffer = self._buffer, None
            self._write_commits(rows)
        except BaseException:
            self._buffer = None
            self._state = None
            raise

    # tables -------------------------------------------------------------------
    def version(self, table: str) -> int:
        return self._load().get(("table", table), (0, None))[0]

    def _open(self, table: str, paths) -> DataFrame:
        """Folders of a table. Its columns are looked up in the files once, not
        at every read, which would start a job each time."""
        schema = self._schemas.get(table)
        if schema is None:
            df = self.spark.read.parquet(*paths)
            self._schemas[table] = df.schema
            return df
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, table: str) -> DataFrame | None:
        """The current version of a table, or None if it was never written."""
        state = self._load().get(("table", table))
        if state is None:
            return None
        version, path = state
        if path == "batches":
            return self.read_batches(table)
        if path == "parts":
            return self._open(table, sorted(self._parts(table).values()))
        return self._open(table, [path])

    def _parts(self, table: str) -> dict[str, str]:
        prefix = f"{table}@"
        with self._lock:
            return {n[len(prefix):]: p for (k, n), (_, p) in self._load().items()
                    if k == "part" and n.startswith(prefix) and p is not None}

    def _parts_with(self, table: str, keys: DataFrame) -> DataFrame:
        """Those of the keys that a part holds, and its name; only the key columns are read."""
        part = F.regexp_extract("_metadata.file_path", "_part=([^/]+)", 1)
        held = self._open(table, sorted(self._parts(table).values())).select(*keys.columns, part.alias("part"))
        return with_keys(held, keys)

    def read_with(self, table: str, keys: DataFrame) -> DataFrame:
        """The rows that have one of the keys; of a table kept in parts, only
        the parts that hold one are read whole."""
        parts, rows = self._parts(table), self.read(table)
        if parts:
            held = sorted(r[0] for r in self._parts_with(table, keys).select("part").distinct().collect())
            rows = self._open(table, [parts[p] for p in held]) if held else rows.limit(0)
        return with_keys(rows, keys)

    def merge_parts(self, table: str, batch: DataFrame, keys, part, order, cursors: dict | None = None,
                    replaced: DataFrame | None = None, combine: Callable[[DataFrame], DataFrame] | None = None,
                    unique: bool = False) -> None:
        """Upsert ``batch`` into a table kept in parts (such as months).

        ``part`` is a Column giving a row's part. Only the parts that the batch
        falls into, or that already hold one of its keys, are rewritten, so a
        row whose part changes moves there. The last row per key by ``order``
        wins, unless ``combine`` makes one row per key of the stored and the new
        ones. ``replaced`` lists keys whose stored rows go first, whether the
        batch brings new ones or not; it must cover the batch's keys. ``unique``
        says the batch holds each key once, so it need not be grouped. The batch
        is computed once. Keys are never null.
        """
        name = F.coalesce(part.cast("string"), F.lit("__null__"))
        current, touched = self._parts(table), []

        def one_per_key(rows: DataFrame) -> DataFrame:
            return combine(rows) if combine else pick_per_key(rows, keys, order)

        merged = batch if unique else one_per_key(batch)
        if current:
            folder = self._folder(table, "merged", self.version(table) + 1)
            write_table(merged, folder)
            batch = self.spark.read.schema(merged.schema).parquet(folder)
            held = computed_once(self._parts_with(table, batch.select(*keys) if replaced is None else replaced), "held-keys")
            into = batch.select(name.alias("part")).unionByName(held.select("part"))
            touched = sorted(r[0] for r in into.distinct().collect())
            if not touched:
                self._commit(self._cursor_rows(cursors))
                return
            merged, old = batch, [current[p] for p in touched if p in current]
            if old:
                # Only rows whose key is on both sides are brought together; the others stay as they are.
                stored, both = self._open(table, old), held.select(*keys)
                merged = stored.join(both, keys, "left_anti")
                if replaced is None:
                    merged = merged.unionByName(batch.join(both, keys, "left_anti")).unionByName(
                        one_per_key(with_keys(stored, both).unionByName(with_keys(batch, both))))
                else:
                    merged = merged.unionByName(batch)
        v = self.version(table) + 1
        folder = self._folder(table, "v", v)
        write_table(merged.withColumn("_part", name), folder, "_part")
        self._schemas[table] = merged.schema
        written = {r[0] for r in self.spark.read.schema("_part string").parquet(folder).distinct().collect()}
        touched = touched or sorted(written)
        kind = "parts"
        if not written and not set(current) - set(touched):
            kind = self._folder(table, "v", v)  # no row is left: an empty table keeps the columns
            write_table(merged.limit(0), kind)
        self._commit([("table", table, v, kind)]
                     + [("part", f"{table}@{p}", v, f"{folder}/_part={p}" if p in written else None) for p in touched]
                     + self._cursor_rows(cursors))

    def _cursor_rows(self, cursors: dict | None) -> list:
        rows = []
        for workflow, value in (cursors or {}).items():
            v = self._load().get(("cursor", workflow), (0, None))[0] + 1
            rows.append(("cursor", workflow, v, None if value is None else str(value)))
        return rows

    def _folder(self, table: str, kind: str, v: int) -> str:
        return f"{self.root}/{table}/{kind}={v:06d}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, df: DataFrame, rules: dict | None = None, cursors: dict | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``table``, counting the rows that
        break ``rules`` on the way; commit the version together with ``cursors``,
        so a broken rule or a stop before the commit changes nothing."""
        v = self.version(table) + 1
        path = self._folder(table, "v", v)
        if rules:
            df, broken = counting_broken(df, rules)
        write_table(df, path)
        if rules:
            refuse_broken(broken.get, table)
        self._schemas[table] = df.schema
        self._commit([("table", table, v, path)] + self._cursor_rows(cursors))
        return self._open(table, [path])

    def merge(self, table: str, batch: DataFrame, keys, order=None, rules: dict | None = None,
              cursors: dict | None = None) -> DataFrame:
        """Upsert ``batch`` into ``table`` on ``keys``; rows the batch lacks stay."""
        current = self.read(table)
        merged = batch if current is None else upsert(current, batch, keys, order)
        return self.write(table, merged, rules, cursors)

    def append(self, table: str, batch: DataFrame, cursors=None) -> int:
        """Add ``batch`` as the next numbered batch of an append-only table.
        ``cursors`` may be a function of the written batch, called before the
        commit, so a cursor can be read from exactly the rows written."""
        v = self.version(table) + 1
        path = self._folder(table, "batch", v)
        write_table(batch, path)
        self._schemas[table] = batch.schema
        if callable(cursors):
            cursors = cursors(self._open(table, [path]))
        self._commit([("table", table, v, "batches"), ("batch", f"{table}#{v:06d}", v, path)]
                     + self._cursor_rows(cursors))
        return v

    def read_batches(self, table: str, after: int = 0) -> DataFrame | None:
        """Committed batches of an append-only table numbered above ``after``."""
        last = self.version(table)
        prefix = f"{table}#"
        with self._lock:
            paths = [p for (k, n), (v, p) in self._load().items()
                     if k == "batch" and n.startswith(prefix) and after < v <= last]
        if not paths:
            return None
        return self._open(table, sorted(paths))

    # cursors -----------------------------------------------------------------
    def cursor(self, workflow: str, default: str | None = None) -> str | None:
        value = self._load().get(("cursor", workflow), (0, None))[1]
        return default if value is None else value

    def save_cursor(self, workflow: str, value: str) -> None:
        self._commit(self._cursor_rows({workflow: value}))

    def cursors(self) -> dict[str, str]:
        return {n: val for (k, n), (_, val) in self._load().items() if k == "cursor"}


def upsert_table(spark: SparkSession, table: str, batch: DataFrame, keys, rules: dict | None = None,
                 root: str | None = None) -> DataFrame:
    """Check and upsert a computed table into a store (by default a fresh run
    folder under the shared folder) and return the stored table."""
    store = TableStore(spark, root) if root else TableStore(spark, run_folder(spark, "warehouse"), fresh=True)
    return store.merge(table, batch, keys, rules=rules)


def replace_period(spark: SparkSession, name: str, rows: DataFrame, run_date, root: str | None = None) -> DataFrame:
    """Write a run's rows as the table of its run month (``<name>_<yyyy_MM>``),
    whose new version replaces an earlier run for that month, and return them."""
    store = TableStore(spark, root) if root else TableStore(spark, run_folder(spark, name), fresh=True)
    return store.write(f"{name}_{str(run_date)[:7].replace('-', '_')}", rows)
