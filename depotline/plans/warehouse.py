"""The warehouse loaded run after run from the sources, resumable after a stop.

A :class:`Warehouse` keeps every table in a :class:`TableStore`. Each run
reads only what arrived since the cursors of the previous run:

* Staging first appends the records that a source's append-only log lacks,
  however late they became visible, then merges the unmerged log batches into
  the staging tables. A stop between the two steps is repaired by the next
  run, which merges the batches left over.
* Dimensions and facts read the log batches past their own cursors, together
  with the rows they held back last time (late parents), and write their
  table, what they hold back, and their cursor in one commit.
* The courier ledger follows from sums per courier-month, which change only by
  the orders that a run touches; the settlement is recomputed from the facts.
  Both are merged on their grain.

Every step is a merge keyed by business keys, so replaying a step after a
failure gives the same tables.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.times import micros_text
from depotline.operators.merge import DuplicateKeyError, with_keys
from depotline.operators.resolve import resolve_until_gap
from depotline.plans import dimensions as dims
from depotline.plans import arrivals, facts, marts, staging
from depotline.plans.writes import TableStore
from depotline.session import computed_once
from depotline.sources.tables import RawSources, ts_literal

STAGING_TABLES = ["bonussystem_ranks", "bonussystem_users", "bonussystem_events", "ordersystem_users",
                  "ordersystem_restaurants", "ordersystem_orders", "deliverysystem_couriers",
                  "deliverysystem_restaurants", "deliverysystem_deliveries"]
SNOWFLAKE_TABLES = ["dm_users", "dm_restaurants", "dm_couriers", "dm_timestamps", "dm_products", "dm_orders",
                    "fct_product_sales", "fct_deliveries"]
DELIVERY_LOG = "deliverysystem_deliveries_records"
MART_TABLES = ["dm_courier_ledger", "dm_settlement_report"]

# Order-system collections: source table, staging table, payload fields.
_COLLECTIONS = [
    ("order_users", "ordersystem_users", staging.USER_FIELDS),
    ("order_restaurants", "ordersystem_restaurants", staging.RESTAURANT_FIELDS),
    ("order_docs", "ordersystem_orders", staging.ORDER_FIELDS),
]
# Courier-service feeds: source table, staging table, id and payload columns.
_FEEDS = [
    ("courier_feed", "deliverysystem_couriers", "courier_id", "courier_json"),
    ("restaurant_feed", "deliverysystem_restaurants", "restaurant_id", "restaurant_json"),
]


def run_together(*loads) -> list:
    """Run independent loads at once: each submits its own Spark jobs, so
    small loads overlap instead of queueing one after another."""
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        return [f.result() for f in [pool.submit(load) for load in loads]]


def _later(previous: str | None, new) -> str | None:
    """Cursor values never move backwards; an empty batch keeps the old one."""
    if new is None:
        return previous
    new = str(new)
    return new if previous is None or new > previous else previous


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.store = TableStore(spark, root, fresh)
        self._reloaded: DataFrame | None = None  # ids of the deliveries that the last load replaced

    # --- staging -------------------------------------------------------------
    def _log_new(self, log: str, source: DataFrame, key: str, time: str, merge, run_at=None, whole: bool = True) -> None:
        """Append the records of a source that its log lacks, number them in
        the ledger of arrivals and meanwhile ``merge`` them into staging; all is
        committed at once, with the source's daily row counts. ``whole`` says
        the source is complete, so days whose count hasn't changed have nothing
        new, and days not counted before are new. A log may hold copies of a
        record that arrived together; the ledger and what is merged do not."""
        st = self.store
        counts = arrivals.day_counts(source, time)
        known = json.loads(st.cursor(f"days_{log}", "{}")) if whole else {}
        changed = {day for day, n in counts.items() if known.get(day) != n}
        if not changed and st.version(log):
            merge()
            return
        ledger = f"{log}_arrivals"
        stored = st.read(ledger)
        grown = set() if stored is None else {day for day in changed if not known or day in known}
        batch = source.where(arrivals.within_days(time, changed - grown, counts))
        if grown:
            late = source.where(arrivals.within_days(time, grown, counts))
            batch = batch.unionByName(arrivals.unseen(
                late, stored.where(arrivals.within_days("record_ts", grown, counts)), key, time))
        at = F.localtimestamp() if run_at is None else ts_literal(run_at)
        with st.step():
            # After a part of the source, the next whole load compares every day with the ledger.
            run = st.append(log, batch, {f"days_{log}": json.dumps(counts if whole else {})})
            written = st.read_batches(log, after=run - 1)
            run_together(lambda: st.append(ledger, arrivals.numbered(written, key, time, run, at)), merge)

    def arrivals(self) -> DataFrame:
        """Every staged record of the time-stamped sources, in order of arrival:
        ``source``, ``record_id``, ``record_ts``, ``run_at``, ``arrival_no``."""
        logs = [(source, f"{table}_versions") for source, table, _ in _COLLECTIONS]
        logs += [(source, f"{table}_records") for source, table, _, _ in _FEEDS] + [("delivery_feed", DELIVERY_LOG)]
        ledgers = [(source, self.store.read(f"{log}_arrivals")) for source, log in logs]
        return reduce(DataFrame.unionByName, [rows.withColumn("source", F.lit(source)) for source, rows in ledgers if rows is not None])

    def _unmerged(self, log: str, marker: str):
        done = int(self.store.cursor(marker, "0"))
        last = self.store.version(log)
        if last <= done:
            return None, last
        return self.store.read_batches(log, after=done), last

    def stage_ranks(self, raw: RawSources) -> None:
        st = self.store
        st.write("bonussystem_ranks", staging.stage_ranks(raw.table("bonus_ranks"), st.read("bonussystem_ranks")).rows)

    def stage_bonus_users(self, raw: RawSources) -> None:
        st = self.store
        st.write("bonussystem_users",
                 staging.stage_bonus_users(raw.table("bonus_users"), st.read("bonussystem_users")).rows)

    def stage_events(self, raw: RawSources) -> None:
        """Append events past the id cursor, and events that became visible
        since the last run although their id is lower (committed late)."""
        st = self.store
        last_id = int(st.cursor("stg_bonus_events", "-1"))
        seen_ts = st.cursor("stg_bonus_events_ts")
        outbox = raw.table("bonus_outbox").select(*staging.EVENT_COLUMNS)
        cond = F.col("id") > F.lit(last_id)
        if seen_ts is not None:
            cond = cond | (F.col("event_ts") > ts_literal(seen_ts))
        batch = outbox.where(cond)
        staged = st.read("bonussystem_events")
        if staged is not None:
            # The staged side is read for the batch's id range only, which the
            # Parquet statistics narrow to a few row groups.
            lo, hi = batch.agg(F.min("id"), F.max("id")).collect()[0]
            if lo is not None:
                scope = staged.select("id").where(F.col("id").between(lo, hi))
                if batch.join(scope, "id", "left_semi").limit(1).count():
                    raise DuplicateKeyError("outbox events already staged")

        def cursors(written: DataFrame) -> dict:
            got = written.agg(F.max("id").alias("id"), micros_text(F.max("event_ts")).alias("ts")).collect()[0]
            new_id = got["id"]
            return {"stg_bonus_events": str(last_id if new_id is None else max(last_id, new_id)),
                    "stg_bonus_events_ts": _later(seen_ts, got["ts"])}

        st.append("bonussystem_events", batch, cursors)

    def stage_collection(self, raw: RawSources, source: str, table: str, fields: list[str]) -> None:
        self.stage_document_batch(raw.table(source), table, fields, raw.as_of, whole=True)

    def stage_document_batch(self, batch: DataFrame, table: str, fields: list[str], run_at=None, whole: bool = False) -> None:
        """Log the new versions among some documents and merge the unmerged log batches."""
        def merge() -> None:
            versions, last = self._unmerged(f"{table}_versions", f"merged_{table}")
            if versions is not None:
                cursors = {f"merged_{table}": str(last)}
                if table == "ordersystem_orders":
                    # Kept by the month of the first version: a batch rewrites only the months it touches.
                    self.store.merge_parts(table, staging.stage_documents(versions, fields).rows, ["object_id"],
                                           F.date_format("update_ts", "yyyy-MM"), None, cursors, combine=staging.merged_envelopes,
                                           unique=True)
                else:
                    self.store.write(table, staging.stage_documents(versions, fields, self.store.read(table)).rows, cursors=cursors)

        self._log_new(f"{table}_versions", batch, "_id", "update_ts", merge, run_at, whole)

    def stage_feed(self, raw: RawSources, source: str, table: str, id_name: str, json_name: str) -> None:
        self.stage_feed_batch(raw.table(source), table, id_name, json_name, raw.as_of, whole=True)

    def stage_feed_batch(self, batch: DataFrame, table: str, id_name: str, json_name: str, run_at=None, whole: bool = False) -> None:
        """Log the new ones among some fetched records and merge the unmerged log batches."""
        def merge() -> None:
            records, last = self._unmerged(f"{table}_records", f"merged_{table}")
            if records is not None:
                rows = staging.stage_feed_records(records, id_name, json_name, self.store.read(table)).rows
                self.store.write(table, rows, cursors={f"merged_{table}": str(last)})

        self._log_new(f"{table}_records", batch, "_id", "fetched_at", merge, run_at, whole)

    def stage_deliveries(self, raw: RawSources) -> None:
        self.stage_delivery_batch(raw.table("delivery_feed"), raw.as_of, whole=True)

    def stage_delivery_batch(self, batch: DataFrame, run_at=None, whole: bool = False) -> None:
        """Log the new ones among some fetched deliveries and merge the unmerged log batches."""
        st, table = self.store, "deliverysystem_deliveries"

        def merge() -> None:
            records, last = self._unmerged(DELIVERY_LOG, f"merged_{table}")
            if records is not None:
                load = staging.stage_deliveries(records)
                st.append(f"{table}_quarantine", load.rejects.drop("_reject").distinct().withColumn("reason", F.lit("unreadable")))
                # Kept by order month: a batch rewrites only the months it touches.
                st.merge_parts(table, load.rows, staging.DELIVERY_KEY, F.date_format("order_ts", "yyyy-MM"),
                               ["update_ts", "delivery_json"], cursors={f"merged_{table}": str(last)}, unique=True)

        self._log_new(DELIVERY_LOG, batch, "delivery_id", "fetched_at", merge, run_at, whole)

    def _time_stamped_loads(self, raw: RawSources, deliveries_only: bool = False) -> list:
        loads = []
        for source, table, fields in _COLLECTIONS:
            if not deliveries_only or source != "order_restaurants":
                loads.append(lambda a=(raw, source, table, fields): self.stage_collection(*a))
        for source, table, id_name, json_name in _FEEDS:
            loads.append(lambda a=(raw, source, table, id_name, json_name): self.stage_feed(*a))
        return [*loads, lambda: self.stage_deliveries(raw)]

    def stage_time_stamped(self, raw: RawSources) -> None:
        """Stage the order system's collections and the courier service's feeds."""
        with self.store.step():
            run_together(*self._time_stamped_loads(raw))

    def stage(self, raw: RawSources, deliveries_only: bool = False) -> None:
        """Run the staging loads; with ``deliveries_only`` just those the
        delivery facts depend on."""
        loads = self._time_stamped_loads(raw, deliveries_only)
        if not deliveries_only:
            loads += [lambda: self.stage_ranks(raw), lambda: self.stage_bonus_users(raw),
                      lambda: self.stage_events(raw)]
        with self.store.step():
            run_together(*loads)

    # --- dimensions and facts ------------------------------------------------------
    def _new(self, log: str, workflow: str):
        """Log batches past a workflow's cursor, and the batch to save next."""
        done = int(self.store.cursor(workflow, "0"))
        last = self.store.version(log)
        if last <= done:
            return None, last
        return self.store.read_batches(log, after=done), last

    def load_users(self) -> None:
        versions, last = self._new("ordersystem_users_versions", "dds_users")
        if versions is not None:
            rows = dims.dm_users(versions, self.store.read("dm_users")).rows
            self.store.write("dm_users", rows, cursors={"dds_users": str(last)})

    def load_names(self, log: str, table: str, loader) -> None:
        records, last = self._new(log, f"dds_{table}")
        if records is not None:
            rows = loader(records, self.store.read(table)).rows
            self.store.write(table, rows, cursors={f"dds_{table}": str(last)})

    def load_timestamps(self) -> None:
        st = self.store
        orders, last_o = self._new("ordersystem_orders_versions", "dds_ts_orders")
        feed, last_d = self._new(DELIVERY_LOG, "dds_ts_deliveries")
        if orders is None and feed is None:
            return
        empty_o = st.read_batches("ordersystem_orders_versions")
        empty_d = st.read_batches(DELIVERY_LOG)
        orders = orders if orders is not None else empty_o.limit(0)
        feed = feed if feed is not None else empty_d.limit(0)
        rows = dims.dm_timestamps(orders, feed, st.read("dm_timestamps"))
        st.write("dm_timestamps", rows, cursors={"dds_ts_orders": str(last_o), "dds_ts_deliveries": str(last_d)})

    def load_products(self) -> None:
        st = self.store
        versions, last = self._new("ordersystem_restaurants_versions", "dds_products")
        held = st.read("dm_products_pending")
        if versions is None and held is None:
            return
        items = dims.menu_items(versions) if versions is not None else held.limit(0)
        if held is not None:
            items = items.unionByName(held)
        load = dims.dm_products_from_items(items, st.read("dm_restaurants"), st.read("dm_products"))
        st.write("dm_products_pending", load.held)
        st.write("dm_products", load.rows, cursors={"dds_products": str(last)})

    def load_orders(self) -> None:
        """Update the orders already loaded that have new versions; place the
        others and those still waiting up to the first that doesn't resolve."""
        st = self.store
        versions, last = self._new("ordersystem_orders_versions", "dds_orders")
        waiting, loaded = st.read("orders_pending"), st.read("dm_orders")
        if versions is None and waiting is None:
            return
        updates = None
        if versions is not None:
            changed = dims.order_states(versions)
            if loaded is not None:
                changed = computed_once(changed, "changed-orders")
                known = computed_once(with_keys(loaded.select("order_key"), changed.select("order_key")), "known-orders")
                updates = changed.join(known, "order_key", "left_semi")
                changed = changed.join(known, "order_key", "left_anti")
            waiting = changed if waiting is None else dims.merge_order_states(waiting, changed)
        flagged = computed_once(dims.flag_orders(waiting, st.read("dm_users"), st.read("dm_restaurants")), "flagged-orders")
        ready, held = (rows.select(*waiting.columns) for rows in resolve_until_gap(flagged, dims.ARRIVAL_ORDER))
        rows = ready if updates is None else ready.unionByName(updates)
        with st.step():
            st.write("orders_pending", held)
            # Kept by order month; a later version of an order wins over an earlier one.
            st.merge_parts("dm_orders", dims.order_rows(rows, "last_update_ts"), ["order_key"], F.date_format("order_ts", "yyyy-MM"),
                           ["_last_update_ts"], cursors={"dds_orders": str(last)}, unique=True)

    def load_product_sales(self) -> None:
        st = self.store
        events, last = self._new("bonussystem_events", "dds_product_sales")
        held = st.read("product_sales_pending")
        if events is None and held is None:
            return
        if events is None:
            events = held
        elif held is not None:
            events = events.unionByName(held)
        orders = st.read("dm_orders")
        load = facts.fct_product_sales(events, orders, st.read("dm_products"), share=True, carry=("order_ts",))
        waiting = with_keys(events, load.pending.select(F.col("event_id").alias("id")))
        st.write("product_sales_pending", waiting)
        # Kept by the order's month: a batch rewrites only the months its orders fall in.
        rows = load.rows.withColumn("_order_month", F.date_format("_order_ts", "yyyy-MM")).drop("_order_ts")
        st.merge_parts("fct_product_sales", rows, ["order_key", "product_id"],
                       F.col("_order_month"), ["_event_id", "_position"],
                       cursors={"dds_product_sales": str(last)}, unique=True)

    def _changed_deliveries(self) -> tuple[DataFrame | None, int]:
        """Ids of the deliveries fetched since the last run and of those waiting
        whose order and courier are known by now, and the log batch that the
        next run starts after."""
        st = self.store
        records, last = self._new(DELIVERY_LOG, "dds_delivery_batches")
        held, orders = st.read("deliveries_pending"), st.read("dm_orders")
        changed = [] if records is None else [records.select("delivery_id")]
        if held is not None:
            # Most still wait, so first the orders found are looked up, then just their deliveries.
            found = with_keys(orders.select(F.col("order_key").alias("order_id")), held.select("order_id"))
            ready = with_keys(held, computed_once(found, "found-orders"))
            changed.append(ready.join(st.read("dm_couriers").select("courier_id"), "courier_id", "left_semi").select("delivery_id"))
        if not changed:
            return None, last
        ids = reduce(DataFrame.unionByName, changed).where(F.col("delivery_id").isNotNull()).distinct()
        return computed_once(ids, "changed-deliveries"), last

    def _months_of(self, orders: DataFrame) -> DataFrame:
        return marts.courier_months(*run_together(lambda: self.store.read_with("fct_deliveries", orders),
                                                  lambda: self.store.read_with("dm_orders", orders)))

    @contextmanager
    def keeping_courier_months(self):
        """Keep the sums of every courier-month in step with the loads run inside.

        Only the orders that the loads touched are read: their deliveries' sums
        are taken out as they were and put in as they are afterwards.
        """
        st, then = self.store, Warehouse(self.spark, self.store.root)
        then.store, self._reloaded = st.as_it_is(), None
        yield
        if not st.version("fct_deliveries") or not st.version("dm_orders"):
            return
        if not st.version("dm_courier_months"):
            st.write("dm_courier_months", marts.courier_months(st.read("fct_deliveries"), st.read("dm_orders")))
            return
        versions, _ = then._new("ordersystem_orders_versions", "dds_orders")
        keys = [] if self._reloaded is None else [
            st.read_with("deliverysystem_deliveries", self._reloaded).select(F.col("order_id").alias("order_key"))]
        keys += [] if versions is None else [versions.select(F.col("_id").alias("order_key"))]
        if keys:
            touched = computed_once(reduce(DataFrame.unionByName, keys).distinct(), "touched-orders")
            before, after = run_together(lambda: then._months_of(touched), lambda: self._months_of(touched))
            st.write("dm_courier_months", marts.merge_courier_months(st.read("dm_courier_months"), after, before))

    def load_deliveries(self) -> None:
        """Replace the facts of every delivery fetched since the last run, or no
        longer waiting, by what all of its staged rows give now, so that repeated
        loads equal one load: a later invalid fetch takes its fact away."""
        st = self.store
        if st.version("fct_deliveries"):
            ids, last = self._changed_deliveries()
            staged = None if ids is None else st.read_with("deliverysystem_deliveries", ids)
        else:  # the first load takes all there is, so no ids are looked up
            ids, last, staged = None, st.version(DELIVERY_LOG), st.read("deliverysystem_deliveries")
        if staged is None:
            return
        self._reloaded = ids
        load = facts.fct_deliveries(staged, st.read("dm_orders"), st.read("dm_couriers"), share=True)
        pending, held = load.pending.select(*staging.DELIVERY_KEY), st.read("deliveries_pending")
        if held is not None:
            pending = pending.unionByName(held.join(ids, "delivery_id", "left_anti"))
        with st.step():
            # Kept by delivery month: a batch rewrites only the months it touches.
            run_together(lambda: st.merge_parts("fct_deliveries", load.rows, ["delivery_id"], F.date_format("delivery_ts", "yyyy-MM"),
                                                ["_update_ts", "order_key", "courier_id"], replaced=ids, unique=True),
                         lambda: st.write("deliveries_pending", pending, cursors={"dds_delivery_batches": str(last)}))

    def load_snowflake(self, deliveries_only: bool = False) -> None:
        """Load dimensions, then facts; with ``deliveries_only`` just the
        delivery facts and the dimensions they resolve against."""
        with self.store.step():
            first = [self.load_users,
                     lambda: self.load_names("deliverysystem_restaurants_records", "dm_restaurants",
                                             dims.dm_restaurants),
                     lambda: self.load_names("deliverysystem_couriers_records", "dm_couriers", dims.dm_couriers)]
            if not deliveries_only:
                first.append(self.load_timestamps)
            run_together(*first)
            with self.keeping_courier_months():
                run_together(*([self.load_orders] + ([] if deliveries_only else [self.load_products])))
                run_together(*([self.load_deliveries] + ([] if deliveries_only else [self.load_product_sales])))

    # --- marts -----------------------------------------------------------------------
    def snowflake_tables(self) -> dict[str, DataFrame]:
        return {t: self.store.read(t) for t in SNOWFLAKE_TABLES}

    def load_marts(self) -> None:
        st = self.store
        t = self.snowflake_tables()

        def ledger():
            months = st.read("dm_courier_months")
            if months is not None:
                rows = marts.coded_ledger(months, t["dm_couriers"])
                st.merge("dm_courier_ledger", rows, marts.LEDGER_KEY, rules=marts.ledger_rules())

        def settlement():
            if t["fct_product_sales"] is not None and t["dm_orders"] is not None:
                rows = marts.restaurant_settlement(t["fct_product_sales"], t["dm_orders"], t["dm_restaurants"])
                st.merge("dm_settlement_report", rows, ["restaurant_id", "settlement_date"],
                         rules=marts.settlement_rules())

        with st.step():
            run_together(ledger, settlement)

    def refresh(self, raw: RawSources) -> None:
        self.stage(raw)
        self.load_snowflake()
        self.load_marts()

    # --- reporting -----------------------------------------------------------------------
    def row_counts(self, tables: list[str]) -> DataFrame:
        """Row count of each table, computed by Spark and gathered in one DataFrame."""
        parts = []
        for t in tables:
            df = self.store.read(t)
            if df is None:
                part = self.spark.range(1).select(F.lit(t).alias("table_name"), F.lit(0).cast("bigint").alias("row_count"))
            else:
                part = df.groupBy().count().select(F.lit(t).alias("table_name"),
                                                   F.col("count").cast("bigint").alias("row_count"))
            parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
