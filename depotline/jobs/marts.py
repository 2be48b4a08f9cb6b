"""Mart jobs: courier ledger, restaurant settlement and what derives from them.

Jobs that write take the ``root`` of the tables they keep from run to run;
without it they write to a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.functions.times import monthly
from depotline.operators.merge import upsert_with
from depotline.plans import marts
from depotline.plans.snowflake import Snowflake
from depotline.plans.warehouse import Warehouse
from depotline.plans.writes import TableStore, replace_period, upsert_table
from depotline.session import run_folder, small_loads
from depotline.sources.tables import RawSources


def _snowflake(spark: SparkSession, source_dir: str) -> Snowflake:
    return Snowflake(RawSources(spark, source_dir))


def courier_ledger(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Monthly courier ledger as originally coded, checked and upserted into
    the ledger table; returns the table."""
    sf = _snowflake(spark, source_dir)
    return upsert_table(spark, "dm_courier_ledger", sf.courier_ledger(), marts.LEDGER_KEY,
                        rules=marts.ledger_rules(), root=root)


def courier_ledger_spec(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Monthly courier ledger by the documented per-delivery rules, checked and written."""
    sf = _snowflake(spark, source_dir)
    return upsert_table(spark, "dm_courier_ledger_spec", sf.courier_ledger_spec(), marts.LEDGER_KEY,
                        rules=marts.ledger_rules(), root=root)


def courier_ledger_rerun(spark: SparkSession, source_dir: str, first_run: str = "2024-07-01 00:00:00",
                         root: str | None = None) -> DataFrame:
    """Two runs of the coded ledger into one table: on the sources as they stood
    at ``first_run``, then on all of them. As coded, the second run's update
    rule sets the reward of rows already there to their gross tips."""
    store = TableStore(spark, root) if root else TableStore(spark, run_folder(spark, "ledger-rerun"), fresh=True)
    gross = {"courier_reward_sum": lambda old, new: new.courier_tips_sum}
    for as_of in (first_run, None):
        rows = Snowflake(RawSources(spark, source_dir, as_of)).courier_ledger()
        table = store.read("dm_courier_ledger")
        merged = rows if table is None else upsert_with(table, rows, marts.LEDGER_KEY, gross)
        table = store.write("dm_courier_ledger", merged, rules=marts.ledger_rules())
    return table


def courier_backpay_run(spark: SparkSession, source_dir: str, first: str = "2023-02-10", last: str = "2025-03-10",
                        root: str | None = None) -> DataFrame:
    """Pay couriers on the 10th of every month from ``first`` to ``last``: the
    month before, and whatever late deliveries, orders and tips have changed in
    months already paid. Payouts and the run they belong to are committed
    together, so a run that is repeated or resumed pays nothing twice."""
    wh = Warehouse(spark, root) if root else Warehouse(spark, run_folder(spark, "backpay"), fresh=True)
    store, raw = wh.store, RawSources(spark, source_dir)
    with small_loads(spark, raw.size()):
        for run in monthly(first, last):
            if str(run) <= store.cursor("courier_payouts", ""):
                continue
            wh.stage(raw.at(run), deliveries_only=True)
            wh.load_snowflake(deliveries_only=True)
            ledger = marts.documented_ledger(store.read("dm_courier_months"), store.read("dm_couriers"))
            store.append("courier_payouts", marts.amounts_owed(ledger, store.read("courier_payouts"), run),
                         {"courier_payouts": str(run)})
    return store.read("courier_payouts")


def courier_payout_run(spark: SparkSession, source_dir: str, run_date: str = "2024-06-15",
                       root: str | None = None) -> DataFrame:
    """Payouts due on ``run_date``: last month's documented ledger rows, paid on
    the 10th; written to the run month's folder, replacing an earlier run."""
    sf = _snowflake(spark, source_dir)
    payouts = marts.courier_payouts(sf.courier_ledger_spec(), run_date)
    return replace_period(spark, "courier_payouts", payouts, run_date, root)


def restaurant_settlement(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily restaurant settlement as originally coded, checked and upserted."""
    sf = _snowflake(spark, source_dir)
    return upsert_table(spark, "dm_settlement_report", sf.restaurant_settlement(),
                        ["restaurant_id", "settlement_date"], rules=marts.settlement_rules(), root=root)


def restaurant_settlement_spec(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Monthly restaurant settlement with a true count of distinct orders."""
    sf = _snowflake(spark, source_dir)
    return upsert_table(spark, "dm_settlement_monthly", sf.restaurant_settlement_spec(),
                        ["restaurant_id", "settlement_year", "settlement_month"], root=root)


def restaurant_payout_run(spark: SparkSession, source_dir: str, run_date: str = "2024-06-03",
                          root: str | None = None) -> DataFrame:
    """Settlement statements due on ``run_date``: last month's rows."""
    sf = _snowflake(spark, source_dir)
    rows = marts.restaurant_payouts(sf.restaurant_settlement_spec(), run_date)
    return replace_period(spark, "restaurant_payouts", rows, run_date, root)


def ledger_code_vs_spec(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the coded ledger's pay differs from the documented rules."""
    sf = _snowflake(spark, source_dir)
    return marts.ledger_code_vs_spec(sf.courier_ledger(), sf.courier_ledger_spec())


def courier_rating_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Couriers and deliveries per month in each payment rating band."""
    sf = _snowflake(spark, source_dir)
    return marts.courier_rating_bands(sf.deliveries.rows, sf.orders.rows)


def mart_check_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows breaking the declared checks, reported instead of failing."""
    sf = _snowflake(spark, source_dir)
    return marts.mart_violations(sf.courier_ledger(), sf.restaurant_settlement())


def top_restaurants_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten restaurants with the largest settled total in each month."""
    sf = _snowflake(spark, source_dir)
    return marts.top_per_month(sf.restaurant_settlement_spec(), "orders_total_sum", "restaurant_id", 10,
                               ["restaurant_id", "restaurant_name", "orders_total_sum", "orders_count"])


def top_couriers_by_reward(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten couriers with the largest documented reward in each month."""
    sf = _snowflake(spark, source_dir)
    return marts.top_per_month(sf.courier_ledger_spec(), "courier_reward_sum", "courier_id", 10,
                               ["courier_id", "courier_name", "courier_reward_sum", "orders_count"])


def courier_payout_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every courier-month of the documented ledger with its payout date."""
    return marts.payout_schedule(_snowflake(spark, source_dir).courier_ledger_spec())


def settlement_rounding_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the daily statements' rounded sums drift from the monthly ones."""
    sf = _snowflake(spark, source_dir)
    return marts.settlement_rounding_drift(sf.restaurant_settlement(), sf.restaurant_settlement_spec())
