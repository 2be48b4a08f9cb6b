"""Laws that hold on the sample tables."""

from pyspark.sql import functions as F

from depotline.jobs import snowflake as sj
from depotline.operators.keys import surrogate_key
from depotline.plans import dimensions as dims
from depotline.plans.snowflake import Snowflake
from depotline.sources.tables import RawSources


def test_staged_deliveries_are_accounted_for(spark, data_root):
    """Every staged delivery is loaded, held back or quarantined, once."""
    sf = Snowflake(RawSources(spark, f"{data_root}/odd"), share=True)
    staged = sf.staged_deliveries.rows
    load = sf.deliveries
    key = ["order_id", "delivery_id", "courier_id"]
    held = load.pending.select(*key)
    rejected = load.rejected.select(*key)
    assert held.join(rejected, key, "inner").count() == 0
    loaded_keys = staged.select(*key).exceptAll(held).exceptAll(rejected)
    assert loaded_keys.select("delivery_id").distinct().count() == load.rows.count()
    assert staged.count() == loaded_keys.count() + held.count() + rejected.count()


def test_surrogate_keys_laws(spark, small_dir):
    keys = sj.surrogate_keys(spark, small_dir)
    assert keys.where(F.col("courier_key").isNull()).count() == 0
    assert keys.select("courier_key").distinct().count() == keys.count()
    feed = RawSources(spark, small_dir).table("courier_feed")
    one = [c[0] for c in feed.select("_id").distinct().limit(1).collect()]
    part = dims.dm_couriers(feed.where(F.col("_id").isin(one))).rows
    again = part.select("courier_id", "active_from", surrogate_key(part, "courier_id", "active_from").alias("k"))
    joined = again.join(keys, ["courier_id", "active_from"])
    assert joined.where(F.col("k") != F.col("courier_key")).count() == 0
    assert joined.count() == again.count()


def test_current_version_is_latest_named_record(spark, small_dir):
    current = sj.current_couriers(spark, small_dir)
    feed = RawSources(spark, small_dir).table("courier_feed").where(F.col("name").isNotNull())
    latest = feed.groupBy("_id").agg(F.max("fetched_at").alias("active_from"))
    assert current.join(latest, (current["courier_id"] == latest["_id"])
                        & (current["active_from"] == latest["active_from"])).count() == current.count()
    assert current.count() == latest.count()


def test_spec_pay_respects_minimum(spark, small_dir):
    sf = Snowflake(RawSources(spark, small_dir))
    ledger = sf.courier_ledger_spec()
    bands = sf.deliveries.rows.join(sf.orders.rows.select("order_key", "order_ts"), "order_key").groupBy(
        "courier_id", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month")
    ).agg(F.count(F.lit(1)).alias("n"))
    j = ledger.join(bands, ["courier_id", "settlement_year", "settlement_month"])
    assert j.where(F.col("courier_order_sum") < F.col("n") * 100).count() == 0


def test_rounding_drift_is_bounded(spark, small_dir):
    """Each daily statement rounds by at most half a cent, so a month drifts
    by at most half a cent per day, plus the monthly rounding."""
    from decimal import Decimal

    from depotline.jobs import marts as mj

    drift = mj.settlement_rounding_drift(spark, small_dir).collect()
    assert drift
    for r in drift:
        assert r["monthly_total"] == r["daily_total"] or abs(r["monthly_total"] - r["daily_total"]) <= Decimal("0.16")
        assert abs(r["reward_drift"]) <= Decimal("0.005") * 31 + Decimal("0.01")
