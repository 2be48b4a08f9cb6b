"""Approximate summaries against exact answers, and the cancellation model's
held-out quality."""

import os
from pyspark.sql import functions as F

from depotline.jobs import reports as rj
from depotline.plans import orders, reports, sketches


def test_distinct_customers_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = rj.approx_distinct_customers(spark, folder)
    closed = orders.closed_orders(spark.read.parquet(os.path.join(folder, "order_docs.parquet")))
    exact = closed.groupBy(
        "restaurant_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start")).agg(
        F.count_distinct("user_id").alias("exact"))
    j = est.join(exact, [est["restaurant_id"].eqNullSafe(exact["restaurant_id"]),
                         est["month_start"].eqNullSafe(exact["month_start"])], "full_outer")
    rows = j.select("customers_estimate", "exact").collect()
    assert all(r[0] is not None and r[1] is not None for r in rows)
    for est_n, exact_n in rows:
        if exact_n < 100:
            assert est_n == exact_n
        assert abs(est_n - exact_n) <= 0.10 * exact_n


def test_memory_of_distinct_counts_follows_their_groups(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_docs.parquet"))
    plan = sketches.approx_distinct_customers(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    q = rj.approx_delivery_time_quantiles(spark, folder)
    mins = reports.delivery_minutes(spark.read.parquet(os.path.join(folder, "delivery_feed.parquet")))
    groups = {}
    for r in mins.collect():
        groups.setdefault((r["courier_id"], r["month_start"]), []).append(r["minutes"])
    for r in q.collect():
        values = groups[(r["courier_id"], r["month_start"])]
        n = len(values)
        assert r["deliveries"] == n
        for p, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            assert any(abs(v - got) < 1e-9 for v in values)
            rank = sum(1 for v in values if v <= got + 1e-9)
            assert (p - 0.01) * n <= rank <= (p + 0.01) * n + 1
