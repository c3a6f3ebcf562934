"""Approximate dashboards stay within their stated error against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse.jobs import gold, sketches
from reelhouse.plans import kpis as K
from reelhouse.plans.context import Warehouse
from reelhouse.plans.gold import device_category


def test_distinct_viewers_within_five_percent(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    approx = sketches.approx_distinct_viewers(spark, source)
    facts = Warehouse.from_parquet(spark, source).fact_sessions_one(keyed=False, carry=["content_id"])
    exact = facts.groupBy(F.trunc(F.to_date("session_start"), "month").alias("month"), "content_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("viewers"))
    joined = approx.join(exact, ["month", "content_id"], "full").collect()
    assert joined and all(r.sessions == r.n for r in joined)
    assert all(abs(r.approx_viewers - r.viewers) <= 0.05 * r.viewers and r.approx_viewers <= r.sessions for r in joined)


def test_quantiles_are_values_near_their_rank(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    approx = {(r.month, r.plan_name): r for r in sketches.approx_watch_time_quantiles(spark, source).collect()}
    facts = Warehouse.from_parquet(spark, source).fact_sessions_one(keyed=False).withColumn(
        "plan_name", K.plan_name_of(F.col("plan_key")))
    groups = facts.groupBy(F.trunc(F.to_date("session_start"), "month").alias("month"), "plan_name").agg(
        F.sort_array(F.collect_list(F.col("watch_time_minutes").cast("double"))).alias("v")).collect()
    for g in groups:
        r, values, n = approx[(g.month, g.plan_name)], g.v, len(g.v)
        assert r.sessions == n and r.p50_minutes <= r.p90_minutes
        for q, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_monthly_active_within_five_percent(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    approx = {(r.month, r.device_category): r.approx_active
              for r in sketches.approx_monthly_active_customers(spark, source).collect()}
    facts = gold.fact_viewing_sessions(spark, source)
    exact = facts.groupBy(F.trunc(F.to_date("session_start"), "month").alias("month"),
                          device_category().alias("device_category")).agg(F.count_distinct("customer_id").alias("n"))
    rows = exact.collect()
    assert len(rows) == len(approx)
    assert all(abs(approx[(r.month, r.device_category)] - r.n) <= 0.05 * r.n for r in rows)
