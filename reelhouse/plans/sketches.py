"""Approximate dashboards: distinct counts, quantiles and heavy hitters in one pass.

HyperLogLog and the Greenwald-Khanna quantile summary (``percentile_approx``) are mergeable sketches: each task builds a partial sketch and only
sketches cross the shuffle, so a group holding a large share of the rows costs one small sketch
per task. Heavy hitters use exact per-title counts with map-side combining, which is already one
pass and keeps the estimate exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.calendar import month_start
from reelhouse.functions.text import clean_upper
from reelhouse.plans import kpis as K
from reelhouse.plans.gold import device_category
from reelhouse.session import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketch: about 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Size of the sketches for many small groups, as a power of two: they start as short lists and
# grow with the group, to an error of about 0.8%.
SKETCH_SIZE = 14
# Quantile accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_viewers(sessions: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    grouped = sessions.filter(F.col("session_start").isNotNull()).groupBy(
        month_start(F.col("session_start")).alias("month"), "content_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_size)).alias("_viewers"))
    return grouped.select("month", "content_id", "sessions",
                          F.least(F.col("_viewers"), F.col("sessions")).cast("double").alias("approx_viewers"))


def approx_monthly_active_customers(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return sessions.filter(F.col("session_start").isNotNull()).groupBy(
        month_start(F.col("session_start")).alias("month"), device_category().alias("device_category")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active"))


def approx_watch_time_quantiles(sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("watch_time_minutes").cast("double"), [0.5, 0.9], accuracy)
    grouped = sessions.filter(F.col("session_start").isNotNull()).groupBy(
        month_start(F.col("session_start")).alias("month"), K.plan_name_of(F.col("plan_key")).alias("plan_name")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return grouped.select("month", "plan_name", "sessions", F.col("_q")[0].alias("p50_minutes"),
                          F.col("_q")[1].alias("p90_minutes"))


def approx_top_titles(raw_logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles with more than ``share`` of all counted events, with their event counts."""
    ensure_checkpoint_dir(raw_logs.sparkSession)
    counts = raw_logs.select(clean_upper("content_id").alias("content_id")).filter(
        F.col("content_id").isNotNull()).groupBy("content_id").agg(F.count(F.lit(1)).alias("approx_events")).checkpoint()
    # N is one number; reading it on the driver keeps the per-title table distributed.
    total = counts.agg(F.sum("approx_events").alias("n")).first()["n"] or 0
    return counts.filter(F.col("approx_events") > F.lit(total * share))
