"""Dashboard KPIs over the gold facts.

"Active in month M" means a viewing-fact row starting in M. "Paying on day D" means the
customer's latest change on or before D (greatest change date, then record id) has a plan priced
above 0 and is not a cancellation. A zero denominator gives NULL. Month spines are generated
from the data's first and last months, so months without activity still appear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import mappings as M
from reelhouse.functions.calendar import month_start, ratio
from reelhouse.operators.history import latest_per_key
from reelhouse.plans.gold import plan_intervals


def completion_rate(sessions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows with is_completed = 1 over all rows; unknown completion counts in the denominator."""
    agg = sessions.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_completed") == 1).alias("completed"),
    )
    return agg.withColumn("completion_rate", ratio(F.col("completed"), F.col("sessions")))


def avg_watch_time(sessions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact sum of the rounded minutes over the number of rows."""
    agg = sessions.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("watch_time_minutes"), F.lit(0)).cast("decimal(20,2)").alias("total_minutes"),
    )
    return agg.withColumn("avg_watch_time", ratio(F.col("total_minutes"), F.col("sessions")))


def engagement(sessions: DataFrame, by: list[str]) -> DataFrame:
    """Sessions, completion rate and average watch time per group, in one aggregation."""
    agg = sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_completed") == 1).alias("_completed"),
        F.sum("watch_time_minutes").alias("_minutes"),
    )
    return agg.select(
        *by, "sessions",
        ratio(F.col("_completed"), F.col("sessions")).alias("completion_rate"),
        ratio(F.col("_minutes"), F.col("sessions")).alias("avg_watch_time"),
    )


def engagement_with_share(sessions: DataFrame, by: list[str]) -> DataFrame:
    """``engagement`` plus each group's share of all rows.

    The grouped result has one row per group (bounded by the slicing attributes), so the total
    comes from a window over that small result.
    """
    total = F.sum("sessions").over(Window.partitionBy())
    return engagement(sessions, by).withColumn("share_of_sessions", ratio(F.col("sessions"), total))


def plan_name_of(key: Column) -> Column:
    return M.lookup(key, {k: name for k, name, _ in M.PLANS})


def plan_engagement_summary(sessions: DataFrame) -> DataFrame:
    """Completion rate and average watch time for each plan in force when people watched."""
    named = sessions.withColumn("plan_name", plan_name_of(F.col("plan_key")))
    return engagement(named.filter(F.col("plan_name").isNotNull()), ["plan_name"])


# ---------------------------------------------------------------------------------------------
# Monthly activity, retention and churn
# ---------------------------------------------------------------------------------------------

def active_months(sessions: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) with a session starting in the month."""
    return (
        sessions.filter(F.col("session_start").isNotNull())
        .select("customer_id", month_start(F.col("session_start")).alias("month"))
        .distinct()
    )


def month_spine(spark, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Every calendar month from ``first`` through ``last`` (first days), one row each."""
    if first is None or last is None or first > last:
        return spark.createDataFrame([], "month date")
    seq = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(seq).alias("month"))


def activity_bounds(activity: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last active month: one aggregate row, read on the driver."""
    row = activity.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    return row["lo"], row["hi"]


def add_months(d: dt.date | None, n: int) -> dt.date | None:
    if d is None:
        return None
    k = d.year * 12 + d.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


def retention_counts(activity: DataFrame) -> DataFrame:
    """Per month M: customers active in M-1 (``active_prev``) and of them in M (``retained``)."""
    prev = activity.select("customer_id", F.add_months("month", 1).alias("month"))
    cur = activity.withColumn("_cur", F.lit(1))
    return (
        prev.join(cur, ["customer_id", "month"], "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active_prev"), F.count("_cur").alias("retained"))
    )


def monthly_retention(sessions: DataFrame) -> DataFrame:
    """Per month M after the first active month: customers active in M-1, and of them in M."""
    activity = active_months(sessions)
    first, last = activity_bounds(activity)
    spine = month_spine(sessions.sparkSession, add_months(first, 1), last)
    return (
        spine.join(retention_counts(activity), "month", "left")
        .select(
            "month",
            F.coalesce("active_prev", F.lit(0)).alias("active_prev"),
            F.coalesce("retained", F.lit(0)).alias("retained"),
        )
        .withColumn("retention_rate", ratio(F.col("retained"), F.col("active_prev")))
    )


def is_paying(plan: Column, reason: Column) -> Column:
    """A plan priced above 0 that is not a cancellation."""
    return plan.isin("BASIC", "STANDARD", "PREMIUM") & ~F.coalesce(reason == "CANCEL", F.lit(False))


def paying_months(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(customer_id, month, plan_name) for each month in [first, last] whose last day is paid.

    Each validity interval covers the months whose last day falls inside it; they are generated
    with ``sequence``, so the output is bounded by customers x months and needs no join.
    """
    iv = plan_intervals(history).filter(is_paying(F.col("new_plan"), F.col("change_reason")))
    start = F.greatest(F.trunc("valid_from", "month"), F.lit(first))
    end = F.least(F.coalesce(F.add_months(F.trunc("valid_to", "month"), -1), F.lit(last)), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    return iv.select("customer_id", F.col("new_plan").alias("plan_name"), F.explode(months).alias("month"))


def churn_counts(activity: DataFrame, history: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Per month M in (first, last]: customers paying in M-1, and of them inactive in M."""
    spark = activity.sparkSession
    spine = month_spine(spark, add_months(first, 1), last)
    if first is None or last is None or first >= last:
        return spine.select("month", F.lit(0).cast("bigint").alias("paying_prev"),
                            F.lit(0).cast("bigint").alias("churned"), F.lit(None).cast("double").alias("churn_rate"))
    paying_prev = paying_months(history, first, add_months(last, -1)).select(
        "customer_id", F.add_months("month", 1).alias("month"))
    cur = activity.withColumn("_active", F.lit(1))
    counts = (
        paying_prev.join(cur, ["customer_id", "month"], "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("paying_prev"), F.count_if(F.col("_active").isNull()).alias("churned"))
    )
    return (
        spine.join(counts, "month", "left")
        .select(
            "month",
            F.coalesce("paying_prev", F.lit(0)).alias("paying_prev"),
            F.coalesce("churned", F.lit(0)).alias("churned"),
        )
        .withColumn("churn_rate", ratio(F.col("churned"), F.col("paying_prev")))
    )


def churn_rate(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Per month M after the first active month: customers paying in M-1, and of them inactive in M."""
    activity = active_months(sessions)
    first, last = activity_bounds(activity)
    return churn_counts(activity, history, first, last)


def inactivity_labels(sessions: DataFrame, history: DataFrame, month: dt.date) -> DataFrame:
    """Customers paying at the end of the month before ``month``, and whether they watched in it."""
    prev_end = month - dt.timedelta(days=1)
    latest = latest_per_key(history.filter(F.col("change_date").isNotNull()), "customer_id",
                            ["change_date", "record_id"], ["new_plan", "change_reason"],
                            as_of=prev_end, date_col="change_date")
    paying = latest.filter(is_paying(F.col("new_plan"), F.col("change_reason"))).select(
        "customer_id", F.col("new_plan").alias("plan_name"))
    in_month = (
        sessions.filter(month_start(F.col("session_start")) == F.lit(month))
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions_in_month"))
    )
    return (
        paying.join(in_month, "customer_id", "left")
        .select("customer_id", "plan_name",
                F.coalesce("sessions_in_month", F.lit(0)).alias("sessions_in_month"))
        .withColumn("is_churn", F.when(F.col("sessions_in_month") == 0, 1).otherwise(0))
    )


def active_customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct customer ids with at least one row flagged active."""
    return customers.filter(F.col("is_active") == 1).select("customer_id").filter(
        F.col("customer_id").isNotNull()).distinct()


def mrr(customers: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Active customers paying at ``as_of`` and the exact sum of their monthly prices."""
    latest = latest_per_key(history.filter(F.col("change_date").isNotNull()), "customer_id",
                            ["change_date", "record_id"], ["new_plan", "change_reason"],
                            as_of=as_of, date_col="change_date")
    paying = latest.filter(is_paying(F.col("new_plan"), F.col("change_reason")))
    counted = paying.join(active_customer_ids(customers), "customer_id", "left_semi")
    return counted.agg(
        F.count(F.lit(1)).alias("paying_customers"),
        F.coalesce(F.sum(M.plan_price(F.col("new_plan"))), F.lit(0)).cast("decimal(20,2)").alias("mrr"),
    ).select(F.lit(as_of).alias("as_of"), "paying_customers", "mrr")


def mrr_by_month(customers: DataFrame, history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Paying active customers and MRR per plan at the last day of each month in the period."""
    paid = paying_months(history, first, last).join(active_customer_ids(customers), "customer_id", "left_semi")
    return paid.groupBy("month", "plan_name").agg(
        F.count(F.lit(1)).alias("paying_customers"),
        F.sum(M.plan_price(F.col("plan_name"))).cast("decimal(20,2)").alias("mrr"),
    )


def monthly_kpi_board(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """One row per month from the first to the last active month with the headline KPIs."""
    activity = active_months(sessions)
    first, last = activity_bounds(activity)
    spine = month_spine(sessions.sparkSession, first, last)
    per_month = (
        sessions.filter(F.col("session_start").isNotNull())
        .withColumn("month", month_start(F.col("session_start")))
        .groupBy("month")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("is_completed") == 1).alias("_completed"),
            F.sum("watch_time_minutes").alias("_minutes"),
        )
    )
    retention = retention_counts(activity).select(
        "month", ratio(F.col("retained"), F.col("active_prev")).alias("retention_rate"))
    churn = churn_counts(activity, history, first, last).select("month", "churn_rate")
    return (
        spine.join(per_month, "month", "left")
        .join(retention, "month", "left")
        .join(churn, "month", "left")
        .select(
            "month",
            F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
            F.coalesce("sessions", F.lit(0)).alias("sessions"),
            ratio(F.col("_completed"), F.col("sessions")).alias("completion_rate"),
            ratio(F.col("_minutes"), F.col("sessions")).alias("avg_watch_time"),
            F.when(F.col("month") > F.lit(first), F.col("retention_rate")).alias("retention_rate"),
            "churn_rate",
        )
    )
