"""Business reports over the silver tables and gold facts.

All are grouped aggregations with map-side partial aggregation, so a title or customer that
holds a large share of the rows is reduced per task before the shuffle. Top-k uses a ranking
window that Spark limits per partition before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions.calendar import month_start, ratio
from reelhouse.functions.mappings import lookup, plan_price
from reelhouse.operators.history import as_of_lookup, latest_per_key
from reelhouse.operators.keys import with_surrogate_key
from reelhouse.plans import kpis as K
from reelhouse.plans import sessions as SX
from reelhouse.plans.gold import DEVICE_CATEGORIES, device_category, device_key, plan_intervals

DECIMAL_SUM = "decimal(20,2)"


def exact_sum(c: str, cond=None):
    """Exact decimal sum, 0.00 when no row qualifies."""
    value = F.col(c) if cond is None else F.when(cond, F.col(c))
    return F.coalesce(F.sum(value), F.lit(0)).cast(DECIMAL_SUM)


def plan_transition_matrix(subscriptions: DataFrame) -> DataFrame:
    old = F.coalesce(K.plan_name_of(F.col("old_plan_key")), F.lit("NONE"))
    return subscriptions.groupBy(
        old.alias("old_plan"), K.plan_name_of(F.col("new_plan_key")).alias("new_plan"),
        F.coalesce(F.col("change_reason"), F.lit("NONE")).alias("change_reason"),
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("is_payment_failed") == 1).alias("failed"),
    )


def payment_failure_rates(subscriptions: DataFrame) -> DataFrame:
    paid = subscriptions.filter((F.col("new_plan_key") != 1) & F.col("change_date").isNotNull())
    agg = paid.groupBy(F.year("change_date").alias("year"), F.upper("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("is_payment_failed") == 1).alias("failed"))
    return agg.withColumn("failure_rate", ratio(F.col("failed"), F.col("changes")))


def revenue_by_month(subscriptions: DataFrame) -> DataFrame:
    failed = F.col("is_payment_failed") == 1
    return subscriptions.filter(F.col("change_date").isNotNull()).groupBy(
        month_start(F.col("change_date")).alias("month"), K.plan_name_of(F.col("new_plan_key")).alias("plan_name"),
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        exact_sum("amount_charged", ~failed).alias("charged"),
        exact_sum("amount_charged", failed).alias("failed_amount"),
        F.count_if(failed).alias("failed_changes"),
    )


def top_titles_by_month(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with most watch minutes per month; needs ``content_id`` and ``title``."""
    per_title = sessions.groupBy(month_start(F.col("session_start")).alias("month"), "content_id").agg(
        F.first("title", ignorenulls=True).alias("title"),
        exact_sum("watch_time_minutes").alias("minutes"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("viewers"),
    ).filter(F.col("month").isNotNull())
    order = Window.partitionBy("month").orderBy(F.desc("minutes"), F.desc("sessions"), F.asc("content_id"))
    return per_title.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "month", "rank", "content_id", "title", "minutes", "sessions", "viewers")


def genre_watch_share(sessions: DataFrame) -> DataFrame:
    grouped = sessions.groupBy(F.year("session_start").alias("year"), "genre", "content_type").agg(
        exact_sum("watch_time_minutes").alias("minutes"), F.count(F.lit(1)).alias("sessions"))
    year_total = F.sum("minutes").over(Window.partitionBy("year"))
    return grouped.withColumn("share", ratio(F.col("minutes"), year_total))


def watch_time_by_country(sessions: DataFrame) -> DataFrame:
    agg = sessions.groupBy("country", K.plan_name_of(F.col("plan_key")).alias("plan_name")).agg(
        F.count_distinct("customer_id").alias("viewers"),
        F.count(F.lit(1)).alias("sessions"),
        exact_sum("watch_time_minutes").alias("minutes"),
    )
    return agg.withColumn("avg_minutes", ratio(F.col("minutes"), F.col("sessions")))


def daily_active_viewers(sessions: DataFrame) -> DataFrame:
    dow = F.dayofweek(F.to_date("session_start"))
    return sessions.filter(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.max(F.when(dow.isin(1, 7), 1).otherwise(0)).alias("is_weekend"),
        F.count_distinct("customer_id").alias("viewers"),
        F.count(F.lit(1)).alias("sessions"),
        exact_sum("watch_time_minutes").alias("minutes"),
        F.count_if(F.col("is_completed") == 1).alias("completed"),
    )


def hot_title_viewing_profile(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("content_id", device_category().alias("device_category"), "peak_hour").agg(
        F.count(F.lit(1)).alias("sessions"),
        exact_sum("watch_time_minutes").alias("minutes"),
        F.count_if(F.col("is_completed") == 1).alias("completed"),
        F.count_if(F.col("had_pause") == 1).alias("paused"),
    )


def signup_cohort_retention(customers: DataFrame, sessions: DataFrame, horizon: dt.date) -> DataFrame:
    """Share of each signup-month cohort active k months after signup, k = 0 .. ``horizon``."""
    members = customers.filter(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull()).groupBy(
        "customer_id").agg(F.trunc(F.min("signup_date"), "month").alias("cohort"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    steps = F.months_between(F.lit(horizon), F.col("cohort")).cast("int")
    spine = sizes.select("cohort", "cohort_size",
                         F.explode(F.when(steps >= 0, F.sequence(F.lit(0), steps))).alias("months_after"))
    activity = K.active_months(sessions)
    offsets = activity.join(members, "customer_id", "inner").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
    active = offsets.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active"))
    return spine.join(active, ["cohort", "months_after"], "left").select(
        "cohort", "months_after", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
    ).withColumn("rate", ratio(F.col("active"), F.col("cohort_size")))


def rating_summary_by_content(logs: DataFrame) -> DataFrame:
    body = [c for c in logs.columns if c != S.STAMP]
    ratings = logs.filter((F.col("event_type") == "RATE") & F.col("rating_given").between(1, 5)).select(*body).distinct()
    r = F.col("rating_given")
    return ratings.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(r.cast("double")).alias("avg_rating"),
        *[F.count_if(r == i).alias(f"r{i}") for i in range(1, 6)],
        F.count_distinct("customer_id").alias("raters"),
    )


def customer_revenue_history(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    charged = ~F.coalesce(F.col("payment_status") == "FAILED", F.lit(False))
    per_customer = history.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("change_date").alias("first_change"),
        F.max("change_date").alias("last_change"),
        F.count(F.lit(1)).alias("changes"),
        exact_sum("amount_charged", charged).alias("charged"),
    )
    months = K.paying_months(history, first, last).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("paying_months"))
    return per_customer.join(months, "customer_id", "left").withColumn(
        "paying_months", F.coalesce("paying_months", F.lit(0)))


def customer_lifetime_value(customer_ids: DataFrame, history: DataFrame, sessions: DataFrame, first: dt.date,
                            last: dt.date) -> DataFrame:
    """Months paid, total charged, sessions per paid month and rank by total; equal totals share a rank."""
    revenue = customer_revenue_history(history, first, last).select("customer_id", "charged", "paying_months")
    watched = sessions.groupBy("customer_id", month_start(F.col("session_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("_sessions"))
    in_paid_months = watched.join(K.paying_months(history, first, last), ["customer_id", "month"]).groupBy(
        "customer_id").agg(F.sum("_sessions").alias("_sessions"))
    values = customer_ids.join(revenue, "customer_id", "left").join(in_paid_months, "customer_id", "left").select(
        "customer_id", F.coalesce("paying_months", F.lit(0)).alias("months_paid"),
        F.coalesce("charged", F.lit(0)).cast(DECIMAL_SUM).alias("total_charged"),
        ratio(F.coalesce("_sessions", F.lit(0)), F.coalesce("paying_months", F.lit(0))).alias("sessions_per_paid_month"))
    placed = with_surrogate_key(values, [F.desc("total_charged")], "_place")
    ranks = placed.groupBy("total_charged").agg(F.min("_place").alias("value_rank"))
    return placed.join(ranks, "total_charged").select(*values.columns, "value_rank")


def customer_engagement_summary(customer_ids: DataFrame, sessions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    watch = sessions.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.avg(F.col("watch_time_minutes").cast("double")).alias("avg_watch_time"),
        F.avg(F.col("is_completed").cast("double")).alias("completion_rate"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.sum("had_pause").alias("paused_sessions"),
    )
    flags = subscriptions.groupBy("customer_id").agg(
        F.max("is_upgrade").alias("ever_upgraded"), F.max("is_downgrade").alias("ever_downgraded"),
        F.max("is_payment_failed").alias("ever_failed_payment"), F.max("is_churn").alias("ever_cancelled"),
    )
    out = customer_ids.join(watch, "customer_id", "left").join(flags, "customer_id", "left")
    zero = {c: 0 for c in ["sessions", "paused_sessions", "ever_upgraded", "ever_downgraded",
                           "ever_failed_payment", "ever_cancelled"]}
    return out.fillna(zero).select(
        "customer_id", F.col("sessions").cast("bigint").alias("sessions"), "avg_watch_time", "completion_rate",
        "avg_rating", F.col("paused_sessions").cast("bigint").alias("paused_sessions"),
        *[F.col(c).cast("int").alias(c) for c in ["ever_upgraded", "ever_downgraded", "ever_failed_payment",
                                                   "ever_cancelled"]],
    )


def session_funnel(logs: DataFrame, fact_session_ids: DataFrame) -> DataFrame:
    et, ts = F.col("event_type"), F.col("event_timestamp")
    per_session = logs.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min(F.when((et == "PLAY"), ts)).alias("_first_play"),
        F.max(((et == "STOP") & (F.col("duration_seconds") >= SX.MIN_STOP_SECONDS)).cast("int")).alias("_stopped"),
        F.max(((et == "RATE") & F.col("rating_given").between(1, 5)).cast("int")).alias("_rated"),
    ).filter(F.col("_first_play").isNotNull())
    in_fact = fact_session_ids.select("session_id").distinct().withColumn("_in_fact", F.lit(1))
    return per_session.join(in_fact, "session_id", "left").groupBy(
        month_start(F.col("_first_play")).alias("month")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(F.col("_stopped") == 1).alias("stopped"),
        F.count_if(F.col("_rated") == 1).alias("rated"),
        F.count_if(F.col("_in_fact") == 1).alias("in_fact"),
    )


def latest_plan_per_customer(history: DataFrame, as_of: dt.date) -> DataFrame:
    latest = latest_per_key(history.filter(F.col("change_date").isNotNull()), "customer_id",
                            ["change_date", "record_id"], ["new_plan", "change_reason", "payment_status"],
                            as_of=as_of, date_col="change_date")
    return latest.select("customer_id", "record_id", F.col("new_plan").alias("plan_name"), "change_reason",
                         "change_date", "payment_status")


def account_plan_mismatches(customers: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts whose plan or price is not that of their latest plan change; a missing value only equals another one."""
    accounts = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("plan_name").alias("account_plan"), F.col("monthly_price").alias("account_price")).distinct()
    latest = latest_plan_per_customer(history, as_of).select("customer_id", F.col("plan_name").alias("history_plan"))

    def differs(name: str) -> Column:
        return F.when(F.col(f"account_{name}").eqNullSafe(F.col(f"history_{name}")), 0).otherwise(1).alias(f"{name}_differs")

    return (
        accounts.join(latest, "customer_id", "left").withColumn("history_price", plan_price(F.col("history_plan")))
        .select("customer_id", "account_plan", "account_price", "history_plan", "history_price", differs("plan"), differs("price"))
        .filter("plan_differs = 1 or price_differs = 1")
    )


def customer_plan_intervals(history: DataFrame) -> DataFrame:
    """One interval per distinct change; same-day losers get an empty interval."""
    changes = history.filter(F.col("customer_id").isNotNull() & F.col("change_date").isNotNull()).select(
        "customer_id", "record_id", "new_plan", "change_reason", "change_date").distinct()
    winners = plan_intervals(history).select(
        "customer_id", "change_date", F.struct("record_id", "new_plan", "change_reason").alias("_winner"), "valid_to")
    joined = changes.join(winners, ["customer_id", "change_date"], "left")
    return joined.select(
        "customer_id", "record_id", F.col("new_plan").alias("plan_name"), "change_reason",
        F.col("change_date").alias("valid_from"),
        F.when(F.struct("record_id", "new_plan", "change_reason").eqNullSafe(F.col("_winner")), F.col("valid_to"))
        .otherwise(F.col("change_date")).alias("valid_to"),
    )


def plan_as_of_sessions(logs: DataFrame, history: DataFrame) -> DataFrame:
    plays = logs.filter((F.col("event_type") == "PLAY") & F.col("session_id").isNotNull()
                        & F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "log_id", "session_id", "customer_id", F.to_date("event_timestamp").alias("play_date"))
    found = as_of_lookup(plays, "customer_id", F.col("play_date"), plan_intervals(history), key="customer_id",
                         keep=["record_id", "new_plan"], how="left")
    return found.select("log_id", "session_id", "customer_id", "play_date", "record_id",
                        F.col("new_plan").alias("plan_name"))


def title_engagement_summary(sessions: DataFrame) -> DataFrame:
    """Per title: sessions, viewers, completion rate, average minutes and rating (one row per session)."""
    agg = sessions.groupBy("content_id").agg(
        F.first("title", ignorenulls=True).alias("title"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("viewers"),
        F.count_if(F.col("is_completed") == 1).alias("_completed"),
        F.count(F.col("is_completed")).alias("_known"),
        exact_sum("watch_time_minutes").alias("minutes"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count(F.col("rating")).alias("ratings"),
    )
    return agg.select(
        "content_id", "title", "sessions", "viewers",
        ratio(F.col("_completed"), F.col("_known")).alias("completion_rate"),
        "minutes", ratio(F.col("minutes"), F.col("sessions")).alias("avg_minutes"), "avg_rating", "ratings",
    )


def stream_quality_mix(logs: DataFrame) -> DataFrame:
    """Share of PLAY events per stream quality, by month and device category (unknown quality kept)."""
    plays = logs.filter((F.col("event_type") == "PLAY") & F.col("event_timestamp").isNotNull())
    keyed = plays.select(
        month_start(F.col("event_timestamp")).alias("month"),
        device_category_of_code().alias("device_category"),
        F.coalesce(F.col("quality_stream"), F.lit("UNKNOWN")).alias("quality"),
    )
    counts = keyed.groupBy("month", "device_category", "quality").agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("month", "device_category"))
    return counts.withColumn("share", ratio(F.col("plays"), total))


def device_category_of_code():
    """Device category of the row's ``device_code``; unknown codes fall in the UNKNOWN member."""
    return lookup(device_key(), DEVICE_CATEGORIES)


__all__ = [
    "plan_transition_matrix", "payment_failure_rates", "revenue_by_month", "top_titles_by_month",
    "genre_watch_share", "watch_time_by_country", "daily_active_viewers", "hot_title_viewing_profile",
    "signup_cohort_retention", "rating_summary_by_content", "customer_revenue_history",
    "customer_lifetime_value", "customer_engagement_summary", "session_funnel", "latest_plan_per_customer", "customer_plan_intervals",
    "plan_as_of_sessions", "title_engagement_summary", "stream_quality_mix",
]
