"""Report jobs over a folder of raw exports stored as Parquet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.plans import analytics as A
from reelhouse.plans import sessions as SX
from reelhouse.plans.concurrency import peak_concurrency, play_spans
from reelhouse.plans.context import Warehouse
from reelhouse.plans.recommendations import recommend_titles as recommend

LATEST_AS_OF = dt.date(2024, 12, 31)
PERIOD_FIRST = dt.date(2021, 1, 1)
PERIOD_LAST = dt.date(2024, 12, 1)


def _wh(spark: SparkSession, source_dir: str, persist_silver: bool = True, read_once: tuple[str, ...] = ()) -> Warehouse:
    """Silver tables read by several branches are written once; single-use jobs skip that."""
    return Warehouse.from_parquet(spark, source_dir, persist_silver=persist_silver, read_once=read_once)


def _sessions(spark: SparkSession, source_dir: str, carry: list[str] | None = None) -> DataFrame:
    """One row per session; the player events behind it are read only once and so not stored."""
    return _wh(spark, source_dir, read_once=(S.LOGS,)).fact_sessions_one(keyed=False, carry=carry)


def plan_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan changes counted from each old plan to each new plan by reason."""
    return A.plan_transition_matrix(_wh(spark, source_dir).fact_subscriptions(keyed=False))


def payment_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of paid plan changes whose payment failed, per year and payment method."""
    return A.payment_failure_rates(_wh(spark, source_dir).fact_subscriptions(keyed=False))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged and failed amounts per month and plan from plan changes."""
    return A.revenue_by_month(_wh(spark, source_dir).fact_subscriptions(keyed=False))


def top_titles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most watched titles of each month by minutes."""
    facts = _sessions(spark, source_dir, ["content_id", "title"])
    return A.top_titles_by_month(facts)


def genre_watch_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes per genre and content type each year, with their share of the year."""
    facts = _sessions(spark, source_dir, ["genre", "content_type"])
    return A.genre_watch_share(facts)


def watch_time_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewers, sessions and minutes per customer country and plan."""
    facts = _sessions(spark, source_dir, ["country"])
    return A.watch_time_by_country(facts)


def daily_active_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewers, sessions, minutes and completed sessions per day."""
    return A.daily_active_viewers(_sessions(spark, source_dir))


def hot_title_viewing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, minutes, completions and pauses per title, device category and hour."""
    facts = _sessions(spark, source_dir, ["content_id"])
    return A.hot_title_viewing_profile(facts)


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup-month cohort that watched k months after signing up."""
    wh = _wh(spark, source_dir)
    return A.signup_cohort_retention(wh.silver_customers, wh.fact_sessions_one(keyed=False), PERIOD_LAST)


def rating_summary_by_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating count, mean, distribution and raters per title."""
    return A.rating_summary_by_content(_wh(spark, source_dir, persist_silver=False).silver_logs)


def customer_revenue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last change, changes, amount charged and months paid."""
    history = _wh(spark, source_dir, persist_silver=False).silver_history
    return A.customer_revenue_history(history, PERIOD_FIRST, PERIOD_LAST)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: months paid, total charged and sessions per paid month, to rank high-value viewers."""
    wh = _wh(spark, source_dir)
    ids = wh.silver_customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return A.customer_lifetime_value(ids, wh.silver_history, wh.fact_sessions_one(keyed=False), PERIOD_FIRST, PERIOD_LAST)


def customer_engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: sessions, averages, paused sessions and ever-flags, each fact aggregated alone."""
    wh = _wh(spark, source_dir)
    ids = wh.silver_customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return A.customer_engagement_summary(ids, wh.fact_viewing_sessions(keyed=False),
                                         wh.fact_subscriptions(keyed=False))


def session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: sessions started, stopped validly, rated and kept in the viewing fact."""
    wh = _wh(spark, source_dir)
    return A.session_funnel(wh.silver_logs, wh.fact_viewing_sessions(keyed=False))


def latest_plan_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest plan change up to the cut-off."""
    return A.latest_plan_per_customer(_wh(spark, source_dir, persist_silver=False).silver_history, LATEST_AS_OF)


def customer_plan_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of each plan change, for time-range joins."""
    return A.customer_plan_intervals(_wh(spark, source_dir, persist_silver=False).silver_history)


def plan_as_of_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every PLAY, the plan in force on its day and the change that set it."""
    wh = _wh(spark, source_dir, persist_silver=False)
    return A.plan_as_of_sessions(wh.silver_logs, wh.silver_history)


def session_play_stop_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each PLAY paired with each valid STOP of its session."""
    events = SX.session_events(_wh(spark, source_dir).silver_logs)
    return SX.pair_play_stop(SX.play_events(events), SX.valid_stop_events(events)).select(
        "session_id", "customer_id", "content_id", "device_code", "session_start", "duration_seconds")


def session_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """PLAY/STOP pairs with each valid rating of the session, or NULL."""
    events = SX.session_events(_wh(spark, source_dir).silver_logs)
    pairs = SX.pair_play_stop(SX.play_events(events), SX.valid_stop_events(events))
    return SX.attach_rating(pairs, SX.valid_rate_events(events)).select(
        "session_id", "session_start", "duration_seconds", "rating")


def paused_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with at least one PAUSE and how many."""
    logs = _wh(spark, source_dir).silver_logs.filter(F.col("session_id").isNotNull())
    return SX.paused_sessions(logs).select("session_id", "pauses", "had_pause")


def title_engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title: sessions, viewers, completion, minutes and ratings."""
    facts = _sessions(spark, source_dir, ["content_id", "title"])
    return A.title_engagement_summary(facts)


def stream_quality_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of PLAY events per stream quality by month and device category."""
    return A.stream_quality_mix(_wh(spark, source_dir, persist_silver=False).silver_logs)


def recommend_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten titles for each viewer that they have not watched, from what viewers of the same titles watched."""
    return recommend(session_play_stop_pairs(spark, source_dir))


def peak_concurrent_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date: streams, the most that played at one moment, and that moment, to size delivery capacity."""
    return peak_concurrency(play_spans(_wh(spark, source_dir, persist_silver=False).silver_logs))


def account_plan_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose plan or price disagrees with their latest plan change, for the billing team to settle."""
    wh = _wh(spark, source_dir)
    return A.account_plan_mismatches(wh.silver_customers, wh.silver_history, LATEST_AS_OF)
