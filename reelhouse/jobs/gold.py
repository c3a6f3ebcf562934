"""Gold-table and KPI jobs over a folder of raw exports stored as Parquet.

Each job takes a Spark session and the folder holding the four raw exports and returns a
DataFrame; nothing is collected except the one-row month bounds of the monthly KPIs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import kpis as K
from reelhouse.plans.context import Warehouse
from reelhouse.plans.gold import device_category
from reelhouse.session import ensure_checkpoint_dir

# Cut-off date of the point-in-time revenue figures and the churn-label month.
MRR_AS_OF = dt.date(2024, 12, 31)
DATA_PERIOD = (dt.date(2021, 1, 1), dt.date(2024, 12, 1))


def warehouse(spark: SparkSession, source_dir: str, persist_silver: bool = True) -> Warehouse:
    """Silver tables read by several branches are written once; single-use jobs skip that."""
    return Warehouse.from_parquet(spark, source_dir, persist_silver=persist_silver)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a frame that several aggregations read, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes for every date seen in events, plan changes, signups and plan starts."""
    return warehouse(spark, source_dir).dim_date


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles keyed 1..N in customer-id order; repeated ids keep a key per row."""
    return warehouse(spark, source_dir).dim_customer


def dim_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows keyed 1..N in content-id order with all cleansed attributes."""
    return warehouse(spark, source_dir).dim_content


def dim_subscription_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four plans with key, name, monthly price and tier."""
    return warehouse(spark, source_dir).dim_subscription_plan


def dim_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """The device codes with key, category, operating system and description, plus UNKNOWN."""
    return warehouse(spark, source_dir).dim_device


def fact_viewing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sessions with dimension and plan-in-force keys and watch measures, as the assembly joins give."""
    return warehouse(spark, source_dir).fact_viewing_sessions()


def fact_viewing_sessions_one_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """The viewing fact with exactly one row per valid session."""
    return warehouse(spark, source_dir).fact_sessions_one()


def fact_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan changes with customer, date and plan keys and six 0/1 event flags."""
    return warehouse(spark, source_dir).fact_subscriptions()


def kpi_completion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed session rows over all session rows of the viewing fact."""
    return K.completion_rate(warehouse(spark, source_dir).fact_viewing_sessions(keyed=False))


def kpi_avg_watch_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of rounded session minutes over the number of session rows."""
    return K.avg_watch_time(warehouse(spark, source_dir).fact_viewing_sessions(keyed=False))


def plan_engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion rate and average watch time per plan in force when people watched."""
    return K.plan_engagement_summary(warehouse(spark, source_dir).fact_viewing_sessions(keyed=False))


def kpi_monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: customers active last month, how many stayed active, and the rate."""
    facts = warehouse(spark, source_dir).fact_viewing_sessions(keyed=False)
    sessions = stored(facts.select("customer_id", "session_start"))
    return K.monthly_retention(sessions)


def kpi_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: customers paying last month, how many did not watch this month, and the rate."""
    wh = warehouse(spark, source_dir)
    sessions = stored(wh.fact_viewing_sessions(keyed=False).select("customer_id", "session_start"))
    return K.churn_rate(sessions, wh.silver_history)


def kpi_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active paying customers and their monthly recurring revenue at the year-end cut-off."""
    wh = warehouse(spark, source_dir, persist_silver=False)
    return K.mrr(wh.silver_customers, wh.silver_history, MRR_AS_OF)


def mrr_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying customers and MRR per plan at the end of each month of the data period."""
    wh = warehouse(spark, source_dir, persist_silver=False)
    return K.mrr_by_month(wh.silver_customers, wh.silver_history, *DATA_PERIOD)


def monthly_kpi_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dashboard row per month: viewers, sessions, completion, watch time, retention and churn."""
    wh = warehouse(spark, source_dir)
    sessions = stored(wh.fact_viewing_sessions(keyed=False).select(
        "customer_id", "session_start", "is_completed", "watch_time_minutes"))
    return K.monthly_kpi_board(sessions, wh.silver_history)


def kpis_by_device_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion, watch time and share of sessions per device category and start hour."""
    sessions = warehouse(spark, source_dir).fact_viewing_sessions(keyed=False)
    return K.engagement_with_share(sessions.withColumn("device_category", device_category()),
                                   ["device_category", "peak_hour"])
