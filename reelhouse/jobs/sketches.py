"""Approximate dashboard jobs over a folder of raw exports stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas as S
from reelhouse.plans import sketches as K
from reelhouse.plans.context import Warehouse, read_raw_table


def approx_distinct_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct viewers per title and month (HyperLogLog sketch)."""
    facts = Warehouse.from_parquet(spark, source_dir).fact_sessions_one(keyed=False, carry=["content_id"])
    return K.approx_distinct_viewers(facts)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate active customers per month and device category."""
    return K.approx_monthly_active_customers(Warehouse.from_parquet(spark, source_dir).fact_viewing_sessions(keyed=False))


def approx_watch_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of session minutes per plan and month."""
    return K.approx_watch_time_quantiles(Warehouse.from_parquet(spark, source_dir).fact_sessions_one(keyed=False))


def approx_top_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles with more than 1% of all events, in one pass."""
    return K.approx_top_titles(read_raw_table(spark, source_dir, S.LOGS))
