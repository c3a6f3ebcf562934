"""Publishing jobs: refresh the warehouse from raw tables and expose gold to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas as S
from reelhouse.plans import refresh as R
from reelhouse.plans.context import read_raw_table
from reelhouse.session import scratch_path
from reelhouse.sources.store import TableStore

# Example of caller SQL over the published gold views: engagement per plan in force.
PLAN_ENGAGEMENT_SQL = """
SELECT p.plan_name,
       COUNT(*) AS sessions,
       AVG(CASE WHEN f.is_completed = 1 THEN 1.0 ELSE 0.0 END) AS completion_rate,
       AVG(CAST(f.watch_time_minutes AS DOUBLE)) AS avg_watch_time
FROM gold.fact_viewing_sessions f
JOIN gold.dim_subscription_plan p ON f.plan_key = p.plan_key
GROUP BY p.plan_name
"""


def _refreshed_store(spark: SparkSession, source_dir: str) -> TableStore:
    root = scratch_path(spark, "warehouse")
    raw = {t: read_raw_table(spark, source_dir, t) for t in S.SOURCE_TABLES}
    R.refresh_from_tables(spark, raw, root)
    return TableStore(spark, root)


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from the raw tables, then create or replace the seven gold views in ``gold``."""
    return R.publish_gold(spark, _refreshed_store(spark, source_dir))


def query_gold(spark: SparkSession, source_dir: str, sql: str = PLAN_ENGAGEMENT_SQL) -> DataFrame:
    """Publish gold, then run ``sql`` over it."""
    R.publish_gold(spark, _refreshed_store(spark, source_dir))
    return R.query_gold(spark, sql)
