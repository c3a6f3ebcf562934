"""Results do not depend on how rows are spread over partitions."""

from __future__ import annotations

import os

from reelhouse.jobs import analytics, gold
from tests.compare import rows_of_spark


def test_results_do_not_depend_on_partition_count(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            facts = gold.fact_viewing_sessions(spark, source)
            top = analytics.top_titles_by_month(spark, source)
            results.append((rows_of_spark(facts, facts.columns), rows_of_spark(top, top.columns)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
