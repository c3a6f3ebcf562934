"""Stages of the corpus pipeline decide row by row, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group, reject_contaminated, reject_toxic
from tests.llm.test_text_operators import prose


def test_rows_go_by_themselves_whatever_their_doc_id(spark, tmp_path):
    copied, leaked, clean = prose(21, 60), prose(22, 60), prose(23, 60)
    folder = str(tmp_path)
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, copied), (None, copied), (7, copied), (7, copied), (7, clean), (8, leaked), (8, prose(24, 60)), (None, leaked + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).withColumn("row_id", F.monotonically_increasing_id())
    kept = keep_one_of_each_group(spark, docs, folder)
    assert sorted(r.row_id for r in kept.collect()) == [2, 4, 5, 6]
    assert sorted(r.row_id for r in reject_contaminated(spark, docs, folder).collect()) == [0, 1, 2, 3, 4, 6]


def test_first_stage_numbers_rows(spark, tmp_path):
    texts = [(k // 2, prose(30 + k, 40) + " grumph" * (k % 8 < 2)) for k in range(80)]  # an invented word that stands for an insult
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = reject_toxic(spark, spark.createDataFrame(texts, "doc_id long, text string"), str(tmp_path)).collect()
    assert kept and len({r.row_id for r in kept}) == len(kept)
