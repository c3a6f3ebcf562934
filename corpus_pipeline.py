"""From raw documents to training tokens, in stages that each work on what the one before kept.

``run`` applies all stages to ``documents.parquet`` of a folder and returns the tokens of every document
that stays. The first stage gives each row an id of its own, ``row_id``, by which later stages keep or drop
it: a doc_id can be missing or stand in several rows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.contamination import contamination_report
from reelhouse.llm.jobs import shared_vocabulary
from reelhouse.llm.near_copies import near_copy_groups
from reelhouse.llm.pieces import encode_documents
from reelhouse.llm.repeated_lines import drop_repeated_lines
from reelhouse.llm.toxicity import learn_toxic_words, without_toxic
from reelhouse.session import checkpoint_root


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a tagger trained on the labelled ones finds no toxic words in, and number their rows."""
    kept = without_toxic(docs, learn_toxic_words(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return kept.withColumn("row_id", F.monotonically_increasing_id())


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that repeat earlier ones out of the texts; documents left without any text go."""
    kept = drop_repeated_lines(docs).where((F.size("dropped_lines") == 0) | (F.trim("text") != "")).drop("dropped_lines")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest doc_id, if any has one."""
    groups = near_copy_groups(docs.select(F.col("row_id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    kept = docs.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(F.min(place).alias("first"))
    return docs.join(kept.select("first.row_id"), "row_id", "left_semi").select(docs.columns)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold passages of the benchmark."""
    report = contamination_report(docs.select(F.col("row_id").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(report.where("contaminated").select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that stay; the text decoded from the tokens comes along."""
    return encode_documents(docs, shared_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_lines),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
