"""Jobs over the shared text tables: each reads its tables whole and returns a DataFrame."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.alignment import Tokenizer, alignment_report
from reelhouse.llm.archives import assemble_captures, capture_report, read_records, write_archives
from reelhouse.llm.contamination import contamination_report
from reelhouse.llm.fingerprints import fingerprint_groups
from reelhouse.llm.language_model import held_out_scores
from reelhouse.llm.near_copies import near_copy_groups
from reelhouse.llm.nearest import top_by_inner_product
from reelhouse.llm.phrases import collocations
from reelhouse.llm.pieces import PieceVocabulary, encode_documents
from reelhouse.llm.repeated_lines import drop_repeated_lines
from reelhouse.llm.sharding import place_rows
from reelhouse.llm.toxicity import toxicity_report
from reelhouse.llm.url_filter import judge_urls
from reelhouse.session import checkpoint_root

PIECE_MODEL = "piece_bpe_32k.model"  # in the folder that TOKENIZER_DIR names, like the next
BYTE_MODEL = "byte_bpe_50k.json"
SHARDS = tuple(f"shard-{k:03}" for k in range(64))
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_vocabulary() -> PieceVocabulary:
    """The public piece vocabulary of the corpus."""
    return PieceVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, so that evaluation stays honest."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, so that one of each can stay."""
    return near_copy_groups(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may enter the corpus, by its address alone."""
    return judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of each document; few documents move when the number of shards changes."""
    return place_rows(_table(spark, folder, "documents").select("doc_id"), "doc_id", SHARDS)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files in the shared folder, read them back and report each capture."""
    archive = f"{checkpoint_root(spark)}/warc-{uuid4().hex}"
    write_archives(_table(spark, folder, "pages"), archive)
    return capture_report(assemble_captures(read_records(spark, archive)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic and where, so that such text can be kept out."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one, to judge approximate indexes by."""
    return top_by_inner_product(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return encode_documents(_table(spark, folder, "documents"), shared_vocabulary())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier one already has."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a model of the others, to find text that reads unlike the corpus."""
    return held_out_scores(_table(spark, folder, "documents"), f"{checkpoint_root(spark)}/language-model-{uuid4().hex}")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest fixed phrases of each language, to find boilerplate and terms by."""
    return collocations(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies match in each document, to move models from one to the other."""
    models = os.environ["TOKENIZER_DIR"]
    return alignment_report(_table(spark, folder, "documents"), Tokenizer.byte_pairs(os.path.join(models, BYTE_MODEL)),
                            Tokenizer.pieces(os.path.join(models, PIECE_MODEL)))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to by its fingerprint."""
    return fingerprint_groups(_table(spark, folder, "documents"))
