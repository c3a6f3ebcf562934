"""Exact n-gram Jaccard join with adaptive multi-match prefixes.

All documents order their shingles alike, rare ones first. Two documents as similar as asked share at
least L shingles within their prefixes, if each prefix is L - 1 shingles longer than the shortest safe
one. A document whose prefix holds common shingles takes a longer prefix and so asks for more shared
shingles before a pair is compared; the cheapest length by estimate wins. Estimates only steer
the work: any order and any length give the same links.

Documents with equal shingle sets are one node, and each shingle lists the nodes that have it in their
prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelhouse.llm.bits import BitTable
from reelhouse.llm.links import grouped_by_lists, turn
from reelhouse.llm.words import WordCodes, batch, pieces_of, shingle_set, signed, spaced_words, utf8

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
MOST_MATCHES = 4
COMMON_KEPT = 1 << 18
COUNTED_TOGETHER = 2500  # documents; what only one of them has is rare
COMPARE_COST = 20

_SCANNED = pa.schema([("doc_id", pa.int64()), ("row_code", pa.int64()), ("set_key", pa.binary()), ("n", pa.int64()),
                      ("need", pa.int32()), ("prefix", pa.list_(pa.int64()))])
_COUNTED = pa.schema([("code", pa.int64()), ("uses", pa.int64())])
_SETS = pa.schema([("row_code", pa.int64()), ("shingles", pa.binary())])
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the most used shingles: COMMON_KEPT at most, sorted by code."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in pieces_of(batches, COUNTED_TOGETHER):
            sets = [shingle_set(codes.of(spaced_words(t)), SHINGLE_WORDS) for t in utf8(b["text"])]
            found, uses = np.unique(np.concatenate(sets), return_counts=True)
            often = uses > 1
            yield batch(_COUNTED, signed(found[often]), uses[often])

    top = texts.mapInArrow(count, "code long, uses long").groupBy("code").agg(F.sum("uses").alias("uses")).orderBy(
        F.desc("uses"), "code").limit(COMMON_KEPT).toArrow()
    codes = top["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], top["uses"].to_numpy()[order]


def _prefix(shingles: np.ndarray, common: np.ndarray, uses: np.ndarray) -> tuple[int, np.ndarray]:
    """The matches to ask for, and the prefix that makes asking for them safe."""
    n = len(shingles)
    least = -(-SIMILAR_PERCENT * n // 100)  # shingles shared with any similar document
    others = np.zeros(n, np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        others = np.where(common[at] == shingles, uses[at], 0)
        if others.any():
            order = np.lexsort((shingles, others))
            shingles, others = shingles[order], others[order]
    matches = np.arange(1, max(1, min(MOST_MATCHES, least)) + 1)
    ends = n - least + matches
    met = np.cumsum(others)[ends - 1]
    best = int(np.argmin(ends + met + COMPARE_COST * met / matches))
    return int(matches[best]), shingles[:ends[best]]


def _scan(documents: DataFrame) -> DataFrame:
    common, uses = _common_shingles(documents.select("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in pieces_of(batches):
            rows = []
            for text in utf8(b["text"]):
                found = shingle_set(codes.of(spaced_words(text)), SHINGLE_WORDS)
                need, prefix = _prefix(found, common, uses) if len(found) else (0, found)
                rows.append((xxh3_128_digest(found.tobytes()), len(found), need, signed(prefix)))
            yield batch(_SCANNED, b["doc_id"], b["row_code"], *(zip(*rows, strict=True) if rows else [[]] * 4))

    return documents.mapInArrow(
        scan, "doc_id long, row_code long, set_key binary, n long, need int, prefix array<long>"
    ).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()


def _shingle_sets(documents: DataFrame, wanted: BitTable) -> DataFrame:
    """The whole shingle sets of the rows that may be wanted; each task tells a repeated row once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sent = WordCodes(), set()
        for b in pieces_of(batches):
            rows = b["row_code"].to_numpy()
            new = {rows[k]: k for k in wanted.may_hold(rows).nonzero()[0] if rows[k] not in sent}
            sent.update(new)
            b = b.take(pa.array(new.values(), pa.int64()))
            yield batch(_SETS, b["row_code"], [shingle_set(codes.of(spaced_words(t)), SHINGLE_WORDS).tobytes() for t in utf8(b["text"])])

    return documents.select("row_code", "text").mapInArrow(read, "row_code long, shingles binary")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are as similar as asked."""
    for b in batches:
        kept = []
        for a, one, c, other in zip(*(b[x].to_pylist() for x in ("a", "one", "b", "other")), strict=True):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * shared >= SIMILAR_PERCENT * (len(one) + len(other) - shared):
                kept.append((a, c))
        yield batch(_PAIR, *(zip(*kept, strict=True) if kept else ([], [])))


def _compare(pairs: DataFrame, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are as similar as asked."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(ends, "node", "left_semi").select("node", "row_code").checkpoint()
    # Keyed by a code that each task can tell from its rows, sets are dealt out once and read by both joins.
    sets = _shingle_sets(documents, BitTable.of(wanted, "row_code"))
    return (
        pairs.join(wanted.toDF("a", "row_a"), "a").join(wanted.toDF("b", "row_b"), "b")
        .join(sets.toDF("row_b", "other"), "row_b").join(sets.toDF("row_a", "one"), "row_a")
        .select("a", "one", "b", "other").mapInArrow(_similar, "a long, b long")
    )


def _promising(matches: DataFrame) -> DataFrame:
    """Pairs that can still be similar, from a row for each shingle that two prefixes share.

    A shared shingle outside the prefixes comes after the last one inside, so what follows that
    place in the shorter rest bounds the shingles not yet seen.
    """
    unseen = F.least(F.col("n_a") - F.max("at_a"), F.col("n_b") - F.max("at_b")) - 1
    return (
        matches.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR_PERCENT)
        .groupBy("a", "b", "n_a", "n_b").agg(
            F.count(F.lit(1)).alias("shared"), F.first(F.least("need_a", "need_b")).alias("need"), unseen.alias("unseen"))
        .where("shared >= need")
        .where((F.col("shared") + F.col("unseen")) * (100 + SIMILAR_PERCENT) >= (F.col("n_a") + F.col("n_b")) * SIMILAR_PERCENT)
        .select("a", "b")
    )


def _side(lists: DataFrame, name: str) -> DataFrame:
    return lists.select("code", F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "need", "at", "earlier", "root")))


def _can_share_enough() -> Column:
    """Whether what two nodes may share before a common shingle, and from it on, is enough to be similar."""
    most = F.least("earlier_a", "earlier_b") + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return most * (100 + SIMILAR_PERCENT) >= (F.col("n_a") + F.col("n_b")) * SIMILAR_PERCENT


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """For each row of ``documents(doc_id, text)``: doc_id, n_shingles, component_id.

    Two texts link when their sets of five-word shingles have a Jaccard similarity of 0.8 or more.
    ``component_id`` is the smallest doc_id that links reach. A text of fewer words is one shingle;
    missing and empty texts have none and link with nothing. Rows without an id take part in links,
    and a group of only such rows has no component_id.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "row_code", F.xxhash64("doc_id", "text"))
    scanned = _scan(documents)
    nodes = scanned.where("n > 0").groupBy("set_key").agg(F.min("row_id").alias("node"))
    firsts = scanned.join(nodes.select("node"), F.col("row_id") == F.col("node"))

    lists = firsts.select("node", "n", "need", F.posexplode("prefix").alias("at", "code")).repartition("code")
    # Asking for every column lets both sides of the join read the same exchange.
    met = lists.groupBy("code").agg(F.min("node").alias("low"), *(F.max(c).alias(c) for c in ("node", "n", "need", "at"))).where(
        "low < node and n is not null and need is not null and at is not null").select("code")
    # What two nodes share before a common shingle stands in both prefixes, so in these lists.
    earlier = F.row_number().over(Window.partitionBy("node").orderBy("at")) - 1
    lists = lists.join(met.hint("shuffle_hash"), "code").withColumn("earlier", earlier).checkpoint()

    def pair_up(heads: DataFrame, others: DataFrame) -> DataFrame:
        return _promising(_side(heads, "a").join(_side(others, "b"), "code").where(
            (turn("a") < turn("b")) & (F.col("root_a") != F.col("root_b")) & _can_share_enough()))

    groups = grouped_by_lists(lists, pair_up, lambda pairs: _compare(pairs, documents, firsts))

    found = scanned.select("doc_id", "n", "row_id", "set_key").join(nodes, "set_key", "left").join(
        groups, "node", "left").select("doc_id", "n", F.coalesce("root", "node", "row_id").alias("root")).checkpoint()
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
