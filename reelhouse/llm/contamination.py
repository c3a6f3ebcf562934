"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document contains a window only if it
contains every shingle of it, so joining on one shingle, the rarest, loses nothing. Bounds on length
and position drop impossible matches, and the words themselves are compared last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.bits import BitTable
from reelhouse.llm.words import WordCodes, batch, pieces_of, plain_words, runs, signed, utf8

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

_WINDOWS = pa.schema([("window", pa.string()), ("size", pa.int32()), ("offset", pa.int32()),
                      ("code", pa.int64()), ("shingle", pa.int32()), ("item_id", pa.string())])
_MATCH = pa.struct([("code", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.string())])
_SCANNED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("matches", pa.list_(_MATCH))])


def _cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each window of each item."""
    codes = WordCodes()
    for b in batches:
        rows = []
        for item, text in zip(b["item_id"].to_pylist(), utf8(b["text"]), strict=True):
            words = plain_words(text)
            if not words:
                continue
            size, shingle = min(WINDOW_WORDS, len(words)), min(SHINGLE_WORDS, len(words))
            found = signed(runs(codes.of(words), shingle)).tolist()
            for start in range(len(words) - size + 1):
                window = b" ".join(words[start:start + size]).decode()
                rows += [(window, size, k, found[start + k], shingle, item) for k in range(size - shingle + 1)]
        yield batch(_WINDOWS, *(list(zip(*rows, strict=True)) or [[]] * len(_WINDOWS)))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(scanned, passages)`` for ``documents(doc_id, text)`` and ``benchmark(item_id, text)``.

    ``scanned`` has a row for each document row: row_id, doc_id, n_words. ``passages`` has a row for
    each occurrence of a window: row_id, start (word number from 0), size, window, item_ids. Missing
    and empty texts have no words and match nothing; items without an id match but are not named.
    """
    shingles = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        _cut_items, "window string, size int, offset int, code long, shingle int, item_id string").checkpoint()
    known = BitTable.of(shingles, "code")
    sizes = [r[0] for r in shingles.select("shingle").distinct().collect()]  # at most SHINGLE_WORDS values

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in pieces_of(batches):
            counts, matches = [], []
            for text in utf8(b["text"]):
                words = plain_words(text)
                coded, found = codes.of(words), []
                for size in sizes:
                    run = signed(runs(coded, size))
                    for at in known.may_hold(run).nonzero()[0].tolist():
                        lead = min(at, WINDOW_WORDS - size)
                        found.append({"code": int(run[at]), "at": at, "lead": lead,
                                      "around": b" ".join(words[at - lead:at + WINDOW_WORDS]).decode()})
                counts.append(len(words))
                matches.append(found)
            yield batch(_SCANNED, b["doc_id"], counts, matches)

    scanned = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, matches array<struct<code:long,at:int,lead:int,around:string>>"
    ).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    matches = scanned.select("row_id", "n_words", F.inline("matches"))

    rarity = matches.groupBy("code").agg(F.count(F.lit(1)).alias("uses"))
    windows = shingles.groupBy("window", "size").agg(F.collect_set("item_id").alias("item_ids"))
    # A window with a shingle that no document has occurs nowhere, so only complete windows remain.
    rarest = (
        shingles.select("window", "size", "shingle", "offset", "code").distinct()
        .join(rarity, "code", "left").groupBy("window", "size", "shingle")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "code", "offset")).alias("key"))
        .where("key.uses > 0").select("window", "size", "key.code", "key.offset")
    )
    start = F.col("at") - F.col("offset")
    passages = (
        matches.join(rarest, "code")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .where(F.expr("array_join(slice(split(around, ' '), lead - offset + 1, size), ' ') = window"))
        .select("row_id", start.alias("start"), "size", "window").distinct()
        .join(windows, ["window", "size"])
    )
    return scanned.drop("matches"), passages


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document row, how much of it is benchmark text and from which items.

    Columns: doc_id, n_words, n_hit (words inside any passage), n_items, items_sha256 (of the sorted
    item ids, comma-joined), contaminated. Repeated rows are reported once each.
    """
    scanned, passages = find_passages(documents, benchmark)
    passages = passages.checkpoint()
    # Passages in text order: each adds the words that no earlier one reached.
    ends = F.col("start") + F.col("size")
    before = Window.partitionBy("row_id").orderBy("start", "size", "window").rowsBetween(Window.unboundedPreceding, -1)
    words = (
        passages.withColumn("reached", F.coalesce(F.max(ends).over(before), F.lit(0)))
        .groupBy("row_id").agg(F.sum(F.greatest(F.lit(0), ends - F.greatest("start", "reached"))).alias("n_hit"))
    )
    items = (
        passages.select("row_id", F.explode("item_ids").alias("item")).distinct()
        .groupBy("row_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    names = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0))
    return scanned.join(words, "row_id", "left").join(items, "row_id", "left").select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
