"""Near copies by SimHash fingerprints of 64 bits, compared through tables of distances to fixed references.

Two fingerprints that differ in four bits or fewer agree in all bits of one of five parts, so each is listed
under its bits of every part. A crowded list is split again by parts of its other bits, until it is small or
its remaining bits bound it. Within a list, every fingerprint has its distances to the references. By the
triangle inequality, two whose distances to any reference differ by more than four bits cannot be close; only
what passes all references is compared itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelhouse.llm.links import components
from reelhouse.llm.words import batch, pieces_of, signed, spaced_words, utf8

SHINGLE_WORDS = 4
SEED = 42
CLOSE_BITS = 4
LONG_LIST = 1000
REFERENCES = np.array([xxh64_intdigest(b"reference %d" % k) for k in range(12)], np.uint64)

_PARTS = CLOSE_BITS + 1
# Six ways to deal 64 bits into parts; parts of two ways share few bits, so each way tells more of a list apart.
_WAYS = [[sum(1 << i for i in range(64) if way(i % _PARTS, i // _PARTS) % _PARTS == part) for part in range(_PARTS)]
         for way in (lambda x, y: x, lambda x, y: y, *(lambda x, y, m=m: x + m * y for m in range(1, _PARTS)))]
_COUNTED_TOGETHER = 1 << 16
_PRINTED = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def simhash(words: list[bytes]) -> int:
    """Each bit is 1 if it is set in over half of the hashes of all runs of four words, repeats included."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[SHINGLE_WORDS - 1:] or ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(text[start:end - 1], SEED) for start, end in zip([0, *ends], last, strict=False)),
                         np.uint64, len(last))
    ones = sum(np.unpackbits(hashes[k:k + _COUNTED_TOGETHER].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
               for k in range(0, len(hashes), _COUNTED_TOGETHER))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _print_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces_of(batches):
        prints = np.fromiter((simhash(spaced_words(t)) for t in utf8(b["text"])), np.uint64, len(b))
        yield batch(_PRINTED, b["doc_id"], signed(prints))


def _join(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked rows the smallest row that they reach; ``root`` holds that of every row so far."""
    while len(one):
        a, b = root[one], root[other]
        apart = a != b
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_close(codes: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints with equal codes; rows are sorted by code, then first reference."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    root, at, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        # Later rows are only farther from the first reference, so a row that fails here is done.
        at = at[(codes[at] == codes[at + step]) & (table[at + step, 0] - table[at, 0] <= CLOSE_BITS)]
        open_ = at[root[at] != root[at + step]]
        for k in range(1, len(REFERENCES)):
            open_ = open_[np.abs(table[open_, k] - table[open_ + step, k]) <= CLOSE_BITS]
        close = open_[np.bitwise_count(prints[open_] ^ prints[open_ + step]) <= CLOSE_BITS]
        _join(root, close, close + step)
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link whole lists; the last one of a batch may go on in the next."""
    codes, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for b in batches:
        codes = np.concatenate([codes, b["code"].to_numpy()])
        prints = np.concatenate([prints, b["print"].to_numpy().view(np.uint64)])
        whole = np.searchsorted(codes, codes[-1]) if len(codes) else 0
        yield batch(_LINK, *map(signed, link_close(codes[:whole], prints[:whole])))
        codes, prints = codes[whole:], prints[whole:]
    yield batch(_LINK, *map(signed, link_close(codes, prints)))


def _lists(prints: DataFrame) -> DataFrame:
    """``(code, print)``: close fingerprints stand together in one list at least."""
    rows = prints.select("print", F.lit(0).alias("path"), F.lit(0).cast("long").alias("agreed"))
    done = []
    for parts in _WAYS:
        masks = F.array(*(F.lit(int(np.uint64(m).astype(np.int64))) for m in parts))
        rows = rows.select("print", "path", "agreed", F.posexplode(masks).alias("part", "mask")).select(
            "print", (F.col("path") * _PARTS + F.col("part")).alias("path"), F.col("agreed").bitwiseOR(F.col("mask")).alias("agreed")
        ).withColumn("code", F.xxhash64("path", F.col("print").bitwiseAND(F.col("agreed"))))
        sizes = rows.groupBy("code").count().where("count > 1").checkpoint()
        done.append(rows.join(sizes.where(F.col("count") <= LONG_LIST), "code", "left_semi"))
        long = sizes.where(F.col("count") > LONG_LIST)
        rows = rows.join(long, "code", "left_semi").checkpoint()
        if rows.isEmpty():
            return reduce(DataFrame.union, done).select("code", "print")
    return reduce(DataFrame.union, [*done, rows.select(done[0].columns)]).select("code", "print")


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """For each row of ``documents(doc_id, text)``: doc_id, fingerprint in hex and component_id.

    Fingerprints link when at most four bits differ; ``component_id`` is the smallest doc_id that links reach.
    A text of fewer than four words is one run. Missing and empty texts have the fingerprint zero, which links
    like any other. A group of rows without ids has no component_id.
    """
    printed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _print_all, "doc_id long, print long").checkpoint()
    first = F.bit_count(F.col("print").bitwiseXOR(F.lit(int(REFERENCES[0].astype(np.int64)))))
    links = _lists(printed.select("print").distinct().checkpoint()).repartition("code").sortWithinPartitions("code", first).mapInArrow(
        _link_lists, "a long, b long")
    groups = components(links).withColumnRenamed("node", "print")
    found = printed.join(groups, "print", "left").select("doc_id", "print", F.coalesce("root", "print").alias("root")).checkpoint()
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "root").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
