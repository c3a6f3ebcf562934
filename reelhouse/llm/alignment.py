"""Which tokens of two tokenizers stand for the same bytes of a text, and how common each such pair is.

Both tokenizers encode the whole text. Where tokens of both end together and the next ones both begin with a
space, the text is cut; words repeat, so the windows between cuts do, too. Each task remembers how
it aligned a window, by the ids of its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from reelhouse.llm.words import batch, pieces_of
from reelhouse.session import checkpoint_root

# Splits text before merging: English endings, then runs of letters, digits, other signs and white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS_SENT = 1 << 23  # counts that go to all tasks at once

_REMEMBERED = 200_000
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])
_COUNTED = pa.schema([("pair", pa.int64()), ("docs", pa.int64())])
_SUMMED = pa.schema([("row", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64())])


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that puts a space before each text, and the bytes of each of its tokens."""

    model: Encoding | SentencePieceProcessor
    raw: tuple[bytes, ...]

    @classmethod
    def byte_pairs(cls, file: str) -> Tokenizer:
        """From a JSON file of a byte-level vocabulary whose ids are merge ranks. Its special tokens are not used."""
        with open(file, encoding="utf-8") as source:
            content = json.load(source)
        # Bytes that can't be printed stand as the characters from 256 on, in order.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printed}))}
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        raw = dict(zip(ranks.values(), ranks, strict=True))
        return cls(Encoding("byte pairs", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}),
                   tuple(raw.get(i, b"") for i in range(max(raw) + 1)))

    @classmethod
    def pieces(cls, file: str) -> Tokenizer:
        """From a SentencePiece model that puts a space before each text."""
        model = SentencePieceProcessor(model_file=file)
        texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
        return cls(model, tuple(bytes([int(t[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                                else t.replace("▁", " ").encode() for i, t in enumerate(texts)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of all tokens; none if their bytes are not the text's."""
        if isinstance(self.model, Encoding):
            ids = self.model.encode_to_numpy(" " + text, disallowed_special=())
            return ids if self.model.decode_bytes(ids) == b" " + text.encode() else ids[:0]
        ids = self.model.encode(text, num_threads=1)
        return np.array(ids if b"".join(map(self.raw.__getitem__, ids)) == b" " + text.encode() else [], np.uint32)


def _shared_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, whether one of the other tokenizer ends at the same byte; the last ones do."""
    at = np.searchsorted(ends_b, ends_a)
    in_a, in_b = ends_b[at] == ends_a, np.zeros(len(ends_b), bool)
    in_b[at[in_a]] = True
    return in_a, in_b


class _Windows(dict):
    """Remembers windows by the ids of both tokenizers: the groups as text and the code of each linked pair.

    A window is known by its ids of the first tokenizer and then those of the second, which are marked by a bit.
    """

    MARK = np.uint32(1 << 31)

    def __init__(self, a: Tokenizer, b: Tokenizer):
        super().__init__()
        self.sizes = [np.array([len(x) for x in t.raw], np.int64) for t in (a, b)]
        self.spaced = [np.array([x[:1] == b" " for x in t.raw]) for t in (a, b)]
        self.names = np.array([[f"{i}{end}" for i in range(max(map(len, self.sizes)))] for end in ",|;\n"], object)

    def cut(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[list[bytes]]:
        """The windows of each text, given its ids: they begin where tokens of both begin with a space."""
        ids = [np.concatenate(own) for own in zip(*texts, strict=True)]
        last = [np.cumsum([*map(len, own)]) - 1 for own in zip(*texts, strict=True)]
        shared = _shared_ends(*(size[own].cumsum() for size, own in zip(self.sizes, ids, strict=True)))
        places = [np.flatnonzero(own) for own in shared]
        anchor = np.logical_and(*(np.append(spaced[own[place[:-1] + 1]], True) for spaced, own, place in zip(self.spaced, ids, places, strict=True)))
        anchor[np.searchsorted(places[0], last[0])] = True
        stops = [place[anchor] + 1 for place in places]
        window = [np.repeat(np.arange(len(stop)), np.diff(stop, prepend=0)) for stop in stops]
        both = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
        both[np.arange(len(ids[0])) + np.append(0, stops[1])[window[0]]] = ids[0]
        both[np.arange(len(ids[1])) + stops[0][window[1]]] = ids[1] | self.MARK
        stop = (4 * (stops[0] + stops[1])).tolist()
        windows = [*map(both.tobytes().__getitem__, map(slice, [0, *stop], stop))]
        text_ends = (np.searchsorted(stops[0], last[0] + 1) + 1).tolist()
        return [windows[start:end] for start, end in zip([0, *text_ends], text_ends, strict=False)]

    def learn(self, windows: set[bytes]) -> None:
        """Align all windows that are new, in one go."""
        new = [*(windows - self.keys())]
        if not new:
            return
        both = np.frombuffer(b"".join(new), np.uint32)
        is_b = both >= self.MARK
        ids = [both[~is_b].astype(np.int64), (both[is_b] ^ self.MARK).astype(np.int64)]
        ends = [size[own].cumsum() for size, own in zip(self.sizes, ids, strict=True)]
        shared = _shared_ends(*ends)
        # A link covers the bytes from one end, of either tokenizer, to the next.
        either = np.sort(np.concatenate([ends[0], ends[1][~shared[1]]]), kind="stable")
        first, second = (own[np.searchsorted(end, either)] for own, end in zip(ids, ends, strict=True))
        links = (first * len(self.sizes[1]) + second).astype(np.uint64).tobytes()
        tokens_b = np.cumsum(is_b)[np.cumsum([len(w) for w in new]) // 4 - 1]
        last = ends[1][tokens_b - 1]
        stops = (8 * np.searchsorted(either, last, "right")).tolist()

        group = np.concatenate([2 * (np.cumsum(own) - own) + k for k, own in enumerate(shared)])
        mark = np.concatenate([shared[0].astype(np.int8), 2 * shared[1].astype(np.int8)])
        mark[len(ids[0]) + tokens_b - 1] = 3
        texts = "".join(self.names[mark, np.concatenate(ids)][np.argsort(group, kind="stable")]).split("\n")
        self.update(zip(new, zip(texts, map(links.__getitem__, map(slice, [0, *stops], stops)), strict=False), strict=True))


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on: most are zero and compress to little."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def align(documents: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """For each row of ``documents(doc_id, text)``: doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times.

    ``groups`` has the token ids between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``. Tokens that share
    bytes are linked; ``pairs`` has the linked pairs of ids, packed, and ``times`` how often each is linked. Missing
    and empty texts, and texts that a tokenizer alters, have no tokens.
    """
    def aligned(ids: tuple[np.ndarray, np.ndarray], windows: list[bytes], known: _Windows) -> tuple:
        found = [*map(known.__getitem__, windows)]
        groups = ";".join([w[0] for w in found])
        links = np.frombuffer(b"".join([w[1] for w in found]), np.uint64)
        pairs, times = np.unique(links, return_counts=True)
        return *map(len, ids), groups.count(";") + 1, len(links), groups, _packed(np.diff(pairs, prepend=np.uint64(0))), _packed(times)

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Windows(a, b)
        for rows in pieces_of(batches, 100):
            found = [(0, 0, 0, 0, "", b"", b"")] * len(rows)
            ids = {k: (a.encode(text), b.encode(text)) for k, text in enumerate(rows["text"].to_pylist()) if text}
            ids = {k: own for k, own in ids.items() if len(own[0]) and len(own[1])}
            if ids:
                windows = known.cut([*ids.values()])
                if len(known) > _REMEMBERED:
                    known.clear()
                known.learn(set(chain.from_iterable(windows)))
                for (k, own), parts in zip(ids.items(), windows, strict=True):
                    found[k] = aligned(own, parts, known)
            yield batch(_ALIGNED, rows["doc_id"], *(zip(*found, strict=True) if found else [[]] * 7))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align_all, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have each pair, added up within a task."""
    pairs, docs = [], []

    def add_up() -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(place, np.concatenate(docs), len(found)).astype(np.int64)

    for b in batches:
        for data in b["pairs"].to_pylist():
            pairs.append(_unpacked(data).cumsum())
            docs.append(np.ones(len(pairs[-1]), np.int64))
            if len(pairs) > 2000 or len(pairs[-1]) > 1_000_000:
                found, n = add_up()
                pairs, docs = [found], [n]
                if len(found) > 3_000_000:
                    yield batch(_COUNTED, found, n)
                    pairs, docs = [], []
    if pairs:
        yield batch(_COUNTED, *add_up())


def pair_counts(aligned: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """For each pair of linked ids: ``id_a``, ``id_b``, ``docs``, the documents that have it, and ``best``: no pair of ``id_a`` has more."""
    counts = aligned.select("pairs").mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")).select(
        F.expr(f"int(pair div {len(b.raw)})").alias("id_a"), F.expr(f"int(pair % {len(b.raw)})").alias("id_b"), "docs").checkpoint()
    most = counts.groupBy("id_a").agg(F.max("docs").alias("most"))
    return counts.join(most, "id_a").select("id_a", "id_b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _sum_counts(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """Add up the counts of each document's links, as far as their pairs are among these."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for own, times in zip(b["pairs"].to_pylist(), b["times"].to_pylist(), strict=True):
                own, times = _unpacked(own).cumsum(), _unpacked(times)
                at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
                there = np.where(pairs[at] == own, times, 0) if len(pairs) else np.zeros(0, np.int64)
                rows.append((int(there @ best[at]), int(there @ docs[at])) if len(there) else (0, 0))
            yield batch(_SUMMED, b["row"], *(zip(*rows, strict=True) if rows else [[]] * 2))

    return add


def alignment_report(documents: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """For each row of ``documents(doc_id, text)``, how its tokens align and how common its linked pairs are.

    ``n_best`` counts the links whose pair is the most common one of its first id in all documents, ties included;
    ``count_sum`` adds up for all links how many documents have their pair. ``groups_sha256`` is the digest of the groups,
    empty without tokens. Pairs are bounded by the two vocabularies; their counts go to the tasks in parts of bounded size.
    """
    spark, path = documents.sparkSession, f"{checkpoint_root(documents.sparkSession)}/alignment-{uuid4().hex}"
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    align(documents, a, b).select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times") \
        .write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = pair_counts(aligned, a, b).checkpoint()
    parts = max(1, -(-counts.count() // PAIRS_SENT))
    sums = []
    for k in range(parts):
        table = counts.where(F.col("id_a") % parts == k).select(
            (F.col("id_a").cast("long") * len(b.raw) + F.col("id_b")).alias("pair"), "docs", "best").toArrow().sort_by("pair")
        pairs, docs, best = (table[c].to_numpy() for c in ("pair", "docs", "best"))
        sums.append(aligned.select("row", "pairs", "times").mapInArrow(
            _sum_counts(pairs, docs, best.astype(np.int64)), "row long, n_best long, count_sum long"))
    summed = reduce(DataFrame.union, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(summed, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
