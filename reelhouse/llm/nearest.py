"""Exact top-k search by inner product over a pivot-distance index.

Each vector is kept with its nearest pivot, in the order of its distance to it. By the triangle inequality,
a vector in a ring around a pivot is at least as far from a query as the ring is from the query's own
distance to that pivot, and that bounds the inner product. A query starts with the ring at its own distance,
goes on outwards, and stops when no ring left can beat its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import batch

SCALE = 256
PIVOTS = 16
SAMPLED_VECTORS = 4096  # for choosing pivots and for each query's first bound
PART_VECTORS = 16_384
PACK_QUERIES = 256
_RING = 512

_KEYED = pa.schema([("vec_id", pa.int64()), ("cell", pa.int32()), ("distance", pa.float64()), ("vector", pa.binary())])
_PART = pa.schema([("cell", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("longest", pa.float64()),
                   ("ids", pa.binary()), ("distances", pa.binary()), ("vectors", pa.binary())])
_PACK = pa.schema([("cell", pa.int32()), ("nearest", pa.float64()), ("farthest", pa.float64()), ("reach", pa.float64()),
                   ("query_ids", pa.binary()), ("queries", pa.binary()), ("bounds", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones are filled up with zeros."""
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products; floating point is exact and faster while they are small enough."""
    largest = int(np.abs(one).max(initial=0)) * int(np.abs(other).max(initial=0)) * one.shape[1]
    return (one.astype(float) @ other.T.astype(float)).astype(np.int64) if largest < 1 << 53 else one @ other.T


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors[:, None, :] - pivots[None, :, :], axis=-1)


def _spread_out(sample: np.ndarray) -> np.ndarray:
    """Pivots far from each other: each next one is the vector farthest from those chosen."""
    chosen, apart = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of sorted batches in runs of one cell and ``most`` rows at most."""
    waiting: list[pa.RecordBatch] = []
    for b in batches:
        cells = b["cell"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            if waiting and waiting[0]["cell"][0].as_py() != cells[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            while start < end:
                room = most - sum(map(len, waiting))
                waiting.append(b.slice(start, min(room, end - start)))
                start += room
                if sum(map(len, waiting)) == most:
                    yield pa.Table.from_batches(waiting)
                    waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _vectors(run: pa.Table, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(run["vector"].to_pylist()), np.int64).reshape(-1, width)


def _expand(part: dict, pack: dict, width: int, k: int) -> Iterator[tuple[int, int, int]]:
    """The best of this part for each query of the pack, by rings outwards from the queries' distance."""
    ids, distances = np.frombuffer(part["ids"], np.int64), np.frombuffer(part["distances"])
    vectors = np.frombuffer(part["vectors"], np.int64).reshape(-1, width)
    query_ids = np.frombuffer(pack["query_ids"], np.int64)
    queries = np.frombuffer(pack["queries"], np.int64).reshape(-1, width)
    own, least = np.frombuffer(pack["bounds"]).reshape(2, -1).copy()
    lengths = (queries.astype(float) ** 2).sum(1)
    starts = np.arange(0, len(ids), _RING)
    ends = np.minimum(starts + _RING, len(ids))
    longest = np.maximum.reduceat((vectors.astype(float) ** 2).sum(1), starts)
    gaps = np.maximum(0, np.maximum(own[:, None] - distances[ends - 1], distances[starts] - own[:, None]))
    highest = (lengths[:, None] + longest - gaps ** 2) / 2 * (1 + 1e-12) + 1e-6
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    for ring in gaps.min(0).argsort(kind="stable"):
        active = np.flatnonzero(highest[:, ring] >= least)
        if not len(active):
            continue
        ring_ids = ids[starts[ring]:ends[ring]]
        scores = _scores(queries[active], vectors[starts[ring]:ends[ring]])
        for query, row in zip(active, scores, strict=True):
            good = np.flatnonzero((row >= least[query]) & (ring_ids != query_ids[query]))
            if len(good):
                top = good[np.lexsort((ring_ids[good], -row[good]))[:k]]
                best[query] = sorted([*best[query], *zip((-row[top]).tolist(), ring_ids[top].tolist(), strict=True)])[:k]
                if len(best[query]) == k:
                    least[query] = max(least[query], -best[query][-1][0])
    for query, found in zip(query_ids.tolist(), best, strict=True):
        yield from ((query, vec_id, -score) for score, vec_id in found)


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the k other rows with the highest scores.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become floor(256 * x). Equal scores
    rank by smaller vec_id. Vectors that are missing or hold a missing or non-finite component take no
    part, nor do rows without an id; short vectors count as filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                             F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("vec_id").isNotNull() & finite)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    drawn = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).toArrow()
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids, sample = drawn["vec_id"].to_numpy(), _whole(drawn["embedding"].combine_chunks(), width)
    pivots = _spread_out(sample)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, len(b), 1024):
                piece = b.slice(start, 1024)
                rows = _whole(piece["embedding"], width)
                apart = _distances(rows, pivots)
                cell = apart.argmin(1)
                yield batch(_KEYED, piece["vec_id"], cell, apart[np.arange(len(rows)), cell], [r.tobytes() for r in rows])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, PART_VECTORS):
            distances, rows = run["distance"].to_numpy(), _vectors(run, width)
            yield batch(_PART, [run["cell"][0].as_py()], [distances[0]], [distances[-1]], [(rows.astype(float) ** 2).sum(1).max()],
                        [run["vec_id"].to_numpy().tobytes()], [distances.tobytes()], [rows.tobytes()])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, PACK_QUERIES):
            ids, rows = run["vec_id"].to_numpy(), _vectors(run, width)
            scores = np.where(ids[:, None] == sample_ids, np.iinfo(np.int64).min, _scores(rows, sample)).astype(float)
            least = np.sort(scores, 1)[:, -k] if len(sample) > k else np.full(len(ids), -np.inf)
            reach = ((rows.astype(float) ** 2).sum(1) - 2 * least).max()
            for cell, own in enumerate(_distances(rows, pivots).T):
                yield batch(_PACK, [cell], [own.min()], [own.max()], [reach], [ids.tobytes()], [rows.tobytes()],
                            [np.stack([own, least]).tobytes()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k_row in range(len(b)):
                row = {name: b[name][k_row].as_py() for name in b.schema.names}
                found = list(_expand(row, row, width, k))
                if found:
                    yield batch(_FOUND, *zip(*found, strict=True))

    keyed = "vec_id long, cell int, distance double, vector binary"
    parts = vectors.select("vec_id", "embedding").mapInArrow(key, keyed).repartitionByRange("cell", "distance", "vec_id").sortWithinPartitions(
        "cell", "distance", "vec_id").mapInArrow(
        gather, "cell int, low double, high double, longest double, ids binary, distances binary, vectors binary")
    packs = vectors.where("asks").select("vec_id", "embedding").mapInArrow(key, keyed).repartitionByRange(
        "cell", "vec_id").sortWithinPartitions("cell", "vec_id").mapInArrow(
        ask, "cell int, nearest double, farthest double, reach double, query_ids binary, queries binary, bounds binary")
    gap = F.greatest(F.lit(0.0), F.col("nearest") - F.col("high"), F.col("low") - F.col("farthest"))
    found = parts.join(packs, "cell").where(gap * gap <= F.col("longest") + F.col("reach") + 1e-3).select(
        "ids", "distances", "vectors", "query_ids", "queries", "bounds").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
