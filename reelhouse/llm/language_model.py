"""Score texts with an n-gram trie in compact, memory-mapped levels.

The first level holds words, the next those that follow them, and so on up to the model's order. Successors
lie together under the words before them, in order, and an Elias-Fano sequence holds where each node's end:
one bit for each successor and one for each node. A word is found by the range of its context and a search
within it, among 32 bits of the words' codes. Probabilities are smoothed by Witten and Bell's rule: a
context with many different successors leaves more to the context one word shorter, and one never seen
leaves all to it. They are kept as 16-bit logarithms.

The trie is spread over parts by the 64-bit code of the first word; a frequent word is spread over several
by the word after it. Each part is counted, built and written to the shared folder by one task, and scoring
tasks map the files they need into memory.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.toxicity import is_held_out
from reelhouse.llm.words import WordCodes, batch, pieces_of, runs, signed, spaced_words, utf8

ORDER = 3  # a word's chance depends on the two before it
LEAST_PARTS = 64
BATCH_TEXTS = 4000
SAMPLED_TEXTS = 4000  # about so many tell which words are frequent; this steers the work, not the scores
_END = b""  # ends every text; no word is empty
_STEPS = 3000  # of the logarithm, for each unit
_CODE = np.uint64(0xFFFFFFFF)  # what tells successors of one context apart
_HALF = np.uint64(32)
_PACKED = pa.Codec("zstd")
_LEVELS = pa.list_(pa.binary())
_USED = pa.schema([("code", pa.int64()), ("uses", pa.int64())])
_COUNTED = pa.schema([("part", pa.int32()), ("codes", _LEVELS), ("uses", _LEVELS), ("followers", _LEVELS)])
_BUILT = pa.schema([("part", pa.int32()), ("file", pa.string()), ("layout", pa.string()), ("tokens", pa.int64()), ("words", pa.int64()),
                    ("shares", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64())), ("followers", pa.list_(pa.int64()))])
_SCORED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                     ("score", pa.float64())])


def _tokens(column: pa.Array, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the tokens of all texts, each with its end, and the number of each text's."""
    texts = [codes.of([*spaced_words(text), _END]) for text in utf8(column)]
    return np.concatenate(texts) if texts else np.zeros(0, np.uint64), np.array([len(t) for t in texts], np.int64)


def _still_to_come(sizes: np.ndarray) -> np.ndarray:
    """For each token of texts of these sizes, how many follow it in its text."""
    return np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum()) - 1


class FrequentWords:
    """Words too frequent for one part. Each has several shares, with codes of their own, and the word after it picks one."""

    def __init__(self, codes: np.ndarray, shares: np.ndarray):
        self.codes, self.shares = codes, shares
        self.first = np.cumsum(shares) - shares
        self.owner = np.repeat(np.arange(len(codes)), shares)
        number = (np.arange(len(self.owner)) - self.first[self.owner]).astype(np.uint64)
        self.share_codes = runs(np.column_stack([codes[self.owner], number]).ravel(), 2)[::2]

    @classmethod
    def of(cls, texts: DataFrame, parts: int) -> FrequentWords:
        """Those that make up half a part or more, by a sample: at most twice as many as parts."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes = WordCodes()
            for b in pieces_of(batches):
                found, uses = np.unique(_tokens(b["text"], codes)[0], return_counts=True)
                every = pa.array(np.r_[signed(found), 0], mask=np.arange(len(found) + 1) == len(found))  # null counts all
                yield batch(_USED, every, np.r_[uses, uses.sum()])

        sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(1, texts.count())), seed=1)
        top = sample.mapInArrow(count, "code long, uses long").groupBy("code").agg(F.sum("uses").alias("uses")).orderBy(
            F.desc("uses"), F.asc_nulls_first("code")).limit(2 * parts + 1).toArrow()
        if not len(top):
            return cls(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        codes, uses = top["code"][1:].to_numpy().view(np.uint64), top["uses"].to_numpy()
        shares = np.ceil(2 * parts * uses[1:] / max(1, uses[0])).astype(np.int64)
        order = np.argsort(codes)
        order = order[shares[order] > 1]
        return cls(codes[order], shares[order])

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the frequent words among tokens, and which they are."""
        if not len(self.codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word = np.minimum(np.searchsorted(self.codes, tokens), len(self.codes) - 1)
        at = np.flatnonzero(self.codes[word] == tokens)
        return at, word[at]

    def roots(self, tokens: np.ndarray) -> np.ndarray:
        """The code under which the trie has each token as a first word."""
        at, word = self.find(tokens)
        roots = tokens.copy()
        after = tokens[np.minimum(at + 1, len(tokens) - 1)] >> _HALF
        roots[at] = self.share_codes[self.first[word] + (after % self.shares[word].astype(np.uint64)).astype(np.int64)]
        return roots


def _add_up(keys: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, sorted, the place of each given key among them, and the sums of their uses."""
    found, place = np.unique(keys, return_inverse=True)
    return found, place, np.bincount(place, uses, len(found)).astype(np.int64)


def _pack(counts: np.ndarray) -> bytes:
    return _PACKED.compress(counts.astype(np.uint32).tobytes(), asbytes=True)


def _unpack(rows: list[list[bytes]], level: int, sizes: list[int]) -> np.ndarray:
    """The packed counts of a level, of these sizes, in one array."""
    return np.frombuffer(b"".join(_PACKED.decompress(row[level], 4 * n, asbytes=True) for row, n in zip(rows, sizes, strict=True)), np.uint32)


def _count(parts: int, order: int, frequent: FrequentWords):
    """Count the trie of each batch, one row for each part."""
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in pieces_of(batches, BATCH_TEXTS):
            tokens, sizes = _tokens(b["text"], codes)
            if not len(tokens):
                continue
            left, start = _still_to_come(sizes), np.arange(len(tokens))
            found, node, uses = np.unique(frequent.roots(tokens), return_inverse=True, return_counts=True)
            cuts = np.searchsorted((found >> shift).astype(np.int64), np.arange(parts + 1))
            levels = []
            for length in range(1, order):
                on = left[start] >= length
                start, node = start[on], node[on]
                below, node, below_uses = np.unique(
                    node.astype(np.uint64) << _HALF | tokens[start + length] & _CODE, return_inverse=True, return_counts=True)
                followers = np.bincount((below >> _HALF).astype(np.int64), minlength=len(found))
                levels.append((cuts, found, uses, followers))
                cuts = np.r_[0, np.cumsum(followers)][cuts]
                found, uses = below.astype(np.uint32), below_uses
            levels.append((cuts, found, uses, np.zeros(0, np.int64)))
            for part in np.flatnonzero(np.diff(levels[0][0])):
                own = [(slice(*cuts[part:part + 2]), *level) for cuts, *level in levels]
                yield batch(_COUNTED, [part], [[found[k].tobytes() for k, found, _, _ in own]], [[_pack(uses[k]) for k, _, uses, _ in own]],
                            [[_pack(followers[k]) for k, _, _, followers in own[:-1]]])

    return count


def _pointers(followers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the successors of each node end, as an Elias-Fano sequence, and the bits set before each 64 of it."""
    ends = np.cumsum(followers) + np.arange(len(followers))
    bits = np.zeros(-(-(int(ends[-1]) + 1) // 64) * 64 if len(ends) else 64, np.uint8)
    bits[ends] = 1
    pointers = np.packbits(bits, bitorder="little").view(np.uint64)
    return pointers, np.r_[0, np.cumsum(np.bitwise_count(pointers), dtype=np.int64)[:-1]].astype(np.uint32)


def _logarithms(chances: np.ndarray) -> np.ndarray:
    return np.round(-np.log(chances) * _STEPS).astype(np.uint16)


def _build(folder: str, order: int, frequent: FrequentWords):
    """Merge the counts of a part and write its levels to a new file in the shared folder."""

    def build(counts: pa.Table) -> pa.Table:
        codes, uses, followers = (counts[c].to_pylist() for c in ("codes", "uses", "followers"))
        levels, above = {}, None
        for level in range(order):
            seen = np.frombuffer(b"".join(row[level] for row in codes), np.uint32 if level else np.uint64)
            sizes = [len(row[level]) // seen.itemsize for row in codes]
            found, place, total = _add_up(above << _HALF | seen if level else seen, _unpack(uses, level, sizes))
            if level:
                owner = (found >> _HALF).astype(np.int64)
                different = np.bincount(owner, minlength=len(totals))
                levels[f"pointers{level - 1}"], levels[f"before{level - 1}"] = _pointers(different)
                whole = totals + different
                levels[f"chances{level}"] = _logarithms(total / whole[owner])
                if level > 1:  # of a first word, uses are kept instead
                    levels[f"left{level - 1}"] = _logarithms(np.where(different > 0, different / whole, 1))
                else:
                    roots_followers = different
            else:
                roots, roots_uses = found, total
                levels["uses"] = total.astype(np.min_scalar_type(total.max()))
            levels[f"codes{level}"] = found.astype(seen.dtype)
            if level < order - 1:
                above, totals = np.repeat(place, _unpack(followers, level, sizes)).astype(np.uint64), total

        layout, at, part = {}, 0, counts["part"][0].as_py()
        file = f"{folder}/{part}-{uuid4().hex}"  # a task that runs again writes another file
        store, path = fs.FileSystem.from_uri(file)
        store.create_dir(path.rpartition("/")[0])
        with store.open_output_stream(path) as out:
            for name, level in levels.items():
                layout[name] = (at, len(level), level.dtype.str)
                at += out.write(level.tobytes().ljust(-(-level.nbytes // 8) * 8, b"\0"))
        place = np.minimum(np.searchsorted(roots, frequent.share_codes), len(roots) - 1)
        shares = np.flatnonzero(roots[place] == frequent.share_codes)
        place = place[shares]
        return pa.Table.from_batches([batch(_BUILT, [part], [file], [json.dumps(layout)], [int(roots_uses.sum())], [len(roots) - len(shares)],
                                            [shares], [roots_uses[place]], [roots_followers[place]])])

    return build


@dataclass
class TriePart:
    """The levels of one part, mapped into memory."""

    file: str
    layout: str

    @cached_property
    def levels(self) -> dict[str, np.ndarray]:
        store, path = fs.FileSystem.from_uri(self.file)
        if isinstance(store, fs.LocalFileSystem):
            data = np.memmap(path, np.uint8, "r")
        else:  # the copy goes with the last process that maps it
            with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
                while piece := source.read(1 << 22):
                    copy.write(piece)
                copy.flush()
                data = np.memmap(copy.name, np.uint8, "r")
        return {name: data[at:at + n * np.dtype(kind).itemsize].view(kind, np.ndarray) for name, (at, n, kind) in json.loads(self.layout).items()}

    def find(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of first words and whether they are there."""
        known = self.levels["codes0"]
        place = np.minimum(np.searchsorted(known, roots), len(known) - 1)
        return place, known[place] == roots

    def _set_bits(self, level: int, places: np.ndarray) -> np.ndarray:
        """Where the n-th set bits of a level's pointers stand, counted from 0."""
        before = self.levels[f"before{level}"]
        block = np.searchsorted(before, places, "right") - 1
        bits, left = self.levels[f"pointers{level}"][block], places - before[block].astype(np.int64)
        at = block * 64
        for half in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            above = left >= low
            left = left - np.where(above, low, 0)
            bits = np.where(above, bits >> np.uint64(half), bits)
            at = at + above * half
        return at

    def _below(self, level: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the successors of the nodes at these places start and end: between the set bit before and their own."""
        start = np.where(places > 0, self._set_bits(level, np.maximum(places - 1, 0)) + 1, 0)
        bits = self.levels[f"pointers{level}"][start >> 6] >> (start & 63).astype(np.uint64)
        stop = start + np.bitwise_count(~bits & (bits - np.uint64(1)))  # zeros below the next set bit
        far = np.flatnonzero(bits == 0)
        stop[far] = self._set_bits(level, places[far])
        return start - places, stop - places

    def follow(self, level: int, places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words stand below nodes of a level, whether they do, and the number of different successors."""
        start, stop = self._below(level, places)
        known, wanted = self.levels[f"codes{level + 1}"], (words & _CODE).astype(np.uint32)
        low, high = start.copy(), stop.copy()
        searched = np.flatnonzero(low < high)
        while len(searched):
            middle = (low[searched] + high[searched]) // 2
            less = known[middle] < wanted[searched]
            low[searched[less]] = middle[less] + 1
            high[searched[~less]] = middle[~less]
            searched = searched[low[searched] < high[searched]]
        there = low < stop
        there[there] = known[low[there]] == wanted[there]
        return low, there, stop - start

    def chances(self, name: str, places: np.ndarray) -> np.ndarray:
        return np.exp(self.levels[name][places] / -_STEPS)


@dataclass
class LanguageModel:
    """The parts of a trie, the number of tokens and of different ones that it was built from, and its order.

    Of the frequent words, it has the uses and the number of different successors over all their shares.
    """

    parts: dict[int, TriePart]
    n_parts: int
    tokens: int
    words: int
    order: int
    frequent: FrequentWords
    frequent_uses: np.ndarray
    frequent_followers: np.ndarray

    def _by_part(self, roots: np.ndarray) -> Iterator[tuple[TriePart, np.ndarray]]:
        order = np.argsort(roots)  # neighbours in the trie are looked up together
        part = (roots[order] >> np.uint64(64 - (self.n_parts.bit_length() - 1))).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(self.n_parts + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            if int(k) in self.parts:
                yield self.parts[int(k)], order[cuts[k]:cuts[k + 1]]

    def chances(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of texts of these sizes: its uses in training, its chance by itself, and after those before it."""
        to_come, uses = _still_to_come(sizes), np.zeros(len(tokens), np.int64)
        # After contexts of each length: the token's own chance, and what the context leaves to shorter ones.
        seen, left = np.zeros((self.order, len(tokens))), np.ones((self.order, len(tokens)))
        at, word = self.frequent.find(tokens)
        whole = np.zeros(len(tokens), np.int64)
        whole[at] = self.frequent_uses[word] + self.frequent_followers[word]
        roots = self.frequent.roots(tokens)
        for part, own in self._by_part(roots):
            place, there = part.find(roots[own])
            own, place = own[there], place[there]
            uses[own] = part.levels["uses"][place]
            for length in range(1, self.order):
                on = to_come[own] >= length
                own, place = own[on], place[on]
                after = own + length
                below, there, followers = part.follow(length - 1, place, tokens[after])
                seen[length, after[there]] = part.chances(f"chances{length}", below[there])
                if length == 1:
                    total = part.levels["uses"][place].astype(np.int64) + followers
                    left[1, after] = followers / total
                    seen[1, after] *= np.where(whole[own] > 0, total / np.maximum(whole[own], 1), 1)
                else:
                    left[length, after] = part.chances(f"left{length - 1}", place)
                own, place = own[there], below[there]
        uses[at] = self.frequent_uses[word]
        going_on = to_come[at] > 0
        at, word = at[going_on], word[going_on]
        left[1, at + 1] = self.frequent_followers[word] / whole[at]
        alone = (uses + 0.1) / (self.tokens + 0.1 * (self.words + 1))
        chance = alone
        for length in range(1, self.order):
            chance = seen[length] + left[length] * chance
        return uses, alone, chance


def learn_language_model(texts: DataFrame, folder: str, order: int = ORDER) -> LanguageModel:
    """Count all of ``texts(text)`` and write the trie to ``folder``, which all executors must reach.

    A word's chance depends on the ``order - 1`` words before it; ``order`` is 2 or more. There are as many
    parts as shuffle partitions, rounded up to a power of two.
    """
    if order < 2:
        raise ValueError(f"order is {order}, but must be 2 or more")
    wanted = max(LEAST_PARTS, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = min(1 << 16, 1 << (wanted - 1).bit_length())
    texts = texts.select(F.col("text").cast("string"))
    frequent = FrequentWords.of(texts, parts)
    built = texts.mapInArrow(
        _count(parts, order, frequent), "part int, codes array<binary>, uses array<binary>, followers array<binary>"
    ).groupBy("part").applyInArrow(
        _build(folder, order, frequent),
        "part int, file string, layout string, tokens long, words long, shares array<long>, uses array<long>, followers array<long>").collect()
    uses, followers = np.zeros((2, len(frequent.codes)), np.int64)
    for r in built:
        word = frequent.owner[np.array(r.shares, np.int64)]
        np.add.at(uses, word, r.uses)
        np.add.at(followers, word, r.followers)
    return LanguageModel({r.part: TriePart(r.file, r.layout) for r in built}, parts, sum(r.tokens for r in built),
                         sum(r.words for r in built) + int((uses > 0).sum()), order, frequent, uses, followers)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of ``documents(doc_id, text)``: doc_id, n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of the whole text: ``base_score`` by single words, ``score`` by the
    trie. A missing or empty text is its end alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for b in pieces_of(batches, BATCH_TEXTS):
            tokens, sizes = _tokens(b["text"], codes)
            if not len(sizes):
                continue
            starts = np.cumsum(sizes) - sizes
            uses, alone, chance = model.chances(tokens, sizes)
            add = lambda values: np.add.reduceat(values, starts)
            yield batch(_SCORED, b["doc_id"], sizes, add((uses > 0).astype(np.int64)), add(np.log10(alone)), add(np.log10(chance)))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out_scores(documents: DataFrame, folder: str) -> DataFrame:
    """Score all documents by a model of the nine tenths that are not held out, with ``train_tokens``, its size."""
    model = learn_language_model(documents.where(~is_held_out(10, 0)), folder)
    return score_texts(documents, model).select(
        "doc_id", is_held_out(10, 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
