"""Phrases whose words stand together more often than by chance, counted level by level.

No phrase is more frequent than a part of it, so only phrases all of whose parts are frequent need counting.
For each length, the frequent phrases one word shorter go to all tasks as double-array tries. A task
moves the states of all places of its texts through a trie together, one word at a time; where both parts of a
phrase end in a state, the phrase counts. Tasks count by sorting and Spark adds their counts up.

A trie has a bounded number of phrases. If there are more, they are dealt out to several, and each further
trie costs another reading of the texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelhouse.llm.words import batch, pieces_of, signed, utf8
from reelhouse.operators.keys import with_surrogate_key

LEAST_USES = 10
FIRST = 2000
TRIE_PHRASES = 1 << 23
NO_LANGUAGE = "und"
MARKS = 1 << 24  # bytes

_BREAK = b"."  # between pieces of text; no word has it
_BYTES = bytes(_BREAK[0] if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_SEED = 42  # of Spark's xxhash64
_TOGETHER = 1 << 20  # words that a task tells apart by numbers, which then have at most 21 bits
_WORDS_COUNTED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("uses", pa.int64())])


def _tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased, and a break between pieces."""
    return text.translate(_BYTES).replace(_BREAK, b" . ").split() if text else []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word, and of all words together without a word."""

    def counted() -> pa.RecordBatch:
        rows = [(lang, word, n) for (lang, own) in uses.items() for word, n in [*own.items(), (None, own.total())]]
        uses.clear()
        return batch(_WORDS_COUNTED, *(zip(*rows, strict=True) if rows else [[]] * 3))

    uses: dict[str, Counter] = defaultdict(Counter)
    for b in pieces_of(batches):
        for lang, text in zip(b["lang"].to_pylist(), utf8(b["text"]), strict=True):
            uses[lang].update(_tokens(text))
            uses[lang].pop(_BREAK, None)
        if sum(map(len, uses.values())) > 400_000:
            yield counted()
    yield counted()


def _settle(parent: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for each parent, so that ``base ^ label`` is a cell of its own for each child, and the number of cells."""
    sizes = np.bincount(parent)
    of = sizes[parent]
    wide = np.flatnonzero(sizes > 8)
    cells = 256 * (len(wide) + len(parent) // 128 + 1)
    base, taken = np.zeros(len(sizes), np.int64), np.zeros(cells, bool)
    base[wide] = 256 * np.arange(len(wide))
    taken[(base[parent] ^ label)[of > 8]] = True
    draw, left = np.random.default_rng(0), np.flatnonzero((of > 1) & (of <= 8))
    while len(left):  # all that are left try a random base together; those without a clash keep it
        own, place = np.unique(parent[left], return_inverse=True)
        base[own] = draw.integers(cells, size=len(own))
        at = base[parent[left]] ^ label[left]
        _, earliest = np.unique(at, return_index=True)
        clash = np.ones(len(left), bool)
        clash[earliest] = taken[at[earliest]]
        again = np.bincount(place, clash)[place] > 0
        taken[at[~again]] = True
        left = left[again]
    single = np.flatnonzero(of == 1)
    base[parent[single]] = np.flatnonzero(~taken)[:len(single)] ^ label[single]
    return base, cells


@dataclass
class PhraseTrie:
    """Frequent phrases of one or two words as a double array.

    ``words`` has the codes of all their words, in order; a word's number is its place there. The state of a first
    word is its number. The second one's number leads on in three steps of eight bits: from a state to the cell
    ``base[state] ^ step``, if its ``owner`` is that state. Cells are states, too, numbered after the words.
    """

    words: np.ndarray
    base: np.ndarray | None = None
    owner: np.ndarray | None = None

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray | None = None) -> PhraseTrie:
        if second is None:
            return cls(np.sort(first))
        trie = cls(np.unique(np.concatenate([first, second])))
        n = len(trie.words)
        phrases = np.sort(trie.numbers(first) << 24 | trie.numbers(second))
        levels = [np.arange(n), *(np.unique(phrases >> shift) for shift in (16, 8, 0))]
        starts = np.cumsum([0, *map(len, levels)])
        parent = np.concatenate([levels[1] >> 8, *(starts[k] + np.searchsorted(levels[k], levels[k + 1] >> 8) for k in (1, 2))])
        label = np.concatenate(levels[1:]) & 255
        base, cells = _settle(parent, label)
        state = np.concatenate([levels[0], n + (base[parent] ^ label)])
        trie.base, trie.owner = np.zeros(n + cells, np.int32), np.full(cells, -2, np.int32)
        trie.base[state[:len(base)]] = base
        trie.owner[state[n:] - n] = state[parent]
        return trie

    @property
    def length(self) -> int:
        return 1 if self.owner is None else 2

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for those in no phrase."""
        if not len(self.words):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at, -1)

    def follow(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The state that each one comes to with the next word, -1 where there is none."""
        if not len(self.words):
            return states
        for shift in (16, 8, 0):
            cells = self.base[states] ^ (numbers >> shift & 255)
            states = np.where(self.owner[cells] == states, len(self.words) + cells, -1)
        return states


class _Numbers(dict):
    """Numbers the words of a language as they come; ``codes`` has the codes of all numbers.

    Words that no frequent phrase can hold, by ``marks``, are like breaks and not remembered.
    """

    def __init__(self, lang: str, codes: list[int], marks: bytes):
        super().__init__({_BREAK: 0})
        self.seed, self.codes, self.marks = xxh64_intdigest(lang.encode(), _SEED), codes, marks

    def __missing__(self, word: bytes) -> int:
        code = xxh64_intdigest(word, self.seed)
        if not self.marks[code % len(self.marks)]:
            return 0
        self[word] = n = len(self.codes)
        self.codes.append(code)
        return n


def _add_up(keys: list[np.ndarray], uses: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return [found], [np.bincount(place, np.concatenate(uses), len(found)).astype(np.int64)]


def _count_phrases(trie: PhraseTrie, whole: bool):
    """Count phrases one word longer than those of the trie, which has all frequent ones if it is ``whole``."""
    length = trie.length + 1
    shifts = [np.uint64(21 * k) for k in range(length)]
    schema = pa.schema([(f"w{k}", pa.int64()) for k in range(length)] + [("uses", pa.int64())])
    marks = b"\1"
    if whole:
        table = np.zeros(MARKS, np.uint8)
        table[trie.words % np.uint64(MARKS)] = 1
        marks = table.tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers, words, keys, uses = [0], {}, [], [], []
        pause = np.zeros(1, np.int64)

        def look_up() -> None:
            """Find the phrases in the words gathered so far."""
            nonlocal keys, uses
            text = np.concatenate([*words, np.zeros(length, np.int64)])
            words.clear()
            # What a word means to the trie is looked up once, then dealt to its places.
            present, place = np.unique(text, return_inverse=True)
            known = trie.numbers(np.array([codes[n] for n in present], np.uint64))
            known = np.where(present > 0, known, -1)[place]
            states = known if length == 2 else trie.follow(known[:-1], known[1:])
            after = states[1:] >= 0 if whole else text[length - 1:] > 0
            at = np.flatnonzero((states[:-1] >= 0) & after)
            keys.append(reduce(np.bitwise_or, (text[at + k].astype(np.uint64) << s for k, s in enumerate(shifts))))
            uses.append(np.ones(len(at), np.int64))
            if sum(map(len, keys)) > 2 * _TOGETHER:
                keys, uses = _add_up(keys, uses)

        def counted() -> Iterator[pa.RecordBatch]:
            look_up()
            (found,), (n,) = _add_up(keys, uses)
            word = np.array(codes, np.uint64)
            yield from pieces_of([batch(schema, *(signed(word[(found >> s & np.uint64(2 * _TOGETHER - 1)).astype(np.int64)]) for s in shifts), n)], 100_000)

        for b in pieces_of(batches):
            for lang, text in zip(b["lang"].to_pylist(), utf8(b["text"]), strict=True):
                own = numbers.get(lang)
                if own is None:
                    own = numbers[lang] = _Numbers(lang, codes, marks)
                tokens = _tokens(text)
                for start in range(0, len(tokens), _TOGETHER // 2):
                    part = tokens[start:start + _TOGETHER // 2 + length - 1]
                    words += [np.fromiter(map(own.__getitem__, part), np.int64, len(part)), pause]
                    if len(codes) > _TOGETHER or sum(map(len, keys)) > _TOGETHER:
                        yield from counted()
                        codes, numbers, keys, uses = [0], {}, [], []
                        own = numbers[lang] = _Numbers(lang, codes, marks)
            if words:
                look_up()
        yield from counted()

    return count, ", ".join(f"{f.name} long" for f in schema)


def _frequent_phrases(texts: DataFrame, parts: DataFrame, columns: list[str]) -> DataFrame:
    """``(w0, w1, .., uses)`` of the frequent phrases, given those one word shorter, with the words' codes in ``columns``."""
    tries = max(1, -(-parts.count() // TRIE_PHRASES))
    counted = []
    for k in range(tries):
        own = parts.where(F.pmod(columns[0], F.lit(tries)) == k).select(columns).toArrow()
        trie = PhraseTrie.of(*(own[c].to_numpy().view(np.uint64) for c in columns))
        count, schema = _count_phrases(trie, tries == 1)
        counted.append(texts.mapInArrow(count, schema))
    words = [f"w{k}" for k in range(len(columns) + 1)]
    return reduce(DataFrame.union, counted).groupBy(words).agg(F.sum("uses").alias("uses")).where(
        F.col("uses") >= LEAST_USES).checkpoint()


def _cut(left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down; no factor is rounded before."""
    return F.expr(f"(1000000 * cast(a as decimal(14,0)) * cast(a as decimal(14,0))) div "
                  f"(cast({left} as decimal(14,0)) * cast({right} as decimal(14,0)))").cast("long")


def _scored(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of all phrases but those that mostly belong to a longer one."""
    named = lambda k: words.select(F.col("code").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("uses").alias(f"u{k}"),
                                   *["lang"] * (k == 0))
    longest = triples.select("w0", "w1", "uses").union(triples.select("w1", "w2", "uses")).groupBy("w0", "w1").agg(
        F.max("uses").alias("longer"))
    two = (
        pairs.join(longest, ["w0", "w1"], "left").where("longer is null or 100 * longer < 50 * uses")
        .join(named(0), "w0").join(named(1), "w1")
        .select("lang", F.concat_ws(" ", "word0", "word1").alias("phrase"), F.col("uses").alias("a"),
                F.col("u0").alias("l"), F.col("u1").alias("r"))
        .withColumn("score", _cut("l", "r"))
    )
    three = (
        triples.withColumnRenamed("uses", "a").join(pairs.toDF("w0", "w1", "u01"), ["w0", "w1"]).join(pairs.toDF("w1", "w2", "u12"), ["w1", "w2"])
        .join(named(0), "w0").join(named(1), "w1").join(named(2), "w2")
        .withColumn("early", _cut("u0", "u12")).withColumn("late", _cut("u01", "u2")).withColumn("is_late", F.col("late") < F.col("early"))
        .select("lang", F.concat_ws(" ", "word0", "word1", "word2").alias("phrase"), "a",
                F.when(F.col("is_late"), F.col("u01")).otherwise(F.col("u0")).alias("l"),
                F.when(F.col("is_late"), F.col("u2")).otherwise(F.col("u12")).alias("r"), F.least("early", "late").alias("score"))
    )
    return two.union(three)


def collocations(documents: DataFrame, first: int = FIRST) -> DataFrame:
    """The ``first`` phrases of each language of ``documents(lang, text)``: lang, rank, phrase, a, l, r, n, score.

    A phrase is two or three words of one piece of text, used ten times or more; punctuation and line ends
    separate pieces. ``a`` counts it, ``l`` and ``r`` its parts at the cut with the lowest score, and ``n`` all words
    of the language. The score is a * a / (l * r) in millionths. A phrase goes if a longer one that holds it has half
    its uses or more. Missing texts are empty; texts without a language are in ``und``.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    words = texts.mapInArrow(_count_words, "lang string, word string, uses long").groupBy("lang", "word").agg(
        F.sum("uses").alias("uses")).where(F.col("word").isNull() | (F.col("uses") >= LEAST_USES)).withColumn(
        "code", F.xxhash64("lang", "word")).checkpoint()
    totals = words.where("word is null").select("lang", F.col("uses").alias("n"))
    words = words.where("word is not null")
    pairs = _frequent_phrases(texts, words, ["code"])
    triples = _frequent_phrases(texts, pairs, ["w0", "w1"])

    placed = with_surrogate_key(_scored(words, pairs, triples), [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")], "place")
    starts = placed.groupBy("lang").agg(F.min("place").alias("start"))
    rank = F.col("place") - F.col("start") + 1
    return placed.join(starts, "lang").where(rank <= first).join(totals, "lang").select(
        "lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score")
