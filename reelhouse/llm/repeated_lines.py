"""Drop lines that repeat earlier ones, also with a few characters or, in long lines, words changed.

A short line is cut into one segment more than the character edits allowed, so a line within that distance
keeps one segment whole, near its place. Lines are listed under their segments, by length and number, and
look for others under the few substrings that can match.

In a long line, the number of words that may change grows with its length, so between the changes two
similar lines share a run of words, and longer lines share a longer one (SHARED_WORDS). Of so many words in a row,
the phrase with the least code is listed, which is the same phrase in both lines.

Many lines share a phrase and little else. So each line has a sketch: the parity of its words and of its character pairs,
of which an edit changes few. Lines of a list whose sketches are close are compared last, with a banded bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelhouse.llm.bits import BitTable
from reelhouse.llm.links import grouped_by_lists, turn
from reelhouse.llm.words import WordCodes, batch, pieces_of, runs, signed

MOST_EDITS = 2  # characters, in lines of any length
WORDS_AN_EDIT = 16  # one word in so many may also change
# Words in a row that two similar lines share if the longer one has fewer than ``below`` words. ``least`` is how few the
# other one can have, if the longer one is beyond the class before: (least, below, shared).
SHARED_WORDS = ((0, 32, 8), (30, 48, 10), (45, 1 << 31, 12))
PHRASE_WORDS = 5
LONG_WORDS = 26  # from here on, lines within MOST_EDITS characters share 8 words in a row, too
LEAST_CHARACTERS = 30  # shorter lines are copies only if they are equal
LEAST_WORDS = 3  # shorter lines of fewer words, such as headings, repeat without being copies

_SPARED = np.uint64(16)  # bits of a list's code; if two lists meet, they only have more pairs to compare
_LISTED = pa.schema([("code", pa.int64()), ("node", pa.int64()), ("own", pa.bool_())])
_WORD_MARKS = ("marks_0", "marks_1", "marks_2", "marks_3")
_SKETCH = ("words", "pairs", *_WORD_MARKS)
_SKETCHED = pa.schema([("node", pa.int64()), *((name, pa.int64()) for name in _SKETCH)])
_LINES = pa.schema([("node", pa.int64()), ("line", pa.string())])
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])
# Scripts written without spaces: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_SHORT_WORD = rf"[{_UNSPACED}]{{1,2}}|[^\s{_UNSPACED}]+"  # a word of these scripts has about two characters
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def words_of(line: str) -> list[str]:
    """Words between white space; in scripts without spaces, each character."""
    return _WORD.findall(line)


def within_edits(one: Sequence[str], other: Sequence[str], most: int) -> bool:
    """Whether ``most`` insertions, deletions and replacements can turn one text, or list of words, into the other.

    Bits hold the steps between neighbouring cells of the distance table, only for the band of cells
    around the diagonal that a short enough path can visit. The band moves down with each character.
    """
    if len(one) < len(other):
        one, other = other, one
    if len(one) - len(other) > most:
        return False
    if len(one) <= most:
        return True
    places: dict[str, int] = {}
    for k, character in enumerate(one):
        places[character] = places.get(character, 0) | 1 << k
    width = 2 * most + 2
    full, top = (1 << width) - 1, width - 1
    up, down, distance = full & ~((1 << top - most) - 1), 0, most
    edge = top - 1
    for k, character in enumerate(other):
        start = k + most - top
        found = places.get(character, 0)
        same = (found >> start if start >= 0 else found << -start) & full
        level = ((((same & up) + up) ^ up) | same | down) & full
        right_up, right_down = down | full & ~(level | up), level & up
        if k < len(one) - most:  # along the lower edge of the band
            distance += not level >> top & 1
        else:  # along the last row
            distance += (right_up >> edge & 1) - (right_down >> edge & 1)
            edge -= 1
        if distance > 2 * most + len(other) - len(one):
            return False
        up, down = right_down | full & ~(level >> 1 | right_up), level >> 1 & right_up
    return distance <= most


def _segments(length: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line of this length; later ones take what is left over."""
    size, longer = divmod(length, MOST_EDITS + 1)
    sizes = [size + (k > MOST_EDITS - longer) for k in range(MOST_EDITS + 1)]
    return [(sum(sizes[:k]), sizes[k]) for k in range(MOST_EDITS + 1)]


def _places(length: int) -> list[tuple[int, int, int, int]]:
    """(other length, segment number, start, size) of the substrings under which to look for lines.

    Other lines are as long or shorter. Edits before a segment move it by as many places at most, and so
    do edits behind it, seen from the end of the line.
    """
    found = []
    for other in range(max(LEAST_CHARACTERS, length - MOST_EDITS), length + 1):
        longer = length - other
        for k, (start, size) in enumerate(_segments(other)):
            low = max(0, start - k, start + longer - (MOST_EDITS - k))
            high = min(length - size, start + k, start + longer + (MOST_EDITS - k))
            found += [(other, k, at, size) for at in range(low, high + 1)]
    return found


def _parities(lines: list[str]) -> np.ndarray:
    """For each line of two characters or more, 63 bits: whether the pairs that fall on each are odd in number."""
    characters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(line) for line in lines])
    pairs = characters[:-1] * np.uint32(0x9E3779B1) ^ characters[1:] * np.uint32(0x85EBCA77)
    marks = np.uint64(1) << ((pairs * np.uint32(0xC2B2AE3D) >> np.uint32(8)) % np.uint32(63)).astype(np.uint64)
    marks[ends[:-1] - 1] = 0  # pairs across two lines
    return np.bitwise_xor.reduceat(marks, np.r_[0, ends[:-1]]).view(np.int64)


def _word_parities(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line, a row of 256 bits: whether the words that fall on each are odd in number.

    A word's second place in a line counts as another word, and so on, or else repeated words would cancel out.
    """
    line = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(codes)))
    order = np.lexsort((codes, line))
    new = np.r_[True, (codes[order[1:]] != codes[order[:-1]]) | (line[order[1:]] != line[order[:-1]])]
    places, own = np.arange(len(codes)), np.empty(len(codes), np.uint64)
    own[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    codes = (codes ^ own * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)
    marks = np.zeros((len(codes), len(_WORD_MARKS)), np.uint64)
    marks[np.arange(len(codes)), codes >> np.uint64(6) & np.uint64(3)] = np.uint64(1) << (codes & np.uint64(63))
    return np.bitwise_xor.reduceat(marks, starts).view(np.int64)


def _sketch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sketch of each line: how many words it has, and the parities of its character pairs and words."""
    known = WordCodes()
    for b in pieces_of(batches, 4000):
        lines = dict(zip(b["node"].to_pylist(), b["line"].to_pylist(), strict=True))
        # An empty word in front of each line leaves none without words, and falls on the same bit in all.
        words = [["", *words_of(line)] for line in lines.values()]
        sizes = np.array([len(own) for own in words])
        marks = _word_parities(known.of([w.encode() for own in words for w in own]), np.cumsum(sizes) - sizes)
        yield batch(_SKETCHED, lines, sizes - 1, _parities([*lines.values()]), *marks.T)


def _list_phrases(lines: dict[int, list[str]], shared: int, known: WordCodes) -> pa.RecordBatch:
    """List lines, given by their words, under the least phrase of each ``shared`` words in a row."""
    sizes = np.array([len(words) for words in lines.values()])
    line = np.repeat(np.arange(len(sizes)), sizes)
    found = runs(known.of([w.encode() for words in lines.values() for w in words]), PHRASE_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(found, shared - PHRASE_WORDS + 1).argmin(1) + np.arange(len(line) - shared + 1)
    at = np.unique(least[line[:len(least)] == line[shared - 1:]])
    return batch(_LISTED, signed(found[at] >> _SPARED), np.fromiter(lines, np.int64, len(lines))[line[at]], np.ones(len(at), bool))


def _list_segments(lines: dict[int, str], plans: dict[int, list[tuple[int, bool, int, int]]]) -> pa.RecordBatch:
    """List lines under their segments, ``own``, and under the substrings that can match others'."""
    codes, own, repeats = [], [], []
    for line in lines.values():
        length = len(line)
        if length not in plans:
            mine = {(k, start) for k, (start, _) in enumerate(_segments(length))}
            plans[length] = [(other << 8 | k, other == length and (k, at) in mine, at, at + size)
                             for other, k, at, size in _places(length)]
        for seed, is_own, start, end in plans[length]:
            codes.append(xxh3_64_intdigest(line[start:end], seed))
            own.append(is_own)
        repeats.append(len(plans[length]))
    return batch(_LISTED, signed(np.array(codes, np.uint64) >> _SPARED), np.repeat(np.fromiter(lines, np.int64, len(lines)), repeats), own)


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plans: dict[int, list[tuple[int, bool, int, int]]] = {}
    known = WordCodes()
    for b in pieces_of(batches, 4000):
        short, long = {}, {}
        for node, line in dict(zip(b["node"].to_pylist(), b["line"].to_pylist(), strict=True)).items():
            words = words_of(line)
            if len(words) < LONG_WORDS:
                short[node] = line
            if len(words) >= WORDS_AN_EDIT - 1:
                long[node] = words
        if short:
            yield _list_segments(short, plans)
        for least, below, shared in SHARED_WORDS:
            if own := {node: words for node, words in long.items() if least <= len(words) < below}:
                yield _list_phrases(own, shared, known)


def similar(one: str, other: str) -> bool:
    """Whether MOST_EDITS characters, or one word in WORDS_AN_EDIT of the longer line, turn one line into the other."""
    if within_edits(one, other, MOST_EDITS):
        return True
    words, others = words_of(one), words_of(other)
    most = max(len(words), len(others)) // WORDS_AN_EDIT
    return most > 0 and within_edits(words, others, most)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        kept = [(a, c) for a, one, c, other in zip(*(b[x].to_pylist() for x in ("a", "one", "b", "other")), strict=True)
                if similar(one, other)]
        yield batch(_PAIR, *(zip(*kept, strict=True) if kept else ([], [])))


def _may_be_similar() -> Column:
    """Whether the sketches of two lines of a list differ by no more than the edits allowed can change.

    Editing a character changes four character pairs and four words at most, as it can cut or join words; editing a
    word changes two words.
    """

    def apart(*names: str) -> Column:
        return reduce(Column.__add__, (F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in names))

    most = F.floor(F.greatest("words_a", "words_b") / WORDS_AN_EDIT)
    longer = F.abs(F.col("words_a") - F.col("words_b"))
    by_characters = (longer <= 2 * MOST_EDITS) & (apart("pairs") <= 4 * MOST_EDITS) & (apart(*_WORD_MARKS) <= 4 * MOST_EDITS)
    by_words = (longer <= most) & (apart(*_WORD_MARKS) <= 2 * most)
    return (F.col("own_a") | F.col("own_b")) & (by_characters | by_words)


def similar_lines(lines: DataFrame) -> DataFrame:
    """``(node, root)`` of groups of different lines that links between similar ones connect.

    ``lines`` has ``node``, a code of the line, and ``line``; it may hold a line many times.
    """
    listed = lines.mapInArrow(_list_lines, "code long, node long, own boolean").where("code is not null and node is not null").repartition("code")
    # Asking for every column, with the same filter, lets both sides of the join read the same exchange.
    met = listed.groupBy("code").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max("own").alias("any_own")).where("low < high and any_own")
    listed = listed.join(met.select("code").hint("shuffle_hash"), "code").groupBy("code", "node").agg(F.max("own").alias("own"))
    sketches = lines.mapInArrow(_sketch_lines, ", ".join(f"{name} long" for name in _SKETCHED.names)).dropDuplicates(["node"])
    listed = listed.join(sketches, "node").checkpoint()

    def pair_up(heads: DataFrame, others: DataFrame) -> DataFrame:
        one, other = (side.select("code", F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("own", *_SKETCH, "root")))
                      for side, name in ((heads, "a"), (others, "b")))
        return one.join(other, "code").where((turn("a") < turn("b")) & (F.col("root_a") != F.col("root_b")) & _may_be_similar()).select("a", "b").distinct()

    def compare(pairs: DataFrame) -> DataFrame:
        wanted = BitTable.of(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sent: set[int] = set()
            for b in batches:
                nodes = b["node"].to_numpy()
                new = [k for k in wanted.may_hold(nodes).nonzero()[0] if nodes[k] not in sent]
                sent.update(nodes[new])
                yield b.select(["node", "line"]).take(pa.array(new, pa.int64())).cast(_LINES)

        texts = lines.mapInArrow(read, "node long, line string").groupBy("node").agg(F.first("line").alias("line"))
        one, other = texts.toDF("a", "one"), texts.toDF("b", "other")
        return pairs.join(other, "b").join(one, "a").select("a", "one", "b", "other").mapInArrow(_close, "a long, b long")

    return grouped_by_lists(listed, pair_up, compare)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with a new ``text`` that leaves out lines seen before, and ``dropped_lines``, their numbers from 0.

    Of similar lines, the first in the order of doc_id and line number stays. Lines shorter than
    LEAST_CHARACTERS go only if they equal an earlier one and have LEAST_WORDS words. Missing texts stay missing; a text whose every line is repeated becomes
    empty. Rows with equal doc_id and text are one document and lose the same lines. A column named
    ``dropped_lines`` is replaced.
    """
    named = documents.drop("dropped_lines").withColumn("_row", F.xxhash64("doc_id", "text"))
    lines = named.select("_row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(
        (F.length("line") >= LEAST_CHARACTERS) | (F.size(F.regexp_extract_all("line", F.lit(_SHORT_WORD), F.lit(0))) >= LEAST_WORDS)
    ).withColumn("node", F.xxhash64("line"))
    places = lines.select("_row", "node", F.struct("doc_id", "_row", "at").alias("place"))
    groups = similar_lines(lines.where(F.length("line") >= LEAST_CHARACTERS).select("node", "line"))
    places = places.join(groups, "node", "left").select("_row", "place", F.coalesce("root", "node").alias("root"))
    first = places.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    dropped = places.join(first, "root").where("place > first").groupBy("_row").agg(
        F.sort_array(F.collect_set("place.at")).alias("dropped_lines"))
    kept = F.expr("array_join(filter(split(text, '\\n'), (line, at) -> not array_contains(dropped_lines, at)), '\\n')")
    return named.join(dropped, "_row", "left").withColumn(
        "text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(kept)
    ).withColumn("dropped_lines", F.coalesce("dropped_lines", F.array().cast("array<int>"))).select(
        *documents.drop("dropped_lines").columns, "dropped_lines")
