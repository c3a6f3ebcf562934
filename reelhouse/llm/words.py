"""Words and word runs as 64-bit codes, for tasks that compare texts by their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

_REMEMBERED = 300_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
# Each byte as it stands in a plain word: lower-cased, or a space where it cannot stand in one.
PLAIN_BYTES = bytes(c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 32
                    for c in range(256))


def pieces_of(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds little beside its input."""
    for b in batches:
        for start in range(0, len(b), rows):
            yield b.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for a missing text."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(PLAIN_BYTES).split() if text else []


class WordCodes(dict):
    """Maps a word to its 64-bit code and remembers a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def runs(codes: np.ndarray, size: int) -> np.ndarray:
    """One code for each run of ``size`` words, in text order."""
    n = max(0, len(codes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out ^= codes[k:k + n]
        out *= _PRIME
        out ^= out >> _HALF
    return out


def shingle_set(codes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct runs of ``size`` words; a shorter text is one run, an empty one has none."""
    return np.unique(runs(codes, min(size, len(codes)))) if len(codes) else codes


def signed(codes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return codes.view(np.int64)


def batch(schema: pa.Schema, *columns: Iterable) -> pa.RecordBatch:
    """A record batch of these columns, in the schema's order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)
