"""Encode text into the pieces of a SentencePiece vocabulary and decode it again, without loss.

An Aho-Corasick automaton over all pieces reads a text once. At each character its output links give
every piece that ends there, longest first, and each relaxes the best score of that position. The path of
best scores is the encoding.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelhouse.llm.words import batch, pieces_of

_SPACE = "▁"  # stands for a space in pieces
_REMEMBERED = 600_000
_ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("text", pa.string())])


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by id with their scores; ``bytes_from`` is the id of the first of 256 byte pieces, if any.

    Scores are log probabilities. A vocabulary made by merges has ranks instead; they become log
    probabilities by Zipf's law, under which the piece of rank r is 1 / r times as frequent as the first.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    plain: tuple[bool, ...]
    unknown: int
    bytes_from: int | None

    @classmethod
    def read(cls, model_file: str) -> PieceVocabulary:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        first = next((i for i in ids if model.is_byte(i)), None)
        plain = tuple(not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids)
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            total = sum(1 / (1 - score) for score, is_plain in zip(scores, plain, strict=True) if is_plain)
            scores = [-log((1 - score) * total) for score in scores]
        return cls(tuple(map(model.id_to_piece, ids)), tuple(scores), plain, model.unk_id(), first)

    @cached_property
    def automaton(self) -> Automaton:
        automaton = Automaton()
        for i, (text, score) in enumerate(zip(self.texts, self.scores, strict=True)):
            if self.plain[i]:
                automaton.add_word(text, (len(text), i, score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def words_apart(self) -> bool:
        """Whether no piece goes on after a space that follows other characters."""
        return not any(_SPACE in text.lstrip(_SPACE) for text, plain in zip(self.texts, self.plain, strict=True) if plain)

    @cached_property
    def raw(self) -> list[bytes]:
        """What each piece stands for; control and unknown pieces stand for nothing."""
        first = self.bytes_from if self.bytes_from is not None else len(self.texts)
        return [bytes([i - first]) if first <= i < first + 256 else text.replace(_SPACE, " ").encode() if self.plain[i] else b""
                for i, text in enumerate(self.texts)]

    @cached_property
    def _unseen_score(self) -> float:
        return min((s for s, plain in zip(self.scores, self.plain, strict=True) if plain), default=0.0) - 10

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the highest sum of scores; of equal sums the one with longer last pieces."""
        n = len(text)
        best, came_by = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        settled = 0

        def settle(until: int) -> None:
            nonlocal settled
            while settled < until:
                settled += 1
                if best[settled - 1] + self._unseen_score > best[settled]:
                    best[settled], came_by[settled] = best[settled - 1] + self._unseen_score, (settled - 1, -1)

        # A real underline character is no space: it has no piece and is spelt in bytes.
        for end, (length, piece, score) in self.automaton.iter(text.replace(_SPACE, "\0").replace(" ", _SPACE)):
            settle(end)
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1], came_by[end + 1] = score, (end + 1 - length, piece)
        settle(n)
        path, at = [], n
        while at:
            start, piece = came_by[at]
            if piece >= 0:
                path.append(piece)
            elif self.bytes_from is None:
                path.append(self.unknown)
            else:
                path += [self.bytes_from + b for b in reversed(text[start:at].encode())]
            at = start
        return path[::-1]

    def encode(self, text: str, known: dict[str, list[int]]) -> array:
        """Ids for a text, which gets a space in front; ``known`` remembers the paths of words."""
        ids = array("i")
        if not text:
            return ids
        if not self.words_apart:
            ids.extend(self.best_path(" " + text))
            return ids
        spaces = " "
        for word in text.split(" "):
            if not word:
                spaces += " "
                continue
            path = known.get(word) if spaces == " " else self.best_path(spaces + word)
            if path is None:
                path = known[word] = self.best_path(" " + word)
            ids.extend(path)
            spaces = " "
        if len(spaces) > 1:
            ids.extend(self.best_path(spaces[1:]))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")[1:]


def encode_documents(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """For each row of ``documents(doc_id, text)``: doc_id, n_tokens, token_ids and the text decoded from them.

    The decoded text equals the given one if the vocabulary has byte pieces. Missing and empty texts
    have no tokens; a missing text stays missing.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for b in pieces_of(batches):
            ids, ends, texts = array("i"), [0], []
            for text in b["text"]:
                text = text.as_py()
                if len(known) > _REMEMBERED:
                    known.clear()
                own = vocabulary.encode(text or "", known)
                ids.extend(own)
                ends.append(len(ids))
                texts.append(None if text is None else vocabulary.decode(own))
            ends = np.array(ends, np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
            yield batch(_ENCODED, b["doc_id"], np.diff(ends), tokens, texts)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>, text string")
