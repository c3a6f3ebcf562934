"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Documents carry the labels, so words are labelled first: in a toxic document, a word is toxic if it or
its beginning stands in toxic documents far more often than chance allows. The field learns from these
sequences. Its forward-backward marginals give each word a probability; a document's score is the
probability that at least one of its words is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelhouse.llm.words import PLAIN_BYTES, WordCodes, batch, pieces_of, plain_words, shingle_set, utf8

LABELLED_DOCUMENTS = 6000
SEQUENCES = 20_000
SEQUENCE_WORDS = 32
REJECTED_FROM = 0.7

_WEIGHTS = 1 << 18
_BEGINNINGS = (4, 5, 6)  # bytes
_SURPRISE = 30.0  # likelihood-ratio statistic; chance alone passes it for about one feature in 20 million
_REMEMBERED = 300_000
_DOUBT = 0.05  # less likely words do not add up over a long text
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def _without_copies(texts: Sequence[list[bytes]]) -> list[int]:
    """Numbers of the texts that are no near copies of earlier ones: words count by who wrote them, not by who copied."""
    codes, seen, kept = WordCodes(), set(), []
    for k, words in enumerate(texts):
        lowest = shingle_set(codes.of(words), 3)[:8].tolist()
        if 2 * len(seen.intersection(lowest)) < max(1, len(lowest)):
            kept.append(k)
        seen.update(lowest)
    return kept


def _features(word: bytes) -> list[bytes]:
    return [word + b"$", *(word[:n] for n in _BEGINNINGS if len(word) >= n)]


def _telling_features(texts: Sequence[list[bytes]], toxic: np.ndarray) -> set[bytes]:
    """Features that stand in toxic documents too often for chance."""
    seen_toxic = Counter()
    for words, label in zip(texts, toxic, strict=True):
        if label:
            seen_toxic.update({f for w in set(words) for f in _features(w)})
    seen = Counter(seen_toxic)
    for words, label in zip(texts, toxic, strict=True):
        if not label:  # features of clean documents alone tell nothing, and are most of all
            seen.update({f for w in set(words) for f in _features(w) if f in seen_toxic})
    share = toxic.mean()
    telling = set()
    for feature, k in seen_toxic.items():
        n = seen[feature]
        clean = (n - k) * np.log((n - k) / n / (1 - share)) if n > k else 0.0
        if k / n > 0.8 and 2 * (k * np.log(k / n / share) + clean) > _SURPRISE:
            telling.add(feature)
    return telling


@dataclass
class ToxicWords:
    """Weights of a two-state chain: features speak for the toxic state, ``steps[from, to]`` for changes."""

    weights: np.ndarray
    steps: np.ndarray
    bias: float

    def places(self, word: bytes) -> list[int]:
        return [xxh3_64_intdigest(f) % len(self.weights) for f in _features(word)]

    def evidence(self, word: bytes) -> float:
        return self.bias + float(self.weights[self.places(word)].sum())

    def marginals(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxic probability of each word, and expected changes of state, for rows of word evidence.

        Words beyond the end of a sequence have an evidence of minus infinity.
        """
        emit = np.stack([np.ones_like(evidence), np.exp(np.minimum(evidence, 50))], -1)
        step = np.exp(self.steps)
        n, length = evidence.shape
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = emit[:, 0] / emit[:, 0].sum(-1, keepdims=True)
        for t in range(1, length):
            now = forward[t - 1] @ step * emit[:, t]
            forward[t] = now / now.sum(-1, keepdims=True)
        for t in range(length - 2, -1, -1):
            now = (backward[t + 1] * emit[:, t + 1]) @ step.T
            backward[t] = now / now.sum(-1, keepdims=True)
        both = forward * backward
        toxic = (both[..., 1] / both.sum(-1)).T
        ahead = backward[1:] * emit.transpose(1, 0, 2)[1:]
        moves = forward[:-1, :, :, None] * step
        moves *= ahead[:, :, None, :]
        moves /= moves.sum((-1, -2), keepdims=True)
        real = np.isfinite(evidence.T[1:])
        return toxic, moves[real].sum(0)


def _sequences(values: np.ndarray, fill: float) -> np.ndarray:
    rows = -(-len(values) // SEQUENCE_WORDS)
    out = np.full(rows * SEQUENCE_WORDS, fill)
    out[:len(values)] = values
    return out.reshape(rows, SEQUENCE_WORDS)


def fit_toxic_words(texts: Sequence[bytes | None], labels: Sequence[int], rounds: int = 40) -> ToxicWords:
    """Label the words of these documents and fit the field to them by gradient ascent.

    Sequences with telling words are used first, also those of clean documents, then as many others,
    up to SEQUENCES in all. Without documents of both kinds nothing is toxic.
    """
    model = ToxicWords(np.zeros(_WEIGHTS), np.zeros((2, 2)), -6.0)
    once: dict[bytes, bytes] = {}  # texts share their words, which take far more memory than the places they stand in
    words = [[once.setdefault(w, w) for w in plain_words(t)] for t in texts]
    kept = _without_copies(words)
    words, toxic = [words[k] for k in kept], np.array([labels[k] for k in kept], bool)
    telling = _telling_features(words, toxic) if toxic.any() and not toxic.all() else set()
    if not telling:
        return model
    telling_parts, others = [], []
    for own, label in zip(words, toxic, strict=True):
        for start in range(0, len(own), SEQUENCE_WORDS):
            part = own[start:start + SEQUENCE_WORDS]
            marks = [not telling.isdisjoint(_features(w)) for w in part]
            (telling_parts if any(marks) else others).append((part, [label and mark for mark in marks]))
    kept = telling_parts[:SEQUENCES // 2]
    kept += others[::max(1, len(others) // len(kept))][:SEQUENCES // 2]

    known = {w: model.places(w) for part, _ in kept for w in part}
    places = [[known[w] for w in part] for part, _ in kept]
    at = np.array([p for part in places for word in part for p in word])
    per_word = np.array([len(word) for part in places for word in part])
    owner = np.repeat(np.arange(len(per_word)), per_word)
    real = np.zeros((len(kept), SEQUENCE_WORDS), bool)
    truth = np.zeros((len(kept), SEQUENCE_WORDS))
    for row, (part, tags) in enumerate(kept):
        real[row, :len(part)], truth[row, :len(part)] = True, tags
    state = truth.astype(int)
    moves = np.zeros((2, 2))
    np.add.at(moves, (state[:, :-1][real[:, 1:]], state[:, 1:][real[:, 1:]]), 1)

    speed = {"weights": np.full(_WEIGHTS, 1e-8), "steps": np.full((2, 2), 1e-8), "bias": 1e-8}
    evidence = np.full(real.shape, -np.inf)
    for _ in range(rounds):
        evidence[real] = model.bias + np.bincount(owner, model.weights[at], len(per_word))
        found, expected = model.marginals(evidence)
        error = (truth - found)[real]
        slopes = {"weights": np.bincount(at, error[owner], _WEIGHTS) - 0.01 * model.weights,
                  "steps": moves - expected - 0.01 * model.steps, "bias": error.sum()}
        for name, slope in slopes.items():
            speed[name] = speed[name] + slope ** 2
            setattr(model, name, getattr(model, name) + 0.5 * slope / np.sqrt(speed[name]))
    return model


def _spans(text: bytes, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of toxic words."""
    spans, last = [], -2
    for k, word in enumerate(re.finditer(rb"[^ ]+", text.translate(PLAIN_BYTES))):
        if toxic[k]:
            start, end = (len(text[:b].decode(errors="replace")) for b in word.span())
            if last == k - 1:
                spans[-1]["end"] = end
            else:
                spans.append({"start": start, "end": end})
            last = k
    return spans


def _judge(texts: list[bytes | None], model: ToxicWords, known: dict[bytes, float]) -> Iterator[tuple[float, np.ndarray]]:
    """Score and toxic words of each text; ``known`` remembers what words say."""
    for text in texts:
        if len(known) > _REMEMBERED:
            known.clear()
        evidence = []
        for word in plain_words(text):
            value = known.get(word)
            if value is None:
                value = known[word] = model.evidence(word)
            evidence.append(value)
        # Far from any evidence the field adds nothing to what single words say, so clean texts need no pass.
        if not evidence or max(evidence) < model.bias / 2:
            odds = exp(max(evidence)) if evidence else 0.0
            yield min(_DOUBT, odds / (1 + odds)), np.zeros(0, bool)
            continue
        toxic = model.marginals(_sequences(np.array(evidence), -np.inf))[0].ravel()[:len(evidence)]
        # Many small doubts don't add up, but the greatest still ranks a text among clean ones.
        yield float(max(toxic.max(), 1 - np.prod(1 - toxic[toxic > _DOUBT]))), toxic > 0.5


def score_toxicity(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """``doc_id, score, spans`` for each row of ``documents(doc_id, text)``.

    ``score`` is from 0 to 1; ``spans`` are the character offsets of words that are more likely toxic
    than not. Missing and empty texts score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for b in pieces_of(batches):
            texts, scores, spans = utf8(b["text"]), [], []
            for text, (value, toxic) in zip(texts, _judge(texts, model, known), strict=True):
                scores.append(value)
                spans.append(_spans(text, toxic) if toxic.any() else [])
            yield batch(_SCORED, b["doc_id"], scores, spans)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def without_toxic(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """The rows of ``documents``, with all columns, whose ``text`` scores below REJECTED_FROM."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for b in pieces_of(batches):
            yield b.filter(pa.array([value < REJECTED_FROM for value, _ in _judge(utf8(b["text"]), model, known)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def is_held_out(parts: int, part: int):
    """Whether a document's id falls into the part that no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def learn_toxic_words(documents: DataFrame, labels: DataFrame) -> ToxicWords:
    """Fit on labelled documents outside the held-out third, LABELLED_DOCUMENTS of them at most."""
    chosen = labels.where(~is_held_out(3, 1)).where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "toxic").limit(LABELLED_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").toArrow()
    return fit_toxic_words(utf8(sample["text"].combine_chunks()), sample["toxic"].to_pylist())


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document row: doc_id, held_out, score, predicted (1 from a score of 0.7) and spans."""
    return score_toxicity(documents, learn_toxic_words(documents, labels)).select(
        "doc_id", is_held_out(3, 1).alias("held_out"), "score", (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"), "spans")
