"""Phrase mining, tokenizer alignment and fingerprints against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer as JsonTokenizer
from xxhash import xxh64_intdigest

from reelhouse.llm import fingerprints, phrases
from reelhouse.llm.alignment import Tokenizer, align, alignment_report, pair_counts
from reelhouse.llm.fingerprints import fingerprint_groups, link_close
from reelhouse.llm.phrases import PhraseTrie, collocations
from tests.llm.test_text_operators import ODD, documents, prose


def expected_phrases(rows, first):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, uses in f.items():
        often = {p: a for p, a in uses.items() if len(p) > 1 and a >= 10}
        rest = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            cuts = [(1_000_000 * a * a // (uses[p[:k]] * uses[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rest.append((-score, -a, " ".join(p).encode(), uses[p[:k]], uses[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(rest)[:first])]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [phrases.TRIE_PHRASES, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    pick = random.Random(3)
    words = ["The", "cat", "Sat", "on", "über", "mat", "dog", "ran", "\x00", "a-b"]
    text = lambda: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", ". ", "\n", "!"]) for _ in range(60))
    rows = [(pick.choice(["en", "de", None, "und"]), text()) for _ in range(80)] + [("en", t) for t in ODD] + [(None, None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(5)
    assert sorted(map(tuple, collocations(frame, 30).collect())) == expected_phrases(rows, 30)
    assert collocations(frame.limit(0)).count() == 0


def test_trie_knows_its_phrases_only():
    draw = np.random.default_rng(2)
    phrase = np.unique(draw.zipf(1.3, (20_000, 2)) % 900, axis=0).astype(np.uint64) * np.uint64(7)
    trie = PhraseTrie.of(phrase[:, 0], phrase[:, 1])
    asked = np.stack(np.meshgrid(np.arange(0, 6300, 7), np.arange(0, 6300, 7)), -1).reshape(-1, 2).astype(np.uint64)
    states = trie.follow(trie.numbers(asked[:, 0]), trie.numbers(asked[:, 1]))
    known = set(map(tuple, phrase.tolist()))
    assert (states >= 0).tolist() == [tuple(a) in known for a in asked.tolist()]
    assert len(set(states[states >= 0].tolist())) == len(known)


def tokenizer_files() -> list[str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_tokens_align_as_brute_force_does(spark):
    files = tokenizer_files()
    a, b = Tokenizer.byte_pairs(files[0]), Tokenizer.pieces(files[1])
    texts = [*ODD[:-1], prose(5, 300), "Hello wonderful world, it's 2024!", "  two  spaces <|endoftext|> <s> <0x41>", "naïve café\n\nnew\tline ", "▁", "x" * 3000,
             "Hello wonderful world, it's 2024!", "Hello again"]
    json_tokenizer, model = JsonTokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    json_tokenizer.encode_special_tokens = True
    expected, linked = [], []
    for text in texts:
        one = json_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        other = model.encode(text) if text else []
        if b"".join(b.raw[i] for i in other) != (" " + (text or "")).encode():
            one = other = []
        ends_a, ends_b = (np.cumsum([0, *(len(t.raw[i]) for i in ids)]) for t, ids in ((a, one), (b, other)))
        cuts = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
        groups = ";".join("|".join(",".join(str(i) for i, end in zip(ids, ends[1:]) if start < end <= stop) for ids, ends in ((one, ends_a), (other, ends_b)))
                          for start, stop in zip(cuts, cuts[1:]))
        linked.append([(x, y) for i, x in enumerate(one) for j, y in enumerate(other) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]])
        expected.append((len(one), len(other), len(cuts) - 1 if one else 0, groups))
    frame = documents(spark, texts)
    got = {r.doc_id: r for r in align(frame, a, b).collect()}
    assert [(r.n_a, r.n_b, r.n_groups, r.groups) for r in (got[k] for k in range(len(texts)))] == expected
    docs = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    assert {(r.id_a, r.id_b): (r.docs, r.best) for r in pair_counts(align(frame, a, b), a, b).collect()} == {
        p: (n, n == most[p[0]]) for p, n in docs.items()}
    report = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment_report(frame, a, b).collect()}
    assert report == {k: (len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links)) for k, links in enumerate(linked)}
    assert alignment_report(frame.limit(0), a, b).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64)) if runs else 0


@pytest.mark.parametrize("long_list", [fingerprints.LONG_LIST, 5])
def test_fingerprints_link_as_brute_force_does(spark, monkeypatch, long_list):
    monkeypatch.setattr(fingerprints, "LONG_LIST", long_list)
    texts = list(ODD[:-1])
    for k in range(8):
        words = prose(700 + k, 150).split()
        texts.append(" ".join(words))
        for j in range(12):
            copy = list(words)
            copy[11 * j % 150] = "zzz"
            copy[17 * j % 150] = "yyy"
            texts.append(" ".join(copy[:150 - j % 3]))
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(documents(spark, texts)).collect()}
    assert got == {k: (f"{p:016x}", root[k]) for k, p in enumerate(prints)}
    assert 8 < len(set(root)) < len(texts) - 30
    assert fingerprint_groups(documents(spark, texts).limit(0)).count() == 0


def test_links_join_all_that_are_close():
    draw = np.random.default_rng(4)
    prints = np.uint64(2**63) ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (400, 3)).astype(np.uint64), axis=1)
    prints = np.unique(prints)
    prints = prints[np.argsort(np.bitwise_count(prints ^ fingerprints.REFERENCES[0]), kind="stable")]
    a, b = link_close(np.zeros(len(prints), np.int64), prints)
    assert len(a) < len(prints) and (np.bitwise_count(a ^ b) <= 64).all()
    root = {int(p): int(p) for p in prints}
    for x in root:
        for y in root:
            if (x ^ y).bit_count() <= 4 and root[x] != root[y]:
                old, new = root[x], root[y]
                root = {k: new if r == old else r for k, r in root.items()}
    assert len(prints) - len(a) == len(set(root.values()))
