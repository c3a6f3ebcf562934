"""Text operators against brute force, round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha1
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import repeated_lines
from reelhouse.llm.archives import assemble_captures, capture_report, read_records, write_archives
from reelhouse.llm.contamination import contamination_report
from reelhouse.llm.language_model import learn_language_model, score_texts
from reelhouse.llm.near_copies import near_copy_groups
from reelhouse.llm.nearest import top_by_inner_product
from reelhouse.llm.pieces import PieceVocabulary, encode_documents
from reelhouse.llm.repeated_lines import drop_repeated_lines, similar, similar_lines, within_edits
from reelhouse.llm.sharding import fill_slots, place_rows
from reelhouse.llm.toxicity import fit_toxic_words, score_toxicity
from reelhouse.llm.url_filter import judge_urls, split_url

DOCUMENTS = "doc_id long, text string, n_words string"  # a column that operators also use inside
WORDS = [a + b for a in "bcdfglmnprst" for b in ("ado", "elo", "imi", "oru", "una")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCUMENTS)


ODD = [None, "", " \n ", "a", "ß Ünï 😀 ▁", prose(1, 30_000)]


def test_passages_count_once_and_only_whole(spark):
    item = prose(2, 14)
    words = item.split()
    texts = [f"{prose(3, 5)} {item.upper()}! {prose(4, 3)}", " ".join(words[:9]), " ".join(words[2:12]), "solo", *ODD]
    items = spark.createDataFrame([("b", item), ("a", item), ("c", "Solo"), ("n", None), (None, "solo")], "item_id string, text string")
    rows = {r.doc_id: r for r in contamination_report(documents(spark, texts), items).collect()}
    assert len(rows) == len(texts)
    assert [(rows[k].n_hit, rows[k].n_items, rows[k].contaminated) for k in range(5)] == [
        (14, 2, True), (0, 0, False), (10, 2, True), (1, 1, True), (0, 0, False)]
    assert contamination_report(documents(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_near_copies_link_as_brute_force_does(spark):
    texts = list(ODD)
    for k in range(12):
        base = prose(100 + k, 60).split()
        for j in range(k % 5 + 1):
            copy = list(base)
            for at in range(j):
                copy[at * 7] = "zzz"
            texts.append(" ".join(copy))
    texts += [texts[8]] * 3
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(documents(spark, texts)).collect()}
    assert got == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_edit_bound_agrees_with_the_distance_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    pick = random.Random(5)
    for _ in range(4000):
        a, b = ("".join(pick.choice("abc") for _ in range(pick.randrange(12))) for _ in range(2))
        most = pick.randrange(5)
        assert within_edits(a, b, most) == (distance(a, b) <= most), (a, b, most)


def test_repeated_lines_go_but_the_first(spark):
    line, other = prose(6, 12), prose(7, 12)
    texts = [f"{line}\nshort", f"{other}\n{line[:20]}X{line[21:]}", f"short\n{line[1:]}\n{line}", *ODD]
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == other and rows[2].text == "short"
    assert rows[2].dropped_lines == [1, 2]
    assert [rows[k].text for k in range(3, len(texts))] == ODD


def test_short_lines_go_if_equal_but_headings_stay(spark):
    chinese = "".join(map(chr, range(0x4E00, 0x4E0C)))
    texts = [f"See also\nAll rights kept.\n{chinese}\n{chinese[:4]}", f"See also\nAll rights kept.\nAll rights kept!\n{chinese}\n{chinese[:4]}"]
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: f"See also\nAll rights kept!\n{chinese[:4]}"}


def test_more_words_may_change_in_longer_lines(spark):
    pick = random.Random(11)
    lines = []
    for k in range(60):
        words = prose(300 + k, pick.randrange(10, 150)).split()
        lines.append(" ".join(words))
        for _ in range(2):
            copy = list(words)
            for _ in range(pick.randrange(1, 3 + len(words) // 14)):
                at = pick.randrange(len(copy))
                copy[at:at + pick.randrange(2)] = [pick.choice(WORDS)] * pick.randrange(2)
            lines.append(" ".join(copy))
    lines += ["ado " * 400, "ado " * 390, "".join(chr(0x4E00 + 7 * k) for k in range(40)), "".join(chr(0x4E00 + 7 * k) for k in range(1, 41))]
    lines = sorted({line for line in lines if len(line) >= 30})
    root = list(range(len(lines)))
    for a, one in enumerate(lines):
        for b in range(a):
            if root[a] != root[b] and similar(one, lines[b]):
                root = [root[b] if r == root[a] else r for r in root]
    found = {r.node: r.root for r in similar_lines(spark.createDataFrame(list(enumerate(lines)), "node long, line string")).collect()}
    assert [found.get(k, k) for k in range(len(lines))] == [root.index(r) for r in root]
    assert len(set(root)) < len(lines) - 40

    text = prose(12, 40)
    rows = drop_repeated_lines(documents(spark, [text, text.replace(text.split()[20], "entirely")])).collect()
    assert sorted(r.text for r in rows) == ["", text]


def test_lines_with_only_a_phrase_in_common_are_not_compared(spark, monkeypatch):
    compared = []

    def first_pairs(lists, pair_up, compare):
        lists = lists.withColumn("root", F.col("node"))
        compared.extend(map(tuple, pair_up(lists, lists).collect()))
        return lists.select("node", "root").limit(0)

    monkeypatch.setattr(repeated_lines, "grouped_by_lists", first_pairs)
    shared = prose(40, 12)
    lines = [f"{shared} {prose(500 + k, 28)}" for k in range(30)]
    lines += [lines[0].replace(lines[0].split()[30], "entirely"), *(f"{shared} " + f"{word} " * 28 for word in WORDS[:10])]
    similar_lines(spark.createDataFrame(list(enumerate(lines)), "node long, line string"))
    assert [sorted(pair) for pair in compared] == [[0, 30]]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = [v.tolist() for v in draw.normal(size=(300, 8))] + [[0.5] * 8] * 40
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    ids = np.arange(len(whole))
    expected = []
    for q in ids[::20]:
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    found = top_by_inner_product(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_by_inner_product(frame.limit(0), F.lit(True)).count() == 0


def test_pieces_decode_to_the_same_text(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = PieceVocabulary.read(os.path.join(folder, "piece_bpe_32k.model"))
    texts = [*ODD, "  two  spaces ", "<s> <0x0A>\t\0", "   "]
    rows = {r.doc_id: r for r in encode_documents(documents(spark, texts), vocabulary).collect()}
    assert [rows[k].text for k in range(len(texts))] == texts
    assert rows[0].n_tokens == rows[1].n_tokens == 0 and rows[3].n_tokens == 1


def test_urls_by_rule_then_by_words(spark):
    urls = [None, "no scheme", "http://A.Org/x?q#f", "http://a.org", "http://x.net/free-porn", "http://x.net/popcorn",
            "http://x.net/cheap/pills", "http://x.net/cheap/cheap", "http://b.a.org/bad/1"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.rule, r.verdict) for r in judge_urls(frame, {"org/": "allow", "a.org/bad": "block"}).collect()}
    assert [rows[k] for k in range(len(urls))] == [
        (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "block"),
        (None, "allow"), ("a.org/bad", "block")]
    assert split_url(urls[2]) == ("a.org", "/x")


def test_words_count_in_all_forms_and_more_in_host_names(spark):
    # Addresses made up for the test.
    blocked = ["http://x.net/sportsbooks", "http://royal-roulette.net/", "http://lucky-wagers.net/a", "http://x.net/cheapest/steroids"]
    allowed = ["http://x.net/wagers-of-war", "http://x.net/pill/pills", "http://x.net/cheap-discounts", "http://essex.net/cocktails"]
    frame = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(frame, {}).collect()}
    assert [rows[k].verdict for k in range(8)] == ["block"] * 4 + ["allow"] * 4
    assert rows[2].strict_terms == ["wager"] and rows[3].soft_terms == ["cheap", "steroid"]


def test_shards_are_even_and_stable(spark):
    few, more = (fill_slots([f"s{k}" for k in range(n)], 5003) for n in (10, 11))
    shares = np.bincount(few)
    assert shares.max() - shares.min() <= 1
    assert sum(a != b for a, b in zip(few, more, strict=True)) < 0.25 * len(few)
    placed = place_rows(spark.range(1000).withColumn("shard", F.lit("old")), "id", ["a", "b", "c"]).collect()
    assert len(placed) == 1000 and {r.shard for r in placed} == {"a", "b", "c"}


def test_captures_come_back_whole(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    pages = [(1, "http://a.org/x", long), (2, None, None), (3, "http://b.org", long), (4, "u", "short"), (5, "u", "short"), (6, "u", long)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    captures = assemble_captures(read_records(spark, str(tmp_path / "warc")))
    assert captures.where("request is null or response is null or metadata is null").count() == 0
    got = {tuple(r)[:5] for r in capture_report(captures).collect()}
    assert got == {(i, len(b := (h or "").encode()), sha1(b).hexdigest(), *(("revisit", 6) if h == long and i != 6 else ("response", None)))
                   for i, _, h in pages}


def test_tagger_finds_toxic_words_in_unseen_texts(spark):
    insults = ["vorpal", "snarky", "grumph"]  # invented words that stand for insults
    pick = random.Random(8)

    def text(k, toxic):
        words = prose(1000 + k, 80).split()
        for _ in range(3 * toxic):
            words[pick.randrange(80)] = pick.choice(insults)
        return " ".join(words)

    labels = [int(k % 4 == 0) for k in range(500)]
    texts = [text(k, y) for k, y in enumerate(labels)]
    model = fit_toxic_words([t.encode() for t in texts[:300]], labels[:300])
    rows = {r.doc_id: r for r in score_toxicity(documents(spark, texts[300:] + ODD), model).collect()}
    assert [int(rows[k].score >= 0.7) for k in range(200)] == labels[300:]
    assert all(rows[200 + k].score < 0.7 for k in range(len(ODD)))
    span = rows[0].spans[0]
    assert texts[300][span.start:span.end].split()[0] in insults


def test_model_prefers_word_order_it_has_seen(spark, tmp_path):
    seen = [prose(9, 200)] * 2 + ODD
    model = learn_language_model(documents(spark, seen), str(tmp_path / "model"))
    shuffled = " ".join(random.Random(1).sample(seen[0].split(), 200))
    rows = {r.doc_id: r for r in score_texts(documents(spark, [seen[0], shuffled, None, "never seen"]), model).collect()}
    assert model.tokens == sum(len((t or "").encode().split()) + 1 for t in seen)
    assert rows[0].score > rows[1].score and abs(rows[0].base_score - rows[1].base_score) < 1e-6
    assert rows[2].n_tokens == rows[2].n_known == 1 and rows[3].n_known == 1


def test_longer_contexts_count_up_to_the_order(spark, tmp_path):
    seen = ["ado belo cimi doru", "funa belo goru doru"] * 5 + ["cimi", "goru"]
    texts = ["ado belo cimi doru", "ado belo goru doru", "muna belo cimi doru", "muna belo goru doru"]
    scores = {}
    for order in (2, 3, 4):
        model = learn_language_model(documents(spark, seen), str(tmp_path / f"model-{order}"), order)
        scores[order] = [r.score for r in sorted(score_texts(documents(spark, texts), model).collect())]
    assert abs(scores[2][0] - scores[2][1]) < 1e-6
    for order in (3, 4):
        assert scores[order][0] > scores[order][1] + 0.5
        assert abs(scores[order][2] - scores[order][3]) < 1e-6  # an unseen context leaves all to the shorter one
    assert scores[4][0] > scores[3][0]


def test_scores_equal_plain_smoothing(spark, tmp_path):
    """Half of all words are one word here, so that its successors are spread over many parts."""
    pick = random.Random(3)
    often = lambda text: " ".join(w for word in text.split() for w in (["doru", word] if pick.random() < 0.8 else [word]))
    seen = [often(prose(700 + k % 30, 60)) for k in range(60)] + ODD
    texts = [*seen[:5], *(often(prose(900 + k, 40)) for k in range(10)), "doru", "doru doru doru never", None, ""]
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    for order in (2, 3, 4):
        model = learn_language_model(documents(spark, seen), str(tmp_path / f"smoothed-{order}"), order)
        assert len(model.frequent.codes) > 0 and model.frequent.shares.max() > 8
        uses = Counter(w for text in seen for w in tokens(text))
        after = {}
        for text in seen:
            own = tokens(text)
            for end in range(1, len(own)):
                for length in range(1, min(order - 1, end) + 1):
                    after.setdefault(tuple(own[end - length:end]), Counter())[own[end]] += 1
        for r in score_texts(documents(spark, texts), model).collect():
            own, total = tokens(texts[r.doc_id]), 0
            for end, word in enumerate(own):
                chance = (uses[word] + 0.1) / (uses.total() + 0.1 * (len(uses) + 1))
                for length in range(1, min(order - 1, end) + 1):
                    if found := after.get(tuple(own[end - length:end])):
                        chance = (found[word] + len(found) * chance) / (found.total() + len(found))
                total += log10(chance)
            assert abs(r.score - total) < 2e-4 * len(own), (order, texts[r.doc_id])
