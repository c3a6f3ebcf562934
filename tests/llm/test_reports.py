"""Reports of the text operators against plain counts, held-out rules, and empty tables. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm.archives import assemble_captures, capture_report, read_records, write_archives
from reelhouse.llm.contamination import contamination_report
from reelhouse.llm.language_model import held_out_scores
from reelhouse.llm.near_copies import near_copy_groups
from reelhouse.llm.repeated_lines import drop_repeated_lines
from reelhouse.llm.sharding import place_rows
from reelhouse.llm.toxicity import toxicity_report
from reelhouse.llm.url_filter import judge_urls
from tests.llm.test_text_operators import ODD, documents, prose


def test_contamination_equals_plain_search(spark):
    pick = random.Random(12)
    words = lambda text: [w.lower() for w in re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    items = [(f"i{k}", prose(40 + k, pick.randrange(1, 25))) for k in range(12)] + [("i3", prose(50, 12)), ("z", "..."), (None, prose(51, 11))]
    texts = [*ODD[:-1]]
    for k in range(40):
        own = prose(80 + k, 30).split()
        found = pick.choice(items)[1].split()
        start = pick.randrange(len(found))
        texts.append(" ".join(own[:10] + found[start:start + pick.randrange(1, 20)] + own[10:]).title())
    rows = {r.doc_id: r for r in contamination_report(
        documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for k, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            for window in {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ():
                for i in range(len(own) - size + 1):
                    if tuple(own[i:i + size]) == window:
                        hit |= {*range(i, i + size)}
                        ids.add(name)
        assert (rows[k].n_words, rows[k].n_hit) == (len(own), len(hit)), text
        if None not in ids:
            assert (rows[k].n_items, rows[k].items_sha256) == (len(ids), sha256(",".join(sorted(ids)).encode()).hexdigest())


def test_base_scores_count_only_texts_that_are_not_held_out(spark, tmp_path):
    texts = [prose(200 + k, 20 + k) for k in range(40)] + ODD[:-1]
    tokens = [[*(t or "").lower().encode().split(), b""] for t in texts]
    held = [crc32(str(k).encode()) % 10 == 0 for k in range(len(texts))]
    uses = Counter(w for own, out in zip(tokens, held) if not out for w in own)
    total = uses.total()
    rows = {r.doc_id: r for r in held_out_scores(documents(spark, texts), str(tmp_path / "model")).collect()}
    assert any(held)
    for k, own in enumerate(tokens):
        base = sum(log10((uses[w] + 0.1) / (total + 0.1 * (len(uses) + 1))) for w in own)
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[k], len(own), sum(uses[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) and r.score < 0


def test_held_out_labels_teach_nothing(spark):
    texts = [prose(400 + k, 40) + " grumph vorpal" * (k % 4 == 0) for k in range(240)]  # invented words that stand for insults
    held = {k for k in range(240) if crc32(str(k).encode()) % 3 == 1}
    labels = lambda turned: spark.createDataFrame([(k, int((k % 4 == 0) != (turned and k in held))) for k in range(240)], "doc_id long, toxic int")
    right, wrong = ({r.doc_id: r for r in toxicity_report(documents(spark, texts), labels(turned)).collect()} for turned in (False, True))
    assert {k for k, r in right.items() if r.held_out} == held
    assert {k: r.score for k, r in right.items()} == {k: r.score for k, r in wrong.items()}
    assert all(r.predicted == int(k % 4 == 0) for k, r in right.items())
    clean = {r.score for k, r in right.items() if k % 4}
    assert len(clean) > 5 and 0 < max(clean) < 0.7  # clean texts are ranked, too


def test_payloads_come_back_from_archives(spark, tmp_path):
    pages = [(k, f"http://a.org/{k}", prose(600 + k, 400)) for k in range(3)] + [(9, "http://a.org/9", None)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    captures = assemble_captures(read_records(spark, str(tmp_path / "warc")))
    assert {r.c.decode() for r in captures.select(F.col("response.content").alias("c")).collect()} == {html or "" for _, _, html in pages}


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = documents(spark, ["x"]).limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "warc"))
    results = [near_copy_groups(none), drop_repeated_lines(none), place_rows(none.select("doc_id"), "doc_id", ["a", "b"]), judge_urls(pages, {"org/": "allow"}),
               held_out_scores(none, str(tmp_path / "model")), capture_report(assemble_captures(read_records(spark, str(tmp_path / "warc")))),
               toxicity_report(none, spark.createDataFrame([], "doc_id long, toxic int"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_all_stages_run_on_empty_and_odd_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    for name, texts in (("none", []), ("odd", [*ODD[:-1], prose(1, 50), prose(1, 50)])):
        folder = str(tmp_path / name)
        documents(spark, ["x"]).limit(0).union(documents(spark, texts) if texts else documents(spark, ["x"]).limit(0)).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        # Missing and empty texts are no copies of each other; the second of two equal texts goes.
        assert len(found) == (len(texts) - 1 if texts else 0)
