"""Licence notices, token counts, quality measures and benchmark leaks against plain Python."""

from __future__ import annotations

import collections
import os
import random
import re
import time

from conftest import data_dir
from tagweave.llm import decontaminate, license_scan, quality, token_counts

SCHEMA = "doc_id long, text string, source string, hash string, id int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 else "a", "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_notices_are_found_with_and_without_errors(spark):
    texts = [None, "", "MIT License; mit-license", "Relased under the MIT Licence.", "gnu general\npublic  LICENSE " * 2,
             "submit license", "Licensed undr the Apache License, Version 2.0", "é cc by"]
    rows = {r.doc_id: r for r in license_scan.license_report(frame(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (0, 0, None, "", 0.0)
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (2, 0, 2, "mit")
    assert (rows[3].n_base, rows[3].labels) == (0, "mit") and 0 < rows[3].score < 1
    assert (rows[4].n_base, rows[4].last_word) == (2, 4)
    assert rows[5].labels == "" and rows[6].base_labels == "apache" and rows[7].first_word == 1
    assert license_scan.license_report(frame(spark, [])).count() == 0


def test_names_are_found_where_their_words_stand(spark):
    rng = random.Random(1)
    pool = "gnu general public license apache cc by mit License, the".split()
    texts = [rng.choice(["", "é"]).join(rng.choice([" ", "-", "\n"]) + rng.choice(pool) for _ in range(rng.randint(0, 200))) for _ in range(60)]
    names = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    for r in license_scan.license_report(frame(spark, texts)).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        at = [(i, label) for label, name in names.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))


def test_a_long_text_of_notices_takes_linear_time():
    search = license_scan.NoticeSearch(license_scan.NAMES + license_scan.NOTICES)
    took = []
    for n in (20_000, 80_000):
        began = time.perf_counter()
        assert sum(m["exact"] for m in search.matches(b" mit license" * n + b" ")) == n
        took.append(time.perf_counter() - began)
    assert took[1] < 12 * took[0]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "it's  I'll\n\n 12½ x²", "aaaaaaa", "a<|endoftext|> b", "中文 é 😀", "th" * 5000, "'re \t\n"]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame(spark, texts), token_counts.load_merges(path)).collect()}
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_quality_measures_equal_plain_python(spark):
    texts = [None, "", "a b", "one two three four five " * 4, "x y z\nx y z\n \n" * 3, "a|b # $ " * 6, " ".join(f"word{i}" for i in range(40))]
    for r in quality.quality_report(frame(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.kept == (r.doc_id == 6)
    assert quality.good_documents(frame(spark, texts)).columns == ["doc_id", "text", "source", "hash", "id"]


def test_host_rates_shrink_towards_the_corpus(spark):
    hosts = spark.createDataFrame([("small", 2, 2), ("bad", 1000, 900), ("good", 5000, 100)], "host string, n long, failed long")
    got = {r.host: r for r in quality.host_verdicts(hosts).collect()}
    assert got["bad"].bad and not got["good"].bad and got["small"].rate < 1


def test_contained_items_are_found(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [None, "x " * 500 + item.upper().replace(" ", ", ") + " y" * 500, item.replace("w0", "q"), item.replace("w10", "q"), "too short"]
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(frame(spark, texts), items).collect()}
    assert got == {(1, 1), (2, 1), (4, 2)}


def test_one_benchmark_leak_query_on_real_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    items = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet")
    assert all(0.8 <= r.containment <= 1 for r in decontaminate.contaminated(docs, items).collect())
