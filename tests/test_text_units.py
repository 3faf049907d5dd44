"""Small hand-built cases for cleaning, segmentation, weighting, titles and keywords."""

from __future__ import annotations

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from tagweave.functions.hashing import java_hash_bucket
from tagweave.functions.keywords import clean_title, extract_title, merge_keywords
from tagweave.functions.text import first_line, flatten_content, normalize_whitespace
from tagweave.operators import counts as cnt
from tagweave.operators import segment as seg
from tagweave.operators import weighting as wt
from tagweave.operators.documents import latest_document_versions, prepare_documents
from tagweave.operators.topics_common import dominant_topic
from tagweave.sources.lexicon import lexicon_conflicts, load_pos_lexicon, load_word_lists, malformed_lexicon_lines


def one_col(spark, values, name="t", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


@pytest.mark.parametrize("text,norm,first,content", [
    ("\n \nT  \r\n\r\n  b\n", "T\n  b\n", "T", "T   b "),
    ("one line", "one line", "", "one line"),
    ("a\rb\nc", "a\rb\nc", "a\rb", "a b c"),
    ("   ", "   ", "", "   "),
    ("\n\n", "", "", ""),
    (None, "", "", ""),
    ("　　indented\t \n", "　　indented\n", "　　indented", "　　indented "),
])
def test_cleaning(spark, text, norm, first, content):
    df = one_col(spark, [text]).select(normalize_whitespace(F.col("t")).alias("n"))
    row = df.select("n", first_line(F.col("n")).alias("f"), flatten_content(F.col("n")).alias("c")).first()
    assert (row.n, row.f, row.c) == (norm, first, content)


def test_prepare_drops_empty_and_strips_scheme(spark):
    rows = [(1, "file:/a/1.txt", "s", "\n\n", None, None), (2, "file:/a/2.txt", "s", "   ", None, None),
            (3, "/a/3.txt", None, None, None, None)]
    feed = spark.createDataFrame(rows, "doc_id long, path string, source string, text string, "
                                       "updated_at timestamp, ingested_at timestamp")
    out = {r.doc_id: r for r in prepare_documents(feed).collect()}
    assert set(out) == {2}
    assert out[2].path == "/a/2.txt" and out[2].content == "   "


def test_latest_version_rules(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1)
    rows = [(1, "p", "s", "old", t0, t1), (1, "p", "s", "new", t1, t0), (1, "p", "s", "new", t1, t0),
            (2, "p", "s", None, t0, t0), (2, "p", "s", "b", t0, t0), (2, "p", "s", "a", t0, t0)]
    feed = spark.createDataFrame(rows, "doc_id long, path string, source string, text string, "
                                       "updated_at timestamp, ingested_at timestamp")
    got = {r.doc_id: r.text for r in latest_document_versions(feed).collect()}
    assert got == {1: "new", 2: "b"}


def _dictionaries(spark):
    lex = spark.createDataFrame(
        [(1, "\ufeff增值 v"), (2, "增值税 n"), (3, "税发\tn"), (4, "发票  n 12"), (5, "管理 vn"), (6, "企业 n\r"),
         (7, "   "), (8, "孤词")], "line_no long, line string")
    words = spark.createDataFrame([("stop", 1, "\ufeff的\r"), ("stop", 2, " 企业 "), ("ext", 1, "")],
                                  "list_name string, line_no long, line string")
    return lex, words, seg.Dictionaries.from_lines(lex, words)


def test_segmentation_and_filters(spark):
    _, _, d = _dictionaries(spark)
    docs = spark.createDataFrame([(1, "增值税发票管理的企业")], "doc_id long, content string")
    segs = [r.term for r in seg.segment_text(docs, d).orderBy("pos").collect()]
    assert segs == ["增值税", "发票", "管理", "的", "企业"]
    nostop = [r.term for r in seg.remove_stopwords(seg.segment_text(docs, d), d).orderBy("pos").collect()]
    assert nostop == ["增值税", "发票", "管理"]
    tagged = {r.term: r.pos_class for r in seg.tag_pos(seg.remove_stopwords(seg.segment_text(docs, d), d), d).collect()}
    assert tagged["管理"] == "v"
    kept = [r.term for r in seg.filtered_tokens(docs, d).orderBy("pos").collect()]
    assert kept == ["增值税", "发票"]


def test_segmentation_runs_and_separators(spark):
    _, _, d = _dictionaries(spark)
    docs = spark.createDataFrame([(1, "ABC12 发票，x增值税y 丂　发")], "doc_id long, content string")
    segs = [(r.pos, r.term) for r in seg.segment_text(docs, d).orderBy("pos").collect()]
    assert segs == [(0, "abc12"), (1, "发票"), (2, "x"), (3, "增值税"), (4, "y"), (5, "丂"), (6, "发")]


def test_tokenize_keeps_documents_without_terms(spark):
    _, _, d = _dictionaries(spark)
    docs = spark.createDataFrame([(1, "增值税"), (2, "的的"), (3, "   ")], "doc_id long, content string")
    got = {r.doc_id: (list(r.tokens), r.n_tokens) for r in seg.tokenize_documents(docs, d).collect()}
    assert got == {1: (["增值税"], 1), 2: ([], 0), 3: ([], 0)}


def test_lexicon_parsing(spark):
    lex, words, _ = _dictionaries(spark)
    got = {r.term: (r.tag, r.line_no) for r in load_pos_lexicon(lex).collect()}
    assert got["增值"] == ("v", 1) and got["发票"] == ("n", 4) and got["企业"] == ("n", 6)
    assert "孤词" not in got
    bad = {r.line_no: r.reason for r in malformed_lexicon_lines(lex).collect()}
    assert bad == {7: "blank", 8: "no tag"}
    lines = spark.createDataFrame([(1, "词 n"), (2, "词 v"), (3, "词 n"), (4, "同 a"), (5, "同 a")],
                                  "line_no long, line string")
    conflicts = [tuple(r) for r in lexicon_conflicts(lines).collect()]
    assert conflicts == [("词", 3, ["n", "v"], "n")]
    wl = sorted(tuple(r) for r in load_word_lists(words).collect())
    assert wl == [("stop", "企业"), ("stop", "的")]


def _weighting_tokens(spark):
    rows = [(1, ["tax", "tax", "invoice", "audit", "city"]), (2, ["tax", "invoice", "invoice", "refund", "city"]),
            (3, ["river", "flood", "flood", "dam", "city"]), (4, [])]
    return spark.createDataFrame(rows, "doc_id long, tokens array<string>")


def test_top_terms_and_ties(spark):
    toks = _weighting_tokens(spark)
    top = {(r.doc_id, r.rank): (r.term, round(r.score, 6)) for r in wt.top_tfidf(toks, 4).collect()}
    assert top[(1, 1)] == ("tax", 1.021651) and top[(1, 2)] == ("audit", 0.916291)
    assert top[(3, 1)] == ("flood", 1.832581) and top[(3, 2)] == ("dam", 0.916291) and top[(3, 3)] == ("river", 0.916291)
    assert not any(k[0] == 4 for k in top)
    collapsed = wt.collapse_tied_scores(wt.top_tfidf(toks, 4)).where("doc_id = 3").orderBy("rank").collect()
    assert [r.term for r in collapsed] == ["flood", "river", "city"]


def test_vocabulary_and_summary(spark):
    toks = _weighting_tokens(spark)
    vocab = cnt.build_vocabulary(cnt.term_counts(toks), 4)
    assert [(r.term_id, r.term) for r in vocab.orderBy("term_id").collect()] == [
        (0, "city"), (1, "invoice"), (2, "tax"), (3, "flood")]
    s = cnt.corpus_summary(toks, vocab).first()
    assert (s.n_docs, s.vocab_size, s.n_tokens) == (4, 4, 11)
    unlimited = cnt.build_vocabulary(cnt.term_counts(toks), -1)
    assert unlimited.count() == 8 and sorted(r.term_id for r in unlimited.collect()) == list(range(8))


def test_java_string_hash_buckets(spark):
    df = one_col(spark, ["tax", "税务", "Aa", "BB", "", "😀"])
    got = [r.b for r in df.select(java_hash_bucket(F.col("t")).alias("b")).collect()]

    def java(s):
        h = 0
        units = s.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
        h = h - (1 << 32) if h >= 1 << 31 else h
        return h % (1 << 18)
    assert got[:4] == [114603, 203347, 2112, 2112]
    assert got == [java(s) for s in ["tax", "税务", "Aa", "BB", "", "😀"]]


@pytest.mark.parametrize("content,title", [
    ("转发《关于发票管理的通知》 正文", "关于发票管理的通知"),
    ("《甲法》和《乙的通知》 正文", "甲法和乙的通知"),
    ("特急 关于调整税率的请示 正文意见", "关于调整税率的请示"),
    ("内部资料 工作会议纪要 第3号 正文", " 工作会议纪要 第3号"),
    ("学习《税收征管法》 正文", "税收征管法"),
    ("年度总结 正文", "年度总结 "),
    ("年度总结", ""),
    ("密特急级 正文", " "),
    ("特密级急 正文", "特急 "),
])
def test_titles(spark, content, title):
    got = one_col(spark, [content]).select(clean_title(extract_title(F.col("t"))).alias("x")).first().x
    assert got == title


def test_title_rules_on_long_text_are_linear(spark):
    long_text = "字" * 100_000
    df = one_col(spark, [long_text, long_text + " 尾"])
    start = time.time()
    got = [r.x for r in df.select(clean_title(extract_title(F.col("t"))).alias("x")).collect()]
    assert got == ["", long_text + " "]
    assert time.time() - start < 30


def test_merge_keywords_and_dominant_topic(spark):
    df = spark.createDataFrame([(["增值税", "发票", "增值税发票"], ["税率", "增值", "企业"])],
                               "a array<string>, b array<string>")
    assert df.select(merge_keywords(F.col("a"), F.col("b")).alias("k")).first().k == ["增值税", "发票", "税率", "企业"]
    mix = spark.createDataFrame([(1, [0.4, 0.2, 0.4]), (2, [0.1, 0.9, 0.0])], "doc_id long, distribution array<double>")
    got = {r.doc_id: (r.topic, r.rate) for r in dominant_topic(mix).collect()}
    assert got == {1: (2, 0.4), 2: (1, 0.9)}


def test_approximate_counts_are_within_bounds(spark):
    import random
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    rows = [(d, rnd.choices(words, weights, k=200)) for d in range(300)]
    toks = spark.createDataFrame(rows, "doc_id long, tokens array<string>").repartition(4)
    exact = {r.term: r.n for r in cnt.term_counts(toks).collect()}
    total = sum(exact.values())
    est = cnt.approx_distinct_terms(toks).first()
    assert abs(est.n_terms_est - len(exact)) <= 0.05 * len(exact)
    freq = {r.term: r.n_est for r in cnt.approx_frequent_terms(toks).collect()}
    for term, n in exact.items():
        if n >= 1.2 * 0.001 * total:
            assert term in freq
        if n < 0.8 * 0.001 * total:
            assert term not in freq
    assert all(abs(freq[t] - exact[t]) <= 0.0002 * total for t in freq)
    assert math.isfinite(total)


def test_long_blank_runs_are_cleaned_in_linear_time(spark):
    import time
    from tagweave.functions.text import normalize_whitespace
    df = spark.createDataFrame([("a" + " " * 80_000 + "b \n\n c",)], "t string")
    start = time.time()
    assert df.select(normalize_whitespace(df.t)).first()[0] == "a" + " " * 80_000 + "b\n c"
    assert time.time() - start < 20


def test_titles_equal_the_unanchored_rules(spark):
    """Made-up strings of the rules' own parts, line ends included."""
    plain = ["《.*?[^》]通知》", "关于.*?(通知|请示|意见|函)", "(?m)^.*(通知|请示|意见|函|号|纪要|安排表|处理表|编发)", "《.*?》", "(?m)^.*? "]
    draw = random.Random(4)
    parts = ["《", "》", "通知", "关于", "函", "号", " ", "\n", "\r\n", " ", "a", "文"]
    rows = [("".join(draw.choices(parts, k=draw.randint(0, 9))),) for _ in range(20_000)]
    df = spark.createDataFrame([*rows, (None,)], "t string")
    expected = F.coalesce(*(F.regexp_substr("t", F.lit(p)) for p in plain), F.lit(""))
    assert df.where(~extract_title(F.col("t")).eqNullSafe(expected)).limit(5).collect() == []


def test_title_of_many_opening_marks_takes_linear_time(spark):
    text = "《名》关于" * 40_000
    began = time.monotonic()
    assert spark.createDataFrame([(text,)], "t string").select(extract_title(F.col("t"))).first()[0] == "《名》"
    assert time.monotonic() - began < 20
