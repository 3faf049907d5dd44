"""Laws checked on generated inputs against short Python models."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagweave.functions.keywords import merge_keywords
from tagweave.functions.text import normalize_whitespace
from tagweave.operators import segment as seg

WS_TEXT = st.text(alphabet=st.sampled_from(list(" \t\n\r\x0b\x0cab　")), max_size=30)
HAN = st.text(alphabet=st.sampled_from(list("甲乙丙丁戊")), min_size=1, max_size=12)


def _python_normalize(t: str) -> str:
    t = re.sub(r"^[ \t\n\x0b\f\r]*\n", "", t)
    return re.sub(r"[ \t\n\x0b\f\r]*\n", "\n", t)


@settings(max_examples=15, deadline=None)
@given(st.lists(WS_TEXT, min_size=1, max_size=20))
def test_normalize_matches_model_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_whitespace(F.col("t")).alias("n"))
    rows = once.select("n", normalize_whitespace(F.col("n")).alias("twice")).collect()
    assert [r.n for r in rows] == [_python_normalize(t) for t in texts]
    assert all(r.n == r.twice for r in rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="abc", min_size=1, max_size=3), max_size=6), min_size=1, max_size=8))
def test_merged_keywords_never_contain_each_other(spark, lists):
    df = spark.createDataFrame([(x, list(reversed(x))) for x in lists], "a array<string>, b array<string>")
    for row in df.select(merge_keywords(F.col("a"), F.col("b")).alias("k")).collect():
        k = row.k
        assert len(k) <= 8
        assert not any(i != j and k[i] in k[j] for i in range(len(k)) for j in range(len(k)))


def _fmm(text: str, words: set[str], longest: int) -> list[str]:
    out, i = [], 0
    while i < len(text):
        for n in range(min(longest, len(text) - i), 0, -1):
            if n == 1 or text[i:i + n] in words:
                out.append(text[i:i + n])
                i += n
                break
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(HAN, min_size=1, max_size=6), st.sets(st.text(alphabet="甲乙丙丁戊", min_size=2, max_size=4), max_size=8))
def test_segmentation_is_forward_maximum_matching(spark, texts, words):
    lex = spark.createDataFrame([(i + 1, f"{w} n") for i, w in enumerate(sorted(words))] or [(1, "")],
                                "line_no long, line string")
    wl = spark.createDataFrame([("ext", 1, "")], "list_name string, line_no long, line string")
    d = seg.Dictionaries.from_lines(lex, wl)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, content string")
    got = {}
    for r in seg.segment_text(docs, d).collect():
        got.setdefault(r.doc_id, []).append((r.pos, r.term))
    longest = max([len(w) for w in words] or [1])
    for i, t in enumerate(texts):
        tokens = [term for _, term in sorted(got[i])]
        assert tokens == _fmm(t, words, longest)
        assert "".join(tokens) == t


def test_results_ignore_partitioning(spark):
    rows = [(i, f"甲乙丙 doc{i % 3} 乙丙丁") for i in range(40)]
    lex = spark.createDataFrame([(1, "甲乙 n"), (2, "乙丙丁 n")], "line_no long, line string")
    wl = spark.createDataFrame([("stop", 1, "doc1")], "list_name string, line_no long, line string")
    d = seg.Dictionaries.from_lines(lex, wl)
    a = spark.createDataFrame(rows, "doc_id long, content string").repartition(1)
    b = spark.createDataFrame(rows, "doc_id long, content string").repartition(7)
    ta = sorted((r.doc_id, tuple(r.tokens)) for r in seg.tokenize_documents(a, d).collect())
    tb = sorted((r.doc_id, tuple(r.tokens)) for r in seg.tokenize_documents(b, d).collect())
    assert ta == tb
