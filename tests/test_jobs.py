"""The whole jobs on a small made-up corpus of three groups of documents, each with words of its own."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tagweave.operators import topics as tp
from tagweave.plans import corpus, jobs, topics

SETTINGS = tp.TopicSettings(k=3, max_iter=15, seed=1)
WORDS = [[a + b for a in first for b in "天地玄黄宇宙洪荒"] for first in ("甲乙", "丙丁", "戊己")]
N = 60
UTC = dt.timezone.utc


def text(i: int) -> str:
    rng = random.Random(i)
    return f"〔2016〕{i}号\n关于{WORDS[i % 3][i % 16]}的通知\n\n" + "，".join(rng.choices(WORDS[i % 3], k=60)) + "的 \n"


def updated(i: int) -> dt.datetime:
    return dt.datetime(2016 + i // 20, 1 + i % 12, 3, tzinfo=UTC)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder of input tables."""
    root = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    feed = [(i, f"file:/d/{i}.txt", "局", text(i), updated(i), updated(i)) for i in range(N)]
    feed += [(i, f"file:/d/{i}.txt", "局", "旧稿", dt.datetime(2015, 1, 1, tzinfo=UTC), updated(i)) for i in range(5)] + [(99, "file:/d/99.txt", None, " \n", updated(0), updated(0))]
    save("doc_texts", feed, "doc_id long, path string, source string, text string, updated_at timestamp, ingested_at timestamp")
    save("doc_files", [(f"file:/d/{i}.txt", updated(i), 9, text(i).encode()) for i in range(N)] + [("file:/d/x.png", updated(0), 1, b"x")],
         "path string, modification_time timestamp, length long, content binary")
    save("pos_lexicon", [(i, f"{w} n") for i, w in enumerate([*sum(WORDS, []), "通知"])] + [(100, "编号 v")], "line_no long, line string")
    save("word_lists", [("stop", 1, "通知"), ("ext", 1, "词典")], "list_name string, line_no long, line string")
    stored = lambda i, title, year: (f"/d/{i}.txt", title, "k", "7", "0.5", "c", dt.datetime(year, 1, 1, tzinfo=UTC))
    save("tag_index", [stored(0, "old", 2015), stored(1, "current", 2021), stored("gone", "gone", 2021)],
         "document string, title string, keywords string, topic string, rate string, content string, indexed_at timestamp")
    return root


def number(document: str) -> int:
    return int(document.rsplit("/", 1)[1].split(".")[0])


def check_records(rows):
    """Every document once; a group shares its topic, and keywords are its words."""
    by_group = defaultdict(set)
    assert sorted(number(r.document) for r in rows) == list(range(N))
    for r in rows:
        i = number(r.document)
        by_group[i % 3].add(r.topic)
        assert r.title == f"关于{WORDS[i % 3][i % 16]}的通知" and r.content.startswith(f"〔2016〕{i}号 关于")
        assert 4 <= len(r.keywords) <= 8 and set(r.keywords) <= set(WORDS[i % 3]) and 0.5 < r.rate <= 1
    assert all(len(t) == 1 for t in by_group.values()) and len(set.union(*by_group.values())) == 3
    return {g: t.pop() for g, t in by_group.items()}


def test_records_from_the_feed_and_from_files(spark, base):
    check_records(jobs.tag_documents_from_table(spark, base, SETTINGS).collect())
    check_records(jobs.tag_documents_from_files(spark, base, SETTINGS).collect())


def test_records_from_a_real_folder(spark, tmp_path):
    (tmp_path / "in/d").mkdir(parents=True)
    for i in range(N):
        (tmp_path / f"in/d/{i}.{'txt' if i % 2 else 'memo'}").write_bytes(text(i).encode("gb18030" if i % 2 else "utf-16"))
    (tmp_path / "stop.txt").write_text("通知\n")
    (tmp_path / "user.txt").write_text("\n".join(sum(WORDS, [])))
    records = jobs.tag_folder(spark, str(tmp_path / "in"), str(tmp_path / "stop.txt"), str(tmp_path / "user.txt"), settings=SETTINGS,
                              extractors={"memo": lambda data: data.decode("utf-16")}, smart=True, save_as=str(tmp_path / "records"))
    check_records(records.collect())
    assert sorted(spark.read.parquet(str(tmp_path / "records")).collect()) == sorted(records.collect())


def test_tagged_records_are_merged_into_the_index(spark, base):
    rows = {r.document: r for r in jobs.tag_and_index_documents(spark, base, SETTINGS).collect()}
    assert len(rows) == N + 1 and not rows["/d/gone.txt"].from_run and rows["/d/gone.txt"].title == "gone"
    assert all(r.from_run and r.title.startswith("关于") and r.topic in "012" for d, r in rows.items() if "gone" not in d)


def test_synchronising_twice_keeps_everything(spark, base, tmp_path):
    rows = corpus.sync_index(spark, base)
    actions = {number(r.document) if "gone" not in r.document else "gone": r.action for r in rows.collect()}
    assert actions == {0: "retag", 1: "keep", "gone": "remove", **dict.fromkeys(range(2, N), "add")}
    for name in ("doc_texts", "pos_lexicon", "word_lists"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows.where("action <> 'remove'").drop("action").selectExpr("*", "timestamp'2022-01-01' AS indexed_at").write.parquet(f"{tmp_path}/tag_index.parquet")
    again = corpus.sync_index(spark, str(tmp_path)).collect()
    assert len(again) == N and {r.action for r in again} == {"keep"}


def test_records_are_shaped_as_strings(spark, base):
    tagged = {r.document: r for r in corpus.tag_records_standin(spark, base).collect()}
    rows = corpus.format_records(spark, base).collect()
    assert len(rows) == len(tagged) == N
    for r in rows:
        t = tagged[r.document]
        assert tuple(r) == (t.document, t.title, ",".join(t.keywords), str(t.topic), str(t.rate), t.content)


def test_preprocessing_writes_the_model_input(spark, base):
    summary = jobs.preprocess_corpus(spark, base).first()
    words = sum((text(i).count("，") + 2 for i in range(N)))
    assert (summary.n_docs, summary.vocab_size, summary.n_tokens) == (N, 48, words)
    tables = {t: spark.read.parquet(f"{summary.tables}/{t}") for t in ("tokens", "vocabulary", "doc_term_matrix", "features", "corpus_summary")}
    assert tables["doc_term_matrix"].selectExpr("sum(tf)").first()[0] == words and tables["features"].count() == N


def test_looser_filters_keep_more_words(spark, base):
    rows = defaultdict(dict)
    for r in corpus.tokenize_word_classes(spark, base).collect():
        rows[r.setting][r.doc_id] = r.tokens
    assert rows["wider"][3].count("2016") == 0 and rows["any_class"][3][0] == "2016" and set(rows["wider"][3]) <= set(WORDS[0])
    # Without a lexicon only the word lists cut the text, and they have none of its words.
    assert rows["no_lexicon"][3] == ["2016"]


def test_new_documents_get_the_topics_of_their_group(spark, base):
    rows = topics.infer_topics_new_documents(spark, base, SETTINGS).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r.doc_id % 3].add(r.topic)
    # Document 99 is empty but has a time too: of 61 times, the 49th is the first that four fifths do not exceed.
    cutoff = sorted(map(updated, [*range(N), 0]))[48]
    assert {r.doc_id for r in rows} == {i for i in range(N) if updated(i) >= cutoff}
    assert all(len(t) == 1 for t in groups.values())


def test_the_right_number_of_topics_predicts_best(spark, base):
    rows = topics.choose_topic_count(spark, base, (2, 3))
    assert [(r.k, r.n_train, r.n_held_out, r.best) for r in rows.orderBy("k").collect()] == [(2, 54, 6, False), (3, 54, 6, True)]


def test_refitted_topics_keep_their_ids(spark, base):
    rows = jobs.refit_topics_keep_ids(spark, base, SETTINGS).orderBy("topic").collect()
    assert [r.topic for r in rows] == [0, 1, 2]
    for r in rows:
        assert r.shared == len(set(r.old_terms) & set(r.new_terms)) >= 12 and len(r.new_terms) == 15
    none = jobs.refit_topics_keep_ids(spark, base, SETTINGS, "2000-01-01 00:00:00+00:00").collect()
    assert sorted(r.topic for r in none) == [0, 1, 2] and all(r.old_terms == [] and r.shared == 0 and r.new_terms for r in none)


def test_assignment_is_the_best_of_all():
    from itertools import permutations
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 6):
        for _ in range(20):
            gain = rng.integers(0, 6, (n, n))
            got = tp.best_assignment(gain)
            assert sorted(got) == list(range(n))
            assert gain[np.arange(n), got].sum() == max(gain[np.arange(n), list(p)].sum() for p in permutations(range(n)))
