"""Shape of the physical plans: no Python in the text pipeline, bounded windows, pruned scans."""

from __future__ import annotations

from conftest import data_dir
from tagweave.operators import segment as seg
from tagweave.operators import weighting as wt
from tagweave.operators.documents import latest_document_versions, prepare_documents
from tagweave.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_tokenized_in_one_pass_without_a_shuffle(spark):
    base = data_dir("sf0.001")
    d = seg.Dictionaries.from_lines(read_table(spark, base, "pos_lexicon"), read_table(spark, base, "word_lists"))
    docs = prepare_documents(read_table(spark, base, "doc_texts"))
    plan = seg.tokenize_documents(docs, d)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and plan.count("FileScan") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan and "Join" not in plan


def test_joined_segmentation_stays_in_the_jvm(spark):
    base = data_dir("sf0.001")
    docs = prepare_documents(latest_document_versions(read_table(spark, base, "doc_texts")))
    d = seg.Dictionaries.from_lines(read_table(spark, base, "pos_lexicon"), read_table(spark, base, "word_lists"))
    plan = plan_text(seg.tag_pos(seg.remove_stopwords(seg.joined_segments(docs, d), d), d))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "InArrow" not in plan
    # The dictionaries are small by nature and are broadcast.
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_rankings_are_per_document_windows(spark):
    base = data_dir("sf0.001")
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    plan = plan_text(wt.top_tfidf(wt.letter_run_tokens(docs), 10))
    assert "WindowGroupLimit" in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "[doc_id" in line.split("], [")[1] or "doc_id" in line


def test_scans_read_only_needed_columns(spark):
    base = data_dir("sf0.001")
    docs = read_table(spark, base, "documents")
    plan = plan_text(wt.top_tfidf(wt.letter_run_tokens(docs.select("doc_id", "text")), 10))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    latest = plan_text(latest_document_versions(read_table(spark, base, "doc_texts")).select("doc_id", "updated_at"))
    assert "ReadSchema: struct<doc_id:bigint,path:string,source:string,text:string,updated_at" in latest
