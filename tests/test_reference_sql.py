"""Every corpus job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import diff
from conftest import data_dir
from tagweave.plans import corpus, files, files_sql, jobs
from tagweave.plans import corpus_sql as sql

CASES = [
    ("latest_document_versions", sql.LATEST_DOCUMENT_VERSIONS_SQL),
    ("normalize_whitespace", sql.NORMALIZE_WHITESPACE_SQL),
    ("prepare_documents", sql.PREPARE_DOCUMENTS_SQL),
    ("assign_doc_ids", sql.ASSIGN_DOC_IDS_SQL),
    ("load_pos_lexicon", sql.LOAD_POS_LEXICON_SQL),
    ("lexicon_conflicts", sql.LEXICON_CONFLICTS_SQL),
    ("load_word_lists", sql.LOAD_WORD_LISTS_SQL),
    ("segment_text", sql.SEGMENT_TEXT_SQL),
    ("remove_stopwords", sql.REMOVE_STOPWORDS_SQL),
    ("tag_pos", sql.TAG_POS_SQL),
    ("filter_terms", sql.FILTER_TERMS_SQL),
    ("tokenize_documents", sql.TOKENIZE_DOCUMENTS_SQL),
    ("term_counts", sql.TERM_COUNTS_SQL),
    ("distinct_terms", sql.DISTINCT_TERMS_SQL),
    ("build_vocabulary", sql.BUILD_VOCABULARY_SQL),
    ("doc_term_matrix", sql.DOC_TERM_MATRIX_SQL),
    ("corpus_summary", sql.CORPUS_SUMMARY_SQL),
    ("inverse_doc_freq", sql.INVERSE_DOC_FREQ_SQL),
    ("tfidf_scores", sql.TFIDF_SCORES_SQL),
    ("related_documents", sql.RELATED_DOCUMENTS_SQL),
    ("top_tfidf_terms", sql.TOP_TFIDF_TERMS_SQL),
    ("top_tfidf_terms_collapsed", sql.TOP_TFIDF_TERMS_COLLAPSED_SQL),
    ("hashed_tf", sql.HASHED_TF_SQL),
    ("bucket_terms", sql.BUCKET_TERMS_SQL),
    ("top_tfidf_terms_hashed", sql.TOP_TFIDF_TERMS_HASHED_SQL),
    ("top_terms_latin_documents", sql.TOP_TERMS_LATIN_DOCUMENTS_SQL),
    ("topic_labels", sql.TOPIC_LABELS_SQL),
    ("dominant_topic", sql.DOMINANT_TOPIC_SQL),
    ("assemble_documents", sql.ASSEMBLE_DOCUMENTS_SQL),
    ("attach_topic_terms", sql.ATTACH_TOPIC_TERMS_SQL),
    ("merge_keywords", sql.MERGE_KEYWORDS_SQL),
    ("extract_title", sql.EXTRACT_TITLE_SQL),
    ("tag_records_standin", sql.TAG_RECORDS_STANDIN_SQL),
    ("current_index_state", sql.CURRENT_INDEX_STATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, statement):
    base = data_dir(folder)
    problem = diff(getattr(corpus, name)(spark, base), base, statement)
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_routing_matches_reference_sql(spark, folder):
    base = data_dir(folder)
    problem = diff(files.route_by_suffix(spark, base), base, files_sql.ROUTE_BY_SUFFIX_SQL)
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_trends_match_reference_sql(spark, folder):
    base = data_dir(folder)
    problem = diff(jobs.report_topic_trends(spark, base), base, sql.REPORT_TOPIC_TRENDS_SQL)
    assert problem is None, problem
