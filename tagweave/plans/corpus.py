"""Batch jobs over a corpus folder, each a function of ``(spark, base_dir)``.

``base_dir`` holds the input tables (see ``tagweave.sources.tables``).  A
``CorpusRun`` builds the shared intermediate tables of one run (documents,
tokens, vocabulary) once, writes them below the session's checkpoint folder
and reads them back, so later steps start from a short, fault-tolerant
lineage instead of recomputing the text pipeline.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators import counts as cnt
from tagweave.operators import documents as docs_ops
from tagweave.operators import index as index_ops
from tagweave.operators import phrases
from tagweave.operators import records as rec
from tagweave.operators import related
from tagweave.operators import segment as seg
from tagweave.operators import topics_common as tc
from tagweave.operators import weighting as wt
from tagweave.session import workspace
from tagweave.sources import lexicon as lex
from tagweave.sources.tables import read_table


class CorpusRun:
    """Shared tables of one run over the tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, vocab_size: int = cnt.VOCAB_SIZE,
                 work_dir: str | None = None, documents: DataFrame | None = None,
                 dictionaries: seg.Dictionaries | None = None,
                 word_classes: tuple[str, ...] | None = seg.CONTENT_CLASSES, smart: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.vocab_size = vocab_size
        self.word_classes = word_classes
        self.smart = smart  # resolve overlapping words over the whole run when cutting text
        self.work_dir = work_dir or workspace(spark, "corpus")
        if documents is not None:
            # Documents built elsewhere (for example from a folder of files).
            self.__dict__["documents"] = documents
        if dictionaries is not None:
            self.__dict__["dictionaries"] = dictionaries

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back."""
        path = f"{self.work_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def latest(self) -> DataFrame:
        return docs_ops.latest_document_versions(self.table("doc_texts"))

    @cached_property
    def documents(self) -> DataFrame:
        return self.save(docs_ops.prepare_documents(self.latest), "documents")

    @cached_property
    def dictionaries(self) -> seg.Dictionaries:
        return seg.Dictionaries.from_lines(self.table("pos_lexicon"), self.table("word_lists"))

    @cached_property
    def tokens(self) -> DataFrame:
        return self.save(seg.tokenize_documents(self.documents, self.dictionaries, classes=self.word_classes, smart=self.smart), "tokens")

    @cached_property
    def term_counts(self) -> DataFrame:
        return cnt.term_counts(self.tokens)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.save(cnt.build_vocabulary(self.term_counts, self.vocab_size), "vocabulary")

    @cached_property
    def term_frequencies(self) -> DataFrame:
        return wt.term_frequencies(self.tokens)

    @cached_property
    def n_docs(self) -> int:
        return wt.document_count(self.tokens)

    @cached_property
    def idf(self) -> DataFrame:
        return wt.inverse_doc_freq(self.term_frequencies, self.n_docs)

    @cached_property
    def tfidf(self) -> DataFrame:
        return wt.tfidf_scores(self.term_frequencies, self.idf)

    @cached_property
    def top_terms(self) -> DataFrame:
        return self.save(wt.top_terms(self.tfidf).select("doc_id", "rank", "term", "score"), "top_terms")

    @cached_property
    def standin_term_topics(self) -> DataFrame:
        return tc.standin_term_topics(self.vocabulary)

    @cached_property
    def standin_topics(self) -> DataFrame:
        return tc.standin_topics(self.standin_term_topics)

    @cached_property
    def standin_dominant(self) -> DataFrame:
        return tc.dominant_topic(tc.standin_mixtures(self.tokens, self.standin_term_topics))

    @cached_property
    def standin_labels(self) -> DataFrame:
        return tc.topic_labels(self.standin_topics)

    @cached_property
    def standin_assembled(self) -> DataFrame:
        return rec.assemble_documents(self.standin_dominant, self.documents, self.top_terms)

    @cached_property
    def standin_with_terms(self) -> DataFrame:
        return rec.attach_topic_terms(self.standin_assembled, self.standin_labels)

    @cached_property
    def standin_records(self) -> DataFrame:
        return self.save(rec.tag_records(self.standin_with_terms), "records")

    @cached_property
    def index_state(self) -> DataFrame:
        return index_ops.current_index_state(self.table("tag_index"))


# Documents ------------------------------------------------------------------

def latest_document_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each document of the feed."""
    return CorpusRun(spark, base_dir).latest


def normalize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with blank lines and trailing white space removed, and an ``empty`` flag."""
    return docs_ops.normalize_whitespace_rows(read_table(spark, base_dir, "doc_texts"))


def prepare_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table, written and read back."""
    return CorpusRun(spark, base_dir).documents


def assign_doc_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based sequence numbers of the documents by doc_id."""
    return docs_ops.assign_doc_ids(CorpusRun(spark, base_dir).documents)


# Dictionaries ---------------------------------------------------------------

def load_pos_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """One tag per dictionary word; malformed lines are written to a report table."""
    run = CorpusRun(spark, base_dir)
    lines = run.table("pos_lexicon")
    run.save(lex.malformed_lexicon_lines(lines), "lexicon_malformed")
    return lex.load_pos_lexicon(lines)


def lexicon_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary lines skipped when loading: blank lines and words without a tag."""
    return lex.malformed_lexicon_lines(read_table(spark, base_dir, "pos_lexicon"))


def lexicon_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary words listed with more than one tag, and the winning tag."""
    return lex.lexicon_conflicts(read_table(spark, base_dir, "pos_lexicon"))


def load_word_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop list and user dictionary as clean distinct words."""
    return lex.load_word_lists(read_table(spark, base_dir, "word_lists"))


# Tokens ---------------------------------------------------------------------

def segment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every document with its position."""
    run = CorpusRun(spark, base_dir)
    return seg.segment_text(run.documents, run.dictionaries)


def segment_text_smart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every document, with overlapping dictionary words resolved over the whole run."""
    run = CorpusRun(spark, base_dir)
    return seg.segment_text(run.documents, run.dictionaries, smart=True)


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens that are not stop words, positions kept."""
    run = CorpusRun(spark, base_dir)
    d = run.dictionaries
    return seg.remove_stopwords(seg.segment_text(run.documents, d), d)


def tag_pos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-stop tokens with their dictionary tag and word class."""
    run = CorpusRun(spark, base_dir)
    d = run.dictionaries
    return seg.tag_pos(seg.remove_stopwords(seg.segment_text(run.documents, d), d), d)


def filter_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content words only: nouns and adjectives of two or more characters."""
    run = CorpusRun(spark, base_dir)
    return seg.filtered_tokens(run.documents, run.dictionaries)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token table, one array of terms per document, written and read back."""
    return CorpusRun(spark, base_dir).tokens


def tokenize_word_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token table under looser filters: more word classes, any class, and no lexicon at all."""
    run = CorpusRun(spark, base_dir)
    no_lexicon = seg.Dictionaries.from_lines(None, run.table("word_lists"))
    settings = [("wider", run.dictionaries, ("n", "a", "g", "i")), ("any_class", run.dictionaries, None), ("no_lexicon", no_lexicon, None)]
    tables = [seg.tokenize_documents(run.documents, d, classes=classes).select(F.lit(name).alias("setting"), "doc_id", "tokens")
              for name, d, classes in settings]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def key_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance."""
    run = CorpusRun(spark, base_dir)
    return phrases.key_phrases(run.save(phrases.touching_terms(run.documents, run.dictionaries), "touching_terms"))


def graph_rank_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four terms of each document that its other terms lead to most."""
    return phrases.graph_rank(CorpusRun(spark, base_dir).tokens)


def extend_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the dictionaries lack, and how often segmentation uses them once they are added.

    The extended user dictionary is written to the run's folder ``user_dictionary``, one word per line.
    """
    run = CorpusRun(spark, base_dir)
    found = run.save(phrases.new_words(run.documents, run.dictionaries), "new_words")
    words = run.dictionaries.words.where("list_name = 'ext'").select("term").unionByName(found.select("term")).distinct()
    words.write.text(f"{run.work_dir}/user_dictionary")
    added = lex.read_lines(spark, f"{run.work_dir}/user_dictionary").select(F.lit("ext").alias("list_name"), "line_no", "line")
    lines = run.table("word_lists").where("list_name <> 'ext'").unionByName(added)
    extended = seg.Dictionaries.from_lines(run.table("pos_lexicon"), lines)
    used = seg.segment_text(run.documents, extended).groupBy("term").agg(F.count("*").alias("n_tokens"))
    return found.join(used, "term", "left").withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0).cast("long")))


# Counts and vocabulary ------------------------------------------------------

def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every term in the corpus."""
    return CorpusRun(spark, base_dir).term_counts


def distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct terms, tokens and documents of the corpus."""
    return cnt.distinct_terms(CorpusRun(spark, base_dir).tokens)


def build_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30,000 most frequent terms numbered by falling count, written and read back."""
    return CorpusRun(spark, base_dir).vocabulary


def doc_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-document counts of vocabulary terms."""
    run = CorpusRun(spark, base_dir)
    return cnt.doc_term_matrix(run.tokens, run.vocabulary)


def corpus_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, vocabulary size and in-vocabulary tokens."""
    run = CorpusRun(spark, base_dir)
    return cnt.corpus_summary(run.tokens, run.vocabulary)


def approx_distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate of the number of distinct terms, and the exact document count."""
    return cnt.approx_distinct_terms(CorpusRun(spark, base_dir).tokens)


def approx_frequent_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms above 0.1% of all tokens, with estimated counts, from one pass."""
    return cnt.approx_frequent_terms(CorpusRun(spark, base_dir).tokens)


# Weighting ------------------------------------------------------------------

def inverse_doc_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and IDF of every term."""
    return CorpusRun(spark, base_dir).idf


def tfidf_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of each term in each document."""
    return CorpusRun(spark, base_dir).tfidf


def top_tfidf_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four best TF-IDF terms of each document, ties kept and ordered by term."""
    return CorpusRun(spark, base_dir).top_terms


def top_tfidf_terms_collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four best TF-IDF terms with tied scores collapsed to the greatest term."""
    return wt.collapse_tied_scores(CorpusRun(spark, base_dir).top_terms)


def related_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five documents most similar to each one by their weighted terms, to list beside a search result."""
    run = CorpusRun(spark, base_dir)
    return related.related_documents(run.save(run.tfidf, "tfidf"))


def hashed_tf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts hashed into 2^18 buckets."""
    return wt.hashed_tf(CorpusRun(spark, base_dir).term_frequencies)


def bucket_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each used hash bucket's least term and its number of terms."""
    return wt.bucket_terms(CorpusRun(spark, base_dir).tokens)


def top_tfidf_terms_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top four hash buckets by TF-IDF per document, shown through their term."""
    run = CorpusRun(spark, base_dir)
    htf = run.save(wt.hashed_tf(run.term_frequencies), "hashed_tf")
    return wt.top_hashed_terms(htf, wt.bucket_terms(run.tokens), run.n_docs)


def top_terms_latin_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top four TF-IDF letter-run words of each row of the multilingual documents table."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return wt.top_tfidf(wt.letter_run_tokens(docs), docs.count())


# Stand-in topics and records ------------------------------------------------

def topic_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stand-in topic's ordered word list and label."""
    return CorpusRun(spark, base_dir).standin_labels


def dominant_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's dominant stand-in topic and its weight."""
    return CorpusRun(spark, base_dir).standin_dominant


def assemble_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dominant topic, path, first line, content and top terms of each document."""
    return CorpusRun(spark, base_dir).standin_assembled


def attach_topic_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word list of each document's dominant topic."""
    return CorpusRun(spark, base_dir).standin_with_terms.select("doc_id", "topic", "topic_terms")


def merge_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most eight non-overlapping keywords per document."""
    from tagweave.functions.keywords import merge_keywords as merge
    wt_ = CorpusRun(spark, base_dir).standin_with_terms
    return wt_.select("doc_id", merge(F.col("doc_terms"), F.col("topic_terms")).alias("keywords"))


def extract_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's title from its content."""
    return rec.document_titles(CorpusRun(spark, base_dir).documents)


def tag_records_standin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged records with stand-in topics, written and read back."""
    return CorpusRun(spark, base_dir).standin_records


def format_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in records shaped as six index strings."""
    return rec.format_records(CorpusRun(spark, base_dir).standin_records)


# Search index ---------------------------------------------------------------

def current_index_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index as its write log leaves it: one record per document."""
    return CorpusRun(spark, base_dir).index_state


def upsert_index_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index after merging this run's stand-in records by document, written as the new index table."""
    run = CorpusRun(spark, base_dir)
    new = rec.format_records(run.standin_records)
    return run.save(index_ops.upsert_index_records(run.index_state, new), "index")


def export_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-load lines of the current index, written to a folder and returned per record."""
    run = CorpusRun(spark, base_dir)
    bulk = index_ops.bulk_index_lines(run.index_state, "docs/tag")
    saved = run.save(bulk, "bulk_records")
    index_ops.write_bulk_lines(saved, f"{run.work_dir}/bulk")
    return saved


def sync_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the index in line with the corpus: tag new and changed documents, delete vanished ones.

    Only documents that need it get a record.  The index afterwards is written as table ``index``
    of the run; a second run on the same corpus keeps every record.
    """
    run = CorpusRun(spark, base_dir)
    path = F.regexp_replace("path", "^file:", "")
    corpus = run.save(run.latest.groupBy(path.alias("document")).agg(F.max("updated_at").alias("updated_at")), "versions")
    stored = run.save(run.index_state, "stored")
    to_tag = index_ops.outdated(stored, corpus).withColumnRenamed("document", "path")
    records = rec.format_records(rec.tag_records(run.standin_with_terms.join(to_tag, "path", "left_semi")))
    actions = run.save(index_ops.sync_actions(stored, corpus, records), "actions")
    # A new record is as recent as the version it was made from.
    after = actions.where("action <> 'remove'").join(corpus, "document", "left")
    run.save(after.select(*index_ops.INDEX_FIELDS, F.coalesce("indexed_at", "updated_at").alias("indexed_at")), "index")
    return actions.drop("indexed_at")
