"""The whole tagging job, from documents to tagged records and the search index.

documents -> tokens -> TF-IDF top terms ---------------------------+
                    -> vocabulary -> LDA -> dominant topic --------+-> keywords, title -> records
                                         -> topic word lists -----+
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators import counts as cnt
from tagweave.operators import index as index_ops
from tagweave.operators import records as rec
from tagweave.operators import topics as tp
from tagweave.operators import topics_common as tc
from tagweave.operators.segment import CONTENT_CLASSES, Dictionaries
from tagweave.plans.files import LEGACY_EXTRACTORS, ingest
from tagweave.plans.topics import TopicRun
from tagweave.session import workspace
from tagweave.sources import files as fs
from tagweave.sources.lexicon import read_lines, read_word_lists
from tagweave.sources.tables import read_table


def tag_documents(run: TopicRun, topic_ids: DataFrame | None = None) -> DataFrame:
    """Tagged records of a run: ``document, title, keywords, topic, rate, content, first_line``.

    Every document with a vocabulary term gets its dominant topic from the
    fitted model; topic word lists are the model's 15 heaviest terms.  The
    records are written to the run's folder and returned read back.
    ``topic_ids`` (``fitted, topic``) gives the model's topics other ids.
    """
    mixtures = tp.topic_distributions(run.model, run.features)
    dominant = tc.dominant_topic(mixtures)
    labels = tc.topic_labels(tp.describe_topics(run.model, run.vocabulary))
    if topic_ids is not None:
        # One row per topic.
        ids = F.broadcast(topic_ids.select(F.col("fitted").alias("topic"), F.col("topic").alias("kept")))
        dominant, labels = (df.join(ids, "topic").drop("topic").withColumnRenamed("kept", "topic") for df in (dominant, labels))
    assembled = rec.assemble_documents(dominant, run.documents, run.top_terms)
    return run.save(rec.tag_records(rec.attach_topic_terms(assembled, labels)), "records")


def tag_documents_from_table(spark: SparkSession, base_dir: str, settings: tp.TopicSettings | None = None) -> DataFrame:
    """The whole job on the document feed: current versions, tokens, TF-IDF, a 50-topic EM model, records."""
    return tag_documents(TopicRun(spark, base_dir, settings))


def refit_topics_keep_ids(spark: SparkSession, base_dir: str, settings: tp.TopicSettings | None = None,
                          before: str = "2018-01-01 00:00:00+00:00") -> DataFrame:
    """Refit the topics on the grown corpus, such that ids stored in the search index keep their meaning.

    The earlier fit is on the documents last updated ``before`` a time.  Returns each id with its terms in
    both fits.  The run's folder then holds the new model (``model``) with its ids (``topic_ids``) and all
    documents tagged with them (``records``).
    """
    run = TopicRun(spark, base_dir, settings)
    early = run.latest.where(F.col("updated_at") < F.lit(before).cast("timestamp")).select("doc_id")
    tokens = run.save(run.tokens.join(early, "doc_id", "left_semi"), "earlier_tokens")
    vocabulary = run.save(cnt.build_vocabulary(cnt.term_counts(tokens)), "earlier_vocabulary")
    new = tp.describe_topics(run.model, run.vocabulary)
    if vocabulary.isEmpty():
        # Without earlier terms there is no earlier fit, and no topic to match.
        old = new.limit(0)
    else:
        features = run.save(tp.lda_features(tokens, vocabulary), "earlier_features")
        old = tp.describe_topics(tp.fit_lda(features, run.settings), vocabulary)
    ids = run.save(tp.kept_topic_ids(old, new, run.settings.k), "topic_ids")
    tag_documents(run, ids)
    return ids.select("topic", "old_terms", "new_terms", "shared")


def report_topic_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stand-in topic's monthly share of the documents, written as table ``topic_trends`` of the run."""
    run = TopicRun(spark, base_dir)
    return run.save(tp.topic_trends(run.standin_dominant, run.latest), "topic_trends")


def tag_documents_from_files(spark: SparkSession, base_dir: str, settings: tp.TopicSettings | None = None) -> DataFrame:
    """The whole job on a folder of mixed files (table ``doc_files``)."""
    work = workspace(spark, "files-job")
    docs = ingest(spark, read_table(spark, base_dir, "doc_files"), f"{work}/ingest")
    return tag_documents(TopicRun(spark, base_dir, settings, work_dir=work, documents=docs))


def tag_folder(spark: SparkSession, root: str, stop_path: str, user_path: str, pos_path: str | None = None,
               settings: tp.TopicSettings | None = None, extractors: dict[str, Callable[[bytes], str]] | None = None,
               smart: bool = False, save_as: str | None = None) -> DataFrame:
    """The whole job from a real folder and dictionary text files: one tagged record per readable document.

    ``root`` is read recursively; files that cannot be read are put aside and the job goes on.
    Without a part-of-speech file words have no class, so terms of every class count.
    ``extractors`` are functions from a file's bytes to its text by suffix, such as a full PDF parser.
    ``smart`` resolves overlapping dictionary words over the whole run.  ``save_as`` is a folder for the
    records as a table.
    """
    work = workspace(spark, "folder-job")
    files = fs.read_folder(spark, root).withColumn("path", fs.relative_path(spark, root))
    docs = ingest(spark, files, f"{work}/ingest", {**LEGACY_EXTRACTORS, **(extractors or {})})
    dictionaries = Dictionaries.from_lines(read_lines(spark, pos_path) if pos_path else None, read_word_lists(spark, stop_path, user_path))
    run = TopicRun(spark, root, settings, work_dir=work, documents=docs, dictionaries=dictionaries,
                   word_classes=CONTENT_CLASSES if pos_path else None, smart=smart)
    records = tag_documents(run).drop("first_line")
    if save_as:
        rec.write_records(records, save_as)
    return records


def tag_and_index_documents(spark: SparkSession, base_dir: str, settings: tp.TopicSettings | None = None) -> DataFrame:
    """Tag the feed, merge the records into the existing index by document, export bulk lines.

    Returns the merged index (``from_run`` marks records of this run); the
    merged index and its bulk-load lines are written to the run's folder.
    """
    run = TopicRun(spark, base_dir, settings)
    records = rec.format_records(tag_documents(run))
    merged = run.save(index_ops.upsert_index_records(run.index_state, records), "index")
    index_ops.write_bulk_lines(index_ops.bulk_index_lines(merged), f"{run.work_dir}/bulk")
    return merged


def preprocess_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents to topic-model input, written as tables: tokens, vocabulary, counts, summary.

    Returns the corpus summary with the folder the tables were written to.
    """
    run = TopicRun(spark, base_dir)
    run.save(cnt.doc_term_matrix(run.tokens, run.vocabulary), "doc_term_matrix")
    run.features
    summary = run.save(cnt.corpus_summary(run.tokens, run.vocabulary), "corpus_summary")
    return summary.withColumn("tables", F.lit(run.work_dir))
