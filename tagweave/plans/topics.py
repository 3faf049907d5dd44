"""Topic-model jobs over a corpus folder, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.clustering import LDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators import em_topics as em
from tagweave.operators import topics as tp
from tagweave.operators.counts import build_vocabulary, doc_term_matrix, term_counts
from tagweave.plans.corpus import CorpusRun


class TopicRun(CorpusRun):
    """A corpus run that also fits a topic model on the document-term counts."""

    def __init__(self, spark: SparkSession, base_dir: str, settings: tp.TopicSettings | None = None, **kw):
        super().__init__(spark, base_dir, **kw)
        self.settings = settings or tp.TopicSettings()

    @cached_property
    def features(self) -> DataFrame:
        return self.save(tp.lda_features(self.tokens, self.vocabulary), "features")

    @cached_property
    def model(self) -> LDAModel:
        model = tp.fit_lda(self.features, self.settings, self.features.count())
        model.write().save(f"{self.work_dir}/model")
        return model

    def summary(self) -> DataFrame:
        ll = tp.log_likelihood(self.model, self.features)
        row = [(self.settings.checked_algorithm(), self.settings.k, self.settings.max_iter,
                self.n_docs, self.vocabulary.count(), ll, ll / max(self.n_docs, 1),
                f"{self.work_dir}/model")]
        return self.spark.createDataFrame(
            row, "algorithm string, k int, iterations int, n_docs long, vocab_size long, "
                 "log_likelihood double, avg_log_likelihood double, model_path string")


def fit_topics_em(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 50-topic EM fit, 20 iterations, automatic priors: its summary, model saved."""
    return TopicRun(spark, base_dir).summary()


def fit_topics_online(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 50-topic online variational fit, batch fraction 0.05 + 1/N: its summary, model saved."""
    return TopicRun(spark, base_dir, tp.TopicSettings(algorithm="online")).summary()


def describe_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 heaviest terms of each EM topic, with weights."""
    run = TopicRun(spark, base_dir)
    return tp.describe_topics(run.model, run.vocabulary)


def topic_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic mixture of every training document with a vocabulary term."""
    run = TopicRun(spark, base_dir)
    return tp.topic_distributions(run.model, run.features)


def avg_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """The EM training log-likelihood per document."""
    return TopicRun(spark, base_dir).summary().select("n_docs", "log_likelihood", "avg_log_likelihood")


def infer_topics_new_documents(spark: SparkSession, base_dir: str, settings: tp.TopicSettings | None = None) -> DataFrame:
    """Dominant topics of documents the model was not trained on.

    The model is fitted on the documents last updated before the 80th
    percentile of update times and applied to the later ones, as a model
    fitted earlier is applied to documents that arrive after it.
    """
    run = TopicRun(spark, base_dir, settings)
    cutoff = run.latest.agg(F.percentile_approx("updated_at", 0.8)).first()[0]
    times = run.latest.select("doc_id", "updated_at")
    old = times.where(F.col("updated_at") < F.lit(cutoff)).select("doc_id")
    new = times.where(F.col("updated_at") >= F.lit(cutoff)).select("doc_id")
    # Terms that only later documents use were unknown when the model was fitted.
    seen = run.tokens.join(old, "doc_id", "left_semi")
    vocab = run.save(build_vocabulary(term_counts(seen)), "training_vocabulary")
    features = run.save(tp.lda_features(run.tokens, vocab), "later_features")
    model = tp.fit_lda(features.join(old, "doc_id", "left_semi"), run.settings)
    apply_to = features.join(new, "doc_id", "left_semi")
    return tp.infer_dominant_topics(model, apply_to)


def topic_coherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coherence of every topic of the EM and of the online fit."""
    run = TopicRun(spark, base_dir)
    found = None
    for algorithm in tp.ALGORITHMS:
        model = tp.fit_lda(run.features, tp.TopicSettings(algorithm=algorithm), run.features.count())
        topics = run.save(tp.describe_topics(model, run.vocabulary), f"topics_{algorithm}")
        rows = tp.topic_coherence(topics, run.tokens).select(F.lit(algorithm).alias("algorithm"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


def choose_topic_count(spark: SparkSession, base_dir: str, counts: tuple[int, ...] = (25, 50, 100)) -> DataFrame:
    """Fits with several numbers of topics, compared by how well they predict held-out documents.

    Documents whose id is divisible by 10 are held out; neither vocabulary nor model sees them.
    """
    run = CorpusRun(spark, base_dir)
    held_out = F.col("doc_id") % 10 == 0
    vocab = run.save(build_vocabulary(term_counts(run.tokens.where(~held_out))), "training_vocabulary")
    features = run.save(tp.lda_features(run.tokens, vocab), "features")
    train, test = features.where(~held_out), features.where(held_out)
    n_train, rows = train.count(), []
    for k in counts:
        rows.append((k, n_train, *tp.held_out_fit(tp.fit_lda(train, tp.TopicSettings(k=k)), test)))
    best = min((r for r in rows if r[4] is not None), key=lambda r: (r[4], r[0]), default=(None,))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "k int, n_train long, n_held_out long, n_tokens long, log_perplexity double, best boolean")


def resume_topic_fit_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """An EM fit stopped after 8 of 20 iterations, restarted from its written state and finished.

    Returns the finished fit's 15 heaviest terms per topic with the
    iteration it resumed from.
    """
    run = CorpusRun(spark, base_dir)
    edges = run.save(doc_term_matrix(run.tokens, run.vocabulary), "edges")
    settings = em.EMSettings(k=50, max_iter=20)
    vocab_size = run.vocabulary.count()
    work = f"{run.work_dir}/em"
    stopped = em.fit_em(spark, edges, vocab_size, work, settings, stop_after=8)
    resumed_from = em.last_complete_iteration(spark, work, settings.max_iter)
    done = em.fit_em(spark, edges, vocab_size, work, settings)
    topics = em.em_topics(spark, work, done, run.vocabulary, settings)
    return topics.select("*", F.lit(stopped).alias("stopped_at"), F.lit(resumed_from).alias("resumed_from"),
                         F.lit(done).alias("iterations"))
