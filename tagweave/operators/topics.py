"""Topic modelling with LDA, by expectation-maximisation (see ``em_fit``) or Spark ML's online variational Bayes.

Input is a table ``doc_id, features`` of sparse term-count vectors over a
vocabulary (``term_id`` = vector index).  Documents without a vocabulary term
carry no information for the fit and get no mixture, so they are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.operators.counts import count_vectors
from tagweave.operators.em_fit import fit_em_model
from tagweave.operators.em_topics import EMSettings
from tagweave.operators.topics_common import TOPIC_TERMS, dominant_topic
from tagweave.operators.util import broadcast_if_small

ALGORITHMS = ("em", "online")


@dataclass(frozen=True)
class TopicSettings:
    """Fit settings; unset concentrations mean the library's automatic priors."""

    k: int = 50
    max_iter: int = 20
    algorithm: str = "em"
    doc_concentration: float | None = None
    topic_concentration: float | None = None
    seed: int = 7
    checkpoint_interval: int = 10

    def checked_algorithm(self) -> str:
        alg = self.algorithm.lower()
        if alg not in ALGORITHMS:
            raise ValueError(f"algorithm must be one of {ALGORITHMS}, not {self.algorithm!r}")
        return alg


def term_vectors(tokens: DataFrame, vocab: DataFrame, model=None) -> DataFrame:
    """``doc_id, features`` for documents with at least one vocabulary term, each where it lies."""
    return count_vectors(tokens, vocab, model=model).where(F.size(F.unwrap_udt("features")["indices"]) > 0)


def lda_features(tokens: DataFrame, vocab: DataFrame, model=None) -> DataFrame:
    """The rows of ``term_vectors``, dealt and ordered by ``doc_id``, so a fit does not depend on how the input lay."""
    return term_vectors(tokens, vocab, model).repartition("doc_id").sortWithinPartitions("doc_id")


def online_batch_fraction(n_docs: int) -> float:
    """Mini-batch fraction ``0.05 + 1/N``, clamped to 1 (Spark rejects more)."""
    return min(1.0, 0.05 + 1.0 / max(n_docs, 1))


def fit_lda(features: DataFrame, settings: TopicSettings, n_docs: int | None = None) -> LDAModel:
    """Fit LDA on ``features``; ``n_docs`` sizes the online mini-batch (counted when omitted)."""
    if settings.checked_algorithm() == "em":
        em = EMSettings(settings.k, settings.max_iter, settings.seed, settings.doc_concentration, settings.topic_concentration)
        return fit_em_model(features, em, settings.checkpoint_interval)
    n = n_docs if n_docs is not None else features.count()
    lda = (LDA(k=settings.k, maxIter=settings.max_iter, optimizer="online", seed=settings.seed,
               checkpointInterval=settings.checkpoint_interval, featuresCol="features",
               topicDistributionCol="topicDistribution", subsamplingRate=online_batch_fraction(n), optimizeDocConcentration=False))
    if settings.doc_concentration is not None:
        lda.setDocConcentration([settings.doc_concentration])
    if settings.topic_concentration is not None:
        lda.setTopicConcentration(settings.topic_concentration)
    return lda.fit(features)


def describe_topics(model: LDAModel, vocab: DataFrame, n: int = TOPIC_TERMS) -> DataFrame:
    """``topic, rank, term, weight``: each topic's ``n`` heaviest terms, as words."""
    desc = model.describeTopics(n)
    pairs = desc.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("r", "tw"))
    v = broadcast_if_small(vocab.select(F.col("term_id").alias("idx"), "term"))
    return (pairs.select(F.col("topic").cast("int"), (F.col("r") + 1).cast("int").alias("rank"),
                         F.col("tw.termIndices").alias("idx"), F.col("tw.termWeights").alias("weight"))
            .join(v, "idx").select("topic", "rank", "term", "weight"))


def topic_distributions(model: LDAModel, features: DataFrame) -> DataFrame:
    """``doc_id, distribution``: each document's topic mixture under ``model``."""
    out = model.transform(features)
    return out.select("doc_id", vector_to_array("topicDistribution").alias("distribution"))


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive values."""
    y = x + 6
    series = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return series - sum(1 / (x + i) for i in range(6))


def likelihood_bound(words: np.ndarray, counts: np.ndarray, mixture: np.ndarray, prior: np.ndarray) -> float:
    """A lower bound of a document's log-likelihood under a topic model.

    ``words`` has each term's probability in every topic, ``prior`` the model's concentration of topics in
    documents.  The bound holds for any ``mixture``; the one that the model infers makes it tight.
    """
    posterior = mixture * (prior.sum() + counts.sum())
    expected = digamma(posterior) - digamma(posterior.sum())
    log_beta = lambda a: sum(map(math.lgamma, a)) - math.lgamma(a.sum())
    return float(counts @ np.log(words @ np.exp(expected)) + (prior - posterior) @ expected + log_beta(posterior) - log_beta(prior))


def document_likelihoods(model: LDAModel, features: DataFrame, words: np.ndarray) -> tuple[int, int, float | None]:
    """Documents, tokens and the sum of the documents' likelihood bounds; ``words`` has each term's weight in every topic."""
    # A weight per vocabulary term and topic: bounded by the vocabulary's size.
    prior = np.array(model.estimatedDocConcentration().toArray())
    vector = F.unwrap_udt("features")
    rows = model.transform(features).select(vector["indices"].alias("terms"), vector["values"].alias("counts"),
                                            vector_to_array("topicDistribution").alias("mixture"))

    def likelihoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            logs = [likelihood_bound(words[t], c, m, prior) for t, c, m in zip(rows["terms"], rows["counts"], rows["mixture"])]
            yield pd.DataFrame({"tokens": [int(c.sum()) for c in rows["counts"]], "log_likelihood": logs})

    return tuple(rows.mapInPandas(likelihoods, "tokens long, log_likelihood double").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("tokens"), F.lit(0)), F.sum("log_likelihood")).first())


def log_likelihood(model: LDAModel, features: DataFrame) -> float:
    """The EM training log-likelihood, or for an online model the variational lower bound.

    The bound is that of Spark ML's ``logLikelihood``, which works out the weights of the whole vocabulary
    again for every document; here they are worked out once.
    """
    if hasattr(model, "training_log_likelihood"):
        return model.training_log_likelihood
    weights = model.topicsMatrix().toArray()
    size, k = weights.shape
    prior = model.getTopicConcentration() if model.isSet("topicConcentration") else 1 / k
    expected = digamma(weights) - digamma(weights.sum(0))
    log_gamma = lambda a: sum(map(math.lgamma, np.ravel(a)))
    topics = (((prior - weights) * expected).sum() + log_gamma(weights) - weights.size * math.lgamma(prior)
              + k * math.lgamma(prior * size) - log_gamma(weights.sum(0)))
    return float(topics + (document_likelihoods(model, features, np.exp(expected))[2] or 0.0))


def held_out_fit(model: LDAModel, features: DataFrame) -> tuple[int, int, float | None]:
    """Documents, tokens and log-perplexity of documents that the model was not trained on.

    Log-perplexity is minus the log-likelihood per token, of which a lower bound is taken (see
    ``likelihood_bound``), so a fit never looks better than it is.  Lower is better; None without tokens.
    """
    weights = model.topicsMatrix().toArray()
    n_docs, n_tokens, total = document_likelihoods(model, features, weights / weights.sum(0))
    return n_docs, n_tokens, -total / n_tokens if n_tokens else None


def topic_coherence(topics: DataFrame, tokens: DataFrame) -> DataFrame:
    """``topic, terms, coherence``: how often the heaviest terms of a topic share documents.

    ``topics`` is ``topic, rank, term``.  The coherence is the sum, over pairs of its terms, of
    ln((documents with both + 1) / documents with the heavier one); higher is better.  A
    document counts once per term.  Documents are first counted by the set of a topic's terms
    that they hold, so pairs are made from those sets only.
    """
    top = topics.select("topic", "rank", "term")
    seen = (tokens.select("doc_id", F.explode(F.array_distinct("tokens")).alias("term"))
            .join(broadcast_if_small(top), "term")
            .groupBy("doc_id", "topic").agg(F.sort_array(F.collect_set("rank")).alias("ranks"))
            .groupBy("topic", "ranks").agg(F.count(F.lit(1)).alias("n")))
    both = (seen.select("topic", "ranks", "n", F.explode("ranks").alias("a"))
            .select("topic", "a", "n", F.explode("ranks").alias("b")).where("a <= b")
            .groupBy("topic", "a", "b").agg(F.sum("n").alias("n")))
    counts = both.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct(F.struct("a", "b"), "n"))).alias("n"))
    listed = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t"))
    count = lambda a, b: F.coalesce(F.element_at("n", F.struct(a.alias("a"), b.alias("b"))), F.lit(0))
    coherence = F.aggregate(
        "t", F.lit(0.0), lambda total, x: total + F.aggregate(
            F.filter("t", lambda y: y["rank"] > x["rank"]), F.lit(0.0),
            lambda part, y: part + F.log((count(x["rank"], y["rank"]) + 1) / count(x["rank"], x["rank"]))))
    return listed.join(counts, "topic", "left").select(
        "topic", F.transform("t", lambda x: x["term"]).alias("terms"), coherence.alias("coherence"))


def best_assignment(gain: np.ndarray) -> np.ndarray:
    """For each row of a square table its own column, such that the sum of the chosen gains is the greatest.

    Rows are placed one after another, each along the cheapest chain of moves of those placed before.
    """
    cost = gain.max(initial=0) - gain
    n = len(cost)
    row_price, column_price, holder = np.zeros(n), np.zeros(n), np.full(n, -1)
    for new in range(n):
        length, before, done = np.full(n, np.inf), np.full(n, -1), np.zeros(n, bool)
        row, column, reached = new, -1, 0.0
        while True:
            path = reached + cost[row] - row_price[row] - column_price
            shorter = ~done & (path < length)
            length[shorter], before[shorter] = path[shorter], column
            column = int(np.where(done, np.inf, length).argmin())
            reached, row = length[column], holder[column]
            if row < 0:
                break
            done[column] = True
        row_price[new] += reached
        row_price[holder[done]] += reached - length[done]
        column_price[done] -= reached - length[done]
        while column >= 0:
            holder[column] = holder[before[column]] if before[column] >= 0 else new
            column = int(before[column])
    return np.argsort(holder)


def kept_topic_ids(old: DataFrame, new: DataFrame, k: int) -> DataFrame:
    """``fitted, topic, old_terms, new_terms, shared``: each topic of a new fit and the old topic whose id it takes.

    Both fits are given by their heaviest terms (``topic, rank, term``).  Ids are dealt out so that the
    topics share as many terms as possible in all.  ``k`` topics have a few terms each, so this is small.
    """
    def terms(topics: DataFrame) -> list[list[str]]:
        found = {r.topic: [t.term for t in r.t] for r in topics.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t")).collect()}
        return [found.get(i, []) for i in range(k)]
    before, after = terms(old), terms(new)
    shared = np.array([[len(set(a) & set(b)) for b in before] for a in after])
    rows = [(i, int(j), before[j], after[i], int(shared[i, j])) for i, j in enumerate(best_assignment(shared))]
    return new.sparkSession.createDataFrame(rows, "fitted int, topic int, old_terms array<string>, new_terms array<string>, shared int")


def infer_dominant_topics(model: LDAModel, features: DataFrame) -> DataFrame:
    """``doc_id, topic, rate`` for documents the model may not have seen."""
    return dominant_topic(topic_distributions(model, features))


def topic_trends(dominant: DataFrame, versions: DataFrame) -> DataFrame:
    """Each topic's monthly share of the documents, per issuing office and overall, and its change.

    ``dominant`` has ``doc_id, topic``; ``versions`` has ``doc_id, source, updated_at``.  Scope ``office``
    counts an office's documents, scope ``all`` those of all offices.  ``change`` compares with the
    month before: a topic without documents had share 0 there, and without any document it is null.
    """
    scopes = F.explode(F.array(F.struct(F.lit("office").alias("scope"), F.trim(F.coalesce("source", F.lit(""))).alias("office")),
                               F.struct(F.lit("all").alias("scope"), F.lit("").alias("office"))))
    month = F.trunc(F.col("updated_at").cast("date"), "month")
    # Counted before the scopes are made, so the rows to shuffle do not double.
    docs = dominant.join(versions.select("doc_id", "source", month.alias("month")), "doc_id").groupBy("month", "source", "topic").agg(F.count("*").alias("n"))
    counts = (docs.select("month", scopes.alias("s"), "topic", "n").groupBy("month", "s.scope", "s.office", "topic")
              .agg(F.sum("n").alias("n_documents")).checkpoint())
    keys = ["month", "scope", "office"]
    totals = counts.groupBy(keys).agg(F.sum("n_documents").alias("total"))
    shares = counts.join(totals, keys).withColumn("share", F.col("n_documents") / F.col("total"))
    later = F.add_months("month", 1).alias("month")
    return (shares.join(totals.select(later, "scope", "office", F.lit(0.0).alias("none")), keys, "left")
            .join(shares.select(later, "scope", "office", "topic", F.col("share").alias("before")), [*keys, "topic"], "left")
            .select(*keys, "topic", "n_documents", "share", (F.col("share") - F.coalesce("before", "none")).alias("change")))


def recovery_purity(tokens: DataFrame, groups: DataFrame, settings: TopicSettings) -> DataFrame:
    """``algorithm, group, topic, purity``: how well a fit puts each known group in one topic.

    ``tokens`` is ``doc_id, tokens``; ``groups`` is ``doc_id, group`` with the
    group each document was written from.  The fit uses every distinct term;
    a group's topic is its documents' most common dominant topic (lowest id on
    a tie) and purity is the share of its documents having it.
    """
    from pyspark.sql import Window

    from tagweave.operators.counts import build_vocabulary, term_counts

    vocab = build_vocabulary(term_counts(tokens), size=-1)
    features = lda_features(tokens, vocab).cache()
    n = features.count()
    model = fit_lda(features, settings, n)
    dom = infer_dominant_topics(model, features).join(groups, "doc_id")
    counts = dom.groupBy("group", "topic").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("group").orderBy(F.col("c").desc(), F.col("topic"))
    best = (counts.withColumn("r", F.row_number().over(w))
            .withColumn("total", F.sum("c").over(Window.partitionBy("group"))))
    out = best.where(F.col("r") == 1).select(
        F.lit(settings.checked_algorithm()).alias("algorithm"), F.col("group").cast("int"),
        F.col("topic").cast("int"), (F.col("c") / F.col("total")).alias("purity"))
    return out
