"""Topic models on planted topics built by the test: recovery and invariants."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tagweave.operators import counts as cnt
from tagweave.operators import topics as tp


def planted(spark, n_docs=90, extra_empty=True):
    rnd = random.Random(42)
    rows = []
    for d in range(n_docs):
        g = d % 3
        rows.append((d, g, [f"t{g}w{rnd.randrange(20):02d}" for _ in range(80)]))
    if extra_empty:
        rows.append((n_docs, 0, []))
    return spark.createDataFrame(rows, "doc_id long, group int, tokens array<string>")


@pytest.mark.parametrize("algorithm", ["em", "online"])
def test_planted_topics_are_recovered(spark, algorithm):
    corpus = planted(spark)
    out = tp.recovery_purity(corpus.select("doc_id", "tokens"), corpus.select("doc_id", "group"),
                             tp.TopicSettings(k=3, max_iter=20, algorithm=algorithm, seed=1)).collect()
    assert len(out) == 3
    assert all(r.purity >= 0.95 for r in out)
    assert len({r.topic for r in out}) == 3


def test_model_invariants(spark):
    corpus = planted(spark).select("doc_id", "tokens")
    vocab = cnt.build_vocabulary(cnt.term_counts(corpus), size=-1)
    features = tp.lda_features(corpus, vocab).cache()
    assert features.count() == 90
    model = tp.fit_lda(features, tp.TopicSettings(k=3, max_iter=10, algorithm="em", seed=3))
    mixtures = tp.topic_distributions(model, features).collect()
    assert len(mixtures) == 90
    assert all(abs(sum(r.distribution) - 1.0) < 1e-6 for r in mixtures)
    topics = tp.describe_topics(model, vocab, 5).collect()
    by_topic = {}
    for r in topics:
        by_topic.setdefault(r.topic, []).append((r.rank, r.weight))
    for ranks in by_topic.values():
        weights = [w for _, w in sorted(ranks)]
        assert weights == sorted(weights, reverse=True)
    assert math.isfinite(tp.log_likelihood(model, features))


def test_settings_are_checked():
    with pytest.raises(ValueError):
        tp.TopicSettings(algorithm="gibbs").checked_algorithm()
    assert tp.TopicSettings(algorithm="EM").checked_algorithm() == "em"
    assert tp.online_batch_fraction(1) == 1.0
    assert tp.online_batch_fraction(100) == pytest.approx(0.06)


def test_em_fit_resumes_to_the_same_result(spark, tmp_path):
    from tagweave.operators import em_topics as em
    corpus = planted(spark, n_docs=30, extra_empty=False).select("doc_id", "tokens")
    vocab = cnt.build_vocabulary(cnt.term_counts(corpus), size=-1)
    edges = cnt.doc_term_matrix(corpus, vocab).cache()
    settings = em.EMSettings(k=3, max_iter=6, seed=5)
    straight = str(tmp_path / "straight")
    assert em.fit_em(spark, edges, 60, straight, settings) == 6
    interrupted = str(tmp_path / "interrupted")
    assert em.fit_em(spark, edges, 60, interrupted, settings, stop_after=2) == 2
    assert em.last_complete_iteration(spark, interrupted, 6) == 2
    assert em.fit_em(spark, edges, 60, interrupted, settings) == 6
    a = sorted((r.topic, r.rank, r.term, round(r.weight, 9)) for r in em.em_topics(spark, straight, 6, vocab, settings, 5).collect())
    b = sorted((r.topic, r.rank, r.term, round(r.weight, 9)) for r in em.em_topics(spark, interrupted, 6, vocab, settings, 5).collect())
    assert a == b
    mixtures = em.em_doc_mixtures(spark, interrupted, 6, settings).collect()
    assert len(mixtures) == 30 and all(abs(sum(r.distribution) - 1) < 1e-9 for r in mixtures)
    # The planted groups separate: documents of one group share their dominant topic.
    groups = {}
    for r in mixtures:
        top = max(range(3), key=lambda t: r.distribution[t])
        groups.setdefault(r.doc_id % 3, set()).add(top)
    assert all(len(v) == 1 for v in groups.values()) and len(set().union(*groups.values())) == 3


@pytest.mark.parametrize("algorithm", ["em", "online"])
def test_held_out_documents_are_predicted_better_than_by_guessing(spark, algorithm):
    corpus = planted(spark).select("doc_id", "tokens")
    vocab = cnt.build_vocabulary(cnt.term_counts(corpus), size=-1)
    features = tp.lda_features(corpus, vocab).cache()
    train, test = features.where("doc_id % 10 <> 0"), features.where("doc_id % 10 = 0")
    model = tp.fit_lda(train, tp.TopicSettings(k=3, max_iter=15, algorithm=algorithm, seed=1))
    n_docs, n_tokens, log_perplexity = tp.held_out_fit(model, test)
    assert (n_docs, n_tokens) == (9, 720)
    assert 0 < log_perplexity < math.log(vocab.count())
    assert tp.held_out_fit(model, test.limit(0)) == (0, 0, None)


@pytest.mark.parametrize("algorithm", ["em", "online"])
def test_held_out_likelihood_is_never_overstated(spark, algorithm):
    rng = random.Random(5)
    rows = [(d, [f"t{rng.random() < (d % 2 or 0.2)}w{rng.randrange(6)}" for _ in range(rng.randint(1, 30))]) for d in range(60)]
    corpus = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    vocab = cnt.build_vocabulary(cnt.term_counts(corpus), size=-1)
    features = tp.lda_features(corpus, vocab).cache()
    model = tp.fit_lda(features.where("doc_id % 10 <> 0"), tp.TopicSettings(k=2, max_iter=10, algorithm=algorithm, seed=1))
    held_out = features.where("doc_id % 10 = 0")
    # With two topics, the likelihood is an integral over one share, summed here in small steps.
    a, b = model.estimatedDocConcentration().toArray()
    weights = model.topicsMatrix().toArray()
    weights = weights / weights.sum(0)
    share = (np.arange(20_000) + 0.5) / 20_000
    density = share ** (a - 1) * (1 - share) ** (b - 1)
    exact = n_tokens = 0
    for r in held_out.collect():
        words = np.outer(weights[r.features.indices, 0], share) + np.outer(weights[r.features.indices, 1], 1 - share)
        exact += math.log((density * np.exp(r.features.values @ np.log(words))).sum() / density.sum())
        n_tokens += r.features.values.sum()
    log_perplexity = tp.held_out_fit(model, held_out)[2]
    assert -exact / n_tokens <= log_perplexity < -exact / n_tokens + 0.1


def test_online_likelihood_is_the_library_bound_without_its_pass_over_the_vocabulary(spark, monkeypatch):
    corpus = planted(spark).select("doc_id", "tokens")
    vocab = cnt.build_vocabulary(cnt.term_counts(corpus), size=-1)
    features = tp.lda_features(corpus, vocab).cache()
    for settings in (tp.TopicSettings(k=3, max_iter=5, algorithm="online"),
                     tp.TopicSettings(k=3, max_iter=5, algorithm="online", topic_concentration=0.7)):
        model = tp.fit_lda(features, settings)
        want = model.logLikelihood(features)
        with monkeypatch.context() as patched:
            patched.setattr(type(model), "logLikelihood", None)
            assert tp.log_likelihood(model, features) == pytest.approx(want, rel=1e-3)
