"""The EM fit of the topic jobs: what Spark ML's own fit finds, however the documents lie."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from tagweave.operators import counts as cnt
from tagweave.operators import em_fit
from tagweave.operators import topics as tp


@pytest.fixture(scope="module")
def features(spark):
    rnd = random.Random(3)
    rows = [(d, [f"t{d % 3}w{rnd.randrange(12)}" for _ in range(rnd.randint(5, 60))]) for d in range(60)]
    corpus = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    return tp.lda_features(corpus, cnt.build_vocabulary(cnt.term_counts(corpus), size=-1)).cache()


def test_fit_does_not_depend_on_how_the_documents_lie(features, monkeypatch):
    settings = tp.TopicSettings(k=3, max_iter=4, checkpoint_interval=2)
    whole = tp.fit_lda(features.repartition(1), settings)
    monkeypatch.setattr(em_fit, "HELD_WEIGHTS", 100)
    monkeypatch.setattr(em_fit, "SLAB", 7)
    monkeypatch.setattr(em_fit, "DOCUMENTS_PER_TASK", 20)
    parts = tp.fit_lda(features.repartition(5), settings)
    np.testing.assert_allclose(parts.topicsMatrix().toArray(), whole.topicsMatrix().toArray(), rtol=1e-9)
    assert tp.log_likelihood(parts, features) == pytest.approx(tp.log_likelihood(whole, features))


def test_fit_is_as_good_as_that_of_spark_ml(features):
    model = tp.fit_lda(features, tp.TopicSettings(k=3, max_iter=40))
    other = LDA(k=3, maxIter=40, optimizer="em", seed=7).fit(features)
    assert model.estimatedDocConcentration() == other.estimatedDocConcentration()
    assert model.topicsMatrix().toArray().sum() == pytest.approx(other.topicsMatrix().toArray().sum())
    assert tp.log_likelihood(model, features) == pytest.approx(other.trainingLogLikelihood(), rel=0.01)
