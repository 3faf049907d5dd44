"""Mixing documents so that each domain gets its share of the tokens.

A classifier, trained on labelled documents, says how far each document belongs to each
domain.  Each document gets a rate, the number of times it is to be used, such that the
expected tokens of every domain match its target.  The rates come from least squares
by projected gradient steps from rate 1: a step needs only one total per domain from
all documents, and no rate falls below zero.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import written

LABELLED_ROWS = 5000  # the classifier learns from at most so many
STEPS = 40


def domain_classifier(docs: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int = LABELLED_ROWS) -> PipelineModel:
    """Fit word features and a softmax classifier to the texts of rows of ``doc_id`` and ``domain``.

    Takes up to ``max_rows`` rows, as many of each domain, in the order of a hash of their id and before any text is read.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    of = lambda d: labelled.where(F.col("domain") == d).select("doc_id", "domain").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // len(domains))
    rows = written(reduce(DataFrame.unionByName, map(of, domains)), "labelled-rows")
    rows = written(docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
                   .select(F.coalesce("text", F.lit("")).alias("text"), number.cast("double").alias("label")), "labelled-texts")
    steps = [RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}]+"),
             HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 12),
             Normalizer(inputCol="counts", outputCol="features", p=2.0),
             LogisticRegression(family="multinomial", maxIter=20, regParam=1e-3, standardization=False)]
    return Pipeline(stages=steps).fit(rows)


def memberships(docs: DataFrame, model: PipelineModel, n_domains: int) -> DataFrame:
    """``doc_id``, ``tokens`` (words), ``shares`` (the domains' probabilities) and ``row`` (its columns) of every document."""
    # A model that saw no text of the last domains has no probability for them.
    known = vector_to_array("probability")
    shares = F.array(*(F.coalesce(F.get(known, F.lit(i)), F.lit(0.0)) for i in range(n_domains)))
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.struct("*").alias("row"))
    return model.transform(rows).select("doc_id", F.size("words").cast("long").alias("tokens"), shares.alias("shares"), "row")


def fit_rates(members: DataFrame, weights: list[float], least: float = 0.0, growth: float = 1.0,
              steps: int = STEPS, tolerance: float = 1e-3) -> Column:
    """A column for ``members`` with rates whose expected domain tokens are in the proportion of ``weights``.

    The total is ``growth`` times the smallest one at which no domain must shrink.  No rate is below
    ``least``; with 1, every document stays, which needs some growth to leave room.  Domains
    without tokens get no target.  Warns if the targets are not met within ``steps`` steps.
    """
    k = range(len(weights))
    share = lambda i: F.col("shares")[i]

    def totals(rate: Column) -> list[float]:
        row = members.agg(*(F.coalesce(F.sum(rate * F.col("tokens") * share(i)), F.lit(0.0)).alias(str(i)) for i in k)).first()
        return [row[str(i)] for i in k]

    rate = F.lit(1.0)
    have = start = totals(rate)
    scale = growth * max((start[i] / weights[i] for i in k if weights[i] > 0), default=0.0)
    target = [weights[i] * scale if start[i] > 1 else start[i] for i in k]
    for _ in range(steps):
        gap = [(have[i] - target[i]) / max(start[i], 1.0) for i in k]
        if max(abs(have[i] - target[i]) / max(target[i], 1.0) for i in k) < tolerance:
            break
        rate = F.greatest(F.lit(least), rate - sum((share(i) * F.lit(gap[i]) for i in k), F.lit(0.0)))
        have = totals(rate)
    else:
        warnings.warn(f"after {steps} steps the domains have {[round(h) for h in have]} tokens; the targets are {[round(t) for t in target]}")
    return rate


def copies(rate: Column) -> Column:
    """A rate rounded up or down by a hash of ``doc_id``, so that copies add up to the rates."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.floor(rate + chance).cast("int")


def labelled_domains(labelled: DataFrame, targets: Mapping[str, float]) -> list[str]:
    """The domains with a target that ``labelled`` has rows of."""
    return [r["domain"] for r in labelled.where(F.col("domain").isin(list(targets))).select("domain").distinct().orderBy("domain").collect()]


def rated(members: DataFrame, targets: Mapping[str, float], domains: list[str], least: float, growth: float) -> Column:
    """The column of the documents' rates, for ``members`` without their rows."""
    total = sum(targets[d] for d in domains)
    return fit_rates(members, [targets[d] / total for d in domains], least, growth)


def mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0, growth: float = 1.0) -> DataFrame:
    """``doc_id``, ``tokens``, ``shares`` (a map by domain), ``rate`` and ``copies`` of every document.

    Null and empty texts have no tokens.  Rows that share an id get the same copies if their
    texts are equal.  ``labelled`` has ``doc_id`` and ``domain``.  With no labelled row, or of one domain only, every rate is 1.
    """
    domains = labelled_domains(labelled, targets)
    if len(domains) < 2:
        return docs.select("doc_id", F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[^\p{L}\p{M}]+"), "")).cast("long").alias("tokens"),
                           F.create_map().cast("map<string,double>").alias("shares"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = written(memberships(docs, domain_classifier(docs, labelled, domains), len(domains)).drop("row"), "memberships")
    return (members.withColumn("rate", rated(members, targets, domains, least, growth)).select(
        "doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("shares"), "rate",
        copies(F.col("rate")).alias("copies")))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0, growth: float = 1.0) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` gives it copies.

    Each text is classified once and written beside its memberships, so that no text is shuffled to
    meet its rate.  The steps of the fit read a narrow copy of the memberships.
    """
    domains = labelled_domains(labelled, targets)
    if len(domains) < 2:
        return docs
    members = written(memberships(docs, domain_classifier(docs, labelled, domains), len(domains)), "classified-rows")
    rate = rated(written(members.drop("row"), "memberships"), targets, domains, least, growth)
    return members.select("row", F.explode(F.array_repeat(F.lit(0), copies(rate)))).select("row.*")
