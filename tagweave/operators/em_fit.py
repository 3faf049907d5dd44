"""EM fits of LDA whose documents stay where they are, given back as models of Spark ML.

The update and the automatic priors are those of ``em_topics`` and of Spark ML's own EM fit.
Spark ML keeps documents and terms as vertices of a graph and ships ``k`` numbers along each of its edges in
every iteration.  Here documents lie in blocks, cached with their topic counts.  Each iteration is one pass over
them; a task adds up its own contributions per term, and only these sums are shuffled.  The counts of the terms, ``k`` numbers
each, are bounded by the vocabulary's size and held by every task.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tagweave.operators.em_topics import EMSettings, _parts, _splitmix64
from tagweave.session import workspace

HELD_WEIGHTS = 400_000  # topic weights of document-term pairs that a task works on at once
SLAB = 1024  # terms whose sums travel in one row
DOCUMENTS_PER_TASK = 1000  # fewer are not worth another task
BLOCK = ["lengths", "terms", "counts", "topics"]
STATE = "lengths binary, terms binary, counts binary, topics binary, slab int, sums binary"


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    """Rows of a state; columns that are left out are null."""
    n = len(next(iter(columns.values())))
    kinds = {name: pa.int32() if name == "slab" else pa.binary() for name in [*BLOCK, "slab", "sums"]}
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * n), kind) for c, kind in kinds.items()], list(kinds))


def _blocks(features: DataFrame, k: int) -> DataFrame:
    """The documents in blocks; in place of their topic counts, a hash of each ``doc_id``."""
    vector = F.unwrap_udt("features")
    docs = features.select(F.xxhash64("doc_id").alias("key"), vector["indices"].alias("terms"), vector["values"].alias("counts"))
    tasks = min(features.sparkSession.sparkContext.defaultParallelism, features.count() // DOCUMENTS_PER_TASK + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches if batch.num_rows for part in _parts(batch, max(HELD_WEIGHTS // k, 1))):
            offsets = part.column("terms").offsets.to_numpy()
            parts = (np.diff(offsets).astype(np.int32), part.column("terms").flatten().to_numpy().astype(np.int32),
                     part.column("counts").flatten().to_numpy(), part.column("key").to_numpy())
            yield _rows({c: [x.tobytes()] for c, x in zip(BLOCK, parts)})

    # Ordered, so that sums do not depend on how the input lay.
    return docs.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(run, STATE)


def _first_weights(keys: np.ndarray, at: np.ndarray, terms: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Weights hashed from the seed, document, term and topic."""
    with np.errstate(over="ignore"):
        pairs = _splitmix64(keys.view(np.uint64) + np.uint64(seed))[at] + terms.astype(np.uint64)
        mixed = _splitmix64(_splitmix64(pairs)[:, None] + np.arange(k, dtype=np.uint64))
    return (mixed >> np.uint64(11)).astype(np.float64) / float(1 << 53) + 1e-6


def _step(state: DataFrame, of_terms: np.ndarray | None, n_terms: int, settings: EMSettings) -> DataFrame:
    """The state after one iteration: the blocks with new topic counts, and each task's sums per term."""
    k, seed, smooth = settings.k, settings.seed, settings.doc_prior - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, k))
        for lengths, terms, counts, topics in _read(batches):
            of_docs, ends = np.zeros((len(lengths), k)), np.cumsum(lengths)
            if of_terms is None:
                c = _first_weights(np.frombuffer(topics, np.int64), np.repeat(np.arange(len(lengths)), lengths), terms, k, seed)
                c *= (counts / c.sum(axis=1))[:, None]
            else:
                mixtures = np.frombuffer(topics).reshape(-1, k) + smooth
            # One document at a time, as its few numbers stay in the processor's cache.  It has each term once.
            for i, (a, b) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
                own = terms[a:b]
                if of_terms is None:
                    of_docs[i] = c[a:b].sum(axis=0)
                    total[own] += c[a:b]
                else:
                    words, mixture = of_terms[own], mixtures[i]
                    share = counts[a:b] / (words @ mixture)
                    of_docs[i] = mixture * (share @ words)
                    total[own] += share[:, None] * mixture
            yield _rows({name: [x.tobytes()] for name, x in zip(BLOCK, (lengths, terms, counts, of_docs))})
        if of_terms is not None:
            total *= of_terms  # a factor that all documents share
        for slab in range(0, n_terms, SLAB):
            if (sums := total[slab:slab + SLAB]).any():
                yield _rows({"slab": [slab], "sums": [sums.tobytes()]})

    return state.where("slab IS NULL").mapInArrow(run, STATE)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Buffer]]:
    """Lengths, terms, counts and topic counts of each block."""
    for batch in batches:
        for row in zip(*(batch.column(c) for c in BLOCK)):
            lengths, terms, counts, topics = (x.as_buffer() for x in row)
            yield np.frombuffer(lengths, np.int32), np.frombuffer(terms, np.int32), np.frombuffer(counts), topics


def _term_counts(state: DataFrame, n_terms: int, k: int) -> np.ndarray:
    """The topic counts of every term, added up over all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, sums in zip(batch.column("slab").to_pylist(), batch.column("sums")):
                found[slab] = found.get(slab, 0) + np.frombuffer(sums.as_buffer())
        for slab, sums in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([slab], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["slab", "sums"])

    rows = state.where("slab IS NOT NULL").select("slab", "sums").repartition("slab").mapInArrow(add, "slab int, sums binary")
    counts = np.zeros((n_terms, k))
    for row in rows.collect():
        sums = np.frombuffer(row.sums).reshape(-1, k)
        counts[row.slab:row.slab + len(sums)] = sums
    return counts


def _log_likelihood(state: DataFrame, of_terms: np.ndarray, settings: EMSettings) -> float:
    """The log-likelihood of the documents' terms under their own topic mixtures."""
    k, smooth = settings.k, settings.doc_prior - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for lengths, terms, counts, topics in _read(batches):
            mixtures = np.frombuffer(topics).reshape(-1, k) + smooth
            mixtures /= mixtures.sum(axis=1)[:, None]
            total += float(counts @ np.log((of_terms[terms] * np.repeat(mixtures, lengths, axis=0)).sum(axis=1)))
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    return state.where("slab IS NULL").mapInArrow(run, "total double").agg(F.sum("total")).first()[0] or 0.0


def _library_model(docs: DataFrame, weights: np.ndarray, settings: EMSettings) -> LocalLDAModel:
    """The model, written in the format in which Spark ML keeps topic models and loaded by it."""
    spark, path, (size, k) = docs.sparkSession, workspace(docs.sparkSession, "topic-model"), weights.shape
    about = {"class": "org.apache.spark.ml.clustering.LocalLDAModel", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
             "uid": f"LDA_{uuid.uuid4().hex[:12]}", "defaultParamMap": {},
             "paramMap": {"k": k, "maxIter": settings.max_iter, "optimizer": "em", "seed": settings.seed,
                          "featuresCol": "features", "topicDistributionCol": "topicDistribution"}}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    kind = (StructType().add("vocabSize", IntegerType()).add("topicsMatrix", MatrixUDT()).add("docConcentration", VectorUDT())
            .add("topicConcentration", DoubleType()).add("gammaShape", DoubleType()))
    row = (size, DenseMatrix(size, k, weights.ravel(order="F")), DenseVector([settings.doc_prior] * k), settings.term_prior, 100.0)
    spark.createDataFrame([row], kind, verifySchema=False).coalesce(1).write.parquet(f"{path}/data")
    return LocalLDAModel.load(path)


def fit_em_model(features: DataFrame, settings: EMSettings, checkpoint_interval: int = 10) -> LocalLDAModel:
    """Fit LDA on the sparse vectors ``doc_id, features``.

    The model's ``training_log_likelihood`` is that of the documents it was fitted on.
    """
    n_terms = features.select(F.unwrap_udt("features")["size"]).first()[0]
    eta, of_terms, state = settings.term_prior, None, _blocks(features, settings.k)
    for i in range(settings.max_iter + 1):
        new = _step(state, of_terms, n_terms, settings)
        # A checkpoint now and then keeps the chain of steps short.
        new = new.checkpoint() if i and i % checkpoint_interval == 0 and i < settings.max_iter else new.persist()
        counts = _term_counts(new, n_terms, settings.k)
        of_terms = (counts + eta - 1) / (counts.sum(axis=0) + n_terms * (eta - 1))
        state.unpersist()
        state = new
    model = _library_model(features, counts, settings)
    model.training_log_likelihood = _log_likelihood(state, of_terms, settings)
    state.unpersist()
    return model
