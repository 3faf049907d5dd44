"""A resumable EM fit of LDA, as DataFrame iterations with their state written every step.

The update is MAP expectation-maximisation for LDA: for each document-term
edge with count ``tf``,

    gamma_k  ~  (N_wk + eta - 1) * (N_dk + alpha - 1) / (N_k + W * (eta - 1))

normalised over the ``k`` topics, and the new counts are the sums of
``tf * gamma`` per document (``N_dk``), per term (``N_wk``) and per topic
(``N_k``).  Automatic priors are ``alpha = 50 / k + 1`` and ``eta = 1.1``.

Each iteration is one pass over the documents, which lie with their term counts and
``N_dk`` in one row each.  The term state, of ``k`` numbers per vocabulary term, is bounded by the
vocabulary's size and held by every task.  The arithmetic runs in numpy over Arrow batches; each
task adds up its own contributions per term, and only these sums are shuffled.  After every iteration the new
state is written to a fresh ``<work>/iter-NNNN-<attempt>`` folder (nothing is
overwritten or deleted); a fit that stops for any reason is resumed from the
last complete iteration and finishes the remaining ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DONE_MARK = "_SUCCESS"
HELD_EDGES = 25_000  # document-term pairs whose topic weights a task holds at once


@dataclass(frozen=True)
class EMSettings:
    k: int = 50
    max_iter: int = 20
    seed: int = 7
    alpha: float | None = None
    eta: float | None = None

    @property
    def doc_prior(self) -> float:
        return self.alpha if self.alpha is not None else 50.0 / self.k + 1.0

    @property
    def term_prior(self) -> float:
        return self.eta if self.eta is not None else 1.1


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _new_iter_dir(work_dir: str, i: int) -> str:
    return f"{work_dir}/iter-{i:04d}-{uuid.uuid4().hex[:12]}"


def _iter_dir(spark: SparkSession, work_dir: str, i: int) -> str | None:
    """The folder holding iteration ``i``'s complete state, or None."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{work_dir}/iter-{i:04d}-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    for status in sorted(found, key=lambda st: st.getPath().toString()):
        path = status.getPath().toString()
        if _exists(spark, f"{path}/totals/{DONE_MARK}"):
            return path
    return None


def last_complete_iteration(spark: SparkSession, work_dir: str, max_iter: int) -> int:
    """The highest iteration whose state was fully written (0 is the initial state), or -1."""
    for i in range(max_iter, -1, -1):
        if _iter_dir(spark, work_dir, i) is not None:
            return i
    return -1


def _documents(edges: DataFrame) -> DataFrame:
    """``doc_id, terms, counts``: each document's terms in one row."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("term_id").cast("int").alias("term_id"), F.col("tf").cast("double").alias("tf"))))
    return edges.groupBy("doc_id").agg(pairs.alias("e")).select("doc_id", F.col("e.term_id").alias("terms"), F.col("e.tf").alias("counts"))


def _row_sums(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids``, ascending, and the sum of the ``rows`` of each."""
    order = np.argsort(ids, kind="stable")
    found, first = np.unique(ids[order], return_index=True)
    return found, np.add.reduceat(rows[order], first) if len(ids) else rows


def _lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _parts(batch: pa.RecordBatch, held: int | None = None) -> Iterator[pa.RecordBatch]:
    """Runs of whole documents with about ``held`` terms each (by default ``HELD_EDGES``)."""
    part = (np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(), dtype=np.int64) - 1) // (held or HELD_EDGES)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _write_state(docs: DataFrame, weigh: Callable[..., np.ndarray], n_terms: int, k: int, out_dir: str) -> None:
    """Write document, term and topic totals of the topic weights that ``weigh`` gives each term of a document.

    ``weigh`` takes documents, the place of each term's document among them, and the terms.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "terms", "counts", "term_id", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, types = np.zeros((n_terms, k)), np.zeros(n_terms, bool), []
        for part in (part for batch in batches if batch.num_rows for part in _parts(batch)):
            terms, counts = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            lengths = pc.list_value_length(part.column("terms")).to_numpy()
            at = np.repeat(np.arange(part.num_rows), lengths)
            c = weigh(part, at, terms)
            c *= (counts / c.sum(axis=1))[:, None]
            ids, sums = _row_sums(terms, c)
            total[ids] += sums
            seen[ids] = True
            of_docs = np.add.reduceat(c, np.cumsum(lengths) - lengths)
            types = [part.schema.field(f).type for f in names[:3]]
            yield pa.RecordBatch.from_arrays([*(part.column(f) for f in names[:3]), pa.nulls(part.num_rows, pa.int32()), _lists(of_docs)], names)
        if types:
            ids = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(ids), t) for t in types), pa.array(ids, pa.int32()), _lists(total[ids])], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums = np.zeros(0, np.int32), np.zeros((0, k))
        for batch in batches:
            ids, sums = _row_sums(np.append(ids, batch.column("term_id").to_numpy()),
                                  np.vstack([sums, batch.column("n").flatten().to_numpy().reshape(-1, k)]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), _lists(sums)], ["term_id", "nw"])

    spark = docs.sparkSession
    found = docs.mapInArrow(run, f"doc_id {kind}, terms array<int>, counts array<double>, term_id int, n array<double>").persist()
    found.where("term_id IS NULL").select("doc_id", "terms", "counts", F.col("n").alias("nd")).write.parquet(f"{out_dir}/docs")
    (found.where("term_id IS NOT NULL").select("term_id", "n").repartition("term_id")
     .mapInArrow(add, "term_id int, nw array<double>").write.parquet(f"{out_dir}/terms"))
    totals = (spark.read.parquet(f"{out_dir}/terms")
              .select(F.posexplode("nw").alias("topic", "v")).groupBy("topic").agg(F.sum("v").alias("n")))
    # Written last: its success marker makes the iteration complete.
    totals.coalesce(1).write.parquet(f"{out_dir}/totals")
    found.unpersist()


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 mixing function on unsigned 64-bit integers (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _initial_weights(settings: EMSettings) -> Callable[..., np.ndarray]:
    """Weights hashed from (seed, document, term, topic)."""
    k, seed = settings.k, settings.seed

    def weigh(docs: pa.RecordBatch, at: np.ndarray, terms: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            base = (docs.column("doc_id").to_numpy().astype(np.uint64)[at] * np.uint64(1_000_003)
                    + terms.astype(np.uint64)) * np.uint64(k) + np.uint64(seed) * np.uint64(7919)
            keys = base[:, None] + np.arange(k, dtype=np.uint64)[None, :]
        return (_splitmix64(keys) >> np.uint64(11)).astype(np.float64) / float(1 << 53) + 1e-6
    return weigh


def _next_weights(terms: np.ndarray, totals: list[float], vocab_size: int, settings: EMSettings) -> Callable[..., np.ndarray]:
    """Weights from the states of the documents, the terms and the topics."""
    k, alpha, eta = settings.k, settings.doc_prior, settings.term_prior
    of_terms = (terms + eta - 1.0) / (np.array(totals, dtype=np.float64) + vocab_size * (eta - 1.0))

    def weigh(docs: pa.RecordBatch, at: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return of_terms[terms] * (docs.column("nd").flatten().to_numpy().reshape(-1, k) + alpha - 1.0)[at]
    return weigh


def _term_state(spark: SparkSession, out_dir: str, k: int) -> np.ndarray:
    """``N_wk`` by ``term_id``: ``k`` numbers per vocabulary term."""
    rows = spark.read.parquet(f"{out_dir}/terms").toArrow()
    ids = rows["term_id"].to_numpy()
    state = np.zeros((ids.max(initial=-1) + 1, k))
    state[ids] = rows["nw"].combine_chunks().flatten().to_numpy().reshape(-1, k)
    return state


def _totals(spark: SparkSession, out_dir: str, k: int) -> list[float]:
    got = {r.topic: r.n for r in spark.read.parquet(f"{out_dir}/totals").collect()}
    return [float(got.get(t, 0.0)) for t in range(k)]


def fit_em(spark: SparkSession, edges: DataFrame, vocab_size: int, work_dir: str, settings: EMSettings,
           stop_after: int | None = None) -> int:
    """Run (or resume) the fit in ``work_dir`` until ``max_iter``; returns the last iteration written.

    ``edges`` is ``doc_id, term_id, tf``.  A folder holding complete
    iterations is resumed from the last one, whose state holds the edges too; ``stop_after``
    ends the run early after that iteration, as an interruption would.
    """
    last = last_complete_iteration(spark, work_dir, settings.max_iter)
    if last < 0:
        n_terms = (edges.agg(F.max("term_id")).first()[0] or 0) + 1
        _write_state(_documents(edges), _initial_weights(settings), n_terms, settings.k, _new_iter_dir(work_dir, 0))
        last = 0
    target = settings.max_iter if stop_after is None else min(stop_after, settings.max_iter)
    for i in range(last + 1, target + 1):
        prev = _iter_dir(spark, work_dir, i - 1)
        terms = _term_state(spark, prev, settings.k)
        weigh = _next_weights(terms, _totals(spark, prev, settings.k), vocab_size, settings)
        _write_state(spark.read.parquet(f"{prev}/docs"), weigh, len(terms), settings.k, _new_iter_dir(work_dir, i))
        last = i
    return last


def em_topics(spark: SparkSession, work_dir: str, iteration: int, vocab: DataFrame, settings: EMSettings,
              n: int = 15) -> DataFrame:
    """``topic, rank, term, weight`` of a written iteration; weight is the topic's term probability."""
    out = _iter_dir(spark, work_dir, iteration)
    totals = _totals(spark, out, settings.k)
    eta = settings.term_prior
    w_count = vocab.count()
    denom = F.array(*[F.lit(t + w_count * (eta - 1.0)) for t in totals])
    terms = spark.read.parquet(f"{out}/terms")
    probs = terms.select("term_id", F.posexplode(F.zip_with("nw", denom, lambda a, d: (a + eta - 1.0) / d))
                         .alias("topic", "weight"))
    ranked = probs.withColumn("rank", F.row_number().over(
        Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_id"))).cast("int"))
    top = ranked.where(F.col("rank") <= n)
    return (top.join(vocab.select("term_id", "term"), "term_id")
            .select(F.col("topic").cast("int"), "rank", "term", "weight"))


def em_doc_mixtures(spark: SparkSession, work_dir: str, iteration: int, settings: EMSettings) -> DataFrame:
    """``doc_id, distribution``: each document's topic mixture, ``(N_dk + alpha - 1)`` normalised."""
    alpha = settings.doc_prior
    docs = spark.read.parquet(f"{_iter_dir(spark, work_dir, iteration)}/docs")
    shifted = F.transform("nd", lambda x: x + alpha - 1.0)
    total = F.aggregate(shifted, F.lit(0.0), lambda a, x: a + x)
    return docs.select("doc_id", F.transform(shifted, lambda x: x / total).alias("distribution"))
