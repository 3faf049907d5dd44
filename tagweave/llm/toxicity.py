"""Scoring texts for toxicity with a small recurrent network.

Every word is the sum of what its hash and its character n-grams say.  Overlapping windows
of words pass through a gated recurrent network in both directions; attention pools
the states to one probability per window, and a text scores as its most toxic window.
Only texts carry labels, so training looks for the window that stands for a text:
after a first pass over all windows, the top window of each text learns the text's label.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import text_slices

WORDS = re.compile(r"[^\W_]+")
WINDOW, STRIDE = 64, 48  # words
WORD_ROWS, GRAM_ROWS, WIDTH, HIDDEN = 1 << 14, 1 << 14, 12, 12
TRAINING_TEXTS = 3000  # at most; half of them toxic where there are enough
TRAINING_CHARS = 20_000_000  # of all training texts together, half for each label; a text is taken whole or not at all
KNOWN_WORDS = 200_000  # words whose inputs a task remembers before it starts anew


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def word_rows(word: str) -> tuple[int, list[int]]:
    """Rows of a word and of its character n-grams in the embedding tables."""
    marked = f"<{word}>".encode()
    crc = zlib.crc32
    grams = [crc(marked[i:i + n], 1) % GRAM_ROWS for n in (3, 5) for i in range(len(marked) - n + 1)]
    return crc(marked) % WORD_ROWS, grams


def windows(n: int) -> list[int]:
    """Where windows start in a text of n words; the last one reaches its end."""
    return [0] if n <= WINDOW else [*range(0, n - WINDOW, STRIDE), n - WINDOW]


class Network:
    """Embeddings, a gated recurrent network for each direction, attention and output."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        draw = lambda *shape, s=0.3: r.normal(0, s, shape).astype(np.float32)
        self.p = {"word": draw(WORD_ROWS, WIDTH, s=0.1), "gram": draw(GRAM_ROWS, WIDTH, s=0.1),
                  "att": draw(2 * HIDDEN, 8), "pick": draw(8), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        for d in "fb":
            self.p |= {f"in_{d}": draw(WIDTH, 3 * HIDDEN), f"add_{d}": np.zeros(3 * HIDDEN, np.float32), f"rec_{d}": draw(HIDDEN, 3 * HIDDEN)}

    def inputs(self, rows: list[tuple[int, list[int]]]) -> np.ndarray:
        """The input vectors of words."""
        sizes = np.array([len(g) for _, g in rows])
        grams = np.add.reduceat(self.p["gram"][np.concatenate([g for _, g in rows])], np.cumsum(sizes) - sizes)
        return self.p["word"][[w for w, _ in rows]] + grams / np.sqrt(sizes)[:, None].astype(np.float32)

    def run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Window probabilities for the gate inputs x[d] (windows, words, 3 * HIDDEN); with ``keep``, all states too."""
        n, t = mask.shape
        states, steps = np.zeros((n, t, 2 * HIDDEN), np.float32), {}
        for d in (0, 1):
            h, rec, log = np.zeros((n, HIDDEN), np.float32), self.p[f"rec_{'fb'[d]}"], []
            for i in range(t) if d == 0 else range(t - 1, -1, -1):
                a, u, m = x[d][:, i], h @ rec, mask[:, i, None]
                zr = sigmoid(a[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                c = np.tanh(a[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                new = h + m * (1 - z) * (c - h)
                if keep:
                    log.append((i, h, z, r, c, u[:, 2 * HIDDEN:], m))
                h = states[:, i, d * HIDDEN:(d + 1) * HIDDEN] = new
            steps[d] = log
        look = np.tanh(states @ self.p["att"])
        weight = look @ self.p["pick"]
        weight = np.exp(weight - weight.max(1, keepdims=True)) * mask
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nth->nh", weight, states)
        p = sigmoid(pooled @ self.p["out"] + self.p["bias"])
        return (p, states, steps, look, weight, pooled) if keep else p

    def gates(self, x: np.ndarray) -> list[np.ndarray]:
        return [x @ self.p[f"in_{d}"] + self.p[f"add_{d}"] for d in "fb"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, cost: np.ndarray):
        """Gradients of the weighted cross-entropy by parameter, and by the input vectors x."""
        p, states, steps, look, weight, pooled = self.run(self.gates(x), mask, keep=True)
        g = {}
        d_out = ((p - y) * cost / len(y)).astype(np.float32)
        g["out"], g["bias"] = pooled.T @ d_out, d_out.sum(keepdims=True)
        d_pooled = d_out[:, None] * self.p["out"]
        d_weight = np.einsum("nh,nth->nt", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(1, keepdims=True))
        g["pick"] = np.einsum("nt,nta->a", d_score, look)
        d_look = d_score[..., None] * self.p["pick"] * (1 - look**2)
        g["att"] = np.einsum("nth,nta->ha", states, d_look)
        d_states = weight[..., None] * d_pooled[:, None] + d_look @ self.p["att"].T
        d_x = np.zeros_like(x)
        for d in (0, 1):
            rec, name = self.p[f"rec_{'fb'[d]}"], "fb"[d]
            d_gate = np.zeros((*mask.shape, 3 * HIDDEN), np.float32)
            g[f"rec_{name}"], d_h = np.zeros_like(rec), np.zeros((len(y), HIDDEN), np.float32)
            for i, h, z, r, c, u, m in reversed(steps[d]):
                d_new = d_h + d_states[:, i, d * HIDDEN:(d + 1) * HIDDEN]
                d_c = d_new * m * (1 - z) * (1 - c**2)
                d_z = -d_new * m * (c - h) * z * (1 - z)
                d_r = d_c * u * r * (1 - r)
                d_gate[:, i] = np.concatenate([d_z, d_r, d_c], 1)
                d_u = np.concatenate([d_z, d_r, d_c * r], 1)
                g[f"rec_{name}"] += h.T @ d_u
                d_h = d_new * (1 - m * (1 - z)) + d_u @ rec.T
            g[f"in_{name}"], g[f"add_{name}"] = np.einsum("ntw,ntg->wg", x, d_gate), d_gate.sum((0, 1))
            d_x += d_gate @ self.p[f"in_{name}"].T
        return g, d_x


class Lexicon(dict):
    """Numbers words as they come; number 0 stands for padding."""

    def __init__(self):
        super().__init__()
        self.rows: list[tuple[int, list[int]]] = [(0, [0])]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.rows)
        self.rows.append(word_rows(word))
        return number


def spread(texts: list[str], lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of word numbers, the text that each comes from and its first word there."""
    found, owner, starts = [], [], []
    for k, text in enumerate(texts):
        words = [lexicon[w] for w in WORDS.findall(text.lower())]
        for s in windows(len(words)):
            part = words[s:s + WINDOW]
            found.append(part + [0] * (WINDOW - len(part)))
            owner.append(k)
            starts.append(s)
    return np.array(found, np.int32).reshape(-1, WINDOW), np.array(owner, np.int64), np.array(starts, np.int64)


def train(texts: list[str], labels: list[int], epochs: int = 5, batch: int = 256, seed: int = 3) -> Network:
    """Fit a network to labelled texts.  Without texts of both labels, it scores every text alike, as not toxic."""
    net, rng, lexicon = Network(), np.random.default_rng(seed), Lexicon()
    if len(set(labels)) < 2:
        net.p["out"][:] = 0
        return net
    numbers, owner, _ = spread(texts, lexicon)
    y = np.array(labels, np.float32)
    rows = lexicon.rows
    sizes = np.array([len(g) for _, g in rows])
    offset = np.cumsum(sizes) - sizes
    word_of, grams = np.array([w for w, _ in rows]), np.concatenate([g for _, g in rows])
    mean, square, step = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(3))
    time = 0

    def learn(chosen: np.ndarray, rate: float) -> None:
        nonlocal time
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            ids, where = np.unique(numbers[part], return_inverse=True)
            where = where.reshape(numbers[part].shape)
            x = net.inputs([rows[i] for i in ids])[where]
            g, d_x = net.gradients(x, (numbers[part] > 0).astype(np.float32), y[owner[part]], np.ones(len(part), np.float32))
            d_word = np.zeros((len(ids), WIDTH), np.float32)
            np.add.at(d_word, where.ravel(), d_x.reshape(-1, WIDTH))
            g["word"], g["gram"] = np.zeros_like(net.p["word"]), np.zeros_like(net.p["gram"])
            np.add.at(g["word"], word_of[ids], d_word)
            at = np.arange(sizes[ids].sum()) + np.repeat(offset[ids] - (np.cumsum(sizes[ids]) - sizes[ids]), sizes[ids])
            np.add.at(g["gram"], grams[at], np.repeat(d_word / np.sqrt(sizes[ids])[:, None].astype(np.float32), sizes[ids], 0))
            time += 1
            for k, v in g.items():  # Adam
                mean[k] += 0.1 * (v - mean[k])
                square[k] += 0.001 * (v * v - square[k])
                net.p[k] -= (rate / (1 - 0.9**time) * mean[k] / (np.sqrt(square[k] / (1 - 0.999**time)) + 1e-8)).astype(np.float32)

    learn(np.arange(len(numbers)), 0.01)
    for epoch in range(epochs):
        p = score_windows(net, numbers, net.gates(net.inputs(rows)))
        order = np.lexsort((-p, owner))
        first = np.flatnonzero(np.diff(owner[order], prepend=-1))
        top = order[first]
        second = order[np.minimum(first + 1, len(order) - 1)]  # a second window of each text without the label
        second = second[(owner[second] == owner[top]) & (y[owner[top]] == 0)]
        learn(np.unique(np.append(top, second)), 0.01 * 0.7**epoch)
    return net


def score_windows(net: Network, numbers: np.ndarray, gates: list[np.ndarray], batch: int = 1024) -> np.ndarray:
    """Probabilities of windows; ``gates`` are the gate inputs of all words."""
    return np.concatenate([net.run([g[part] for g in gates], (part > 0).astype(np.float32))
                           for part in (numbers[i:i + batch] for i in range(0, len(numbers), batch))] or [np.empty(0, np.float32)])


def training_rows(docs: DataFrame, labels: DataFrame, label: str = "toxic", held_out: int = 2) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: at most TRAINING_TEXTS with TRAINING_CHARS characters in all.

    Rows are taken in the order of a hash of their id, whatever their length, until either is reached.
    Those whose crc32 modulo 4 is ``held_out`` are not read.
    """
    docs = docs.select("doc_id", "text").where(F.length("text") > 0)
    known = labels.where(F.col(label).isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != held_out)).select("doc_id", F.col(label).alias("y"))
    sized = docs.select("doc_id", F.length("text").alias("size"))
    chosen = {}
    for y in (0, 1):
        room = TRAINING_CHARS // 2
        for r in known.where(F.col("y") == y).join(sized, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS // 2).collect():
            if r.size <= room:
                room -= r.size
                chosen[r.doc_id] = y
    if not chosen:
        return [], []
    picked = F.broadcast(docs.sparkSession.createDataFrame(list(chosen.items()), "doc_id long, y int"))
    rows = docs.join(picked, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text for r in rows], [r.y for r in rows]


def toxicity(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, of the most toxic window) and ``window`` (its first word).

    Null and empty texts are scored as an empty window.  Every row is scored by its text alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, gates = Lexicon(), [np.empty((0, 3 * HIDDEN), np.float32)] * 2
        for part in text_slices(batches, max_bytes=1 << 20):
            if len(lexicon) > KNOWN_WORDS:
                lexicon, gates = Lexicon(), [np.empty((0, 3 * HIDDEN), np.float32)] * 2
            texts = part.column("text").to_pylist()
            numbers, owner, starts = spread(texts, lexicon)
            if len(gates[0]) < len(lexicon.rows):
                gates = [np.concatenate([a, b]) for a, b in zip(gates, net.gates(net.inputs(lexicon.rows[len(gates[0]):])))]
            p = score_windows(net, numbers, gates).astype(float)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.lexsort((-p, owner))[first]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.clip(p[best], 0, 1)), pa.array(starts[best])],
                                             ["id", "score", "window"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, window long").withColumnRenamed("id", id_col)


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on the labelled rows and score every document; a quarter of all ids is held out from training."""
    net = train(*training_rows(docs, labels))
    return toxicity(docs, net).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "window")
