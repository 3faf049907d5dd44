"""Smart segmentation, new words, key phrases and graph rank against plain Python on small made-up texts."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest

from tagweave.operators import phrases, segment

LETTERS = "甲乙丙丁戊"


def dictionaries(spark, words, tags=None, stop=()):
    lines = [("ext", i, w) for i, w in enumerate(words)] + [("stop", i, w) for i, w in enumerate(stop)]
    pos = None if tags is None else spark.createDataFrame([(i, f"{w} {t}") for i, (w, t) in enumerate(tags.items())], "line_no long, line string")
    return segment.Dictionaries.from_lines(pos, spark.createDataFrame(lines, "list_name string, line_no long, line string"))


def every_cut(run, words):
    if not run:
        yield []
    for n in range(1, len(run) + 1):
        if n == 1 or run[:n] in words:
            yield from ([run[:n], *rest] for rest in every_cut(run[n:], words))


def test_smart_cuts_are_the_best_of_all_cuts(spark):
    rng = random.Random(1)
    draw = lambda n: "".join(rng.choices(LETTERS, k=n))
    words = {draw(rng.randint(2, 4)) for _ in range(45)} | {"甲"}
    runs = [draw(rng.randint(1, 11)) for _ in range(150)]
    best = [max(every_cut(r, words), key=lambda c: (sum(len(t) for t in c if len(t) > 1), -len(c), [len(t) for t in reversed(c)])) for r in runs]
    d = dictionaries(spark, sorted(words))
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, content string")
    for cut in (segment.segment_text, segment.joined_segments):
        got = collections.defaultdict(list)
        for r in cut(docs, d, smart=True).orderBy("doc_id", "pos").collect():
            got[r.doc_id].append(r.term)
        assert [got[i] for i in range(len(runs))] == best


def test_overlaps_are_resolved_over_the_whole_run(spark):
    d = dictionaries(spark, ["研究", "研究生", "生命", "起源"])
    docs = spark.createDataFrame([(1, "研究生命起源,AB研究生"), (2, "研究生命" * 30_000), (3, None), (4, "")], "doc_id long, content string")
    got = {r.doc_id: r.tokens for r in segment.tokenize_documents(docs, d, classes=None, smart=True).collect()}
    assert got == {1: ["研究", "生命", "起源", "ab", "研究生"], 2: ["研究", "生命"] * 30_000, 3: [], 4: []}


def test_new_words_equal_their_definition(spark):
    rng = random.Random(2)
    planted = ["税务局", "发票"]
    runs = ["".join(rng.choice([*planted, *LETTERS, "己庚辛"]) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    words = {"己庚"}
    count = lambda x: sum(run[i:i + len(x)] == x for run in runs for i in range(len(run)))
    total = sum(map(len, runs))
    want = {}
    for w in {run[i:i + n] for run in runs for n in (2, 3, 4) for i in range(len(run) - n + 1)} - words:
        n = count(w)
        if n < 5 or (cohesion := min(total * n / (count(w[:i]) * count(w[i:])) for i in range(1, len(w)))) < 8:
            continue
        sides = [collections.Counter(), collections.Counter()]
        for run in runs:
            for i in (i for i in range(len(run)) if run[i:i + len(w)] == w):
                sides[0][run[i - 1] if i else ""] += 1
                sides[1][run[i + len(w):i + len(w) + 1]] += 1
        freedom = min(-sum(c / n * math.log(c / n) for c in side.values()) for side in sides)
        if freedom >= 1:
            want[w] = (n, cohesion, freedom)
    docs = spark.createDataFrame([(i, "，".join(runs[i::40])) for i in range(40)] + [(99, None)], "doc_id long, content string").repartition(3)
    got = {r.term: tuple(r)[1:] for r in phrases.new_words(docs, dictionaries(spark, sorted(words)), min_cohesion=8).collect()}
    assert set(planted) <= set(want) == set(got)
    assert all(got[w] == pytest.approx(want[w]) for w in want)
    # Once they are in the dictionary, nothing is new.
    assert phrases.new_words(docs, dictionaries(spark, sorted(words | set(want))), min_cohesion=8).count() == 0


@pytest.mark.parametrize("fits", [True, False])
def test_only_touching_content_words_are_paired(spark, monkeypatch, fits):
    monkeypatch.setattr(phrases, "fits_in_tasks", lambda d: fits)
    monkeypatch.setattr(segment, "fits_in_tasks", lambda d: fits)
    d = dictionaries(spark, [], {"税务": "n", "发票": "n", "管理": "v", "ab": "n", "旧词": "n"}, stop=["旧词"])
    texts = ["税务发票", "税务 发票", "税务，发票", "税务管理发票", "税务的发票", "AB税务发票ab", "税务旧词发票", "发票税务发票", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, content string")
    got = {(r.first, r.second): r.n for r in phrases.touching_terms(docs, d).collect()}
    assert got == {("税务", "发票"): 3, ("ab", "税务"): 1, ("发票", "ab"): 1, ("发票", "税务"): 1}


def test_phrases_are_scored_by_likelihood_ratio(spark):
    rng = random.Random(3)
    pairs = collections.Counter((rng.choice("abcdef"), rng.choice("uvwxyz")) for _ in range(600)) + collections.Counter({("a", "u"): 60, ("s", "t"): 9})
    total = sum(pairs.values())
    want = {}
    for (x, y), n in pairs.items():
        a, b = sum(c for p, c in pairs.items() if p[0] == x), sum(c for p, c in pairs.items() if p[1] == y)
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        if n >= 5 and n * total > a * b:
            want[x, y] = (n, 2 * sum(o * math.log(o * total / e) for o, e in cells if o))
    rows = phrases.key_phrases(spark.createDataFrame([(*p, n) for p, n in pairs.items()], "first string, second string, n long")).collect()
    got = {(r.first, r.second): (r.n, r.score) for r in rows}
    assert set(got) == set(want) and all(got[p] == pytest.approx(want[p], abs=1e-4) for p in want)
    assert sorted(got, key=lambda p: -got[p][1])[:2] == [("s", "t"), ("a", "u")] or sorted(got, key=lambda p: -got[p][1])[:2] == [("a", "u"), ("s", "t")]


def test_graph_rank_solves_each_document(spark):
    rng = random.Random(4)
    docs = [["a", "b", "a", "c"], [], None, ["x"], ["y", "y"], *(rng.choices([f"词{i}" for i in range(9)], k=rng.randint(2, 40)) for _ in range(60))]
    want = []
    for i, tokens in enumerate(docs):
        terms = sorted(set(tokens or ()))
        links = np.zeros((len(terms), len(terms)))
        for a, b in itertools.pairwise(tokens or ()):
            if a != b:
                links[terms.index(a), terms.index(b)] += 1
                links[terms.index(b), terms.index(a)] += 1
        score = np.linalg.solve(np.eye(len(terms)) - 0.85 * links / np.maximum(links.sum(0), 1), np.full(len(terms), 0.15)) if terms else []
        best = sorted(zip(np.round(score, 6), terms), key=lambda x: (-x[0], x[1]))[:4]
        want += [(i, k + 1, t, s) for k, (s, t) in enumerate(best)]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, tokens array<string>").repartition(3)
    got = sorted(map(tuple, phrases.graph_rank(frame).collect()))
    assert [g[:3] for g in got] == [w[:3] for w in want] and [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=1.1e-6)
    assert [(t, s) for i, _, t, s in got if i == 0] == [("a", 1.459459), ("b", 0.977027), ("c", 0.563514)]
