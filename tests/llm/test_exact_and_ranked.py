"""Exact duplicates, the dataset manifest and ranked search against plain Python."""

from __future__ import annotations

import collections
import math
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tagweave.llm import exact_dedup, merkle, queries, ranked_search

LETTERS = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


@pytest.mark.parametrize("values", [[5], [0, 0, 1], [3, 3, 900, 2**50], list(range(0, 9000, 7))])
def test_coded_fingerprints_come_back(values):
    assert exact_dedup.rice_decode(values[0], *exact_dedup.rice_code(np.array(values))).tolist() == values


def duplicate_rows():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \t\n", k=rng.randint(0, 5))) for _ in range(300)] + [None, "", " ", "x " * 50_000, "x\t" * 50_000] + ["hot"] * 150
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + rows[:20]


@pytest.mark.parametrize("run_rows, owner_rows", [(exact_dedup.RUN_ROWS, exact_dedup.OWNER_ROWS), (9, 40)])
def test_exact_duplicates_equal_grouping(spark, monkeypatch, run_rows, owner_rows):
    monkeypatch.setattr(exact_dedup, "RUN_ROWS", run_rows)
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    rows = duplicate_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, digest int, sender string").repartition(5)
    plain = lambda t: re.sub("[\x20\x09-\x0D]+", " ", t or "")
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append(i)
    want = sorted((str(i), str(min((j for j in groups[plain(t)] if j is not None), default=None)), len(groups[plain(t)]),
                   sha256(plain(t).encode()).hexdigest()) for i, t in rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    stay = [r for r in got if r.kept]
    assert len(stay) == len({r.text_sha256 for r in stay}) == len(groups) and all(r.doc_id == r.keep_id for r in stay)


def test_exact_duplicates_of_nothing(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and each leaf's siblings, by hand."""
    ways, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            way += level[i ^ 1:(i ^ 1) + 1]
        at = [i // 2 for i in at]
        level = [hashed(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def test_manifest_equals_trees_built_by_hand(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 3)
    rng = random.Random(2)
    sizes = {None: 1, "": 2, "de": 37, "en": 130, "é": 8, "zz": 1}
    rows = [(i, lang, rng.choice([None, "s"]), rng.choice([None, 3]), rng.choice([None, "", "té"])) for i, lang in enumerate(
        rng.sample([k for k, n in sizes.items() for _ in range(n)], sum(sizes.values())))]
    spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, lang, source, n, text: hashed(*map(field, (i, source, lang, n, text)))
    parts = [sorted(r for r in rows if r[1] == lang) for lang in sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))]
    trees = [tree([leaf(*r) for r in part]) for part in parts]
    root, upper = tree([t[0] for t in trees])
    want = {r[0]: (leaf(*r), t[0], root, hashed(*way, *up)) for part, t, up in zip(parts, trees, upper) for r, way in zip(part, t[1])}
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r[1:5]) for r in got} == want and len(got) == len(rows)
    from zlib import crc32
    changed = {r[0] for r in rows if crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None}
    assert {r.doc_id for r in got if not r.verified} == changed and all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_odd_rows(spark):
    schema = "id long, part string, leaf string, index int, top string"
    rows = [(None, None, "aa" * 32, 1, "x"), (None, None, "aa" * 32, 1, "x"), (3, "p", "bb" * 32, 2, None)]
    got = merkle.manifest(spark.createDataFrame(rows, schema).drop("index"), "part", "id").collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1 and {len(r.siblings) for r in got} == {0, 1}
    assert merkle.manifest(spark.createDataFrame([], "id long, part string, leaf string"), "part", "id").collect() == []


def ranked(docs, items, best):
    """The ranking by its definition."""
    words = lambda t: re.findall(LETTERS, re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    counts = [(i, collections.Counter(words(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(w for _, c in counts for w in c)
    for item, text in items:
        found = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if w in c)
            if score:
                found.append((-score, i))
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:best]))


@pytest.mark.parametrize("block, bundle, listed", [(8192, 256, 200_000), (16, 3, 0)])
def test_ranked_search_equals_its_definition(spark, monkeypatch, block, bundle, listed):
    for name, value in (("BLOCK_DOCS", block), ("BUNDLE_ITEMS", bundle), ("LISTED_TERMS", listed)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(3)
    vocabulary = ["É" + str(i) if i % 5 == 0 else f"W{i}" for i in range(400)]
    draw = lambda n: rng.choice([" ", "-", "\n"]).join(vocabulary[int(400 * rng.random() ** 3)] for _ in range(n))
    docs = [(i, draw(rng.randint(0, 60))) for i in range(700)] + [(900 + i, "w1 w2 w399") for i in range(30)] + [(800, None), (801, ""), (802, "w7 " * 30_000)]
    items = [(i, draw(12)) for i in range(9)] + [(50, None), (51, "nowhere"), (52, "w399 W399 w2")]
    got = ranked_search.search(spark.createDataFrame([(*d, 1, "t") for d in docs], "doc_id long, text string, block int, term string").repartition(3),
                               spark.createDataFrame([(*x, 1) for x in items + items[:2]], "item_id long, text string, score int"), 10).collect()
    assert sorted(tuple(r) for r in got) == sorted(ranked(docs, items, 10))


def test_ranked_search_of_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, items).collect() == [] == ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect()
