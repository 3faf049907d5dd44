"""Near-duplicates, repeated passages, shards, the language mix, secrets and toxicity on small made-up rows."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
import xxhash

from tagweave.llm import components, mixing, repeats, secrets, sharding, simhash, toxicity


def test_components_follow_long_paths(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 101: 100}


@pytest.mark.parametrize("many", [simhash.MANY_FINGERPRINTS, 0])
def test_every_close_fingerprint_pair_is_linked_once(spark, monkeypatch, many):
    monkeypatch.setattr(simhash, "MANY_FINGERPRINTS", many)
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(8)}
    nodes = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    got = [tuple(r) for r in simhash.linked_fingerprints(spark.createDataFrame(nodes, "node long, fp long")).collect()]
    want = {(a, b) for a, x in nodes for b, y in nodes if a < b and ((x ^ y) % 2**64).bit_count() <= 4}
    assert len(got) == len(set(got)) and set(got) == want


def test_fingerprint_keys_are_not_sent_to_every_task(spark):
    links = simhash.linked_fingerprints(spark.createDataFrame([(1, 5), (2, 7)], "node long, fp long"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in links.collect()] == [(1, 2)]


def test_copies_share_a_component(spark):
    rows = [(5, "One two three four five"), (3, "one TWO three four  five"), (9, None), (8, ""), (8, ""), (1, "other words stand here now")]
    got = collections.defaultdict(set)
    for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].add(r.component_id)
    assert got == {5: {3}, 3: {3}, 9: {8}, 8: {8}, 1: {1}}


@pytest.mark.parametrize("key_bytes", [repeats.KEY_BYTES, 0])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, key_bytes):
    monkeypatch.setattr(repeats, "KEY_BYTES", key_bytes)
    rng, length = random.Random(3), 70
    draw = lambda n: "".join(rng.choices("abcdefg ", k=n))
    shared = [draw(n) for n in (69, 70, 71, 300)]
    texts = ["".join(rng.choice([draw(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    texts += ["a" * 71, "xyz " * 60, texts[1], "", None, "q" * 70]
    seen = collections.Counter(t[i:i + length] for t in texts if t for i in range(len(t) - length + 1))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeats.remove_repeats(frame, length).collect():
        text = texts[r.doc_id] or ""
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert r.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone)
        assert r.n_spans == sum(i - 1 not in gone for i in gone)


def test_passages_of_rows_without_an_id_are_removed(spark):
    rng = random.Random(6)
    draw = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=90))
    passage = draw().upper()
    rows = [(None, "1" + passage + "2"), (7, "3" + passage + "4"), (None, "5" + passage + "6"), (None, draw())]
    got = [(r.doc_id, r.kept.decode()) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()]
    assert sorted(got, key=str) == sorted([(None, "12"), (7, "34"), (None, "56"), rows[3]], key=str)


def test_a_common_notice_does_not_fill_one_index(spark, monkeypatch):
    build, limit = repeats.longest_matches, 2 * repeats.INDEX_BYTES

    def bounded(pieces):
        assert sum(map(len, pieces)) <= limit
        return build(pieces)

    monkeypatch.setattr(repeats, "longest_matches", bounded)
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    notice = draw(450).upper()
    rows = [(i, draw(400), draw(400)) for i in range(6000)]
    frame = spark.createDataFrame([(i, a + notice + b) for i, a, b in rows], "doc_id long, text string")
    kept = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(frame).collect()}
    # Next to the notice, two texts may agree in a few more letters by chance.
    assert len(kept) == 6000 and all(kept[i][:385] == a[:385] and kept[i][-385:] == b[-385:] and len(kept[i]) <= 800 for i, a, b in rows)


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, None if i % 7 else "é") for i in range(1003)] + [(5, "x")] * 40
    slots = collections.defaultdict(list)
    for r in sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and sum(map(len, slots.values())) == 1043
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_documents_move_when_a_shard_is_added():
    counts = dict.fromkeys(range(sharding.ARCS), 10)
    place = lambda n: {(arc, i): shard for arc, a, b, shard, _ in sharding.allot(counts, n, slack=0.3) for i in range(a, b)}
    before, after = place(8), place(9)
    assert len(before) == len(after) == 10 * sharding.ARCS
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_rates_reach_the_target_shares(spark):
    members = spark.createDataFrame([(i, 10 + i % 5, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(200)], "doc_id long, tokens long, shares array<double>")
    rows = members.withColumn("rate", mixing.fit_rates(members, [0.5, 0.5])).collect()
    total = np.sum([r.rate * r.tokens * np.array(r.shares) for r in rows], 0)
    assert abs(total[0] / total.sum() - 0.5) < 0.005 and min(r.rate for r in rows) >= 0


def test_forest_tells_keys_from_numbers(spark):
    # Made-up values; none is a real credential.
    rng = random.Random(2)
    key = lambda: '"' + "".join(rng.choices("0123456789abcdef", k=40)) + '"'
    number = lambda: "".join(rng.choices("0123456789", k=16))
    labelled = [(1, key(), "token =", "and", "s") for _ in range(60)] + [(0, number(), "paid with", "on", "s") for _ in range(60)]
    docs = [(1, f"the token = {key()} and more"), (2, f"we paid with {number()} on"), (3, None)]
    got = {r.doc_id: r.is_secret for r in secrets.find_secrets(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'s' AS source"),
        spark.createDataFrame(labelled, "is_secret int, value string, before string, after string, path string")).collect()}
    assert got == {1: True, 2: False}


def test_values_inside_words_and_short_ones_are_candidates(spark):
    # Made-up values; none is a real credential.
    key = "9f3a" * 10
    texts = [f"token={key}", f'{{"id":1,"api_key":"{key}","n":[2]}}', "password = hunter2", 'password:"swordfish"', f'token = "{key}"', "plain words, only these", None]
    want = [key, key, "hunter2", "swordfish", key]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' AS source")
    got = collections.defaultdict(list)
    for r in secrets.with_features(secrets.candidates(docs)).collect():
        got[r.doc_id].append((r.core, r.named, r.assigned))
    assert all(got[i].count((value, 1.0, 1.0)) == 1 for i, value in enumerate(want)) and not got[5] and not got[6]


def test_network_learns_marked_words(spark):
    # Made-up words; "zorg" stands for an insult.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiklmnst", k=5)) for _ in range(200)]
    make = lambda bad: " ".join(["zorg" if bad and i % 9 == 4 else rng.choice(words) for i in range(80)])
    net = toxicity.train([make(i % 2) for i in range(300)], [i % 2 for i in range(300)], epochs=2, batch=32)
    rows = [(i, make(i % 2)) for i in range(60)] + [(100, None), (101, ""), (102, make(0) * 5 + make(1) + make(0) * 5)]
    got = {r.doc_id: r.score for r in toxicity.toxicity(spark.createDataFrame(rows, "doc_id long, text string"), net).collect()}
    assert np.mean([(got[i] > 0.5) == i % 2 for i in range(60)]) > 0.95 and got[102] > 0.5 and 0 <= got[100] == got[101] <= 1


def test_fingerprint_bits_follow_most_shingles():
    words = "one two three four five six seven two three four five".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ONE Two three\tfour five six\nseven two three four five ".encode()) % 2**64 == want


def test_windows_are_named_by_their_first_word(spark):
    # Made-up words; "zorg" stands for an insult.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiklmnst", k=5)) for _ in range(200)]
    make = lambda bad: " ".join(["zorg" if bad and i % 9 == 4 else rng.choice(words) for i in range(80)])
    docs = spark.createDataFrame([(i, make(i % 2), "c") for i in range(400)] + [(900, " ".join(rng.choice(words) for _ in range(90)) + " zorg" * 10, "c"), (901, "a b " * 60_000, "c")],
                                 "doc_id long, text string, y string")
    labels = spark.createDataFrame([(i, i % 2, "d") for i in range(400)], "doc_id long, toxic int, y string")
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    assert got[900].window == 36 and got[900].predicted == 1 and len(got) == 402
    # Without labels, all texts are alike.
    assert {r.predicted for r in toxicity.toxicity_report(docs, labels.limit(0)).collect()} == {0}
    assert toxicity.toxicity_report(docs.limit(0), labels).collect() == []


def test_long_labelled_texts_are_trained_on(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_CHARS", 300_000)
    docs = spark.createDataFrame([(i, "w " * (60_000 if i == 4 else 20)) for i in range(40)], "doc_id long, text string")
    texts, y = toxicity.training_rows(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    from zlib import crc32
    assert len(texts) == len(y) == sum(crc32(str(i).encode()) % 4 != 2 for i in range(40)) and (max(map(len, texts)) == 120_000) == (crc32(b"4") % 4 != 2)


def test_a_rare_domain_is_learned(spark):
    docs = spark.createDataFrame([(i, "zeta omega zeta" if i == 77 else f"alpha beta gamma w{i}" if i % 2 else f"uno dos tres v{i}") for i in range(300)], "doc_id long, text string")
    labelled = docs.selectExpr("doc_id", "CASE WHEN doc_id = 77 THEN 'zz' WHEN doc_id % 2 = 1 THEN 'aa' ELSE 'bb' END AS domain")
    model = mixing.domain_classifier(docs, labelled, ["aa", "bb", "zz"], max_rows=30)
    shares = {r.doc_id: r.shares for r in mixing.memberships(docs, model, 3).collect()}
    assert shares[77][2] > 0.5 > shares[78][2]
    # A model that never saw the last domain gives it no share.
    model = mixing.domain_classifier(docs, labelled.where("domain <> 'zz'"), ["aa", "bb"])
    assert all(len(r.shares) == 3 and r.shares[2] == 0 for r in mixing.memberships(docs, model, 3).collect())


def test_unseen_kinds_of_secrets_are_found(spark):
    # Made-up values of well-known shapes; none is a real credential.
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexa, upper, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    prose = ["river", "garden", "window", "market", "stone", "evening", "people", "nothing"]
    labelled = []
    for _ in range(80):
        labelled += [(1, f'"{draw(hexa, 40)}"', "token =", "and"), (1, draw(mixed, 24), "password =", ""), (0, draw(hexa, 40), "in commit", "of"),
                     (0, draw("0123456789", 16), "paid with", "on"), (0, rng.choice(prose), "the password", "and"), (0, "".join(rng.sample(prose, 3)), "see the", "for")]
    planted = [f"aws_secret_key: {draw(upper, 20)} end" for _ in range(20)] + [f"api_key='{draw(mixed, 36)}'" for _ in range(20)] + [f'{{"auth_token": "{draw(hexa, 32)}"}}' for _ in range(20)]
    clean = [" ".join(rng.choices(prose, k=12)) + " the secret garden" for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", "v") for i, t in enumerate(planted + clean)], "doc_id long, text string, source string, value string")
    findings = spark.createDataFrame([(*f, "s") for f in labelled], "is_secret int, value string, before string, after string, path string")
    hit = {r.doc_id for r in secrets.find_secrets(docs, findings).where("is_secret").collect()}
    assert len(hit & set(range(60))) >= 54 and len(hit - set(range(60))) <= 3
    assert secrets.find_secrets(docs.limit(0), findings.limit(0)).collect() == []
    assert {r.is_secret for r in secrets.find_secrets(docs, findings.limit(0)).collect()} == {None}
