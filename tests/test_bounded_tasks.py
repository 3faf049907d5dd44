"""Tasks hand their results on in parts, so that their memory does not grow with the input."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from tagweave.operators import em_topics, phrases, segment


def test_tokens_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(segment, "HELD_TOKENS", 3)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4, 5], "runs": [["a", "b"], ["c"], None, ["d", "e", "f", "g"], ["h"]]})
    parts = [part.to_pylist() for part in segment.token_batches(batch, list)]
    assert [[r["doc_id"] for r in part] for part in parts] == [[1, 2], [3, 4], [5]]
    assert [r["tokens"] for part in parts for r in part] == [["a", "b"], ["c"], [], ["d", "e", "f", "g"], ["h"]]


def test_counts_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_COUNTS", 4)
    batch = pa.RecordBatch.from_pydict({"runs": [["abc", "bcd"], None, ["efgh", "a"]]})
    parts = list(phrases.counted([batch, batch], lambda found, run: found.update(run)))
    assert len(parts) > 2 and max(map(len, parts)) < 4 + 4
    assert sum(parts, Counter()) == Counter(2 * "abcbcdefgha")


def test_topic_weights_are_made_for_a_bounded_number_of_terms(monkeypatch):
    monkeypatch.setattr(em_topics, "HELD_EDGES", 3)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "terms": [[0, 1], [2], [0, 1, 2, 3, 4], [1]]})
    parts = [part.column("doc_id").to_pylist() for part in em_topics._parts(batch)]
    assert parts == [[1, 2], [3, 4]]
