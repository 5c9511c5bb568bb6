"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import collections
import math
import random
import re

from ridelake.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Made-up queries: a text of its own, one with odd rows' words, repeats, no text, no term.
ITEMS = [(1, "ab ab AB ab é"), (2, None), (3, "..."), (4, "words same agaın x nowhere"), (None, "a b c"), (6, "é")]


def terms(text: str | None) -> collections.Counter:
    return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scan(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(id_, counts) for id_, text in docs if (counts := terms(text))]
    total = sum(c.total() for _, c in held)
    holding = collections.Counter(t for _, c in held for t in c)
    found = set()
    for item, text in items:
        scores = []
        for id_, counts in held:
            damping = 25 + 75 * counts.total() * len(held) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * damping))
                        for t, n in terms(text).items() if counts[t])
            if score:
                scores.append((-score, id_ is None, id_))
        found |= {(item, rank, id_, -score) for rank, (score, _, id_) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_equals_a_scan(spark, docs, rows):
    draw = random.Random(3)
    texts = [text for _, text, *_ in rows if text and 20 < len(text) < 3000]
    items = ITEMS + [(100 + i, " ".join(draw.choices(text.split(), k=12))) for i, text in enumerate(draw.sample(texts, 30))]
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert {tuple(r) for r in found.collect()} == scan([r[:2] for r in rows], items, 5)


def test_small_segments_and_many_query_blocks(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(search, "SAMPLE_DOCS", 20)
    found = search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), k=3)
    assert {tuple(r) for r in found.collect()} == scan([r[:2] for r in rows], ITEMS, 3)


def test_segment_skips_nothing_that_counts():
    import numpy as np

    draw = np.random.default_rng(1)
    scores = (draw.integers(1, 1000, (300, 40)) * (draw.random((300, 40)) < 0.2)).astype(np.int32)
    queries = [np.sort(draw.choice(40, 8, replace=False)) for _ in range(20)]
    together = [np.unique(np.concatenate([q for q in queries if t in q] or [np.array([t])])) for t in range(40)]
    segment = search.Segment(scores, together)
    for terms_ in queries:
        weights = draw.integers(1, 50, 8)
        full = scores[:, terms_].astype(np.int64) @ weights
        best = np.lexsort((np.arange(300), -full))[:10]
        docs, found = segment.best(terms_, weights, 1, 10, np.arange(300))
        order = np.lexsort((docs, -found))
        assert docs[order].tolist() == best.tolist() and found[order].tolist() == full[best].tolist()


def test_odd_ids_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "only here")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in search.search(odd_docs, items).orderBy("rank").collect()] == [(1, None), (2, None)]
    named = odd_docs.selectExpr("concat('d', doc_id) AS doc_id", "text")
    assert search.search(named, items).schema["doc_id"].dataType.simpleString() == "string"
    assert search.search(odd_docs.limit(0), items).isEmpty()
    assert search.search(odd_docs, items.limit(0)).isEmpty()
