"""Shards: every row once, gapless slots, sizes as equal as the rows allow."""

from __future__ import annotations

import collections
import zlib

from ridelake.llm import sharding


def check(found: list, texts: list[str | None], shards: int, tolerance: float) -> None:
    sizes = [len((t or "").encode()) + 8 for t in texts]
    assert sorted((r.size, r.text_crc32) for r in found) == sorted(
        (size, zlib.crc32((t or "").encode())) for size, t in zip(sizes, texts))
    slots = collections.defaultdict(list)
    held = collections.Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        held[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes) / shards
    assert all(0 <= shard < shards for shard in slots)
    assert all(abs(held[i] - mean) <= 2 * tolerance * mean + max(sizes) for i in range(shards))


def test_shards_of_odd_texts(spark, docs, rows):
    found = sharding.shard(docs, 5).collect()
    check(found, [r[1] for r in rows], 5, 0.002)
    assert {(r.doc_id, r.text) for r in found} == {r[:2] for r in rows}


def test_copies_stay_together_unless_they_outweigh_a_shard(spark):
    texts = ["very common"] * 3000 + [f"text {i}" * (1 + i % 7) for i in range(4000)] + ["pair"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = sharding.shard(docs, 8, tolerance=0.01).collect()
    check(found, texts, 8, 0.01)
    places = collections.defaultdict(set)
    for r in found:
        places[r.text].add(r.shard)
    assert len(places.pop("very common")) > 1
    assert all(len(p) == 1 for p in places.values())


def test_shards_move_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 1 << 10)
    texts = [f"{i} " * (i % 90) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard(docs, 3).collect()
    check(found, texts, 3, 0.002)


def test_repeated_and_missing_rows(spark, odd_docs):
    found = sharding.shard(odd_docs, 4)
    check(found.collect(), [r.text for r in odd_docs.collect()], 4, 0.002)
    assert sorted(map(str, found.collect())) == sorted(map(str, sharding.shard(odd_docs.repartition(3), 4).collect()))
    assert sharding.shard(odd_docs.limit(0)).isEmpty()
    named = odd_docs.selectExpr("concat('d', doc_id) AS doc_id", "text")
    assert sharding.shard(named, 4).count() == odd_docs.count()
