"""Results per document against direct computations over the same texts."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from ridelake.llm import exact_copies, near_copies, packing, quality, repeated_passages, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_measures(docs, rows):
    found = by_id(quality.ledger(docs))
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        own, text = words(text), text or ""
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        count = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))
        assert bool(r.failures & 1) == (len(own) < 20)
        assert bool(r.failures & 2) == (100 * len(repeated) > 30 * len(own))


def test_ablations_match_policies_without_a_rule(docs):
    ledger = quality.ledger(docs).cache()
    rules = quality.POLICIES[quality.CURRENT_POLICY]
    rejected = ledger.where(quality.fails(rules)).count()
    for r in quality.ablations(ledger).collect():
        rest = [x for x in rules if x != r.rule]
        assert r.only_by_rule == rejected - ledger.where(quality.fails(rest)).count()
        assert r.failed == ledger.where(quality.fails([r.rule])).count()


def test_token_counts_equal_the_tokenizer(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(docs, path))
    for doc_id, text, *_ in rows:
        text = text or ""
        expected = len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (found[doc_id].n_bytes, found[doc_id].n_tokens) == expected


def test_exact_copies(docs, rows, odd_docs):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    marked = exact_copies.mark_copies(docs)
    found = by_id(marked)
    for doc_id, text, *_ in rows:
        group, r = groups[text or ""], found[doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), doc_id == max(group))
    # Of repeated rows and rows without an id, one for each text stays.
    odd = exact_copies.mark_copies(odd_docs).collect()
    kept = collections.Counter(r.text or "" for r in odd if r.kept)
    assert set(kept.values()) == {1} and set(kept) == {r.text or "" for r in odd}


def test_a_trie_keeps_texts_with_common_beginnings_apart():
    trie = exact_copies.RadixTrie()
    texts = [b"", b"ab", b"abc", b"abd", b"a", b"abc", b"", b"b"]
    for i, text in enumerate(texts):
        trie.add(text, (i, 1, 1))
    assert dict(trie.items()) == {b"": (6, 2, 1), b"ab": (1, 1, 1), b"abc": (5, 2, 1), b"abd": (3, 1, 1),
                                  b"a": (4, 1, 1), b"b": (7, 1, 1)}


def test_a_trie_lets_go_of_what_sorted_texts_have_passed():
    draw = random.Random(3)
    texts = sorted(bytes(draw.choices(b"ab", k=draw.randint(0, 9))) for _ in range(900))
    trie, given = exact_copies.RadixTrie(), []
    for i, text in enumerate(texts):
        trie.add(text, (i, 1, 1))
        if i % 50 == 49:
            given += trie.release(text)
            assert [text for text, _ in trie.items()] == [text]
    given += trie.items()
    assert {text: value[1] for text, value in given} == collections.Counter(texts)
    assert len(given) == len(set(texts))


def test_exact_copies_by_text_ids_and_of_no_rows(spark, docs, rows):
    named = docs.withColumn("doc_id", F.concat(F.lit("n"), F.col("doc_id").cast("string")))
    owners = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        owners[text or ""].append(f"n{doc_id}")
    for r in exact_copies.mark_copies(named).collect():
        assert r.keep_id == max(owners[r.text or ""]) and r.kept == (r.doc_id == r.keep_id)
    assert exact_copies.mark_copies(named.limit(0)).count() == 0


def shingles(text):
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 900])
def test_near_copies_match_all_pairs(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    reach = {i: i for i in sets}

    def top(i):
        while reach[i] != i:
            i = reach[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                reach[high] = low
    found = by_id(near_copies.near_copies(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    """Comparisons grow with the pages, and real copies among them are still found."""
    compared = spark.sparkContext.accumulator(0)
    links = near_copies._links

    def counted(percent):
        link = links(percent)

        def run(table: pa.Table) -> pa.Table:
            compared.add(len(table) * (len(table) - 1) // 2)
            return link(table)
        return run

    monkeypatch.setattr(near_copies, "_links", counted)
    draw = random.Random(2)
    template = " ".join(f"menu{i}" for i in range(60))
    for n in (300, 1200):
        before = compared.value
        pages = [f"{template} " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(n)]
        pages += [page + " edited" for page in pages[:20]]
        found = near_copies.near_copies(spark.createDataFrame([(f"p{i:05}", p) for i, p in enumerate(pages)],
                                                              "doc_id string, text string")).collect()
        assert sum(not r.kept for r in found) == 20
        assert compared.value - before <= n


@pytest.mark.parametrize("percent", [80, 85])
def test_first_shingles_of_similar_sets_meet(percent):
    draw = np.random.default_rng(percent)
    for _ in range(500):
        base = draw.choice(1000, draw.integers(1, 60), replace=False).astype(np.uint64)
        kept = base[draw.random(len(base)) < 0.95]
        other = np.unique(np.append(kept, draw.choice(5000, draw.integers(0, 5)).astype(np.uint64)))
        base, common = np.unique(base), draw.choice(1000, 300).astype(np.uint64)
        both = len(np.intersect1d(base, other))
        if 100 * both >= percent * (len(base) + len(other) - both) and both:
            a, b = (near_copies.first_shingles(s, common, percent) for s in (base, other))
            assert len(np.intersect1d(a, b))


def test_near_copies_of_odd_rows(odd_docs):
    found = near_copies.near_copies(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert near_copies.near_copies(odd_docs.limit(0)).count() == 0


def test_repeated_passages(docs, rows, odd_docs):
    first = {}
    for doc_id, text, *_ in sorted(rows):
        own = words(text)
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), doc_id)
    found = by_id(repeated_passages.remove_repeats(docs, cells=1 << 18))
    for doc_id, text, *_ in rows:
        own = words(text)
        gone = {i + k for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < doc_id for k in range(13)}
        r = found[doc_id]
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert repeated_passages.remove_repeats(odd_docs, cells=1 << 18).count() == odd_docs.count()


@pytest.mark.parametrize("length", [13, 15])
def test_short_copies_side_by_side_in_one_file(spark, tmp_path, length):
    text = " ".join(f"w{i}" for i in range(length))
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string").coalesce(1).write.parquet(path)
    found = by_id(repeated_passages.remove_repeats(spark.read.parquet(path), cells=1 << 18))
    assert [found[i].n_removed for i in range(3)] == [0, length, length]


def test_packed_pieces_hold_every_id_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, 1, capacity=256).collect()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = [int.from_bytes(p.ids[i:i + 4], "little") for i in range(0, len(p.ids), 4)]
        texts[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, len(ids)))
    for doc_id, text, *_ in rows:
        joined = [i for start, ids, _ in sorted(texts[doc_id]) for i in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {n for *_, n in texts[doc_id]} == {len(joined)}
    for placed in sequences.values():
        end = 0
        for offset, n in sorted(placed):
            assert offset == end
            end += n
        assert end <= 256 and end & end - 1 == 0


def test_the_fullest_combination_is_found():
    assert packing.fullest({7: 1, 5: 2, 4: 3}, 15) == {7: 1, 4: 2}
    assert packing.fullest({9: 1}, 10) == {9: 1}
    assert packing.fullest({6: 5, 5: 1}, 12) == {6: 2}
