"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import collections
import random

import pytest

from ridelake.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def compare_all(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return found


@pytest.fixture(scope="module")
def texts():
    """Made-up words of few letters, so that many are close, with repeated letters and accents."""
    draw = random.Random(11)
    words = {"".join(draw.choices("abÀé", k=draw.randint(1, 6))) for _ in range(250)} | {"aaaaaa", "aaaaa", "aaaa"}
    bag = [w for w in sorted(words) for _ in range(draw.choice([1, 2, 5, 30, 200]))]
    draw.shuffle(bag)
    return [" ".join(bag[i:i + 50]) for i in range(0, len(bag), 50)] + ["", None, "12 -- ß÷× ABAB", "x" * 5000]


def test_variants_equal_a_comparison_of_all_words(spark, texts):
    counts = collections.Counter(
        word for text in texts for word in spelling.WORD.findall((text or "").replace("A", "a").replace("B", "b")))
    kept = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    found = spelling.variants(docs, min_length=2, min_count=2, more_frequent=3)
    rows = found.collect()
    assert len(rows) == len(kept)
    assert {r.word: tuple(r)[1:] for r in rows} == compare_all(kept, 3)
    assert sum(r.root not in (r.word, r.form) for r in rows) > 0


def test_counts_are_passed_on_in_parts(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    whole = {tuple(r) for r in spelling.count_words(docs).collect()}
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == whole


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(None,), ("",), ("once only",)], "text string")
    assert spelling.variants(docs).isEmpty()
    assert spelling.variants(docs.limit(0)).isEmpty()
