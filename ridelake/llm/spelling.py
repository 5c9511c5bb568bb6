"""Spelling variants: words one character apart, found through pairs of trie nodes.

Every distinct word is a path in a trie and, reversed, in a second one. The nodes
of both are numbered, so a prefix or a suffix is one integer. Skipping one
character of a word leaves a pair (prefix node, suffix node), and so does cutting
it in two without a loss. Words with an equal pair from a skip differ in that
character; a skip that equals another word's cut is a deletion. That gives exactly
the words at a distance of one, each once, with no candidates to check.

A pair is shared by one word that is cut there and, at most, by one word for each
character of the alphabet, so no group grows with the corpus.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import map_tasks
from ridelake.session import shared_dir

# Latin letters: ASCII and the upper half of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is at least this many times as frequent as its variant.
MORE_FREQUENT = 5
# Words that a task counts in memory before it passes them on.
COUNTED_WORDS = 500_000
# Words with these first (or last) characters are numbered in one task.
STEM = 3
STEM_NODES = 1 << 36


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n) of every run of Latin letters that is long enough; A to Z count as lower case."""
    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).drop_null().to_pylist():
                counts.update(WORD.findall(text.lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield from pack(counts)
                    counts = Counter()
        yield from pack(counts)

    def pack(counts):
        kept = [(word, n) for word, n in counts.items() if len(word) >= min_length]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*kept)], ["word", "n"])

    counted = map_tasks(docs.select(text_column), count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class _Trie:
    """Numbers the nodes on the paths of words that come in sorted order.

    A node's number holds the first characters of its prefix and a count of the
    nodes below those, so it is the same wherever the word is numbered.
    """

    def __init__(self):
        self.word, self.path, self.used = "", [0], 0

    def nodes(self, word: str) -> list[int]:
        """The nodes from the root to the word's end."""
        shared = len(os.path.commonprefix([self.word, word]))
        if shared < STEM:
            self.used = 0
        path = self.path[:shared + 1]
        for depth in range(shared, len(word)):
            if depth < STEM:
                path.append(path[-1] + (ord(word[depth]) << 8 * (STEM - 1 - depth)) * STEM_NODES)
            else:
                self.used += 1
                path.append(path[STEM] + self.used)
        self.word, self.path = word, path
        return path


def _number(words: DataFrame, backward: bool) -> DataFrame:
    """Adds the nodes of every word's path as ``suffixes`` or ``prefixes``."""
    added = "suffixes" if backward else "prefixes"

    def number(batches):
        trie = _Trie()
        for batch in batches:
            paths = pa.array([trie.nodes(word) for word in batch.column("key").to_pylist()], pa.list_(pa.int64()))
            yield batch.drop_columns(["key"]).append_column(added, paths)

    key = F.reverse("word") if backward else F.col("word")
    stem = words.withColumn("key", key).withColumn("stem", F.substring("key", 1, STEM))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    # In order of the stem and the word, a task numbers one trie branch after another.
    placed = stem.repartition("stem").sortWithinPartitions("key").drop("stem")
    return placed.mapInArrow(number, f"{fields}, {added} array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of the distinct (word, n) that are one character apart.

    Characters must be below code point 256. Both directions of a pair are given.
    """
    paths = _number(_number(words, backward=False), backward=True).withColumn("length", F.size("prefixes") - 1)
    places = paths.withColumn("at", F.explode(F.expr("sequence(0, length)")))
    # Of equal neighbours, skipping any gives the same word: only the last one stands for a deletion.
    pairs = places.select(F.expr("prefixes[at]").alias("prefix"), F.expr("""inline(array(
        struct(suffixes[length - at] AS suffix, struct(word, n) AS whole, NULL AS skipped),
        struct(IF(at < length, suffixes[length - at - 1], NULL) AS suffix, NULL AS whole, struct(
            word, n, at = length - 1 OR substring(word, at + 1, 1) != substring(word, at + 2, 1) AS ends_run) AS skipped)))"""))
    met = (pairs.where("suffix IS NOT NULL").groupBy("prefix", "suffix")
           .agg(F.max("whole").alias("whole"), F.collect_list("skipped").alias("skipped"))
           .where("size(skipped) > 1 OR (whole IS NOT NULL AND size(skipped) > 0)"))
    one = met.select("whole", "skipped", F.explode("skipped").alias("a"))
    replaced = (one.select("a", F.explode("skipped").alias("b")).where("a.word != b.word")
                .select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))
    deleted = one.where("whole IS NOT NULL AND a.ends_run")
    return replaced.unionByName(
        deleted.select("a.word", F.col("whole.word").alias("near"), F.col("whole.n").alias("near_n"))).unionByName(
        deleted.select("whole.word", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends; paths halve in each round."""
    roots = forms.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
        further = further.checkpoint()
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def variants(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH,
             min_count: int = MIN_COUNT, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every distinct word of the texts.

    Words are runs of Latin letters, with A to Z in lower case, of at least
    ``min_length`` characters and ``min_count`` occurrences ``n``. ``n_near``
    counts the words at a distance of one inserted, deleted or replaced
    character. The most frequent of these (the first of equal ones) is the word's
    ``form`` if it occurs ``more_frequent`` times as often. ``root`` follows forms
    to their end. NULL and empty texts have no words.
    """
    shared_dir(docs.sparkSession)
    words = count_words(docs, text_column, min_length).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= F.lit(more_frequent) * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, form_n).alias("form_n")).checkpoint()
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
