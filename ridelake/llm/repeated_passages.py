"""Passages that an earlier document has already, found by counting word windows.

Almost all windows of a corpus occur once, so a first pass counts them roughly:
every task fills a count-min sketch, and the sketches are merged by their
cells. Counts are only ever too high, so a window that really repeats is never
missed. The second pass groups just the windows estimated to repeat, by 96-bit
hashes, and finds the smallest document each one starts in.

A window is counted through its anchor, the least hash of the shorter windows
inside it. Equal windows have equal anchors, and neighbours mostly share one,
so the sketch holds a fraction of the entries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.text import columns, map_batches, map_tasks, mix, text_slices

ROWS = 2
CELLS = 1 << 28
CHUNK_BYTES = 1 << 16
# Words in the shorter windows that anchors are chosen from.
ANCHOR_WORDS = 8


def _anchored(texts, words: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window."""
    inner = min(ANCHOR_WORDS, words)
    at, short = texts.windows(hashes, inner)
    by_word = np.zeros(len(texts), np.uint64)
    by_word[at] = short
    at, _ = texts.windows(hashes, words)
    anchor = by_word[at]
    for k in range(1, words - inner + 1):
        anchor = np.minimum(anchor, by_word[at + k])
    return at, anchor


def _cells(anchors: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch."""
    return np.stack([mix(anchors + np.uint64(r)) % np.uint64(cells) + np.uint64(r * cells) for r in range(ROWS)])


class Sketch:
    """Count-min counters that stop at two, as two bitmaps: met once, met again."""

    def __init__(self, cells: int):
        self.cells = cells
        self.once, self.again = (np.zeros(ROWS * cells // 8, np.uint8) for _ in range(2))

    def add(self, anchors: np.ndarray) -> None:
        cell, count = np.unique(_cells(anchors, self.cells), return_counts=True)
        if not len(cell):
            return
        byte, bit = (cell >> np.uint64(3)).astype(np.int64), np.left_shift(1, cell & np.uint64(7), dtype=np.uint64)
        bit = bit.astype(np.uint8)
        repeated = np.where((count > 1) | (self.once[byte] & bit != 0), bit, np.uint8(0))
        head = np.flatnonzero(np.diff(byte, prepend=-1))
        self.once[byte[head]] |= np.bitwise_or.reduceat(bit, head)
        self.again[byte[head]] |= np.bitwise_or.reduceat(repeated, head)

    def chunks(self):
        for n in range(0, len(self.once), CHUNK_BYTES):
            once = self.once[n:n + CHUNK_BYTES]
            if once.any():
                yield n // CHUNK_BYTES, once.tobytes(), self.again[n:n + CHUNK_BYTES].tobytes()


def _chunk_batch(rows: list) -> pa.RecordBatch:
    number, *maps = zip(*rows)
    return pa.RecordBatch.from_pydict({"chunk": pa.array(number, pa.int32())} | {
        name: pa.array([pa.compress(m, "zstd", asbytes=True) for m in part], pa.binary())
        for name, part in zip(("once", "again"), maps)})


def _merged(batches):
    """Sketch chunks that are sorted by number, merged over all tasks."""
    current = None
    for batch in batches:
        for number, *maps in zip(*(c.to_pylist() for c in batch.columns)):
            once, again = (np.frombuffer(pa.decompress(m, CHUNK_BYTES, "zstd"), np.uint8) for m in maps)
            if current and current[0] == number:
                current = number, current[1] | once, current[2] | again | current[1] & once
            else:
                if current:
                    yield _chunk_batch([current])
                current = number, once, again
    if current:
        yield _chunk_batch([current])


def repeated_anchors(docs: DataFrame, words: int, cells: int) -> np.ndarray:
    """The bitmap of sketch cells met more than once: ``ROWS * cells`` bits at any input size."""
    def fill(batches):
        sketch = Sketch(cells)
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                at, anchor = _anchored(texts, words, texts.hashes())
                # Neighbours that share an anchor count once, but never across two documents.
                new = np.diff(anchor, prepend=~anchor[:1]) != 0
                sketch.add(anchor[new | (np.diff(texts.owner[at], prepend=-1) != 0)])
        for chunk in sketch.chunks():
            yield _chunk_batch([chunk])

    schema = "chunk int, once binary, again binary"
    # One sketch for each core, however many files there are.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    parts = map_tasks(docs.select("text").coalesce(cores), fill, schema)
    merged = map_tasks(parts.repartition("chunk").sortWithinPartitions("chunk"), _merged, schema)
    found = np.zeros(ROWS * cells // 8, np.uint8)
    table = merged.select("chunk", "again").toArrow()
    for number, again in zip(table["chunk"].to_pylist(), table["again"].to_pylist()):
        part = found[number * CHUNK_BYTES:][:CHUNK_BYTES]
        part[:] = np.frombuffer(pa.decompress(again, CHUNK_BYTES, "zstd"), np.uint8)
    return found


def _repeats(docs: DataFrame, words: int, cells: int) -> DataFrame:
    """(id, version, at): windows of a document that start in a document with a smaller id."""
    seen = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, words, cells))

    def select(batch):
        bitmap, ids = seen.value, batch.column("id").to_numpy()
        for rows, texts in text_slices(batch.column("text")):
            hashes = texts.hashes()
            at, anchor = _anchored(texts, words, hashes)
            cell = _cells(anchor, cells)
            hit = (bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
            keep = np.flatnonzero(hit)
            if not len(keep):
                continue
            low = texts.windows(hashes, words)[1][keep].view(np.int64)
            high = texts.windows(texts.hashes(1), words)[1][keep].astype(np.int32)
            owner = texts.owner[at[keep]]
            row = owner + rows.start
            # A window that a smaller document of the same slice has needs no further search.
            order = np.lexsort((ids[row], high, low))
            new = np.diff(low[order], prepend=~low[order[:1]]) != 0
            new |= np.diff(high[order], prepend=high[order[:1]]) != 0
            least = ids[row][order][np.flatnonzero(new)][np.cumsum(new) - 1]
            known = np.zeros(len(row), bool)
            known[order] = ids[row][order] > least
            yield pa.RecordBatch.from_pydict({
                "id": ids[row], "version": batch.column("version").take(pa.array(row)),
                "at": (at[keep] - texts.first[owner]).astype(np.int32),
                "known": known, "low": np.where(known, ids[row], low), "high": high})

    windows = map_batches(docs.where("id IS NOT NULL"), select,
                          "id long, version int, at int, known boolean, low long, high int")
    first = F.min("id").over(Window.partitionBy("known", "low", "high"))
    return (windows.withColumn("first", first).where(F.col("known") | (F.col("id") > F.col("first")))
            .select("id", "version", "at"))


def remove_repeats(docs: DataFrame, words: int = 13, id_column: str = "doc_id", text_column: str = "text",
                   cells: int = CELLS) -> DataFrame:
    """(id, n_words, n_removed, kept_text) of every row.

    A word goes if a window of ``words`` words covers it that also starts in a
    document with a smaller id; windows are those of the texts as given. The
    kept words are joined by single spaces. NULL texts have no words. A row
    with a NULL id keeps all its words and takes none from others; rows that
    share an id take nothing from each other. ``cells`` is the width of the
    sketch, a multiple of 2^18; a wider one estimates fewer windows too high.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.hash(text_column).alias("version"))
    starts = (_repeats(docs, words, cells).groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
              .agg(F.collect_set("at").alias("starts")))
    joined = docs.join(starts.hint("shuffle_hash"), (F.col("id") == F.col("_id")) & (F.col("version") == F.col("_version")),
                       "left").select("id", "text", "starts")

    def cut(batch):
        starts = batch.column("starts")
        for rows, texts in text_slices(batch.column("text")):
            removed, kept = [], []
            for i, found in enumerate(starts[rows.start:rows.stop].to_pylist()):
                split = texts.words(i)
                keep = np.ones(len(split), bool)
                if found:
                    covered = np.add.outer(np.array(found), np.arange(words))
                    keep[covered.ravel()] = False
                    split = [split[k] for k in np.flatnonzero(keep)]
                removed.append(len(keep) - len(split))
                kept.append(b" ".join(split))
            yield pa.RecordBatch.from_pydict(columns(batch, rows, ["id"]) | {
                "n_words": texts.counts, "n_removed": np.array(removed, np.int64),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return map_batches(joined, cut, "id long, n_words long, n_removed long, kept_text string") \
        .withColumnRenamed("id", id_column)
