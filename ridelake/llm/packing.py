"""Token sequences of fixed length, filled with whole remainders as far as they fit.

A document longer than a sequence fills as many as it can; its remainder is
combined with other remainders by minimum bin slack: for each sequence, a
subset-sum search finds the multiset of remaining lengths that comes closest
to the capacity. Reachable sums are the bits of one integer, and the chosen
lengths are traced back through the integers before it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import map_tasks

# Remainders are combined among this many tokens at a time, which bounds a task's memory.
POOL_TOKENS = 4_000_000
CACHED = 500_000


def fullest(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take for a sum as near to ``capacity`` as can be.

    ``lengths`` maps each length to its number of pieces. The longest piece is
    always taken. Lengths join the search in descending order, in groups of
    doubling size, until a sum meets the capacity or all have joined.
    """
    longest = max(lengths)
    room = capacity - longest
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted(lengths, reverse=True):
        left, group = lengths[length] - (length == longest), 1
        while left > 0 and length * group <= room:
            group = min(group, left)
            steps.append((length, group, reached))
            reached |= reached << length * group & within
            left, group = left - group, group * 2
        if reached >> room:
            break
    total = reached.bit_length() - 1
    taken = defaultdict(int, {longest: 1})
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += group
            total -= length * group
    return dict(taken)


def fill(pieces: list[tuple[int, int]], capacity: int) -> list[list[int]]:
    """Deal pieces of (number, length) into sequences; returns the numbers in each.

    A combination is used again for as long as there are pieces for it.
    """
    by_length = defaultdict(list)
    for number, length in pieces:
        by_length[length].append(number)
    sequences = []
    while by_length:
        taken = fullest({length: len(held) for length, held in by_length.items()}, capacity)
        for _ in range(min(len(by_length[length]) // n for length, n in taken.items())):
            sequences.append([by_length[length].pop() for length, n in taken.items() for _ in range(n)])
        for length in taken:
            if not by_length[length]:
                del by_length[length]
    return sequences


class WordIds(dict):
    """Token ids of words as 32-bit little-endian bytes, for tokenizers that part at white space."""

    def __init__(self, path: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text[-1] in ".," and text[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(self) >= CACHED:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The ids of a tokenizer file, kept for the life of a Python worker."""
    return WordIds(path)


_PIECES = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Packer:
    """Packs the documents of one task; ``close`` hands out what has been placed."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.rest, self.held, self.rows = [], 0, []

    def place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, size = len(ids) // 4, self.capacity * 4
        full = len(ids) // size * size
        for at in range(0, full, size):
            self.place([(doc, at // 4, ids[at:at + size], total)])
        if full < len(ids):
            self.rest.append((doc, full // 4, ids[full:], total))
            self.held += len(ids) - full

    def combine(self, last: bool) -> None:
        """Place the remainders; sequences that stay short wait for the next ones.

        At the last call the short ones are cut into sequences of a power of
        two, which need no padding.
        """
        short = []
        for numbers in fill([(i, len(p[2]) // 4) for i, p in enumerate(self.rest)], self.capacity):
            pieces = [self.rest[i] for i in numbers]
            if sum(len(p[2]) for p in pieces) == self.capacity * 4:
                self.place(pieces)
            else:
                short += pieces
        self.rest, self.held = short, sum(len(p[2]) for p in short)
        if last:
            while self.held:
                size = min(self.capacity, 1 << (self.held // 4).bit_length() - 1)
                self.place(self._cut(size * 4))

    def _cut(self, size: int) -> list[tuple]:
        """Take exactly ``size`` bytes of ids off the waiting pieces."""
        taken = []
        self.held -= size
        while size:
            doc, start, ids, total = self.rest.pop()
            if len(ids) > size:
                self.rest.append((doc, start + size // 4, ids[size:], total))
                ids = ids[:size]
            taken.append((doc, start, ids, total))
            size -= len(ids)
        return taken

    def close(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, _PIECES)], schema=_PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text and ``end_id``, packed into sequences.

    Returns a row per piece: id, start (the ids of its document before it),
    ids (little-endian 32-bit integers), doc_tokens, sequence_id and offset in
    the sequence. Sequences hold ``capacity`` ids, but for a few in each task
    that hold a smaller power of two, so none needs padding. ``tokenizer`` is a
    file that every node can read, of a kind that parts texts at white space.

    A NULL text counts as empty and gives ``end_id`` alone. Each row is packed,
    also where its id is NULL or repeated. Each task packs the documents that
    it reads, so nothing is shuffled.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids = word_ids(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                packer.add(doc, b"".join(map(ids.__getitem__, text.split())) + end)
                if packer.held > POOL_TOKENS * 4:
                    packer.combine(last=False)
            yield packer.close()
        packer.combine(last=True)
        yield packer.close()

    source = docs.select(F.col(id_column).cast("long").alias("doc"), 
                         F.encode(F.coalesce(text_column, F.lit("")), "UTF-8").alias("text"))
    return map_tasks(source, run, "doc long, start long, ids binary, doc_tokens long, sequence_id long, "
                     "offset long").withColumnRenamed("doc", id_column)
