"""Words of whole text columns, located and hashed with numpy inside Arrow tasks.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are worked on in slices of about a megabyte, so memory stays bounded
however many rows a batch holds; only a single longer text makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
# Texts can be long, so an Arrow batch holds fewer rows than Spark's default.
BATCH_ROWS = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
_NO_TERM = np.ones(256, bool)
_NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudorandom odd 64-bit integers."""
    step = np.uint64(0x9E3779B97F4A7C15)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * step) | np.uint64(1)


class Runs:
    """Runs of non-separator bytes in consecutive texts: their byte ranges and owners.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]`` and owns runs ``first[i]``
    to ``first[i + 1]``; no run crosses from one text to the next.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separator: np.ndarray):
        self.data, self.bounds = data, bounds
        self.solid = ~separator[data]
        begin, end = self.solid.copy(), self.solid.copy()
        begin[1:] &= ~self.solid[:-1]
        end[:-1] &= ~self.solid[1:]
        full = bounds[:-1] < bounds[1:]
        heads, tails = bounds[:-1][full], bounds[1:][full] - 1
        begin[heads], end[tails] = self.solid[heads], self.solid[tails]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text each run belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def bytes_per_text(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.bounds])

    def runs_per_text(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.first])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each run's bytes, the same in every task."""
        if not len(self):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        head = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(head, lengths)
        values = self.data[self.solid].astype(np.uint64) + np.uint64(1)
        values *= stream(seed, int(lengths.max()))[place]
        return mix(np.add.reduceat(values, head) + lengths.astype(np.uint64))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First run and hash of every ``size`` consecutive runs of one text."""
        last = np.repeat(self.first[1:], self.counts) - size
        at = np.flatnonzero(np.arange(len(self)) <= last)
        return at, sequence_hash([hashes[at + k] for k in range(size)])


def sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each position of several aligned arrays, in their order."""
    factors = stream(7, len(parts))
    total = np.zeros_like(parts[0])
    for part, factor in zip(parts, factors):
        total += part * factor
    return mix(total)


class Texts(Runs):
    """Words of consecutive texts; ``lines`` are their lines."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        super().__init__(data, bounds, _SPACE)

    def lines(self) -> Runs:
        return Runs(self.data, self.bounds, _NEWLINE)

    def words(self, i: int) -> list[bytes]:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes().split()


class Terms(Runs):
    """Search terms of consecutive texts: runs of letters, digits and all characters beyond ASCII."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        super().__init__(data, bounds, _NO_TERM)


def text_slices(column: pa.Array, lower: bool = False, size: int = SLICE_BYTES,
                kind: type = Texts) -> Iterator[tuple[slice, Texts]]:
    """Row ranges of a text column with their words (or terms); null counts as empty.

    ``lower`` lower-cases A to Z and leaves every other character as it is.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = data[offsets[row]:offsets[stop]]
        yield slice(row, stop), kind(_LOWER[part] if lower else part,
                                     offsets[row:stop + 1] - offsets[row])
        row = stop


def map_tasks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` in batches fit for long texts."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(function, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``map_tasks`` for a function of one batch."""
    def run(batches):
        for batch in batches:
            yield from function(batch)

    return map_tasks(df, run, schema)


def columns(batch: pa.RecordBatch, rows: slice, names: list[str]) -> dict[str, pa.Array]:
    """The named columns of a range of a batch's rows."""
    part = batch.slice(rows.start, rows.stop - rows.start)
    return {name: part.column(name) for name in names}
