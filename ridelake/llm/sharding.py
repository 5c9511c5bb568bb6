"""Shards of nearly equal size by a histogram sort.

Rows are ordered by a 64-bit key: half of it is a hash of the text, half one of
the id, so copies of a text lie side by side and everything else is shuffled.
The boundaries between shards are found before any row moves. Each round counts
the exact bytes and rows below many candidate boundaries, in one aggregate over
the keys, and narrows every boundary's range to the two candidates around its
goal, until one of them is close enough or no boundary is left in between. Then all rows
move once, already knowing their shard.

Candidates fall between texts as long as a range holds several of them, so copies
of a text are split over shards only if they outweigh the tolerance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import shared_dir

ROW_BYTES = 8
# A shard moves in pieces of about this size, one task each; their number is bounded.
PIECE_BYTES = 1 << 28
MOST_PIECES = 1 << 16
# Candidate boundaries counted in a round, at least.
PROBES = 4096
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
TEXT_STEP = 1 << 32


def _sort_key(id_column: str, text: Column) -> Column:
    """Always even, so that no row has the highest key."""
    upper = F.xxhash64(text).bitwiseAND(F.lit(-TEXT_STEP))
    return upper.bitwiseOR(F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(TEXT_STEP - 2)))


def _position(bounds: np.ndarray):
    """How many of the sorted boundaries are at or below a key."""
    @F.pandas_udf("int")
    def position(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), "right").astype(np.int32))

    return position


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key lies below each of the sorted probes."""
    found = (keys.groupBy(_position(probes)("key").alias("at"))
             .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
    counts = np.zeros((2, len(probes) + 1), np.int64)
    for at, size, rows in found:
        counts[:, at] = size, rows
    size, rows = np.cumsum(counts, axis=1)[:, :-1]
    return size, rows


def _candidates(low: int, high: int, n: int) -> list[int]:
    """Up to ``n`` keys spread over (low, high), between texts if the range holds several."""
    step = TEXT_STEP if high - low > 2 * TEXT_STEP else 1
    first, last = low // step + 1, (high - 1) // step
    n = min(n, last - first + 1)
    return [(first + (last - first + 1) * i // n) * step for i in range(n)]


def splitters(keys: DataFrame, goals: list[int], slack: list[float], total: tuple[int, int]) -> np.ndarray:
    """The boundary for each goal: (key, bytes below it, rows below it), ascending.

    ``keys`` has a ``key`` and a ``size`` for each row. A boundary is taken as
    soon as the bytes below it are within ``slack`` of the goal; if one row or
    rows with one key are larger than that, the nearer side of them is taken.
    """
    known = {LOWEST: (0, 0), HIGHEST: total}
    ranges = {i: (LOWEST, HIGHEST) for i in range(len(goals))}
    taken: dict[int, int] = {}
    while True:
        for i, (low, high) in list(ranges.items()):
            off, nearest = min((abs(known[key][0] - goals[i]), key) for key in (low, high))
            if off <= slack[i] or high - low <= 1 or known[high][1] - known[low][1] <= 1:
                taken[i] = nearest
                del ranges[i]
        if not ranges:
            return np.array([(taken[i], *known[taken[i]]) for i in range(len(goals))], np.int64).reshape(-1, 3)
        each = max(8, PROBES // len(ranges))
        probes = np.array(sorted({key for low, high in set(ranges.values()) for key in _candidates(low, high, each)}))
        size, rows = _below(keys, probes)
        known |= {int(key): (int(b), int(r)) for key, b, r in zip(probes, size, rows)}
        for i, (low, high) in ranges.items():
            at = int(np.searchsorted(size, goals[i], "right"))
            ranges[i] = (max(low, int(probes[at - 1])) if at else low,
                         min(high, int(probes[at])) if at < len(probes) else high)


def shard(docs: DataFrame, shards: int = 24, tolerance: float = 0.002, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(id, text, size, text_crc32, shard, slot) of every row.

    ``size`` is the UTF-8 bytes of the text and eight more; NULL counts as empty.
    Each boundary between shards lies within ``tolerance`` of a shard's mean size
    from its ideal place, or at the nearer end of the row that lies across it.
    Slots number the rows of a shard from 0. Rows that share text and id share a
    key and stay together. An empty table gives no rows. Ids may be of any type.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(id_column, text_column, (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), _sort_key(id_column, text).alias("key"))
    keys = rows.select("key", "size").checkpoint()
    count, total = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    each = min(max(1, -(-total // (shards * PIECE_BYTES))), max(1, MOST_PIECES // shards))
    pieces = shards * each
    goals = [total * i // pieces for i in range(1, pieces)]
    slack = [total / shards * tolerance if i % each == 0 else total / pieces / 4 for i in range(1, pieces)]
    found = splitters(keys, goals, slack, (total, count))
    bounds, before = found[:, 0], np.concatenate(([0], found[:, 2]))
    start = before - before[np.arange(pieces) // each * each]

    @F.pandas_udf("long")
    def first_slot(piece: pd.Series) -> pd.Series:
        return pd.Series(start[piece.to_numpy()])

    order = Window.partitionBy("piece").orderBy("key", id_column)
    return (rows.withColumn("piece", _position(bounds)("key"))
            .withColumn("place", F.row_number().over(order) - 1)
            .select(id_column, text_column, "size", "text_crc32",
                    F.floor(F.col("piece") / each).cast("int").alias("shard"),
                    (first_slot("piece") + F.col("place")).alias("slot")))
