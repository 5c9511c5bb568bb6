"""Ordered per-key sequences without putting a whole key in one task.

Window functions partitioned by a key put all of that key's rows in one
task; one driver sending a tenth of all events would then be one huge task.
These helpers split each key's sequence into chunks (for example UTC days of
the event time), run the window inside each chunk, and carry values across
chunk boundaries through a small per-chunk summary table (one row per key
and chunk), so the work spreads over keys and chunks.

The chunk column must never decrease along the order (a day of the first
ordering column does this).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def carry_last(df: DataFrame, key: str, chunk: str, order: Sequence, value: str,
               out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same key before this row.

    "Before" follows ``order`` (ascending); with ``inclusive`` the row itself
    counts. ``value`` may be a struct, which carries several fields at once.
    """
    end = 0 if inclusive else -1
    in_chunk = Window.partitionBy(key, chunk).orderBy(*_order(order)) \
        .rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(in_chunk))
    # Last non-null value of each chunk, ordered by the same columns.
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    tails = (df.where(F.col(value).isNotNull())
             .groupBy(key, chunk)
             .agg(F.max_by(F.col(value), order_struct).alias("_tail")))
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    # Every chunk that has rows needs the tail of the chunks before it.
    chunks = df.select(key, chunk).distinct()
    carried = (chunks.join(tails, [key, chunk], "left")
               .withColumn("_before", F.last("_tail", ignorenulls=True).over(earlier))
               .select(key, chunk, "_before"))
    joined = local.join(carried, [key, chunk], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_before"))) \
        .drop("_local", "_before")


def running_sums_before(df: DataFrame, key: str, chunk: str, order: Sequence,
                        values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over the key's earlier rows in ``order``.

    Sums inside a chunk come from a window over that chunk; the chunks before
    it contribute through a prefix sum over per-chunk totals (one row per key
    and chunk), so a key with very many rows is still spread over tasks.
    """
    in_chunk = Window.partitionBy(key, chunk).orderBy(*_order(order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = df
    for v in values:
        local = local.withColumn(f"_local_{v}", F.coalesce(F.sum(v).over(in_chunk), F.lit(0)))
    totals = df.groupBy(key, chunk).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(key, chunk, *[
        F.coalesce(F.sum(f"_total_{v}").over(earlier), F.lit(0)).alias(f"_prefix_{v}") for v in values])
    out = local.join(prefix, [key, chunk], "left")
    for v in values:
        out = out.withColumn(f"{v}_before", F.col(f"_local_{v}") + F.col(f"_prefix_{v}")) \
            .drop(f"_local_{v}", f"_prefix_{v}")
    return out
