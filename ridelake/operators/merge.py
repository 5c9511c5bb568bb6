"""Keyed upsert, watermark filter and cursor-based append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame | None, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay.

    Nothing is deleted; NULL keys match each other. With no target the
    result is the batch. This is a
    left-anti join of the target against the batch keys plus the batch: one
    shuffle of each side on the key (or a broadcast of a small batch, chosen
    by Spark from its size).
    """
    if target is None:
        return batch
    keys = [key] if isinstance(key, str) else list(key)
    incoming = batch.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
    cond = None
    for k in keys:
        same = target[k].eqNullSafe(incoming[f"_in_{k}"])
        cond = same if cond is None else cond & same
    kept = target.join(incoming, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def max_value(df: DataFrame, column: str):
    """Largest non-null value of a column, evaluated once (None when there is none)."""
    row = df.agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]


def high_watermark_filter(df: DataFrame, column: str, watermark) -> DataFrame:
    """Rows strictly after the watermark; equal, older and NULL values are dropped.

    The watermark is a literal, so the comparison is pushed into the parquet
    scan as a row-group filter.
    """
    return df.where(F.col(column) > F.lit(watermark))


def cursor_append(source: DataFrame, landed: DataFrame | None, cursor: str) -> DataFrame:
    """Source rows whose cursor exceeds the largest landed cursor; all rows on a first load.

    Rows are taken as they are, repeats included; a NULL cursor never
    qualifies once something has landed. Appending the result and running
    again yields nothing.
    """
    if landed is None:
        return source
    high = max_value(landed, cursor)
    if high is None:
        return source
    return high_watermark_filter(source, cursor, high)
