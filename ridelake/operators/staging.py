"""Typed staging: projection with casts, key filter and deterministic keyed dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.schemas import StageSpec


def typed_projection(df: DataFrame, columns: Sequence[tuple]) -> DataFrame:
    """Select the listed columns in order, cast to their types.

    Casts follow ANSI rules (set by the session), so a malformed value fails
    the job rather than silently becoming NULL. Unlisted columns are dropped.
    """
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def valid_key_filter(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or negative; zero is a valid key."""
    return df.where(F.col(key) >= 0)


def asc_order(cols: Sequence) -> list[Column]:
    """Column names sort ascending with NULL first; Column sort orders are kept as given."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def dedup_keep_first(df: DataFrame, key: str | Sequence[str], order_by: Sequence) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order, NULL first.

    ``row_number() == 1`` lets Spark put a partial top-1 (WindowGroupLimit) on
    both sides of the shuffle, so repeated keys shrink before they move. Give
    an order that is total over the non-key columns and the pick does not
    depend on input order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*asc_order(order_by))
    return (df.withColumn("_rn", F.row_number().over(window))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def stage(df: DataFrame, spec: StageSpec) -> DataFrame:
    """Typed projection, valid-key filter and earliest-row dedup for one raw table.

    Values are cast before the dedup, so two spellings of one key in the raw
    table collapse into one staged key.
    """
    typed = typed_projection(df, spec.columns)
    valid = valid_key_filter(typed, spec.key)
    return dedup_keep_first(valid, spec.key, spec.tie_order)
