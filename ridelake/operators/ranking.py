"""Exact ranks and percentiles that stay distributed under skew.

Rows are first reduced to (group, value, count); ranks are then computed over
those counts. A group holding a large share of all rows only contributes as
many rows as it has distinct values, so no task sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import shared_dir


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))


def nearest_rank(df: DataFrame, groups: Sequence[str], value: str,
                 quantiles: dict[str, float]) -> DataFrame:
    """Per group, for each q the smallest value v with at least q of the rows at most v.

    ``df`` holds one row per observation with non-null ``value``. The result
    has the group columns plus one column per quantile name, always an
    observed value.
    """
    counts = value_counts(df, groups, value)
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = (counts.withColumn("_cum", F.sum("_n").over(upto))
              .withColumn("_total", F.sum("_n").over(whole)))
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return ranked.groupBy(*groups).agg(*aggs)


def strictly_less_counts(df: DataFrame, value: str, partitions: int = 0) -> DataFrame:
    """For each distinct non-null value: how many rows have a strictly smaller value.

    NULLs are not comparable, so they are neither counted nor given a count.

    A distributed prefix sum: distinct values are range-partitioned, each
    partition sums its counts locally, and the partition totals (one row per
    partition) are broadcast back as offsets. No step sees all values at once.
    The distinct-value counts are checkpointed to the shared folder once.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if partitions:
        counts = counts.repartitionByRange(partitions, value)
    else:
        counts = counts.repartitionByRange(value)
    # Range bounds are sampled each time a plan runs, so the partition ids are
    # fixed once by a reliable checkpoint before they are used twice.
    shared_dir(df.sparkSession)
    tagged = counts.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = tagged.groupBy("_part").agg(F.sum("_n").alias("_part_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(totals.withColumn("_offset", F.coalesce(
        F.sum("_part_n").over(before), F.lit(0))).select("_part", "_offset"))
    local = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
            .join(offsets, "_part")
            .select(value, (F.col("_local") + F.col("_offset")).alias("less_count"),
                    F.col("_n").alias("value_count")))
