"""Ingest monitoring over the raw landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import utc_date
from ridelake.functions.expressions import MICROS_PER_HOUR, hour_start_utc
from ridelake.schemas import LOADED_AT


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_volume_by_hour(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys landed per raw table and UTC load hour.

    The six tables are narrowed to (table, hour, key) and unioned, so one
    aggregation (with partial aggregation per table) serves them all.
    """
    parts = [df.select(F.lit(name).alias("table_name"),
                       hour_start_utc(LOADED_AT).alias("load_hour"),
                       F.col(df.columns[0]).alias("_key"))
             for name, df in tables.items()]
    return _union(parts).groupBy("table_name", "load_hour").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_key").alias("distinct_keys"))


def duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULL and negative keys, distinct and repeated keys, exact duplicate rows.

    Rows are first collapsed to distinct rows with their multiplicity (one
    shuffle on all columns, NULLs comparing equal); the key statistics are
    then computed from that smaller table.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    totals = per_key.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_rows"))).alias("null_keys"),
        F.sum(F.when(F.col(key) < 0, F.col("_rows"))).alias("negative_keys"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), F.lit(1))).alias("repeated_keys"),
        F.sum("_variants").alias("_distinct_rows"))
    return totals.select(
        F.lit(name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("negative_keys", F.lit(0)).cast("long").alias("negative_keys"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("repeated_keys").cast("long").alias("repeated_keys"),
        (F.coalesce("total_rows", F.lit(0)) - F.coalesce("_distinct_rows", F.lit(0)))
        .cast("long").alias("exact_duplicate_rows"))


def raw_duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_profile(name, df) for name, df in tables.items()])


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Per UTC load day: rows, lateness bands and the largest delay in whole seconds."""
    base = events.where(F.col("event_timestamp").isNotNull())
    late = F.unix_micros(LOADED_AT) - F.unix_micros("event_timestamp")
    two_hours = F.lit(2 * MICROS_PER_HOUR)
    return base.withColumn("_late", late).groupBy(utc_date(LOADED_AT).alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_late") <= two_hours, 1)).alias("within_2h"),
        F.count(F.when(F.col("_late") > two_hours, 1)).alias("over_2h"),
        F.count(F.when(F.col("_late") < 0, 1)).alias("negative"),
        F.call_function("div", F.max("_late"), F.lit(1_000_000)).alias("max_lateness_seconds"))


def freshness_breaches(raw: DataFrame, column: str = "updated_at", hours: float = 2) -> DataFrame:
    """Unbroken spells in which the newest ``column`` value landed so far was older than ``hours``.

    Rows are first reduced to one for each load; the loads, some thousands a
    year, are then gone through in order of time.
    """
    limit = F.lit(int(hours * MICROS_PER_HOUR))
    loads = raw.groupBy(F.unix_micros(LOADED_AT).alias("at")).agg(F.max(F.unix_micros(column)).alias("newest"))
    order = Window.orderBy("at")
    seen = loads.select("at", F.max("newest").over(order).alias("newest"), F.lead("at").over(order).alias("next"),
                        (F.row_number().over(order) == 1).alias("first"))
    known = F.col("newest").isNotNull()
    stale = ~known | (F.col("at") - F.col("newest") > limit)
    turns_stale = ~known | (F.coalesce("next", "at") - F.col("newest") > limit)
    spells = (seen.where(turns_stale).withColumn("stale", stale)
              .withColumn("spell", F.count(F.when(~F.col("stale") | F.col("first"), 1)).over(order)))
    begin = F.when(F.col("stale"), F.col("at")).otherwise(F.col("newest") + limit)
    age = F.max(F.coalesce("next", "at") - F.col("newest"))
    return spells.groupBy("spell").agg(
        F.timestamp_micros(F.min_by(begin, "at")).alias("breach_start"),
        F.timestamp_micros(F.max_by("next", "at")).alias("breach_end"),
        F.call_function("div", age, F.lit(1_000_000)).alias("max_age_seconds")).drop("spell")
