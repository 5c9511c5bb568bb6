"""Approximate reports: distinct counts, quantiles and heavy hitters in one pass.

Each aggregate keeps a bounded, mergeable summary per group and task, so the
shuffle carries summaries rather than rows and a hot group costs no more
than a cold one.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import month_start_utc, utc_date

# Theta sketches hold up to 2^16 hashes: exact below that many distinct
# values, relative standard error about 0.4% above it.
THETA_LG_ENTRIES = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | F.Column) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, THETA_LG_ENTRIES)).cast("long")


def approx_distinct_riders_city_day(trips: DataFrame) -> DataFrame:
    base = trips.where((F.col("status") == F.lit("completed")) & F.col("rider_id").isNotNull()
                       & F.col("requested_at").isNotNull())
    return base.groupBy("city_id", utc_date("requested_at").alias("trip_date")).agg(
        approx_distinct("rider_id").alias("approx_riders"))


def approx_distinct_vehicles_month(trips: DataFrame) -> DataFrame:
    base = trips.where(F.col("vehicle_id").isNotNull() & F.col("requested_at").isNotNull())
    value = F.concat(F.lit("v"), "vehicle_id")  # sketches skip empty strings
    return base.groupBy(month_start_utc("requested_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips"), approx_distinct(value).alias("approx_vehicles"))


def approx_fare_quantiles_city(trips: DataFrame) -> DataFrame:
    """Median, p90 and p99 of completed fares per city; rank error at most n/10000."""
    base = trips.where((F.col("status") == F.lit("completed")) & F.col("actual_fare").isNotNull())
    q = F.percentile_approx(F.col("actual_fare").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = base.groupBy("city_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("city_id", "trips", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitters(df: DataFrame, item: str, share: float) -> DataFrame:
    """Items that hold at least ``share`` of the rows, with their estimated counts.

    One aggregate tracks 100 items for each that can hold the share, which
    keeps estimates within a twentieth of the share; the cut lies a quarter
    below it, so no item that reaches the share is missed.
    """
    most = ceil(2 / share)
    top = F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(most * 50))
    counted = df.where(F.col(item).isNotNull()).agg(F.count(F.lit(1)).alias("_n"), top.alias("_top"))
    return (counted.select("_n", F.explode("_top").alias("_found"))
            .where(F.col("_found.count") >= F.col("_n") * F.lit(0.75 * share))
            .select(F.col("_found.item").alias(item), F.col("_found.count").alias("approx_events")))


def approx_heavy_hitter_drivers_events(events: DataFrame, share: float = 0.01) -> DataFrame:
    return heavy_hitters(events, "driver_id", share)
