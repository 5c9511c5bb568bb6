"""Saved reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import exact_sum

COMPLETED = "completed"


def top_drivers_by_revenue(facts: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """The k drivers with the highest summed fact net revenue over completed trips.

    City and rating come from the driver dimension; revenue is the fact's, so
    payments of the trip are counted however the trip ended up in the fact.
    The final ordering is a top-k (TakeOrderedAndProject): each task keeps
    its best k rows, so no full sort happens.
    """
    completed = facts.where(F.col("status") == F.lit(COMPLETED)).select("driver_id", "net_revenue")
    per_driver = completed.groupBy("driver_id").agg(exact_sum("net_revenue").alias("total_driver_revenue"))
    joined = per_driver.join(drivers.select("driver_id", "city_id", "rating"), "driver_id")
    return (joined.select("driver_id", "city_id", "rating", "total_driver_revenue")
            .orderBy(F.col("total_driver_revenue").desc_nulls_last(), F.col("driver_id").asc())
            .limit(k))


FRAUD_FLAGS = ["duplicate_payment_flag", "failed_payment_on_completed_trip", "extreme_surge_flag"]


def fraud_detection_insights(facts: DataFrame) -> DataFrame:
    """Trips of any status with at least one fraud flag set to 'Y'."""
    any_flag = None
    for flag in FRAUD_FLAGS:
        cond = F.col(flag) == F.lit("Y")
        any_flag = cond if any_flag is None else (any_flag | cond)
    return (facts.where(any_flag)
            .select("trip_id", "city_id", "driver_id", "rider_id", *FRAUD_FLAGS))
