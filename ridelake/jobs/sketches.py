"""Approximate-report and graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import models
from ridelake.plans import graphs, sketches


def approx_distinct_riders_city_day(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_riders_city_day(models(spark, root).stg_trips)


def approx_distinct_vehicles_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_vehicles_month(models(spark, root).stg_trips)


def approx_fare_quantiles_city(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_fare_quantiles_city(models(spark, root).stg_trips)


def approx_heavy_hitter_drivers_events(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_hitter_drivers_events(models(spark, root).raw.events)


def collusion_rings(spark: SparkSession, root: str) -> DataFrame:
    return graphs.collusion_rings(models(spark, root).stg_trips)
