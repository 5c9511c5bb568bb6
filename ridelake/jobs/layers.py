"""Jobs that build one model of the staging, intermediate or mart layer.

Each job writes its table to the warehouse (replacing the previous version
atomically) and returns the committed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import models, write_and_read
from ridelake.plans import models as m
from ridelake.plans import reports
from ridelake.sources.raw import RawTables


def _build(spark: SparkSession, root: str, name: str) -> DataFrame:
    graph = models(spark, root)
    return write_and_read(spark, root, name, getattr(graph, name))


def stg_cities(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "stg_cities")


def stg_drivers(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "stg_drivers")


def stg_riders(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "stg_riders")


def stg_trips(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "stg_trips")


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "stg_payments")


def stg_driver_status_events_full(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh: replaces the whole incremental target table."""
    graph = models(spark, root)
    return write_and_read(spark, root, "stg_driver_status_events", graph.stg_driver_status_events)


def ephemeral_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Never stored: a lazy view feeding the driver history."""
    models(spark, root)
    return m.ephemeral_drivers(RawTables(spark, root).drivers)


def int_trips(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "int_trips")


def int_payments(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "int_payments")


def int_trips_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "int_trips_enriched")


def int_driver_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "int_driver_metrics")


def int_rider_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "int_rider_metrics")


def facts_trips(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "facts_trips")


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "dim_drivers")


def dim_riders(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "dim_riders")


def dim_cities(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "dim_cities")


def top_drivers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    graph = models(spark, root)
    return reports.top_drivers_by_revenue(graph.facts_trips, graph.dim_drivers, k)


def fraud_detection_insights(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return reports.fraud_detection_insights(graph.facts_trips)
