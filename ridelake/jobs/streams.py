"""Streaming jobs, each run to the end of the landed data.

Checkpoints and tables last in the warehouse, so a job called again goes on
where its last call stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import models, warehouse
from ridelake.schemas import RAW_TABLES
from ridelake.streaming import alerts, streams


def status_events_stream(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return streams.status_events_stream(spark, root, warehouse(spark, root))


def city_hourly_demand_stream(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return streams.city_hourly_demand_stream(spark, root, warehouse(spark, root))


def trip_payment_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return streams.trip_payment_rollup_stream(spark, root, warehouse(spark, root))


def driver_online_now_stream(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return streams.driver_online_now_stream(spark, root, warehouse(spark, root), graph.stg_drivers)


def status_event_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return streams.status_event_dedup_stream(spark, root, warehouse(spark, root))


def raw_append_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return streams.raw_append_stream_landing(spark, root, warehouse(spark, root), list(RAW_TABLES))


def unpaid_trip_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return alerts.unpaid_trip_alert_stream(spark, root, warehouse(spark, root))
