"""Model jobs: train on the landed history and score the held-out or current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import models
from ridelake.jobs.history import drivers_snapshot
from ridelake.plans import learning, scoring


def fare_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    return learning.fare_prediction_model(models(spark, root).int_trips)


def cancellation_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    return learning.cancellation_propensity_model(models(spark, root).stg_trips)


def driver_churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return learning.driver_churn_prediction(drivers_snapshot(spark, root), graph.stg_trips,
                                            graph.stg_driver_status_events, graph.stg_drivers)


def rider_segmentation_clusters(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return learning.rider_segmentation_clusters(graph.dim_riders, graph.stg_trips)


def demand_forecast_city_hour(spark: SparkSession, root: str) -> DataFrame:
    return scoring.demand_forecast_city_hour(models(spark, root).stg_trips)


def payment_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return scoring.payment_anomaly_scores(graph.stg_payments, graph.stg_trips)


def rider_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return learning.rider_spend_forecast(graph.stg_riders, graph.stg_trips)
