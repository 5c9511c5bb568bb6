"""Jobs of the driver history (type-2 snapshot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.jobs.common import fresh_store, models, write_and_read
from ridelake.plans import history
from ridelake.plans import models as m
from ridelake.schemas import LOADED_AT

def drivers_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The history that daily snapshot runs over all landed driver rows give, built anew in one pass."""
    rows = m.ephemeral_drivers(models(spark, root).raw.drivers, keep=(LOADED_AT,))
    store = fresh_store(spark, history.TABLE)
    store.replace(history.TABLE, history.daily_snapshot_history(rows, F.col(LOADED_AT)))
    return store.read(history.TABLE)


def trips_with_driver_version(spark: SparkSession, root: str) -> DataFrame:
    trips = models(spark, root).stg_trips
    return history.trips_with_driver_version(trips, drivers_snapshot(spark, root))


def rider_driver_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return history.rider_driver_rating_drift(drivers_snapshot(spark, root))


def dim_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle dimension, written to the warehouse."""
    vehicles = m.dim_vehicles(models(spark, root).facts_trips, drivers_snapshot(spark, root))
    return write_and_read(spark, root, "dim_vehicles", vehicles)
