"""Ingest-monitoring jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import models
from ridelake.plans import monitoring
from ridelake.schemas import RAW_TABLES
from ridelake.sources.raw import RawTables


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    models(spark, root)
    raw = RawTables(spark, root)
    return {name: raw[name] for name in RAW_TABLES}


def load_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.load_volume_by_hour(_raw(spark, root))


def raw_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.raw_duplicate_profile(_raw(spark, root))


def event_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return monitoring.event_lateness_profile(RawTables(spark, root).events)


def trips_freshness_breaches(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return monitoring.freshness_breaches(RawTables(spark, root).trips)
