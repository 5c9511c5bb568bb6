"""Data-quality jobs: check suites, business assertions, freshness and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.jobs.common import models, warehouse
from ridelake.plans import quality
from ridelake.plans.models import ModelGraph
from ridelake.plans.pipeline import STAGING, write_tables

FULL_EVENTS = "stg_driver_status_events_full"


def raw_check_suite(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return quality.raw_check_suite(graph.raw)


def stored_staging(spark: SparkSession, root: str) -> ModelGraph:
    """The models over newly stored staged tables, so that many checks share one dedup of each.

    Status events are staged in full, beside the incremental target.
    """
    graph = models(spark, root)
    store = warehouse(spark, root)
    write_tables(store, {name: (lambda n=name: getattr(graph, n)) for name in STAGING}
                 | {FULL_EVENTS: lambda: graph.stg_driver_status_events})
    stored = {name: store.read(name) for name in STAGING}
    stored["stg_driver_status_events"] = store.read(FULL_EVENTS)
    return ModelGraph.from_tables(graph.raw, **stored)


def staging_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """The staging gate's report."""
    return quality.staging_check_suite(stored_staging(spark, root))


def check_completed_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_completed_trip_duration(models(spark, root).int_trips)


def check_completed_trip_has_payment(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return quality.check_completed_trip_has_payment(graph.stg_trips, graph.stg_payments)


def check_no_negative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_no_negative_revenue(models(spark, root).int_trips_enriched)


def trips_source_freshness(spark: SparkSession, root: str,
                           as_of=quality.DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    return quality.trips_source_freshness(models(spark, root).raw.trips, as_of)


def trip_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split staged trips into a clean table and a quarantine table with broken rules.

    The validated trips are written once (one pass over the joins); the clean
    and quarantine tables are both cut from that stored result.
    """
    graph = models(spark, root)
    checked = quality.trip_rule_violations(graph.int_trips, graph.stg_riders,
                                           graph.stg_drivers, graph.stg_cities)
    store = warehouse(spark, root)
    store.replace("trips_validated", checked)
    validated = store.read("trips_validated")
    has_failures = F.size("failed_rules") > 0
    store.replace("trips_clean", validated.where(~has_failures).drop("failed_rules"))
    store.replace("trips_quarantine", validated.where(has_failures))
    return store.read("trips_quarantine").select("trip_id", "failed_rules")
