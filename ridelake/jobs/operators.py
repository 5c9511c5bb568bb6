"""One job per reusable operator, applied to the ride tables the way the models use it.

These run each operator on its own over the whole tables, which is how the
operators are profiled and tested in isolation; the models compose the same
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import (
    coalesce_zero,
    exact_sum,
    net_amount,
    seconds_text,
    trip_duration_minutes,
    yn_flag,
)
from ridelake.functions.expressions import parse_seconds_text
from ridelake.jobs.common import models, warehouse
from ridelake.jobs.quality import stored_staging
from ridelake.operators import quality as q
from ridelake.operators.merge import high_watermark_filter, max_value
from ridelake.operators.staging import dedup_keep_first, typed_projection, valid_key_filter
from ridelake.plans import models as m
from ridelake.plans import quality, reports
from ridelake.schemas import STAGE_SPECS, declared_checks
from ridelake.sources.raw import read_raw

TRIPS = STAGE_SPECS["trips"]


# Scans and sinks -------------------------------------------------------------------

def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """A raw table by logical name with its declared schema (here the trips)."""
    models(spark, root)
    return read_raw(spark, root, "trips_raw")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace a whole stored table (the staged cities) and return the committed version."""
    graph = models(spark, root)
    store = warehouse(spark, root)
    store.replace("stg_cities", graph.stg_cities)
    return store.read("stg_cities")


def model_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a stored upstream model (the staged trips) as the next layer does."""
    graph = models(spark, root)
    store = warehouse(spark, root)
    store.replace("stg_trips", graph.stg_trips)
    return store.read("stg_trips")


def ephemeral_view(spark: SparkSession, root: str) -> DataFrame:
    """A transform kept as a temporary view and inlined into its consumer's plan."""
    models(spark, root)
    m.ephemeral_drivers(read_raw(spark, root, "drivers_raw")).createOrReplaceTempView(
        "ephemeral_drivers")
    return spark.sql("SELECT * FROM ephemeral_drivers")


# Projections and filters -------------------------------------------------------------

def typed_projection_job(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return typed_projection(read_raw(spark, root, "trips_raw"), TRIPS.columns)


def valid_key_filter_job(spark: SparkSession, root: str) -> DataFrame:
    models(spark, root)
    return valid_key_filter(typed_projection(read_raw(spark, root, "trips_raw"), TRIPS.columns),
                            "trip_id")


def column_projection(spark: SparkSession, root: str) -> DataFrame:
    """The fact's nineteen columns picked and ordered from the enriched trips."""
    return m.facts_trips(models(spark, root).int_trips_enriched)


def derived_columns(spark: SparkSession, root: str) -> DataFrame:
    return m.int_trips(models(spark, root).stg_trips)


def conjunctive_filter(spark: SparkSession, root: str) -> DataFrame:
    """Completed trips joined to their successful payments (driver net revenue input)."""
    graph = models(spark, root)
    joined = graph.stg_trips.select("trip_id", "driver_id", "status").join(
        graph.stg_payments.select("trip_id", "payment_id", "payment_status", "amount", "fee"),
        "trip_id")
    return joined.where((F.col("status") == F.lit("completed"))
                        & (F.col("payment_status") == F.lit("success")))


def any_flag_filter(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_detection_insights(models(spark, root).facts_trips)


def high_watermark_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw events strictly after the fully staged target's latest event time."""
    graph = models(spark, root)
    watermark = max_value(graph.stg_driver_status_events, "event_timestamp")
    events = graph.raw.events
    return events if watermark is None else high_watermark_filter(events, "event_timestamp", watermark)


# Joins -------------------------------------------------------------------------------

def left_join_enrich(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).int_trips_enriched


def left_join_metrics(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).int_driver_metrics


def filtered_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Riders joined to their completed trips: a left join filtered on the right is inner."""
    graph = models(spark, root)
    completed = graph.stg_trips.where(F.col("status") == F.lit("completed"))
    return graph.stg_riders.select("rider_id").join(
        completed.select("rider_id", "trip_id", "city_id", "actual_fare", "requested_at"), "rider_id")


def fact_dim_join(spark: SparkSession, root: str) -> DataFrame:
    """Completed facts joined to the driver dimension; unknown drivers drop out."""
    graph = models(spark, root)
    facts = graph.facts_trips.where(F.col("status") == F.lit("completed")).select(
        "trip_id", "driver_id", "net_revenue")
    return facts.join(graph.dim_drivers.select("driver_id", "city_id", "rating"), "driver_id")


def anti_join(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return quality.check_completed_trip_has_payment(graph.stg_trips, graph.stg_payments)


# Aggregations ------------------------------------------------------------------------

def _completed(graph) -> DataFrame:
    return graph.stg_trips.where(F.col("status") == F.lit("completed"))


def group_by(spark: SparkSession, root: str) -> DataFrame:
    """Completed fact revenue grouped on three keys: driver, the driver's city and rating."""
    joined = fact_dim_join(spark, root)
    return joined.groupBy("driver_id", "city_id", "rating").agg(
        exact_sum("net_revenue").alias("total_driver_revenue"))


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return _completed(graph).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count("actual_fare").alias("trips_with_fare"))


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return _completed(graph).groupBy("driver_id").agg(exact_sum("actual_fare").alias("gross_revenue"))


def agg_avg(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    mean = F.try_divide(exact_sum("actual_fare"), F.count("actual_fare")).cast("decimal(38,9)")
    return _completed(graph).groupBy("driver_id").agg(mean.alias("avg_trip_value"))


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return _completed(graph).groupBy("driver_id").agg(
        F.min("requested_at").alias("first_trip_at"), F.max("requested_at").alias("last_trip_at"))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return _completed(graph).groupBy("rider_id").agg(
        F.count_distinct("city_id").alias("count_cities_visited"))


def agg_count_if(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return graph.stg_payments.groupBy("trip_id").agg(
        F.count_if(F.col("payment_status") == F.lit("success")).alias("successful_payments"),
        F.count_if(F.col("payment_status") == F.lit("failed")).alias("failed_payments"))


def agg_conditional_sum(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    term = F.when(F.col("payment_status") == F.lit("success"), net_amount("amount", "fee")) \
        .otherwise(F.lit(0).cast("decimal(38,9)"))
    return graph.stg_payments.groupBy("trip_id").agg(exact_sum(term).alias("net_revenue"))


def agg_multiplicity_flag(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return graph.stg_payments.groupBy("trip_id").agg(
        yn_flag(F.count(F.lit(1)) > 1).alias("duplicate_payment_flag"))


# Windows and top-k -------------------------------------------------------------------

def dedup_keep_first_job(spark: SparkSession, root: str) -> DataFrame:
    """Earliest created version per trip, ties broken by every other column."""
    models(spark, root)
    typed = valid_key_filter(typed_projection(read_raw(spark, root, "trips_raw"), TRIPS.columns),
                             "trip_id")
    return dedup_keep_first(typed, "trip_id", TRIPS.tie_order)


def top_k(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return reports.top_drivers_by_revenue(graph.facts_trips, graph.dim_drivers, 10)


# Scalar functions --------------------------------------------------------------------

def scalar_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every staged table's casts applied to the trips (decimal, boolean, timestamp, long)."""
    return typed_projection_job(spark, root)


def timestamp_diff_minutes(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return graph.stg_trips.select("trip_id", "pickup_at", "dropoff_at",
                                  trip_duration_minutes("pickup_at", "dropoff_at")
                                  .alias("trip_duration_minutes"))


def format_timestamp(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return graph.stg_drivers.select("driver_id", seconds_text("created_at").alias("created_at"),
                                    seconds_text("updated_at").alias("updated_at"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Second-precision text of the driver audit times parsed back to instants."""
    eph = m.ephemeral_drivers(models(spark, root).raw.drivers)
    return eph.select("driver_id", "updated_at",
                      parse_seconds_text("updated_at").alias("updated_at_ts"))


def yn_flag_job(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return graph.stg_trips.select(
        "trip_id", yn_flag(F.col("is_corporate")).alias("corporate_trip_flag"),
        yn_flag(F.col("surge_multiplier") > F.lit(10)).alias("extreme_surge_flag"))


def coalesce_zero_job(spark: SparkSession, root: str) -> DataFrame:
    """Rider metrics with missing counts and money zero-filled."""
    graph = models(spark, root)
    per_rider = _completed(graph).groupBy("rider_id").agg(
        exact_sum("actual_fare").alias("_ltv"), F.count(F.lit(1)).alias("_trips"))
    return graph.stg_riders.select("rider_id").join(per_rider, "rider_id", "left").select(
        "rider_id", coalesce_zero("_ltv").cast("decimal(38,9)").alias("rider_lifetime_value"),
        coalesce_zero("_trips").cast("long").alias("rider_total_trips"))


def decimal_subtract(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return graph.stg_payments.select("payment_id", "amount", "fee",
                                     net_amount("amount", "fee").alias("net_amount"))


def calculate_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue of each successful payment (amount minus fee)."""
    graph = models(spark, root)
    return (graph.stg_payments.where(F.col("payment_status") == F.lit("success"))
            .select("payment_id", "trip_id", net_amount("amount", "fee").alias("net_revenue")))


def trip_duration_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_diff_minutes(spark, root)


# Checks ------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips with a NULL in a required column: one row per trip and column."""
    required = [c.column for c in declared_checks() if c.entity == "trips" and c.check == "not_null"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return models(spark, root).stg_trips.select("trip_id", F.explode(missing).alias("column_name"))


def _raw_by_entity(spark: SparkSession, root: str) -> dict:
    models(spark, root)
    return {e: read_raw(spark, root, STAGE_SPECS[e].raw_name) for e in STAGE_SPECS}


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw keys found on more than one row, with their counts, per raw table."""
    raw = _raw_by_entity(spark, root)
    parts = [q.check_unique(df, STAGE_SPECS[e].key).select(
        F.lit(STAGE_SPECS[e].raw_name).alias("table_name"),
        F.col(STAGE_SPECS[e].key).alias("key"), F.col("count").alias("rows"))
        for e, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw values outside each declared list, with their counts."""
    raw = _raw_by_entity(spark, root)
    parts = [q.check_accepted_values(raw[c.entity], c.column, c.values).select(
        F.lit(STAGE_SPECS[c.entity].raw_name).alias("table_name"),
        F.lit(c.column).alias("column_name"), F.col(c.column).alias("value"),
        F.col("count").alias("rows"))
        for c in declared_checks() if c.check == "accepted_values"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Raw child rows whose key has no parent row, per declared relationship."""
    raw = _raw_by_entity(spark, root)
    parts = []
    for c in declared_checks():
        if c.check != "relationships":
            continue
        parent, field = c.parent
        parts.append(q.check_relationships(raw[c.entity], c.column, raw[parent], field).select(
            F.lit(STAGE_SPECS[c.entity].raw_name).alias("table_name"),
            F.lit(c.column).alias("column_name"), F.col(c.column).alias("missing_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every layer's checks in one report: raw, staging and intermediate."""
    graph = stored_staging(spark, root)
    parts = [quality.raw_check_suite(graph.raw).withColumn("layer", F.lit("raw")),
             quality.staging_check_suite(graph).withColumn("layer", F.lit("staging")),
             quality.intermediate_check_suite(graph).withColumn("layer", F.lit("intermediate"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "table_name", "check_name", "column_name", "failures", "status")

