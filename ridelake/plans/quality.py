"""The declared check suites, business assertions and trip quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators import quality as q
from ridelake.schemas import ACCEPTED_VALUES, ENTITY_ORDER, STAGE_SPECS, declared_checks

COMPLETED = "completed"


def check_completed_trip_duration(trips_int: DataFrame) -> DataFrame:
    """Completed trips lasting zero whole minutes or less (NULL durations pass)."""
    return (trips_int.where((F.col("status") == F.lit(COMPLETED))
                            & (F.col("trip_duration_minutes") <= 0))
            .select("trip_id", "trip_duration_minutes"))


def check_completed_trip_has_payment(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed trips with no successful payment, including trips with none at all."""
    paid = payments.where(F.col("payment_status") == F.lit("success")).select("trip_id")
    return (trips.where(F.col("status") == F.lit(COMPLETED)).select("trip_id")
            .join(paid, "trip_id", "left_anti"))


def check_no_negative_revenue(enriched: DataFrame) -> DataFrame:
    """Enriched trips whose net revenue is below zero (NULL passes)."""
    return enriched.where(F.col("net_revenue") < 0)


def generic_suite(tables: dict[str, DataFrame], names: dict[str, str]) -> list[DataFrame]:
    """Report parts for the sixty declared checks over one layer.

    ``tables`` maps entity ('trips', ...) to its DataFrame and ``names`` maps
    entity to the table name shown in the report.
    """
    checks = declared_checks()
    parts = []
    for entity in ENTITY_ORDER:
        df = tables[entity]
        mine = [c for c in checks if c.entity == entity]
        not_null = [c.column for c in mine if c.check == "not_null"]
        accepted = {c.column: c.values for c in mine if c.check == "accepted_values"}
        parts.append(q.row_level_report(df, names[entity], not_null, accepted))
        for c in mine:
            if c.check == "unique":
                parts.append(q.unique_report(df, names[entity], c.column))
            elif c.check == "relationships":
                parent_entity, field = c.parent
                parts.append(q.relationship_report(df, names[entity], c.column,
                                                   tables[parent_entity], field))
    return parts


def raw_check_suite(raw) -> DataFrame:
    """The sixty declared checks evaluated on the six raw tables."""
    tables = {e: raw[STAGE_SPECS[e].raw_name] for e in ENTITY_ORDER}
    names = {e: STAGE_SPECS[e].raw_name for e in ENTITY_ORDER}
    return q.finish_report(generic_suite(tables, names))


def staging_check_suite(graph) -> DataFrame:
    """The sixty checks on the staged tables plus the two staging business assertions."""
    tables = {
        "cities": graph.stg_cities, "driver_status_events": graph.stg_driver_status_events,
        "drivers": graph.stg_drivers, "payments": graph.stg_payments,
        "riders": graph.stg_riders, "trips": graph.stg_trips,
    }
    names = {e: STAGE_SPECS[e].staged_name for e in ENTITY_ORDER}
    names["driver_status_events"] = "stg_driver_status_events_full"
    parts = generic_suite(tables, names)
    parts.append(q.count_report(check_completed_trip_duration(graph.int_trips),
                                "stg_trips", "completed_trip_duration"))
    parts.append(q.count_report(check_completed_trip_has_payment(graph.stg_trips, graph.stg_payments),
                                "stg_trips", "completed_trip_has_payment"))
    return q.finish_report(parts)


def intermediate_check_suite(graph) -> DataFrame:
    """The intermediate layer's gate: no negative net revenue."""
    return q.finish_report([q.count_report(check_no_negative_revenue(graph.int_trips_enriched),
                                           "int_trips_enriched", "no_negative_revenue")])


DEFAULT_FRESHNESS_AS_OF = dt.datetime(2026, 1, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def trips_source_freshness(trips_raw: DataFrame, as_of=DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest trip update: warn after one hour, error after two."""
    return q.freshness(trips_raw, "updated_at", as_of, warn_after_seconds=3600,
                       error_after_seconds=7200)


def trip_rule_violations(trips_int: DataFrame, riders: DataFrame, drivers: DataFrame,
                         cities: DataFrame) -> DataFrame:
    """Every staged trip with the sorted list of validation rules it breaks."""
    spec = STAGE_SPECS["trips"]
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
             for c in spec.names if c != "surge_multiplier"]
    for col in ("status", "payment_method"):
        allowed = ACCEPTED_VALUES[("trips", col)]
        rules.append(F.when(~F.col(col).isin(allowed), F.lit(f"accepted:{col}")))
    joined = trips_int
    for col, parent in (("rider_id", riders), ("driver_id", drivers), ("city_id", cities)):
        flag = f"_has_{col}"
        keys = parent.select(F.col(col), F.lit(True).alias(flag))
        joined = joined.join(keys, col, "left")
        rules.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(),
                            F.lit(f"relationship:{col}")))
    rules.append(F.when((F.col("status") == F.lit(COMPLETED))
                        & (F.col("trip_duration_minutes") <= 0), F.lit("duration")))
    failed = F.array_sort(F.array_compact(F.array(*rules)))
    return joined.withColumn("failed_rules", failed).drop(
        *[f"_has_{c}" for c in ("rider_id", "driver_id", "city_id")])
