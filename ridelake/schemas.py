"""Declared schemas of the raw tables, staging specs and declared data checks."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)
LOADED_AT = "_loaded_at"


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Staged column lists, in output order, with their types.
CITY_COLUMNS = [
    ("city_id", T.LongType()), ("city_name", T.StringType()), ("country", T.StringType()),
    ("launch_date", T.DateType()),
]
DRIVER_COLUMNS = [
    ("driver_id", T.LongType()), ("city_id", T.LongType()), ("onboarding_date", T.DateType()),
    ("driver_status", T.StringType()), ("vehicle_id", T.StringType()), ("rating", MONEY),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
]
RIDER_COLUMNS = [
    ("rider_id", T.LongType()), ("signup_date", T.DateType()), ("country", T.StringType()),
    ("referral_code", T.StringType()), ("created_at", T.TimestampType()),
]
TRIP_COLUMNS = [
    ("trip_id", T.LongType()), ("rider_id", T.LongType()), ("driver_id", T.LongType()),
    ("city_id", T.LongType()), ("vehicle_id", T.StringType()),
    ("requested_at", T.TimestampType()), ("pickup_at", T.TimestampType()),
    ("dropoff_at", T.TimestampType()), ("status", T.StringType()),
    ("estimated_fare", MONEY), ("actual_fare", MONEY), ("surge_multiplier", MONEY),
    ("payment_method", T.StringType()), ("is_corporate", T.BooleanType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
]
PAYMENT_COLUMNS = [
    ("payment_id", T.LongType()), ("trip_id", T.LongType()), ("payment_status", T.StringType()),
    ("payment_provider", T.StringType()), ("amount", MONEY), ("fee", MONEY),
    ("currency", T.StringType()), ("created_at", T.TimestampType()),
]
EVENT_COLUMNS = [
    ("event_id", T.LongType()), ("driver_id", T.LongType()), ("status", T.StringType()),
    ("event_timestamp", T.TimestampType()),
]


@dataclass(frozen=True)
class StageSpec:
    """How one raw table is staged: typed columns, key and dedup order.

    The first row per key in ``order_by`` order (ascending, NULL first) is
    kept; the remaining columns in schema order break any tie, so the pick
    never depends on input order.
    """

    raw_name: str
    staged_name: str
    columns: list
    key: str
    order_by: tuple

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return _struct(self.columns)

    @property
    def raw_schema(self) -> T.StructType:
        return _struct(self.columns + [(LOADED_AT, T.TimestampType())])

    @property
    def tie_order(self) -> list[str]:
        rest = [c for c in self.names if c != self.key and c not in self.order_by]
        return list(self.order_by) + rest


STAGE_SPECS = {
    "cities": StageSpec("cities_raw", "stg_cities", CITY_COLUMNS, "city_id", ("launch_date",)),
    "drivers": StageSpec("drivers_raw", "stg_drivers", DRIVER_COLUMNS, "driver_id",
                         ("created_at", "updated_at")),
    "riders": StageSpec("riders_raw", "stg_riders", RIDER_COLUMNS, "rider_id", ("created_at",)),
    "trips": StageSpec("trips_raw", "stg_trips", TRIP_COLUMNS, "trip_id",
                       ("created_at", "updated_at")),
    "payments": StageSpec("payments_raw", "stg_payments", PAYMENT_COLUMNS, "payment_id",
                          ("created_at",)),
    "driver_status_events": StageSpec("driver_status_events_raw", "stg_driver_status_events",
                                      EVENT_COLUMNS, "event_id", ("event_timestamp",)),
}

RAW_TABLES = [s.raw_name for s in STAGE_SPECS.values()]
RAW_SCHEMAS = {s.raw_name: s.raw_schema for s in STAGE_SPECS.values()}


# Declared checks shared by the raw and staged layers.
# Accepted values per (entity, column), listed as the source declares them.
ACCEPTED_VALUES = {
    ("driver_status_events", "status"): ["online", "offline"],
    ("drivers", "driver_status"): ["active", "suspended", "inactive"],
    ("payments", "payment_status"): ["success", "failed"],
    ("payments", "payment_provider"): ["stripe", "paypal"],
    ("trips", "status"): ["completed", "cancelled", "no_show"],
    ("trips", "payment_method"): ["card", "wallet", "cash"],
}
# Columns allowed to be NULL (no not-null check).
OPTIONAL_COLUMNS = {("trips", "surge_multiplier"), ("riders", "referral_code")}
# Relationships: (child entity, column) -> (parent entity, parent column).
RELATIONSHIPS = [
    (("driver_status_events", "driver_id"), ("drivers", "driver_id")),
    (("payments", "trip_id"), ("trips", "trip_id")),
    (("trips", "rider_id"), ("riders", "rider_id")),
    (("trips", "driver_id"), ("drivers", "driver_id")),
    (("trips", "city_id"), ("cities", "city_id")),
]
# Entity order used in check reports.
ENTITY_ORDER = ["cities", "driver_status_events", "drivers", "payments", "riders", "trips"]


@dataclass(frozen=True)
class CheckSpec:
    entity: str
    check: str          # not_null | unique | accepted_values | relationships
    column: str
    values: tuple = field(default=())
    parent: tuple = field(default=())


def declared_checks() -> list[CheckSpec]:
    """The sixty generic checks, in a stable order."""
    checks: list[CheckSpec] = []
    for entity in ENTITY_ORDER:
        spec = STAGE_SPECS[entity]
        checks.append(CheckSpec(entity, "unique", spec.key))
        for col in spec.names:
            if (entity, col) not in OPTIONAL_COLUMNS:
                checks.append(CheckSpec(entity, "not_null", col))
        for (ent, col), values in ACCEPTED_VALUES.items():
            if ent == entity:
                checks.append(CheckSpec(entity, "accepted_values", col, tuple(values)))
        for (ent, col), parent in RELATIONSHIPS:
            if ent == entity:
                checks.append(CheckSpec(entity, "relationships", col, parent=parent))
    return checks

# Stored models by layer.
LAYERS = {
    "staging": ["stg_cities", "stg_drivers", "stg_riders", "stg_trips", "stg_payments",
                "stg_driver_status_events"],
    "intermediate": ["int_trips", "int_payments", "int_trips_enriched", "int_driver_metrics",
                     "int_rider_metrics"],
    "marts": ["facts_trips", "dim_drivers", "dim_riders", "dim_cities"],
    "snapshots": ["drivers_snapshot"],
}
