"""The ride-hailing models: staging, intermediate and mart layers.

Every function here is a pure DataFrame transform. Staging functions take a
raw table; later layers take the staged or intermediate DataFrames they need.
``ModelGraph`` wires them into one lazy graph for a set of raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import (
    coalesce_zero,
    exact_sum,
    net_amount,
    seconds_text,
    trip_duration_minutes,
    yn_flag,
)
from ridelake.operators.staging import stage, typed_projection, valid_key_filter
from ridelake.schemas import DRIVER_COLUMNS, STAGE_SPECS

COMPLETED = "completed"
SUCCESS = "success"
FAILED = "failed"


# Staging -------------------------------------------------------------------

def stg_cities(cities_raw: DataFrame) -> DataFrame:
    """One row per city: the earliest launch date wins; text kept as stored."""
    return stage(cities_raw, STAGE_SPECS["cities"])


def stg_drivers(drivers_raw: DataFrame) -> DataFrame:
    """One row per driver: the earliest created version; values pass unchecked."""
    return stage(drivers_raw, STAGE_SPECS["drivers"])


def stg_riders(riders_raw: DataFrame) -> DataFrame:
    """One row per rider: the earliest created row."""
    return stage(riders_raw, STAGE_SPECS["riders"])


def stg_trips(trips_raw: DataFrame) -> DataFrame:
    """One row per trip: the earliest created version; foreign keys not filtered."""
    return stage(trips_raw, STAGE_SPECS["trips"])


def stg_payments(payments_raw: DataFrame) -> DataFrame:
    """One row per payment id (several per trip may stay): the earliest created row."""
    return stage(payments_raw, STAGE_SPECS["payments"])


def stg_driver_status_events(events_raw: DataFrame) -> DataFrame:
    """Full refresh of staged status events: earliest device time per event id."""
    return stage(events_raw, STAGE_SPECS["driver_status_events"])


def ephemeral_drivers(drivers_raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every valid-key driver row, no dedup, audit times as second-precision UTC text.

    This is the input of the driver history (type-2 snapshot). ``keep`` names
    raw columns (such as the load time) to carry through after the eight.
    """
    columns = DRIVER_COLUMNS + [(c, drivers_raw.schema[c].dataType) for c in keep]
    typed = valid_key_filter(typed_projection(drivers_raw, columns), "driver_id")
    return typed.withColumns({
        "created_at": seconds_text("created_at"),
        "updated_at": seconds_text("updated_at"),
    })


# Intermediate ----------------------------------------------------------------

def int_trips(trips: DataFrame) -> DataFrame:
    """Staged trips plus duration, corporate flag and extreme-surge flag."""
    return trips.withColumns({
        "trip_duration_minutes": trip_duration_minutes("pickup_at", "dropoff_at"),
        "corporate_trip_flag": yn_flag(F.col("is_corporate")),
        "extreme_surge_flag": yn_flag(F.col("surge_multiplier") > F.lit(10)),
    })


def int_payments(payments: DataFrame) -> DataFrame:
    """Per-trip payment rollup (NULL trip id is one group).

    One hash aggregate with partial aggregation before the shuffle, so a trip
    with many payments costs one partial row per map task.
    """
    is_success = F.col("payment_status") == F.lit(SUCCESS)
    return payments.groupBy("trip_id").agg(
        exact_sum(F.when(is_success, net_amount("amount", "fee"))
                  .otherwise(F.lit(0).cast("decimal(38,9)"))).alias("net_revenue"),
        F.count(F.when(is_success, True)).alias("successful_payments"),
        F.count(F.when(F.col("payment_status") == F.lit(FAILED), True)).alias("failed_payments"),
        yn_flag(F.count(F.lit(1)) > 1).alias("duplicate_payment_flag"),
    )


def int_trips_enriched(trips_int: DataFrame, payments_int: DataFrame) -> DataFrame:
    """Every trip with its payment rollup; trips without payments keep NULLs."""
    rollup = payments_int.where(F.col("trip_id").isNotNull())
    joined = trips_int.join(rollup, "trip_id", "left")
    return joined.withColumn(
        "failed_payment_on_completed_trip",
        yn_flag((F.col("status") == F.lit(COMPLETED)) & (F.col("successful_payments") == 0)),
    )


def _completed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("status") == F.lit(COMPLETED))


def int_driver_metrics(drivers: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Every staged driver with lifetime measures over their completed trips.

    Successful payments are first rolled up to one row per trip (map-side
    aggregation), so joining them to the completed trips keeps one row per
    trip and fares are counted once however many payments a trip has. One
    aggregation per driver then yields every measure from a single pass over
    the trips; the trips stay partitioned by trip id from staging, so the
    join adds no shuffle of its own.
    """
    completed = (_completed(trips).where(F.col("driver_id").isNotNull())
                 .select("trip_id", "driver_id", "actual_fare", "requested_at"))
    paid = (payments.where((F.col("payment_status") == F.lit(SUCCESS))
                           & F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(exact_sum(net_amount("amount", "fee")).alias("trip_net")))
    per_driver = completed.join(paid, "trip_id", "left").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("driver_lifetime_trips"),
        # Exact mean: decimal sum over the count of fares, rounded half up once.
        F.try_divide(exact_sum("actual_fare"), F.count("actual_fare")).cast("decimal(38,9)")
        .alias("avg_trip_value"),
        exact_sum("actual_fare").alias("gross_revenue"),
        F.min("requested_at").alias("first_trip_at"),
        F.max("requested_at").alias("last_trip_at"),
        exact_sum("trip_net").alias("net_revenue"),
    )
    out = drivers.join(per_driver, "driver_id", "left")
    return out.select(
        "driver_id", "city_id", "driver_status", "rating", "vehicle_id", "onboarding_date",
        "created_at", "updated_at",
        coalesce_zero("driver_lifetime_trips").cast("long").alias("driver_lifetime_trips"),
        coalesce_zero("avg_trip_value").cast("decimal(38,9)").alias("avg_trip_value"),
        coalesce_zero("gross_revenue").cast("decimal(38,9)").alias("gross_revenue"),
        coalesce_zero("net_revenue").cast("decimal(38,9)").alias("net_revenue"),
        "first_trip_at", "last_trip_at",
    )


def int_rider_metrics(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Every staged rider with lifetime value, trips, cities visited and last ride."""
    completed = _completed(trips).where(F.col("rider_id").isNotNull())
    metrics = completed.groupBy("rider_id").agg(
        exact_sum("actual_fare").alias("rider_lifetime_value"),
        F.count(F.lit(1)).alias("rider_total_trips"),
        F.count_distinct("city_id").alias("count_cities_visited"),
        F.max("requested_at").alias("last_ride_date"),
    )
    out = riders.join(metrics, "rider_id", "left")
    return out.select(
        "rider_id", "signup_date", "country", "referral_code", "created_at",
        coalesce_zero("rider_lifetime_value").cast("decimal(38,9)").alias("rider_lifetime_value"),
        coalesce_zero("rider_total_trips").cast("long").alias("rider_total_trips"),
        F.col("count_cities_visited").cast("long").alias("count_cities_visited"),
        "last_ride_date",
    )


# Marts -----------------------------------------------------------------------

FACT_COLUMNS = [
    "trip_id", "city_id", "driver_id", "rider_id", "vehicle_id", "pickup_at", "dropoff_at",
    "requested_at", "status", "payment_method", "corporate_trip_flag", "trip_duration_minutes",
    "failed_payment_on_completed_trip", "duplicate_payment_flag", "successful_payments",
    "failed_payments", "extreme_surge_flag", "actual_fare", "net_revenue",
]
DIM_DRIVER_COLUMNS = [
    "driver_id", "city_id", "driver_status", "rating", "vehicle_id", "onboarding_date",
    "created_at", "updated_at", "driver_lifetime_trips", "avg_trip_value", "gross_revenue",
    "net_revenue", "first_trip_at", "last_trip_at",
]
DIM_RIDER_COLUMNS = [
    "rider_id", "signup_date", "country", "referral_code", "created_at", "rider_lifetime_value",
    "rider_total_trips", "count_cities_visited", "last_ride_date",
]
DIM_CITY_COLUMNS = ["city_id", "city_name", "country", "launch_date"]


def facts_trips(enriched: DataFrame) -> DataFrame:
    """Trip-grain fact of every status, nineteen columns."""
    return enriched.select(*FACT_COLUMNS)


def dim_drivers(driver_metrics: DataFrame) -> DataFrame:
    return driver_metrics.select(*DIM_DRIVER_COLUMNS)


def dim_riders(rider_metrics: DataFrame) -> DataFrame:
    return rider_metrics.select(*DIM_RIDER_COLUMNS)


def dim_cities(cities: DataFrame) -> DataFrame:
    return cities.select(*DIM_CITY_COLUMNS)


def dim_vehicles(facts: DataFrame, driver_history: DataFrame) -> DataFrame:
    """Every vehicle of the facts or the driver history, with its current driver and lifetime figures."""
    done = F.col("status") == F.lit(COMPLETED)
    driven = facts.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.when(done, True)).alias("vehicle_lifetime_trips"),
        exact_sum(F.when(done, F.col("actual_fare"))).alias("gross_revenue"),
        exact_sum(F.when(done, F.col("net_revenue"))).alias("net_revenue"),
        F.min(F.when(done, F.col("requested_at"))).alias("first_trip_at"),
        F.max(F.when(done, F.col("requested_at"))).alias("last_trip_at"))
    is_open = F.year("valid_to") == 9999
    newest_first = F.struct((-F.unix_micros("valid_from")).alias("age"), "driver_id")
    held = driver_history.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.when(is_open, True)).alias("current_drivers"),
        F.min(F.when(is_open, newest_first)).getField("driver_id").alias("current_driver_id"))
    return driven.join(held, "vehicle_id", "full").select(
        "vehicle_id", "current_driver_id", coalesce_zero("current_drivers").cast("long").alias("current_drivers"),
        coalesce_zero("vehicle_lifetime_trips").cast("long").alias("vehicle_lifetime_trips"),
        coalesce_zero("gross_revenue").cast("decimal(38,9)").alias("gross_revenue"),
        coalesce_zero("net_revenue").cast("decimal(38,9)").alias("net_revenue"), "first_trip_at", "last_trip_at")


# Wiring ----------------------------------------------------------------------

@dataclass
class ModelGraph:
    """Lazy DataFrames of every model built from one set of raw tables.

    Attributes are computed on first access, so a job touching only the
    marts it needs never plans the others.
    """

    raw: object
    _memo: dict = field(default_factory=dict)

    @classmethod
    def from_tables(cls, raw, **tables) -> "ModelGraph":
        """A graph whose named models are given (for example read back from storage)."""
        return cls(raw, dict(tables))

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def stg_cities(self):
        return self._get("stg_cities", lambda: stg_cities(self.raw.cities))

    @property
    def stg_drivers(self):
        return self._get("stg_drivers", lambda: stg_drivers(self.raw.drivers))

    @property
    def stg_riders(self):
        return self._get("stg_riders", lambda: stg_riders(self.raw.riders))

    @property
    def stg_trips(self):
        return self._get("stg_trips", lambda: stg_trips(self.raw.trips))

    @property
    def stg_payments(self):
        return self._get("stg_payments", lambda: stg_payments(self.raw.payments))

    @property
    def stg_driver_status_events(self):
        return self._get("stg_driver_status_events",
                         lambda: stg_driver_status_events(self.raw.events))

    @property
    def int_trips(self):
        return self._get("int_trips", lambda: int_trips(self.stg_trips))

    @property
    def int_payments(self):
        return self._get("int_payments", lambda: int_payments(self.stg_payments))

    @property
    def int_trips_enriched(self):
        return self._get("int_trips_enriched",
                         lambda: int_trips_enriched(self.int_trips, self.int_payments))

    @property
    def int_driver_metrics(self):
        return self._get("int_driver_metrics", lambda: int_driver_metrics(
            self.stg_drivers, self.stg_trips, self.stg_payments))

    @property
    def int_rider_metrics(self):
        return self._get("int_rider_metrics",
                         lambda: int_rider_metrics(self.stg_riders, self.stg_trips))

    @property
    def facts_trips(self):
        return self._get("facts_trips", lambda: facts_trips(self.int_trips_enriched))

    @property
    def dim_drivers(self):
        return self._get("dim_drivers", lambda: dim_drivers(self.int_driver_metrics))

    @property
    def dim_riders(self):
        return self._get("dim_riders", lambda: dim_riders(self.int_rider_metrics))

    @property
    def dim_cities(self):
        return self._get("dim_cities", lambda: dim_cities(self.stg_cities))
