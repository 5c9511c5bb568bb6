"""Models, reports and checks over a small set of made-up rides, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ridelake.jobs import layers, operators, pipeline, quality
from ridelake.schemas import LOADED_AT, RAW_SCHEMAS

UTC = dt.timezone.utc


def at(clock: str) -> dt.datetime:
    hour, minute, second = (int(part) for part in (clock + ":00").split(":")[:3])
    return dt.datetime(2026, 1, 1, hour, minute, second, tzinfo=UTC)


FILL = {  # valid values for the columns that a row does not name
    "country": "UK", "onboarding_date": dt.date(2025, 1, 1), "vehicle_id": "V1", "rating": D("4.5"),
    "signup_date": dt.date(2025, 1, 1), "referral_code": "R1", "payment_method": "card",
    "payment_provider": "stripe", "currency": "GBP", "estimated_fare": D(10),
    "created_at": at("08:00"), "updated_at": at("08:00"), LOADED_AT: at("18:00"),
}

CITIES = [dict(city_id=i, city_name=name, launch_date=dt.date(*day)) for i, name, day in [
    (1, "Leeds", (2024, 1, 1)), (1, "Leeds v2", (2024, 6, 1)), (0, "York", (2024, 2, 1)),
    (-1, "Bad", (2024, 1, 1)), (None, "Bad", (2024, 1, 1))]]
DRIVERS = [dict(driver_id=i, city_id=city, driver_status=status, rating=D(rating), updated_at=at(updated))
           for i, city, status, rating, updated in [
               (1, 1, "active", "4.5", "08:00"), (2, 0, "active", "4.8", "08:00"),
               (3, 1, "inactive", "3.9", "08:00"), (1, 1, "suspended", "4.0", "09:00")]]
RIDERS = [dict(rider_id=i) for i in (10, 11, 12)]
TRIPS = [dict(trip_id=trip, rider_id=rider, driver_id=driver, city_id=city, status=status,
              requested_at=at(f"{9 + trip - 100}:55"), pickup_at=pickup and at(pickup),
              dropoff_at=dropoff and at(dropoff), actual_fare=D(fare),
              surge_multiplier=surge and D(surge), is_corporate=corporate)
         for trip, rider, driver, city, status, pickup, dropoff, fare, surge, corporate in [
             (100, 10, 1, 1, "completed", "10:00:00", "10:20:30", 20, "1", True),
             (101, 10, 1, 0, "completed", "11:00:59", "11:01:01", 10, "10", False),
             (102, 11, 1, 1, "completed", "12:00:00", "12:15:00", 20, "10.5", None),
             (103, 11, 2, 0, "completed", "13:01:30", "13:00:00", 8, None, False),
             (104, 12, 3, 1, "cancelled", None, None, 0, "1", False),
             (105, 10, 99, 1, "completed", "15:00:00", "15:30:00", 30, "1", False)]]
PAYMENTS = [dict(payment_id=i, trip_id=trip, payment_status=status, amount=D(amount), fee=D(fee))
            for i, (trip, status, amount, fee) in enumerate([
                (100, "failed", "20", "0"), (100, "success", "20", "1"), (101, "success", "10", "0.5"),
                (101, "success", "10", "0.5"), (102, "failed", "20", "0"), (104, "success", "0.2", "0.5"),
                (105, "success", "30", "1")])]
EVENTS = [dict(event_id=1, driver_id=1, status="online", event_timestamp=at("09:00"))]


def _land(spark, folder, **tables):
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[f"{name}_raw"]
        data = [[row.get(c, FILL.get(c)) for c in schema.names] for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}_raw.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rides(spark, tmp_path_factory):
    return _land(spark, tmp_path_factory.mktemp("rides"), cities=CITIES, drivers=DRIVERS, riders=RIDERS,
                 trips=TRIPS, payments=PAYMENTS, driver_status_events=EVENTS)


def _rows(df, *columns):
    def plain(value):
        return value.replace(tzinfo=UTC) if isinstance(value, dt.datetime) else value
    return sorted((tuple(plain(v) for v in r) for r in df.select(*columns).collect()), key=repr)


def test_staging_keeps_valid_keys_and_earliest_rows(spark, rides):
    assert _rows(layers.stg_cities(spark, rides), "city_id", "city_name") == [(0, "York"), (1, "Leeds")]
    assert _rows(layers.dim_cities(spark, rides), "city_id", "city_name") == [(0, "York"), (1, "Leeds")]
    assert _rows(layers.stg_drivers(spark, rides), "driver_id", "driver_status") == [
        (1, "active"), (2, "active"), (3, "inactive")]
    assert _rows(layers.stg_riders(spark, rides), "rider_id") == [(10,), (11,), (12,)]
    assert layers.stg_trips(spark, rides).count() == 6
    assert layers.stg_payments(spark, rides).count() == 7


def test_trip_facts(spark, rides):
    assert _rows(layers.facts_trips(spark, rides), "trip_id", "trip_duration_minutes", "corporate_trip_flag",
                 "extreme_surge_flag", "net_revenue", "successful_payments", "failed_payments",
                 "duplicate_payment_flag", "failed_payment_on_completed_trip") == [
        (100, 20, "Y", "N", D(19), 1, 1, "Y", "N"),
        (101, 0, "N", "N", D(19), 2, 0, "Y", "N"),
        (102, 15, "N", "Y", D(0), 0, 1, "N", "Y"),
        (103, -1, "N", "N", None, None, None, None, "N"),
        (104, None, "N", "N", D("-0.3"), 1, 0, "N", "N"),
        (105, 30, "N", "N", D(29), 1, 0, "N", "N")]


def test_driver_and_rider_dimensions(spark, rides):
    assert _rows(layers.dim_drivers(spark, rides), "driver_id", "driver_lifetime_trips", "avg_trip_value",
                 "gross_revenue", "net_revenue", "first_trip_at", "last_trip_at") == [
        (1, 3, D("16.666666667"), D(50), D(38), at("09:55"), at("11:55")),
        (2, 1, D(8), D(8), D(0), at("12:55"), at("12:55")),
        (3, 0, D(0), D(0), D(0), None, None)]
    assert _rows(layers.dim_riders(spark, rides), "rider_id", "rider_lifetime_value", "rider_total_trips",
                 "count_cities_visited", "last_ride_date") == [
        (10, D(60), 3, 2, at("14:55")), (11, D(28), 2, 2, at("12:55")), (12, D(0), 0, None, None)]


def test_reports(spark, rides):
    assert [tuple(r) for r in layers.top_drivers_by_revenue(spark, rides).collect()] == [
        (1, 1, D("4.5"), D(38)), (2, 0, D("4.8"), None)]
    assert _rows(layers.fraud_detection_insights(spark, rides), "trip_id") == [(100,), (101,), (102,)]


def test_checks_find_the_broken_rows(spark, rides):
    assert _rows(operators.check_not_null(spark, rides), "trip_id", "column_name") == [
        (102, "is_corporate"), (104, "dropoff_at"), (104, "pickup_at")]
    assert _rows(operators.check_unique(spark, rides), "table_name", "key") == [
        ("cities_raw", 1), ("drivers_raw", 1)]
    assert operators.check_accepted_values(spark, rides).count() == 0
    assert _rows(operators.check_relationships(spark, rides), "column_name", "missing_key") == [("driver_id", 99)]
    assert _rows(quality.check_completed_trip_duration(spark, rides), "trip_id") == [(101,), (103,)]
    assert _rows(quality.check_completed_trip_has_payment(spark, rides), "trip_id") == [(102,), (103,)]
    assert _rows(quality.check_no_negative_revenue(spark, rides), "trip_id") == [(104,)]


def test_build_stops_at_a_failed_gate_only(spark, rides, tmp_path):
    built = {r.layer: r.built for r in pipeline.gated_build(spark, rides).collect()}
    assert built == {"staging": True, "intermediate": False, "marts": False}
    clean = _land(spark, tmp_path / "clean", cities=CITIES, drivers=DRIVERS, riders=RIDERS, trips=TRIPS[:1],
                  payments=PAYMENTS[:2], driver_status_events=EVENTS)
    assert [tuple(r) for r in pipeline.gated_build(spark, clean).collect()] == [
        ("staging", True, 0), ("intermediate", True, 0), ("marts", True, 0)]


def test_an_unlisted_status_is_reported(spark, tmp_path):
    odd = _land(spark, tmp_path / "odd", cities=CITIES, drivers=DRIVERS, riders=RIDERS,
                trips=[TRIPS[0] | {"status": "Completed"}], payments=PAYMENTS[:2], driver_status_events=EVENTS)
    assert operators.check_accepted_values(spark, odd).count() == 1
