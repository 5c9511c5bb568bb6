"""Reports agree with their reference SQL on the sf0.01 tables and on odd rows."""

import datetime as dt
import os

import pytest

from ridelake.jobs import analytics
from ridelake.plans import activity
from tests.conftest import assert_matches_reference

REPORTS = [
    "city_daily_kpis", "city_hourly_demand", "corporate_trip_share_city_month",
    "fare_estimate_accuracy", "surge_by_city_hour_of_day", "surge_revenue_share",
    "vehicle_sharing_drivers", "rider_driver_pair_counts", "trip_duration_percentiles_city",
    "city_rolling_7day_revenue", "monthly_revenue_growth", "driver_leaderboard_city_month",
    "city_launch_ramp", "payment_provider_daily", "revenue_by_currency_month",
    "payment_reconciliation", "repeat_failed_payment_riders", "payment_retry_recovery",
    "referral_code_performance", "top_riders_by_lifetime_value", "top_cities_by_revenue_month",
    "rider_inactivity_list", "rider_rfm_segments", "rider_cohort_retention",
    "rider_first_trip_latency", "driver_cohort_activity", "driver_status_flapping",
    "driver_online_sessions", "driver_status_at_request", "driver_daily_online_hours",
    "driver_utilization", "city_cancellation_by_hour", "driver_weekly_earnings", "payment_currency_mismatch",
    "double_booked_trips", "driver_duty_periods", "city_supply_demand_hourly", "trip_corrections_missed",
    "corporate_account_statements",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_reference(getattr(analytics, name)(spark, root), root, name)


def test_supply_of_long_sessions_takes_few_rows(spark):
    """Made-up sessions: driver 1 stays online for a year, driver 2 for ninety minutes of it."""
    start = dt.datetime(2025, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    hour, year = dt.timedelta(hours=1), dt.timedelta(days=365)
    sessions = spark.createDataFrame([(1, start, start + year), (2, start + hour, start + 2.5 * hour)],
                                     "driver_id long, started_at timestamp, ended_at timestamp")
    drivers = spark.createDataFrame([(1, 7), (2, 7)], "driver_id long, city_id long")
    marks = activity._hour_marks(sessions.join(drivers, "driver_id"))
    assert marks.groupBy("driver_id").count().where("driver_id IS NOT NULL AND count > 2").isEmpty()
    assert marks.count() <= 8
    trips = spark.createDataFrame([], "city_id long, requested_at timestamp, status string")
    rows = activity.city_supply_demand_hourly(sessions, drivers, trips).orderBy("hour_start").collect()
    assert len(rows) == 365 * 24 + 1
    assert [(r.online_drivers, r.online_hours) for r in rows[:4]] == [(1, 0.5), (2, 1.5), (2, 2.0), (1, 1.0)]
    assert (rows[-1].online_drivers, rows[-1].online_hours) == (1, 0.5)
