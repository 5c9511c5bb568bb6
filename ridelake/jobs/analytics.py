"""Report jobs: operating, revenue, cohort, fraud and driver-activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import models
from ridelake.plans import activity, analytics, corrections


def city_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.city_daily_kpis(models(spark, root).stg_trips)


def city_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    return analytics.city_hourly_demand(models(spark, root).stg_trips)


def corporate_trip_share_city_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.corporate_trip_share_city_month(models(spark, root).stg_trips)


def fare_estimate_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fare_estimate_accuracy(models(spark, root).stg_trips)


def surge_by_city_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.surge_by_city_hour_of_day(models(spark, root).stg_trips)


def surge_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.surge_revenue_share(models(spark, root).stg_trips)


def vehicle_sharing_drivers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.vehicle_sharing_drivers(models(spark, root).stg_trips)


def rider_driver_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rider_driver_pair_counts(models(spark, root).stg_trips)


def trip_duration_percentiles_city(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trip_duration_percentiles_city(models(spark, root).int_trips)


def city_rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.city_rolling_7day_revenue(models(spark, root).stg_trips)


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_revenue_growth(models(spark, root).stg_trips)


def driver_leaderboard_city_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_leaderboard_city_month(models(spark, root).stg_trips)


def city_launch_ramp(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.city_launch_ramp(graph.dim_cities, graph.stg_trips)


def payment_provider_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_provider_daily(models(spark, root).stg_payments)


def revenue_by_currency_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_currency_month(models(spark, root).stg_payments)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.payment_reconciliation(graph.stg_trips, graph.stg_payments)


def repeat_failed_payment_riders(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.repeat_failed_payment_riders(graph.stg_trips, graph.stg_payments)


def payment_retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_retry_recovery(models(spark, root).stg_payments)


def referral_code_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.referral_code_performance(models(spark, root).dim_riders)


def top_riders_by_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_riders_by_lifetime_value(models(spark, root).dim_riders)


def top_cities_by_revenue_month(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.top_cities_by_revenue_month(graph.facts_trips, graph.dim_cities)


def rider_inactivity_list(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rider_inactivity_list(models(spark, root).dim_riders)


def rider_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rider_rfm_segments(models(spark, root).dim_riders)


def rider_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.rider_cohort_retention(graph.stg_riders, graph.stg_trips)


def rider_first_trip_latency(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.rider_first_trip_latency(graph.stg_riders, graph.stg_trips)


def driver_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.driver_cohort_activity(graph.stg_drivers, graph.stg_trips)


def driver_status_flapping(spark: SparkSession, root: str) -> DataFrame:
    return activity.driver_status_flapping(models(spark, root).stg_driver_status_events)


def driver_online_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.driver_online_sessions(models(spark, root).stg_driver_status_events)


def driver_daily_online_hours(spark: SparkSession, root: str) -> DataFrame:
    sessions = activity.driver_online_sessions(models(spark, root).stg_driver_status_events)
    return activity.driver_daily_online_hours(sessions)


def driver_utilization(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    online = activity.driver_daily_online_hours(
        activity.driver_online_sessions(graph.stg_driver_status_events))
    return activity.driver_utilization(online, graph.stg_trips)


def driver_status_at_request(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return activity.driver_status_at_request(graph.stg_trips, graph.stg_driver_status_events)


def city_cancellation_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return analytics.city_cancellation_by_hour(models(spark, root).stg_trips)


def driver_weekly_earnings(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.driver_weekly_earnings(graph.stg_trips, graph.stg_payments)


def payment_currency_mismatch(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.payment_currency_mismatch(graph.stg_payments, graph.stg_trips)


def city_supply_demand_hourly(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    sessions = activity.driver_online_sessions(graph.stg_driver_status_events)
    return activity.city_supply_demand_hourly(sessions, graph.stg_drivers, graph.stg_trips)


def driver_duty_periods(spark: SparkSession, root: str) -> DataFrame:
    return activity.driver_duty_periods(activity.driver_online_sessions(models(spark, root).stg_driver_status_events))


def double_booked_trips(spark: SparkSession, root: str) -> DataFrame:
    return activity.double_booked_trips(models(spark, root).stg_trips)


def trip_corrections_missed(spark: SparkSession, root: str) -> DataFrame:
    return corrections.trip_corrections_missed(models(spark, root).raw.trips)


def revenue_restatement_month(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return corrections.revenue_restatement_month(graph.raw.trips, graph.raw.payments, graph.facts_trips)


def corporate_account_statements(spark: SparkSession, root: str) -> DataFrame:
    graph = models(spark, root)
    return analytics.corporate_account_statements(graph.stg_trips, graph.stg_payments)
