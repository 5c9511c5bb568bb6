"""Operating, revenue, cohort and fraud reports over the staged and mart tables.

All are aggregations that Spark runs with partial (map-side) aggregation
before the shuffle; ranks and percentiles work on already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import exact_sum, month_start_utc, net_amount, utc_date
from ridelake.functions.expressions import (
    MICROS_PER_DAY,
    hour_of_day_utc,
    hour_start_utc,
    seconds_between,
)
from ridelake.operators.ranking import nearest_rank, strictly_less_counts
from ridelake.operators.sequences import carry_last
from ridelake.session import shared_dir

COMPLETED = "completed"
SUCCESS = "success"
FAILED = "failed"


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(38,9)")


def _completed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("status") == F.lit(COMPLETED))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _ratio(num, den) -> F.Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


# Trips -----------------------------------------------------------------------

def city_daily_kpis(trips: DataFrame) -> DataFrame:
    """Requests, outcomes, completion rate and completed fare per city and UTC day."""
    base = trips.where(F.col("requested_at").isNotNull())
    status = F.col("status")
    out = base.groupBy("city_id", utc_date("requested_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("requested"),
        _count_if(status == F.lit("completed")).alias("completed"),
        _count_if(status == F.lit("cancelled")).alias("cancelled"),
        _count_if(status == F.lit("no_show")).alias("no_show"),
        F.coalesce(exact_sum(F.when(status == F.lit(COMPLETED), F.col("actual_fare"))), _zero())
        .alias("gross_fare"),
    )
    return out.withColumn("completion_rate", _ratio("completed", "requested"))


def city_hourly_demand(trips: DataFrame) -> DataFrame:
    """Requests, completed trips and mean surge per city and UTC clock hour."""
    base = trips.where(F.col("requested_at").isNotNull())
    return base.groupBy("city_id", hour_start_utc("requested_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("status") == F.lit(COMPLETED)).alias("completed"),
        F.avg(F.col("surge_multiplier").cast("double")).alias("avg_surge"),
    )


def corporate_trip_share_city_month(trips: DataFrame) -> DataFrame:
    base = trips.where(F.col("requested_at").isNotNull())
    out = base.groupBy("city_id", month_start_utc("requested_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("is_corporate")).alias("corporate"),
        _count_if(F.col("is_corporate").isNull()).alias("unknown"),
    )
    return out.withColumn("corporate_share", _ratio("corporate", "trips"))


def fare_estimate_accuracy(trips: DataFrame) -> DataFrame:
    """Mean absolute and relative error of actual against estimated fare, per city."""
    base = _completed(trips).where(F.col("actual_fare").isNotNull()
                                   & (F.col("estimated_fare") > 0))
    actual = F.col("actual_fare").cast("double")
    estimate = F.col("estimated_fare").cast("double")
    abs_err = F.abs(actual - estimate)
    return base.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(abs_err).alias("mean_abs_error"),
        F.avg(abs_err / estimate).alias("mean_rel_error"),
        F.avg(F.when(F.col("actual_fare") > F.col("estimated_fare"), 1.0).otherwise(0.0))
        .alias("over_share"),
    )


def surge_by_city_hour_of_day(trips: DataFrame) -> DataFrame:
    base = trips.where(F.col("requested_at").isNotNull() & F.col("surge_multiplier").isNotNull())
    surge = F.col("surge_multiplier")
    return base.groupBy("city_id", hour_of_day_utc("requested_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(surge.cast("double")).alias("avg_surge"),
        F.avg(F.when(surge > 1, 1.0).otherwise(0.0)).alias("surged_share"),
        _count_if(surge > 10).alias("extreme_trips"),
    )


def surge_revenue_share(trips: DataFrame) -> DataFrame:
    base = _completed(trips).where(F.col("requested_at").isNotNull()
                                   & F.col("actual_fare").isNotNull())
    out = base.groupBy("city_id", month_start_utc("requested_at").alias("month_start")).agg(
        exact_sum("actual_fare").alias("gross_fare"),
        F.coalesce(exact_sum(F.when(F.col("surge_multiplier") > 1, F.col("actual_fare"))), _zero())
        .alias("surged_fare"),
    )
    share = F.when(F.col("gross_fare") != 0, _ratio("surged_fare", "gross_fare"))
    return out.withColumn("surged_share", share)


def vehicle_sharing_drivers(trips: DataFrame) -> DataFrame:
    base = trips.where(F.col("vehicle_id").isNotNull() & F.col("driver_id").isNotNull())
    out = base.groupBy("vehicle_id").agg(
        F.count_distinct("driver_id").alias("drivers"),
        F.count(F.lit(1)).alias("trips"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )
    return out.where(F.col("drivers") >= 2)


def rider_driver_pair_counts(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    base = _completed(trips).where(F.col("rider_id").isNotNull() & F.col("driver_id").isNotNull())
    out = base.groupBy("rider_id", "driver_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(exact_sum("actual_fare"), _zero()).alias("fare"),
        F.min("requested_at").alias("first_trip_at"),
        F.max("requested_at").alias("last_trip_at"),
    )
    return out.where(F.col("trips") >= min_trips)


def trip_duration_percentiles_city(trips_int: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of completed durations per city."""
    base = _completed(trips_int).where(F.col("trip_duration_minutes").isNotNull())
    stats = base.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_duration_minutes").alias("min_minutes"),
        F.max("trip_duration_minutes").alias("max_minutes"))
    pct = nearest_rank(base, ["city_id"], "trip_duration_minutes",
                       {"p50_minutes": 0.5, "p90_minutes": 0.9})
    return (stats.join(pct, stats["city_id"].eqNullSafe(pct["city_id"]))
            .select(stats["city_id"], "trips", "p50_minutes", "p90_minutes",
                    "min_minutes", "max_minutes"))


def city_rolling_7day_revenue(trips: DataFrame) -> DataFrame:
    """Daily completed fare per city with a trailing seven-day sum; empty days are zero."""
    base = _completed(trips).where(F.col("city_id").isNotNull() & F.col("requested_at").isNotNull())
    daily = base.groupBy("city_id", utc_date("requested_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("daily_trips"),
        F.coalesce(exact_sum("actual_fare"), _zero()).alias("daily_fare"))
    spans = daily.groupBy("city_id").agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))
    days = spans.select("city_id", F.explode(F.sequence("lo", "hi")).alias("trip_date"))
    filled = (days.join(daily, ["city_id", "trip_date"], "left")
              .select("city_id", "trip_date",
                      F.coalesce("daily_trips", F.lit(0)).cast("long").alias("daily_trips"),
                      F.coalesce("daily_fare", _zero()).alias("daily_fare")))
    week = Window.partitionBy("city_id").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return filled.withColumn("rolling_7d_fare", F.sum("daily_fare").over(week).cast("decimal(38,9)"))


def monthly_revenue_growth(trips: DataFrame) -> DataFrame:
    base = _completed(trips).where(F.col("city_id").isNotNull() & F.col("requested_at").isNotNull())
    monthly = base.groupBy("city_id", month_start_utc("requested_at").alias("month_start")).agg(
        F.coalesce(exact_sum("actual_fare"), _zero()).alias("gross_fare"))
    prev = monthly.select("city_id", F.add_months("month_start", 1).alias("month_start"),
                          F.col("gross_fare").alias("prev_gross_fare"))
    out = monthly.join(prev, ["city_id", "month_start"], "left")
    growth = F.when(F.col("prev_gross_fare") != 0,
                    net_amount("gross_fare", "prev_gross_fare").cast("double")
                    / F.col("prev_gross_fare").cast("double"))
    return out.select("city_id", "month_start", "gross_fare", "prev_gross_fare",
                      growth.alias("growth"))


def driver_leaderboard_city_month(trips: DataFrame, top: int = 3) -> DataFrame:
    base = _completed(trips).where(F.col("city_id").isNotNull() & F.col("driver_id").isNotNull()
                                   & F.col("requested_at").isNotNull())
    per_driver = base.groupBy("city_id", month_start_utc("requested_at").alias("month_start"),
                              "driver_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(exact_sum("actual_fare"), _zero()).alias("gross_fare"))
    rank = Window.partitionBy("city_id", "month_start").orderBy(
        F.col("gross_fare").desc(), F.col("trips").desc())
    return (per_driver.withColumn("driver_rank", F.rank().over(rank).cast("int"))
            .where(F.col("driver_rank") <= top))


def city_launch_ramp(cities: DataFrame, trips: DataFrame, weeks: int = 4) -> DataFrame:
    launched = cities.where(F.col("launch_date").isNotNull())
    base = _completed(trips).where(F.col("requested_at").isNotNull())
    joined = base.join(launched.select("city_id", "launch_date"), "city_id")
    week = F.floor(F.datediff(utc_date("requested_at"), F.col("launch_date")) / 7).cast("int")
    per_week = (joined.withColumn("week", week)
                .where((F.col("week") >= 0) & (F.col("week") < weeks))
                .groupBy("city_id", "week").agg(
                    F.count(F.lit(1)).alias("trips"),
                    F.coalesce(exact_sum("actual_fare"), _zero()).alias("gross_fare")))
    grid = launched.select("city_id", "city_name",
                           F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    return (grid.join(per_week, ["city_id", "week"], "left")
            .select("city_id", "city_name", "week",
                    F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                    F.coalesce("gross_fare", _zero()).alias("gross_fare")))


# Payments --------------------------------------------------------------------

def payment_provider_daily(payments: DataFrame) -> DataFrame:
    base = payments.where(F.col("created_at").isNotNull())
    ok = F.col("payment_status") == F.lit(SUCCESS)
    bad = F.col("payment_status") == F.lit(FAILED)
    out = base.groupBy("payment_provider", utc_date("created_at").alias("payment_date")).agg(
        F.count(F.lit(1)).alias("payments"),
        _count_if(ok).alias("succeeded"),
        _count_if(bad).alias("failed"),
        F.coalesce(exact_sum(F.when(ok, F.col("amount"))), _zero()).alias("success_amount"),
        F.coalesce(exact_sum(F.when(ok, F.col("fee"))), _zero()).alias("success_fee"),
    )
    return out.select("payment_provider", "payment_date", "payments", "succeeded", "failed",
                      (F.col("payments") - F.col("succeeded") - F.col("failed")).alias("other"),
                      "success_amount", "success_fee",
                      _ratio("succeeded", "payments").alias("success_rate"))


def revenue_by_currency_month(payments: DataFrame) -> DataFrame:
    base = payments.where((F.col("payment_status") == F.lit(SUCCESS)) & F.col("created_at").isNotNull())
    return base.groupBy("currency", month_start_utc("created_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        exact_sum(net_amount("amount", "fee")).alias("net_revenue"))


def payment_reconciliation(trips: DataFrame, payments: DataFrame) -> DataFrame:
    base = _completed(trips).where(F.col("actual_fare").isNotNull()).select("trip_id", "actual_fare")
    paid = (payments.where(F.col("payment_status") == F.lit(SUCCESS))
            .groupBy("trip_id").agg(F.coalesce(exact_sum("amount"), _zero()).alias("_paid"),
                                    F.count(F.lit(1)).alias("_n")))
    out = base.join(paid, "trip_id", "left").select(
        "trip_id", "actual_fare",
        F.coalesce("_paid", _zero()).alias("paid_amount"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("successful_payments"))
    difference = net_amount("paid_amount", "actual_fare")
    return (out.withColumn("difference", difference)
            .where(F.col("difference") != 0)
            .select("trip_id", "actual_fare", "paid_amount", "difference", "successful_payments"))


def repeat_failed_payment_riders(trips: DataFrame, payments: DataFrame, min_trips: int = 3) -> DataFrame:
    failed = payments.where(F.col("payment_status") == F.lit(FAILED)).select("trip_id")
    riders = trips.where(F.col("rider_id").isNotNull()).select("trip_id", "rider_id")
    joined = failed.join(riders, "trip_id")
    out = joined.groupBy("rider_id").agg(
        F.count_distinct("trip_id").alias("trips_with_failure"),
        F.count(F.lit(1)).alias("failed_payments"))
    return out.where(F.col("trips_with_failure") >= min_trips)


def payment_retry_recovery(payments: DataFrame) -> DataFrame:
    """Per provider of failed payments: failures, recoveries and the median delay.

    A failure's recovery is the earliest success on the same trip strictly
    after it: each trip's payments are walked newest first and the last
    success seen is carried to each failure, in day chunks so that even a
    trip with a vast number of payments is spread over tasks.
    """
    base = payments.where(F.col("trip_id").isNotNull() & F.col("created_at").isNotNull())
    is_success = F.col("payment_status") == F.lit(SUCCESS)
    # Walk each trip's payments newest first (failures before successes at
    # equal times, so only strictly later successes count), chunked by day.
    walk = base.select(
        "trip_id", "payment_status", "payment_provider", "created_at",
        (-F.unix_micros("created_at")).alias("_back"),
        F.coalesce(is_success.cast("int"), F.lit(0)).alias("_succ"),
        (-F.unix_date(utc_date("created_at"))).alias("_chunk"),
        F.when(is_success, F.col("created_at")).alias("_success_at"))
    carried = carry_last(walk, "trip_id", "_chunk", ["_back", "_succ"], "_success_at",
                         "_next_success")
    failures = carried.where(F.col("payment_status") == F.lit(FAILED)).withColumn(
        "_delay", F.when(F.col("_next_success") > F.col("created_at"),
                         seconds_between("created_at", "_next_success")))
    summary = failures.groupBy("payment_provider").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count("_delay").alias("recovered"))
    median = nearest_rank(failures.where(F.col("_delay").isNotNull()), ["payment_provider"],
                          "_delay", {"median_recovery_seconds": 0.5})
    return (summary.join(median, summary["payment_provider"].eqNullSafe(median["payment_provider"]),
                         "left")
            .select(summary["payment_provider"], "failures", "recovered",
                    F.col("median_recovery_seconds").cast("long").alias("median_recovery_seconds")))


# Riders ----------------------------------------------------------------------

def referral_code_performance(dim_riders: DataFrame) -> DataFrame:
    base = dim_riders.where(F.col("referral_code").isNotNull())
    return base.groupBy("referral_code").agg(
        F.count(F.lit(1)).alias("riders"),
        F.sum("rider_total_trips").cast("long").alias("completed_trips"),
        exact_sum("rider_lifetime_value").alias("lifetime_value"),
        _count_if(F.col("rider_total_trips") > 0).alias("active_riders"))


def top_riders_by_lifetime_value(dim_riders: DataFrame, k: int = 10) -> DataFrame:
    top = (dim_riders.orderBy(F.col("rider_lifetime_value").desc(), F.col("rider_id").asc())
           .limit(k))
    position = Window.orderBy(F.col("rider_lifetime_value").desc(), F.col("rider_id").asc())
    return top.select(F.row_number().over(position).cast("int").alias("position"),
                      "rider_id", "country", "rider_lifetime_value", "rider_total_trips")


def top_cities_by_revenue_month(facts: DataFrame, cities: DataFrame, top: int = 3) -> DataFrame:
    base = (facts.where((F.col("status") == F.lit(COMPLETED)) & F.col("requested_at").isNotNull()
                        & F.col("net_revenue").isNotNull())
            .join(cities.select("city_id", "city_name"), "city_id"))
    monthly = base.groupBy(month_start_utc("requested_at").alias("month_start"), "city_id",
                           "city_name").agg(exact_sum("net_revenue").alias("net_revenue"))
    rank = Window.partitionBy("month_start").orderBy(F.col("net_revenue").desc())
    return (monthly.withColumn("city_rank", F.rank().over(rank).cast("int"))
            .where(F.col("city_rank") <= top)
            .select("month_start", "city_id", "city_name", "net_revenue", "city_rank"))


def rider_inactivity_list(dim_riders: DataFrame,
                          as_of=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                          days: int = 90) -> DataFrame:
    as_of_col = F.lit(as_of).cast("timestamp")
    cutoff_us = F.unix_micros(as_of_col) - F.lit(days * MICROS_PER_DAY)
    base = dim_riders.where((F.col("rider_total_trips") > 0)
                            & (F.unix_micros("last_ride_date") < cutoff_us))
    inactive = F.call_function("div", F.unix_micros(as_of_col) - F.unix_micros("last_ride_date"),
                               F.lit(MICROS_PER_DAY))
    return base.select("rider_id", "country", "last_ride_date", "rider_total_trips",
                       "rider_lifetime_value", inactive.cast("int").alias("days_inactive"))


def rider_rfm_segments(dim_riders: DataFrame, as_of_date=dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from exact global ranks.

    p is the share of riders with a strictly worse value; each measure's rank
    comes from a distributed prefix sum over its distinct values. A rider
    whose last ride time is unknown (a completed trip without a request
    time) has no recency, which is worse than any number of days.
    """
    active = dim_riders.where(F.col("rider_total_trips") > 0).select(
        "rider_id",
        F.datediff(F.lit(as_of_date), utc_date("last_ride_date")).cast("int").alias("recency_days"),
        F.col("rider_total_trips").alias("frequency"),
        F.col("rider_lifetime_value").alias("monetary"))
    # Used by four passes; a reliable checkpoint fixes it once without holding memory.
    shared_dir(active.sparkSession)
    active = active.checkpoint(eager=True)
    n = active.count()
    out = active
    # Worse recency is a larger value: rank on the negated value.
    recency = F.coalesce(-F.col("recency_days"), F.lit(-(2 ** 31)))
    measures = {"r_score": recency.alias("_v"),
                "f_score": F.col("frequency").alias("_v"),
                "m_score": F.col("monetary").alias("_v")}
    source = {"r_score": "recency_days", "f_score": "frequency", "m_score": "monetary"}
    for score, expr in measures.items():
        values = active.select(expr)
        less = strictly_less_counts(values, "_v")
        key = recency if score == "r_score" else F.col(source[score])
        scored = less.select("_v", F.least(F.lit(5), F.lit(1) + F.floor(
            F.lit(5) * F.col("less_count") / F.lit(max(n, 1)))).cast("int").alias(score))
        out = out.join(scored, key == scored["_v"], "left").drop("_v")
    return out.select("rider_id", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def corporate_account_statements(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per corporate account and month: rides billed, payments received and the balance carried forward.

    A ride is billed in the month of its request, and a payment counts in its own
    month. The balance is a running sum over an account's months.
    """
    billed = _completed(trips).where(F.col("is_corporate") & F.col("rider_id").isNotNull()
                                     & F.col("requested_at").isNotNull())
    nothing = F.lit(0).cast("decimal(38,9)")
    received = (payments.where((F.col("payment_status") == F.lit("success")) & F.col("created_at").isNotNull())
                .select("trip_id", "amount", F.col("created_at").alias("_paid_at"))
                .join(billed.select("trip_id", "rider_id"), "trip_id"))
    entries = billed.select("rider_id", month_start_utc("requested_at").alias("month_start"), F.lit(1).alias("ride"),
                            F.coalesce("actual_fare", nothing).alias("fare"), nothing.alias("payment")).unionByName(
        received.select("rider_id", month_start_utc("_paid_at").alias("month_start"), F.lit(0).alias("ride"),
                        nothing.alias("fare"), F.coalesce("amount", nothing).alias("payment")))
    months = entries.groupBy("rider_id", "month_start").agg(
        F.sum("ride").alias("trips"), exact_sum("fare").alias("billed"), exact_sum("payment").alias("paid"))
    so_far = Window.partitionBy("rider_id").orderBy("month_start")
    change = net_amount("billed", "paid")
    closing = F.sum(change).over(so_far).cast("decimal(38,9)")
    return months.withColumn("closing_balance", closing).select(
        "rider_id", "month_start", "trips", net_amount("closing_balance", change).alias("opening_balance"),
        "billed", "paid", "closing_balance")


def rider_cohort_retention(riders: DataFrame, trips: DataFrame) -> DataFrame:
    cohorts = riders.where(F.col("signup_date").isNotNull()).select(
        "rider_id", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    base = _completed(trips).where(F.col("requested_at").isNotNull()).select(
        "rider_id", month_start_utc("requested_at").alias("_month"))
    months = F.round(F.months_between("_month", "cohort_month")).cast("int")
    activity = (base.join(cohorts, "rider_id")
                .withColumn("months_since", months)
                .where(F.col("months_since") >= 0)
                .groupBy("cohort_month", "months_since")
                .agg(F.count_distinct("rider_id").alias("active_riders")))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_riders",
                    _ratio("active_riders", "cohort_size").alias("retention")))


def rider_first_trip_latency(riders: DataFrame, trips: DataFrame) -> DataFrame:
    signed = riders.where(F.col("signup_date").isNotNull()).select(
        "rider_id", "signup_date", F.trunc("signup_date", "month").alias("signup_month"))
    base = _completed(trips).where(F.col("requested_at").isNotNull()).select(
        "rider_id", utc_date("requested_at").alias("_day"), "requested_at")
    first = (base.join(signed.select("rider_id", "signup_date"), "rider_id")
             .where(F.col("_day") >= F.col("signup_date"))
             .groupBy("rider_id").agg(F.min("requested_at").alias("_first")))
    per_rider = signed.join(first, "rider_id", "left").withColumn(
        "latency_days", F.datediff(utc_date("_first"), F.col("signup_date")))
    summary = per_rider.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count("_first").alias("activated"),
        _count_if(F.col("latency_days") <= 30).alias("activated_30d"))
    median = nearest_rank(per_rider.where(F.col("latency_days").isNotNull()), ["signup_month"],
                          "latency_days", {"median_latency_days": 0.5})
    return (summary.join(median, "signup_month", "left")
            .select("signup_month", "signups", "activated", "activated_30d",
                    F.col("median_latency_days").cast("int").alias("median_latency_days")))


# Drivers ---------------------------------------------------------------------

def driver_cohort_activity(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    cohorts = drivers.where(F.col("onboarding_date").isNotNull()).select(
        "driver_id", F.trunc("onboarding_date", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    base = _completed(trips).where(F.col("requested_at").isNotNull()).select(
        "driver_id", "actual_fare", month_start_utc("requested_at").alias("activity_month"))
    activity = (base.join(cohorts, "driver_id")
                .groupBy("cohort_month", "activity_month").agg(
                    F.count_distinct("driver_id").alias("active_drivers"),
                    F.count(F.lit(1)).alias("trips"),
                    F.coalesce(exact_sum("actual_fare"), _zero()).alias("gross_fare")))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", "activity_month", "cohort_size", "active_drivers", "trips",
                    "gross_fare"))


# Payouts and dispatch ----------------------------------------------------------

def city_cancellation_by_hour(trips: DataFrame) -> DataFrame:
    """Cancellation and no-show rates per city, UTC hour of day and surge band."""
    surge = F.col("surge_multiplier")
    band = (F.when(surge.isNull(), "unknown").when(surge <= 1, "none").when(surge <= 10, "surge")
            .otherwise("extreme"))
    out = trips.where(F.col("requested_at").isNotNull()).groupBy(
        "city_id", hour_of_day_utc("requested_at").cast("int").alias("hour_of_day"), band.alias("surge_band")).agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("status") == F.lit("cancelled")).alias("cancelled"),
        _count_if(F.col("status") == F.lit("no_show")).alias("no_show"))
    return (out.withColumn("cancellation_rate", _ratio("cancelled", "trips"))
            .withColumn("no_show_rate", _ratio("no_show", "trips")))


def driver_weekly_earnings(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed trips, fares and successful payments per driver and ISO week of the request.

    Payments are summed per trip first, so a trip with several counts its fare once.
    """
    paid = payments.where(F.col("payment_status") == F.lit(SUCCESS)).groupBy("trip_id").agg(
        exact_sum("amount").alias("_amount"), exact_sum("fee").alias("_fee"),
        exact_sum(net_amount("amount", "fee")).alias("_net"))
    done = _completed(trips).where(F.col("driver_id").isNotNull() & F.col("requested_at").isNotNull())
    week = F.trunc(utc_date("requested_at"), "week")
    return done.join(paid, "trip_id", "left").groupBy("driver_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.coalesce(exact_sum(column), _zero()).alias(name) for column, name in (
            ("actual_fare", "gross_fare"), ("_amount", "paid_amount"), ("_fee", "paid_fee"),
            ("_net", "net_revenue"))])


def payment_currency_mismatch(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Successful payments in another currency than most payments of the trip's city.

    Currencies compare without outer spaces and in capitals; of equally common
    ones the first by code point is the usual one.
    """
    plain = F.translate(F.trim("currency"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    cities = trips.where(F.col("city_id").isNotNull()).select("trip_id", "city_id")
    paid = (payments.where((F.col("payment_status") == F.lit(SUCCESS)) & F.col("currency").isNotNull())
            .join(cities, "trip_id").withColumn("_plain", plain))
    usual = (paid.groupBy("city_id", "_plain").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("city_id").agg(F.min(F.struct(-F.col("_n"), F.col("_plain").alias("code"))).alias("_usual"))
             .select("city_id", F.col("_usual.code").alias("usual_currency")))
    return (paid.join(usual, "city_id").where(F.col("_plain") != F.col("usual_currency"))
            .select("payment_id", "trip_id", "city_id", "currency", "usual_currency", "amount"))
