"""Demand forecasting and payment anomaly scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.expressions import MICROS_PER_HOUR, hour_start_utc
from ridelake.session import shared_dir

HOURS_PER_WEEK = 168


def demand_forecast_city_hour(trips: DataFrame) -> DataFrame:
    """Hourly requests per city for the week after the last request hour.

    Seasonal profile: each forecast hour gets the mean request count of the
    same weekday and hour over all weeks in which the city had requests,
    counting hours without requests as zero. Requests dated after the newest
    change to any trip do not move the forecast week. Counts are aggregated
    before anything else, so the rest is a small per-city grid.
    """
    base = trips.where(F.col("requested_at").isNotNull()).select(
        "city_id", F.unix_micros(hour_start_utc("requested_at")).alias("_hour_us"))
    hourly = base.groupBy("city_id", "_hour_us").agg(F.count(F.lit(1)).alias("_n"))
    newest = trips.agg(F.unix_micros(F.max("updated_at"))).first()[0]
    known = F.lit(True) if newest is None else F.col("_hour_us") <= F.lit(newest)
    last_us = hourly.where(known).agg(F.max("_hour_us")).first()[0]
    if last_us is None:
        return trips.sparkSession.createDataFrame(
            [], "city_id long, window_start timestamp, predicted_requests double")
    week_us = HOURS_PER_WEEK * MICROS_PER_HOUR
    week = F.call_function("div", F.col("_hour_us"), F.lit(week_us))
    weeks = hourly.groupBy(F.col("city_id").alias("_city")).agg(F.count_distinct(week).alias("_weeks"))
    history = hourly.join(weeks, F.col("city_id").eqNullSafe(F.col("_city")))
    slot = F.pmod(F.call_function("div", F.col("_hour_us"), F.lit(MICROS_PER_HOUR)),
                  F.lit(HOURS_PER_WEEK))
    profile = (history.withColumn("_slot", slot).groupBy("city_id", "_slot")
               .agg((F.sum("_n") / F.first("_weeks")).alias("predicted_requests")))
    cities = hourly.select("city_id").distinct()
    ahead = cities.select("city_id", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_WEEK))).alias("_k"))
    grid = ahead.withColumn("_hour_us", F.lit(last_us) + F.col("_k") * F.lit(MICROS_PER_HOUR)) \
        .withColumn("_slot", slot)
    joined = grid.join(profile, [grid["city_id"].eqNullSafe(profile["city_id"]),
                                 grid["_slot"] == profile["_slot"]], "left")
    return joined.select(grid["city_id"], F.timestamp_micros(grid["_hour_us"]).alias("window_start"),
                         F.coalesce("predicted_requests", F.lit(0.0)).alias("predicted_requests"))


def payment_anomaly_scores(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Anomaly score per payment against its trip, its provider and its rider.

    Signals: the amount against the trip's fare, the fee against the amount,
    the number of payments on the trip, the rider's failure rate and the
    provider's failure rate. Each becomes a robust z-score: the distance from
    the signal's median in units of its median absolute deviation (scaled to
    a standard deviation), or of its mean absolute deviation where the median
    deviation is zero. The score is the largest of them and ``reason`` names
    the signal. Medians come from approximate quantiles; the statistics are a
    handful of scalars, so scoring is a single projection over the payments.
    """
    trip_info = trips.select("trip_id", "rider_id", F.col("actual_fare").cast("double").alias("_fare"))
    per_trip = payments.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_payments_on_trip"))
    failed = F.when(F.col("payment_status") == F.lit("failed"), 1.0).otherwise(0.0)
    rider_fail = (payments.join(trip_info.select("trip_id", "rider_id"), "trip_id")
                  .where(F.col("rider_id").isNotNull())
                  .groupBy("rider_id").agg(F.avg(failed).alias("_rider_fail_rate")))
    provider_fail = payments.groupBy("payment_provider").agg(F.avg(failed).alias("_provider_fail_rate"))
    base = (payments.join(trip_info, "trip_id", "left").join(per_trip, "trip_id", "left")
            .join(rider_fail, "rider_id", "left")
            .join(provider_fail, payments["payment_provider"].eqNullSafe(provider_fail["payment_provider"]),
                  "left").drop(provider_fail["payment_provider"]))
    amount = F.col("amount").cast("double")
    signals = {
        "amount_vs_fare": F.when(F.col("_fare") > 0, amount / F.col("_fare")),
        "fee_vs_amount": F.when(amount > 0, F.col("fee").cast("double") / amount),
        "payments_on_trip": F.col("_payments_on_trip").cast("double"),
        "rider_failure_rate": F.col("_rider_fail_rate"),
        "provider_failure_rate": F.col("_provider_fail_rate"),
    }
    data = base.select("payment_id", "trip_id", "payment_provider",
                       *[expr.alias(name) for name, expr in signals.items()])
    # Used by three passes; a reliable checkpoint fixes it once without holding memory.
    shared_dir(data.sparkSession)
    data = data.checkpoint(eager=True)
    medians = data.agg(*[F.percentile_approx(n, 0.5, 10_000).alias(n) for n in signals]).first()
    dev = {n: F.abs(F.col(n) - F.lit(medians[n] if medians[n] is not None else 0.0)) for n in signals}
    spread = data.agg(*[F.percentile_approx(dev[n], 0.5, 10_000).alias(f"{n}_mad") for n in signals],
                      *[F.avg(dev[n]).alias(f"{n}_mean") for n in signals]).first()
    z = {}
    for n in signals:
        mad, mean = spread[f"{n}_mad"] or 0.0, spread[f"{n}_mean"] or 0.0
        scale = 1.4826 * mad if mad > 0 else 1.2533 * mean
        z[n] = F.coalesce(dev[n] / F.lit(scale), F.lit(0.0)) if scale > 0 else F.lit(0.0)
    best = F.greatest(*z.values())
    reason = F.coalesce(*[F.when(z[n] == best, F.lit(n)) for n in signals])
    return data.select("payment_id", "trip_id", "payment_provider",
                       best.alias("anomaly_score"), reason.alias("reason"))
