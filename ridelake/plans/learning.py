"""Models trained and scored with Spark MLlib: fares, cancellations, churn, segments.

Feature preparation is DataFrame work (aggregations and windows that stay
distributed); training uses MLlib's distributed estimators. Temporal splits
keep every test row strictly after the training period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import utc_date
from ridelake.functions.expressions import MICROS_PER_DAY, hour_of_day_utc
from ridelake.operators.sequences import running_sums_before

SPLIT_AT = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def _split(df: DataFrame, ts: str, at=SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    before = F.col(ts) < F.lit(at)
    return df.where(before), df.where(~before)


def _categorical(col: str) -> list:
    return [StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol=f"{col}_idx", outputCol=f"{col}_vec", handleInvalid="keep")]


# Fare prediction --------------------------------------------------------------

def fare_features(trips_int: DataFrame) -> DataFrame:
    surge = F.coalesce(F.col("surge_multiplier").cast("double"), F.lit(1.0))
    minutes = F.col("trip_duration_minutes").cast("double")
    return trips_int.select(
        "trip_id", "requested_at", F.col("actual_fare").cast("double").alias("label"),
        minutes.alias("minutes"), surge.alias("surge"), (minutes * surge).alias("minutes_x_surge"),
        F.coalesce(F.col("is_corporate").cast("double"), F.lit(0.0)).alias("corporate"),
        F.coalesce(F.col("payment_method"), F.lit("unknown")).alias("payment_method"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("unknown")).alias("city"),
        hour_of_day_utc("requested_at").cast("string").alias("hour"))


def fare_prediction_model(trips_int: DataFrame) -> DataFrame:
    """Predict completed fares after the split from duration, surge, city, time and payment.

    A robust (Huber) linear model with a duration-times-surge term; fares are
    roughly a rate per minute scaled by surge, plus city and time effects.
    """
    rows = trips_int.where((F.col("status") == F.lit("completed")) & F.col("actual_fare").isNotNull()
                           & F.col("requested_at").isNotNull()
                           & F.col("trip_duration_minutes").isNotNull())
    data = fare_features(rows)
    train, test = _split(data, "requested_at")
    stages = _categorical("payment_method") + _categorical("city") + _categorical("hour")
    assembler = VectorAssembler(inputCols=["minutes", "surge", "minutes_x_surge", "corporate",
                                           "payment_method_vec", "city_vec", "hour_vec"],
                                outputCol="features")
    model = Pipeline(stages=stages + [assembler, LinearRegression(
        loss="huber", maxIter=100, regParam=0.0)]).fit(train)
    return model.transform(test).select("trip_id", F.col("prediction").alias("predicted_fare"))


# Cancellation propensity ---------------------------------------------------------

def cancellation_features(trips: DataFrame) -> DataFrame:
    """Request-time features, including the rider's strictly earlier trips and their outcomes."""
    rows = trips.where(F.col("status").isin("completed", "cancelled", "no_show")
                       & F.col("requested_at").isNotNull())
    labelled = rows.select(
        "trip_id", "rider_id", "requested_at", "surge_multiplier", "is_corporate", "payment_method",
        "city_id", F.when(F.col("status") != F.lit("completed"), 1.0).otherwise(0.0).alias("label"),
        F.lit(1).alias("_one"))
    labelled = labelled.withColumn("_cancel", F.col("label").cast("int"))
    # Trips without a rider have no history; each is a rider of its own kind, apart from all ids.
    keyed = labelled.withColumn("_rider", F.struct("rider_id", F.when(F.col("rider_id").isNull(), F.col("trip_id")).alias("trip"))) \
        .withColumn("_day", utc_date("requested_at"))
    history = running_sums_before(keyed, "_rider", "_day", ["requested_at", "trip_id"],
                                  ["_one", "_cancel"])
    prior = F.when(F.col("rider_id").isNotNull(), F.col("_one_before")).otherwise(F.lit(0))
    prior_cancels = F.when(F.col("rider_id").isNotNull(), F.col("_cancel_before")).otherwise(F.lit(0))
    surge = F.coalesce(F.col("surge_multiplier").cast("double"), F.lit(1.0))
    return history.select(
        "trip_id", "requested_at", "label",
        surge.alias("surge"),
        F.coalesce(F.col("is_corporate").cast("double"), F.lit(0.0)).alias("corporate"),
        F.coalesce(F.col("payment_method"), F.lit("unknown")).alias("payment_method"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("unknown")).alias("city"),
        hour_of_day_utc("requested_at").cast("string").alias("hour"),
        F.log1p(prior.cast("double")).alias("log_prior_trips"),
        ((prior_cancels + F.lit(0.5)) / (prior + F.lit(2.0))).alias("prior_cancel_rate"))


def cancellation_propensity_model(trips: DataFrame) -> DataFrame:
    """Probability that a trip ends cancelled or as a no-show, scored after the split."""
    data = cancellation_features(trips)
    train, test = _split(data, "requested_at")
    stages = _categorical("payment_method") + _categorical("city") + _categorical("hour")
    assembler = VectorAssembler(inputCols=["surge", "corporate", "log_prior_trips",
                                           "prior_cancel_rate", "payment_method_vec", "city_vec",
                                           "hour_vec"], outputCol="features")
    model = Pipeline(stages=stages + [assembler, LogisticRegression(maxIter=100, regParam=0.001)]) \
        .fit(train)
    scored = model.transform(test)
    return scored.select("trip_id", vector_to_array("probability")[1].alias("cancel_probability"))


# Driver churn --------------------------------------------------------------------

def _driver_activity_features(trips: DataFrame, events: DataFrame, drivers: DataFrame,
                              cutoffs: list) -> DataFrame:
    """Per driver and cut-off: activity in the 30 days before it and tenure at it.

    Each trip or event is sent to the cut-offs it informs (for the last trip,
    every later cut-off; for 30-day counts, the cut-offs within 30 days after
    it), so all cut-offs are computed by one aggregation per table.
    """
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    cut_us = sorted((c - epoch) // dt.timedelta(microseconds=1) for c in cutoffs)
    cuts = F.array(*[F.lit(c) for c in cut_us])
    month = 30 * MICROS_PER_DAY

    def later_cutoffs(ts_col):
        t = F.unix_micros(ts_col)
        return F.explode(F.filter(cuts, lambda c: c > t)).alias("_cut")

    trip_rows = trips.where((F.col("status") == F.lit("completed")) & F.col("driver_id").isNotNull()
                            & F.col("requested_at").isNotNull()) \
        .select("driver_id", F.unix_micros("requested_at").alias("_t"), later_cutoffs("requested_at"))
    trip_feats = trip_rows.groupBy("driver_id", "_cut").agg(
        F.count(F.when(F.col("_t") >= F.col("_cut") - F.lit(month), 1)).alias("trips_30d"),
        F.max("_t").alias("_last_trip"))
    event_rows = events.where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()) \
        .select("driver_id", "status", F.unix_micros("event_timestamp").alias("_t")) \
        .withColumn("_cut", F.explode(F.filter(cuts, lambda c: (c > F.col("_t"))
                                               & (c - F.lit(month) <= F.col("_t")))))
    event_feats = event_rows.groupBy("driver_id", "_cut").agg(
        F.count(F.lit(1)).alias("events_30d"),
        F.count(F.when(F.col("status") == F.lit("online"), 1)).alias("onlines_30d"))
    base = drivers.select("driver_id", F.col("rating").cast("double").alias("rating"),
                          "onboarding_date", F.explode(cuts).alias("_cut"))
    tenure = F.datediff(F.to_date(F.timestamp_micros("_cut")), F.col("onboarding_date"))
    idle = F.call_function("div", F.col("_cut") - F.col("_last_trip"), F.lit(MICROS_PER_DAY))
    return (base.join(trip_feats, ["driver_id", "_cut"], "left")
            .join(event_feats, ["driver_id", "_cut"], "left")
            .select("driver_id", F.timestamp_micros("_cut").alias("cutoff"),
                    F.coalesce("rating", F.lit(4.0)).alias("rating"),
                    F.coalesce(tenure.cast("double"), F.lit(0.0)).alias("tenure_days"),
                    F.coalesce("trips_30d", F.lit(0)).cast("double").alias("trips_30d"),
                    F.coalesce(idle.cast("double"), F.lit(365.0)).alias("days_since_trip"),
                    F.log1p(F.coalesce("events_30d", F.lit(0)).cast("double")).alias("log_events_30d"),
                    F.coalesce("onlines_30d", F.lit(0)).cast("double").alias("onlines_30d")))


def driver_churn_prediction(history: DataFrame, trips: DataFrame, events: DataFrame,
                            drivers: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Risk that a currently active driver turns inactive within ``horizon_days``.

    Labels come from the driver history: drivers active at monthly past
    cut-offs are labelled by whether a version with status 'inactive' opens
    within the horizon after the cut-off. A logistic model on activity
    features at those cut-offs then scores the drivers active at the end of
    the history.
    """
    inputs = ["rating", "tenure_days", "trips_30d", "days_since_trip", "log_events_30d", "onlines_30d"]
    end = history.agg(F.max("valid_from")).first()[0]
    first_trip = trips.agg(F.min("requested_at")).first()[0]
    if end is None or first_trip is None:  # nothing to learn from
        return history.sparkSession.createDataFrame(
            [], "driver_id long, churn_risk double, " + ", ".join(f"{c} double" for c in inputs))
    if end.tzinfo is None:
        end = end.replace(tzinfo=dt.timezone.utc)
    if first_trip.tzinfo is None:
        first_trip = first_trip.replace(tzinfo=dt.timezone.utc)
    # Training examples pooled over monthly cut-offs: a driver active at a
    # cut-off is labelled by whether an inactive version opens within the horizon.
    cutoffs = []
    at = first_trip + dt.timedelta(days=30)
    while at + dt.timedelta(days=horizon_days) <= end:
        cutoffs.append(at)
        at += dt.timedelta(days=30)
    cutoffs = cutoffs or [end - dt.timedelta(days=horizon_days)]
    features = _driver_activity_features(trips, events, drivers, cutoffs + [end])
    horizon = F.expr(f"INTERVAL {horizon_days} DAYS")
    status_rows = history.select("driver_id", "driver_status", "valid_from", "valid_to")
    cut_table = features.select("cutoff").distinct()
    versions_at = (status_rows.join(F.broadcast(cut_table),
                                    (F.col("valid_from") <= F.col("cutoff"))
                                    & (F.col("valid_to") > F.col("cutoff")))
                   .select("driver_id", "cutoff", "driver_status"))
    turned = (status_rows.where(F.col("driver_status") == F.lit("inactive"))
              .join(F.broadcast(cut_table), (F.col("valid_from") > F.col("cutoff"))
                    & (F.col("valid_from") <= F.col("cutoff") + horizon))
              .select("driver_id", "cutoff").distinct().withColumn("label", F.lit(1.0)))
    active = versions_at.where(F.col("driver_status") == F.lit("active")).drop("driver_status")
    labelled = (active.join(features, ["driver_id", "cutoff"])
                .join(turned, ["driver_id", "cutoff"], "left")
                .withColumn("label", F.coalesce("label", F.lit(0.0))))
    end_col = F.lit(end).cast("timestamp")
    train = labelled.where(F.col("cutoff") < end_col)
    current = labelled.where(F.col("cutoff") == end_col)
    assembler = VectorAssembler(inputCols=inputs, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=100, regParam=0.01)]).fit(train)
    return model.transform(current).select(
        "driver_id", vector_to_array("probability")[1].alias("churn_risk"), *inputs)


# Rider segments --------------------------------------------------------------------

def rider_segmentation_clusters(dim_riders: DataFrame, trips: DataFrame, k: int = 5,
                                as_of_date=dt.date(2026, 1, 1)) -> DataFrame:
    """Behavioural segments of riders from spending, frequency, recency and city mix (KMeans)."""
    completed = trips.where((F.col("status") == F.lit("completed")) & F.col("rider_id").isNotNull())
    mix = completed.groupBy("rider_id").agg(
        F.avg(F.coalesce(F.col("is_corporate").cast("double"), F.lit(0.0))).alias("corporate_share"),
        F.count_distinct("city_id").alias("_cities"))
    riders = (dim_riders.where(F.col("rider_total_trips") > 0).join(mix, "rider_id", "left")
              .select("rider_id",
                      F.log1p(F.greatest(F.col("rider_lifetime_value").cast("double"), F.lit(0.0)))
                      .alias("log_value"),
                      F.log1p(F.col("rider_total_trips").cast("double")).alias("log_trips"),
                      F.coalesce(F.datediff(F.lit(as_of_date), utc_date("last_ride_date"))
                                 .cast("double"), F.lit(365.0)).alias("recency_days"),
                      F.coalesce(F.col("_cities").cast("double"), F.lit(0.0)).alias("cities"),
                      F.coalesce("corporate_share", F.lit(0.0)).alias("corporate_share")))
    inputs = ["log_value", "log_trips", "recency_days", "cities", "corporate_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=7, featuresCol="features", predictionCol="segment")])
    model = pipeline.fit(riders)
    return model.transform(riders).select("rider_id", "segment", *inputs)


# Rider spending --------------------------------------------------------------------

QUARTER_DAYS = 92


def _spending_before(trips: DataFrame, riders: DataFrame, cut: dt.datetime) -> DataFrame:
    """What is known at ``cut`` of every rider with an earlier completed trip."""
    at = F.lit(cut)
    age = F.datediff(at, F.col("requested_at"))
    fare = F.coalesce(F.col("actual_fare").cast("double"), F.lit(0.0))
    recent = {f"spend_{days}d": F.sum(F.when(age <= days, fare).otherwise(0.0)) for days in (30, QUARTER_DAYS, 365)}
    known = trips.where(F.col("requested_at") < at).groupBy("rider_id").agg(
        *[value.alias(name) for name, value in recent.items()],
        F.count(F.when(age <= QUARTER_DAYS, True)).cast("double").alias("trips_92d"),
        F.min(age).cast("double").alias("days_since_trip"), F.max(age).cast("double").alias("days_since_first"))
    tenure = F.coalesce(F.datediff(at, F.col("signup_date")).cast("double"), F.lit(-1.0))
    return riders.select("rider_id", tenure.alias("tenure_days")).join(known, "rider_id")


def rider_spend_forecast(riders: DataFrame, trips: DataFrame,
                         cut: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What each known rider will spend on completed trips in the quarter after ``cut``.

    Boosted trees learn from two earlier quarters, in which the outcome is known
    by the cut. They learn the ratio to what the rider's pace so far would give,
    so the few very large accounts do not drown the others.
    """
    rides = trips.where((F.col("status") == F.lit("completed")) & F.col("requested_at").isNotNull())
    quarter = dt.timedelta(days=QUARTER_DAYS)
    examples = None
    for start in (cut - quarter, cut - quarter * 3 / 2):
        spent = rides.where((F.col("requested_at") >= F.lit(start)) & (F.col("requested_at") < F.lit(start + quarter))) \
            .groupBy("rider_id").agg(F.sum(F.col("actual_fare").cast("double")).alias("spent"))
        part = _spending_before(rides, riders, start).join(spent, "rider_id", "left")
        examples = part if examples is None else examples.unionByName(part)
    inputs = ["tenure_days", "log_spend_30d", "log_spend_92d", "log_spend_365d", "trips_92d", "days_since_trip",
              "days_since_first", "log_pace"]
    known = _with_pace(_spending_before(rides, riders, cut))
    examples = _with_pace(examples).withColumn(
        "label", F.log1p(F.greatest(F.coalesce("spent", F.lit(0.0)), F.lit(0.0))) - F.col("log_pace"))
    if examples.isEmpty():
        return known.select("rider_id", F.expm1("log_pace").alias("predicted_spend"))
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), GBTRegressor(
        lossType="absolute", maxIter=30, maxDepth=4, minInstancesPerNode=5, seed=7)]).fit(examples)
    forecast = F.greatest(F.expm1(F.col("prediction") + F.col("log_pace")), F.lit(0.0))
    return model.transform(known).select("rider_id", forecast.alias("predicted_spend"))


def _with_pace(known: DataFrame) -> DataFrame:
    """Adds logarithms, and that of a quarter's spending at the rider's pace over the last year."""
    spans = F.greatest(F.least(F.col("days_since_first"), F.lit(365.0)), F.lit(float(QUARTER_DAYS)))
    pace = F.greatest(F.col("spend_365d"), F.lit(0.0)) * F.lit(float(QUARTER_DAYS)) / spans
    logs = {f"log_spend_{d}d": F.log1p(F.greatest(F.col(f"spend_{d}d"), F.lit(0.0))) for d in (30, QUARTER_DAYS, 365)}
    return known.withColumns({**logs, "log_pace": F.log1p(pace)})
