"""Models meet their held-out quality bars."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelake.jobs import learning as jobs
from ridelake.jobs.common import models
from ridelake.jobs.history import drivers_snapshot
from ridelake.plans import learning
from ridelake.plans.learning import SPLIT_AT


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_model_halves_city_mean_error(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    trips = models(spark, root).int_trips.where(
        (F.col("status") == "completed") & F.col("actual_fare").isNotNull()
        & F.col("requested_at").isNotNull() & F.col("trip_duration_minutes").isNotNull())
    train = trips.where(F.col("requested_at") < F.lit(SPLIT_AT))
    test = trips.where(F.col("requested_at") >= F.lit(SPLIT_AT))
    overall = train.agg(F.avg(F.col("actual_fare").cast("double"))).first()[0]
    city_mean = train.groupBy("city_id").agg(F.avg(F.col("actual_fare").cast("double")).alias("m"))
    baseline = (test.join(city_mean, test["city_id"].eqNullSafe(city_mean["city_id"]), "left")
                .agg(F.avg(F.abs(F.col("actual_fare").cast("double")
                                 - F.coalesce("m", F.lit(overall))))).first()[0])
    pred = jobs.fare_prediction_model(spark, root)
    joined = test.join(pred, "trip_id")
    assert joined.count() == test.count() == pred.count()
    mae = joined.agg(F.avg(F.abs(F.col("actual_fare").cast("double") - F.col("predicted_fare")))).first()[0]
    assert mae <= 0.5 * baseline, (mae, baseline)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cancellation_model_auc(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    trips = models(spark, root).stg_trips.where(
        F.col("status").isin("completed", "cancelled", "no_show") & F.col("requested_at").isNotNull()
        & (F.col("requested_at") >= F.lit(SPLIT_AT)))
    scored = jobs.cancellation_propensity_model(spark, root)
    assert scored.count() == trips.count()
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    data = trips.select("trip_id", F.when(F.col("status") != "completed", 1.0).otherwise(0.0)
                        .alias("label")).join(scored, "trip_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(data)
    assert auc >= 0.62, auc


def test_demand_forecast_beats_flat_mean_on_last_week(spark, sf01):
    """Forecast the last week from the weeks before it; the seasonal profile must win."""
    from ridelake.functions.expressions import hour_start_utc
    from ridelake.plans.scoring import demand_forecast_city_hour
    trips = models(spark, sf01).stg_trips.where(F.col("requested_at").isNotNull())
    last = trips.agg(F.max("requested_at")).first()[0]
    import datetime as dt
    cut = (last - dt.timedelta(days=7)).replace(tzinfo=dt.timezone.utc)
    history = trips.where(F.col("requested_at") < F.lit(cut))
    forecast = demand_forecast_city_hour(history)
    actual = (trips.where(F.col("requested_at") >= F.lit(cut))
              .groupBy("city_id", hour_start_utc("requested_at").alias("window_start")).count())
    flat = (history.groupBy("city_id", hour_start_utc("requested_at").alias("h")).count()
            .groupBy("city_id").agg(F.avg("count").alias("flat")))
    joined = (forecast.join(actual, ["city_id", "window_start"], "left")
              .join(flat, "city_id", "left")
              .fillna({"count": 0, "flat": 0.0}))
    err = joined.agg(F.avg(F.abs(F.col("predicted_requests") - F.col("count"))).alias("m"),
                     F.avg(F.abs(F.col("flat") - F.col("count"))).alias("f")).first()
    assert forecast.count() == 168 * forecast.select("city_id").distinct().count()
    assert err.m < err.f, err


def test_segments_churn_and_anomalies_cover_their_rows(spark, sf01):
    graph = models(spark, sf01)
    segments = jobs.rider_segmentation_clusters(spark, sf01)
    assert segments.count() == graph.dim_riders.where("rider_total_trips > 0").count()
    assert segments.select("segment").distinct().count() == 5
    churn = jobs.driver_churn_prediction(spark, sf01)
    assert churn.where((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0
    assert churn.count() > 0
    scores = jobs.payment_anomaly_scores(spark, sf01)
    assert scores.count() == graph.stg_payments.count()
    assert scores.where(F.col("anomaly_score") < 0).count() == 0
    # The most anomalous payments include fees above their amount, a known defect.
    top = scores.orderBy(F.col("anomaly_score").desc()).limit(50).join(graph.stg_payments, "payment_id")
    assert top.where(F.col("fee") > F.col("amount")).count() > 0


def test_churn_without_history_or_trips(spark, sf001):
    graph = models(spark, sf001)
    history = drivers_snapshot(spark, sf001)
    parts = graph.stg_trips, graph.stg_driver_status_events, graph.stg_drivers
    for scored in (learning.driver_churn_prediction(history.limit(0), *parts),
                   learning.driver_churn_prediction(history, parts[0].limit(0), *parts[1:])):
        assert scored.columns[:2] == ["driver_id", "churn_risk"] and scored.isEmpty()


def test_a_rider_numbered_minus_one_is_not_the_missing_rider(spark, sf001):
    trips = models(spark, sf001).stg_trips.where("rider_id IS NOT NULL AND status = 'completed'")
    mixed = trips.withColumn("rider_id", F.when(F.col("trip_id") % 2 == 0, F.lit(-1)).cast("long"))
    alone = mixed.where("rider_id = -1")
    prior = [{r.trip_id: r.log_prior_trips for r in learning.cancellation_features(t).collect()} for t in (mixed, alone)]
    assert prior[1] and all(prior[0][trip] == value for trip, value in prior[1].items())
