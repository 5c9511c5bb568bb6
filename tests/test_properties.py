"""Plan shape and laws: no Python UDFs or cartesian products; staging laws; history intervals."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.jobs import analytics, history, layers
from ridelake.jobs.common import models
from ridelake.operators.staging import stage
from ridelake.schemas import STAGE_SPECS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "facts_trips", "dim_drivers", "dim_riders", "dim_cities", "top_drivers_by_revenue",
    "fraud_detection_insights", "int_trips_enriched", "int_driver_metrics",
])
def test_model_plans_stay_in_the_jvm(spark, sf001, name):
    graph = models(spark, sf001)
    if hasattr(graph, name):
        df = getattr(graph, name)
    else:
        df = getattr(layers, name)(spark, sf001)
    plan = _plan(df)
    assert not any(op in plan for op in FORBIDDEN), plan


@pytest.mark.parametrize("name", [
    "city_daily_kpis", "driver_status_at_request", "driver_online_sessions", "payment_retry_recovery",
    "trip_duration_percentiles_city", "city_rolling_7day_revenue", "driver_utilization",
])
def test_report_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(analytics, name)(spark, sf001))
    assert not any(op in plan for op in FORBIDDEN), plan


def test_staging_ignores_row_order_and_is_idempotent(spark, odd):
    graph = models(spark, odd)
    for entity in ("trips", "payments", "drivers", "riders", "cities", "driver_status_events"):
        spec = STAGE_SPECS[entity]
        raw = graph.raw[spec.raw_name]
        once = stage(raw, spec)
        shuffled = raw.withColumn("_r", F.rand(7)).repartition(5).orderBy("_r").drop("_r")
        assert sorted(map(repr, stage(shuffled, spec).collect())) == sorted(map(repr, once.collect()))
        again = stage(once.withColumn("_loaded_at", F.current_timestamp()), spec)
        assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))


def test_fact_has_one_row_per_staged_trip(spark, odd):
    graph = models(spark, odd)
    facts = graph.facts_trips
    assert facts.count() == graph.stg_trips.count() == facts.select("trip_id").distinct().count()


def test_history_intervals_tile_without_gaps(spark, odd):
    versions = history.drivers_snapshot(spark, odd)
    w = Window.partitionBy("driver_id").orderBy("valid_from")
    checked = versions.withColumn("_next", F.lead("valid_from").over(w))
    assert checked.where(F.col("valid_from") >= F.col("valid_to")).count() == 0
    assert checked.where(F.col("_next").isNotNull() & (F.col("_next") != F.col("valid_to"))).count() == 0
    open_rows = versions.where(F.year("valid_to") == 9999).groupBy("driver_id").count()
    assert open_rows.where("count != 1").count() == 0
    assert open_rows.count() == versions.select("driver_id").distinct().count()
