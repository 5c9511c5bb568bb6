"""Late rows: months restated after their close, facts refreshed by their changes, stale spells."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ridelake.functions import exact_sum, month_start_utc
from ridelake.jobs import analytics, learning
from ridelake.jobs.common import fresh_store, models
from ridelake.plans import monitoring, pipeline
from ridelake.plans.models import FACT_COLUMNS, ModelGraph

UTC = dt.timezone.utc


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_restated_months_equal_a_build_at_each_close(spark, odd):
    graph = models(spark, odd)
    found = analytics.revenue_restatement_month(spark, odd).cache()
    for month in (3, 9):
        close = dt.datetime(2025, month + 1, 1, 1, tzinfo=UTC)
        start = dt.date(2025, month, 1)
        for facts, kind in ((ModelGraph(graph.raw.before(close)).facts_trips, "reported"), (graph.facts_trips, "latest")):
            expected = (facts.where((F.col("status") == "completed") & (month_start_utc("requested_at") == F.lit(start)))
                        .groupBy("city_id").agg(F.count(F.lit(1)).alias("trips"),
                                                F.coalesce(exact_sum("net_revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue")))
            got = found.where((F.col("month_start") == F.lit(start)) & (F.col(f"{kind}_trips") > 0)).select(
                "city_id", F.col(f"{kind}_trips").alias("trips"), F.col(f"{kind}_revenue").alias("revenue"))
            assert _bag(got) == _bag(expected)
    assert found.where("restatement != 0").count() > 0


def test_refreshed_fact_equals_a_new_one(spark, odd):
    """Only changed rows come back, a further refresh has none, and the merge gives the new fact."""
    raw, store = models(spark, odd).raw, fresh_store(spark, "t")
    first, last = dt.datetime(2025, 7, 1, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, 1, tzinfo=UTC)
    old = ModelGraph(raw.before(first)).facts_trips
    store.upsert("facts_trips", old, "trip_id", 1000, 1)
    changes = pipeline.refresh_facts(raw, store, first, last)
    new = models(spark, odd).facts_trips
    assert _bag(store.read("facts_trips").select(*FACT_COLUMNS)) == _bag(new)
    assert _bag(changes.select(*FACT_COLUMNS)) == _bag(new.subtract(old))
    kinds = {r.change_type: r for r in changes.groupBy("change_type").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.size("changed_columns")).alias("least")).collect()}
    assert kinds["added"].n == new.count() - old.count() and kinds["added"].least == 0
    assert kinds["changed"].n > 0 and kinds["changed"].least > 0
    assert pipeline.refresh_facts(raw, store, first, last + dt.timedelta(days=1)).isEmpty()


def _spells(loads: list[tuple[int, int | None]], limit: int) -> list[tuple]:
    """Breaches found by going through the loads one at a time; times are minutes."""
    found, newest, since, oldest = [], None, None, None
    times = sorted({at for at, _ in loads})
    for i, at in enumerate(times):
        if i and newest is not None:  # the age just before this load
            if since is None and at - newest > limit:
                since, oldest = newest + limit, 0
            if since is not None:
                oldest = max(oldest or 0, at - newest)
        values = [u for t, u in loads if t == at and u is not None]
        newest = max([*values, *([] if newest is None else [newest])], default=None)
        stale = newest is None or at - newest > limit
        if since is None and stale:
            since = at
        if since is not None and newest is not None and stale:
            oldest = max(oldest or 0, at - newest)
        if since is not None and not stale:
            found.append((since, at, oldest))
            since = oldest = None
    return [*found, (since, None, oldest)] if since is not None else found


def test_stale_spells_equal_a_walk_through_the_loads(spark):
    start, draw = dt.datetime(2026, 1, 1, tzinfo=UTC), random.Random(6)
    for _ in range(6):
        loads = [(0, None if draw.random() < 0.5 else -draw.randrange(200))]
        for _ in range(draw.randrange(40)):  # made-up loads, some with nothing new or no time at all
            at = loads[-1][0] + draw.choice([0, 30, 60, 60, 120, 200])
            loads.append((at, draw.choice([None, at - draw.choice([0, 20, 120, 121, 400]), loads[0][1]])))
        rows = [tuple(None if m is None else start + dt.timedelta(minutes=m) for m in load) for load in loads]
        found = monitoring.freshness_breaches(spark.createDataFrame(rows, "_loaded_at timestamp, updated_at timestamp"))

        def minutes(t):
            return None if t is None else int((t.replace(tzinfo=UTC) - start).total_seconds()) // 60

        got = sorted((minutes(r.breach_start), minutes(r.breach_end), r.max_age_seconds and r.max_age_seconds // 60)
                     for r in found.collect())
        assert got == sorted(_spells(loads, 120)), loads


def test_spend_forecast_beats_the_mean(spark, sf01):
    graph = models(spark, sf01)
    forecast = {r.rider_id: r.predicted_spend for r in learning.rider_spend_forecast(spark, sf01).collect()}
    rides = graph.stg_trips.where("status = 'completed' AND requested_at IS NOT NULL")
    cut, end = (F.lit(dt.datetime(y, m, 1, tzinfo=UTC)) for y, m in ((2025, 10), (2026, 1)))
    spent = {r.rider_id: float(r.s or 0) for r in rides.where((F.col("requested_at") >= cut) & (F.col("requested_at") < end))
             .groupBy("rider_id").agg(F.sum("actual_fare").alias("s")).collect()}
    known = rides.where(F.col("requested_at") < cut).join(graph.stg_riders, "rider_id", "left_semi")
    assert set(forecast) == {r.rider_id for r in known.select("rider_id").distinct().collect()}
    actual = {rider: spent.get(rider, 0.0) for rider in forecast}
    mean = sum(actual.values()) / len(actual)
    error = sum(abs(actual[r] - p) for r, p in forecast.items())
    assert error <= 0.7 * sum(abs(a - mean) for a in actual.values())
