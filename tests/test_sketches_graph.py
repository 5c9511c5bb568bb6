"""Approximate reports within their bounds, and components against union-find."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.graph import connected_components
from ridelake.jobs import sketches as jobs
from ridelake.jobs.common import models


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_riders_exact_for_small_groups(spark, root):
    trips = models(spark, root).stg_trips
    from ridelake.functions import utc_date
    exact = {(r.city_id, r.d): r.n for r in trips.where(
        (F.col("status") == "completed") & F.col("rider_id").isNotNull()
        & F.col("requested_at").isNotNull()).groupBy("city_id", utc_date("requested_at").alias("d"))
        .agg(F.count_distinct("rider_id").alias("n")).collect()}
    got = {(r.city_id, r.trip_date): r.approx_riders
           for r in jobs.approx_distinct_riders_city_day(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_distinct_vehicles_within_bound(spark, root):
    trips = models(spark, root).stg_trips
    from ridelake.functions import month_start_utc
    exact = {r.m: (r.t, r.n) for r in trips.where(
        F.col("vehicle_id").isNotNull() & F.col("requested_at").isNotNull())
        .groupBy(month_start_utc("requested_at").alias("m"))
        .agg(F.count(F.lit(1)).alias("t"), F.count_distinct("vehicle_id").alias("n")).collect()}
    got = {r.month_start: (r.trips, r.approx_vehicles)
           for r in jobs.approx_distinct_vehicles_month(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (t, n) in exact.items():
        assert got[k][0] == t and abs(got[k][1] - n) <= 0.05 * n


def test_fare_quantiles_rank_error(spark, root):
    trips = models(spark, root).stg_trips.where(
        (F.col("status") == "completed") & F.col("actual_fare").isNotNull())
    fares = collections.defaultdict(list)
    for r in trips.select("city_id", F.col("actual_fare").cast("double").alias("f")).collect():
        fares[r.city_id].append(r.f)
    out = jobs.approx_fare_quantiles_city(spark, root).collect()
    assert {r.city_id for r in out} == set(fares)
    for r in out:
        values = fares[r.city_id]
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_heavy_hitters_bounds(spark, root):
    events = models(spark, root).raw.events.where(F.col("driver_id").isNotNull())
    counts = {r.driver_id: r["count"] for r in events.groupBy("driver_id").count().collect()}
    n = sum(counts.values())
    got = {r.driver_id: r.approx_events for r in jobs.approx_heavy_hitter_drivers_events(spark, root).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, est in got.items():
        assert counts[d] - 0.005 * n <= est <= counts[d]


def _union_find_components(edges):
    parent = {}
    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r, d in edges:
        parent[find(("rider", r))] = find(("driver", d))
    groups = collections.defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    return groups


def test_collusion_rings_match_union_find(spark, root):
    trips = models(spark, root).stg_trips.where(
        (F.col("status") == "completed") & F.col("rider_id").isNotNull() & F.col("driver_id").isNotNull())
    edges = [(r.rider_id, r.driver_id) for r in trips.groupBy("rider_id", "driver_id").count()
             .where("count >= 3").collect()]
    expected = {}
    for nodes in _union_find_components(edges).values():
        if len(nodes) < 3:
            continue
        comp = min(i for t, i in nodes if t == "driver")
        n_edges = sum(1 for r, d in edges if ("driver", d) in nodes)
        for t, i in nodes:
            expected[(t, i)] = (comp, len(nodes), n_edges)
    got = {(r.node_type, r.node_id): (r.component_id, r.component_size, r.edges)
           for r in jobs.collusion_rings(spark, root).collect()}
    assert got == expected


def test_components_of_a_long_chain_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 1300)]
    odd = [(1, 2), (2, 1), (1, 2), (7, 7), (None, 3), (5, None), (1300, 1300)]
    edges = spark.createDataFrame(chain + odd, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 1301)} | {1: 1, 2: 1}
    assert connected_components(edges.limit(0), "a", "b").count() == 0
