"""The gated build and the table store's atomic writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.jobs.common import fresh_store
from ridelake.plans import pipeline
from ridelake.schemas import LAYERS
from ridelake.sources.raw import RawTables

RUN = dt.datetime(2026, 6, 1, 1, tzinfo=dt.timezone.utc)


def _report(df):
    return {r.layer: (r.built, r.checks_failed) for r in df.collect()}


def test_stop_and_report_modes(spark, sf001):
    raw = RawTables(spark, sf001)
    stopped = _report(pipeline.gated_build(spark, raw, fresh_store(spark, "t"), RUN, "stop"))
    assert stopped["staging"][0] is True and stopped["staging"][1] > 0
    assert stopped["intermediate"] == (False, None)
    assert stopped["marts"] == (False, None)
    full = _report(pipeline.gated_build(spark, raw, fresh_store(spark, "t"), RUN, "report"))
    assert all(built for built, _ in full.values())
    assert full["marts"][1] == 0


def _tables(store):
    return {n: sorted(map(repr, store.read(n).collect())) for layer in LAYERS.values() for n in layer}


def test_restart_writes_only_what_is_missing(spark, sf001, monkeypatch):
    raw = RawTables(spark, sf001)
    clean, store = fresh_store(spark, "t"), fresh_store(spark, "t")
    pipeline.daily_build(spark, raw, clean, RUN, "report")
    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline.m, "dim_riders", lambda metrics: metrics.withColumn("x", F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception):
            pipeline.daily_build(spark, raw, store, RUN, "report")
    versions = {n: store.path(n, store.current_version(n)) for n in pipeline.STAGING + ["facts_trips"]}
    pipeline.daily_build(spark, raw, store, RUN, "report")
    assert versions == {n: store.path(n, store.current_version(n)) for n in versions}
    assert _tables(store) == _tables(clean)


def test_a_later_run_goes_on_and_a_further_one_changes_no_count(spark, sf001):
    raw, store = RawTables(spark, sf001), fresh_store(spark, "t")
    sizes = []
    for run_at in (dt.datetime(2025, 7, 1, 1, tzinfo=dt.timezone.utc), RUN, RUN + dt.timedelta(days=1)):
        pipeline.daily_build(spark, raw, store, run_at, "report")
        sizes.append({(r.layer, r.table_name): r.rows for r in pipeline.table_sizes(store).collect()})
    assert len(sizes[0]) == 16 and sizes[0] != sizes[1] == sizes[2]


def test_failed_write_leaves_previous_version(spark):
    store = fresh_store(spark, "t")
    store.replace("t", spark.range(5))
    boom = spark.range(100).withColumn(
        "x", F.when(F.col("id") == 97, F.raise_error(F.lit("crash mid-write"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.replace("t", boom)
    assert store.read("t").count() == 5
    store.replace("t", spark.range(7))
    assert store.read("t").count() == 7
