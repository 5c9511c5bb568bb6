"""Tables that last from run to run: only what is new is read and written."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.jobs import streams
from ridelake.jobs import pipeline as builds
from ridelake.jobs.common import WAREHOUSE_SETTING, fresh_store, warehouse
from ridelake.plans import history
from ridelake.plans.runs import due_run
from ridelake.schemas import RAW_TABLES
from ridelake.sources.raw import RawTables
from tests.test_history import _spark_key, simulate_snapshot_runs

DAY = dt.timedelta(days=1)
CUT = pd.Timestamp("2025-10-05 01:00", tz="UTC")


class Landing:
    """A landing folder whose raw tables can be landed up to a load time, or purged before it."""

    def __init__(self, source: str, folder: str):
        self.source, self.folder = source, folder

    def land(self, name: str, keep) -> pd.DataFrame:
        table = pq.read_table(f"{self.source}/{name}.parquet")
        rows = table.to_pandas()
        rows = rows[keep(rows["_loaded_at"])]
        pq.write_table(table.from_pandas(rows, schema=table.schema, preserve_index=False),
                       f"{self.folder}/{name}.parquet")
        return rows


@pytest.fixture
def landing(sf001, tmp_path):
    return Landing(sf001, str(tmp_path))


def _files(folder: str) -> dict:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, files in os.walk(folder) for f in files}


def test_append_leaves_stored_files_alone(spark):
    store = fresh_store(spark, "t")
    store.append("t", spark.range(5))
    before = _files(store.folder("t"))
    store.append("t", spark.range(5, 8))
    after = _files(store.folder("t"))
    assert before.items() <= after.items()
    assert sorted(r.id for r in store.read("t").collect()) == list(range(8))
    assert store.superseded("t") == []


def test_failed_append_stays_invisible(spark):
    store = fresh_store(spark, "t")
    store.append("t", spark.range(5))
    boom = spark.range(100).select(
        F.when(F.col("id") == 97, F.raise_error(F.lit("crash mid-write"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.append("t", boom)
    assert store.read("t").count() == 5
    store.append("t", spark.range(2))
    assert store.read("t").count() == 7
    assert len(store.superseded("t")) == 1
    store.replace("t", store.read("t"))
    assert store.read("t").count() == 7
    assert len(store.superseded("t")) == 3


def test_driver_history_outlives_its_source(spark, landing):
    """Daily runs, with the rows of all earlier days no longer landed, give the history of all rows."""
    store = fresh_store(spark, "t")
    rows = landing.land("drivers_raw", lambda loaded: loaded == loaded)
    first = due_run(rows["_loaded_at"].min().to_pydatetime()) + DAY
    days = [first + n * DAY for n in range(25)]
    for run_at in days:
        landing.land("drivers_raw", lambda loaded: (loaded < run_at) & (loaded >= run_at - (DAY if run_at > first else 9999 * DAY)))
        spark.catalog.refreshByPath(landing.folder)
        history.update_driver_history(store, RawTables(spark, landing.folder).drivers, run_at)
    got = sorted(map(_spark_key, store.read(history.TABLE).collect()), key=repr)
    assert got == simulate_snapshot_runs(rows[rows["_loaded_at"] < days[-1]])
    version = store.current_version(history.TABLE)
    history.update_driver_history(store, RawTables(spark, landing.folder).drivers, days[-2])
    assert store.current_version(history.TABLE) == version


def test_daily_builds_go_on_from_the_warehouse(spark, landing):
    for name in RAW_TABLES:
        landing.land(name, lambda loaded: loaded < CUT)
    builds.daily_build(spark, landing.folder, "report", CUT.to_pydatetime())
    target = warehouse(spark, landing.folder).read("stg_driver_status_events")
    newest, ids = target.agg(F.max("event_timestamp")).first()[0], {r.event_id for r in target.collect()}
    for name in RAW_TABLES:  # the events of the first build are no longer landed
        landing.land(name, lambda loaded: (loaded >= CUT) | (name != "driver_status_events_raw"))
    spark.catalog.refreshByPath(landing.folder)
    builds.daily_build(spark, landing.folder, "report")
    later = warehouse(spark, landing.folder).read("stg_driver_status_events")
    assert ids < {r.event_id for r in later.collect()}
    assert later.where(F.col("event_timestamp") > F.lit(newest)).count() > 0


def test_stream_job_called_twice_resumes(spark, sf001, landing):
    landing.land("driver_status_events_raw", lambda loaded: loaded == loaded)
    for name in RAW_TABLES:
        landing.land(name, lambda loaded: loaded == loaded)
    first = streams.raw_append_stream_landing(spark, landing.folder).collect()
    again = streams.raw_append_stream_landing(spark, landing.folder).collect()
    assert first == again
    assert {r.table_name: r.rows_landed for r in again} == {
        name: pq.read_metadata(f"{sf001}/{name}.parquet").num_rows for name in RAW_TABLES}


def test_marts_lie_by_layer_in_the_named_warehouse(spark, sf001, tmp_path):
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    try:
        builds.daily_build(spark, sf001, "report")
    finally:
        spark.conf.unset(WAREHOUSE_SETTING)
    assert sorted(os.listdir(tmp_path / "marts")) == ["dim_cities", "dim_drivers", "dim_riders", "facts_trips"]
    assert (tmp_path / "staging" / "stg_trips").is_dir()


def test_a_key_range_is_written_by_several_tasks(spark):
    store, setting = fresh_store(spark, "t"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        for version in (1, 2):
            store.upsert("t", spark.range(1600).withColumn("v", F.lit(version)), "id", 1600, version)
            assert store.read("t").groupBy("v").count().collect() == [(version, 1600)]
            files = store.read("t").select(F.input_file_name()).distinct().count()
            assert 1 < files <= 16
    finally:
        spark.conf.set(setting, "true")
