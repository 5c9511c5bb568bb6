"""Streaming jobs end in the same state as their batch counterparts, across restarts."""

import os
import tempfile
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.jobs.common import fresh_store, models
from ridelake.plans.models import int_payments, stg_payments
from ridelake.schemas import RAW_SCHEMAS, RAW_TABLES
from ridelake.streaming import streams
from tests.test_incremental import _rows, _spark_rows, _stage


def _split_landing(root: str) -> tuple[str, dict]:
    """An empty landing folder plus, per raw table, its early and late halves by load time."""
    folder = tempfile.mkdtemp(prefix="landing-")
    halves = {}
    for name in RAW_TABLES:
        table = pq.read_table(f"{root}/{name}.parquet")
        df = table.to_pandas()
        cut = df["_loaded_at"].quantile(0.5)
        halves[name] = [table.from_pandas(part, schema=table.schema, preserve_index=False)
                        for part in (df[df["_loaded_at"] <= cut], df[df["_loaded_at"] > cut])]
    return folder, halves


def _land(folder: str, halves: dict, part: int) -> None:
    """Land the first half of each table as a file and the second as a folder of part files."""
    for name, parts in halves.items():
        path = f"{folder}/{name}-part{part}.parquet"
        if part:
            os.mkdir(path)
            path += "/part-00000.parquet"
        pq.write_table(parts[part], path)


def simulate_hourly_batches(raw: pd.DataFrame) -> pd.DataFrame:
    """The streaming model applied hour of landing by hour, one batch at a time."""
    target = None
    hours = raw["_loaded_at"].dt.floor("h")
    for hour in sorted(hours.unique()):
        batch = raw[hours == hour]
        if target is None or target.empty:
            target = _stage(batch)
            continue
        w = target.event_timestamp.max()
        if pd.isna(w):
            continue
        staged = _stage(batch[batch.event_timestamp > w])
        target = pd.concat([target[~target.event_id.isin(staged.event_id)], staged])
    return target[["event_id", "driver_id", "status", "event_timestamp"]]


def test_status_events_stream_equals_hourly_batches(spark, sf001):
    store = fresh_store(spark, "t")
    got = streams.status_events_stream(spark, sf001, store)
    raw = pd.read_parquet(f"{sf001}/driver_status_events_raw.parquet")
    assert _spark_rows(got) == _rows(simulate_hourly_batches(raw))


@pytest.fixture(scope="module")
def landing(sf01):
    return _split_landing(sf01)


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_streams_of_an_empty_landing_folder(spark, sf001, tmp_path):
    drivers = models(spark, sf001).stg_drivers
    assert streams.driver_online_now_stream(spark, str(tmp_path), fresh_store(spark, "t"), drivers).count() == 0
    landed = streams.raw_append_stream_landing(spark, str(tmp_path), fresh_store(spark, "t"), ["trips_raw"])
    assert [r.rows_landed for r in landed.collect()] == [0]


def test_restarted_streams_equal_batch(spark, sf01, landing):
    folder, halves = landing
    graph = models(spark, sf01)
    stores = {k: fresh_store(spark, "t") for k in ("demand", "rollup", "online", "dedup", "land")}
    for part in (0, 1):
        _land(folder, halves, part)
        demand = streams.city_hourly_demand_stream(spark, folder, stores["demand"])
        rollup = streams.trip_payment_rollup_stream(spark, folder, stores["rollup"])
        online = streams.driver_online_now_stream(spark, folder, stores["online"], graph.stg_drivers)
        dedup = streams.status_event_dedup_stream(spark, folder, stores["dedup"])
        landed = streams.raw_append_stream_landing(spark, folder, stores["land"], list(RAW_TABLES))

    trips = graph.raw.trips.where((F.col("trip_id") >= 0) & F.col("requested_at").isNotNull())
    from ridelake.functions.expressions import hour_start_utc
    expected_demand = (trips.groupBy("city_id", hour_start_utc("requested_at").alias("window_start"))
                       .agg(F.count_distinct("trip_id").alias("requests")))
    assert _bag(demand.select("city_id", "window_start", "requests")) == _bag(expected_demand)

    assert _bag(rollup.select(*int_payments(stg_payments(graph.raw.payments)).columns)) == \
        _bag(int_payments(stg_payments(graph.raw.payments)))

    ev = graph.raw.events.where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()
                                & F.col("status").isin("online", "offline"))
    from pyspark.sql import Window
    w = Window.partitionBy("driver_id").orderBy(F.col("event_timestamp").desc(),
                                                F.col("event_id").desc_nulls_last())
    last = ev.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    expected_online = (last.where("status = 'online'").join(graph.stg_drivers.select("driver_id", "city_id"),
                                                            "driver_id", "left")
                       .groupBy("city_id").agg(F.count(F.lit(1)).alias("online_drivers")))
    assert _bag(online) == _bag(expected_online)

    from ridelake.operators.staging import dedup_keep_first
    expected_first = dedup_keep_first(
        graph.raw.events.where("event_id >= 0"), "event_id",
        ["_loaded_at", "event_timestamp", "driver_id", "status"])
    assert _bag(dedup.select("event_id", "driver_id", "status", "event_timestamp", "_loaded_at")) == \
        _bag(expected_first.select("event_id", "driver_id", "status", "event_timestamp", "_loaded_at"))

    counts = {r.table_name: r.rows_landed for r in landed.collect()}
    for name in RAW_TABLES:
        assert counts[name] == graph.raw[name].count()


def test_status_events_stream_over_many_batches(spark, sf001):
    """Thirty landed files cut at hour boundaries, one per micro-batch."""
    table = pq.read_table(f"{sf001}/driver_status_events_raw.parquet")
    df = table.to_pandas()
    folder = tempfile.mkdtemp(prefix="landing-")
    hours = df["_loaded_at"].dt.floor("h")
    bounds = hours.quantile([i / 30 for i in range(31)]).dt.floor("h").tolist()
    bounds[-1] = hours.max() + pd.Timedelta(hours=1)
    for i in range(30):
        part = df[(hours >= bounds[i]) & (hours < bounds[i + 1])] if i else df[hours < bounds[1]]
        path = f"{folder}/driver_status_events_raw-{i:03d}.parquet"
        pq.write_table(table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    store = fresh_store(spark, "t")
    got = streams.status_events_stream(spark, folder, store, max_files=1)
    assert _spark_rows(got) == _rows(simulate_hourly_batches(df))


def test_payment_rollup_stopped_between_its_two_writes(spark, tmp_path, monkeypatch):
    """A payment that moves to another trip is counted once, though its batch had to run twice."""
    schema = RAW_SCHEMAS["payments_raw"]
    for part, (trip, hour) in enumerate([(100, 10), (200, 9)]):  # made-up payment, resent with an earlier time
        time = pd.Timestamp(2026, 1, 1, hour, tz="UTC").to_pydatetime()
        row = {"payment_id": 1, "trip_id": trip, "payment_status": "success", "amount": Decimal(5),
               "fee": Decimal(1), "created_at": time, "_loaded_at": time}
        frame = spark.createDataFrame([[row.get(c) for c in schema.names]], schema)
        frame.coalesce(1).write.parquet(f"{tmp_path}/later/payments_raw-{part}.parquet")
    store = fresh_store(spark, "t")
    landing = tmp_path / "landing"
    landing.mkdir()
    (tmp_path / "later/payments_raw-0.parquet").rename(landing / "payments_raw-0.parquet")
    streams.trip_payment_rollup_stream(spark, str(landing), store)
    (tmp_path / "later/payments_raw-1.parquet").rename(landing / "payments_raw-1.parquet")

    upsert = streams.TableStore.upsert

    def stop_after_the_totals(store, table, *rest):
        if table == "int_payments_stream_staged":
            raise RuntimeError("stopped")
        upsert(store, table, *rest)

    with monkeypatch.context() as stopped:
        stopped.setattr(streams.TableStore, "upsert", stop_after_the_totals)
        with pytest.raises(Exception):
            streams.trip_payment_rollup_stream(spark, str(landing), store)
    result = streams.trip_payment_rollup_stream(spark, str(landing), store)
    assert [(r.trip_id, r.net_revenue) for r in result.collect()] == [(200, Decimal(4))]
