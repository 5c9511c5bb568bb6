"""Alerts for unpaid trips equal a plain reading of the landed rows, also after a restart."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridelake.jobs.common import fresh_store
from ridelake.schemas import RAW_SCHEMAS
from ridelake.streaming import alerts
from ridelake.streaming.alerts import unpaid_trip_alert_stream
from tests.conftest import assert_matches_reference

DAY = pd.Timedelta(days=1)


def expected_alerts(trips: pd.DataFrame, payments: pd.DataFrame) -> set:
    """Trips judged one by one, from all rows."""
    horizon = min(trips["_loaded_at"].max(), payments["_loaded_at"].max())
    payments = payments[(payments.payment_id >= 0) & (payments.trip_id >= 0)]
    by_trip = dict(list(payments.groupby("trip_id")))
    landed = trips[(trips.trip_id >= 0) & (trips.status == "completed")].groupby("trip_id")["_loaded_at"].min()
    alerted = set()
    for trip, at in landed.items():
        known = by_trip.get(trip, payments.head(0))
        known = known[known["_loaded_at"] <= at + DAY]
        if at + DAY < horizon and not (known.payment_status == "success").any():
            alerted.add((int(trip), at.to_pydatetime(), known[known.payment_status == "failed"].payment_id.nunique()))
    return alerted


def _alerts(df) -> list:
    return [(r.trip_id, r.completed_landed_at.astimezone(dt.timezone.utc), r.failed_attempts) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_across_a_restart(spark, tmp_path, request, folder):
    source = request.getfixturevalue(folder)
    names = ["trips_raw", "payments_raw"]
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in names}
    frames = {name: table.to_pandas() for name, table in tables.items()}
    cut = frames["trips_raw"]["_loaded_at"].quantile(0.6)
    store, seen = fresh_store(spark, "t"), []
    for part in (0, 1):
        for name in names:
            rows = frames[name][(frames[name]["_loaded_at"] > cut) == bool(part)]
            pq.write_table(tables[name].from_pandas(rows, schema=tables[name].schema, preserve_index=False),
                           f"{tmp_path}/{name}-{part}.parquet")
        upto = [f[f["_loaded_at"] <= cut] if part == 0 else f for f in frames.values()]
        seen = _alerts(unpaid_trip_alert_stream(spark, str(tmp_path), store))
        assert len(seen) == len(set(seen))
        assert set(seen) == expected_alerts(*upto)
    assert seen


def _land(spark, folder, name, rows):
    schema = RAW_SCHEMAS[name]
    frame = spark.createDataFrame([[row.get(c) for c in schema.names] for row in rows], schema)
    frame.coalesce(1).write.parquet(f"{folder}/{name}-{rows[0]['_loaded_at']:%d%H%M}.parquet")


def test_deadline_and_rows_that_only_move_time(spark, tmp_path):
    """Made-up rows: trip 1 is paid at its deadline, 2 just after it, 3 before it landed, 4 never."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    _land(spark, tmp_path, "trips_raw", [
        {"trip_id": trip, "status": "completed", "_loaded_at": start} for trip in (1, 2, 3, 4)])
    paid = [(10, 1, start + day), (20, 2, start + day + second), (30, 3, start - day)]
    _land(spark, tmp_path, "payments_raw", [
        {"payment_id": p, "trip_id": t, "payment_status": "success", "_loaded_at": at} for p, t, at in paid])
    store = fresh_store(spark, "t")
    assert _alerts(unpaid_trip_alert_stream(spark, str(tmp_path), store)) == []  # no later trip has landed
    for name in ("trips_raw", "payments_raw"):  # rows without a key still show how far a table has landed
        _land(spark, tmp_path, name, [{"_loaded_at": start + 2 * day}])
    alerted = _alerts(unpaid_trip_alert_stream(spark, str(tmp_path), store))
    assert sorted(alerted) == [(2, start, 0), (4, start, 0)]


def test_alert_comes_with_the_call_that_passes_the_deadline(spark, tmp_path):
    """Made-up rows: the last call finds new payments only, one microsecond after the deadline."""
    start, day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    _land(spark, tmp_path, "trips_raw", [{"trip_id": 1, "status": "completed", "_loaded_at": start}])
    _land(spark, tmp_path, "trips_raw", [{"trip_id": 2, "status": "requested", "_loaded_at": start + 2 * day}])
    _land(spark, tmp_path, "payments_raw", [{"_loaded_at": start}] + [
        {"payment_id": p, "trip_id": 1, "payment_status": "failed", "_loaded_at": start + day} for p in (5, 5, 6)])
    store = fresh_store(spark, "t")
    assert _alerts(unpaid_trip_alert_stream(spark, str(tmp_path), store)) == []
    _land(spark, tmp_path, "payments_raw", [
        {"payment_id": 7, "trip_id": 1, "payment_status": "success",
         "_loaded_at": start + day + dt.timedelta(microseconds=1)}])
    for _ in range(2):
        assert _alerts(unpaid_trip_alert_stream(spark, str(tmp_path), store)) == [(1, start, 2)]


def test_batch_repeated_after_a_stop_appends_no_alert_twice(spark, monkeypatch, tmp_path):
    """Made-up rows; the first attempt stops before the alerts are written."""
    start, day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    _land(spark, tmp_path, "trips_raw", [{"trip_id": 1, "status": "completed", "_loaded_at": start},
                                         {"_loaded_at": start + 2 * day}])
    _land(spark, tmp_path, "payments_raw", [{"_loaded_at": start + 2 * day}])
    store = fresh_store(spark, "t")
    with monkeypatch.context() as stopped:
        stopped.setattr(alerts, "_overdue", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            unpaid_trip_alert_stream(spark, str(tmp_path), store)
    for _ in range(2):
        assert _alerts(unpaid_trip_alert_stream(spark, str(tmp_path), store)) == [(1, start, 0)]


def test_no_alerts_without_rows(spark, tmp_path):
    assert unpaid_trip_alert_stream(spark, str(tmp_path), fresh_store(spark, "t")).count() == 0


def test_alerts_equal_reference_sql(spark, odd):
    assert_matches_reference(unpaid_trip_alert_stream(spark, odd, fresh_store(spark, "t")), odd,
                             "unpaid_trip_alert_stream")
