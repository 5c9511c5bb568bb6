"""The incremental status-event model against a literal run-by-run simulation."""

import datetime as dt

import pandas as pd

from ridelake.jobs.common import fresh_store
from ridelake.plans import incremental as inc
from ridelake.plans.runs import due_run

UTC = dt.timezone.utc
DAY = pd.Timedelta(days=1)


def _stage(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows[rows.event_id.notna() & (rows.event_id >= 0)]
    ordered = rows.sort_values(["event_id", "event_timestamp", "driver_id", "status"],
                               na_position="first", kind="mergesort")
    return ordered.drop_duplicates("event_id", keep="first")


def simulate_daily_runs(raw: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    """Every daily 01:00 run, one after another, exactly as the schedule executes them."""
    loaded = raw["_loaded_at"]
    def next_run(ts):
        base = (ts - pd.Timedelta(hours=1)).floor("D")
        return base + DAY + pd.Timedelta(hours=1)
    first, last = next_run(loaded.min()), next_run(loaded.max())
    target = None
    watermarks = {}
    run = first
    while run <= last:
        seen = raw[raw["_loaded_at"] < run]
        if target is None or target.empty:
            watermarks[run] = None
            target = _stage(seen)
        else:
            w = target.event_timestamp.max()
            watermarks[run] = w
            if pd.isna(w):
                run += DAY
                continue
            batch = _stage(seen[seen.event_timestamp > w])
            target = pd.concat([target[~target.event_id.isin(batch.event_id)], batch])
        run += DAY
    cols = ["event_id", "driver_id", "status", "event_timestamp"]
    return target[cols], watermarks


def _rows(df):
    out = []
    for r in df.itertuples(index=False):
        ts = None if pd.isna(r.event_timestamp) else pd.Timestamp(r.event_timestamp).tz_convert(None) \
            if pd.Timestamp(r.event_timestamp).tzinfo else pd.Timestamp(r.event_timestamp)
        drv = None if pd.isna(r.driver_id) else int(r.driver_id)
        status = None if pd.isna(r.status) else r.status
        out.append((int(r.event_id), drv, status, ts))
    return sorted(out, key=repr)


def _spark_rows(df):
    return sorted(((r.event_id, r.driver_id, r.status,
                    None if r.event_timestamp is None else pd.Timestamp(r.event_timestamp))
                   for r in df.collect()), key=repr)


def _events(spark, rows):
    # Made-up events for the test: (event_id, driver_id, status, event time, load time).
    return spark.createDataFrame(rows, "event_id long, driver_id long, status string, "
                                       "event_timestamp timestamp, _loaded_at timestamp")


def t(h, m=0, day=1):
    return dt.datetime(2026, 1, day, h, m, tzinfo=UTC)


# Two loads on each of three days, at 10:00 and 15:00; with a late, an equal and a resent time.
LOADS = [
    (1, 7, "online", t(9), t(10)), (1, 7, "offline", t(9, 5), t(10)), (2, 7, "online", t(14), t(15)),
    (3, 7, "online", t(9, day=2), t(10, day=2)), (4, 7, "online", t(13), t(15, day=2)),
    (5, 7, "online", t(14), t(15, day=2)), (2, 7, "offline", t(14, day=2), t(15, day=2)),
    (6, 7, "online", None, t(10, day=3)), (7, 7, "online", t(15, day=3), t(15, day=3)),
]


def test_a_job_started_after_every_load_gives_what_one_daily_start_gives(spark):
    """Each start does the last run that is due, however often it was done before."""
    stores = {often: fresh_store(spark, "t") for often in (True, False)}
    for day in (1, 2, 3, 4):
        for hour in (2, 10, 15):
            landed = [r for r in LOADS if r[4] < t(hour, 1, day)]
            if landed and (hour == 2 or day == 1):
                inc.update_status_events(stores[False], _events(spark, landed), due_run(t(hour, 1, day)))
            if landed:
                inc.update_status_events(stores[True], _events(spark, landed), due_run(t(hour, 1, day)))
    expected, watermarks = simulate_daily_runs(pd.DataFrame(LOADS, columns=[
        "event_id", "driver_id", "status", "event_timestamp", "_loaded_at"]))
    for store in stores.values():
        assert _spark_rows(store.read(inc.TARGET)) == _rows(expected)
    report = inc.late_event_report(_events(spark, LOADS), stores[True].read(inc.RUNS)).orderBy("run_at").collect()
    assert [(r.run_at.day, r.new_rows, r.late_rows, r.null_time_rows) for r in report[-2:]] == [(3, 4, 2, 0), (4, 2, 0, 1)]
    assert report[-1].watermark == watermarks[pd.Timestamp(t(1, day=4))].tz_convert(None)


def test_a_run_rewrites_only_the_key_ranges_it_touches(spark, monkeypatch):
    monkeypatch.setattr(inc, "EVENT_SPAN", 100)
    store = fresh_store(spark, "t")
    first = [(i, 1, "online", t(9) + dt.timedelta(seconds=i), t(10)) for i in range(1000)]
    more = [(i, 1, "offline", t(9, day=2) + dt.timedelta(seconds=i), t(10, day=2)) for i in (5, 990, 1001)]
    inc.update_status_events(store, _events(spark, first), t(1, day=2))
    before = set(store.read(inc.TARGET).inputFiles())
    target = inc.update_status_events(store, _events(spark, first + more), t(1, day=3))
    after = set(target.inputFiles())
    assert len(before) == 10 and len(after) == 11 and len(before & after) == 8
    assert target.columns == ["event_id", "driver_id", "status", "event_timestamp"]
    expected = {r[0]: r[2] for r in first + more}
    assert {r.event_id: r.status for r in target.collect()} == expected
    assert store.superseded(inc.TARGET) == []


def test_a_first_run_without_events(spark):
    store = fresh_store(spark, "t")
    assert inc.update_status_events(store, _events(spark, LOADS), t(1)).isEmpty()
    assert inc.update_status_events(store, _events(spark, LOADS), t(1, day=2)).count() == 2


def test_rerun_replaces_then_settles(spark):
    """A rerun on unchanged rows can replace a row once; a further rerun changes nothing."""
    rows = _events(spark, [(1, 7, "online", t(10), t(12)), (1, 7, "offline", t(12), t(12)),
                           (2, 7, "online", t(11), t(12))])
    first = inc.incremental_run(None, rows)
    assert sorted((r.event_id, r.event_timestamp.hour) for r in first.collect()) == [(1, 10), (2, 11)]
    second = inc.incremental_run(first, rows)
    assert sorted((r.event_id, r.event_timestamp.hour) for r in second.collect()) == [(1, 12), (2, 11)]
    third = inc.incremental_run(second, rows)
    assert sorted(third.collect()) == sorted(second.collect())
