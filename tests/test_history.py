"""Driver history: the one-pass daily derivation against run-by-run snapshot runs."""

import datetime as dt
import hashlib
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.plans import history
from ridelake.plans import models as m
from ridelake.schemas import LOADED_AT
from ridelake.sources.raw import read_raw

UTC = dt.timezone.utc
OPEN = pd.Timestamp("9999-12-31")


def simulate_snapshot_runs(raw: pd.DataFrame) -> list[tuple]:
    """Daily 01:00 snapshot runs one after another over the rows loaded before each."""
    raw = raw[raw.driver_id.notna() & (raw.driver_id >= 0)].copy()
    def text(ts):
        return None if pd.isna(ts) else ts.tz_convert(None).floor("s").strftime("%Y-%m-%d %H:%M:%S")
    raw["u"] = raw.updated_at.map(text)
    raw["c"] = raw.created_at.map(text)
    loaded = raw[LOADED_AT]
    def next_run(ts):
        return (ts - pd.Timedelta(hours=1)).floor("D") + pd.Timedelta(hours=25)
    run, last = next_run(loaded.min()), next_run(loaded.max())
    versions = {}  # driver -> list of [attrs..., valid_from_text, valid_to]
    sort_cols = ["city_id", "onboarding_date", "driver_status", "vehicle_id", "rating", "c"]
    while run <= last:
        seen = raw[(raw[LOADED_AT] < run) & raw.u.notna()]
        for driver, rows in seen.groupby("driver_id"):
            best = rows.sort_values("u", ascending=False, kind="mergesort")
            top = best[best.u == best.u.iloc[0]].sort_values(sort_cols, na_position="first",
                                                              kind="mergesort").iloc[0]
            hist = versions.setdefault(driver, [])
            if hist and hist[-1]["u"] >= top.u:
                continue
            if hist:
                hist[-1]["valid_to"] = pd.Timestamp(top.u)
            hist.append({"u": top.u, "status": top.driver_status, "vehicle": top.vehicle_id,
                         "valid_to": OPEN})
        run += pd.Timedelta(days=1)
    out = []
    for driver, hist in versions.items():
        for v in hist:
            scd = hashlib.md5(f"{int(driver)}|{v['u']}".encode()).hexdigest()
            out.append((int(driver), v["u"], v["status"], v["vehicle"], v["valid_to"], scd))
    return sorted(out, key=repr)


def _spark_key(r):
    return (r.driver_id, r.updated_at, r.driver_status, r.vehicle_id,
            pd.Timestamp(r.valid_to.replace(tzinfo=None)), r.scd_id)


def test_daily_history_equals_snapshot_runs(spark):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        raw = read_raw(spark, root, "drivers_raw")
        eph = m.ephemeral_drivers(raw, keep=(LOADED_AT,))
        got = sorted(map(_spark_key, history.daily_snapshot_history(eph, F.col(LOADED_AT)).collect()),
                     key=repr)
        expected = simulate_snapshot_runs(pd.read_parquet(f"{root}/drivers_raw.parquet"))
        assert got == expected, scale


def _drivers(spark, rows):
    # Made-up driver versions for the test: (driver_id, status, updated_at, loaded_at).
    data = [(d, 1, dt.date(2025, 1, 1), s, "V1", None, dt.datetime(2026, 1, 1, tzinfo=UTC), u, l)
            for d, s, u, l in rows]
    return spark.createDataFrame(data, "driver_id long, city_id long, onboarding_date date, "
                                       "driver_status string, vehicle_id string, rating decimal(38,9), "
                                       "created_at timestamp, updated_at timestamp, _loaded_at timestamp")


def ts(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2026, 1, day, h, m, s, us, tzinfo=UTC)


FIXTURE = [
    (1, "active", ts(8, 0, 0, 200000), ts(9)), (2, "active", ts(8), ts(9)),
    (1, "suspended", ts(8, 0, 0, 900000), ts(9, day=2)), (2, "inactive", ts(9), ts(9, day=2)),
    (1, "active", ts(10), ts(9, day=3)), (3, "active", ts(10), ts(9, day=3)),
    (1, "active", ts(10), ts(9, day=4)), (3, "active", ts(10), ts(9, day=4)),
]


def _check_fixture(rows):
    assert len(rows) == 5
    assert len([r for r in rows if r.valid_to.year == 9999]) == 3
    d2 = sorted((r.valid_from.hour, r.valid_to.year, r.driver_status) for r in rows if r.driver_id == 2)
    assert d2 == [(8, 2026, "active"), (9, 9999, "inactive")]
    d1 = sorted((r.updated_at, r.driver_status) for r in rows if r.driver_id == 1)
    assert d1 == [("2026-01-01 08:00:00", "active"), ("2026-01-01 10:00:00", "active")]


def test_history_fixture_one_pass(spark):
    """Same-second changes are ignored, equal attributes still version, vanished stay open."""
    eph = m.ephemeral_drivers(_drivers(spark, FIXTURE), keep=(LOADED_AT,))
    _check_fixture(history.daily_snapshot_history(eph, F.col(LOADED_AT)).collect())


def test_history_fixture_run_by_run(spark):
    """The single-run operator over four runs gives the same history; a rerun adds nothing."""
    eph = m.ephemeral_drivers(_drivers(spark, FIXTURE), keep=(LOADED_AT,))
    state = None
    for day in (2, 3, 4, 5):
        seen = eph.where(F.col(LOADED_AT) < F.lit(ts(1, day=day))).drop(LOADED_AT)
        state = spark.createDataFrame(history.snapshot_run(state, seen).collect(),
                                      history.snapshot_run(state, seen).schema)
    rows = state.collect()
    _check_fixture(rows)
    again = history.snapshot_run(state, eph.drop(LOADED_AT)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["drivers_snapshot", "trips_with_driver_version", "rider_driver_rating_drift", "dim_vehicles"])
def test_history_matches_reference(spark, name, scale):
    from ridelake.jobs import history as jobs
    from tests.conftest import assert_matches_reference

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_reference(getattr(jobs, name)(spark, root), root, name)
