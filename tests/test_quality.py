"""Check suites, business assertions, freshness and quarantine."""

import datetime as dt

import pytest

from ridelake.jobs import quality as jobs
from ridelake.operators import quality as q
from ridelake.schemas import STAGE_SPECS, declared_checks
from ridelake.sources.raw import RawTables


def test_declared_checks_count():
    checks = declared_checks()
    kinds = [c.check for c in checks]
    assert len(checks) == 60
    assert kinds.count("not_null") == 43
    assert kinds.count("unique") == 6
    assert kinds.count("accepted_values") == 6
    assert kinds.count("relationships") == 5


def test_raw_suite_equals_single_checks(spark, odd):
    """Each suite row equals the count of its single-check violations."""
    report = {(r.table_name, r.check_name, r.column_name): (r.failures, r.status)
              for r in jobs.raw_check_suite(spark, odd).collect()}
    assert len(report) == 60
    raw = RawTables(spark, odd)
    for c in declared_checks():
        table = STAGE_SPECS[c.entity].raw_name
        df = raw[table]
        if c.check == "not_null":
            expected = q.check_not_null(df, c.column).count()
        elif c.check == "unique":
            expected = q.check_unique(df, c.column).count()
        elif c.check == "accepted_values":
            expected = q.check_accepted_values(df, c.column, c.values).count()
        else:
            parent = raw[STAGE_SPECS[c.parent[0]].raw_name]
            expected = q.check_relationships(df, c.column, parent, c.parent[1]).count()
        failures, status = report[(table, c.check, c.column)]
        assert failures == expected, (table, c)
        assert status == ("pass" if expected == 0 else "fail")


def test_staging_suite_shape(spark, odd):
    rows = jobs.staging_check_suite(spark, odd).collect()
    assert len(rows) == 62
    by_key = {(r.table_name, r.check_name): r for r in rows}
    assert by_key[("stg_trips", "unique")].failures == 0
    assert by_key[("stg_trips", "completed_trip_duration")].column_name is None
    assert by_key[("stg_trips", "completed_trip_duration")].failures == \
        jobs.check_completed_trip_duration(spark, odd).count()
    assert by_key[("stg_trips", "completed_trip_has_payment")].failures == \
        jobs.check_completed_trip_has_payment(spark, odd).count()
    assert {r.table_name for r in rows} == {
        "stg_cities", "stg_drivers", "stg_riders", "stg_trips", "stg_payments",
        "stg_driver_status_events_full"}


def test_freshness_bands(spark):
    """Newest update 12:00: 13:00 passes, 13:01 warns, 14:01 errors; empty is an error."""
    from ridelake.plans.quality import trips_source_freshness
    utc = dt.timezone.utc
    # Made-up update times for the test.
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 12, 0, tzinfo=utc),), (None,)],
                               "updated_at timestamp")
    def status(hour, minute):
        return trips_source_freshness(df, dt.datetime(2026, 1, 1, hour, minute, tzinfo=utc)).first()
    assert status(13, 0).status == "pass"
    assert status(13, 1).status == "warn"
    assert status(14, 0).status == "warn"
    assert status(14, 1).status == "error"
    assert status(11, 0).age_seconds == -3600
    empty = trips_source_freshness(df.where("updated_at is null"),
                                   dt.datetime(2026, 1, 1, tzinfo=utc)).first()
    assert empty.status == "error" and empty.age_seconds is None
