"""The incremental status-event model.

One run stages the events that are strictly later than all stored ones and
upserts them by event id. A run at a given time sees what had landed by then, so
its result does not depend on when it is started.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.expressions import next_daily_run
from ridelake.operators.merge import high_watermark_filter, max_value, upsert
from ridelake.plans.models import stg_driver_status_events
from ridelake.plans.runs import run_number
from ridelake.schemas import LOADED_AT
from ridelake.sources.store import TableStore

KEY, TS, TIES = "event_id", "event_timestamp", ["driver_id", "status"]
TARGET = "stg_driver_status_events"
RUNS = "stg_driver_status_events_runs"
# Event ids in one stored range. They rise with arrival, so a run rewrites the last ranges only.
EVENT_SPAN = 1 << 24


def staged_events(target: DataFrame | None, seen: DataFrame) -> DataFrame:
    """The rows that one run upserts into the target.

    With no target, or an empty one, everything seen is staged (a full load).
    Otherwise only rows strictly after the target's largest event time are; late,
    equal and NULL times are dropped.
    """
    if target is None or target.isEmpty():
        return stg_driver_status_events(seen)
    watermark = max_value(target, TS)
    if watermark is None:
        return stg_driver_status_events(seen.limit(0))
    return stg_driver_status_events(high_watermark_filter(seen, TS, watermark))


def incremental_run(target: DataFrame | None, seen: DataFrame) -> DataFrame:
    """The target after one run: staged rows replace those with the same event id, none is deleted."""
    return upsert(target, staged_events(target, seen), KEY)


def update_status_events(store: TableStore, events: DataFrame, run_at: dt.datetime) -> DataFrame:
    """One run: merge the events that landed before ``run_at`` and are later than all stored ones.

    The run's time is the version that it commits. A run that was committed, or
    that a later one has overtaken, changes nothing, so it may be started again
    at any time. Every run also logs the largest event time stored before it.
    """
    done = store.current_version(TARGET)
    if done is None or done < run_number(run_at):
        target = store.read_or_none(TARGET)
        newest = None if target is None else max_value(target.select(F.unix_micros(TS).alias("us")), "us")
        _log_run(store, run_at, newest)
        seen = events.where(F.col(LOADED_AT) < F.lit(run_at))
        store.upsert(TARGET, staged_events(target, seen), KEY, EVENT_SPAN, run_number(run_at))
    return store.read(TARGET)


def _log_run(store: TableStore, run_at: dt.datetime, watermark_us: int | None) -> None:
    logged = store.read_or_none(RUNS)
    if logged is None or logged.where(F.col("run_at") == F.lit(run_at)).isEmpty():
        run = store.spark.createDataFrame([(run_at, watermark_us)], "run_at timestamp, us long")
        store.append(RUNS, run.select("run_at", F.timestamp_micros("us").alias("watermark")))


def late_event_report(events_raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per daily run after the first: rows that landed since the run before, and how many it dropped.

    ``runs`` has every run's time and the largest stored event time before it,
    (run_at, watermark), as the daily job logs them.
    """
    first = runs.agg(F.min("run_at")).first()[0]
    later = runs.where(F.col("run_at") > F.lit(first))
    landed = events_raw.select(next_daily_run(LOADED_AT).alias("run_at"), TS)
    counts = (landed.join(later, "run_at").groupBy("run_at").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count(F.when(F.col(TS) <= F.col("watermark"), True)).alias("late_rows"),
        F.count(F.when(F.col(TS).isNull(), True)).alias("null_time_rows")))
    return later.join(counts, "run_at", "left").select(
        "run_at", "watermark", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("new_rows", "late_rows", "null_time_rows")])
