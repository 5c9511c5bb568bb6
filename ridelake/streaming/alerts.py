"""Alerts for completed trips that no successful payment has reached in time.

Trips and payments are one stream. A micro-batch merges the first landing of
each fact (a trip completed, a payment succeeded or failed) into a stored table,
and rewrites only the ranges of trips that it touches. It also notes how far both
tables have landed. The trips whose deadline has passed since the batch before
are then judged, by one join with what has landed for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.models import COMPLETED, FAILED, SUCCESS
from ridelake.schemas import LOADED_AT
from ridelake.sources.store import TableStore
from ridelake.streaming.streams import ID_SPAN, raw_stream, run_available

SOURCES = ["trips", "payments"]
ALERTS = "unpaid_trips"
LANDINGS = f"{ALERTS}_landings"
PROGRESS = f"{ALERTS}_progress"
_ALERT = "trip_id long, completed_us long, failed_attempts long"
_PROGRESS = "trips long, payments long, since_us long"
_FACT = ["trip_id", "payment_id", "outcome"]


def _facts(stream: DataFrame, table: str, payment_id: Column, outcome: Column, relevant: Column) -> DataFrame:
    """Each row's load time, and what it tells of its trip: no outcome if it does not matter to alerts."""
    told = F.when(relevant & (F.col("trip_id") >= 0), outcome)
    return stream.select(F.lit(table).alias("source"), "trip_id", payment_id.alias("payment_id"),
                         told.alias("outcome"), F.unix_micros(LOADED_AT).alias("landed_us"))


def _both_passed(newest) -> int | None:
    times = [newest[name] for name in SOURCES]
    return None if None in times else min(times)


def _note_progress(store: TableStore, batch: DataFrame, version: int) -> tuple[int | None, int | None]:
    """The load time that both tables had passed before this batch, and the one they have passed with it."""
    if not store.is_committed(PROGRESS, version):
        newest = [F.max(F.when(F.col("source") == name, F.col("landed_us"))).alias(name) for name in SOURCES]
        found, stored = batch.agg(*newest).first(), store.read_or_none(PROGRESS)
        before = dict.fromkeys(SOURCES) if stored is None else stored.first().asDict()
        after = [max((row[name] for row in (found, before) if row[name] is not None), default=None) for name in SOURCES]
        row = (*after, _both_passed(before))
        store.replace(PROGRESS, store.spark.createDataFrame([row], _PROGRESS).coalesce(1), version=version)
    reached = store.read(PROGRESS).first()
    return reached["since_us"], _both_passed(reached)


def _merge_landings(store: TableStore, batch: DataFrame, version: int) -> None:
    if store.is_committed(LANDINGS, version):
        return
    facts = batch.where(F.col("outcome").isNotNull()).select(*_FACT, "landed_us").persist()
    stored = store.read_touched(LANDINGS, facts, "trip_id", ID_SPAN)
    known = facts if stored is None else facts.unionByName(
        stored.join(facts.select("trip_id"), "trip_id", "left_semi").select(*facts.columns))
    store.upsert(LANDINGS, known.groupBy(*_FACT).agg(F.min("landed_us").alias("landed_us")), "trip_id", ID_SPAN, version)
    facts.unpersist()


def _overdue(store: TableStore, since_us: int | None, until_us: int, wait_us: int) -> DataFrame:
    """Trips whose deadline lies from ``since_us`` to before ``until_us``, and that were not paid by then."""
    landed = F.col("landed_us")
    due = store.read(LANDINGS).where((F.col("outcome") == COMPLETED) & (landed < until_us - wait_us))
    if since_us is not None:
        due = due.where(landed >= since_us - wait_us)
    due = due.select("trip_id", landed.alias("completed_us")).persist()
    known = store.read_touched(LANDINGS, due, "trip_id", ID_SPAN)
    if known is None:
        return due.withColumn("failed_attempts", F.lit(0).cast("long"))
    payments = known.where(F.col("outcome") != COMPLETED).select("trip_id", "outcome", "landed_us")
    in_time = landed <= F.col("completed_us") + wait_us
    return (due.join(payments, "trip_id", "left").groupBy("trip_id", "completed_us")
            .agg(F.count(F.when(in_time & (F.col("outcome") == FAILED), 1)).alias("failed_attempts"),
                 F.count(F.when(in_time & (F.col("outcome") == SUCCESS), 1)).alias("paid"))
            .where(F.col("paid") == 0).drop("paid"))


def apply_alert_batch(store: TableStore, batch: DataFrame, batch_id: int, wait: dt.timedelta) -> None:
    """Take in what has landed, then append the alerts that have become due.

    Each write is a version of the batch, so a batch repeated after a stop does
    only what it had not committed, and appends no alert twice.
    """
    version = batch_id + 1
    since, until = _note_progress(store, batch, version)
    _merge_landings(store, batch, version)
    if until is not None and not store.is_committed(ALERTS, version):
        due = _overdue(store, since, until, wait // dt.timedelta(microseconds=1))
        store.replace(ALERTS, due, version=version, kind="a")


def unpaid_trip_alert_stream(spark: SparkSession, root: str, store: TableStore,
                             wait: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Completed trips that had no successful payment when ``wait`` was over, each alerted once.

    Rows must land in the order of their load times. ``failed_attempts`` counts the
    trip's failed payments up to the deadline. A restart repeats no alert, and no
    alert is withdrawn.
    """
    trips = _facts(raw_stream(spark, root, "trips_raw"), "trips", F.lit(None).cast("long"), F.col("status"),
                   F.col("status") == F.lit(COMPLETED))
    payments = _facts(raw_stream(spark, root, "payments_raw"), "payments", F.col("payment_id"),
                      F.col("payment_status"),
                      F.col("payment_status").isin(SUCCESS, FAILED) & (F.col("payment_id") >= 0))
    writer = trips.unionByName(payments).writeStream.foreachBatch(
        lambda batch, batch_id: apply_alert_batch(store, batch, batch_id, wait))
    run_available(writer, f"{store.root}/_checkpoints/{ALERTS}")
    alerts = store.read_or_none(ALERTS)
    if alerts is None:
        alerts = spark.createDataFrame([], _ALERT)
    return alerts.select("trip_id", F.timestamp_micros("completed_us").alias("completed_landed_at"), "failed_attempts")
