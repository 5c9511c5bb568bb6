"""Laws of the stateful operators: replays, empty batches and failed writes change nothing."""

import pytest
from pyspark.sql import functions as F

from ridelake.jobs.common import fresh_store
from ridelake.jobs.ingest import land_new_rows, merge_batch
from ridelake.plans.models import stg_payments
from ridelake.sources.raw import RawTables


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_merge_replay_and_empty_batch_change_nothing(spark, sf001):
    payments = RawTables(spark, sf001).payments
    early = payments.where(F.col("_loaded_at") < F.lit("2025-07-01").cast("timestamp"))
    late = payments.where(F.col("_loaded_at") >= F.lit("2025-07-01").cast("timestamp"))
    store = fresh_store(spark, "t")
    store.replace("stg_payments", stg_payments(early))
    merged = _bag(merge_batch(store, "stg_payments", stg_payments(late), "payment_id"))
    assert _bag(merge_batch(store, "stg_payments", stg_payments(late), "payment_id")) == merged
    assert _bag(merge_batch(store, "stg_payments", stg_payments(late.limit(0)), "payment_id")) == merged


def test_failed_append_leaves_landed_table(spark, sf001):
    trips = RawTables(spark, sf001).trips
    store = fresh_store(spark, "t")
    first = trips.where(F.col("trip_id") < 10_000_300)
    land_new_rows(store, "landed", first, "trip_id")
    before = _bag(store.read("landed"))
    # A made-up failure partway through the write of the next load.
    broken = trips.withColumn("trip_id", F.when(F.col("trip_id") % 97 == 0,
                                                F.raise_error(F.lit("load failed")))
                              .otherwise(F.col("trip_id")))
    with pytest.raises(Exception):
        land_new_rows(store, "landed", broken, "trip_id")
    assert _bag(store.read("landed")) == before
    land_new_rows(store, "landed", trips, "trip_id")
    assert store.read("landed").where(F.col("trip_id").isNotNull()).count() >= len(before)
    assert land_new_rows(store, "landed", trips, "trip_id").count() == 0


def test_cursor_on_empty_landed_table_takes_everything(spark, sf001):
    drivers = RawTables(spark, sf001).drivers
    store = fresh_store(spark, "t")
    store.replace("landed", drivers.limit(0))
    assert land_new_rows(store, "landed", drivers, "updated_at").count() == drivers.count()
