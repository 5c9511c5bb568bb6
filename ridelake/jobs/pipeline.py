"""The daily gated build as a job, and its restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import fresh_store, models, warehouse
from ridelake.plans import pipeline
from ridelake.plans.runs import due_run, run_after_landing


def daily_build(spark: SparkSession, root: str, on_fail: str = "stop",
                run_at: dt.datetime | None = None) -> DataFrame:
    """The build that a scheduler starts every day, on the lasting warehouse.

    It does the run at ``run_at``, by default the last one due by now (01:00 UTC).
    A missed day is made up for by a call with its time, in order of time.
    """
    run_at = run_at or due_run(dt.datetime.now(dt.timezone.utc))
    return pipeline.daily_build(spark, models(spark, root).raw, warehouse(spark, root), run_at, on_fail)


def gated_build(spark: SparkSession, root: str, on_fail: str = "stop") -> DataFrame:
    """Everything that has landed, built and checked in a new store."""
    raw = models(spark, root).raw
    run_at = run_after_landing(raw) or due_run(dt.datetime.now(dt.timezone.utc))
    return pipeline.gated_build(spark, raw, fresh_store(spark, "gated_build"), run_at, on_fail)


def gated_build_restart(spark: SparkSession, root: str, on_fail: str = "stop") -> DataFrame:
    """A build started again on the store in which it stopped.

    The first start stops where its gate fails (or runs through). The second
    leaves what was committed as it is, and writes the rest.
    """
    raw, store = models(spark, root).raw, fresh_store(spark, "gated_build")
    run_at = run_after_landing(raw) or due_run(dt.datetime.now(dt.timezone.utc))
    pipeline.gated_build(spark, raw, store, run_at, on_fail)
    return pipeline.gated_build(spark, raw, store, run_at, on_fail)
