"""Type-2 history of drivers (timestamp strategy) and point-in-time lookups.

A snapshot run reads the current driver rows, takes per driver the row with
the latest ``updated_at`` (second-precision text), and compares it with the
driver's open version: a new driver opens a version, a strictly later
``updated_at`` closes the open version at that instant and opens another
(even when nothing else changed), an equal or older one changes nothing, and
a driver that disappears stays open. Open versions end at 9999-12-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import net_amount, next_daily_run, parse_seconds_text
from ridelake.operators.staging import dedup_keep_first
from ridelake.plans.models import ephemeral_drivers
from ridelake.plans.runs import run_number
from ridelake.schemas import LOADED_AT
from ridelake.sources.store import TableStore

TABLE = "drivers_snapshot"
KEY = "driver_id"
VERSION_TEXT = "updated_at"
ATTRIBUTES = ["city_id", "onboarding_date", "driver_status", "vehicle_id", "rating", "created_at"]
SNAPSHOT_COLUMNS = [
    "driver_id", "city_id", "onboarding_date", "driver_status", "vehicle_id", "rating",
    "created_at", "updated_at", "scd_id", "scd_updated_at", "valid_from", "valid_to",
]


def _open_end() -> Column:
    """9999-12-31 00:00:00 UTC, the end of every open version."""
    return F.to_timestamp(F.lit("9999-12-31 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX")


def _with_version_columns(picks: DataFrame) -> DataFrame:
    valid_from = parse_seconds_text(VERSION_TEXT)
    return picks.withColumns({
        "scd_id": F.md5(F.concat_ws("|", F.col(KEY).cast("string"), F.col(VERSION_TEXT))),
        "scd_updated_at": valid_from,
        "valid_from": valid_from,
    })


def latest_per_driver(rows: DataFrame) -> DataFrame:
    """Per driver, the row with the latest updated_at text (NULL skipped), ties by the rest."""
    dated = rows.where(F.col(VERSION_TEXT).isNotNull())
    return dedup_keep_first(dated, KEY, [F.col(VERSION_TEXT).desc()] + ATTRIBUTES)


def snapshot_run(history: DataFrame | None, current: DataFrame) -> DataFrame:
    """One snapshot run: the next state of the history table.

    ``current`` holds the driver rows seen by this run (the ephemeral driver
    view). The result is the whole history; only open versions of drivers
    with a newer row change, and a rerun on the same input changes nothing.
    """
    picks = _with_version_columns(latest_per_driver(current))
    if history is None:
        return picks.withColumn("valid_to", _open_end()).select(*SNAPSHOT_COLUMNS)
    is_open = F.col("valid_to") == _open_end()
    open_rows = history.where(is_open)
    closed = history.where(~is_open)
    newer = (picks.join(open_rows.select(KEY, F.col(VERSION_TEXT).alias("_open_text")), KEY, "left")
             .where(F.col("_open_text").isNull() | (F.col(VERSION_TEXT) > F.col("_open_text")))
             .drop("_open_text"))
    changed_keys = newer.select(KEY)
    closing = (open_rows.join(newer.select(KEY, F.col("valid_from").alias("_closes_at")), KEY)
               .withColumn("valid_to", F.col("_closes_at")).drop("_closes_at"))
    untouched = open_rows.join(changed_keys, KEY, "left_anti")
    opened = newer.withColumn("valid_to", _open_end())
    parts = [closed, untouched, closing, opened]
    out = parts[0].select(*SNAPSHOT_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*SNAPSHOT_COLUMNS))
    return out


def update_driver_history(store: TableStore, drivers: DataFrame, run_at: dt.datetime) -> DataFrame:
    """One snapshot run over the driver rows that landed before ``run_at``.

    The run's time is the version that it commits, so a run that was committed,
    or that a later one has overtaken, changes nothing.
    """
    done = store.current_version(TABLE)
    if done is None or done < run_number(run_at):
        seen = ephemeral_drivers(drivers.where(F.col(LOADED_AT) < F.lit(run_at)))
        store.replace(TABLE, snapshot_run(store.read_or_none(TABLE), seen), version=run_number(run_at))
    return store.read(TABLE)


def daily_snapshot_history(ephemeral: DataFrame, loaded_at: Column, run_hour: int = 1) -> DataFrame:
    """History left by daily snapshot runs, each seeing the rows loaded before it.

    Derived in one pass instead of run by run: a run's pick is the row with
    the latest ``updated_at`` among everything seen so far, so a version opens
    exactly at the runs where that running maximum strictly grows, with the
    attributes of the first such row landed by that run.
    """
    rows = (ephemeral.withColumn("_run", next_daily_run(loaded_at, run_hour))
            .where(F.col(VERSION_TEXT).isNotNull()))
    per_run = dedup_keep_first(rows, [KEY, "_run"], [F.col(VERSION_TEXT).desc()] + ATTRIBUTES)
    before = Window.partitionBy(KEY).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    opened = (per_run.withColumn("_seen_max", F.max(VERSION_TEXT).over(before))
              .where(F.col("_seen_max").isNull() | (F.col(VERSION_TEXT) > F.col("_seen_max"))))
    versions = _with_version_columns(opened)
    following = Window.partitionBy(KEY).orderBy("valid_from")
    return versions.withColumn(
        "valid_to", F.coalesce(F.lead("valid_from").over(following), _open_end())
    ).select(*SNAPSHOT_COLUMNS)


def trips_with_driver_version(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the driver version valid at request time (NULLs when none covers it).

    An equi-join on driver id with a range condition: versions per driver are
    few, so the join stays linear in trips, and a hot driver's partition is
    split by adaptive skew handling.
    """
    base = trips.where(F.col("driver_id").isNotNull() & F.col("requested_at").isNotNull()) \
        .select("trip_id", "driver_id", "requested_at", F.col("vehicle_id").alias("_trip_vehicle"))
    versions = history.select(
        F.col("driver_id").alias("_v_driver"), "driver_status",
        F.col("vehicle_id"), "rating", "valid_from", "valid_to")
    cond = ((base["driver_id"] == versions["_v_driver"])
            & (versions["valid_from"] <= base["requested_at"])
            & (versions["valid_to"] > base["requested_at"]))
    joined = base.join(versions, cond, "left")
    return joined.select(
        "trip_id", "driver_id", "requested_at", "driver_status", "vehicle_id", "rating",
        "valid_from",
        F.when(F.col("_trip_vehicle").isNull() | F.col("vehicle_id").isNull(), F.lit(None))
        .otherwise(F.col("_trip_vehicle") == F.col("vehicle_id")).cast("boolean")
        .alias("vehicle_matches"))


def rider_driver_rating_drift(history: DataFrame, threshold: str = "0.1") -> DataFrame:
    """Versions whose rating is more than ``threshold`` from the driver's previous known one."""
    before = Window.partitionBy(KEY).orderBy("valid_from")
    rated = history.where(F.col("rating").isNotNull()).select(
        KEY, "valid_from", F.lag("valid_from").over(before).alias("previous_valid_from"),
        F.lag("rating").over(before).alias("previous_rating"), "rating")
    moved = rated.withColumn("rating_change", net_amount("rating", "previous_rating"))
    return moved.where(F.abs("rating_change") > F.lit(threshold).cast("decimal(38,9)"))
