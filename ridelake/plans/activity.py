"""Driver activity rebuilt from status events: flapping, sessions, online hours.

Per-driver event order is needed everywhere here, and one driver can send a
large share of all events, so ordering work goes through
``operators.sequences.carry_last``, which chunks each driver's sequence by
UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import utc_date
from ridelake.functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR, hour_start_utc
from ridelake.operators.sequences import carry_last, running_sums_before

STATUSES = ["online", "offline"]


def clean_status_events(events: DataFrame) -> DataFrame:
    """Staged events usable for activity: known status, driver and time."""
    return events.where(F.col("status").isin(STATUSES) & F.col("driver_id").isNotNull()
                        & F.col("event_timestamp").isNotNull()) \
        .select("event_id", "driver_id", "status", "event_timestamp")


def _with_previous_status(events: DataFrame) -> DataFrame:
    day = events.withColumn("_day", utc_date("event_timestamp"))
    return carry_last(day, "driver_id", "_day", ["event_timestamp", "event_id"], "status",
                      "_prev_status")


def driver_status_flapping(events: DataFrame, min_changes: int = 6) -> DataFrame:
    """Drivers with at least ``min_changes`` status changes inside one UTC clock hour."""
    seq = _with_previous_status(clean_status_events(events))
    changes = seq.where(F.col("_prev_status").isNotNull() & (F.col("status") != F.col("_prev_status")))
    per_hour = changes.groupBy("driver_id", hour_start_utc("event_timestamp").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("changes"))
    return per_hour.where(F.col("changes") >= min_changes)


def _status_turns(events: DataFrame) -> DataFrame:
    """The first event of each driver and UTC day, and those whose status differs from the event before.

    ``_turned_from`` is that event's status, ``_next_at`` the time of the day's next turn.
    """
    in_day = Window.partitionBy("driver_id", "_day").orderBy("event_timestamp", "event_id")
    seq = (clean_status_events(events).withColumn("_day", utc_date("event_timestamp"))
           .withColumn("_turned_from", F.lag("status").over(in_day)))
    return (seq.where(F.col("_turned_from").isNull() | (F.col("status") != F.col("_turned_from")))
            .withColumn("_next_at", F.lead("event_timestamp").over(in_day)))


def driver_online_sessions(events: DataFrame) -> DataFrame:
    """Sessions from an online event (first, or after an offline) to the next offline.

    Inside a driver's day, a session runs from one turn of the status to the next.
    Only the first and the last turn of a day depend on other days, so these alone
    are put in order over the driver's whole time.
    """
    online = F.col("status") == F.lit("online")
    at_edge = F.col("_turned_from").isNull() | F.col("_next_at").isNull()
    turns = _status_turns(events).withColumns({
        "_part": F.when(~at_edge, F.col("_day")),
        "_offline_at": F.when(online, F.col("_next_at")).otherwise(F.col("event_timestamp"))})
    in_part = Window.partitionBy("driver_id", "_part").orderBy("event_timestamp", "event_id")
    offline_later = F.expr("lead(_offline_at) IGNORE NULLS OVER "
                           "(PARTITION BY driver_id, _part ORDER BY event_timestamp, event_id)")
    starts = (turns.withColumn("_before", F.coalesce("_turned_from", F.lag("status").over(in_part)))
              .withColumn("_offline_later", offline_later)
              .where(online & (F.col("_before").isNull() | (F.col("_before") == F.lit("offline")))))
    seconds = F.call_function("div", F.unix_micros("ended_at") - F.unix_micros("started_at"), F.lit(1_000_000))
    return starts.select(
        "driver_id", F.col("event_id").alias("start_event_id"), F.col("event_timestamp").alias("started_at"),
        F.coalesce("_next_at", "_offline_later").alias("ended_at")).withColumn("online_seconds", seconds)


def _split(df: DataFrame, start: str, end: str, unit: int) -> DataFrame:
    """One row per UTC day or hour that [start, end) touches: its number and the piece's microseconds."""
    s, e = F.unix_micros(start), F.unix_micros(end)
    first, last = (F.floor(t / F.lit(unit)).cast("long") for t in (s, e - 1))
    exploded = df.withColumn("_s", s).withColumn("_e", e).withColumn("_unit", F.explode(F.sequence(first, last)))
    begin = F.col("_unit") * F.lit(unit)
    piece = F.least(F.col("_e"), begin + F.lit(unit)) - F.greatest(F.col("_s"), begin)
    return exploded.withColumn("_piece", piece)


def _split_at_midnight(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per UTC date an interval [start, end) touches, with the piece's microseconds."""
    return _split(df, start, end, MICROS_PER_DAY).withColumn(
        "activity_date", F.date_from_unix_date(F.col("_unit").cast("int")))


def driver_daily_online_hours(sessions: DataFrame) -> DataFrame:
    closed = sessions.where(F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("started_at")))
    pieces = (_split_at_midnight(closed, "started_at", "ended_at")
              .where(F.col("_piece") > 0)
              .groupBy("driver_id", "activity_date")
              .agg((F.sum("_piece") / F.lit(float(MICROS_PER_HOUR))).alias("online_hours")))
    starts = (sessions.where(F.col("ended_at").isNotNull())
              .groupBy("driver_id", utc_date("started_at").alias("activity_date"))
              .agg(F.count(F.lit(1)).alias("sessions_started")))
    return (pieces.join(starts, ["driver_id", "activity_date"], "left")
            .select("driver_id", "activity_date", "online_hours",
                    F.coalesce("sessions_started", F.lit(0)).cast("long").alias("sessions_started")))


def driver_utilization(online: DataFrame, trips: DataFrame) -> DataFrame:
    """Share of online time per driver and day spent on completed trips."""
    completed = trips.where((F.col("status") == F.lit("completed")) & F.col("driver_id").isNotNull()
                            & (F.col("pickup_at") < F.col("dropoff_at")))
    trip_hours = (_split_at_midnight(completed, "pickup_at", "dropoff_at")
                  .where(F.col("_piece") > 0)
                  .groupBy("driver_id", "activity_date")
                  .agg((F.sum("_piece") / F.lit(float(MICROS_PER_HOUR))).alias("trip_hours")))
    both = online.select("driver_id", "activity_date", "online_hours").join(
        trip_hours, ["driver_id", "activity_date"], "full")
    on = F.coalesce("online_hours", F.lit(0.0))
    return both.select("driver_id", "activity_date", on.alias("online_hours"),
                       F.coalesce("trip_hours", F.lit(0.0)).alias("trip_hours"),
                       F.when(on != 0, F.coalesce("trip_hours", F.lit(0.0)) / on)
                       .alias("utilization"))


def driver_status_at_request(trips: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join: each trip with its driver's latest status event at or before the request.

    Trips and events are merged into one per-driver sequence ordered by time
    (events before trips at equal times, later event ids last), and the last
    event is carried forward to each trip.
    """
    ev = clean_status_events(events).select(
        "driver_id", F.col("event_timestamp").alias("_t"), F.lit(0).alias("_kind"),
        F.col("event_id").alias("_seq"), F.lit(None).cast("long").alias("trip_id"),
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.struct(F.col("status").alias("status"), F.col("event_timestamp").alias("since"))
        .alias("_event"))
    tr = trips.where(F.col("driver_id").isNotNull() & F.col("requested_at").isNotNull()).select(
        "driver_id", F.col("requested_at").alias("_t"), F.lit(1).alias("_kind"),
        F.col("trip_id").alias("_seq"), "trip_id", "requested_at",
        F.lit(None).cast("struct<status:string,since:timestamp>").alias("_event"))
    merged = ev.unionByName(tr).withColumn("_day", utc_date("_t"))
    carried = carry_last(merged, "driver_id", "_day", ["_t", "_kind", "_seq"], "_event",
                         "_last_event", inclusive=True)
    return carried.where(F.col("_kind") == 1).select(
        "trip_id", "driver_id", "requested_at",
        F.col("_last_event.status").alias("status_at_request"),
        F.col("_last_event.since").alias("status_since"))


def _hour_marks(sessions: DataFrame) -> DataFrame:
    """At most four rows for a session, however long: its pieces of an hour, and where its full hours begin and end.

    A piece has its driver and length; a mark of full hours has a ``change`` of 1 or -1 in the drivers online.
    """
    unit = F.lit(MICROS_PER_HOUR)
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    first = F.ceil(start / unit).cast("long")
    last = F.floor(end / unit).cast("long")
    timed = sessions.select("city_id", "driver_id", start.alias("_s"), end.alias("_e"),
                            first.alias("_first"), last.alias("_last"))

    def mark(when, hour, driver, micros, change):
        return F.when(when, F.struct(hour.alias("_unit"), driver.cast("long").alias("driver_id"),
                                     micros.cast("long").alias("micros"), F.lit(change).alias("change")))

    s, e, first, last = (F.col(name) for name in ("_s", "_e", "_first", "_last"))
    none, zero = F.lit(None), F.lit(0)
    marks = F.array(
        mark(s < first * unit, first - 1, F.col("driver_id"), F.least(e, first * unit) - s, 0),
        mark((first <= last) & (e > last * unit), last, F.col("driver_id"), e - last * unit, 0),
        mark(first < last, first, none, zero, 1),
        mark(first < last, last, none, zero, -1))
    return timed.select("city_id", F.explode(F.array_compact(marks)).alias("_mark")).select("city_id", "_mark.*")


def city_supply_demand_hourly(sessions: DataFrame, drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Driver time online against ride requests, per city and UTC hour.

    Closed sessions are split at full hours and count for the driver's home city;
    trips of any status count for their own. Both sides meet in one aggregate.
    A driver's sessions do not overlap, so a full hour online is the driver's only
    piece of it: full hours are a running count of drivers over the city's hours.
    """
    closed = sessions.where(F.col("ended_at") > F.col("started_at")).select("driver_id", "started_at", "ended_at")
    online = (_hour_marks(closed.join(drivers.select("driver_id", "city_id"), "driver_id", "left"))
              .groupBy("city_id", "_unit", "driver_id")
              .agg(F.sum("micros").alias("micros"), F.sum("change").alias("change"))
              .select("city_id", "_unit", "micros", F.col("driver_id").isNotNull().cast("long").alias("drivers"),
                      "change", F.lit(0).alias("requests"), F.lit(0).alias("completed")))
    hour = F.floor(F.unix_micros("requested_at") / F.lit(MICROS_PER_HOUR)).cast("long")
    demand = trips.where(F.col("requested_at").isNotNull()).select(
        "city_id", hour.alias("_unit"), *[F.lit(0).cast("long").alias(c) for c in ("micros", "drivers", "change")],
        F.lit(1).alias("requests"), (F.col("status").eqNullSafe("completed")).cast("int").alias("completed"))
    counted = ["micros", "drivers", "requests", "completed"]
    in_city = Window.partitionBy("city_id").orderBy("_unit")
    marked = (online.unionByName(demand).groupBy("city_id", "_unit")
              .agg(*[F.sum(c).alias(c) for c in [*counted, "change"]])
              .withColumn("full", F.sum("change").over(in_city.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_until", F.when(F.col("full") > 0, F.lead("_unit").over(in_city) - 1)))
    # Hours without a mark of their own have the full hours that go on through them.
    hours = marked.withColumn("_hour", F.explode(F.sequence("_unit", F.coalesce("_until", "_unit"))))
    own = {c: F.when(F.col("_hour") == F.col("_unit"), F.col(c)).otherwise(F.lit(0)) for c in counted}
    online_hours = F.col("online_hours")
    return (hours.select(
        "city_id", F.timestamp_micros(F.col("_hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        (own["drivers"] + F.col("full")).alias("online_drivers"),
        ((own["micros"] + F.col("full") * F.lit(MICROS_PER_HOUR)) / F.lit(float(MICROS_PER_HOUR))).alias("online_hours"),
        own["requests"].alias("requests"), own["completed"].alias("completed"))
        .where((F.col("online_drivers") > 0) | (F.col("requests") > 0))
        .withColumn("requests_per_online_hour", F.when(online_hours > 0, F.col("requests") / online_hours)))


def driver_duty_periods(sessions: DataFrame, rest_hours: float = 6, limit_hours: float = 10) -> DataFrame:
    """Closed online sessions joined into duty periods, which end at a rest of ``rest_hours`` or more."""
    order = ["started_at", "ended_at", "start_event_id"]
    closed = sessions.where(F.col("ended_at").isNotNull()).withColumn("_day", utc_date("started_at"))
    seq = carry_last(closed, "driver_id", "_day", order, "ended_at", "_rested_since")
    rest = F.unix_micros("started_at") - F.unix_micros("_rested_since")
    begins = F.col("_rested_since").isNull() | (rest >= F.lit(int(rest_hours * MICROS_PER_HOUR)))
    marked = seq.withColumn("_begin", F.when(begins, F.struct(*order)))
    periods = carry_last(marked, "driver_id", "_day", order, "_begin", "_period", inclusive=True)
    online = F.sum(F.unix_micros("ended_at") - F.unix_micros("started_at"))
    return periods.groupBy("driver_id", "_period").agg(
        F.max_by("ended_at", F.struct(*order)).alias("duty_end"), F.count(F.lit(1)).alias("sessions"),
        online.alias("_online")).select(
        "driver_id", F.col("_period.started_at").alias("duty_start"), "duty_end", "sessions",
        (F.col("_online") / F.lit(float(MICROS_PER_HOUR))).alias("online_hours"),
        (F.col("_online") > F.lit(int(limit_hours * MICROS_PER_HOUR))).alias("over_limit"))


def double_booked_trips(trips: DataFrame) -> DataFrame:
    """Completed trips that overlap others of the same driver, with the number of these.

    A trip overlaps all those that start before it ends, but for those that end
    by its start. Both numbers are running counts over the driver's starts and
    ends in order of time, so no pair of trips is ever formed.
    """
    columns = ["trip_id", "driver_id", "vehicle_id", "pickup_at", "dropoff_at"]
    rides = trips.where((F.col("status") == F.lit("completed")) & F.col("driver_id").isNotNull()
                        & (F.col("pickup_at") < F.col("dropoff_at"))).select(*columns)
    ends = rides.select(*columns, F.col("dropoff_at").alias("_t"), F.lit(0).alias("_start"), F.lit(1).alias("_end"))
    starts = rides.select(*columns, F.col("pickup_at").alias("_t"), F.lit(1).alias("_start"), F.lit(0).alias("_end"))
    points = ends.unionByName(starts).withColumn("_day", utc_date("_t"))
    # At equal times ends come first: a trip that starts as another ends does not overlap it.
    counted = running_sums_before(points, "driver_id", "_day", ["_t", "_start", "trip_id"], ["_start", "_end"])
    started = F.max(F.when(F.col("_end") == 1, F.col("_start_before")))
    ended = F.max(F.when(F.col("_start") == 1, F.col("_end_before")))
    overlaps = counted.groupBy(*columns).agg((started - ended - 1).cast("long").alias("overlapping_trips"))
    return overlaps.where(F.col("overlapping_trips") > 0)
