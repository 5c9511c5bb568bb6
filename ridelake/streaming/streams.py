"""Structured Streaming jobs over the landing folder.

Each job reads a raw table as a file stream with its declared schema, runs
until everything available is processed (``availableNow``), and keeps its
progress in a checkpoint, so a restart continues where the last committed
micro-batch ended and never reads a row twice. Counts and first arrivals are
Spark's own stream state. Micro-batches merge into stored tables as version
``batch_id + 1``, and rewrite only the key ranges that they touch; a batch
repeated after a crash finds its version committed and skips it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.expressions import MICROS_PER_HOUR, exact_sum, hour_start_utc, net_amount, yn_flag
from ridelake.operators.merge import max_value, upsert
from ridelake.operators.replay import replay_watermark_runs
from ridelake.operators.staging import dedup_keep_first, typed_projection, valid_key_filter
from ridelake.plans.incremental import EVENT_SPAN
from ridelake.plans.incremental import KEY as EVENT_KEY
from ridelake.plans.incremental import TIES as EVENT_TIES
from ridelake.plans.incremental import TS as EVENT_TS
from ridelake.plans.models import FAILED, SUCCESS, int_payments, stg_payments
from ridelake.schemas import EVENT_COLUMNS, LOADED_AT, RAW_SCHEMAS, STAGE_SPECS
from ridelake.sources.store import TableStore


def raw_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw table of the landing folder as a stream, read with its declared schema.

    The table is any number of ``<name>*.parquet``, each a file or a folder of part files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root}/{name}*.parquet")


# Payment and trip ids in one stored range. They rise with time, so a batch mostly touches the last ones.
ID_SPAN = 1 << 22


def run_available(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Status events: watermark, dedup and upsert per landed hour ---------------------

def apply_status_event_batch(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch, hour of landing by hour, to the stored target.

    A micro-batch may hold several landed hours; they are applied in hour
    order as separate watermark runs (in a few distributed jobs, see
    ``replay_watermark_runs``). The first non-empty hour of an empty target
    loads whole; later ones stage what is newer than all stored events.
    """
    if store.is_committed(table, batch_id + 1):
        return
    target = store.read_or_none(table)
    loaded = target is not None and not target.isEmpty()
    newest = max_value(target.select(F.unix_micros(EVENT_TS).alias("us")), "us") if loaded else None
    hour = F.call_function("div", F.unix_micros(LOADED_AT), F.lit(MICROS_PER_HOUR))
    rows = valid_key_filter(typed_projection(
        batch.withColumn("_hour", hour), EVENT_COLUMNS + [("_hour", "long")]), EVENT_KEY).persist()
    first, last = rows.agg(F.min("_hour"), F.max("_hour")).first()
    if first is not None and (not loaded or newest is not None):
        stepped = rows.withColumn("_step", (F.col("_hour") - F.lit(first) + 1).cast("int")).drop("_hour")
        result = replay_watermark_runs(stepped, EVENT_KEY, EVENT_TS, EVENT_TIES, int(last - first + 1),
                                       cumulative=False, initial_watermark_us=newest)
        store.upsert(table, result.target, EVENT_KEY, EVENT_SPAN, batch_id + 1)
        result.release()
    rows.unpersist()


def status_events_stream(spark: SparkSession, root: str, store: TableStore,
                         table: str = "stg_driver_status_events_stream",
                         max_files: int | None = None) -> DataFrame:
    stream = raw_stream(spark, root, "driver_status_events_raw", max_files)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: apply_status_event_batch(store, table, batch, batch_id))
    run_available(writer, f"{store.root}/_checkpoints/{table}")
    current = store.read_or_none(table)
    if current is None:
        return typed_projection(spark.createDataFrame([], RAW_SCHEMAS["driver_status_events_raw"]),
                                EVENT_COLUMNS)
    return current.select(*[c for c, _ in EVENT_COLUMNS])


# Distinct trip requests per city and hour, revised by late rows ---------------

def city_hourly_demand_stream(spark: SparkSession, root: str, store: TableStore,
                              table: str = "city_hourly_demand") -> DataFrame:
    """Running distinct-trip counts per city and hour window in an updatable table.

    The stream keeps every (city, window, trip) it has seen in its state
    store (no watermark: late rows are never dropped), and the count of each
    window. A micro-batch merges the counts that it changed; the table has a row
    for each city and hour, however many trips it counts.
    """
    trips = raw_stream(spark, root, "trips_raw")
    pairs = (trips.where((F.col("trip_id") >= 0) & F.col("requested_at").isNotNull())
             .select("city_id", hour_start_utc("requested_at").alias("window_start"), "trip_id")
             .dropDuplicates(["city_id", "window_start", "trip_id"]))
    counts = pairs.groupBy("city_id", "window_start").agg(F.count(F.lit(1)).alias("requests"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged = upsert(store.read_or_none(table), batch.persist(), ["city_id", "window_start"])
        store.replace(table, merged, version=batch_id + 1)
        batch.unpersist()

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{store.root}/_checkpoints/{table}")
    current = store.read_or_none(table)
    if current is None:
        return spark.createDataFrame([], "city_id long, window_start timestamp, requests long")
    return current


# Per-trip payment rollup kept current -----------------------------------------

_TOTALS = ["net", "net_terms", "successful_payments", "failed_payments", "payments"]


def _payment_terms(payments: DataFrame, sign: int) -> DataFrame:
    """What each staged payment adds to its trip's totals, or takes from them with a sign of -1."""
    status = F.col("payment_status")
    net = F.when(status == F.lit(SUCCESS), net_amount("amount", "fee")).otherwise(F.lit(0))
    terms = {"net": F.when(F.lit(sign > 0), net).otherwise(-net).cast("decimal(38,9)"),
             "net_terms": F.when(net.isNotNull(), sign).otherwise(0),
             "successful_payments": F.when(status == F.lit(SUCCESS), sign).otherwise(0),
             "failed_payments": F.when(status == F.lit(FAILED), sign).otherwise(0),
             "payments": F.lit(sign)}
    return payments.select("trip_id", terms["net"].alias("net"),
                           *[terms[name].cast("long").alias(name) for name in _TOTALS[1:]])


def apply_payment_batch(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the staged payments and the totals of their trips.

    A payment that replaces a stored one (it was created earlier) takes that
    one's amounts out of its trip's totals. The totals are written first: if
    the job stops between the two writes, the repeated batch still sees the
    staged payments from before it.
    """
    staged, version = f"{table}_staged", batch_id + 1
    spec = STAGE_SPECS["payments"]
    incoming = stg_payments(batch).persist()
    stored = store.read_touched(staged, incoming, spec.key, ID_SPAN)
    before = incoming.limit(0) if stored is None else stored.join(incoming.select(spec.key), spec.key, "left_semi")
    after = dedup_keep_first(before.unionByName(incoming), spec.key, spec.tie_order).persist()
    if not store.is_committed(table, version):
        totals = _payment_terms(after, 1).unionByName(_payment_terms(before, -1)).persist()
        known = store.read_touched(table, totals, "trip_id", ID_SPAN)
        changed = totals if known is None else totals.unionByName(known)
        store.upsert(table, changed.groupBy("trip_id").agg(
            exact_sum("net").alias("net"), *[F.sum(name).alias(name) for name in _TOTALS[1:]]),
            "trip_id", ID_SPAN, version)
        totals.unpersist()
    store.upsert(staged, after, spec.key, ID_SPAN, version)
    after.unpersist()
    incoming.unpersist()


def trip_payment_rollup_stream(spark: SparkSession, root: str, store: TableStore,
                               table: str = "int_payments_stream") -> DataFrame:
    """Per-trip payment rollup that always equals the batch rollup of everything landed.

    A micro-batch reads and rewrites only the ranges of payments and trips
    that it touches. A trip that has lost its only payment to another trip
    keeps totals of zero payments, which are not returned.
    """
    payments = raw_stream(spark, root, "payments_raw")
    run_available(payments.writeStream.foreachBatch(
        lambda batch, batch_id: apply_payment_batch(store, table, batch, batch_id)),
        f"{store.root}/_checkpoints/{table}")
    totals = store.read_or_none(table)
    if totals is None:
        return int_payments(stg_payments(spark.createDataFrame([], RAW_SCHEMAS["payments_raw"])))
    return totals.where(F.col("payments") > 0).select(
        "trip_id", F.when(F.col("net_terms") > 0, F.col("net")).alias("net_revenue"),
        "successful_payments", "failed_payments",
        yn_flag(F.col("payments") > 1).alias("duplicate_payment_flag"))


# Drivers online now -------------------------------------------------------------

def driver_online_now_stream(spark: SparkSession, root: str, store: TableStore, drivers: DataFrame,
                             table: str = "driver_current_status") -> DataFrame:
    """Count of drivers whose latest status is online, per home city.

    Per-driver state (latest event time, id and status) is kept in a stored
    table; a late event older than the current one changes nothing.
    """
    order = F.struct(F.col("event_timestamp"), F.col("_id_rank"))

    def latest(df: DataFrame) -> DataFrame:
        ranked = df.withColumn("_id_rank", F.coalesce(F.col("event_id"), F.lit(-(2 ** 63))))
        return (ranked.groupBy("driver_id")
                .agg(F.max_by(F.struct("event_id", "status", "event_timestamp"), order).alias("_s"))
                .select("driver_id", "_s.event_id", "_s.status", "_s.event_timestamp"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(table, batch_id + 1):
            return
        clean = batch.where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()
                            & F.col("status").isin("online", "offline")) \
            .select("driver_id", "event_id", "status", "event_timestamp")
        state = store.read_or_none(table)
        merged = latest(clean if state is None else state.unionByName(clean))
        store.replace(table, merged, version=batch_id + 1)

    events = raw_stream(spark, root, "driver_status_events_raw")
    run_available(events.writeStream.foreachBatch(sink), f"{store.root}/_checkpoints/{table}")
    current = store.read_or_none(table)
    if current is None:
        current = spark.createDataFrame([], RAW_SCHEMAS["driver_status_events_raw"])
    homes = drivers.select("driver_id", "city_id")
    return (current.where(F.col("status") == F.lit("online"))
            .join(homes, "driver_id", "left")
            .groupBy("city_id").agg(F.count(F.lit(1)).alias("online_drivers")))


# First-arrival dedup -------------------------------------------------------------

def status_event_dedup_stream(spark: SparkSession, root: str, store: TableStore,
                              table: str = "driver_status_events_first") -> DataFrame:
    """Land each event id once: the first row to arrive wins, later copies are dropped.

    The stream keeps, per event id in its state store, the smallest
    (load time, event time, driver, status), NULLs first; in update mode it
    emits an id only when that first arrival changes (normally once), and the
    micro-batch merges those rows into the stored table.
    """
    events = raw_stream(spark, root, "driver_status_events_raw")
    first = (events.where(F.col("event_id") >= 0)
             .groupBy("event_id")
             .agg(F.min(F.struct(LOADED_AT, "event_timestamp", "driver_id", "status")).alias("_first"))
             .select("event_id", "_first.driver_id", "_first.status", "_first.event_timestamp",
                     F.col(f"_first.{LOADED_AT}").alias(LOADED_AT)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Spark cannot cache rows in the sort order of its state store; dealing them out anew drops it.
        store.upsert(table, batch.repartition("event_id"), "event_id", EVENT_SPAN, batch_id + 1)

    run_available(first.writeStream.outputMode("update").foreachBatch(sink), f"{store.root}/_checkpoints/{table}")
    current = store.read_or_none(table)
    if current is None:
        return spark.createDataFrame([], "event_id long, driver_id long, status string, "
                                         "event_timestamp timestamp, _loaded_at timestamp")
    return current.select("event_id", "driver_id", "status", "event_timestamp", LOADED_AT)


# Raw landing ---------------------------------------------------------------------

def check_declared_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when landed files disagree, lack a declared column or hold another type.

    Spark reads the footers in tasks and merges their schemas. A table of which
    nothing has landed passes.
    """
    try:
        landed = spark.read.option("mergeSchema", True).parquet(f"{root}/{name}*.parquet").schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    found = {f.name: f.dataType for f in landed}
    for field in RAW_SCHEMAS[name]:
        if field.name not in found:
            raise ValueError(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(f"{name}: column {field.name} is {found[field.name]}, declared {field.dataType}")


def raw_append_stream_landing(spark: SparkSession, root: str, store: TableStore,
                              tables: list[str]) -> DataFrame:
    """Append every raw table's rows, unchanged, to a stored table of the same name.

    Spark's file sink commits each micro-batch through its metadata log, so
    a restart from the checkpoint appends no row twice.
    """
    summaries = []
    for name in tables:
        check_declared_schema(spark, root, name)
        path = f"{store.root}/landed/{name}"
        stream = raw_stream(spark, root, name)
        run_available(stream.writeStream.format("parquet").option("path", path),
                      f"{store.root}/_checkpoints/landing_{name}")
        landed = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
        summaries.append(landed.agg(F.count(F.lit(1)).alias("rows_landed"),
                                    F.max(LOADED_AT).alias("max_loaded_at"))
                         .select(F.lit(name).alias("table_name"), "rows_landed", "max_loaded_at"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
