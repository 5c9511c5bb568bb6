"""The daily gated build: staging, checks, intermediate, check, marts.

Every layer is written to the table store and the next layer reads the
stored tables, so each layer boundary cuts the lineage. A build has a run time,
sees the raw rows that landed before it, and commits every table as the version
of that run. Each table write is atomic (see ``TableStore``): a crash mid-write
leaves the previous version current, and the same run started again writes only
the tables that it had not committed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import models as m
from ridelake.plans import quality
from ridelake.plans.corrections import changed_facts
from ridelake.plans.history import update_driver_history
from ridelake.plans.incremental import TARGET as EVENTS_TARGET
from ridelake.plans.incremental import update_status_events
from ridelake.plans.models import ModelGraph
from ridelake.plans.runs import run_number
from ridelake.schemas import LAYERS
from ridelake.sources.raw import RawTables
from ridelake.sources.store import TableStore

STAGING = [name for name in LAYERS["staging"] if name != EVENTS_TARGET]
INTERMEDIATE = LAYERS["intermediate"]
MARTS = LAYERS["marts"]
# Trips in one stored range of the fact.
TRIP_SPAN = 1 << 22
REPORT_SCHEMA = "layer string, built boolean, checks_failed long"


@dataclass
class LayerResult:
    layer: str
    built: bool
    checks_failed: int | None


def _stored_graph(raw, store: TableStore, names: list[str]) -> ModelGraph:
    return ModelGraph.from_tables(raw, **{n: store.read(n) for n in names})


def _failed_checks(report: DataFrame) -> int:
    return report.where(F.col("status") == F.lit("fail")).count()


def write_tables(store: TableStore, tables: dict, version: int | None = None) -> None:
    """Write independent tables as concurrent Spark jobs; each write commits on its own.

    Small tables then overlap instead of queueing; on a busy cluster the
    scheduler shares executors between them. The first failure is raised
    after the others finish, and every table that did commit stays valid.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = [pool.submit(store.replace, name, build(), version=version) for name, build in tables.items()]
    for future in futures:
        future.result()


def build_staging(raw, store: TableStore, run_at: dt.datetime) -> None:
    graph = ModelGraph(raw)
    write_tables(store, {name: (lambda n=name: getattr(graph, n)) for name in STAGING}, run_number(run_at))
    update_status_events(store, raw.events, run_at)


def check_staging(raw, store: TableStore, run_at: dt.datetime) -> int:
    graph = _stored_graph(raw, store, STAGING)
    graph._memo["stg_driver_status_events"] = store.read(EVENTS_TARGET)
    store.replace("staging_checks", quality.staging_check_suite(graph), version=run_number(run_at))
    return _failed_checks(store.read("staging_checks"))


def build_intermediate(raw, store: TableStore, run_at: dt.datetime) -> None:
    graph = _stored_graph(raw, store, STAGING)
    write_tables(store, {"int_trips": lambda: graph.int_trips,
                         "int_payments": lambda: graph.int_payments}, run_number(run_at))
    graph = _stored_graph(raw, store, STAGING + ["int_trips", "int_payments"])
    write_tables(store, {"int_trips_enriched": lambda: graph.int_trips_enriched,
                         "int_driver_metrics": lambda: graph.int_driver_metrics,
                         "int_rider_metrics": lambda: graph.int_rider_metrics}, run_number(run_at))


def check_intermediate(raw, store: TableStore, run_at: dt.datetime) -> int:
    graph = _stored_graph(raw, store, ["int_trips_enriched"])
    store.replace("intermediate_checks", quality.intermediate_check_suite(graph), version=run_number(run_at))
    return _failed_checks(store.read("intermediate_checks"))


def build_marts(raw, store: TableStore, run_at: dt.datetime) -> None:
    stored = _stored_graph(raw, store, ["stg_cities"] + INTERMEDIATE)
    write_tables(store, {"facts_trips": lambda: m.facts_trips(stored.int_trips_enriched),
                         "dim_drivers": lambda: m.dim_drivers(stored.int_driver_metrics),
                         "dim_riders": lambda: m.dim_riders(stored.int_rider_metrics),
                         "dim_cities": lambda: m.dim_cities(stored.stg_cities)}, run_number(run_at))


def gated_build(spark: SparkSession, raw: RawTables, store: TableStore, run_at: dt.datetime,
                on_fail: str = "stop") -> DataFrame:
    """Build and check the layers in order, as the run at ``run_at``; one report row per layer.

    With ``on_fail='stop'`` a layer is built only when every earlier layer was
    built and passed its checks (the failing layer stays written); with
    ``'report'`` every layer is built and the failures are only reported.
    """
    if on_fail not in ("stop", "report"):
        raise ValueError("on_fail must be 'stop' or 'report'")
    raw = raw.before(run_at)
    results: list[LayerResult] = []
    proceed = True
    for layer, build, check in (("staging", build_staging, check_staging),
                                ("intermediate", build_intermediate, check_intermediate),
                                ("marts", build_marts, None)):
        if not proceed:
            results.append(LayerResult(layer, False, None))
            continue
        build(raw, store, run_at)
        failed = check(raw, store, run_at) if check else 0
        results.append(LayerResult(layer, True, failed))
        if failed and on_fail == "stop":
            proceed = False
    return spark.createDataFrame([(r.layer, r.built, r.checks_failed) for r in results],
                                 REPORT_SCHEMA)


def daily_build(spark: SparkSession, raw: RawTables, store: TableStore, run_at: dt.datetime,
                on_fail: str = "stop") -> DataFrame:
    """One day's work on a lasting store: the gated build, then the driver history's run."""
    report = gated_build(spark, raw, store, run_at, on_fail)
    update_driver_history(store, raw.drivers, run_at)
    return report


def table_sizes(store: TableStore) -> DataFrame:
    """The rows of every stored model, (layer, table_name, rows)."""
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
        for layer, names in LAYERS.items() for name in names if store.exists(name)]
    return reduce(DataFrame.unionByName, counts)


def refresh_facts(raw: RawTables, store: TableStore, since: dt.datetime, run_at: dt.datetime) -> DataFrame:
    """Merge into the stored trip fact what landed from ``since`` to ``run_at``; return the changed rows.

    The changes are worked out from the fact as it was before the merge, so the
    tables that follow can read them afterwards. Only key ranges with changes are
    written, in one commit.
    """
    raw, stored = raw.before(run_at), store.read("facts_trips")
    changes = changed_facts(raw.trips, raw.payments, stored, since)
    store.upsert("facts_trips", changes.select(*m.FACT_COLUMNS), "trip_id", TRIP_SPAN, run_number(run_at))
    return changes
