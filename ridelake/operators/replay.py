"""Replaying a sequence of watermark-and-upsert runs in a few distributed jobs.

The incremental status-event model runs once per period. Each run computes
the watermark W (largest event time in the target), stages the rows it sees
with event time strictly after W (earliest time per key) and upserts them.
Run ``i`` either sees every row landed so far (*cumulative* runs, the daily
batch job) or only the rows landed since the previous run (*disjoint*
micro-batches, the streaming job).

Running hundreds of runs one after another would cost one Spark job each.
Instead the watermark sequence is found as the fixpoint of

    W[i+1] = max(W[i], A_i(W[i])),   A_i(w) = max over keys of the earliest
                                      time above w among rows run i sees,

iterated from a low first guess and made monotone after each step. Each
iteration evaluates every A_i at once in one distributed job; after k
iterations the first k watermarks are exact, and an iteration that changes
nothing proves the whole sequence exact, usually after two or three rounds.
With the watermarks known, the candidate (row, run) pairs are enumerated with
a broadcast range lookup, and the final target is one keyed dedup: for each
key, the row staged by the last run that saw a candidate for it.

The runs table is small: it has a row for each run and for each day that holds
an event, however far apart these days are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.staging import dedup_keep_first

MICROS_PER_DAY = 86_400_000_000
_FAR_FUTURE_US = 253_402_214_400_000_000  # 9999-12-31 00:00:00 UTC in microseconds


@dataclass
class ReplayResult:
    target: DataFrame               # final target rows (key, time, tie columns)
    watermarks: dict                # run step -> watermark in microseconds before it (None if empty)
    first_step: int | None          # step of the full (first) load, None if nothing loaded
    iterations: int
    cached: tuple = ()              # inputs kept in memory while the result is consumed

    def release(self) -> None:
        """Drop the cached inputs once ``target`` has been written or is no longer needed."""
        for df in self.cached:
            df.unpersist()


def replay_watermark_runs(rows: DataFrame, key: str, ts: str, ties: list[str],
                          last_step: int, cumulative: bool,
                          initial_watermark_us: int | None = None) -> ReplayResult:
    """Replay runs ``1..last_step`` over ``rows`` (valid keys only, with an int ``_step``).

    ``_step`` is the run that first sees the row. With ``initial_watermark_us``
    the target already holds rows and every run is incremental; without it the
    first run that sees any row loads everything it sees (NULL times included).
    Returns the rows the runs wrote (the caller upserts them into its target).
    """
    spark = rows.sparkSession
    us = F.unix_micros(F.col(ts))
    base = rows.withColumn("_us", us).persist()
    order = [F.col("_run").desc()] + [ts] + ties

    if initial_watermark_us is None:
        first = base.agg(F.min("_step")).first()[0]
        if first is None:
            base.unpersist()
            return ReplayResult(rows.limit(0).select(key, ts, *ties), {}, None, 0)
        full = base.where(F.col("_step") <= first)
        # The full load keeps each key's earliest time, NULL first; its largest
        # non-null time is the next watermark. Aggregated per key map-side.
        per_key = full.groupBy(key).agg(
            F.max(F.col("_us").isNull().cast("int")).alias("_has_null"),
            F.min("_us").alias("_earliest"))
        w_first = per_key.agg(F.max(F.when(F.col("_has_null") == 0, F.col("_earliest")))).first()[0]
        full_pairs = full.withColumn("_run", F.lit(first))
    else:
        first = 0
        w_first = initial_watermark_us
        full_pairs = None

    steps = list(range(first + 1, last_step + 1))
    watermarks: dict[int, int | None] = {}
    iterations = 0
    if w_first is None or not steps:
        for s in steps:
            watermarks[s] = w_first
        pairs = None
    else:
        # A filter over the cached rows; caching it again would copy nearly all of them.
        candidates = base.where(F.col("_us") > F.lit(w_first))
        days = sorted(r[0] for r in candidates.select(_day("_us")).distinct().collect())
        w = _lower_bound(candidates, key, steps, w_first)
        while True:
            iterations += 1
            a = _run_maxima(candidates, key, w, steps, cumulative, days)
            nxt = {steps[0]: w_first}
            running = w_first
            for s in steps[1:]:
                prev = s - 1
                found = a.get(prev)
                value = w[prev] if found is None else max(w[prev], found)
                running = max(running, value)
                nxt[s] = running
            if nxt == w or iterations > len(steps) + 1:
                w = nxt
                break
            w = nxt
        watermarks = dict(w)
        pairs = _pairs(candidates, w, steps, cumulative, days)

    parts = [p for p in (full_pairs, pairs) if p is not None]
    if not parts:
        base.unpersist()
        return ReplayResult(rows.limit(0).select(key, ts, *ties), watermarks, first, iterations)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p.select(*union.columns))
    final = dedup_keep_first(union, key, order).select(key, ts, *ties)
    return ReplayResult(final, watermarks, first, iterations, (base,))


def _lower_bound(candidates: DataFrame, key: str, steps: list[int], w_first: int) -> dict:
    """A monotone lower bound of the watermarks, used as the first guess.

    If a key's earliest row of all has been seen by run i, the key's earliest
    candidate at run i is that row or the watermark already passed it, so the
    watermark after run i is at least its time. The bound is the running
    maximum of those earliest rows' times by the run that first sees them,
    which is close to the true watermarks when most keys arrive once.
    """
    # Earliest (time, step) per key by aggregation, which combines map-side,
    # so a key repeated on a huge number of rows costs no single task much.
    earliest = candidates.groupBy(key).agg(F.min(F.struct("_us", "_step")).alias("_first"))
    firsts = earliest.groupBy(F.col("_first._step").alias("_step")).agg(
        F.max("_first._us").alias("_m"))
    by_step = {r["_step"]: r["_m"] for r in firsts.collect()}
    bound, running = {}, w_first
    pending = max((m for st, m in by_step.items() if st < steps[0]), default=w_first)
    running = max(running, pending)
    for idx, s in enumerate(steps):
        if idx == 0:
            bound[s] = w_first
            continue
        prev = s - 1
        if prev in by_step:
            running = max(running, by_step[prev])
        bound[s] = running
    return bound


def _day(us: str) -> Column:
    return F.floor(F.col(us) / F.lit(MICROS_PER_DAY))


def _run_table(spark: SparkSession, w: dict, steps: list[int], days: list[int]) -> DataFrame:
    """Interval table for the range lookup "last run whose watermark is below t".

    Run i owns the times in (W[i], W[i+1]]; the last run owns everything above
    its watermark. Intervals are cut into the UTC days that hold events, so the
    lookup is an equi-join on the day plus a range filter.
    """
    out = []
    for idx, s in enumerate(steps):
        lo = w[s]
        hi = w[steps[idx + 1]] if idx + 1 < len(steps) else _FAR_FUTURE_US
        if hi <= lo:
            continue
        for day in days[bisect_left(days, lo // MICROS_PER_DAY):bisect_right(days, hi // MICROS_PER_DAY)]:
            out.append((day, lo, hi, s))
    return spark.createDataFrame(out, "_bucket long, _lo long, _hi long, _last int")


def _pairs(candidates: DataFrame, w: dict, steps: list[int], cumulative: bool,
           days: list[int]) -> DataFrame:
    """(row, run) pairs where the run sees the row and its time is above the run's watermark."""
    spark = candidates.sparkSession
    if cumulative:
        table = _run_table(spark, w, steps, days)
        located = (candidates.withColumn("_bucket", _day("_us"))
                   .join(table, "_bucket")
                   .where((F.col("_us") > F.col("_lo")) & (F.col("_us") <= F.col("_hi"))))
        low = F.greatest(F.col("_step"), F.lit(steps[0]))
        return (located.where(low <= F.col("_last"))
                .withColumn("_run", F.explode(F.sequence(low, F.col("_last"))))
                .drop("_bucket", "_lo", "_hi", "_last"))
    table = spark.createDataFrame([(s, w[s]) for s in steps], "_step int, _w long")
    return (candidates.join(table, "_step")
            .where(F.col("_us") > F.col("_w"))
            .withColumn("_run", F.col("_step"))
            .drop("_w"))


def _run_maxima(candidates: DataFrame, key: str, w: dict, steps: list[int], cumulative: bool,
                days: list[int]) -> dict:
    """A_i(W[i]) for every run at once: max over keys of the earliest candidate time."""
    pairs = _pairs(candidates, w, steps, cumulative, days)
    per_key = pairs.groupBy("_run", key).agg(F.min("_us").alias("_first"))
    per_run = per_key.groupBy("_run").agg(F.max("_first").alias("_a"))
    return {r["_run"]: r["_a"] for r in per_run.collect()}


def micros_to_timestamp(us: int | None):
    import datetime as dt

    if us is None:
        return None
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + dt.timedelta(microseconds=us)

