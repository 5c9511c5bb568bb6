"""The daily schedule: when a run is due, and what number its tables get.

A run is named by its time and sees the rows that landed before it. So it gives
the same tables whenever it is started, and however often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.expressions import next_daily_run
from ridelake.schemas import LOADED_AT, RAW_TABLES
from ridelake.sources.raw import RawTables

RUN_HOUR = 1

def due_run(now: dt.datetime) -> dt.datetime:
    """The last daily run due by ``now``: 01:00 UTC of this day or the day before."""
    return (now - dt.timedelta(hours=RUN_HOUR)).replace(hour=RUN_HOUR, minute=0, second=0, microsecond=0)


def run_number(run_at: dt.datetime) -> int:
    """The table version that a run commits: the minutes from 1970 to its time."""
    return int(run_at.timestamp()) // 60


def run_after_landing(raw: RawTables, tables: list[str] | None = None) -> dt.datetime | None:
    """The first daily run that sees every landed row, or None when nothing has landed."""
    newest = [raw[name].agg(F.max(LOADED_AT).alias("newest")) for name in tables or RAW_TABLES]
    together = newest[0]
    for other in newest[1:]:
        together = together.unionByName(other)
    micros = together.agg(F.unix_micros(next_daily_run(F.max("newest"), RUN_HOUR))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(micros // 10**6, dt.timezone.utc)
