"""Ingest jobs: cursor-based append landing and keyed merges into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.operators.merge import cursor_append
from ridelake.sources.store import TableStore

# Keys in one stored range.
KEY_SPAN = 1 << 22


def land_new_rows(store: TableStore, table: str, source: DataFrame, cursor: str) -> DataFrame:
    """Append to ``table`` the source rows past the landed cursor; return those rows.

    With the primary key as cursor, rows updated in place under an old key are
    never picked up; with ``updated_at`` as cursor, later versions land too.
    The append is one atomic commit (landed rows plus new rows), so a failed
    run leaves the landed table as it was, and a rerun finds nothing new.
    """
    landed = store.read_or_none(table)
    new_rows = cursor_append(source, landed, cursor)
    store.append(table, new_rows)
    return new_rows


def merge_batch(store: TableStore, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert a staged batch into ``table`` by key in one atomic commit; return the table.

    Keys are serial, so a batch of new and recent rows rewrites the last key ranges only.
    """
    store.upsert(table, batch, key, KEY_SPAN)
    return store.read(table)
