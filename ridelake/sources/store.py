"""A small versioned parquet table store on any Hadoop-compatible file system.

Each table is a folder of numbered versions::

    <root>/<layer>/<table>/v00000001/part-*.parquet, _SUCCESS
    <root>/<layer>/<table>/a00000002/...             (rows appended to version 1)
    <root>/<layer>/<table>/v00000003-<attempt>/...   (explicitly numbered writes)
    <root>/<layer>/<table>/p00000004/keys_by_1000=7/... (key ranges rewritten by an upsert)

Models lie below their layer; other tables lie directly below the root. A write
goes to a brand-new folder; Spark's job commit writes ``_SUCCESS`` last, and
readers only see folders holding that marker: the newest full version, what was
appended after it and, of a table kept in key ranges, the last write of each range. A job that dies mid-write leaves an uncommitted folder
that no reader ever sees and no later write reuses, so a table is never half
written and a restart simply writes again. This is how replace, append and keyed
upsert stay atomic on plain parquet, which has no MERGE. One writer per table is
assumed. Nothing is deleted: ``superseded`` lists the folders that a clean-up job
may remove once no query reads them any more.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import merge
from ridelake.schemas import LAYERS

KEY_RANGE = "keys_by_"
RANGE_PARTS = 16  # files that a full key range is written in, at most
NULL_RANGE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value
_VERSION = re.compile(r"^([vap])(\d{8})(-[0-9a-f]{32})?$")
_LAYER_OF = {table: layer for layer, tables in LAYERS.items() for table in tables}


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def folder(self, table: str) -> str:
        """Where a table's versions lie."""
        layer = _LAYER_OF.get(table)
        return f"{self.root}/{layer}/{table}" if layer else f"{self.root}/{table}"

    # listing -------------------------------------------------------------
    def _versions(self, table: str) -> list[tuple[int, bool, str]]:
        path = self._Path(self.folder(table))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and status.isDirectory():
                done = self._fs.exists(self._Path(f"{self.folder(table)}/{name}/_SUCCESS"))
                out.append((int(m.group(2)), done, name))
        return sorted(out)

    def _committed(self, table: str) -> dict[int, str]:
        return {v: name for v, ok, name in self._versions(table) if ok}

    def current_version(self, table: str) -> int | None:
        done = self._committed(table)
        return max(done) if done else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def path(self, table: str, version: int) -> str:
        name = self._committed(table).get(version, f"v{version:08d}")
        return f"{self.folder(table)}/{name}"

    def _ranges(self, folder: str) -> dict[str, str]:
        """The key ranges that one write holds and their folders; none if it was not split by key."""
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(folder)) if s.isDirectory()]
        return {name: f"{folder}/{name}" for name in names if name.startswith(KEY_RANGE)}

    def _live_parts(self, table: str, version: int) -> tuple[list[str], dict[str, str]]:
        """The folders that make up a version: whole writes, and the last write of each key range."""
        names = {v: name for v, name in self._committed(table).items() if v <= version}
        base = max((v for v, name in names.items() if name.startswith("v")), default=0)
        whole, ranges = [], {}
        for v in sorted(names):
            if v >= base:
                folder = f"{self.folder(table)}/{names[v]}"
                found = self._ranges(folder)
                ranges |= found
                if not found and not names[v].startswith("p"):
                    whole.append(folder)
        return whole, ranges

    def _live_paths(self, table: str, version: int) -> list[str]:
        whole, ranges = self._live_parts(table, version)
        return [*whole, *ranges.values()]

    def superseded(self, table: str) -> list[str]:
        """Folders of a table that its current version does not use (ask while no write runs)."""
        version = self.current_version(table)
        live = [] if version is None else self._live_paths(table, version)
        folders = [f"{self.folder(table)}/{name}" for _, _, name in self._versions(table)]
        return [folder for folder in folders if not any(f"{path}/".startswith(f"{folder}/") for path in live)]

    # reading -------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        version = self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return self.spark.read.parquet(*self._live_paths(table, version))

    def read_version(self, table: str, version: int) -> DataFrame | None:
        """A committed version of a table, or None when it was never committed."""
        if not self.is_committed(table, version):
            return None
        return self.spark.read.parquet(*self._live_paths(table, version))

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def _touched(self, batch: DataFrame, key: str, span: int) -> list[str]:
        """Names of the key ranges that hold a key of ``batch``."""
        numbers = batch.select(F.call_function("div", F.col(key), F.lit(span))).distinct().collect()
        return [f"{KEY_RANGE}{span}={NULL_RANGE if n is None else n}" for (n,) in numbers]

    def read_touched(self, table: str, batch: DataFrame, key: str, span: int) -> DataFrame | None:
        """Stored rows of the key ranges that ``batch`` touches; None if there are none.

        A table that is not kept in ranges of that span is read whole.
        """
        if not self.exists(table):
            return None
        whole, ranges = self._live_parts(table, self.current_version(table))
        if whole or not all(name.startswith(f"{KEY_RANGE}{span}=") for name in ranges):
            return self.read(table)
        stored = [ranges[name] for name in self._touched(batch, key, span) if name in ranges]
        return self.spark.read.parquet(*stored) if stored else None

    # writing -------------------------------------------------------------
    def _next_path(self, table: str, kind: str = "v") -> str:
        versions = self._versions(table)
        nxt = (max(v for v, _, _ in versions) + 1) if versions else 1
        return f"{self.folder(table)}/{kind}{nxt:08d}"

    def is_committed(self, table: str, version: int) -> bool:
        return version in self._committed(table)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                version: int | None = None, kind: str = "v") -> str:
        """Write ``df`` as the table's next version; it becomes current on commit.

        With an explicit ``version`` (the number of a run or of a stream's batch)
        the write is idempotent: a version already committed is left as it is, so
        a repeated run or batch does not apply twice.
        """
        if version is not None:
            if self.is_committed(table, version):
                return self.path(table, version)
            # Each attempt gets its own folder; an attempt that died mid-write
            # stays uncommitted and is never read.
            target = f"{self.folder(table)}/{kind}{version:08d}-{uuid.uuid4().hex}"
        else:
            target = self._next_path(table, kind)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def append(self, table: str, df: DataFrame) -> str:
        """Add ``df`` to the current rows as a folder of its own; stored rows are not rewritten.

        After many small appends, ``replace(table, read(table))`` merges their files.
        """
        if not self.exists(table):
            return self.replace(table, df)
        target = self._next_path(table, "a")
        df.write.mode("errorifexists").parquet(target)
        return target

    def upsert(self, table: str, batch: DataFrame, key: str, span: int | None = None,
               version: int | None = None) -> None:
        """Rows of ``batch`` replace stored rows with the same key; the rest are kept.

        With a ``span``, the table is kept in ranges of that many whole-number
        keys, and only the ranges that the batch touches are read and rewritten. A
        table kept otherwise is rewritten once, into such ranges.
        """
        if version is not None and self.is_committed(table, version):
            return
        current = self.read_or_none(table)
        if span is None:
            self.replace(table, merge.upsert(current, batch, key), version=version)
            return
        key_range = F.call_function("div", F.col(key), F.lit(span))
        batch = batch.persist()
        touched = self._touched(batch, key, span)
        whole, ranges = ([], {}) if current is None else self._live_parts(table, self.current_version(table))
        column = f"{KEY_RANGE}{span}"
        kind = "p" if ranges and not whole and all(name.startswith(f"{column}=") for name in ranges) else "v"
        if kind == "p":
            stored = [ranges[name] for name in touched if name in ranges]
            current = self.spark.read.parquet(*stored) if stored else None
        merged = merge.upsert(current, batch, key)
        if kind == "p" or touched or (current is not None and not current.isEmpty()):
            # Several tasks write a range, each its own part of the keys.
            part = F.call_function("div", F.col(key), F.lit(max(1, span // RANGE_PARTS)))
            self.replace(table, merged.withColumn(column, key_range).repartition(column, part), [column], version, kind)
        else:  # no rows at all: a table without ranges still keeps the columns
            self.replace(table, merged, version=version)
        batch.unpersist()
