"""Reading the raw landed tables with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import LOADED_AT, RAW_SCHEMAS


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table by logical name, read with its declared schema.

    The declared schema is given to the reader, so only declared columns are
    read, pruning and filter pushdown reach the parquet scan, and a file whose
    column cannot be read as the declared type fails the read.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any parquet table under ``root`` by name, with its stored schema."""
    return spark.read.parquet(raw_path(root, name))


class RawTables:
    """Lazy accessor for the six raw tables of one landing folder.

    With ``loaded_before`` the tables hold only the rows that had landed by then.
    """

    def __init__(self, spark: SparkSession, root: str, loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.loaded_before = loaded_before
        self._cache: dict[str, DataFrame] = {}

    def before(self, run_at: dt.datetime) -> RawTables:
        """The same tables as a run at this time sees them."""
        return RawTables(self.spark, self.root, run_at)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            rows = read_raw(self.spark, self.root, name)
            if self.loaded_before is not None:
                rows = rows.where(F.col(LOADED_AT) < F.lit(self.loaded_before))
            self._cache[name] = rows
        return self._cache[name]

    @property
    def cities(self) -> DataFrame:
        return self["cities_raw"]

    @property
    def drivers(self) -> DataFrame:
        return self["drivers_raw"]

    @property
    def riders(self) -> DataFrame:
        return self["riders_raw"]

    @property
    def trips(self) -> DataFrame:
        return self["trips_raw"]

    @property
    def payments(self) -> DataFrame:
        return self["payments_raw"]

    @property
    def events(self) -> DataFrame:
        return self["driver_status_events_raw"]
