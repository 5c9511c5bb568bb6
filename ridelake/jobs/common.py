"""Helpers shared by the jobs: the model graph of a landing folder and its warehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.models import ModelGraph
from ridelake.session import apply_session_defaults, new_work_dir, shared_dir
from ridelake.sources.raw import RawTables
from ridelake.sources.store import TableStore

WAREHOUSE_SETTING = "spark.ridelake.warehouse"


def models(spark: SparkSession, root: str) -> ModelGraph:
    apply_session_defaults(spark)
    return ModelGraph(RawTables(spark, root))


def warehouse(spark: SparkSession, root: str) -> TableStore:
    """The lasting tables built from one landing folder.

    They lie in the folder that ``spark.ridelake.warehouse`` names, one for each
    landing folder, or else in a folder of their own below the shared folder.
    """
    named = spark.conf.get(WAREHOUSE_SETTING, None)
    if named:
        return TableStore(spark, named)
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/ridelake/warehouse/{digest}")


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    """An empty store for a job that must start from no stored state."""
    return TableStore(spark, new_work_dir(spark, purpose))


def write_and_read(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Replace a warehouse table with ``df`` and return the committed table."""
    store = warehouse(spark, root)
    store.replace(name, df)
    return store.read(name)
