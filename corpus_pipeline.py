"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes (session, documents, folder) and works on what the one before
it kept. ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import exact_copies, jobs, mixing, near_copies, packing, quality
from ridelake.session import new_work_dir


ROW = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds a key by which a stage decides, as ids may be missing or repeated.

    It is a 64-bit hash of id and text: rows that agree in both fare alike.
    """
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _only_kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of the keyed ``docs`` that the decisions, with a key and kept, do not drop."""
    dropped = decisions.where("NOT kept").select(ROW).distinct()
    return docs.join(dropped, ROW, "left_anti").drop(ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no rule of the current policy."""
    rules, keyed = quality.POLICIES[quality.CURRENT_POLICY], _keyed(docs)
    return _only_kept(keyed, quality.ledger(keyed, ROW).select(ROW, (~quality.fails(rules)).alias("kept")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_copies.mark_copies(docs).where("kept").select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, linked from a similarity of 0.8 on."""
    keyed = _keyed(docs)
    return _only_kept(keyed, near_copies.near_copies(keyed, percent=80, id_column=ROW))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the shares that the sources' target weights ask for."""
    return mixing.mixed_documents(_keyed(docs), jobs.MIX_WEIGHTS, jobs.MOST_REPEATS, id_column=ROW).drop(ROW)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length, a row for each piece of a document."""
    return packing.pack(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
