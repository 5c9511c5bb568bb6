"""Corpus jobs over a folder of tables: ``documents`` and ``pages``.

Each job takes a session and the folder, works on every row of its table and
returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    exact_copies,
    language,
    licences,
    mixing,
    near_copies,
    packing,
    quality,
    repeated_passages,
    search,
    sharding,
    token_counts,
    warc,
)
from ridelake.session import new_work_dir

CONTEXT_TOKENS = 512
MIX_WEIGHTS = [1.0, 2.0, 3.0]
MOST_REPEATS = 3.0
END_ID = 1
SHARDS = 24


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the two thirds that are not held out."""
    docs = documents(spark, root)
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    found = language.identify(docs, language.train(docs.where(remainder != 1)))
    return found.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and its record read back."""
    path = f"{new_work_dir(spark, 'warc')}/archives"
    warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)

    def page(header: str):
        number = F.regexp_extract(header, r"^<urn:page:(-?\d+)>$", 1)
        return F.when(number != "", number).cast("long")

    return warc.read_archives(spark, path, payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a short context."""
    counts = token_counts.count_tokens(documents(spark, root), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and broken rules of every document, with the current policy's verdict."""
    return quality.ledger(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails(quality.BASE_RULES).alias("base_failed"),
        (~quality.fails(quality.POLICIES[quality.CURRENT_POLICY])).alias("kept"), "n_lines", "failures")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix at target weights takes."""
    mix = mixing.taken_words(documents(spark, root), MIX_WEIGHTS, MOST_REPEATS)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document is in, and which one stays."""
    return near_copies.near_copies(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack(documents(spark, root), tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The copies of every document's text, and which one stays."""
    return exact_copies.mark_copies(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices that every document holds."""
    return licences.find_notices(documents(spark, root))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    left = repeated_passages.remove_repeats(documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    return search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of nearly equal size, and the place there, of every document."""
    return sharding.shard(documents(spark, root), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
