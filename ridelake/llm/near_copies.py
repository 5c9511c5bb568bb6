"""Near copies of documents: MinHash with tensored bands, then exact comparison.

A document is its set of distinct five-word shingles. Two small collections of
half keys are made from a few MinHash values, and each table of the search is
keyed by one half from either: 7 and 7 halves of two values each give 49
tables for 28 MinHash values instead of 196. At a similarity of 0.85 a pair
meets in some table with a probability of 0.9997, at 0.8 with one of 0.998.

Documents with equal sets are one class, and only classes are compared. The
classes that tables bring together form clusters. A common template can bring
many unrelated documents into one cluster, so it is parted again: two sets that
are similar enough share one of the first few of their shingles, in any order that
both use. Shingles that the cluster's smallest class lacks, and so the template
does too, come first. What still hangs together is compared by full sets, every
pair of classes, in blocks of bounded size that give no more links than they have
classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import columns, map_batches, mix, sequence_hash, stream, text_slices
from ridelake.operators.graph import connected_components
from ridelake.session import shared_dir

SHINGLE_WORDS = 5
HALVES = 7
VALUES = 2
# Shingles in one block of a cluster; a document also counts as this many.
BLOCK_SHINGLES = 200_000
DOCUMENT_COST = 100


def shingle_sets(texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than five words are one shingle."""
    hashes = texts.hashes()
    at, shingles = texts.windows(hashes, SHINGLE_WORDS)
    bounds = np.searchsorted(at, texts.first)
    sets = []
    for i, words in enumerate(texts.counts):
        if 0 < words < SHINGLE_WORDS:
            short = hashes[texts.first[i]:texts.first[i + 1]]
            sets.append(sequence_hash([short[k:k + 1] for k in range(words)]) ^ np.uint64(words))
        else:
            sets.append(np.unique(shingles[bounds[i]:bounds[i + 1]]))
    return sets


def _id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def _sketches(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, low, high, halves): set size, 128-bit hash of the set, and all half keys."""
    n = 2 * HALVES * VALUES
    factors, shifts = stream(11, n), stream(12, n)

    def sketch(batch):
        for rows, texts in text_slices(batch.column("text"), lower=True):
            sets = shingle_sets(texts)
            size = np.array([len(s) for s in sets], np.int64)
            full = size > 0
            found = np.zeros((3 + 2 * HALVES, len(sets)), np.uint64)
            if full.any():
                shingles = np.concatenate(sets)
                heads = (np.cumsum(size) - size)[full]
                least = [np.minimum.reduceat((shingles ^ b) * a, heads) for a, b in zip(factors, shifts)]
                found[0, full] = np.add.reduceat(mix(shingles), heads)
                found[1, full] = np.add.reduceat(mix(shingles ^ shifts[0]), heads)
                for k in range(2 * HALVES):
                    found[2 + k, full] = sequence_hash(least[k * VALUES:(k + 1) * VALUES])
            signed = found.view(np.int64)
            halves = pa.FixedSizeListArray.from_arrays(
                pa.array(np.ascontiguousarray(signed[2:2 + 2 * HALVES].T).ravel()), 2 * HALVES)
            yield pa.RecordBatch.from_pydict(columns(batch, rows, ["id"]) | {
                "n_shingles": size, "low": signed[0], "high": signed[1],
                "halves": halves.cast(pa.list_(pa.int64()))})

    return map_batches(docs, sketch, f"id {_id_type(docs)}, n_shingles long, low long, high long, halves array<long>")


def _to_smallest(keyed: DataFrame) -> DataFrame:
    """A link from each (member, key) to the smallest member with that key."""
    hubs = (keyed.groupBy("key").agg(F.min("member").alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("key", "hub"))
    return keyed.join(hubs, "key").where("member != hub").select("member", "hub").distinct()


def _candidates(classes: DataFrame) -> DataFrame:
    """Links between the classes that meet in some table."""
    halves = F.col("halves")
    first = F.posexplode(F.slice(halves, 1, HALVES)).alias("i", "u")
    second = F.posexplode(F.slice(halves, HALVES + 1, HALVES)).alias("j", "v")
    keyed = (classes.select("member", "halves", first).select("member", "i", "u", second)
             .select("member", F.xxhash64("i", "j", "u", "v").alias("key")))
    return _to_smallest(keyed)


def _sets(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """(id, cluster, n_shingles, shingles): the full set of every class in a cluster."""
    def read(batch):
        for rows, texts in text_slices(batch.column("text"), lower=True):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_pydict(columns(batch, rows, ["id", "cluster"]) | {
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    id_type = _id_type(docs)
    return map_batches(docs.join(members, "id").select("id", "cluster", "text"), read,
                       f"id {id_type}, cluster {id_type}, n_shingles long, shingles binary")


def first_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The part of a set that it shares with every set of ``percent`` similarity, if ordered alike.

    A set that is that similar lacks less than this many of the shingles.
    Those in ``common`` are last.
    """
    shared = np.isin(shingles, common)
    ordered = np.concatenate([shingles[~shared], shingles[shared]])
    return ordered[:len(ordered) + percent * len(ordered) // -100 + 1]


def _parted(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): the clusters, parted where no pair can be similar enough."""
    def first(batch):
        keys = [first_shingles(np.frombuffer(own, np.uint64), np.frombuffer(common, np.uint64), percent).view(np.int64)
                for own, common in zip(batch.column("shingles").to_pylist(), batch.column("common").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("cluster"), pa.array(keys, pa.list_(pa.int64()))],
            ["member", "cluster", "keys"])

    smallest = sets.groupBy("cluster").agg(F.min_by("shingles", F.struct("n_shingles", "id")).alias("common"))
    id_type = _id_type(sets)
    keyed = map_batches(sets.join(smallest, "cluster").select("id", "cluster", "shingles", "common"), first,
                        f"member {id_type}, cluster {id_type}, keys array<long>")
    keyed = keyed.select("member", "cluster", F.explode("keys").alias("shingle"))
    return connected_components(_to_smallest(keyed.select("member", F.struct("cluster", "shingle").alias("key"))),
                                "member", "hub")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union."""
    size = np.array([len(s) for s in sets])
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    row, column = np.repeat(np.arange(len(sets)), size), number[shingle]
    shared = count[shingle] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1, 1024):
        part = slice(*np.searchsorted(column, [start, start + 1024]))
        has = np.zeros((len(sets), 1024), np.float32)
        has[row[part], column[part] - start] = 1
        both += has @ has.T
    both = both.astype(np.float64)  # 100 times a large set is beyond the whole numbers of 32-bit floats
    return 100 * both >= percent * (size[:, None] + size - both)


def _links(percent: int):
    """Links that connect what is similar in a block: each class to the one it was reached from."""
    def link(table: pa.Table) -> pa.Table:
        close = similar([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        found, todo = [], np.ones(len(table), bool)
        while todo.any():
            stack = [int(todo.argmax())]
            todo[stack[0]] = False
            while stack:
                i = stack.pop()
                near = np.flatnonzero(close[i] & todo)
                todo[near] = False
                found += [(i, int(j)) for j in near]
                stack += near.tolist()
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": table["id"].take(pa.array(a, pa.int64())), "b": table["id"].take(pa.array(b, pa.int64()))})
    return link


def _verified(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between classes whose full sets are similar enough, (a, b)."""
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    sets = sets.drop("cluster").join(members, "id")
    cost = F.sum(F.col("n_shingles") + DOCUMENT_COST)
    blocks = sets.groupBy("cluster").agg(F.ceil(cost / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Each pair of blocks meets once: a set goes to its own block's pair with every other.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b != own))"))
    paired = sets.join(blocks, "cluster").withColumn("own", own).withColumn("other", other)
    return paired.select("id", "shingles", "cluster", F.least("own", "other").alias("i"),
                         F.greatest("own", "other").alias("j")) \
        .groupBy("cluster", "i", "j").applyInArrow(_links(percent), f"a {_id_type(sets)}, b {_id_type(sets)}")


def near_copies(docs: DataFrame, percent: int = 85, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row.

    A to Z count as lower case. Two documents are linked where 100 times the
    shingles that they share are at least ``percent`` times those that either
    has. ``component_id`` is the smallest id that links reach, and the document
    with that id is kept. Ids may be of any type that has an order. NULL and empty texts are linked with nothing. A row
    with a NULL id is kept if no row with an id has the same set. Rows that
    share an id are one document with the links of each.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = _sketches(docs).checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("low", "high")
               .agg(F.min("id").alias("member"), F.first("n_shingles").alias("n_shingles"),
                    F.first("halves").alias("halves"))).checkpoint()
    named = classes.where("member IS NOT NULL")
    sets = _sets(docs, connected_components(_candidates(named), "member", "hub")).checkpoint()
    links = _verified(sets, _parted(sets, percent), percent)
    components = connected_components(links, "a", "b")
    found = classes.join(components, F.col("member") == F.col("node"), "left").select(
        "low", "high", F.coalesce("component", "member").alias("component_id"))
    return (sketches.join(found, ["low", "high"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
