"""A corpus mixed from its sources at target weights, in blocks of words.

The documents of a source, one after another, are cut into blocks of a fixed
number of words. Every output shard draws how many of its slots each source
gets from one multinomial distribution. The slots of a source are numbered
through all shards, and a pseudorandom permutation of its block numbers, a new
one for each pass, tells which block fills a slot. Blocks and slots meet in a
join on the block number, so no shard looks at any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.text import columns, map_batches, mix, text_slices
from ridelake.session import shared_dir

BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
# Documents of a source are laid out in this many hashed stretches, each sorted in a task of its own.
STRETCHES = 4096


@dataclass
class Share:
    """What the mix takes of one source: ``target`` words through ``slots`` blocks."""

    source: str | None
    size: int
    target: float

    @property
    def words(self) -> int:
        return round(self.target)

    @property
    def blocks(self) -> int:
        return -(-self.size // BLOCK_WORDS)

    @property
    def slots(self) -> int:
        passes, rest = divmod(self.words, max(self.size, 1))
        return passes * self.blocks + min(-(-rest // BLOCK_WORDS), self.blocks)


def shares(sizes: dict[str | None, int], weights: list[float], most: float) -> list[Share]:
    """Targets that share out the words of all sources by weight.

    Sources come in code point order with NULL last, and the weights repeat
    over them. A target stops at ``most`` times its source's size, and what is
    over is shared by weight among the others until no target is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        target |= {s: most * sizes[s] if s in full else weight[s] * unit for s in full or free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return [Share(s, sizes[s], target[s]) for s in names]


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Places of ``index`` in a fixed pseudorandom permutation of 0 to n - 1.

    Four Feistel rounds permute the next larger power of four; a place that is
    not below n is permuted again until it is.
    """
    half = np.uint64(max(1, -(-int(n - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = np.array(index, np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64(seed * 4 + turn << 20)) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def word_counts(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(id, source, size) of every row; the size is its words, 0 for NULL."""
    def count(batch):
        for rows, texts in text_slices(batch.column("text")):
            yield pa.RecordBatch.from_pydict(columns(batch, rows, ["id", "source"]) | {"size": texts.counts})

    source = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                         F.col(text_column).alias("text"))
    return map_batches(source, count, f"id {source.schema['id'].dataType.simpleString()}, source string, size long")


def lay_out(sized: DataFrame) -> DataFrame:
    """Add ``start``, the words of the source before each document.

    Documents are in the order of a hash of their id, then of the id.
    """
    same = Window.partitionBy("id", "source", "size").orderBy("id")
    placed = sized.withColumn("row", F.row_number().over(same)).withColumn("stretch", F.pmod(F.xxhash64("id"), F.lit(STRETCHES)))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (placed.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
                 .select(F.col("source").alias("_source"), F.col("stretch").alias("_stretch"),
                         F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("source", "stretch").orderBy("id", "size", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    return (placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(stretches, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("stretch") == F.col("_stretch")))
            .withColumn("start", F.col("offset") + F.col("inside"))
            .drop("stretch", "_stretch", "_source", "inside", "offset"))


def slots(spark, plan: list[Share], seed: int = 0) -> DataFrame:
    """(shard, number, pass, block, words): the block that fills each slot of the mix.

    ``number`` is the source's place in the plan. Slots that a source draws
    beyond its share stay empty, and those that it lacks form closing shards,
    so the words taken of each source are its target, rounded.
    """
    need = np.array([s.slots for s in plan], np.int64)
    total = int(need.sum())
    chance = need / max(total, 1)
    size = SHARD_SLOTS

    def draw(batch):
        for shard in batch.column(0).to_pylist():
            room = min(size, total - shard * size)
            got = np.random.default_rng([seed, shard]).multinomial(room, chance)
            yield pa.RecordBatch.from_pydict({
                "shard": np.full(len(need), shard), "number": np.arange(len(need), dtype=np.int32), "n": got})

    if not total:
        return spark.createDataFrame([], "shard long, number int, pass int, block long, words long")
    shards = -(-total // size)
    drawn = map_batches(spark.range(shards), draw, "shard long, number int, n long")
    so_far = Window.partitionBy("number").orderBy("shard")
    quota = F.element_at(F.array(*[F.lit(int(n)) for n in need]), F.col("number") + 1)
    ends = drawn.withColumn("end", F.sum("n").over(so_far)).select(
        "shard", "number", (F.col("end") - F.col("n")).alias("from"), F.least("end", quota).alias("to"))
    lacking = ends.groupBy("number").agg(F.max("to").alias("from")).select(
        F.lit(shards).cast("long").alias("shard"), "number", "from", quota.alias("to"))
    runs = ends.unionByName(lacking).where(F.col("from") < F.col("to"))

    def choose(batch):
        for shard, number, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
            share = plan[number]
            slot = np.arange(start, stop)
            turn, place = np.divmod(slot, share.blocks)
            # The last block may be short; it ends every pass, and the others are permuted.
            block = place.copy()
            for t in np.unique(turn):
                inner = (turn == t) & (place < share.blocks - 1)
                block[inner] = permuted(place[inner], share.blocks - 1, seed + number * 1000 + int(t))
            words = np.minimum(BLOCK_WORDS, share.size - block * BLOCK_WORDS)
            rest = share.words % share.size
            last = slot == share.slots - 1
            if rest:
                words[last] = np.minimum(words[last], rest - place[last] * BLOCK_WORDS)
            yield pa.RecordBatch.from_pydict({
                "shard": np.full(len(slot), shard), "number": np.full(len(slot), number, np.int32),
                "pass": turn.astype(np.int32), "block": block, "words": words})

    return map_batches(runs, choose, "shard long, number int, pass int, block long, words long")


def parts(laid: DataFrame, plan: list[Share], seed: int = 0) -> DataFrame:
    """Stretches of documents that the mix takes: their rows with pass, from and to.

    ``from`` and ``to`` number the document's words. A document that nothing is
    taken of keeps rows with NULL there.
    """
    number = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s.source)), i) for i, s in enumerate(plan)],
                        F.lit(-1))
    last = F.greatest(F.col("start") + F.col("size") - 1, F.col("start"))
    pieces = laid.withColumn("number", number).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))))
    head = F.col("block") * BLOCK_WORDS - F.col("start")
    begin, end = F.greatest(head, F.lit(0)), F.least(head + F.col("words"), F.col("size"))
    used = F.col("words").isNotNull() & (begin < end)
    # Slots grow with the corpus, though Spark would guess from the few shards that they can be broadcast.
    return (pieces.join(slots(laid.sparkSession, plan, seed).hint("merge"), ["number", "block"], "left")
            .select(*laid.columns, "pass", F.when(used, begin).alias("from"), F.when(used, end).alias("to")))


def plan_mix(docs: DataFrame, weights: list[float], most: float = 3.0, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, list[Share]]:
    """Documents laid out by source, (id, source, size, row, start), and the share of each source.

    One row per source reaches the driver. ``row`` tells apart rows that agree
    in all else.
    """
    shared_dir(docs.sparkSession)
    sized = word_counts(docs, id_column, text_column, source_column).checkpoint()
    sizes = dict(sized.groupBy("source").agg(F.sum("size")).collect())
    return lay_out(sized), shares(sizes, weights, most)


def taken_words(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0,
                **names: str) -> DataFrame:
    """(id, source, size, source_size, target, taken) of every row.

    ``taken`` counts the document's words in the mix, repeats included. A NULL
    or empty text has size 0. Rows with a NULL or repeated id count one by one.
    """
    laid, plan = plan_mix(docs, weights, most, **names)
    totals = docs.sparkSession.createDataFrame(
        [(s.source, s.size, float(s.target)) for s in plan], "_source string, source_size long, target double")
    taken = (parts(laid, plan, seed).groupBy(*laid.columns)
             .agg(F.coalesce(F.sum(F.col("to") - F.col("from")), F.lit(0)).alias("taken")))
    return (taken.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("_source")))
            .select("id", "source", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0,
                    id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """The mix as documents: a row for each pass through a document, with the text taken.

    A pass that takes a whole document keeps its text as it is; otherwise the
    text is that between the first and last word of each stretch, one stretch
    to a line. Other columns are carried along. Rows with a NULL id are left
    out, and rows that share an id share its stretches.
    """
    laid, plan = plan_mix(docs, weights, most, id_column, text_column, source_column)
    cuts = (parts(laid, plan, seed).where("from IS NOT NULL").groupBy("id", "pass")
            .agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("cuts"), F.max("size").alias("size"))
            .withColumnsRenamed({"id": "_id", "size": "_size", "cuts": "_cuts"}).drop("pass"))
    rows = docs.join(cuts, F.col(id_column) == F.col("_id")).drop("_id")
    names = docs.columns

    def cut(batch):
        at = batch.schema.get_field_index(text_column)
        texts = [_cut(t, size, c) for t, size, c in zip(
            *(batch.column(name).to_pylist() for name in (text_column, "_size", "_cuts")))]
        batch = batch.set_column(at, text_column, pa.array(texts, pa.string()))
        yield batch.select(names)

    return map_batches(rows, cut, docs.schema)


def _cut(text: str, size: int, cuts: list[dict]) -> str:
    merged = []
    for start, stop in ((c["from"], c["to"]) for c in cuts):
        if merged and merged[-1][1] == start:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    if merged == [[0, size]]:
        return text
    (_, words), = text_slices(pa.array([text]), size=len(text) * 4 + 1)
    data = words.data.tobytes()
    return b"\n".join(data[words.starts[a]:words.ends[b - 1]] for a, b in merged if a < b <= len(words)).decode()
