"""Ranked lexical search: posting lists in blocks of similar documents, with exact bounds.

Documents become vectors of whole-number term scores. A task takes some thousand
of them at a time, puts similar ones next to each other and cuts each term's
posting list, in that order, into short blocks. A block's summary is the largest
score in it of every term that some query asks for together with the list's own, so
a query's score of the summary is never below that of a document in the block. A query walks the lists of its weightiest terms,
scores the documents of a block only if the summary could still reach its best
results, and stops when the terms that are left could not reach them together.

The best scores in a small sample of documents serve as a first limit. They only
save work: whatever the limit, no document that belongs to the result is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.text import Terms, columns, map_batches, map_tasks, text_slices
from ridelake.session import shared_dir

# Queries that are answered in one pass over the documents.
QUERY_BLOCK = 512
# Documents whose lists are blocked together, and cells of their table of scores at most.
SEGMENT_DOCS = 4096
SEGMENT_CELLS = 1 << 25
LIST_BLOCK = 16
# Documents that the others are compared with to order them by similarity.
PIVOTS = 64
# About this many documents give the first limits.
SAMPLE_DOCS = 16_384


class Queries:
    """The terms of some queries.

    ``vocabulary`` holds the distinct ones as sorted hashes, ``terms`` each
    query's own with their repeats, and ``together`` for every term all terms of
    the queries that have it.
    """

    def __init__(self, items: pa.Table):
        self.ids, found = items.column(0), []
        for _, terms in text_slices(items.column(1).combine_chunks(), lower=True, kind=Terms):
            hashes = terms.hashes()
            found += [hashes[a:b] for a, b in zip(terms.first[:-1], terms.first[1:])]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        counted = [np.unique(f, return_counts=True) for f in found]
        self.terms = [np.searchsorted(self.vocabulary, hashes) for hashes, _ in counted]
        self.repeats = [n for _, n in counted]
        having: list[list[np.ndarray]] = [[] for _ in self.vocabulary]
        for terms in self.terms:
            for term in terms:
                having[term].append(terms)
        self.together = [np.unique(np.concatenate(terms)) for terms in having]


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, counts): all terms of a document, and how often each term of the vocabulary occurs."""
    size = len(vocabulary)

    def read(batch):
        for rows, found in text_slices(batch.column("text"), lower=True, kind=Terms):
            hashes = found.hashes()
            at = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
            known = vocabulary[at] == hashes
            cells, counts = np.unique(found.owner[known] * size + at[known], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(len(found.counts) + 1) * size), pa.int32())
            yield pa.RecordBatch.from_pydict(columns(batch, rows, ["id"]) | {
                "n": found.counts.astype(np.int64),
                "terms": pa.ListArray.from_arrays(ends, pa.array(cells % size, pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})

    id_type = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, read, f"id {id_type}, n long, terms array<int>, counts array<int>").where("n > 0")


class Segment:
    """Documents in order of similarity, and the blocked posting lists of their terms."""

    def __init__(self, scores: np.ndarray, together: list[np.ndarray]):
        self.together = together
        length = np.sqrt(np.square(scores, dtype=np.float32).sum(axis=1)) + 1
        unit = scores / length[:, None].astype(np.float32)
        pivots = unit[:: max(1, len(unit) // PIVOTS)]
        self.order = np.argsort((unit @ pivots.T).argmax(axis=1), kind="stable")
        self.scores = scores[self.order]
        self.largest = self.scores.max(axis=0)
        term, self.postings = np.nonzero(np.ascontiguousarray(self.scores.T))
        self.ends = np.searchsorted(term, np.arange(scores.shape[1] + 1))
        self.summaries: dict[int, np.ndarray] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The term's documents, and the summary of every LIST_BLOCK of them."""
        docs = self.postings[self.ends[term]:self.ends[term + 1]]
        if term not in self.summaries:
            self.summaries[term] = np.maximum.reduceat(
                self.scores[np.ix_(docs, self.together[term])], np.arange(0, len(docs), LIST_BLOCK), axis=0)
        return docs, self.summaries[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, limit: int, k: int,
             ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` documents that score ``limit`` or more, the best first, and their scores."""
        reach = weights * self.largest[terms]
        order = np.argsort(-reach)
        left = np.cumsum(reach[order][::-1])[::-1]
        found, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = np.zeros(len(self.scores), bool)
        for i, rest in zip(order, left):
            if rest < limit or not reach[i]:
                break
            docs, summaries = self.blocks(terms[i])
            own = np.searchsorted(self.together[terms[i]], terms)
            open_blocks = summaries[:, own].astype(np.int64) @ weights >= limit
            docs = docs[np.repeat(open_blocks, LIST_BLOCK)[:len(docs)]]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            new = self.scores[np.ix_(docs, terms)].astype(np.int64) @ weights
            found, score = np.append(found, self.order[docs[new >= limit]]), np.append(score, new[new >= limit])
            if len(found) > k:
                top = np.lexsort((ties[found], -score))[:k]
                found, score = found[top], score[top]
            if len(found) == k:
                limit = max(limit, int(score.min()))
        return found, score


def _segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of at most ``size``."""
    held, rows = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, size - rows)
            held, rows, batch = [*held, part], rows + len(part), batch.slice(len(part))
            if rows == size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(vectors: DataFrame, queries: Queries, weights: list[np.ndarray], norm: tuple[int, int],
            limits: list[int], k: int) -> DataFrame:
    """(query, id, score): from every segment, a query's best documents that reach its limit."""
    n_docs, n_terms = norm
    wanted, together, width = queries.terms, queries.together, len(queries.vocabulary)
    size = max(1, min(SEGMENT_DOCS, SEGMENT_CELLS // width))

    def search(batches):
        reached = list(limits)
        for rows in _segments(batches, size):
            n = rows["n"].to_numpy()
            terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
            owner = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
            often = counts.flatten().to_numpy().astype(np.int64)
            damping = 25 + 75 * n * n_docs // n_terms
            scores = np.zeros((len(n), width), np.int32)
            scores[owner, terms.flatten().to_numpy()] = 1_000_000_000 * often // (1000 * often + 8 * damping[owner])
            segment = Segment(scores, together)
            ids = rows["id"].combine_chunks()
            ties = np.empty(len(n), np.int64)
            ties[pc.sort_indices(ids).to_numpy()] = np.arange(len(n))
            for query, weight in enumerate(weights):
                docs, score = segment.best(wanted[query], weight, reached[query], k, ties)
                if len(docs):
                    if len(docs) == k:
                        reached[query] = max(reached[query], int(score.min()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(docs), query, np.int32)), ids.take(pa.array(docs)), pa.array(score)],
                        ["query", "id", "score"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return _best(map_tasks(vectors, search, f"query int, id {id_type}, score long"), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answer(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Results of one block of queries, (item, rank, id, score)."""
    spark = docs.sparkSession
    queries = Queries(items.toArrow())
    schema = f"item {items.schema[0].dataType.simpleString()}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long"
    if not len(queries.vocabulary):
        return spark.createDataFrame([], schema)
    vectors = _vectors(docs, queries.vocabulary).checkpoint()
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs:
        return spark.createDataFrame([], schema)
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])
    weights = [weight[terms] * n for terms, n in zip(queries.terms, queries.repeats)]
    norm = (n_docs, n_terms)
    share = F.pmod(F.xxhash64("id"), F.lit(-(-n_docs // SAMPLE_DOCS))) == 0
    first = _search(vectors.where(share), queries, weights, norm, [1] * len(weights), k)
    limits = [1] * len(weights)
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        limits[query] = score
    found = _search(vectors, queries, weights, norm, limits, k)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(weights)), pa.int32()), "item": queries.ids}))
    return found.join(names, "query").select("item", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` documents of ``docs`` that suit each item's text best.

    Terms are runs of letters, digits and characters beyond ASCII, A to Z in lower
    case. A term weighs more the fewer documents hold it; in a document it counts
    by its occurrences, with less gain from each further one and in longer texts.
    All scores are whole numbers and exact. Equal scores rank by ascending id, a
    NULL id last. Only documents above 0 are returned; NULL and empty texts have no
    terms. Items are answered in blocks, so their number is not limited.

    Terms are compared by 64-bit hashes.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(item_column, item_text)
    blocks = -(-items.count() // QUERY_BLOCK)
    numbered = items.withColumn("block", F.pmod(F.xxhash64(item_column, item_text), F.lit(max(1, blocks))))
    found = None
    for block in range(max(1, blocks)):
        part = _answer(docs, numbered.where(F.col("block") == block).select(item_column, item_text), k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
