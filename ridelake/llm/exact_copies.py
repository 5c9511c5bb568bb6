"""Exact copies of texts, found by comparing full byte strings in radix tries.

Texts are dealt out by length and content hash, so that copies meet in one task.
Each task puts all its texts into one compressed trie, in the order of their
bytes. A terminal node holds the id of the row that stays and the number of rows
with its text. Once the texts have passed a subtree, nothing more can reach it:
it is given out and let go, so memory holds a batch of texts and one path. The
sort before it spills to disk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.text import map_tasks
from ridelake.session import shared_dir

# A task that combines copies before the shuffle passes them on after this many bytes.
COMBINE_BYTES = 32 << 20


def merge(a: tuple, b: tuple) -> tuple:
    """(largest owner, rows, rows of that owner) of two sets of rows with one text."""
    if a[0] == b[0]:
        return a[0], a[1] + b[1], a[2] + b[2]
    top = b if a[0] is None or b[0] is not None and b[0] > a[0] else a
    return top[0], a[1] + b[1], top[2]


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings in a compressed trie: each edge holds the bytes to its node."""

    def __init__(self):
        self.root = [{}, None]  # [edge, node] by the edge's first byte; the terminal's value

    def add(self, text: bytes, value: tuple) -> None:
        """Merge (largest owner, rows, rows of that owner) into the text's terminal node."""
        node, at = self.root, 0
        while at < len(text):
            child = node[0].get(text[at])
            if child is None:
                node[0][text[at]] = [text[at:], [{}, value]]
                return
            edge, below = child
            if not text.startswith(edge, at):
                shared = shared_length(edge, text[at:at + len(edge)])
                below = [{edge[shared]: [edge[shared:], below]}, None]
                edge = edge[:shared]
                node[0][text[at]] = [edge, below]
            node, at = below, at + len(edge)
        node[1] = merge(node[1], value) if node[1] else value

    def items(self, start: bytes = b"", node: list | None = None) -> Iterator[tuple[bytes, tuple]]:
        """Every text below a node with the value of its terminal node."""
        stack = [(start, node or self.root)]
        while stack:
            text, (children, terminal) = stack.pop()
            if terminal:
                yield text, terminal
            stack += [(text + edge, child) for edge, child in children.values()]

    def release(self, last: bytes) -> Iterator[tuple[bytes, tuple]]:
        """Take out and give every text but ``last``, the greatest one in the trie."""
        node, at = self.root, 0
        while at < len(last):
            if node[1]:
                yield last[:at], node[1]
            edge, below = node[0].pop(last[at])
            for other, child in node[0].values():
                yield from self.items(last[:at] + other, child)
            node[:] = {last[at]: [edge, below]}, None
            node, at = below, at + len(edge)


def _batch(rows: Iterable[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    """Rows of (text or its hash, owner, rows, ties) as an Arrow batch."""
    rows = list(rows)
    first = pa.binary() if names[0] == "text" else pa.string()
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([first, id_type, pa.int64(), pa.int64()])],
        names=names)


def _combine(batches):
    """One row for each text in a task, or in each ``COMBINE_BYTES`` of its texts."""
    names, trie, held, id_type = ["text", "owner", "rows", "ties"], RadixTrie(), 0, None
    for batch in batches:
        id_type = batch.column("owner").type
        for text, owner in zip(*(c.to_pylist() for c in batch.columns)):
            trie.add(text, (owner, 1, 1))
            held += len(text)
            if held > COMBINE_BYTES:
                yield _batch(((text, *value) for text, value in trie.items()), names, id_type)
                trie, held = RadixTrie(), 0
    if id_type:
        yield _batch(((text, *value) for text, value in trie.items()), names, id_type)


def _repeated(found: Iterable[tuple[bytes, tuple]], id_type: pa.DataType) -> pa.RecordBatch:
    rows = ((sha256(text).hexdigest(), *value) for text, value in found if value[1] > 1)
    return _batch(rows, ["text_sha256", "keep_id", "group_size", "ties"], id_type)


def _owners(batches):
    """Texts with more than one row, from a task's texts in the order of their bytes."""
    trie, id_type = RadixTrie(), None
    for batch in batches:
        id_type = batch.column("owner").type
        text = None
        for text, *value in zip(*(c.to_pylist() for c in batch.columns)):
            trie.add(text, tuple(value))
        if text is not None:
            yield _repeated(trie.release(text), id_type)
    if id_type:
        yield _repeated(trie.items(), id_type)


def repeated_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text of more than one row: its SHA-256, largest id, rows, and rows with that id."""
    texts = docs.select(F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("text"),
                        F.col(id_column).alias("owner"))
    id_type = texts.schema["owner"].dataType.simpleString()
    dealt = (map_tasks(texts, _combine, f"text binary, owner {id_type}, rows long, ties long")
             .repartition(F.octet_length("text"), F.xxhash64("text")).sortWithinPartitions("text"))
    return map_tasks(dealt, _owners, f"text_sha256 string, keep_id {id_type}, group_size long, ties long")


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with text_sha256, keep_id, group_size and kept beside its own columns.

    Texts are equal when their bytes are; NULL counts as empty. Of the rows
    with one text, the one with the largest id (of any type) stays; a NULL id is below all
    others, and of rows that repeat both id and text one stays. Columns of the
    input that have one of the four names are replaced.
    """
    shared_dir(docs.sparkSession)
    shared = repeated_texts(docs, id_column, text_column).checkpoint()
    names = ["text_sha256", "keep_id", "group_size", "kept"]
    rows = docs.drop(*names).withColumn(
        "text_sha256", F.sha2(F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8"), 256))
    kept = F.col("_size").isNull() | F.col(id_column).eqNullSafe(F.col("_owner"))
    if not shared.where("ties > 1").isEmpty():
        twins = Window.partitionBy("text_sha256", id_column).orderBy("text_sha256")
        kept &= F.row_number().over(twins) == 1
    owners = shared.select("text_sha256", F.col("keep_id").alias("_owner"), F.col("group_size").alias("_size"))
    return (rows.join(owners, "text_sha256", "left")
            .withColumn("kept", kept)
            .withColumn("keep_id", F.when(F.col("_size").isNull(), F.col(id_column)).otherwise(F.col("_owner")))
            .withColumn("group_size", F.coalesce("_size", F.lit(1)).cast("long"))
            .select(*rows.columns, *names[1:]))
