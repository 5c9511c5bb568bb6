"""Token counts of byte-level byte-pair vocabularies, without making any tokens.

Merging adjacent pairs is the whole cost of such a tokenizer. Each merge makes
one symbol of two, so a piece of text has as many tokens as it has bytes, less
the merges that apply. No identifiers or strings are built on the way.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import columns, map_batches

# The split rule of byte-level vocabularies: contractions, words, numbers, marks, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Between any character and a space before visible text, pieces always part.
CUT = regex.compile(r"(?= \S)")
CACHED = 1_000_000


def merge_count(piece: bytes, merges: dict) -> int:
    """How many merges apply to a piece, lowest rank first and then leftmost.

    ``merges`` maps a pair of symbols to (rank, merged symbol); single bytes
    are the symbols 0 to 255. Symbols form a linked list, and a heap holds
    every adjacent pair that merges; an entry is stale, and skipped, when a
    neighbour has merged since. A piece of n bytes takes n log n steps.
    """
    symbols = list(piece)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        if found := merges.get((symbols[i], symbols[i + 1])):
            heap.append((found[0], i, found[1]))
    heapq.heapify(heap)
    merged = 0
    while heap:
        _, i, made = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n:
            continue
        found = merges.get((symbols[i], symbols[j]))
        if not found or found[1] != made:
            continue
        merged += 1
        symbols[i], symbols[j] = made, None
        after[i] = right = after[j]
        left = before[i]
        if right < n:
            before[right] = i
            if found := merges.get((made, symbols[right])):
                heapq.heappush(heap, (found[0], i, found[1]))
        if left >= 0 and (found := merges.get((symbols[left], made))):
            heapq.heappush(heap, (found[0], left, found[1]))
    return merged


class Vocabulary(dict):
    """Merge ranks of a tokenizer file, and the token counts of texts seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        symbol = {c: b for b, c in enumerate(_byte_characters())}
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            made = symbol.setdefault(left + right, 256 + rank)
            self.merges[symbol[left], symbol[right]] = rank, made

    def __missing__(self, chunk: str) -> int:
        """Tokens of a chunk that starts and ends where pieces part."""
        if len(chunk) > 2 and chunk[-1] in ".," and chunk[1:-1].isalpha() and (
                chunk[0] == " " or chunk[0].isalpha()):
            count = self[chunk[:-1]] + self[chunk[-1]]
        else:
            count = 0
            for piece in PIECES.findall(chunk):
                data = piece.encode()
                count += len(data) - merge_count(data, self.merges)
        if len(self) >= CACHED:
            self.clear()
        self[chunk] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; each special token's string in it is one token."""
        parts = self.split_special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, _chunks(part))) for part in parts)


def _chunks(text: str) -> list[str]:
    parts = text.split(" ")
    if all(parts[1:]) and " " not in text[-1:] and not any(p[0].isspace() for p in parts[1:]):
        return parts[:1] + [" " + p for p in parts[1:]]
    return CUT.split(text)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable bytes stand for themselves, the others are numbered from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python worker."""
    return Vocabulary(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text; NULL counts as empty.

    ``tokenizer`` is the path of a byte-level tokenizer file that every node
    can read. Ids are passed through, whether NULL or repeated.
    """
    def count(batch):
        vocab = vocabulary(tokenizer)
        texts = batch.column("text").fill_null("")
        sizes = pa.array([vocab.count(t) for t in texts.to_pylist()], pa.int64())
        yield pa.RecordBatch.from_pydict(
            columns(batch, slice(0, len(batch)), ["id", "n_bytes"]) | {"n_tokens": sizes})

    source = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    kind = source.schema["id"].dataType.simpleString()
    return map_batches(source, count, f"id {kind}, n_bytes long, n_tokens long") \
        .withColumnRenamed("id", id_column)
