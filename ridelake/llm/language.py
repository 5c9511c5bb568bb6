"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. One binary classifier per
position, over the byte trigrams of a text's letters, tells the languages with
a plus there from those with a minus. A text gets the language whose codeword
has the least total loss against all the answers, so a few wrong answers do
not change the result; a runner-up close behind marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import columns, map_batches, mix, text_slices

BUCKETS = 1 << 16
UNDETERMINED = "und"

# Letters count in lower case; other ASCII characters all read as a space.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray     # language x position, +1 or -1
    weights: np.ndarray   # trigram bucket x position; the last bucket counts for nothing


def codewords(n: int) -> np.ndarray:
    """Codewords for ``n`` languages that differ in many positions.

    Up to six languages get every way to split them in two. More get ten times
    log2(n) random splits, the best of 50 fixed draws by least distance.
    """
    if n <= 6:
        splits = [s for s in product((1, -1), repeat=n) if s[:1] == (1,) and -1 in s]
        return np.array(splits, np.float32).reshape(len(splits), n).T
    def least_distance(codes):
        same = codes @ codes.T
        return -np.max(same - np.eye(n) * codes.shape[1] * 2)
    draws = (np.random.default_rng(k).choice([-1, 1], (n, ceil(10 * log2(n)))) for k in range(50))
    return max(draws, key=least_distance).astype(np.float32)


def _trigrams(texts) -> np.ndarray:
    """The bucket of the trigram at each byte; ``BUCKETS`` where none starts."""
    data = _LETTER[texts.data].astype(np.uint64)
    bucket = np.full(len(data), BUCKETS, np.int64)
    if len(data) < 3:
        return bucket
    gram = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    bucket[:-2] = np.where(gram == 0x202020, BUCKETS, mix(gram) % np.uint64(BUCKETS))
    for back in (1, 2):  # trigrams do not run from one text into the next
        ends = texts.bounds[1:] - back
        bucket[ends[ends >= 0]] = BUCKETS
    return bucket


def train(docs: DataFrame, per_language: int = 5000, id_column: str = "doc_id",
          text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit the classifiers on about ``per_language`` labelled texts of each language.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Rows without text or language are left out. Only trigram counts, at most
    ``BUCKETS`` per language, reach the driver.
    """
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 30)).alias("draw"))
    sizes = dict(known.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((BUCKETS + 1, 0), np.float32))
    number = F.create_map(*[F.lit(x) for i, l in enumerate(languages) for x in (l, i)])
    limit = F.create_map(*[F.lit(x) for l in languages
                           for x in (l, int(min(1, per_language / sizes[l]) * (1 << 30)))])
    sample = known.where(F.col("draw") < limit[F.col("lang")]).select(
        "text", number[F.col("lang")].alias("lang"))

    def count(batch):
        lang = batch.column("lang").to_numpy()
        for rows, texts in text_slices(batch.column("text")):
            owner = np.repeat(lang[rows], np.diff(texts.bounds)).astype(np.int64)
            cell, n = np.unique(owner * (BUCKETS + 1) + _trigrams(texts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cell, "n": n.astype(np.int64)})

    counts = (map_batches(sample, count, "cell long, n long").groupBy("cell")
              .agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(len(languages) * (BUCKETS + 1))
    table[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    table = table.reshape(len(languages), -1)[:, :BUCKETS] + 0.5
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    plus, minus = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = (np.log(shares.T @ (plus / plus.sum(axis=0)))
               - np.log(shares.T @ (minus / minus.sum(axis=0))))
    return LanguageModel(languages, codes, np.vstack([weights, np.zeros(codes.shape[1])]).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) of every row's whole text.

    ``score`` is the share of the best language when each one weighs the
    exponent of its negative loss; under 0.9 the text counts as ambiguous.
    A text that is NULL or has no letter is ``und`` with score 0. Ids are
    passed through, whether NULL or repeated.
    """
    def predict(batch):
        lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
        for rows, texts in text_slices(batch.column("text")):
            full = texts.bounds[:-1] < texts.bounds[1:]
            answers = np.zeros((len(full), model.codes.shape[1]))
            if full.any():
                answers[full] = np.add.reduceat(model.weights[_trigrams(texts)],
                                                texts.bounds[:-1][full], axis=0)
            loss = np.stack([np.logaddexp(0, -answers * code).sum(axis=1) for code in model.codes], axis=1)
            share = np.exp(loss.min(axis=1, keepdims=True) - loss)
            score = np.where(lettered[rows], 1 / share.sum(axis=1), 0.0)
            best = np.array(model.languages, object)[loss.argmin(axis=1)]
            yield pa.RecordBatch.from_pydict(columns(batch, rows, ["id"]) | {
                "lang_pred": pa.array(np.where(lettered[rows], best, UNDETERMINED), pa.string()),
                "score": score, "ambiguous": score < 0.9})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not model.languages:
        return source.select(F.col("id").alias(id_column), F.lit(UNDETERMINED).alias("lang_pred"),
                             F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    kind = source.schema["id"].dataType.simpleString()
    return map_batches(source, predict, f"id {kind}, lang_pred string, score double, ambiguous boolean") \
        .withColumnRenamed("id", id_column)
