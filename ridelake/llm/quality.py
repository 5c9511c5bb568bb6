"""Rule-based document quality: one ledger of measurements and failure bits.

Every rule is evaluated once per document. A rule that a document breaks sets
its bit in ``failures``, so any later policy, and any question of what a rule
costs, is a bitwise operation on the small ledger and needs no text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import columns, map_batches, mix, text_slices

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
REPEAT_WINDOW = 8

# Rule name to the condition that breaks it. A rule's place is its bit, so new rules go last.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}
BASE_RULES = ["few_words", "repeated_words"]

# Policy version to the rules that reject a document. Published versions never change.
POLICIES = {
    1: BASE_RULES,
    2: [*BASE_RULES, "symbol_heavy", "repeated_lines", "long_words"],
}
CURRENT_POLICY = 2

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and ``failures`` bits of every row's whole text.

    Rows keep their id, NULL and repeated ids too; a NULL text counts as one
    with no words. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside 8-word windows found
    twice or more in the text.
    """
    def measure(batch):
        for rows, texts in text_slices(batch.column("text")):
            found = _measures(texts)
            yield pa.RecordBatch.from_pydict(
                columns(batch, rows, ["id"]) | {k: found[k].astype(np.int64) for k in MEASURES})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = map_batches(source, measure, f"id {source.schema['id'].dataType.simpleString()}, "
                           + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select(F.col("id").alias(id_column), *MEASURES,
                           failures.cast("long").alias("failures"))


def _measures(texts) -> dict[str, np.ndarray]:
    lines = texts.lines()
    worded = np.searchsorted(texts.starts, lines.starts) < np.searchsorted(texts.starts, lines.ends)
    owner = lines.owner[worded]
    seen = np.unique(mix(lines.hashes()[worded] + mix(owner)), return_index=True)[1]
    again = np.ones(len(owner), bool)
    again[seen] = False

    at, window = texts.windows(texts.hashes(), REPEAT_WINDOW)
    _, group, count = np.unique(mix(window + mix(texts.owner[at])), return_inverse=True,
                                return_counts=True)
    at = at[count[group] > 1]
    cover = np.zeros(len(texts) + 1, np.int64)
    cover[at] += 1
    cover[at + REPEAT_WINDOW] -= 1
    n = len(texts.bounds) - 1
    return {
        "n_words": texts.counts,
        "word_chars": texts.bytes_per_text(texts.solid & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.bytes_per_text(_SYMBOL[texts.data]),
        "n_lines": np.bincount(owner, minlength=n),
        "n_dup_lines": np.bincount(owner[again], minlength=n),
        "n_repeat_words": texts.runs_per_text(np.cumsum(cover[:-1]) > 0),
    }


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def fails(rules: list[str]) -> Column:
    """Whether a ledger row breaks any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def ablations(records: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that it alone rejects.

    Dropping a rule from the policy would keep exactly ``only_by_rule`` more
    documents. One aggregate over the ledger answers it for all rules.
    """
    used = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = records.select(used.alias("bits")).groupBy("bits").count()
    rules = records.sparkSession.createDataFrame(
        [(r, mask([r])) for r in POLICIES[policy]], "rule string, bit long")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (counts.join(F.broadcast(rules), hit, "right").groupBy("rule").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0))
        .alias("only_by_rule")))
