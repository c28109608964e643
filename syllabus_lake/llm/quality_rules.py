"""Quality rules: every rule is judged once, policies decide afterwards.

The ledger holds a text's measurements and one bit for each rule that it fails.
A policy is a set of rules, so keeping or dropping a document, comparing policies
and asking what a single rule costs are operations on the bits; no text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, landed
from .textbytes import text_slices
from .words import SLICE, SPACES, owners, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEWLINE = np.arange(256) == 10

# What a text fails, by rule; a rule's place is its bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few words": "n_words < 10",
    "repeated words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
}
# The rules that drop a document, by version of the policy.
POLICIES: dict[int, list[str]] = {
    1: ["few words", "repeated words"],
    2: ["few words", "repeated words", "symbols", "repeated lines"],
}
NEWEST_POLICY = 2


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair; equal numbers stand for equal pairs."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def _repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of five words that stands at two or more places in it."""
    covered = np.zeros(len(codes) + 5, dtype=np.int64)
    if len(codes) >= 5:
        two = _pairs(codes[:-1], codes[1:])
        five = _pairs(_pairs(two[:-2], two[2:])[:-1], codes[4:])
        owner = owners(bounds)
        starts = np.flatnonzero(owner[:-4] == owner[4:])
        _, place, n = np.unique(owner[starts] * (five.max() + 1) + five[starts], return_inverse=True, return_counts=True)
        starts = starts[n[place] > 1]
        covered[starts] += 1
        covered[starts + 5] -= 1
    return _sums(np.cumsum(covered)[: len(codes)] > 0, bounds)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that have a word, and those of them that equal an earlier line."""
    lines, bounds = words(data, offsets, _NEWLINE)
    coded = lines.dictionary_encode()
    filled = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy().astype(np.int64)
    first = np.zeros(len(codes), dtype=bool)
    first[np.unique(owners(bounds) * (len(filled) + 1) + codes, return_index=True)[1]] = True
    return _sums(filled[codes], bounds), _sums(filled[codes] & ~first, bounds)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"], SLICE):
            found, bounds = words(data, offsets)
            codes = found.dictionary_encode().indices.to_numpy().astype(np.int64)
            characters = (data & 0xC0) != 0x80
            n_lines, n_dup_lines = _lines(data, offsets)
            measured = [
                np.diff(bounds), _sums(characters & ~SPACES[data], offsets), _sums(_SYMBOLS[data], offsets),
                n_lines, n_dup_lines, _repeated_words(codes, bounds),
            ]
            keys = batch["key"].slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([keys, *[pa.array(m, pa.int64()) for m in measured]], names=["key", *MEASURES])


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every whole text and judge every rule: the key, ``MEASURES`` and ``failed``, with a bit for each failed rule.

    A NULL text has no words.  Repeated rows stay repeated; other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"key {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits)).withColumnRenamed("key", key)


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def fails(rules: list[str]) -> Column:
    """True for rows of a ledger that fail one of the rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) != 0


def ablations(ledger: DataFrame, rules: list[str]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would stay if it were left out.

    The ledger is reduced to one row for each combination of failed bits before
    the rules are compared, so the work after that does not grow with the corpus.
    """
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(F.count("*").alias("n"))
    tests = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit")) for name in rules])
    each = combinations.select("bits", "n", F.explode(tests).alias("r"))
    count = lambda test, name: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name)
    return each.groupBy("r.rule").agg(
        count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, "failed"), count(F.col("bits") == F.col("r.bit"), "regained")
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, whether it fails the first policy, and whether the newest one keeps it."""
    judged = landed(ledger(corpus_table(spark, tables_dir, "documents")), "quality-ledger")
    first, newest = fails(POLICIES[1]), fails(POLICIES[NEWEST_POLICY])
    return judged.select("doc_id", *MEASURES, first.alias("base_failed"), (~first & ~newest).alias("kept"), "failed")
