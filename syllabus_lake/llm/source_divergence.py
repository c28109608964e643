"""How far the sources of a language differ in their choice of words, and which words mark a source.

A source is a sorted list of word numbers and counts, cut into slices of the
vocabulary.  One task compares one slice of two sources: it looks the shorter list up in the longer
one, prices shared and one-sided words, and prices all absent words at once.
Slices add up, so no task needs a whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, landed, numbered
from .textbytes import PUNCTUATION, text_slices
from .words import LOWER, owners, words

LEAST_DOCUMENTS = 10
MOST_WORDS = 10
SCALE = 1_000_000_000
# Words of the vocabulary that one task compares at once.
SLICE_WORDS = 1 << 17
# Texts are counted in runs of about so many bytes; longer runs give fewer partial counts.
_RUN = 32 << 20
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"], _RUN):
            found, bounds = words(data, offsets, PUNCTUATION | _DIGITS, LOWER)
            coded = found.dictionary_encode()
            names = [batch[c].slice(first, len(bounds) - 1).dictionary_encode() for c in ("lang", "source")]
            lang, source = (n.indices.to_numpy().astype(np.int64) for n in names)
            group = lang * len(names[1].dictionary) + source
            size = max(1, len(coded.dictionary))
            pairs, n = np.unique(owners(bounds) * size + coded.indices.to_numpy(), return_counts=True)
            held, place, docs = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True, return_counts=True)
            total = np.zeros(len(held), dtype=np.int64)
            np.add.at(total, place, n)
            of = pa.array(held // size // len(names[1].dictionary)), pa.array(held // size % len(names[1].dictionary))
            columns = [names[0].dictionary.take(of[0]), names[1].dictionary.take(of[1]), coded.dictionary.take(pa.array(held % size)).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])


def word_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and word: occurrences ``n`` and the documents ``docs`` that hold it.

    Words are runs of letters and characters beyond ASCII, with A-Z read as a-z.  NULL counts as empty.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = filled.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rate(n, size, div, rest):
    """``1 + SCALE * n div size`` for ``n <= size``, three digits at a time, so that no product leaves 64 bits."""
    quotient = 0
    for _ in range(3):
        quotient, n = quotient * 1000 + div(n * 1000, size), rest(n * 1000, size)
    return quotient + 1


def _column_rate(n: Column, size: Column) -> Column:
    return _rate(n, size, lambda a, b: F.call_function("div", a, b), lambda a, b: a % b)


def _array_rate(n, size: int) -> np.ndarray:
    return _rate(np.asarray(n, dtype=np.int64), size, np.floor_divide, np.remainder)


def _gap(p, q):
    return (p - q) * (p - q) // (p + q)


def slice_divergence(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], sizes: tuple[int, int], known: int) -> int:
    """The divergence of two sources over a slice of ``known`` words.

    A side is ``(word numbers ascending, counts)`` of the words that it uses; ``sizes`` are what their rates are measured by.
    """
    if len(left[0]) > len(right[0]):
        left, right, sizes = right, left, sizes[::-1]
    # The search is galloping: for ascending numbers it goes on from the place of the last one.
    place = np.searchsorted(right[0], left[0])
    shared = place < len(right[0])
    shared[shared] = right[0][place[shared]] == left[0][shared]
    alone = np.ones(len(right[0]), dtype=bool)
    alone[place[shared]] = False
    absent = [_array_rate(2, size) for size in sizes]
    ours, theirs = _array_rate(left[1] + 2, sizes[0]), _array_rate(right[1] + 2, sizes[1])
    both = _gap(ours[shared], theirs[place[shared]]).sum()
    one = _gap(ours[~shared], absent[1]).sum() + _gap(absent[0], theirs[alone]).sum()
    return int(both + one + (known - len(left[0]) - alone.sum()) * _gap(*absent))


_PAIR = ["lang", "a", "b", "slice"]


def _compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    row = left.iloc[0]
    lists = [tuple(np.asarray(side[c].iloc[0], dtype=np.int64) for c in ("terms", "counts")) for side in (left, right)]
    value = slice_divergence(*lists, (int(row.size_a), int(row.size_b)), int(row.known))
    return pd.DataFrame({"lang": [row.lang], "a": [row.a], "b": [row.b], "value": [value]})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_words: int = MOST_WORDS) -> DataFrame:
    """Compare every source of ``(text, lang, source)`` with the other sources of its language and with the language.

    A language keeps the words that ``least_documents`` of its documents hold.
    Returns ``lang, source, part, item, value, rank``: part ``pair`` lists all other sources by
    divergence, part ``term`` the ``most_words`` words that the source uses most
    above the language's rate.  NULL languages and sources count as empty names.
    A source without words is compared all the same; a language that keeps no word has divergence 0.
    """
    counts = landed(word_counts(docs), "word-counts")
    totals = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"))
    kept = numbered(totals.where(F.col("docs") >= least_documents).drop("docs"), ["lang", "term"]).withColumn("slice", F.floor(F.col("index") / SLICE_WORDS))
    kept = landed(kept, "vocabulary")
    used = landed(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")

    # A rate's denominator is the number of words plus two for each word that is kept; it is never 0 where a word is kept.
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = kept.groupBy("lang").agg((F.sum("in_lang") + 2 * F.count("*")).alias("lang_size"), F.count("*").alias("known"))
    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = landed(groups.withColumn("size", F.coalesce("words", F.lit(0)) + 2 * F.coalesce("known", F.lit(0))), "sources")

    p = _column_rate(F.col("n") + 2, F.col("size"))
    q = _column_rate(F.col("in_lang") + 2, F.col("lang_size"))
    marked = used.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = marked.select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    side = lambda name: groups.select("lang", F.col("source").alias(name), F.col("size").alias(f"size_{name}"))
    pairs = side("a").join(side("b"), "lang").where("a < b")
    slices = kept.groupBy("lang", "slice").agg(F.count("*").alias("known"))
    tasks = landed(pairs.join(slices, "lang"), "pairs")
    entries = F.array_sort(F.collect_list(F.struct("index", "n"))).alias("entries")
    lists = used.groupBy("lang", "source", "slice").agg(entries).select("lang", "source", "slice", F.col("entries.index").alias("terms"), F.col("entries.n").alias("counts"))
    lists = landed(lists, "lists")

    def of(name: str) -> GroupedData:
        """The word lists of the first or second source of every pair."""
        joined = tasks.join(lists.withColumnRenamed("source", name), ["lang", name, "slice"], "left")
        joined = joined.withColumns({c: F.coalesce(c, F.array().cast("array<long>")) for c in ("terms", "counts")})
        return joined.toDF(*joined.columns).groupBy(*_PAIR)  # new columns, as both sides come from one table

    compared = of("a").cogroup(of("b")).applyInPandas(_compare, "lang string, a string, b string, value long")
    valued = pairs.join(compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), ["lang", "a", "b"], "left")
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    others = valued.select("lang", ways.alias("way"), F.coalesce("value", F.lit(0)).alias("value"))
    others = others.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    return _ranked(others).unionByName(_ranked(terms).where(F.col("rank") <= most_words))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, by language, with the words that mark each source."""
    return audit(corpus_table(spark, tables_dir, "documents"))
