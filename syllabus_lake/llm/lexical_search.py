"""Ranked lexical search that scores each distinct bag of words once.

Documents are cut down to the words that the items use.  Many then hold the same
words equally often at the same length class: they are one bag, with one score for every item.
Bags are brought together by a hash and told apart by all their counts; only a
bag's first documents, in the order of their ids, can reach a list of the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table, landed
from .textbytes import PUNCTUATION, text_slices
from .words import LOWER, SLICE, owners, words

# Items are sought in sets of about so many bytes of text, which bounds what the driver and the executors hold of them.
ITEM_BYTES = 16 << 20
# A block of items has at most so many words (or is one item), and a block of scores or counts so many cells.
BLOCK_WORDS = 1 << 14
BLOCK_CELLS = 1 << 22


@dataclass(frozen=True)
class Items:
    """A set of items: the words that they use, and per item the numbers of its words with repeats (``bounds`` cut them)."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def read(table: pa.Table) -> Items:
        found, bounds = [], [np.zeros(1, dtype=np.int64)]
        for _, data, offsets in text_slices(table["text"]):
            some, cuts = words(data, offsets, PUNCTUATION, LOWER)
            found.append(some)
            bounds.append(cuts[1:] + bounds[-1][-1])
        coded = pa.chunked_array(found, pa.large_string()).combine_chunks().dictionary_encode()
        return Items(table["item_id"].combine_chunks(), coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.concatenate(bounds))

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """``(items, words, uses)``: how often each item of a block uses each of the block's words."""
        first = 0
        while first < len(self.ids):
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + BLOCK_WORDS, side="right")) - 1)
            own = slice(self.bounds[first], self.bounds[last])
            used, column = np.unique(self.words[own], return_inverse=True)
            uses = np.zeros((len(used), last - first), dtype=np.int64)
            np.add.at(uses, (column, owners(self.bounds[first : last + 1])), 1)
            yield slice(first, last), used, uses
            first = last


def term_bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document its number of words, and which words of the vocabulary it holds how often: ``doc_id, n, terms, counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE):
                found, bounds = words(data, offsets, PUNCTUATION, LOWER)
                term = pc.fill_null(pc.index_in(found, known), -1).to_numpy().astype(np.int64)
                held = term >= 0
                pairs, n = np.unique(owners(bounds)[held] * max(1, len(known)) + term[held], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(bounds)) * max(1, len(known))), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int64())) for x in (pairs % max(1, len(known)), n)]
                ids = batch["doc_id"].slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *lists], names=["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<long>, counts array<long>")


def distinct_bags(bags: DataFrame, k: int) -> DataFrame:
    """One row per bag of ``(m, terms, counts)`` with the ids of its first ``k`` documents, ascending."""
    same = ["hash", "m", "terms", "counts"]
    hashed = bags.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    first = hashed.withColumn("place", place).where(F.col("place") <= k)
    return first.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids")).drop("hash")


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64)


def _scorer(shared, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        least = np.ones(len(items.ids), dtype=np.int64)  # what a bag must reach to be among the best of this task
        for batch in batches:
            lengths = pc.list_value_length(batch["terms"]).to_numpy()
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            terms, tf = _flat(batch["terms"]), _flat(batch["counts"])
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(batch["m"].to_numpy(), lengths))
            for own, used, uses in items.blocks():
                priced = uses * weights[used][:, None]
                # Doubles hold the sums exactly below 2**53; longer items are summed as whole numbers.
                kind = np.float64 if priced.sum(0).max(initial=0) * 1_000_000 < 1 << 53 else np.int64
                column = np.full(len(weights), -1)
                column[used] = np.arange(len(used))
                rows = max(1, BLOCK_CELLS // max(uses.shape))
                for low in range(0, len(batch), rows):
                    some = slice(bounds[low], bounds[min(low + rows, len(batch))])
                    owner = np.repeat(np.arange(min(rows, len(batch) - low)), lengths[low : low + rows])
                    at = column[terms[some]]
                    held = np.zeros((min(rows, len(batch) - low), len(used)), dtype=kind)
                    held[owner[at >= 0], at[at >= 0]] = impact[some][at >= 0]
                    scores = (held @ priced.astype(kind)).astype(np.int64)
                    if len(scores) >= k:
                        least[own] = np.maximum(least[own], np.partition(scores, -k, axis=0)[-k])
                    bag, item = np.nonzero(scores >= least[own])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item + own.start), items.ids.take(pa.array(item + own.start)), pa.array(scores[bag, item]), batch["doc_ids"].take(pa.array(bag + low))],
                        names=["item", "item_id", "score", "doc_ids"],
                    )

    return score


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents ``(doc_id, text)`` for each item ``(item_id, text)``: ``item_id, rank, doc_id, score``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z read
    as a-z.  Rare words weigh more, and long documents count repeats for less.
    Only scores above 0 are listed, equal ones by ascending id.  Every row is a
    document or an item of its own, repeated ids included; those without words,
    or NULL, find nothing and are never found.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = -(-size // ITEM_BYTES)
    kinds = [T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("rank", T.IntegerType())]
    nothing = spark.createDataFrame([], T.StructType([*kinds, T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.LongType())]))
    found = [_search(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == i), k) for i in range(sets)]
    return reduce(DataFrame.unionByName, [f for f in found if f is not None], nothing)


def _search(docs: DataFrame, some: DataFrame, k: int) -> DataFrame | None:
    items = Items.read(some.select("item_id", "text").toArrow())
    bags = landed(term_bags(docs, items.vocabulary), "bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    if not total["docs"] or not len(items.vocabulary):
        return None
    frequency = np.zeros(len(items.vocabulary))
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * frequency + 1))).astype(np.int64)

    m = F.expr(f"75 + (25 * n * {total['docs']}L) div {total['words']}L")
    classes = distinct_bags(bags.where(F.size("terms") > 0).withColumn("m", m), k)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))
    item_id, doc_id = (table.schema[c].dataType.simpleString() for table, c in ((some, "item_id"), (docs, "doc_id")))
    scored = classes.mapInArrow(_scorer(shared, k), f"item long, item_id {item_id}, score long, doc_ids array<{doc_id}>")
    listed = scored.select("item", "item_id", "score", F.explode("doc_ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item, among all documents."""
    return search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
