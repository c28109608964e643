"""Exact top-k search by inner product, one term at a time.

A vector's dimensions are its terms.  A block of candidates is held as postings:
for each term the rows that have it, with their weights.  A query scatters its
weight times the postings of each of its terms into an array with a score for
every candidate; the best are then selected by partition.  Every pair of a block of queries
and one of candidates is a task's work of bounded size, and the blocks' best are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table

BLOCK_ROWS = 8192
SCALE = 1024
_MATCHES = "query_id long, vec_id long, score long"


def _postings(weights: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per term, the rows with a weight other than 0, and these weights."""
    lengths = np.array([len(w) for w in weights])
    flat, row = np.concatenate(weights), np.repeat(np.arange(len(weights)), lengths)
    term = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row, term, flat = row[flat != 0], term[flat != 0], flat[flat != 0]
    order = np.argsort(term, kind="stable")
    cuts = np.searchsorted(term[order], np.arange(1, lengths.max(initial=0)))
    return list(zip(np.split(row[order], cuts), np.split(flat[order], cuts), strict=True))


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best candidates of a block, ties to the smaller id, its own row left out."""
    candidates = candidates.sort_values("vec_id")
    ids, postings = candidates.vec_id.to_numpy(), _postings(list(candidates.weights))
    for query, weights in zip(queries.vec_id, queries.weights, strict=True):
        scores = np.zeros(len(ids), dtype=np.int64)
        for term in np.flatnonzero(weights[: len(postings)]):
            rows, values = postings[term]
            scores[rows] += weights[term] * values
        allowed = np.flatnonzero(ids != query)
        if len(allowed) > k:
            least = np.partition(scores[allowed], -k)[-k]
            allowed = allowed[scores[allowed] >= least]
        best = allowed[np.lexsort((ids[allowed], -scores[allowed]))[:k]]
        yield query, ids[best], scores[best]


def top_scores(vectors: DataFrame, is_query, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best rows for every row that ``is_query`` selects, among all other rows.

    ``vectors`` has ``vec_id`` and ``weights`` (an array of whole numbers); a
    shorter vector has 0 in the terms it lacks.  Rows with a NULL id or vector
    take no part.  Returns ``query_id, rank, vec_id, score``, all candidates if
    they are fewer than ``k``.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND weights IS NOT NULL").select("vec_id", "weights")
    n = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    parts, sets = max(1, -(-n["all"] // block_rows)), max(1, -(-n["queries"] // block_rows))
    block = lambda m: F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int")
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    candidates = vectors.withColumn("part", block(parts)).withColumn("set", every(sets))
    queries = vectors.where(is_query).withColumn("set", block(sets)).withColumn("part", every(parts))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [
            pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}) for query, ids, scores in best_of_block(queries, candidates, k)
        ] if len(candidates) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = queries.groupBy("part", "set").cogroup(candidates.groupBy("part", "set")).applyInPandas(search, _MATCHES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, by whole-number inner product."""
    embeddings = corpus_table(spark, tables_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = embeddings.where(F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("weights")
    )
    return top_scores(whole, F.col("vec_id") % 100 == 0)
