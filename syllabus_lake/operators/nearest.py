"""Approximate joins of texts: the nearest known text by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 2
# Known texts that one row is compared with at once, where letters in common cannot narrow the search.
BLOCK = 500


def _grams(text: str):
    """The distinct runs of ``GRAM`` characters of a text."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - GRAM + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(GRAM))))


def nearest_text(texts: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``text`` the row of ``known`` ``(id, known_text)`` at the least edit distance, ties to the smallest id.

    Returns ``text, id, distance``; texts are left out if nothing is known.  An edit
    changes at most ``GRAM`` runs of characters, so the runs that two texts share bound
    their distance from below.  Texts that share one are compared in that order of
    promise: first the best candidate, then those that could still beat it.  Only texts so far
    from all candidates that one without a common run could be as near are
    compared with everything, block by block.
    """
    left = texts.select("text").where("text IS NOT NULL").distinct().withColumn("grams", _grams("text"))
    right = known.where("known_text IS NOT NULL").select("id", "known_text", _grams("known_text").alias("known_grams"))
    of_left = left.select("text", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    of_right = right.select("id", "known_text", F.size("known_grams").alias("known_n"), F.explode("known_grams").alias("gram"))
    shared = of_left.join(of_right, "gram").groupBy("text", "n", "id", "known_text", "known_n").agg(F.count("*").alias("common"))
    bounded = shared.withColumn("least", F.ceil((F.greatest("n", "known_n") - F.col("common")) / GRAM))

    promising = bounded.groupBy("text").agg(F.min_by("known_text", F.struct("least", "id")).alias("first"))
    reach = promising.select("text", F.levenshtein("text", "first").alias("reach"))
    near = bounded.join(reach, "text").where("least <= reach").select("text", F.levenshtein("text", "known_text").alias("distance"), "id")

    far = left.join(reach, "text", "left").where(F.col("reach").isNull() | (F.ceil(F.size("grams") / GRAM) <= F.col("reach")))
    parts = known.select(F.ceil(F.count("*") / BLOCK).alias("parts")).scalar()
    block = F.pmod(F.xxhash64("id"), parts)
    blocks = right.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "known_text")).alias("all"))
    everywhere = far.select("text", F.explode(F.sequence(F.lit(0), parts - 1)).alias("block")).join(blocks, "block")
    best = F.array_min(F.transform("all", lambda k: F.struct(F.levenshtein(F.col("text"), k["known_text"]).alias("distance"), k["id"].alias("id"))))
    found = near.unionByName(everywhere.select("text", best.alias("b")).select("text", "b.distance", "b.id"))
    return found.groupBy("text").agg(F.min(F.struct("distance", "id")).alias("b")).select("text", "b.id", "b.distance")
