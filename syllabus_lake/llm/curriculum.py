"""Mixing sources to target weights along a curriculum, in DataFrame operations alone.

Each source has a weight that changes over training.  The integral of its weight
decides how many words it contributes; the inverse of its growing demand for
words decides when each of its documents is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, landed

# Weight at the start and at the end of training, linear between; sources take these in turn.
# The integrals are 5, 2 and 1: heavy sources lead, light ones come in later.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MOST_COPIES = 3
# A source's documents are summed in so many slices of a random order.
SLICES = 4096


def source_targets(sizes: DataFrame, schedule=SCHEDULE, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target, early, late)``.

    ``sizes`` has ``(source, source_size)``.  Sources share the sum of all sizes
    by weight.  None gives more than ``most`` times its size, and what is cut
    goes to the others: all others get one number of words per unit of
    weight, found by going through the sources in the order in which they reach their limit.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(schedule)))
    pick = lambda i: F.element_at(F.array(*[F.lit(w[i]) for w in schedule]), turn + 1)
    weighed = sizes.withColumn("early", pick(0)).withColumn("late", pick(1)).withColumn("weight", (F.col("early") + F.col("late")) / 2)
    weighed = weighed.withColumn("limit", most * F.col("source_size").cast("double"))

    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    per_weight = rest / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", per_weight).withColumn("open", F.col("limit") >= F.col("level") * F.col("weight"))
    level = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("limit") / F.col("weight"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"), "early", "late")


def _when(part, early, late):
    """The time, 0 to 1, by which a source has met this part of its demand: the inverse of its weight's integral."""
    met = part * (early + late) / 2
    root = F.sqrt(F.greatest(early * early + 2 * (late - early) * met, F.lit(0.0)))
    return F.when(met <= 0, F.lit(0.0)).otherwise(F.least(2 * met / (early + root), F.lit(1.0)))


def mix(docs: DataFrame, schedule=SCHEDULE, most: int = MOST_COPIES) -> DataFrame:
    """How often and when each document of ``(doc_id, source, text)`` is read.

    Returns ``doc_id, size, source_size, target, taken, copies, times``: sizes
    in words, ``taken`` the words of all copies, ``times`` each copy's place in
    training from 0 to 1.  A source's documents are read in a fixed random
    order, again from the start if the target asks for more than all of them, so
    ``taken`` meets the target within half a document.  NULL texts and
    texts without words have size 0 and are never read; a NULL source is a source.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = landed(docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")), "sizes")
    order = F.xxhash64(F.lit(7), "doc_id")
    sliced = sized.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)))

    slices = landed(sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    in_source = Window.partitionBy("source").orderBy("slice")
    starts = slices.withColumn("before", F.sum("slice_size").over(in_source) - F.col("slice_size")).alias("s")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), schedule, most).alias("t")
    marks = starts.join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.source", "s.slice", "s.before", "t.source_size", "t.target", "t.early", "t.late").alias("m")

    in_slice = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
    within = F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sliced.withColumn("within", within).alias("d")
    placed = placed.join(marks, F.col("d.source").eqNullSafe(F.col("m.source")) & (F.col("d.slice") == F.col("m.slice")))

    start = F.col("before") + F.col("within")
    copies = F.ceil((F.col("target") - start - F.col("size") / 2) / F.col("source_size"))
    copies = F.when(F.col("size") > 0, F.greatest(copies, F.lit(0))).otherwise(0).cast("int")
    time = lambda i: _when((start + i * F.col("source_size")) / F.col("target"), F.col("early"), F.col("late"))
    times = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), time)).otherwise(F.array().cast("array<double>"))
    return placed.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", times.alias("times")
    )


def documents_in_training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, sorted by their time in training.

    Rows that share a ``doc_id`` are one document: all are read at the times of its first copy in the mix.
    """
    read = mixed.where("copies > 0").groupBy("doc_id").agg(F.min("times").alias("times"))
    times = read.select("doc_id", F.explode("times").alias("_time"))
    return docs.join(times, "doc_id").orderBy("_time", "doc_id").select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and when they are read, in the order of first reading; those never read come last."""
    return mix(corpus_table(spark, tables_dir, "documents")).orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")
