"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents link to those with the same text.  Every document starts in a random
shard.  In each round the linked ones move to the shard that holds most of their
neighbours, as far as its quota has room or others leave it.  This goes on until no
move brings more of them together.  Groups that are still apart, large groups, which no
move could place whole, and documents without links then fill every shard up to its quota
exactly; they go in one after the other, so a group is cut as seldom as can be.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import content_id, corpus_table, landed, numbered

SHARDS = 8
# A group with more than this part of a shard's rows is not moved but poured, in order, into the room that is left.
LARGE = 8


def _by_shard(values: list, shard: str = "shard"):
    """The value that belongs to the number in column ``shard``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col(shard) + 1)


def admitted(flows: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The part of the rows bound for each shard that may move: no shard gets more than leave it and its room holds.

    ``flows`` has the number of rows that want to move from one shard to another.
    """
    part = [1.0] * len(room)
    settled = False
    while not settled:
        settled = True
        for s in range(len(room)):
            comes = part[s] * sum(n for (_, to), n in flows.items() if to == s)
            most = max(0.0, room[s] + sum(part[to] * n for (of, to), n in flows.items() if of == s))
            if comes > most * 1.001 + 1:
                part[s] *= most / comes
                settled = False
    return part


def propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Gather each group of ``(doc_id, link)`` in one shard: adds ``shard``, NULL for groups that stayed apart.

    Quotas are met up to chance and the size of a group.
    """
    labels = linked.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(len(quotas))).cast("int")).checkpoint()
    columns, apart = labels.columns, None
    for turn in itertools.count():
        votes = labels.groupBy("link", "shard").agg(F.count("*").alias("n"))
        # Ties are drawn anew in each round, so that no shard is preferred and none blocks a group for good.
        most = F.max(F.struct("n", F.xxhash64(F.lit(turn), "link", "shard").alias("tie"), "shard"))
        split = votes.groupBy("link").agg(most.alias("most"), F.count("*").alias("parts")).where("parts > 1")
        aimed = labels.join(split.select("link", F.col("most.shard").alias("target")), "link", "left").checkpoint()
        counts = aimed.groupBy("shard", "target").agg(F.count("*").alias("n")).collect()
        flows = {(r["shard"], r["target"]): r["n"] for r in counts if r["target"] not in (None, r["shard"])}
        if not flows or apart is not None and sum(flows.values()) >= apart:
            return aimed.withColumn("shard", F.when(F.col("target").isNull(), F.col("shard"))).select(columns)
        apart = sum(flows.values())
        room = [quota - sum(r["n"] for r in counts if r["shard"] == s) for s, quota in enumerate(quotas)]
        moves = F.pmod(F.xxhash64(F.lit(turn), "link"), F.lit(1 << 20)) < _by_shard(admitted(flows, room), "target") * (1 << 20)
        labels = aimed.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard"))).select(columns)


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``(doc_id, text)`` into a shard: ``doc_id, size, text_crc32, shard, slot``.

    Row counts differ by one at most, and ``slot`` numbers a shard's rows from
    0.  ``size`` is the text's length in UTF-8 bytes plus 1.  A NULL text has
    length 0 and links with nothing.
    """
    text = F.coalesce("text", F.lit(""))
    link = F.when(F.col("text").isNotNull(), content_id())
    rows = landed(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), link.alias("link")), "sizes")
    n = rows.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]

    groups = rows.where("link IS NOT NULL").groupBy("link").agg(F.count("*").alias("n"))
    small = (F.col("n") > 1) & (F.col("n") <= max(2, quotas[0] // LARGE))
    copied = groups.where(small).select("link")
    gathered = propagate(rows.join(copied, "link"), quotas)
    linked = numbered(gathered.where("shard IS NOT NULL"), ["shard", "link", "doc_id"])
    held = {r["shard"]: r["n"] for r in linked.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    held = [held.get(s, 0) for s in range(shards)]
    slotted = linked.withColumn("slot", F.col("index") - _by_shard([sum(held[:s]) for s in range(shards)])).drop("index")
    kept = slotted.where(F.col("slot") < _by_shard(quotas))

    others = groups.where(~small).select("link")
    loose = rows.join(others, "link").unionByName(rows.where("link IS NULL")).unionByName(gathered.where("shard IS NULL").drop("shard"))
    loose = loose.unionByName(slotted.where(F.col("slot") >= _by_shard(quotas)).drop("shard", "slot"))
    taken = [min(h, q) for h, q in zip(held, quotas, strict=True)]
    ends = [sum(quotas[: s + 1]) - sum(taken[: s + 1]) for s in range(shards)]
    shard = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda end: end <= F.col("index")))
    filled = numbered(loose, ["link", "doc_id"]).withColumn("shard", shard)
    first = [taken[s] - (ends[s - 1] if s else 0) for s in range(shards)]
    filled = filled.withColumn("slot", F.col("index") + _by_shard(first)).drop("index")
    return kept.unionByName(filled).select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards with row counts at most one apart, equal texts together."""
    placed = balanced_shards(corpus_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
