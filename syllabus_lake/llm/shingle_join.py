"""Near copies by the Jaccard similarity of word 5-grams, with adaptive multi-match prefixes.

Shingles stand in one global order, rare ones first.  Two sets that are similar
enough share at least ``m`` shingles within their first ``size - needed + m``
ones, for any ``m``.  A text whose prefix holds frequent shingles would meet many
candidates, so its prefix is lengthened, and in return a partner must share
more shingles of it before the two texts are compared.

Before two texts are compared, a sketch of each shows whether they can be similar
at all: every shingle flips one of its bits, so two sets differ in at least as many shingles as bits.

Crowds of near copies would still pair up in squares.  So the texts that share a
frequent shingle are first compared with one of them; what this joins into one
component needs no further pairs, and the multi-match join runs between texts of
different components only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .tables import content_id, corpus_table, landed
from .textbytes import mix, text_slices, word_hashes

WORDS = 5
PERCENT = 80
# So many of the most frequent shingles are ranked by frequency; their order only affects speed.
RANKED_SHINGLES = 200_000
MOST_MATCHES = 3
# Cost of comparing two texts, in steps through a posting list.
COMPARE_COST = 20
# The sketch of a text, in words of 64 bits.
SKETCH = [f"bits_{i}" for i in range(8)]


def shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has its whole sequence as one."""
    factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        n = max(0, len(words) - WORDS + 1)
        joined = mix(sum(words[i : i + n] * factors[i] for i in range(WORDS))) if n else words[:0]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= WORDS:
                yield np.unique(joined[low : high - WORDS + 1])
            elif high > low:
                yield mix(np.sum(words[low:high] * factors[: high - low], keepdims=True) + np.uint64(high - low))
            else:
                yield words[:0]


def _frequent(texts: DataFrame) -> DataFrame:
    """The most frequent shingles with the number of texts that hold them.

    Shingles are counted over all texts, in tasks; one that is seen only once
    or twice among some thousand texts is not passed on, so counts are slightly low.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            gram, times = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_pydict({"shingle": gram[times > 2].view(np.int64), "n": times[times > 2]})

        for batch in batches:
            for grams in shingles(batch["text"]):
                held.append(grams)
                n += len(grams)
                if n > 4_000_000:
                    yield flush()
                    held, n = [], 0
        yield flush()

    seen = texts.select("text").mapInArrow(count, "shingle long, n long")
    return seen.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(RANKED_SHINGLES)


def _matches(frequency: np.ndarray, spare: int, needed: int) -> int:
    """How many shared prefix shingles to ask for: the number with the least estimated cost.

    ``frequency`` is that of a text's shingles in prefix order, ``spare`` how
    many a partner may lack.  Asking for ``m`` walks the postings of
    ``spare + m`` shingles and leaves at most one candidate for ``m`` postings.
    """
    most = min(MOST_MATCHES, needed)
    walked = np.cumsum(frequency[: spare + most])[spare : spare + most]
    m = np.arange(1, len(walked) + 1)
    return int(np.argmin(walked + COMPARE_COST * walked / m)) + 1


def _postings(texts: DataFrame, percent: int) -> DataFrame:
    """Each text's prefix: ``(shingle, id, size, matches, place)``, places from 1; texts without words have none."""
    ranked = _frequent(texts).toPandas().sort_values("shingle")
    shared = texts.sparkSession.sparkContext.broadcast(
        (np.append(ranked.shingle.to_numpy(np.int64), np.iinfo(np.int64).max), np.append(ranked.n.to_numpy(np.int64), 0))
    )

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        for batch in batches:
            ids = batch["id"].to_numpy()
            rows, parts, held = [], [], 0
            for row, grams in zip(ids, shingles(batch["text"]), strict=True):
                size = len(grams)
                if not size:
                    continue
                grams = grams.view(np.int64)
                at = np.searchsorted(known, grams)
                frequency = np.where(known[at] == grams, times[at], 0)
                order = np.lexsort((grams, frequency))
                needed = (percent * size + 99) // 100
                matches = _matches(frequency[order] + 1, size - needed, needed)
                prefix = grams[order[: size - needed + matches]]
                parts.append(prefix)
                rows.append((row, size, matches, len(prefix)))
                held += len(prefix)
                if held > 500_000:
                    yield _posting_batch(rows, parts)
                    rows, parts, held = [], [], 0
            if rows:
                yield _posting_batch(rows, parts)

    return texts.select("id", "text").mapInArrow(prefixes, "shingle long, id long, size int, matches int, place int")


def _posting_batch(rows: list[tuple], parts: list[np.ndarray]) -> pa.RecordBatch:
    ids, sizes, matches, lengths = (np.array(x) for x in zip(*rows, strict=True))
    return pa.RecordBatch.from_pydict({
        "shingle": np.concatenate(parts),
        "id": np.repeat(ids.astype(np.int64), lengths),
        "size": np.repeat(sizes.astype(np.int32), lengths),
        "matches": np.repeat(matches.astype(np.int32), lengths),
        "place": np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in lengths]),
    })


def _sketches(texts: DataFrame) -> DataFrame:
    """Per text the parity of the number of its shingles that fall on each bit: ``id`` and the columns ``SKETCH``."""
    size = 64 * len(SKETCH)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(batch), size), dtype=np.uint8)
            for row, grams in zip(bits, shingles(batch["text"]), strict=True):
                row[:] = np.bincount((grams % np.uint64(size)).astype(np.int64), minlength=size) & 1
            packed = np.packbits(bits, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, packed.T.copy())], names=["id", *SKETCH])

    return texts.select("id", "text").mapInArrow(draw, "id long, " + ", ".join(f"{c} long" for c in SKETCH))


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for i, (x, y) in enumerate(zip(shingles(batch["text_a"]), shingles(batch["text_b"]), strict=True)):
                common = np.intersect1d(x, y, assume_unique=True).size
                keep[i] = common and 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _within_size(percent: int):
    """A smaller set can hold enough of a larger one."""
    return 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")


def _open_lists(repeated: DataFrame, links: DataFrame) -> DataFrame:
    """Postings of the shingles whose texts are in several components, with each list's largest as ``main``."""
    placed = repeated.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("shingle").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main")).where("parts > 1")
    return placed.join(mixed.select("shingle", F.col("main.component").alias("main")), "shingle")


def similar_links(texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs with ``percent`` similarity or more.

    ``texts`` has distinct ``(id, text)`` rows.  Every pair that would join two
    components is compared; pairs within a component may be left out.
    """
    postings = landed(_postings(texts, percent), "prefixes")
    lists = postings.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    repeated = landed(postings.join(lists, "shingle"), "shared-prefixes")
    shared = repeated.groupBy("id").agg(F.count("*").alias("held"))
    repeated = landed(repeated.join(shared, "id").withColumn("held", F.col("held") / F.col("size")), "weighed-prefixes")

    # The text with the fewest shingles of its own is the centre of its crowd.
    hubs = repeated.where("texts > 2").groupBy("shingle").agg(F.max(F.struct("held", "id", "size")).alias("hub"))
    crowds = repeated.join(hubs, "shingle").where("id <> hub.id").withColumn("other_size", F.col("hub.size"))
    pairs = crowds.where(_within_size(percent)).select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b"))
    tried = landed(pairs.distinct(), "crowd-pairs")
    links = landed(_similar(tried, texts, percent), "crowd-links")
    open_lists = landed(_open_lists(repeated, links), "open-prefixes")
    sketches = landed(_sketches(texts.join(open_lists.select("id").distinct(), "id", "left_semi")), "sketches")
    # Two texts that share the last few shingles before one have met there often enough, and need not meet again.
    before = [F.lag("shingle", i).over(Window.partitionBy("id").orderBy("place")) for i in range(1, MOST_MATCHES + 1)]
    open_lists = open_lists.join(sketches, "id").withColumn("run", F.when(before[-1].isNotNull(), F.xxhash64(*before)).otherwise(F.col("id")))

    # A list's largest component needs no pairs within itself, so only the others look for partners.
    left = open_lists.where("component <> main")
    right = open_lists.select(
        "shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "matches", "place", "component", "run", *SKETCH)]
    )
    # Both sizes are known here, and with them how many shingles the pair must share: this shortens the prefixes again.
    needed = F.ceil(percent * (F.col("size") + F.col("other_size")) / (100 + percent))
    asked = F.least("matches", "other_matches")
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH)
    met = left.join(right, "shingle").where(
        (F.col("component") != F.col("other_component"))
        & ((F.col("other_component") == F.col("main")) | (F.col("id") < F.col("other_id")))
        & (F.col("run") != F.col("other_run"))
        & _within_size(percent)
        & (F.col("place") <= F.col("size") - needed + asked)
        & (F.col("other_place") <= F.col("other_size") - needed + asked)
        & (differing <= F.col("size") + F.col("other_size") - 2 * needed)
    )
    pairs = met.groupBy(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).agg(
        F.count("*").alias("shared"), F.min(asked).alias("asked")
    )
    pairs = pairs.where("shared >= asked").select("a", "b").join(tried, ["a", "b"], "left_anti")
    return links.unionByName(_similar(pairs, texts, percent))


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document of ``(doc_id, text)``: ``n_shingles`` and ``component_id``, the smallest linked ``doc_id``.

    A document without words, or with a NULL text, has no shingles and links
    with nothing, not even its copies.  Rows without a ``doc_id`` are left out.
    Equal texts are compared once.
    """
    marked = docs.where("doc_id IS NOT NULL").select("doc_id", "text", content_id().alias("content"))
    distinct = marked.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("text", ignorenulls=True).alias("text"))
    texts = landed(distinct, "distinct-texts")
    links = landed(similar_links(texts.select("id", "text"), percent), "links")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.fromiter(map(len, shingles(batch["text"])), dtype=np.int64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["content"], pa.array(n)], names=["id", "content", "n_shingles"])

    sized = texts.select("id", "content", "text").mapInArrow(sizes, "id long, content binary, n_shingles long")
    classes = sized.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("content", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return marked.select("doc_id", "content").join(classes, "content").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies: word 5-grams, similarity 0.8 or more."""
    return near_copies(corpus_table(spark, tables_dir, "documents"))
