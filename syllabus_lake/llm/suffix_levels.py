"""Removal of long repeated byte strings, with a family of fingerprint indexes in geometric sizes.

Sorting every suffix of a large corpus is out of reach, and not needed to find
strings of ``LENGTH`` bytes or more.  Each window of that length holds an anchor:
of the ``ANCHOR``-byte strings in it, the one with the least hash.  Equal windows
have equal anchors, so an index of the anchors finds every repeat.
Neighbouring windows mostly share their anchor and make one entry: the anchor's
hash (the sort key), and the hash of all bytes that these windows cover.

Indexes are kept in levels and hold each key once, with its number of copies.  A
new batch is merged with the levels of equal size, so that each key is rewritten
a logarithmic number of times.  Only entries whose key has copies are kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, landed
from .textbytes import BLOCK, RangeHasher, text_slices

LENGTH = 400
ANCHOR = 200
BATCHES = 4
# Windows that share an anchor start within so many bytes; their flags fill so many 64-bit words.
MOST_WINDOWS = LENGTH - ANCHOR + 1
FLAG_WORDS = -(-MOST_WINDOWS // 64)
_POSITION = np.uint64(2 * BLOCK - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    after = np.minimum.accumulate(rows, axis=1).ravel()
    before = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[: n - width + 1], after[width - 1 : n])


def _entries(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: text number, start in the text, number of windows, key, hash of the body."""
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK + LENGTH - 1]
        if len(part) < LENGTH:
            return
        hasher = RangeHasher(part)
        hashes = hasher.windows(ANCHOR)
        # The position stands in the low bits, so of equal strings in a window the first is the anchor.
        ranked = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_least(ranked, LENGTH - ANCHOR + 1) & _POSITION).astype(np.int64)
        window = np.arange(len(anchor)) + low
        text = np.searchsorted(offsets, window, side="right") - 1
        inside = window + LENGTH <= offsets[text + 1]
        window, text, anchor = window[inside], text[inside], anchor[inside]
        if not len(window):
            continue
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(window)) - 1
        bodies = hasher(window[first] - low, window[last] - low + LENGTH)
        yield text[first], window[first] - offsets[text[first]], last - first + 1, hashes[anchor[first]], bodies


def suffix_entries(docs: DataFrame) -> DataFrame:
    """The suffix entries of all texts: ``(doc_id, start, windows, key, body)``, starts in bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for first, data, offsets in text_slices(batch["text"]):
                for text, start, windows, keys, bodies in _entries(data, offsets):
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text + first)), pa.array(start), pa.array(windows.astype(np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(bodies.view(np.int64))],
                        names=["doc_id", "start", "windows", "key", "body"],
                    )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, start long, windows int, key long, body long")


class SuffixLevels:
    """Indexes of the keys of all batches so far, each with the number of times that a key occurs."""

    def __init__(self):
        self._levels: list[tuple[int, DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Merge the keys of a new batch with the levels that it fills up, in one pass."""
        batches, merged = 1, keys.select("key", F.lit(1).cast("long").alias("copies"))
        while self._levels and self._levels[-1][0] == batches:
            merged = merged.unionByName(self._levels.pop()[1])
            batches *= 2
        index = merged.groupBy("key").agg(F.sum("copies").alias("copies")).sortWithinPartitions("key")
        self._levels.append((batches, landed(index, "suffix-level")))

    def shared(self) -> DataFrame:
        """The keys that occur more than once in all batches together."""
        merged = self._levels[0][1]
        for _, level in self._levels[1:]:
            merged = merged.unionByName(level)
        if len(self._levels) > 1:
            merged = merged.groupBy("key").agg(F.sum("copies").alias("copies"))
        return merged.where("copies > 1").select("key")


def _repeated_windows(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Flags of the repeated windows of entries that share their key with different ones: ``entry, flags_0, ...``.

    Such entries agree in some windows only, at the edges of a repeat.  All
    windows of one copy of each are hashed and counted.  Entries with several
    copies are repeated throughout; their windows are counted for the others alone.
    """
    number = F.when(F.col("copies") == 1, F.col("entry")).alias("entry")
    places = entries.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", number)).alias("places"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch["places"].offsets.to_numpy()
            start, windows, entry = batch["places"].flatten().flatten()
            start, windows = start.to_numpy(), windows.to_numpy()
            bounds = bounds - bounds[0]
            for row, text in enumerate(batch["text"]):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                for group in np.array_split(np.arange(bounds[row], bounds[row + 1]), 1 + (bounds[row + 1] - bounds[row]) // 2000):
                    parts = [RangeHasher(data[s : s + w + LENGTH - 1]).windows(LENGTH) for s, w in zip(start[group], windows[group], strict=True)]
                    n = windows[group]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.concatenate([np.arange(w, dtype=np.int32) for w in n])),
                         entry.take(pa.array(np.repeat(group, n)))],
                        names=["window", "at", "entry"],
                    )

    texts = docs.join(places, "doc_id").select("text", "places")
    # One number for entry and window keeps the rows of this shuffle, the most of all, short.
    place = (F.col("entry") * MOST_WINDOWS + F.col("at")).alias("place")
    windows = texts.mapInArrow(hashed, "window long, at int, entry long").select("window", place)
    met = windows.withColumn("n", F.count("*").over(Window.partitionBy("window"))).where("n > 1 AND place IS NOT NULL").select(
        F.expr(f"place div {MOST_WINDOWS}").alias("entry"), (F.col("place") % MOST_WINDOWS).cast("int").alias("at")
    )
    flags = [
        F.bit_or(F.when(F.floor(F.col("at") / 64) == i, F.expr("shiftleft(1L, at % 64)")).otherwise(F.lit(0).cast("long"))).alias(f"flags_{i}")
        for i in range(FLAG_WORDS)
    ]
    return met.groupBy("entry").agg(*flags)


def repeated_spans(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Per document with a repeated string, its windows that are repeated: ``(doc_id, runs)``.

    A run has a start in bytes, its number of windows and flags for them.  The
    texts are read once more for the entries whose key is shared, which takes far
    less room than keeping all entries.
    """
    levels = SuffixLevels()
    for batch in range(batches):
        levels.add(suffix_entries(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)))
    entries = landed(suffix_entries(docs).join(levels.shared(), "key", "left_semi"), "suffix-entries")
    first = F.min(F.struct("doc_id", "start", "windows")).alias("first")
    repeated = entries.groupBy("key", "body").agg(F.count("*").alias("copies"), first).select("key", "body", "copies", "first.*")
    repeated = landed(repeated.withColumn("entry", F.monotonically_increasing_id()), "suffix-repeats")

    # Nothing is landed from here on: in one plan with the join that cuts the texts, their shuffle by document serves both.
    mixed = repeated.groupBy("key").agg(F.count("*").alias("bodies")).where("bodies > 1").select("key")
    whole = repeated.where("copies > 1").select("key", "body", *[F.lit(-1).cast("long").alias(f"flags_{i}") for i in range(FLAG_WORDS)])
    parts = _repeated_windows(docs, repeated.join(mixed, "key", "left_semi"))
    flagged = whole.unionByName(repeated.select("key", "body", "entry").join(parts, "entry").drop("entry"))
    runs = entries.join(flagged, ["key", "body"]).select("doc_id", F.struct("start", "windows", *flagged.columns[2:]).alias("run"))
    return runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def _covered(size: int, start: np.ndarray, windows: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Edges of the maximal covered stretches of a text: start, end, start, end ..."""
    bits = np.unpackbits(np.ascontiguousarray(flags).view(np.uint8), axis=1, bitorder="little").astype(bool)
    run, at = np.nonzero(bits & (np.arange(bits.shape[1]) < windows[:, None]))
    steps = np.bincount(start[run] + at, minlength=size + 1) - np.bincount(start[run] + at + LENGTH, minlength=size + 1)
    inside = np.cumsum(steps[:size]) > 0
    return np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))


def without_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Remove from every text the bytes of strings of ``LENGTH`` bytes that occur anywhere else too.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed stretches, in bytes of
    the text) and ``kept`` (the other bytes).  All copies of a repeat are
    removed, overlapping ones included; a repeat lies within one text.  A NULL
    text counts as empty.  Rows with one ``doc_id`` must have one text; rows
    without a ``doc_id`` are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                data = text.as_buffer()
                sizes.append(data.size)
                if not runs.is_valid:
                    spans.append([])
                    kept.append(data.to_pybytes())
                    continue
                fields = [f.to_numpy() for f in runs.values.flatten()]
                edges = _covered(data.size, fields[0], fields[1], np.stack(fields[2:], axis=1))
                whole = np.concatenate(([0], edges, [data.size]))
                view = memoryview(data)
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(b"".join(view[a:b] for a, b in whole.reshape(-1, 2).tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    marked = docs.join(repeated_spans(docs, batches), "doc_id", "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that stand elsewhere too, as sizes and a digest."""
    cut = without_repeats(corpus_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
