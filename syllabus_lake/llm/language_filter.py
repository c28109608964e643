"""Language identification with one bit-sliced Bloom filter for all languages.

The filter is an array of language bitmasks.  An n-gram sets its languages' bits
at a few hashed places; the AND of the masks at these places returns every
language that holds the n-gram, for the price of one lookup.  A text's language
is the one with the most n-grams, counted per language and corrected for the
false positives that the filter's fill predicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table
from .textbytes import _LOWER, BLOCK, RangeHasher, text_slices

UNDETERMINED = "und"
GRAM_BYTES = 5
PROBES = 3
# The model is fitted on about so many labelled texts of each language, and holds
# at most so many n-grams of each, which bounds what the driver collects and sends.
SAMPLE_TEXTS = 3000
GRAMS_PER_LANGUAGE = 60_000
# An n-gram belongs to a language if it is at least this fraction as frequent there as where it is most frequent.
SHARE_OF_MOST = 0.25


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[s, p]`` holds at place ``p`` the bits of languages ``64 * s`` to ``64 * s + 63``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that a foreign n-gram seems to belong to it."""
        bits = np.arange(len(self.languages))
        return np.array([np.mean((self.masks[b // 64] >> np.uint64(b % 64)) & np.uint64(1)) ** PROBES for b in bits])

    def hits(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text (``bounds`` in the grams) and language, the number of grams that it seems to hold."""
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        places = _places(grams, self.masks.shape[1])
        for s, masks in enumerate(self.masks):
            found = masks[places[0]]
            for p in places[1:]:
                found = found & masks[p]
            for b in range(64 * s, min(64 * s + 64, len(self.languages))):
                sums = np.zeros(len(found) + 1, dtype=np.int64)
                np.cumsum((found >> np.uint64(b % 64)) & np.uint64(1), out=sums[1:])
                out[:, b] = np.diff(sums[bounds])
        return out


def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
    return [((grams >> np.uint64(21 * i)) % np.uint64(size)).astype(np.int64) for i in range(PROBES)]


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each text of a slice, block by block, with the texts' bounds in them."""
    for low in range(0, max(1, len(data)), BLOCK):
        part = data[low : low + BLOCK + GRAM_BYTES - 1]
        grams = RangeHasher(part, _LOWER).windows(GRAM_BYTES)
        # Of grams that start in a text, the last few reach into the next one and are left out.
        inside = np.ones(len(grams), dtype=bool)
        for back in range(1, GRAM_BYTES):
            over = offsets[1:] - back - low
            inside[over[(over >= 0) & (over < len(grams))]] = False
        kept = np.concatenate(([0], np.cumsum(inside)))
        yield grams[inside], kept[np.clip(offsets - low, 0, len(grams))]


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageFilter:
    """Learn the filter from labelled texts; rows without a language or text are left out.

    About ``sample_texts`` whole texts of each language are taken, chosen by
    the hash of the text, so that a rerun learns the same.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageFilter((), np.zeros((1, 1), dtype=np.uint64))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_texts / counts[k]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch["lang"].to_pylist())
            for first, data, offsets in text_slices(batch["text"]):
                for grams, bounds in _grams(data, offsets):
                    owner = np.repeat(names[first : first + len(bounds) - 1], np.diff(bounds))
                    for name in np.unique(owner):
                        gram, n = np.unique(grams[owner == name], return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {"lang": pa.array([name] * len(gram), pa.string()), "gram": gram.view(np.int64), "n": n}
                        )

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = Window.partitionBy("lang")
    rated = grams.where("n > 2").withColumn("rate", F.col("n") / F.sum("n").over(total))
    best = rated.withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
    rank = F.row_number().over(total.orderBy(F.desc("n"), "gram"))
    kept = best.where(F.col("rate") >= SHARE_OF_MOST * F.col("most")).withColumn("rank", rank)
    model = kept.where(F.col("rank") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()

    size = 1 << int(np.ceil(np.log2(max(64, 6 * len(model)))))
    masks = np.zeros((-(-len(languages) // 64), size), dtype=np.uint64)
    for b, name in enumerate(languages):
        grams_of = model.gram[model.lang == name].to_numpy(np.int64).view(np.uint64)
        for p in _places(grams_of, size):
            masks[b // 64][np.unique(p)] |= np.uint64(1) << np.uint64(b % 64)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` and ``known``, from the whole text of every row.

    ``score`` is the winner's part of all languages' corrected counts, 0 to 1.
    A text that is NULL or has no letter gets ``und`` and 0, and so does every
    text if nothing was learned.  A text with letters but no known n-gram gets
    the first language and 0.  ``known`` is the part of the text's n-grams that the
    winner holds beyond what false positives explain; where it is 0, the text
    may be in a language that was never learned.  Columns of ``docs`` with these
    three names are replaced.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score", "known")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    n = len(model.languages)

    # Only the text goes to Python, and only the finding comes back; Spark holds the other columns meanwhile.
    @F.arrow_udf("lang_pred string, score double, known double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        wrong = model.false_positives()
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for read in texts:
            best, score, known = np.full(len(read), n), np.zeros(len(read)), np.zeros(len(read))
            for first, data, offsets in text_slices(read) if n else ():
                hits, grams = np.zeros((len(offsets) - 1, n)), np.zeros((len(offsets) - 1, 1))
                for found, bounds in _grams(data, offsets):
                    hits += model.hits(found, bounds)
                    grams += np.diff(bounds)[:, None]
                true = np.clip((hits - grams * wrong) / np.maximum(1 - wrong, 1e-9), 0, None)
                rows = slice(first, first + len(true))
                best[rows] = true.argmax(1)
                score[rows] = true.max(1) / np.maximum(true.sum(1), 1e-9)
                won, chance = hits[np.arange(len(hits)), best[rows]], grams[:, 0] * wrong[best[rows]]
                # Chance hits vary by the root of their number; three times that is hardly ever passed.
                known[rows] = np.clip(won - chance - 3 * np.sqrt(chance), 0, None) / np.maximum(grams[:, 0], 1)
            unread = read.is_null().to_numpy(zero_copy_only=False)
            best[unread], score[unread], known[unread] = n, 0.0, 0.0
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(known)], names=["lang_pred", "score", "known"])

    read = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    # A function that may be computed again is copied into every filter on its result.
    told = docs.select(*keep, predict.asNondeterministic()(read).alias("_told"))
    return told.select(*keep, "_told.lang_pred", "_told.score", "_told.known")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that fitting never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a filter fitted on four fifths of the labelled ones."""
    docs = corpus_table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model, ["doc_id", "held_out"]).drop("known")
