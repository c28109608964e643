"""Benchmark passages in a corpus, found although they were edited.

Words are the symbols.  A random walk copies a passage's words into a longer
sequence and moves on or stays at each step, by a random bit that depends on the
step and the word (the CGK embedding): two passages that differ by few edits
walk alike again soon after each edit, so their sequences agree in most places.  The words
at a few random places are a hash key.  Enough walks are drawn to find the
wanted share of edited passages.  Windows of the documents that share a key
with an item are compared with it by exact edit distance.

A long item is cut into parts.  If the whole has few enough edits for its length,
so has one of its parts, and each part leads to a comparison of the whole item.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table
from .textbytes import PUNCTUATION, mix, text_slices, word_hashes

# A passage is reported if it turns into the item by edits of at most this part of the item's words.
MOST_EDITS = 0.2
RECALL = 0.98
LEAST_WORDS = 5
SAMPLED = 3
# Longer items are sought by parts of at most so many words; a walk over one takes a bit of 64 at each step.
PART_WORDS = 64
# Bits of the table of the items' word pairs, and the part of the items that a telling pair may occur in.
PAIR_BITS = 24
TELLING = 0.01
# Items that are sought in one pass over the corpus; they are sent to every worker.
ITEMS_AT_ONCE = 5000


def window_sizes(longest: int) -> list[int]:
    """Window lengths in steps of about a sixth; an item is sought by its first words, of the next smaller length."""
    sizes = [LEAST_WORDS]
    while sizes[-1] * 7 // 6 + 1 <= longest:
        sizes.append(sizes[-1] * 7 // 6 + 1)
    return sizes


@dataclass
class Walks:
    """Random walks over windows of one size, and the keys of the items' parts after each.

    ``moves`` has 64 random bits for each word of the vocabulary, one for each step.
    """

    size: int
    parts: np.ndarray
    pairs: int
    telling: int
    moves: list[np.ndarray] = field(default_factory=list)
    places: list[np.ndarray] = field(default_factory=list)
    keys: list[np.ndarray] = field(default_factory=list)
    owners: list[np.ndarray] = field(default_factory=list)

    def walk(self, n: int, windows: np.ndarray) -> np.ndarray:
        """The key of walk ``n`` over each window: a row of vocabulary numbers, 0 for any other word, and for none at its end."""
        rows = np.arange(len(windows))
        at, key = np.zeros(len(windows), dtype=np.int64), np.zeros(len(windows), dtype=np.uint64)
        for step in range(self.places[n][-1] + 1):
            word = windows[rows, at]
            if step in self.places[n]:
                key = mix(key + word.astype(np.uint64) + np.uint64(1))
            at = np.minimum(at + (self.moves[n][word] >> np.uint64(step) & np.uint64(1)).astype(np.int64), self.size)
        return key


@dataclass
class Items:
    """Benchmark items ready for the search: their words as numbers of a sorted vocabulary.

    ``parts`` lists the item and the first word of each part that is sought.

    ``short`` has the sorted keys and the owners of items that are too short for
    any edit, by their number of words.

    ``pairs`` marks the hashes of all pairs of neighbouring words with 1, and
    with 2 those that few items hold.
    """

    ids: list
    words: list[np.ndarray]
    parts: list[tuple[int, int]]
    vocabulary: np.ndarray
    pairs: np.ndarray
    walks: list[Walks]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    def edits(self, item: int) -> int:
        return int(MOST_EDITS * len(self.words[item]))


def _cuts(n: int) -> list[int]:
    """Bounds of the nearly equal parts of an item of ``n`` words."""
    count = -(-n // PART_WORDS)
    return [n * i // count for i in range(count + 1)]


def _edited(words: np.ndarray, edits: int, random: np.random.Generator, vocabulary: int, kinds: int) -> np.ndarray:
    """A copy with random edits: changed words only, or with ``kinds`` 3 also deleted and inserted ones."""
    out = list(words)
    for _ in range(edits):
        at, kind = int(random.integers(len(out))), 2 - int(random.integers(kinds))
        out[at : at + (kind != 1)] = [] if kind == 0 else [int(random.integers(vocabulary))]
    return np.array(out)


def prepare(ids: list, texts: list[str | None], recall: float = RECALL) -> Items:
    """Draw as many walks for each window size as find ``recall`` of the items with the most edits allowed, of either sort."""
    hashes = [np.zeros(0, np.uint64)] * len(texts)
    for first, data, offsets in text_slices(pa.array(texts, pa.string())):
        found, bounds = word_hashes(data, offsets, PUNCTUATION, by_character=True)
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            hashes[first + i] = found[low:high]
    ids, hashes = [i for i, h in zip(ids, hashes, strict=True) if len(h)], [h for h in hashes if len(h)]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(1, np.uint64)]))
    words = [np.searchsorted(vocabulary, h) for h in hashes]
    spans = [(i, low, high) for i, w in enumerate(words) if len(w) >= LEAST_WORDS for low, high in itertools.pairwise(_cuts(len(w)))]
    items = Items(ids, words, [(i, low) for i, low, _ in spans], vocabulary, np.zeros(1 << PAIR_BITS, dtype=np.uint8), [], {})
    lengths = np.array([len(h) for h in hashes], dtype=np.int64)
    for n in range(1, LEAST_WORDS):
        if len(owners := np.flatnonzero(lengths == n)):
            keys = np.concatenate([_runs(hashes[i], n) for i in owners])
            order = np.argsort(keys)
            items.short[n] = keys[order], owners[order]
    places, held = np.unique(np.concatenate([np.zeros(0, np.int64), *[np.unique(_pair_places(h)) for h in hashes]]), return_counts=True)
    items.pairs[places] = np.where(held <= max(1, TELLING * len(ids)), 2, 1)
    random = np.random.default_rng(1)
    sizes = np.array(window_sizes(PART_WORDS))
    fits = np.array([max(sizes[sizes <= high - low]) for _, low, high in spans], dtype=np.int64)
    for size in np.unique(fits):
        members = np.flatnonzero(fits == size)
        exact = [words[i][low:high] for i, low, high in (spans[m] for m in members)]
        edits = [int(MOST_EDITS * len(part)) for part in exact]
        # An edit breaks up two pairs of neighbours at most, so a window that is near enough holds so many.
        telling = min(int((items.pairs[_pair_places(vocabulary[part[:size]])] == 2).sum()) - 2 * most for part, most in zip(exact, edits, strict=True))
        walks = Walks(int(size), members, int(size) - 1 - 2 * max(edits), telling)
        trials = [(k, _edited(part, edits[k], random, len(vocabulary), kinds)) for k, part in enumerate(exact) for _ in range(-(-200 // len(exact))) for kinds in (1, 3)]
        # The trials are searched like documents, so what the choice of windows loses counts as missed.
        bounds = np.cumsum([0, *[len(t) for _, t in trials]])
        texts = np.concatenate([t for _, t in trials])
        start = np.concatenate([np.zeros(0, np.int64), *[s for _, s in _near_windows(items, [walks], vocabulary[texts], bounds)]])
        trial = np.searchsorted(bounds, start, side="right") - 1
        windows = _windows(exact + [texts[s : bounds[t + 1]] for s, t in zip(start.tolist(), trial.tolist(), strict=True)], int(size))
        missed = np.ones(len(trials), dtype=bool)
        owner = np.array([k for k, _ in trials])[trial]
        while missed.reshape(-1, 2).mean(axis=0).max() > 1 - recall:
            walks.places.append(np.sort(random.choice(size, SAMPLED, replace=False)))
            walks.moves.append(random.integers(0, 1 << 64, len(vocabulary), dtype=np.uint64))
            keys = walks.walk(len(walks.moves) - 1, windows)
            own, tried = keys[: len(exact)], keys[len(exact) :]
            missed[trial[tried == own[owner]]] = False
            order = np.argsort(own)
            walks.keys.append(own[order])
            walks.owners.append(walks.parts[order])
        items.walks.append(walks)
    return items


def _windows(texts: list[np.ndarray], size: int) -> np.ndarray:
    """The first ``size`` words of each text as a row, and 0 after its end."""
    rows = np.zeros((len(texts), size + 1), dtype=np.int64)
    for row, text in zip(rows, texts, strict=True):
        row[: min(size, len(text))] = text[:size]
    return rows


def least_edits(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn any part of ``text`` into ``item``, by bit-parallel dynamic programming."""
    n = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    all_bits, last = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = all_bits, 0, n
    best = n
    for word in text.tolist():
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & all_bits, up & diagonal
        distance += (right & last != 0) - (left & last != 0)
        best = min(best, distance)
        right, left = right << 1 & all_bits, left << 1 & all_bits
        up, down = left | ~(diagonal | right) & all_bits, right & diagonal
    return best


def _pair_places(hashes: np.ndarray) -> np.ndarray:
    return ((hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A key for the ``n`` words from every place that has so many."""
    keys = hashes[: max(0, len(hashes) - n + 1)]
    for i in range(1, n):
        keys = mix(keys) + hashes[i : i + len(keys)]
    return keys


def _exact(items: Items, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(text, item)`` for every short item that a text holds word for word."""
    for n, (keys, owners) in items.short.items():
        runs = _runs(hashes, n)
        low, high = np.searchsorted(keys, runs), np.searchsorted(keys, runs, side="right")
        at = np.flatnonzero(low < high)
        text = np.searchsorted(bounds, at, side="right") - 1
        within = at + n <= bounds[text + 1]
        for row, first, end in np.unique(np.stack((text, low[at], high[at]), axis=1)[within], axis=0).tolist():
            for item in owners[first:end].tolist():
                yield row, item


def _near_windows(items: Items, sizes: list[Walks], hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[Walks, np.ndarray]]:
    """Starts of the windows of each size that hold enough of the items' word pairs.

    The bounds hold for every window that starts where an edited item does, so none of these is lost.
    """
    if len(hashes) < 2:
        return []
    pair = np.append(items.pairs[_pair_places(hashes)], 0)
    pair[bounds[1:][bounds[1:] > 0] - 1] = 0  # a text's last word has no neighbour
    held, telling = (np.concatenate(([0], np.cumsum(x, dtype=np.int32))) for x in (pair > 0, pair == 2))
    found = []
    for walks in sizes:
        start = np.arange(len(pair)) if walks.telling <= 0 else np.flatnonzero(telling[np.minimum(np.arange(len(pair)) + walks.size - 1, len(pair))] - telling[:-1] >= walks.telling)
        start = start[held[np.minimum(start + walks.size - 1, len(pair))] - held[start] >= walks.pairs]
        if len(start):
            found.append((walks, start))
    return found


def _matches(items: Items, column: pa.Array) -> Iterator[tuple[int, int, int]]:
    """``(row, item, edits)`` for every item found in every text of a column, with the fewest edits seen."""
    windows: dict[int, list[tuple[int, int, np.ndarray]]] = {}
    for first, data, offsets in text_slices(column):
        hashes, bounds = word_hashes(data, offsets, PUNCTUATION, by_character=True)
        yield from ((first + row, item, 0) for row, item in _exact(items, hashes, bounds))
        near = _near_windows(items, items.walks, hashes, bounds)
        if near:
            at = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
            words = np.where(items.vocabulary[at] == hashes, at, 0)
        for walks, start in near:
            text = np.searchsorted(bounds, start, side="right") - 1
            windows.setdefault(walks.size, []).extend((first + t, s - bounds[t], words[bounds[t] : bounds[t + 1]]) for t, s in zip(text.tolist(), start.tolist(), strict=True))

    candidates: dict[tuple[int, int], dict[int, np.ndarray]] = {}
    for walks in items.walks:
        places = windows.get(walks.size, [])
        rows = _windows([words[start:] for _, start, words in places], walks.size)
        for n, (keys, owners) in enumerate(zip(walks.keys, walks.owners, strict=True)):
            key = walks.walk(n, rows)
            low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            while (hits := np.flatnonzero(low < high)).size:
                for hit, part in zip(hits.tolist(), owners[low[hits]].tolist(), strict=True):
                    text, start, words = places[hit]
                    item, first = items.parts[part]
                    candidates.setdefault((text, item), {})[start - first] = words
                low[hits] += 1

    for (text, item), starts in candidates.items():
        most, n, best, seen = items.edits(item), len(items.words[item]), len(items.words[item]), -len(items.words[item])
        for start, words in sorted(starts.items(), key=lambda x: x[0]):
            if start <= seen:  # the part compared last holds this window's too
                continue
            seen = start + most
            best = min(best, least_edits(items.words[item], words[max(0, start - most) : start + n + 3 * most]))
            if not best:
                break
        if best <= most:
            yield text, item, best


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item, edited or not: ``(doc_id, item_id, edits, words)``.

    ``edits`` counts inserted, deleted and changed words, ``words`` those of
    the item.  Case and punctuation don't count, and each character of a script
    without spaces is a word.  Items with fewer than ``LEAST_WORDS`` words are
    found only as they are; those without words and NULL texts never are.  A
    large benchmark is sought in several passes.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc_id long, item_id long, edits int, words int")
    block: list = []

    def search(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                rows = list(_matches(items, batch["text"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([t for t, _, _ in rows], pa.int64())), pa.array([items.ids[i] for _, i, _ in rows], pa.int64()),
                     pa.array([e for _, _, e in rows], pa.int32()), pa.array([len(items.words[i]) for _, i, _ in rows], pa.int32())],
                    names=["doc_id", "item_id", "edits", "words"],
                )

        return docs.select("doc_id", "text").mapInArrow(scan, found.schema)

    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            found = found.unionByName(search(prepare(*map(list, zip(*block, strict=True)))))
            block = []
    if block:
        found = found.unionByName(search(prepare(*map(list, zip(*block, strict=True)))))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole texts of all documents."""
    return find_items(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
