"""Token-id files: documents as tokenizer ids, in variable-length bytes ordered by frequency.

A file is a row of frames.  In a frame the ids are ranked by their frequency, so
that most ranks fit one byte.  Each rank takes one to four bytes; the lengths stand
apart in control bytes, four to a byte, so that a reader looks up four lengths
at once and gathers all ids of a frame by a few numpy calls.

    frame   header, document ids, tokens per document, ids by rank, control bytes, rank bytes
    header  8 bytes ``TOKENS01``, then the numbers of documents, ids, ranks and rank bytes

All numbers are little-endian: 64 bits in the header and for documents, 32 for ids.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus_lake.session import fresh_location

from .tables import corpus_table, landed
from .web_archive import open_store

MAGIC = b"TOKENS01"
END_ID = 0
FRAME_TOKENS = 1 << 21
# Texts of about so many bytes are encoded together.
ENCODED_BYTES = 1 << 20
# A worker remembers the ids of so many words, and of words of so many characters in all;
# beyond that it keeps the first half, as frequent words come early.
KEPT_WORDS, KEPT_CHARACTERS = 1 << 19, 1 << 23
LEARNED_WORDS = 1 << 15
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1
_BREAK = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|\Z)")


class _Words(dict):
    """Numbers words as they are looked up and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class Encoder:
    """Ids of whole texts, the same as the tokenizer gives, with each distinct word encoded once.

    A byte-level tokenizer never merges across the space before a word, so the
    text can be cut there.  Texts that hold an added token, and all texts of
    other kinds of tokenizers, are encoded whole.
    """

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(specification)
        parts = json.loads(specification)
        split = parts.get("pre_tokenizer") or {}
        self._by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not parts.get("normalizer")
        )
        vocabulary = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        for token, n in vocabulary.items():  # a byte-level token has a character for each byte
            self._sizes[n] = len(token)
        added = [re.escape(t["content"]) for t in parts.get("added_tokens", [])]
        self._added = re.compile("|".join(added) or r"(?!)")
        self._words, self._characters = _Words(), 0
        self._starts, self._lengths, self._ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _forget(self) -> None:
        n = len(self._words) // 2
        words = _Words()
        words.update(itertools.islice(self._words.items(), n))
        self._words, self._characters = words, sum(map(len, words))
        self._ids = self._ids[: self._starts[n]].copy()
        self._starts, self._lengths = self._starts[:n].copy(), self._lengths[:n].copy()

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.uint32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        new, self._words.new = self._words.new, []
        if not new:
            return
        # Many new words are one text.  Its tokens spell out its bytes, so their lengths tell where a word ends.
        # The tokenizer takes far more memory than the ids while it works, so it gets the words in parts.
        ids = np.concatenate([self._whole([" " + " ".join(new[i : i + LEARNED_WORDS])])[0] for i in range(0, len(new), LEARNED_WORDS)])
        ends = np.cumsum(np.fromiter((1 + len(word.encode()) for word in new), np.int64, len(new)))
        lengths = np.diff(np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1, prepend=0)
        self._starts = np.concatenate((self._starts, (len(self._ids) + np.cumsum(lengths) - lengths).astype(np.int32)))
        self._lengths = np.concatenate((self._lengths, lengths.astype(np.int32)))
        self._ids = np.concatenate((self._ids, ids))
        self._characters += sum(map(len, new))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_word:
            return self._whole(texts)
        if len(self._words) > KEPT_WORDS or self._characters > KEPT_CHARACTERS:
            self._forget()
        cut = [
            [text] if self._added.search(text) else _BREAK.split(text) if _ODD_SPACE.search(text) else text.split(" ") for text in texts
        ]
        at = [np.fromiter(map(self._words.__getitem__, words[1:]), np.int64, len(words) - 1) for words in cut]
        self._learn()
        return [self._joined(first, words) for first, words in zip(self._whole([words[0] for words in cut]), at, strict=True)]

    def _joined(self, first: np.ndarray, words: np.ndarray) -> np.ndarray:
        lengths = self._lengths[words]
        ends = np.cumsum(lengths, dtype=np.int64)
        shift = self._starts[words] - (ends - lengths)
        at = np.repeat(shift, lengths)
        at += np.arange(len(at))
        return np.concatenate((first, self._ids.take(at)))


@functools.lru_cache(maxsize=1)
def _encoder(specification: str) -> Encoder:
    """Kept while a Python worker lives, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(specification)


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One frame with the ids of some documents."""
    times = np.bincount(ids, minlength=1)
    by_rank = np.argsort(-times, kind="stable")[: np.count_nonzero(times)].astype(np.uint32)
    rank_of = np.zeros(len(times), dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = rank_of[ids]
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(ids)] += ranks > limit
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    used = np.arange(4, dtype=np.uint8) <= codes[: len(ids), None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    header = np.array([len(doc_ids), len(ids), len(by_rank), len(data)], dtype="<i8")
    parts = (header, doc_ids.astype("<i8"), counts.astype("<i8"), by_rank.astype("<u4"), control, data)
    return MAGIC + b"".join(x.tobytes() for x in parts)


def unpack(source) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, tokens per document and all ids of the frame at the file's position."""
    if source.read(8) != MAGIC:
        raise ValueError("not a token frame")
    take = lambda n, kind: np.frombuffer(source.read(n * np.dtype(kind).itemsize), dtype=kind)
    docs, tokens, ranks, size = take(4, "<i8")
    doc_ids, counts, by_rank = take(docs, "<i8"), take(docs, "<i8"), take(ranks, "<u4")
    lengths = _LENGTHS[take(-(-tokens // 4), np.uint8)].ravel()[:tokens].astype(np.int64)
    data = np.concatenate((take(size, np.uint8), np.zeros(3, np.uint8)))
    at = np.cumsum(lengths) - lengths
    value = data[at].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > i)
        value[longer] |= data[at[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return doc_ids, counts, by_rank[value]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, order: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` (``doc_id, text``) as token files in ascending ``order`` and list their frames.

    ``tokenizer`` is the JSON text of a tokenizer.  Each document's ids end
    with ``end_id``; a NULL text has that id alone.  Rows without a ``doc_id``
    are left out.  Returns ``file, frame, first_id, start, tokens``: where each
    frame lies, its first document and the number of ids in all frames before
    it.  A task that is run again writes new files; only those of finished tasks are listed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, part_id = f"{uuid.uuid4().hex}.tokens", TaskContext.get().partitionId()
        frames, held, size, out = [], [], 0, None

        def flush() -> None:
            counts = np.array([len(ids) for _, ids in held])
            frames.append({"part": part_id, "file": f"{folder}/{name}", "frame": out.tell(), "first_id": held[0][0], "tokens": int(counts.sum())})
            out.write(pack(np.array([doc for doc, _ in held]), counts, np.concatenate([ids for _, ids in held])))

        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            docs, texts = batch["doc_id"].to_pylist(), batch["text"]
            size_of = np.cumsum(pc.binary_length(texts).to_numpy())
            for part in np.split(np.arange(len(docs)), np.flatnonzero(np.diff(size_of // ENCODED_BYTES)) + 1):
                for row, ids in zip(part.tolist(), encode([texts[i].as_py() for i in part.tolist()]), strict=True):
                    held.append((docs[row], np.append(ids, np.uint32(end_id))))
                    size += len(held[-1][1])
                    if size >= FRAME_TOKENS:
                        flush()
                        held, size = [], 0
        if held:
            flush()
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist(frames, pa.schema([("part", pa.int32()), ("file", pa.string()), *[(c, pa.int64()) for c in ("frame", "first_id", "tokens")]]))

    keys = {f"_order{i}": F.col(key) if isinstance(key, str) else key for i, key in enumerate(order)}
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[key.alias(name) for name, key in keys.items()])
    ordered = texts.orderBy(*keys).select("doc_id", "text")
    frames = landed(ordered.mapInArrow(write, "part int, file string, frame long, first_id long, tokens long"), "token-frames")
    # The sort deals ascending ranges to the tasks, so their numbers give the order of the files.
    start = F.sum("tokens").over(Window.orderBy("part", "frame")) - F.col("tokens")
    return frames.withColumn("start", start).drop("part")


def read_tokens(frames: DataFrame) -> DataFrame:
    """Every document of the listed frames: ``doc_id, start, ids``, ids as little-endian 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                with store.open_input_file(path) as source:
                    source.seek(row["frame"])
                    doc_ids, counts, ids = unpack(source)
                ends = np.cumsum(counts)
                data = ids.astype("<u4").tobytes()
                for low in range(0, len(doc_ids), 1000):
                    part = slice(low, low + 1000)
                    spans = zip((ends - counts)[part].tolist(), ends[part].tolist(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[part]), pa.array(row["start"] + (ends - counts)[part]), pa.array([data[4 * a : 4 * b] for a, b in spans], pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )

    spread = frames.repartition(frames.sparkSession.sparkContext.defaultParallelism * 4, "file", "frame")
    return spread.select("file", "frame", "start").mapInArrow(read, "doc_id long, start long, ids binary")


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(docs: DataFrame, order: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` as token files in ascending ``order``, read these back and give each document's place, length and checksum in them."""
    frames = write_tokens(docs, tokenizer_text(), fresh_location(docs.sparkSession, "tokens"), order=order)
    return read_tokens(frames).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files of the whole table."""
    return token_digests(corpus_table(spark, tables_dir, "documents"))
