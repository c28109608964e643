"""Secret scans over every version of every file, with a ledger of what was scanned.

Texts are content-addressed: a blob that several paths or versions share is
scanned once.  The ledger, a Parquet table, holds the findings of each pair of
blob and rule version, none included.  A scan reads only pairs that it lacks, and
findings are joined back to all paths that ever held the blob.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus_lake.session import fresh_location

from .tables import content_id, corpus_table

# The scanned patterns by kind, with the group that must be long enough and its least length.
RULES: dict[int, list[tuple[str, re.Pattern, int, int]]] = {
    1: [
        (
            "assign",
            re.compile(
                r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
            ),
            2,
            8,
        ),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
        # Runs of hexadecimal digits are found whole; shorter ones than asked for are never matched.
        ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ]
}
NEWEST_RULES = 1
_SPANS = "array<struct<kind: string, start: long, end: long>>"
_LEDGER = f"blob binary, rules int, spans {_SPANS}"


def find_secrets(text: str, rules: int = NEWEST_RULES) -> list[dict]:
    """Secrets in a text by start, then in the order of the rules; positions count characters."""
    found = [
        (match.start(), order, {"kind": kind, "start": match.start(), "end": match.end()})
        for order, (kind, pattern, group, least) in enumerate(RULES[rules])
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def _scanner(rules: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_secrets(text.as_py(), rules) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], pa.array([rules] * len(spans), pa.int32()), pa.array(spans, kind)], names=["blob", "rules", "spans"]
            )

    return scan


class Ledger:
    """The table of scanned blobs in ``folder``, which must be on storage that the cluster shares."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        spark.createDataFrame([], _LEDGER).write.mode("append").parquet(folder)

    def scanned(self, rules: int = NEWEST_RULES) -> DataFrame:
        return self._spark.read.schema(_LEDGER).parquet(self._folder).where(F.col("rules") == rules).select("blob", "spans")

    def scan(self, versions: DataFrame, rules: int = NEWEST_RULES) -> DataFrame:
        """Scan what is new in ``versions`` and return all its columns but ``text``, with ``spans``.

        A NULL text counts as empty.  Repeated rows stay repeated.  A column
        of the input called ``spans`` or ``blob`` is replaced.
        """
        addressed = versions.drop("spans").withColumn("blob", content_id())
        blobs = addressed.groupBy("blob").agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
        unseen = blobs.join(self.scanned(rules).select("blob"), "blob", "left_anti")
        unseen.select("blob", "text").mapInArrow(_scanner(rules), _LEDGER).write.mode("append").parquet(self._folder)
        return addressed.drop("text").join(self.scanned(rules), "blob").drop("blob")


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole text of every document, through a new ledger: counts by kind, positions and their digest."""
    ledger = Ledger(spark, fresh_location(spark, "secret-ledger"))
    found = ledger.scan(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [kind for kind, *_ in RULES[NEWEST_RULES]]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[count(k) for k in kinds], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
