"""Executor-side fetching of the curriculum API.

Requests are rows: the page numbers or work-list keys form a DataFrame, and
``mapInPandas`` calls a caller-supplied, picklable ``fetch`` for each of them
on the executors.  Responses are landed once to storage before anything reads
them, because Spark may rerun a task and a remote endpoint is not a
repeatable source.  Credentials stay inside the caller's callables; they
never become a column.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_RESPONSE = "page int, fetched_at timestamp_ntz, body string"
KEYED_RESPONSE = "key bigint, fetched_at timestamp_ntz, body string"


def with_retries(call: Callable[[], str], attempts: int = 3, backoff: float = 0.5) -> str:
    """Call ``call`` up to ``attempts`` times, sleeping with exponential backoff between failures."""
    for i in range(attempts):
        try:
            return call()
        except Exception:
            if i == attempts - 1:
                raise
            time.sleep(backoff * (2**i))
    raise RuntimeError("unreachable")


def page_count(total: int, page_size: int = 10) -> int:
    """Pages needed for ``total`` records: ceil(total / page_size), 0 for none."""
    return math.ceil(total / page_size) if total > 0 else 0


def fetch_pages(
    spark: SparkSession,
    fetch: Callable[[int], str],
    total: int,
    page_size: int = 10,
    parallelism: int = 8,
    attempts: int = 3,
) -> DataFrame:
    """Fetch pages 1..ceil(total / page_size) from the executors: one row per page with its raw body.

    ``total`` is the record count the endpoint reports on its first page.
    ``parallelism`` caps the concurrent requests against the source.
    """
    pages = page_count(total, page_size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for p in b["id"].tolist():
                body = with_retries(lambda: fetch(int(p)), attempts)
                out.append((int(p), dt.datetime.now(), body))
            yield pd.DataFrame(out, columns=["page", "fetched_at", "body"])

    requests = spark.range(1, pages + 1, numPartitions=max(1, min(parallelism, pages or 1)))
    return requests.mapInPandas(run, PAGE_RESPONSE)


def fetch_keyed(
    keys: DataFrame,
    key_col: str,
    open_session: Callable[[], object],
    fetch: Callable[[object, int], str | None],
    batch: int = 100,
    parallelism: int = 8,
    attempts: int = 3,
) -> DataFrame:
    """Fetch one document per key from the executors, opening a fresh session every ``batch`` keys.

    The work list is never collected: it is repartitioned to ``parallelism``
    tasks, and each task renews its session token after ``batch`` requests.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session, used = None, 0

        def ask(key: int | None) -> str | None:
            nonlocal session, used
            if session is None or used >= batch:
                session, used = open_session(), 0
            used += 1
            try:
                return fetch(session, key)
            except Exception:
                session = None  # the session itself may have ended, so a retry opens a new one
                raise

        for b in batches:
            out = []
            for k in b[key_col].tolist():
                key = None if pd.isna(k) else int(k)
                body = with_retries(lambda: ask(key), attempts)
                out.append((key, dt.datetime.now(), body))
            yield pd.DataFrame(out, columns=["key", "fetched_at", "body"]).astype({"key": "Int64"})

    return keys.select(F.col(key_col).cast("bigint").alias(key_col)).repartition(parallelism).mapInPandas(run, KEYED_RESPONSE)


def land(df: DataFrame, location: str) -> DataFrame:
    """Write fetched responses once and read them back, so later steps never re-fetch."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)
