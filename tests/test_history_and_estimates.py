"""History laws on generated captures, and approximate counts against their exact values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syllabus_lake.plans.history import history_scd2, wp_state_asof
from syllabus_lake.plans.summaries import approx_taught_disciplines, taught_discipline_counts
from syllabus_lake.sources.tables import RAW_SCHEMAS, read_table

BASE = dt.datetime(2023, 1, 1)

capture = st.tuples(
    st.integers(1, 3),
    st.integers(0, 20),
    st.sampled_from(["AC", "EX", "ac", None]),
    st.sampled_from(["d", "", None]),
    st.integers(0, 5),
)


def brute_force_history(rows):
    """Versions computed one key at a time in plain Python, straight from the definition."""
    best = {}
    for wp_id, minute, status, desc, delay in set(rows):
        key = (wp_id, minute)
        cand = (minute + delay, status is not None, status or "", desc is not None, desc or "")
        if key not in best or cand > best[key][0]:
            best[key] = (cand, status, desc)
    out = []
    for wp_id in sorted({k[0] for k in best}):
        times = sorted(m for (w, m) in best if w == wp_id)
        starts = []
        prev = object()
        for m in times:
            vals = (best[(wp_id, m)][1], best[(wp_id, m)][2])
            if vals != prev:
                starts.append((m, vals))
            prev = vals
        for i, (m, vals) in enumerate(starts):
            end = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((wp_id, vals[0], vals[1], m, end))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(capture, min_size=1, max_size=25), st.sampled_from([1, 2, 1_000_000]))
def test_history_matches_definition(spark, rows, months):
    data = [
        (w, "c", s, d, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m + delay))
        for w, m, s, d, delay in rows
    ]
    # Small months values cut every discipline's timeline into several chunks.
    got = history_scd2(spark.createDataFrame(data, RAW_SCHEMAS["wp_status_log"]), months).collect()

    def mins(t):
        return None if t is None else int((t - BASE).total_seconds() // 60)

    mine = sorted(((r.wp_id, r.status, r.description, mins(r.valid_from), mins(r.valid_to)) for r in got), key=repr)
    assert mine == brute_force_history(rows)
    assert all(r.is_current == (r.valid_to is None) for r in got)


def test_history_does_not_depend_on_chunking(spark, sf001):
    log = read_table(spark, sf001, "wp_status_log")
    whole = sorted(map(tuple, history_scd2(log).collect()), key=repr)
    assert whole == sorted(map(tuple, history_scd2(log, months=3).collect()), key=repr)


def test_history_intervals_leave_no_gap_and_one_version_per_instant(spark, sf001):
    h = history_scd2(read_table(spark, sf001, "wp_status_log"))
    nexts = h.alias("a").join(h.alias("b"), (F.col("a.wp_id") == F.col("b.wp_id")) & (F.col("a.valid_to") == F.col("b.valid_from")))
    assert nexts.count() == h.where(F.col("valid_to").isNotNull()).count()
    asof = wp_state_asof(h, "2024-01-01 00:00:00")
    assert asof.count() == asof.select("wp_id").distinct().count()


def test_estimates_within_five_percent(spark, sf001):
    rows = read_table(spark, sf001, "disc_by_year")
    exact = taught_discipline_counts(rows).where(F.col("wp_id").isNotNull()).groupBy("academic_year").agg(
        F.count("*").alias("d"), F.sum("plans").alias("p"))
    est = approx_taught_disciplines(rows)
    joined = exact.join(est, "academic_year").collect()
    assert len(joined) == est.count() > 0
    for r in joined:
        assert abs(r.disciplines_est - r.d) <= 0.05 * r.d
        assert abs(r.pairs_est - r.p) <= 0.05 * r.p
