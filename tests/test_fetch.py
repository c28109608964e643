"""Fetching from executors with functions that stand for an endpoint (made up for the test)."""

from __future__ import annotations

from syllabus_lake.sources import fetch


def test_every_page_is_fetched_once(spark, tmp_path):
    landed = fetch.land(fetch.fetch_pages(spark, lambda page: f"body {page}", total=21), str(tmp_path / "pages"))
    assert sorted((r.page, r.body) for r in landed.collect()) == [(1, "body 1"), (2, "body 2"), (3, "body 3")]
    assert fetch.fetch_pages(spark, lambda page: "", total=0).count() == 0


def test_sessions_are_renewed_after_a_batch_and_after_a_failure(spark):
    def open_session():
        return {"answers": 0}

    def answer(session, key):
        session["answers"] += 1
        if key == 5 and session["answers"] > 1:
            raise OSError("the session has ended")
        return f"{key} {session['answers']}"

    keys = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 6, None)], "id long").coalesce(1)
    rows = fetch.fetch_keyed(keys, "id", open_session, answer, batch=2, parallelism=1).collect()
    answers = {r.key: r.body for r in rows}
    assert len(rows) == 7 and answers[5] == "5 1" and all(int(body.split()[1]) <= 2 for body in answers.values())
