"""Row history of discipline states and plan headers, and views over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.operators.history import MONTHS, following, previous, valid_at, versions

STATE_TRACKED = ["status", "description"]
HEADER_TRACKED = ["edu_program_name", "faculty_name", "direction_code", "training_period", "total_intensity", "selection_year"]
CONTACT_FIELDS = ["username", "first_name", "last_name", "email", "isu_number"]
IN_REVIEW = "EX"
DEFAULT_ASOF = "2024-01-01 00:00:00"


def ntz(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def state_captures(log: DataFrame) -> DataFrame:
    """One capture per discipline and instant.

    Identical rows count once; among rows of one instant the latest arrival
    wins, then the greater status, then the greater description (NULL lowest).
    The choice is a hash aggregate, so a discipline with many captures is
    pre-aggregated before the shuffle.
    """
    picked = log.groupBy("wp_id", "captured_at").agg(
        F.max(F.struct("received_at", *STATE_TRACKED)).alias("c")
    )
    return picked.select("wp_id", "captured_at", *[F.col(f"c.{t}").alias(t) for t in STATE_TRACKED])


def history_scd2(log: DataFrame, months: int = MONTHS) -> DataFrame:
    """Versions of each discipline's (status, description) with validity intervals."""
    return versions(state_captures(log), "wp_id", STATE_TRACKED, "captured_at", months).select(
        "wp_id", *STATE_TRACKED, "valid_from", "valid_to", "is_current"
    )


def up_header_history(up_description: DataFrame, months: int = MONTHS) -> DataFrame:
    """Versions of plan headers over the weekly fetches; a change in any tracked field opens one."""
    fetches = up_description.groupBy("id", "fetched_at").agg(F.max(F.struct(*HEADER_TRACKED)).alias("h"))
    captures = fetches.select("id", "fetched_at", *[F.col(f"h.{c}").alias(c) for c in HEADER_TRACKED])
    return versions(captures, "id", HEADER_TRACKED, "fetched_at", months).select(
        "id", *HEADER_TRACKED, "valid_from", "valid_to", "is_current"
    )


def wp_state_asof(history: DataFrame, at: str | dt.datetime = DEFAULT_ASOF) -> DataFrame:
    """Each discipline's state and description as of one instant; later-born disciplines are absent."""
    return history.where(valid_at(history, ntz(at))).select("wp_id", "status", "description", "valid_from")


def status_transitions(history: DataFrame, months: int = MONTHS) -> DataFrame:
    """Counts of status changes between consecutive versions (a description-only change is none)."""
    pairs = previous(history.select("wp_id", "status", "valid_from"), "wp_id", "valid_from",
                     F.col("status"), months).select(
        "wp_id", F.col("_prev").alias("from_status"), F.col("status").alias("to_status"), "_first")
    changes = pairs.where(~F.col("_first") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"), F.count_distinct("wp_id").alias("disciplines")
    )


def _days(start: str, end: str) -> Column:
    """Days of 24 hours between two zone-less timestamps, with fractions; the session's time zone plays no part."""
    gap = lambda unit: F.expr(f"extract({unit} FROM {end} - {start})")
    seconds = ((gap("DAY") * 24 + gap("HOUR")) * 60 + gap("MINUTE")) * 60 + gap("SECOND")
    return seconds.cast("double") / 86400


def review_turnaround(history: DataFrame, months: int = MONTHS) -> DataFrame:
    """How long disciplines stay in review and how reviews end, by the month in which they started.

    A review lasts as long as the status stays ``IN_REVIEW``; a new description
    does not end it.  ``outcome`` is the status after it (may be NULL).  Open reviews
    have ``finished`` false and no outcome or length.
    """
    stays = versions(history.select("wp_id", "status", "valid_from"), "wp_id", ["status"], "valid_from", months)
    reviews = following(stays, "wp_id", "valid_from", F.col("status"), months).where(F.col("status") == IN_REVIEW)
    timed = reviews.select(
        "wp_id", F.trunc("valid_from", "month").alias("started_month"), (~F.col("_last")).alias("finished"),
        F.col("_next").alias("outcome"), _days("valid_from", "valid_to").alias("_days"),
    )
    return timed.groupBy("started_month", "finished", "outcome").agg(
        F.count("*").alias("reviews"), F.count_distinct("wp_id").alias("disciplines"),
        F.percentile("_days", F.lit(0.5)).alias("median_days"), F.max("_days").alias("max_days"),
    )


def editor_captures(unit_lists: DataFrame) -> DataFrame:
    """One set of contact fields per editor and fetch of the unit lists.

    An editor stands in the list of each of their disciplines, and one of these
    may carry an old address.  The combination found most often wins, then the
    smallest in the order e-mail, user name, first name, last name, staff number,
    NULL first.
    """
    lists = unit_lists.select("fetched_at", F.explode(J.parse_array("work_programs", J.UNIT_DISCIPLINE)).alias("w"))
    people = lists.select("fetched_at", F.explode(J.parse_each("w.editors", J.EDITOR)).alias("e")).select(
        J.to_id("e.id").alias("editor_id"), "fetched_at", *[F.col(f"e.{c}").alias(c) for c in CONTACT_FIELDS]
    )
    seen = people.where("editor_id IS NOT NULL").groupBy("editor_id", "fetched_at", *CONTACT_FIELDS).agg((-F.count("*")).alias("_rank"))
    best = F.min(F.struct("_rank", "email", "username", "first_name", "last_name", "isu_number")).alias("b")
    return seen.groupBy("editor_id", "fetched_at").agg(best).select("editor_id", "fetched_at", *[F.col(f"b.{c}").alias(c) for c in CONTACT_FIELDS])


def editor_email_history(unit_lists: DataFrame, months: int = MONTHS) -> DataFrame:
    """Versions of editors' contact fields over the fetches of the unit lists; an absence closes none."""
    return versions(editor_captures(unit_lists), "editor_id", CONTACT_FIELDS, "fetched_at", months)


def tool_history(records: DataFrame, fetches: DataFrame, months: int = MONTHS) -> DataFrame:
    """Versions of assessment tools over the fetches of the tool endpoint, a fetch being one date.

    ``records`` are typed tool records and ``fetches`` the completeness of each
    fetch.  A version ends at the next change, or at the first complete fetch
    that lacks the tool; an incomplete one proves nothing.  A tool that comes
    back starts a new version.  Records without an id are left out.
    """
    fields = [c for c in records.columns if c not in ("id", "fetched_at", "pos")]
    last = F.max_by(F.struct(*fields), F.struct("fetched_at", "pos")).alias("state")
    seen = records.where("id IS NOT NULL").groupBy("id", F.to_date("fetched_at").alias("day")).agg(last)
    # One row per date, so a single window over all of them stays small.
    complete = F.when(F.col("reported_count").isNotNull() & (F.col("missing_pages") == 0), F.col("fetch_date"))
    later = Window.orderBy("fetch_date").rowsBetween(1, Window.unboundedFollowing)
    calendar = fetches.select(F.col("fetch_date").alias("day"), F.min(complete).over(later).alias("_complete"))
    placed = following(seen, "id", "day", F.col("day"), months).join(calendar, "day", "left")
    missed = F.when(F.col("_last") | (F.col("_complete") < F.col("_next")), F.col("_complete"))
    nothing = F.lit(None).cast(seen.schema["state"].dataType)
    events = F.array(F.struct("day", "state"), F.struct(missed.alias("day"), nothing.alias("state")))
    captures = placed.select("id", F.explode(events).alias("e")).select("id", "e.*").where("day IS NOT NULL")
    found = versions(captures, "id", ["state"], "day", months).where("state IS NOT NULL")
    return found.select("id", "state.*", "valid_from", "valid_to", "is_current")


def discipline_owners(unit_lists: DataFrame) -> DataFrame:
    """The units and editors of every discipline at each fetch: ``fetched_at, wp_id, owner_kind, owner_id``, without repeats."""
    owner = lambda kind, id_: F.struct(F.lit(kind).alias("owner_kind"), id_.alias("owner_id"))
    unit = F.array(owner("unit", F.col("fak_id").cast("bigint")))
    editors = F.transform(J.parse_each("w.editors", J.EDITOR), lambda e: owner("editor", J.to_id(e["id"])))
    lists = unit_lists.select("fetched_at", "fak_id", F.explode(J.parse_array("work_programs", J.UNIT_DISCIPLINE)).alias("w"))
    owned = lists.select("fetched_at", J.to_id("w.id").alias("wp_id"), F.explode(F.coalesce(F.concat(unit, editors), unit)).alias("o"))
    return owned.select("fetched_at", "wp_id", "o.*").where("wp_id IS NOT NULL AND owner_id IS NOT NULL").distinct()


def unit_editor_trend(unit_lists: DataFrame, history: DataFrame) -> DataFrame:
    """Approved and annotated disciplines at each fetch of the unit lists, under the units and editors that they had then.

    Each version of a discipline is expanded to the fetches that it covers, so a
    discipline has one state at most per fetch, however often it changed in between.
    """
    dated = history.withColumn("_fetches", unit_lists.agg(F.collect_set("fetched_at")).scalar())  # one instant per fetch
    states = dated.select(
        "wp_id", F.coalesce(F.col("status") == "AC", F.lit(False)).alias("_approved"), F.col("description").isNotNull().alias("_annotated"),
        F.explode(F.filter("_fetches", lambda t: valid_at(history, t))).alias("fetched_at"),
    )
    counts = discipline_owners(unit_lists).join(states, ["fetched_at", "wp_id"], "left").groupBy("fetched_at", "owner_kind", "owner_id").agg(
        F.count("*").alias("disciplines"), F.count_if("_approved").alias("approved"), F.count_if("_annotated").alias("annotated")
    )
    return counts.select("*", *[(F.col(c) / F.col("disciplines")).alias(f"{c}_share") for c in ("approved", "annotated")])
