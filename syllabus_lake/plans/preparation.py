"""Preparing an academic year: what is missing in its disciplines and whom to ask, and what changed since the last intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syllabus_lake.functions.decode import APPROVED
from syllabus_lake.plans.study import plan_links

DEFAULT_YEAR = "2024/2025"


def editor_reminders(
    taught: DataFrame, wp: DataFrame, states: DataFrame, markup: DataFrame, tools: DataFrame,
    wp_editor: DataFrame, editors: DataFrame, year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Every discipline taught in ``year`` with something missing, once for each of its editors.

    ``taught`` counts plan records by year and discipline.  ``gaps`` lists what is
    missing: an approval, an annotation, either markup list or assessment tools.  A
    discipline without editors has one row with NULL.
    """
    due = taught.where((F.col("academic_year") == year) & F.col("wp_id").isNotNull()).select("wp_id", "plans")
    labels = F.broadcast(states.select(F.col("id").alias("wp_status"), "state_name"))
    known = wp.join(labels, "wp_status", "left").groupBy("wp_id").agg(
        F.bool_or(F.col("state_name") == APPROVED).alias("approval"), F.bool_or(F.col("wp_description").isNotNull()).alias("annotation")
    )
    lists = markup.groupBy(F.col("id").alias("wp_id")).agg(*[F.bool_or(F.col(f"{c}_cnt") > 0).alias(c) for c in ("prerequisites", "outcomes")])
    assessed = tools.select("wp_id").distinct().withColumn("tools", F.lit(True))
    for there in (known, lists, assessed):
        due = due.join(there, "wp_id", "left")
    parts = ["approval", "annotation", "prerequisites", "outcomes", "tools"]
    gaps = F.array_compact(F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(c)) for c in parts]))
    people = wp_editor.where("editor_id IS NOT NULL").select("wp_id", "editor_id").distinct()
    mails = editors.where("id IS NOT NULL").select(F.col("id").alias("editor_id"), "email")
    open_ = due.select("wp_id", "plans", gaps.alias("gaps")).where(F.size("gaps") > 0)
    return open_.join(people, "wp_id", "left").join(mails, "editor_id", "left").select("editor_id", "email", "wp_id", "plans", "gaps")


def programme_intake_changes(up: DataFrame, wp_up: DataFrame) -> DataFrame:
    """Disciplines kept, added and removed in each intake of a programme against its latest earlier one.

    Intakes without disciplines do not count, and a first intake has nothing to be
    compared with.  Every discipline goes to its own intake and to the next, where both
    sides meet in one grouping.
    """
    intake = ["edu_program_id", "selection_year"]
    plans = up.where("edu_program_id IS NOT NULL AND selection_year IS NOT NULL").select(*intake, F.col("id").alias("up_id")).distinct()
    taught = plans.join(plan_links(wp_up), "up_id").select(*intake, "wp_id").distinct()
    in_order = Window.partitionBy("edu_program_id").orderBy("selection_year")
    years = taught.select(*intake).distinct().select(
        *intake, F.lag("selection_year").over(in_order).alias("_before"), F.lead("selection_year").over(in_order).alias("_after")
    )
    side = lambda year, previous, now: F.struct(F.col(year).alias("selection_year"), F.col(previous).alias("previous_year"), F.lit(now).alias("now"))
    sides = F.explode(F.array(side("selection_year", "_before", True), side("_after", "selection_year", False))).alias("s")
    placed = taught.join(years, intake).select("edu_program_id", "wp_id", sides).select("edu_program_id", "wp_id", "s.*")
    compared = [*intake, "previous_year"]
    met = placed.where("selection_year IS NOT NULL AND previous_year IS NOT NULL").groupBy(*compared, "wp_id").agg(
        F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before")
    )
    ids = lambda missing: F.array_sort(F.collect_list(F.when(~F.col(missing), F.col("wp_id"))))
    return met.groupBy(*compared).agg(F.count_if(F.col("now") & F.col("before")).alias("kept"), ids("before").alias("added"), ids("now").alias("removed"))
