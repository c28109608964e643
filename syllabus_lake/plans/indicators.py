"""Dashboard indicators: plan approval and workload, trends over time, and slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus_lake.functions.decode import APPROVED, BACHELOR, MASTER
from syllabus_lake.plans.history import ntz

DEFAULT_YEARS = (2023, 2024)
# Credit norms of a whole programme by level.
WORKLOAD_NORMS = {BACHELOR: 240, MASTER: 120}


def monthly_instants(first: str = "2022-09-01", last: str = "2024-12-01") -> list[str]:
    """Midnight of the first day of every month from ``first`` to ``last``."""
    y, m = int(first[:4]), int(first[5:7])
    end = (int(last[:4]), int(last[5:7]))
    out = []
    while (y, m) <= end:
        out.append(f"{y:04d}-{m:02d}-01 00:00:00")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _share(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def kpi_plans_approved(up_status: DataFrame, approved_value: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per intake year: plans, plans with an approved review state, and their share."""
    rows = up_status.where(F.col("selection_year").isin(list(years)))
    counts = rows.groupBy("selection_year").agg(
        F.count_distinct("up_id").alias("plans"),
        F.count_distinct(F.when(F.col("on_check") == approved_value, F.col("up_id"))).alias("approved"),
    )
    return counts.withColumn("share", _share("approved", "plans"))


def _norm():
    return F.when(F.col("level_name") == BACHELOR, WORKLOAD_NORMS[BACHELOR]).when(F.col("level_name") == MASTER, WORKLOAD_NORMS[MASTER])


def kpi_wrong_workload(up_status: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per intake year: bachelor and master plans, those off the credit norm (NULL counts as off), share."""
    norm = _norm()
    rows = up_status.where(F.col("selection_year").isin(list(years)) & norm.isNotNull())
    wrong = F.col("laboriousness").isNull() | (F.col("laboriousness") != norm)
    counts = rows.groupBy("selection_year").agg(
        F.count_distinct("up_id").alias("plans"),
        F.count_distinct(F.when(wrong, F.col("up_id"))).alias("wrong"),
    )
    return counts.withColumn("share", _share("wrong", "plans"))


def plan_workload_by_level(up_status: DataFrame) -> DataFrame:
    """Per education level and intake year: the spread of the plans' reviewed workload beside the level's norm.

    Copies of a row count once.  Rows without a workload are counted in
    ``no_workload`` and stay out of the spread; NULL levels and years are groups.
    """
    rows = up_status.select("op_id", "up_id", "level_name", "selection_year", "laboriousness").distinct()
    load = F.col("laboriousness")
    return rows.groupBy("level_name", "selection_year").agg(
        F.count_distinct("up_id").alias("plans"),
        F.count_if(load.isNull()).alias("no_workload"),
        F.min(load).alias("min_workload"),
        F.median(load).alias("median_workload"),
        F.max(load).alias("max_workload"),
    ).select("level_name", "selection_year", _norm().cast("int").alias("norm"), "plans", "no_workload", "min_workload", "median_workload", "max_workload")


def _trend(spark: SparkSession, history: DataFrame, instants: Sequence[str | dt.datetime] | None, flag, name: str) -> DataFrame:
    """Per instant: disciplines with a valid version, those whose version satisfies ``flag``, and the share.

    Each version is expanded to the instants it covers (a projection over a
    short literal list), so no join against the instants is needed.
    """
    points = [ntz(t) for t in (instants or monthly_instants())]
    covered = history.select(
        "wp_id",
        flag.alias("_flag"),
        F.explode(
            F.filter(
                F.array(*points),
                lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))),
            )
        ).alias("instant"),
    )
    counts = covered.groupBy("instant").agg(
        F.count_distinct("wp_id").alias("disciplines"),
        F.count_distinct(F.when(F.col("_flag"), F.col("wp_id"))).alias(name),
    )
    # The instants parameter is a short literal list, so this side is bounded by construction.
    every = F.broadcast(spark.range(1).select(F.explode(F.array(*points)).alias("instant")).distinct())
    out = every.join(counts, "instant", "left").select(
        "instant",
        F.coalesce("disciplines", F.lit(0)).alias("disciplines"),
        F.coalesce(name, F.lit(0)).alias(name),
    )
    return out.withColumn("share", _share(name, "disciplines"))


def kpi_annotation_trend(spark: SparkSession, history: DataFrame, instants=None) -> DataFrame:
    """Share of disciplines whose description is present at each instant."""
    return _trend(spark, history, instants, F.col("description").isNotNull(), "annotated")


def kpi_approval_trend(spark: SparkSession, history: DataFrame, instants=None) -> DataFrame:
    """Share of disciplines in the approved state ('AC', case-sensitive) at each instant."""
    return _trend(spark, history, instants, F.coalesce(F.col("status") == "AC", F.lit(False)), "approved")


PLAN_SLICES = ["program", "level", "plan_unit"]
SLICES = [*PLAN_SLICES, "disc_unit", "editor", "academic_year"]
EDGES = ["total", "annotated", "approved"]


def plan_slices(up: DataFrame, levels: DataFrame, units: DataFrame) -> DataFrame:
    """The values under which each plan counts: ``up_id, slice, value``, NULL where it has none."""
    lv = F.broadcast(levels.select(F.col("id").alias("level_id"), "level_name"))
    plans = up.join(lv, "level_id", "left").join(units.select(F.col("id").alias("unit_id"), "unit_title"), "unit_id", "left").select(
        F.col("id").alias("up_id"),
        F.concat(F.col("edu_program_name"), F.lit(" "), F.col("selection_year").cast("string")).alias("program"),
        F.col("level_name").alias("level"),
        F.col("unit_title").alias("plan_unit"),
    )
    values = F.array(*[F.struct(F.lit(n).alias("slice"), F.col(n).alias("value")) for n in PLAN_SLICES])
    return plans.select("up_id", F.explode(values).alias("s")).select("up_id", "s.slice", "s.value").distinct()


def discipline_slices(
    of_plans: DataFrame, units: DataFrame, wp_up: DataFrame, wp: DataFrame, wp_editor: DataFrame, taught: DataFrame
) -> DataFrame:
    """The values under which each discipline counts, once each: ``slice, value, wp_id``.

    ``taught`` holds (ap_isu_id, wp_id, academic_year) of the taught-discipline
    rows.  A fact (plan, discipline) counts under every value of a slice, or
    under NULL when it has none, which is exactly what a left join from the
    facts to each slice's values yields.  The plan slices share one join.
    """
    facts = (
        wp_up.where(F.col("up_id").isNotNull() & F.col("wp_id").isNotNull())
        .select("up_id", "wp_id").distinct()
        .join(of_plans.select("up_id").distinct(), "up_id", "left_semi")
    )
    by_plan = facts.join(of_plans, "up_id").select("wp_id", "slice", "value")

    def left_values(values: DataFrame, keys: list[str], name: str) -> DataFrame:
        return facts.join(values.where("value IS NOT NULL").distinct(), keys, "left").select("wp_id", F.lit(name).alias("slice"), "value")

    disc_units = wp.join(units.select(F.col("id").alias("unit_id"), "unit_title"), "unit_id").select("wp_id", F.col("unit_title").alias("value"))
    editors = wp_editor.select("wp_id", F.col("editor_id").cast("string").alias("value"))
    years = taught.select(F.col("ap_isu_id").alias("up_id"), "wp_id", F.col("academic_year").alias("value"))
    allrows = (
        by_plan.unionByName(left_values(disc_units, ["wp_id"], "disc_unit"))
        .unionByName(left_values(editors, ["wp_id"], "editor"))
        .unionByName(left_values(years, ["up_id", "wp_id"], "academic_year"))
    )
    return allrows.select("slice", "value", "wp_id").distinct()


def kpi_slices(slices: DataFrame, wp: DataFrame, states: DataFrame) -> DataFrame:
    """Discipline approval share under every value of ``discipline_slices``."""
    st = F.broadcast(states.select(F.col("id").alias("wp_status"), "state_name"))
    approved = wp.join(st, "wp_status").groupBy("wp_id").agg(
        F.max((F.col("state_name") == APPROVED).cast("int")).alias("approved")
    )
    counts = slices.join(approved, "wp_id", "left").groupBy("slice", "value").agg(
        F.count("*").alias("disciplines"), F.count_if(F.col("approved") == 1).alias("approved")
    )
    return counts.withColumn("share", _share("approved", "disciplines"))


def _feed(counts: DataFrame) -> DataFrame:
    return counts.select("indicator", "slice", "value", "instant", "total", "hits", (F.col("hits") / F.col("total")).alias("share"))


def plan_indicators(up_status: DataFrame, of_plans: DataFrame, approved_value: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Approved plans and plans off the credit norm, as the indicators of these names count them, under every value of the plan slices."""
    rows = up_status.where(F.col("selection_year").isin(list(years)))
    off_norm = F.col("laboriousness").isNull() | (F.col("laboriousness") != _norm())
    flags = rows.groupBy("up_id").agg(
        F.max(F.coalesce(F.col("on_check") == approved_value, F.lit(False))).alias("plans_approved"),
        F.max(F.when(_norm().isNotNull(), off_norm)).alias("wrong_workload"),  # NULL for plans without a norm, which do not count
    )
    each = F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(n).alias("hit")) for n in ("plans_approved", "wrong_workload")])
    counted = flags.select("up_id", F.explode(each).alias("i")).where("i.hit IS NOT NULL").join(of_plans, "up_id")
    return _feed(counted.groupBy("i.indicator", "slice", "value").agg(
        F.count("*").alias("total"), F.count_if("i.hit").alias("hits")
    ).withColumn("instant", F.lit(None).cast("timestamp_ntz")))


def version_edges(history: DataFrame, instants: list[str]) -> DataFrame:
    """Where the number of valid versions changes from one instant to the next: ``wp_id, at, total, annotated, approved``.

    A version adds 1 at the first instant that it covers, by number, and takes it
    back at the first one after it.  Versions between two instants leave no edge, and where one version follows
    another only the flags that differ remain.
    """
    points = F.array(*[ntz(t) for t in instants])
    first = lambda edge: F.size(F.filter(points, lambda t: t < F.col(edge)))
    spans = history.select(
        "wp_id", first("valid_from").alias("start"), F.when(F.col("valid_to").isNull(), len(instants)).otherwise(first("valid_to")).alias("end"),
        F.lit(1).alias("total"), F.col("description").isNotNull().cast("int").alias("annotated"),
        F.coalesce(F.col("status") == "AC", F.lit(False)).cast("int").alias("approved"),
    ).where("start < end")
    edge = lambda at, sign: F.struct(F.col(at).alias("at"), *[(sign * F.col(c)).alias(c) for c in EDGES])
    edges = spans.select("wp_id", F.explode(F.array(edge("start", 1), edge("end", -1))).alias("e")).select("wp_id", "e.*")
    changes = edges.where(F.col("at") < len(instants)).groupBy("wp_id", "at").agg(*[F.sum(c).alias(c) for c in EDGES])
    return changes.where(" OR ".join(f"{c} <> 0" for c in EDGES))


def discipline_indicators(history: DataFrame, slices: DataFrame, instants: Sequence[str] | None = None) -> DataFrame:
    """Annotated and approved disciplines at each instant, under every value of ``discipline_slices``.

    A sweep over the edges of the versions: changes are summed per value and
    instant, then running totals give the counts.  A discipline that no plan has counts
    under NULL in every slice.
    """
    instants = sorted(set(instants or monthly_instants()))
    edges = version_edges(history, instants)
    nowhere = F.array(*[F.lit(s) for s in SLICES])
    known = slices.where("wp_id IS NOT NULL")
    placed = edges.join(known, "wp_id").unionByName(
        edges.join(known.select("wp_id").distinct(), "wp_id", "left_anti").withColumn("slice", F.explode(nowhere)).withColumn("value", F.lit(None).cast("string"))
    )
    changes = placed.groupBy("slice", "value", "at").agg(*[F.sum(c).alias(c) for c in EDGES])
    # At most one row per instant and value is left, however many disciplines a value has.
    along = Window.partitionBy("slice", "value").orderBy("at")
    running = changes.select("slice", "value", "at", F.lead("at", 1, len(instants)).over(along).alias("until"), *[F.sum(c).over(along).alias(c) for c in EDGES])
    every = running.where("total > 0").withColumn("at", F.explode(F.sequence("at", F.col("until") - 1)))
    hits = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("hits")) for c in EDGES[1:]])
    instant = F.element_at(F.array(*[ntz(t) for t in instants]), F.col("at") + 1).alias("instant")
    return _feed(every.select("slice", "value", instant, "total", F.explode(hits).alias("h")).select("h.*", "slice", "value", "instant", "total"))
