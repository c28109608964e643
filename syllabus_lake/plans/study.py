"""What studying a plan involves: assessments due week by week, and knowledge that its disciplines presuppose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J


def plan_links(wp_up: DataFrame) -> DataFrame:
    """Distinct pairs of plan and discipline with both ids known."""
    return wp_up.where("up_id IS NOT NULL AND wp_id IS NOT NULL").select("up_id", "wp_id").distinct()


def semester_assessment_load(wp_up: DataFrame, tools: DataFrame) -> DataFrame:
    """Assessments due per plan, semester and deadline, with their checkpoints and points.

    Tools are summed per discipline before the join, so a discipline of almost
    every plan brings one row per deadline to each of them, not one per tool.
    """
    due = tools.where("wp_id IS NOT NULL").groupBy("wp_id", "semester", "deadline").agg(
        F.count("*").alias("tools"), F.count_if("check_point").alias("check_points"), F.sum("max").alias("max_points")
    )
    return plan_links(wp_up).join(due, "wp_id").groupBy("up_id", "semester", "deadline").agg(
        F.count("*").alias("disciplines"), F.sum("tools").alias("tools"), F.sum("check_points").alias("check_points"),
        F.sum("max_points").cast("decimal(38,18)").alias("max_points"),
    )


def terms(cell: str) -> Column:
    """The distinct terms of a JSON array: its strings in lower case without blank edges; NULL if it is no array."""
    elements = F.try_variant_get(F.try_parse_json(cell), F.lit("$"), "array<variant>")
    strings = F.transform(F.filter(elements, lambda e: F.schema_of_variant(e) == "STRING"), lambda e: F.try_variant_get(e, F.lit("$"), "string"))
    # A variant holds no very large cell and no object with a repeated key; objects are then told from strings by their text.
    plain = F.filter(F.from_json(cell, "array<string>"), lambda e: ~J.is_json(e))
    trimmed = F.transform(F.coalesce(strings, plain), lambda e: F.lower(F.trim(e, F.lit(" \t\r\n"))))
    return F.when(J.is_json_array(cell), F.array_distinct(F.filter(trimmed, lambda t: t != "")))


def plan_prerequisite_gaps(wp_up: DataFrame, markup: DataFrame) -> DataFrame:
    """Per plan: prerequisites of its disciplines, and those that no other discipline of the plan delivers.

    ``markup`` has one row per discipline.  What a discipline delivers itself does not meet its own needs.
    """
    links = plan_links(wp_up)
    of = lambda cell: links.join(markup.select(F.col("id").alias("wp_id"), F.explode(terms(cell)).alias("term")), "wp_id")
    delivered = of("outcomes").groupBy("up_id", "term").agg(F.count("*").alias("_by"), F.min("wp_id").alias("_one"))
    needed = of("prerequisites").join(delivered, ["up_id", "term"], "left")
    met = F.coalesce((F.col("_by") > 1) | (F.col("_one") != F.col("wp_id")), F.lit(False))
    gaps = needed.groupBy("up_id").agg(F.count("*").alias("needed"), F.count_if(~met).alias("unmet"))
    plans = links.groupBy("up_id").agg(F.count("*").alias("disciplines")).join(gaps, "up_id", "left")
    return plans.select(
        "up_id", "disciplines", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("needed", "unmet")],
        (F.col("unmet") / F.col("needed")).alias("share"),
    )


_WORDS = r"[ \t\r\n]+"


def _word_sets(markup: DataFrame, cell: str) -> DataFrame:
    """Each discipline's terms as sets of words: ``wp_id, words``."""
    words = lambda term: F.array_sort(F.array_distinct(F.split(term, _WORDS)))
    return markup.select(F.col("id").alias("wp_id"), F.explode(F.array_distinct(F.transform(terms(cell), words))).alias("words"))


def requirements(links: DataFrame, markup: DataFrame) -> DataFrame:
    """Which discipline of a plan needs which other one: ``up_id, wp_id, needed``.

    One needs another if an outcome of the other holds every word of one of its
    prerequisites.  Candidates meet on the prerequisite's rarest word, so common words bring nothing together.
    """
    outcomes, wanted = _word_sets(markup, "outcomes"), _word_sets(markup, "prerequisites")
    frequency = outcomes.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    sets = wanted.select("words").distinct()
    rated = sets.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
    rarest = rated.groupBy("words").agg(F.min_by("word", F.struct("n", "word")).alias("word"), F.bool_and(F.col("n").isNotNull()).alias("known"))
    rarest = rarest.where("known").select(F.col("words").alias("wanted"), "word")
    needs = links.join(wanted.withColumnRenamed("words", "wanted").join(rarest, "wanted"), "wp_id")
    offers = outcomes.select(F.col("wp_id").alias("needed"), "words", F.explode("words").alias("word")).join(rarest.select("word").distinct(), "word", "left_semi")
    offers = links.withColumnRenamed("wp_id", "needed").join(offers, "needed")
    met = needs.join(offers, ["up_id", "word"]).where((F.col("wp_id") != F.col("needed")) & (F.size(F.array_except("wanted", "words")) == 0))
    return met.select("up_id", "wp_id", "needed").distinct()


def teaching_stages(needs: DataFrame) -> DataFrame:
    """The stage of every discipline that needs others and is free of circles: ``up_id, wp_id, stage``, and what is left.

    Each step places the disciplines whose needs are all placed.  Returns the
    placed ones and the requirements among the rest, which are in a circle or need one that is.
    """
    of_other = needs.select("up_id", F.col("wp_id").alias("needed")).distinct()
    open_, placed, n = needs.join(of_other, ["up_id", "needed"], "left_semi").checkpoint(), None, None
    first = needs.select("up_id", "wp_id").distinct().join(open_, ["up_id", "wp_id"], "left_anti").withColumn("stage", F.lit(2))
    placed, stage = first.checkpoint(), 2
    while (left := open_.count()) != n:
        n, stage = left, stage + 1
        still = open_.select("up_id", F.col("wp_id").alias("needed")).distinct()
        rest = open_.join(still, ["up_id", "needed"], "left_semi").checkpoint()
        done = open_.select("up_id", "wp_id").distinct().join(rest, ["up_id", "wp_id"], "left_anti").withColumn("stage", F.lit(stage))
        placed, open_ = placed.unionByName(done).checkpoint(), rest
    return placed, open_


def circular(needs: DataFrame) -> DataFrame:
    """The disciplines that need themselves through others: ``up_id, wp_id``.

    What nobody in the rest needs cannot be in a circle and goes first.  Then
    every step doubles the length of the chains that are known; they stay within a plan.
    """
    n = None
    while (left := needs.count()) != n:
        n = left
        wanted = needs.select("up_id", F.col("needed").alias("wp_id")).distinct()
        needs = needs.join(wanted, ["up_id", "wp_id"], "left_semi").checkpoint()
    n = None
    while (left := needs.count()) != n:
        n = left
        onward = needs.select("up_id", F.col("wp_id").alias("needed"), F.col("needed").alias("next"))
        longer = needs.join(onward, ["up_id", "needed"]).select("up_id", "wp_id", F.col("next").alias("needed"))
        needs = needs.unionByName(longer).distinct().checkpoint()
    return needs.where("wp_id = needed").select("up_id", "wp_id")


def plan_study_order(wp_up: DataFrame, markup: DataFrame) -> DataFrame:
    """Per discipline of a plan: how many others it needs, whether it is in a circle, and its stage in the order of teaching.

    The session needs a checkpoint folder.  Work grows with the longest chain of
    a plan, not with the number of plans.
    """
    links = plan_links(wp_up)
    needs = requirements(links, markup).checkpoint()
    placed, rest = teaching_stages(needs)
    circles = circular(rest).withColumn("in_cycle", F.lit(True))
    counts = needs.groupBy("up_id", "wp_id").agg(F.count("*").alias("needs"))
    key = ["up_id", "wp_id"]
    found = links.join(counts, key, "left").join(circles, key, "left").join(placed, key, "left")
    n = F.coalesce("needs", F.lit(0))
    return found.select(*key, n.alias("needs"), F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"), F.when(n == 0, 1).otherwise(F.col("stage")).alias("stage"))
