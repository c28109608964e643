"""Data-quality audits and cross-source reconciliations of the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.functions.text import char_length
from syllabus_lake.plans import detail
from syllabus_lake.plans.staging import DETAIL_LIMITS, PRACTICE_LIMITS, REVIEW_STATE_LIMIT
from syllabus_lake.sources.tables import HEADER_COLUMNS, RawTables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WHOLE_TABLE_KEYS = [("work_programs", "id"), ("up_detail", "id"), ("wp_detail", "id"), ("online_courses", "id"), ("practice", "id")]
PER_FETCH_KEYS = [("up_description", "id"), ("wp_markup", "id")]


def duplicate_keys_report(raw: RawTables) -> DataFrame:
    """Non-NULL key values occurring more than once per table, or per fetch date for fetched tables."""
    parts = []
    for table, col in WHOLE_TABLE_KEYS:
        df = getattr(raw, table)
        parts.append(
            df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(F.count("*").alias("n"))
            .where("n > 1").select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                   F.lit(None).cast("date").alias("fetch_date"), "key_value", "n")
        )
    for table, col in PER_FETCH_KEYS:
        df = getattr(raw, table)
        parts.append(
            df.where(F.col(col).isNotNull())
            .groupBy(F.to_date("fetched_at").alias("fetch_date"), F.col(col).alias("key_value"))
            .agg(F.count("*").alias("n")).where("n > 1")
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "fetch_date", "key_value", "n")
        )
    return _union(parts)


JSON_COLUMNS = {
    "work_programs": ["academic_plan_in_field_of_study", "wp_in_academic_plan"],
    "up_description": ["disciplines_blocks"],
    "su_wp": ["wp_list"],
    "wp_markup": ["prerequisites", "outcomes"],
    "evaluation_tool_pages": ["body"],
    "online_courses": ["institution", "topic_with_online_course"],
    "up_detail": ["academic_plan_in_field_of_study"],
    "wp_detail": ["structural_unit", "prerequisites", "discipline_sections", "bibliographic_reference", "outcomes",
                  "certification_evaluation_tools"],
    "disc_by_year": ["work_programs"],
}


def json_validity_report(raw: RawTables) -> DataFrame:
    """Per JSON-text column: rows, NULL cells and cells that are not exactly one JSON value.

    Each table is scanned once, computing all of its columns in one aggregate.
    """
    parts = []
    for table, cols in JSON_COLUMNS.items():
        df = getattr(raw, table)
        aggs = [F.count("*").alias("rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
            aggs.append(F.count_if(F.col(c).isNotNull() & ~J.is_json(c)).alias(f"{c}__invalid"))
        one = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_cells"), F.col(f"{c}__invalid").alias("invalid_cells"))
            for c in cols
        ])).alias("s")
        parts.append(one.select(F.lit(table).alias("table_name"), "rows", stacked).select(
            "table_name", "s.column_name", "rows", "s.null_cells", "s.invalid_cells"))
    return _union(parts)


LENGTH_CHECKS = [("up_detail", *REVIEW_STATE_LIMIT)] + [("wp_detail", c, n) for c, n in DETAIL_LIMITS] + [
    ("practice", c, n) for c, n in PRACTICE_LIMITS
]


def length_violations(raw: RawTables) -> DataFrame:
    """Per declared text limit: rows over the limit and the longest value, in characters."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in LENGTH_CHECKS):
        checks = [(c, n) for t, c, n in LENGTH_CHECKS if t == table]
        df = getattr(raw, table)
        one = df.agg(*[x for c, n in checks for x in (
            F.count_if(char_length(c) > n).alias(f"{c}__v"), F.max(char_length(c)).alias(f"{c}__l"))])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_chars"), F.col(f"{c}__v").alias("violations"),
                     F.col(f"{c}__l").alias("longest"))
            for c, n in checks
        ])).alias("s")
        parts.append(one.select(F.lit(table).alias("table_name"), stacked).select(
            "table_name", "s.column_name", "s.max_chars", "s.violations", "s.longest"))
    return _union(parts)


def _plan_header_refs(raw: RawTables) -> DataFrame:
    return detail.plan_links(raw.work_programs).select(F.col("ap_isu_id").alias("v")).where("v is not null").distinct()


def _plan_discipline_ids(raw: RawTables) -> DataFrame:
    return detail.plan_disciplines(raw.work_programs).select(J.to_id("d.id").alias("v")).where("v is not null").distinct()


def _orphans(name: str, refs: DataFrame, known: DataFrame) -> DataFrame:
    missing = refs.join(known.select(F.col("v").alias("v")).distinct(), "v", "left_anti")
    return missing.agg(F.count("*").alias("orphans")).select(F.lit(name).alias("check_name"), "orphans")


def referential_audit(raw: RawTables) -> DataFrame:
    """Counts of distinct ids referenced by one raw table but missing from the table describing them."""
    headers = raw.up_description.select(F.col("id").alias("v")).where("v is not null").distinct()
    plan_refs = _plan_header_refs(raw)
    unit_disc = raw.su_wp.select(J.to_id(J.parse_object("wp_list", J.UNIT_DISCIPLINE)["id"]).alias("v")).where("v is not null")
    taught = raw.disc_by_year.select(J.to_id(J.parse_object("work_programs", J.TAUGHT_DISCIPLINE)["id"]).alias("v")).where("v is not null")
    details = raw.wp_detail.select(F.col("id").alias("v")).where("v is not null")
    tools = raw.evaluation_tool_pages.select(F.explode(F.from_json("body", J.TOOL_PAGE)["results"]).alias("t")).select(
        J.to_id(F.get_json_object("t", "$.wp_id")).alias("v")).where("v is not null")
    detail_refs = raw.up_detail.select(F.col("ap_isu_id").alias("v")).where("v is not null")
    plan_disc = _plan_discipline_ids(raw)
    return _union([
        _orphans("plan_without_header", plan_refs, headers),
        _orphans("header_without_plan", headers, plan_refs),
        _orphans("discipline_without_unit", plan_disc, unit_disc),
        _orphans("taught_without_detail", taught.distinct(), details),
        _orphans("tool_without_discipline", tools.distinct(), plan_disc),
        _orphans("detail_without_header", detail_refs.distinct(), headers),
    ])


def shared_codes_report(work_programs: DataFrame) -> DataFrame:
    """Discipline codes carried by two or more discipline ids, with those ids in ascending order."""
    pairs = detail.plan_disciplines(work_programs).select(
        F.col("d.discipline_code").alias("discipline_code"), J.to_id("d.id").alias("wp_id")
    ).where(F.col("discipline_code").isNotNull() & F.col("wp_id").isNotNull()).distinct()
    return pairs.groupBy("discipline_code").agg(
        F.count("*").alias("ids"), F.array_sort(F.collect_list("wp_id")).alias("wp_ids")
    ).where("ids >= 2")


HEADER_COMPARED = HEADER_COLUMNS[1:] + ["disciplines_blocks"]


def header_changes(up_description: DataFrame) -> DataFrame:
    """Added, removed and changed plan headers between the two latest fetch dates, with changed columns."""
    day = F.to_date("fetched_at")
    latest = up_description.where("fetched_at IS NOT NULL").select(day.alias("d")).distinct().orderBy(F.desc("d")).limit(2).collect()
    if len(latest) < 2:
        return up_description.sparkSession.createDataFrame([], "id bigint, change_type string, changed_columns array<string>")
    new_from, old_from, old_to = (F.lit(d).cast("timestamp_ntz") for d in (latest[0].d, latest[1].d, latest[1].d + dt.timedelta(days=1)))
    # Ranges of the time itself reach the scan; one aggregate then picks both snapshots.
    is_new, is_old = F.col("fetched_at") >= new_from, (F.col("fetched_at") >= old_from) & (F.col("fetched_at") < old_to)
    last = lambda of: F.max_by(F.struct(*HEADER_COMPARED), F.when(of, F.col("fetched_at")))
    both = up_description.where(is_new | is_old).groupBy("id").agg(last(is_old).alias("old"), last(is_new).alias("new"))
    changed = F.filter(
        F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in HEADER_COMPARED]),
        lambda x: x.isNotNull(),
    )
    kind = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = both.select("id", kind.alias("change_type"),
                      F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where(F.col("change_type").isNotNull())


FRESHNESS_CHECKS = [
    ("work_programs", "update_ts"), ("up_description", "fetched_at"), ("wp_markup", "fetched_at"),
    ("evaluation_tool_pages", "fetched_at"), ("disc_by_year", "loaded_at"), ("wp_status_log", "received_at"),
]


def load_freshness(raw: RawTables) -> DataFrame:
    """Row count and first and last load time of every raw table that records one."""
    return _union([
        getattr(raw, t).agg(F.count("*").alias("rows"), F.min(c).alias("first_at"), F.max(c).alias("last_at")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("time_column"), "rows", "first_at", "last_at")
        for t, c in FRESHNESS_CHECKS
    ])


def status_reconciliation(work_programs: DataFrame, wp_detail: DataFrame, history: DataFrame) -> DataFrame:
    """Disciplines whose plan-record statuses, detail status and current captured status disagree."""
    plan = detail.plan_disciplines(work_programs).select(
        J.to_id("d.id").alias("wp_id"), F.col("d.status").alias("status")
    ).where(F.col("wp_id").isNotNull())
    plan_statuses = plan.groupBy("wp_id").agg(F.array_sort(F.collect_set("status")).alias("plan_statuses"))
    det = wp_detail.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("wp_id")).agg(
        F.max("expertise_status").alias("detail_status"))
    log = history.where("is_current").select("wp_id", F.col("status").alias("log_status"))
    joined = plan_statuses.join(det, "wp_id", "full_outer").join(log, "wp_id", "full_outer")
    joined = joined.withColumn("plan_statuses", F.coalesce("plan_statuses", F.array().cast("array<string>")))
    values = F.array_distinct(F.concat("plan_statuses", F.array_compact(F.array("detail_status", "log_status"))))
    return joined.where(F.size(values) >= 2).select("wp_id", "plan_statuses", "detail_status", "log_status")


def workload_reconciliation(up_detail: DataFrame, headers: DataFrame) -> DataFrame:
    """Detail rows whose reviewed workload differs from the header's total intensity (NULL-safe)."""
    h = headers.select(F.col("id").alias("ap_isu_id"), F.trim("total_intensity").try_cast("int").alias("total_intensity"))
    rows = up_detail.select(F.col("id").alias("op_id"), "ap_isu_id", "laboriousness").join(h, "ap_isu_id")
    return rows.where(~F.col("laboriousness").eqNullSafe(F.col("total_intensity"))).select(
        "op_id", "ap_isu_id", "laboriousness", "total_intensity")


PAGE_SIZE = 10


def tool_page_audit(pages: DataFrame) -> DataFrame:
    """Completeness of each fetch (calendar date) of the paged tool endpoint."""
    parsed = pages.select(
        F.to_date("fetched_at").alias("fetch_date"), "fetched_at", "page",
        F.from_json("body", J.TOOL_PAGE).alias("p"),
    ).select("fetch_date", "fetched_at", "page", F.col("p.count").try_cast("bigint").alias("count"), F.col("p.results").alias("results"))
    good = parsed.where(F.col("results").isNotNull())
    per_fetch = parsed.groupBy("fetch_date").agg(
        F.min_by("count", F.when(F.col("count").isNotNull(), F.col("fetched_at"))).alias("reported_count"),
        F.count_if(F.col("results").isNull()).cast("int").alias("error_pages"),
    )
    repeated = parsed.groupBy("fetch_date", "page").count().where("count > 1").groupBy("fetch_date").agg(
        F.count("*").cast("int").alias("repeated_pages"))
    per_page = good.groupBy("fetch_date", "page").agg(F.min_by(F.size("results"), "fetched_at").alias("n"))
    expected = (
        F.when(F.col("reported_count") > 0, F.ceil(F.col("reported_count") / PAGE_SIZE)).otherwise(F.lit(0)).cast("int")
    )
    per_fetch = per_fetch.withColumn("expected_pages", expected)
    in_range = (F.col("page") >= 1) & (F.col("page") <= F.col("expected_pages"))
    page_stats = per_page.join(per_fetch.select("fetch_date", "expected_pages"), "fetch_date").groupBy("fetch_date").agg(
        F.count("*").cast("int").alias("distinct_pages"),
        F.sum("n").cast("bigint").alias("records"),
        F.count_if(in_range).cast("int").alias("_present"),
    )
    tools = good.select("fetch_date", F.explode("results").alias("t")).groupBy("fetch_date").agg(
        F.count_distinct(J.to_id(F.get_json_object("t", "$.id"))).alias("distinct_tools"))
    out = per_fetch.join(page_stats, "fetch_date", "left").join(repeated, "fetch_date", "left").join(tools, "fetch_date", "left")
    return out.select(
        "fetch_date", "reported_count", "expected_pages",
        F.coalesce("distinct_pages", F.lit(0)).alias("distinct_pages"),
        (F.col("expected_pages") - F.coalesce("_present", F.lit(0))).cast("int").alias("missing_pages"),
        F.coalesce("repeated_pages", F.lit(0)).alias("repeated_pages"),
        "error_pages",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("distinct_tools", F.lit(0)).cast("bigint").alias("distinct_tools"),
    )
