"""Ready-to-run jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These wire the raw tables through staging and the detail layer into one
query, with the default parameters of each job.  They are what a scheduler
or a notebook calls; the layer modules hold the logic.

Jobs with a ``root`` keep their table there: a load writes it with its quarantine
or its conflicting keys beside it, and a rerun on the same root goes on from it.
Without a root they take a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.operators import releases
from syllabus_lake.operators.sinks import write_refresh
from syllabus_lake.plans import audits, detail, drift, history, indicators, jobs, marts, preparation, staging, structure, study, summaries, worklists
from syllabus_lake.plans.layers import Warehouse
from syllabus_lake.session import fresh_location, shared_dir
from syllabus_lake.sources.tables import RawTables, table_path
from syllabus_lake.streaming.state_history import StateHistoryStream
from syllabus_lake.streaming.taught import TaughtDisciplinesStream


# staging
def stg_work_programs(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Plan records whose two JSON cells are NULL or arrays; repeats stay repeated."""
    checked = staging.stg_work_programs(RawTables(spark, tables).work_programs)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_work_programs", checked)


def stg_su_wp(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Unit-to-discipline rows whose discipline cell is NULL or one JSON object."""
    checked = staging.stg_su_wp(RawTables(spark, tables).su_wp)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_su_wp", checked)


def stg_online_courses(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Online courses whose institution is NULL or a JSON object and whose topics are NULL or a JSON array."""
    checked = staging.stg_online_courses(RawTables(spark, tables).online_courses)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_online_courses", checked)


def stg_up_description(spark: SparkSession, tables: str) -> DataFrame:
    """Plan headers upserted on id, the latest fetch winning, without the nested blocks."""
    return Warehouse(spark, tables).stg_up_description


def stg_wp_markup(spark: SparkSession, tables: str) -> DataFrame:
    """Markup upserted on discipline id over all fetches, the latest fetch winning."""
    return Warehouse(spark, tables).stg_wp_markup


def stg_evaluation_tools(spark: SparkSession, tables: str) -> DataFrame:
    """Assessment tools from raw pages, upserted on tool id with the last record winning."""
    return Warehouse(spark, tables).stg_evaluation_tools


def stg_up_detail(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Review state and workload of plan records with id above ``above``; on_check holds at most 20 characters."""
    checked = staging.stg_up_detail(RawTables(spark, tables).up_detail)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_up_detail", checked)


def stg_wp_detail(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Discipline detail for the listed ids, with declared lengths and six JSON columns checked."""
    checked = staging.stg_wp_detail(RawTables(spark, tables).wp_detail)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_wp_detail", checked)


def stg_disc_by_year(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """One academic year's taught disciplines; work_programs must be a JSON object."""
    checked = staging.stg_disc_by_year(RawTables(spark, tables).disc_by_year)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_disc_by_year", checked, append=True)


def stg_practice(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Internship rows within the declared lengths; the quarantine names the first violating column."""
    checked = staging.stg_practice(RawTables(spark, tables).practice)
    return jobs.load_checked(spark, root or fresh_location(spark, "staging"), "stg_practice", checked)


def stg_up_isu(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Full plan headers, nested blocks included, once per occurrence on the one-plan work list."""
    target = f"{root or fresh_location(spark, 'staging')}/stg_up_isu"
    jobs.append_plan_headers(spark, RawTables(spark, tables), target)
    return spark.read.parquet(target)


# work lists
def keys_plan_isu(spark: SparkSession, tables: str) -> DataFrame:
    """Every ap_isu_id listed by the plan records, repeats kept, ascending with NULL last."""
    return worklists.keys_plan_isu(Warehouse(spark, tables).raw.work_programs)


def keys_one_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The plan-header work list restricted to one id, one row per occurrence."""
    return worklists.keys_one_plan(Warehouse(spark, tables).raw.work_programs)


def keys_recent_plans(spark: SparkSession, tables: str) -> DataFrame:
    """Plan record ids above a threshold, repeats kept, ascending."""
    return worklists.keys_recent_plans(Warehouse(spark, tables).raw.work_programs)


def keys_active_plans(spark: SparkSession, tables: str) -> DataFrame:
    """Plan records below an id bound linked to two-year plans after 2020 or four-year plans after 2018."""
    w = Warehouse(spark, tables)
    return worklists.keys_active_plans(w.raw.work_programs, w.stg_up_description)


def keys_disciplines(spark: SparkSession, tables: str) -> DataFrame:
    """Discipline ids of a supplied table, ascending, repeats kept."""
    w = Warehouse(spark, tables)
    return worklists.keys_disciplines(worklists.taught_discipline_ids(w.raw.disc_by_year))


def keys_stale_markup(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of disciplines with incomplete markup in plans after ``after``, except one state; highest first."""
    w = Warehouse(spark, tables)
    return worklists.keys_stale_markup(w.wp_markup, w.wp_up, w.up, w.wp)


def keys_new_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct codes of the plan records above the highest loaded markup code, compared as text."""
    w = Warehouse(spark, tables)
    return worklists.keys_new_codes(w.raw.work_programs, w.stg_wp_markup)


def keys_taught_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct discipline codes (as written) of the taught-discipline rows, ascending with NULL last."""
    return worklists.keys_taught_codes(Warehouse(spark, tables).raw.disc_by_year)


# detail
def dds_directions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Fields of study, one row per direction code; the smallest (direction_id, name) wins a conflict."""
    w = Warehouse(spark, tables)
    return jobs.load_dimension(
        spark, root or fresh_location(spark, "detail"), "directions", lambda before: detail.dds_directions(w.stg_up_description, before)
    )


def dds_levels(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Education levels from training periods; the first period in binary order names each level."""
    w = Warehouse(spark, tables)
    return jobs.load_dimension(
        spark, root or fresh_location(spark, "detail"), "levels", lambda before: detail.dds_levels(w.stg_up_description, before)
    )


def dds_states(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Review states: one row per label, named by its smallest status code."""
    w = Warehouse(spark, tables)
    return jobs.load_dimension(
        spark, root or fresh_location(spark, "detail"), "states", lambda before: detail.dds_states(w.stg_work_programs, before)
    )


def dds_editors(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Editors, one row per id; the tuple seen in most elements wins, then the smallest email and username."""
    w = Warehouse(spark, tables)
    return jobs.load_dimension(
        spark, root or fresh_location(spark, "detail"), "editors", lambda before: detail.dds_editors(w.stg_su_wp, before)
    )


def dds_units(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Structural units; faculty_id comes from plan headers whose faculty name equals the unit title."""
    w = Warehouse(spark, tables)
    return jobs.load_dimension(
        spark, root or fresh_location(spark, "detail"), "units", lambda before: detail.dds_units(w.stg_su_wp, w.stg_up_description, before)
    )


def dds_up(spark: SparkSession, tables: str) -> DataFrame:
    """Typed plans with direction, unit and level looked up by exact text."""
    return Warehouse(spark, tables).up


def dds_wp(spark: SparkSession, tables: str) -> DataFrame:
    """Disciplines of the plan records, with title and unit joined by code and state by status code."""
    return Warehouse(spark, tables).wp


def dds_wp_editor(spark: SparkSession, tables: str) -> DataFrame:
    """Discipline-editor pairs, repeats kept."""
    return Warehouse(spark, tables).wp_editor


def dds_wp_up(spark: SparkSession, tables: str) -> DataFrame:
    """Each discipline position of a plan record paired with each plan id of the records sharing its id."""
    return Warehouse(spark, tables).wp_up


def dds_wp_markup(spark: SparkSession, tables: str) -> DataFrame:
    """Staged markup plus list lengths, upserted on discipline id (all columns replaced, NULLs too)."""
    return Warehouse(spark, tables).wp_markup


def dds_online_courses(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (course, title, institution, numeric discipline code) over every course topic."""
    return Warehouse(spark, tables).online_courses


def dds_up_status(spark: SparkSession, tables: str) -> DataFrame:
    """Review state and workload joined to typed plans and their level."""
    return Warehouse(spark, tables).up_status


# marts and reports
def mart_plan_statuses(spark: SparkSession, tables: str) -> DataFrame:
    """Per plan and discipline state: distinct codes and annotated discipline rows."""
    w = Warehouse(spark, tables)
    return marts.mart_plan_statuses(w.up, w.levels, w.wp_up, w.units, w.wp, w.states)


def mart_discipline_statuses(spark: SparkSession, tables: str) -> DataFrame:
    """Per discipline, title, state, unit and annotation flag: the number of editor links."""
    w = Warehouse(spark, tables)
    return marts.mart_discipline_statuses(w.wp, w.states, w.units, w.wp_editor)


def report_intake_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """One intake's plans by discipline with state, markup counts, editor count and link; empty plans stay."""
    w = Warehouse(spark, tables)
    return marts.report_intake_readiness(w.up, w.wp_up, w.wp, w.states, w.units, w.wp_editor, w.wp_markup)


def report_online_courses(spark: SparkSession, tables: str) -> DataFrame:
    """Plans, their disciplines and the online courses covering them; sorted by plan id and code."""
    w = Warehouse(spark, tables)
    return marts.report_online_courses(w.online_courses, w.wp, w.wp_up, w.up)


def mart_evaluation_tools(spark: SparkSession, tables: str) -> DataFrame:
    """Plan x discipline x assessment tool for bachelor intakes after 2018, master after 2020 and all specialist ones."""
    w = Warehouse(spark, tables)
    return marts.mart_evaluation_tools(
        w.up, w.levels, w.wp_up, w.wp, w.states, w.units, w.wp_editor, w.wp_markup, w.stg_evaluation_tools
    )


def mart_disciplines_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Taught disciplines per plan with their detail, unit title and decoded review state."""
    w = Warehouse(spark, tables)
    return marts.mart_disciplines_by_year(w.raw.disc_by_year, w.stg_wp_detail)


def audit_unmarked_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct codes with an empty markup list among one intake's disciplines (always one row)."""
    w = Warehouse(spark, tables)
    return marts.audit_unmarked_count(w.wp_markup, w.wp_up, w.up)


def audit_unmarked_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Those codes, leaving out disciplines in one state (NOT IN semantics)."""
    w = Warehouse(spark, tables)
    return marts.audit_unmarked_codes(w.wp_markup, w.wp_up, w.up, w.wp)


# history
def history_scd2(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Versions of each discipline's (status, description) with validity intervals."""
    versions = history.history_scd2(RawTables(spark, tables).wp_status_log)
    return spark.read.parquet(write_refresh(versions, f"{root or fresh_location(spark, 'history')}/state_history"))


def up_header_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Versions of plan headers over the weekly fetches; a change in any tracked field opens one."""
    versions = history.up_header_history(RawTables(spark, tables).up_description)
    return spark.read.parquet(write_refresh(versions, f"{root or fresh_location(spark, 'history')}/header_history"))


def wp_state_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Each discipline's state and description as of one instant; later-born disciplines are absent."""
    return history.wp_state_asof(history_scd2(spark, tables))


def status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of status changes between consecutive versions (a description-only change is none)."""
    return history.status_transitions(history_scd2(spark, tables))


def review_turnaround(spark: SparkSession, tables: str) -> DataFrame:
    """How long disciplines stay in expert review and how the reviews end, by the month in which they started."""
    return history.review_turnaround(history_scd2(spark, tables))


def editor_email_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Versions of editors' contact fields over the fetches of the unit lists."""
    versions = history.editor_email_history(RawTables(spark, tables).unit_list_fetches)
    return spark.read.parquet(write_refresh(versions, f"{root or fresh_location(spark, 'history')}/editor_history"))


def tool_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Versions of assessment tools over the full fetches; a tool that a complete fetch lacks ends."""
    pages = RawTables(spark, tables).evaluation_tool_pages
    versions = history.tool_history(staging.typed_tools(pages), audits.tool_page_audit(pages))
    return spark.read.parquet(write_refresh(versions, f"{root or fresh_location(spark, 'history')}/tool_history"))


def unit_editor_trend(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Approved and annotated disciplines at each fetch of the unit lists, by the units and editors that they had then."""
    trend = history.unit_editor_trend(RawTables(spark, tables).unit_list_fetches, history_scd2(spark, tables))
    return spark.read.parquet(write_refresh(trend, f"{root or fresh_location(spark, 'dashboard')}/unit_editor_trend"))


# indicators
def kpi_plans_approved(spark: SparkSession, tables: str, approved_value: str = "verified") -> DataFrame:
    """Per intake year: plans, plans with an approved review state, and their share."""
    return indicators.kpi_plans_approved(Warehouse(spark, tables).up_status, approved_value)


def kpi_wrong_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Per intake year: bachelor and master plans, those off the credit norm (NULL counts as off), share."""
    return indicators.kpi_wrong_workload(Warehouse(spark, tables).up_status)


def plan_workload_by_level(spark: SparkSession, tables: str) -> DataFrame:
    """Per education level and intake year: least, median and greatest reviewed workload beside the norm."""
    return indicators.plan_workload_by_level(Warehouse(spark, tables).every_up_status)


def kpi_annotation_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Share of disciplines whose description is present at each instant."""
    return indicators.kpi_annotation_trend(spark, history_scd2(spark, tables))


def kpi_approval_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Share of disciplines in the approved state ('AC', case-sensitive) at each instant."""
    return indicators.kpi_approval_trend(spark, history_scd2(spark, tables))


def kpi_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Discipline approval share cut six ways."""
    w = Warehouse(spark, tables)
    return indicators.kpi_slices(_discipline_slices(w), w.wp, w.states)


def _discipline_slices(w: Warehouse) -> DataFrame:
    taught = w.raw.disc_by_year.where(J.is_json_object("work_programs")).select(
        "ap_isu_id", "academic_year",
        J.to_id(F.from_json("work_programs", J.TAUGHT_DISCIPLINE)["id"]).alias("wp_id"),
    )
    return indicators.discipline_slices(indicators.plan_slices(w.up, w.levels, w.units), w.units, w.wp_up, w.wp, w.wp_editor, taught)


def dashboard_feed(spark: SparkSession, tables: str, root: str | None = None, approved_value: str = "verified") -> DataFrame:
    """The dashboard's dataset: plans approved and off the workload norm, disciplines annotated and approved over time, by slice."""
    w = Warehouse(spark, tables)
    of_plans = indicators.plan_indicators(w.every_up_status, indicators.plan_slices(w.up, w.levels, w.units), approved_value)
    of_disciplines = indicators.discipline_indicators(history_scd2(spark, tables), _discipline_slices(w))
    feed = of_plans.unionByName(of_disciplines)
    return spark.read.parquet(write_refresh(feed, f"{root or fresh_location(spark, 'dashboard')}/dashboard_feed"))


# audits
def duplicate_keys_report(spark: SparkSession, tables: str) -> DataFrame:
    """Non-NULL key values occurring more than once per table, or per fetch date for fetched tables."""
    return audits.duplicate_keys_report(RawTables(spark, tables))


def json_validity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per JSON-text column: rows, NULL cells and cells that are not exactly one JSON value."""
    return audits.json_validity_report(RawTables(spark, tables))


def length_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Per declared text limit: rows over the limit and the longest value, in characters."""
    return audits.length_violations(RawTables(spark, tables))


def referential_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of distinct ids referenced by one raw table but missing from the table describing them."""
    return audits.referential_audit(RawTables(spark, tables))


def shared_codes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Discipline codes carried by two or more discipline ids, with those ids in ascending order."""
    return audits.shared_codes_report(RawTables(spark, tables).work_programs)


def header_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Added, removed and changed plan headers between the two latest fetch dates, with changed columns."""
    return audits.header_changes(RawTables(spark, tables).up_description)


def load_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and first and last load time of every raw table that records one."""
    return audits.load_freshness(RawTables(spark, tables))


def status_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Disciplines whose plan-record statuses, detail status and current captured status disagree."""
    raw = RawTables(spark, tables)
    return audits.status_reconciliation(raw.work_programs, raw.wp_detail, history.history_scd2(raw.wp_status_log))


def workload_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Detail rows whose reviewed workload differs from the header's total intensity (NULL-safe)."""
    w = Warehouse(spark, tables)
    return audits.workload_reconciliation(w.raw.up_detail, w.stg_up_description)


def tool_page_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Completeness of each fetch (calendar date) of the paged tool endpoint."""
    return audits.tool_page_audit(RawTables(spark, tables).evaluation_tool_pages)


# summaries
def editor_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Per editor: disciplines edited, and how many of them are approved and annotated."""
    w = Warehouse(spark, tables)
    return summaries.editor_workload(w.editors, w.wp_editor, w.wp, w.states)


def unit_discipline_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per unit: its disciplines, how many are approved and annotated, and how many plans use them."""
    w = Warehouse(spark, tables)
    return summaries.unit_discipline_summary(w.units, w.wp, w.states, w.wp_up)


def online_course_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per plan: disciplines, those with some online course for their code, and the share."""
    w = Warehouse(spark, tables)
    return summaries.online_course_coverage(w.up, w.wp_up, w.wp, w.online_courses)


def tool_counts_by_discipline(spark: SparkSession, tables: str) -> DataFrame:
    """Per discipline: assessment tools, checkpoints, distinct tool types and the highest maximum score."""
    return summaries.tool_counts_by_discipline(Warehouse(spark, tables).stg_evaluation_tools)


def taught_discipline_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per academic year and discipline: distinct plan records teaching it, reruns and repeats removed."""
    return summaries.taught_discipline_counts(RawTables(spark, tables).disc_by_year)


def approx_taught_disciplines(spark: SparkSession, tables: str) -> DataFrame:
    """Per academic year: estimated distinct disciplines and distinct (plan record, discipline) pairs."""
    return summaries.approx_taught_disciplines(RawTables(spark, tables).disc_by_year)


# preparing a year
def editor_reminders(spark: SparkSession, tables: str, year: str = preparation.DEFAULT_YEAR) -> DataFrame:
    """Disciplines taught in one academic year with something missing, what it is, and the editors to ask."""
    w = Warehouse(spark, tables)
    taught = summaries.taught_discipline_counts(w.raw.disc_by_year)
    return preparation.editor_reminders(taught, w.wp, w.states, w.wp_markup, w.stg_evaluation_tools, w.wp_editor, w.editors, year)


def programme_intake_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Disciplines kept, added and removed in each intake of a programme against the one before."""
    w = Warehouse(spark, tables)
    return preparation.programme_intake_changes(w.up, w.wp_up)


# study load
def semester_assessment_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per plan, semester and deadline: how many assessments are due and what they are worth."""
    w = Warehouse(spark, tables)
    return study.semester_assessment_load(w.wp_up, w.stg_evaluation_tools)


def plan_prerequisite_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per plan: prerequisites of its disciplines that no other discipline of the plan delivers."""
    w = Warehouse(spark, tables)
    return study.plan_prerequisite_gaps(w.wp_up, w.stg_wp_markup)


def plan_study_order(spark: SparkSession, tables: str) -> DataFrame:
    """The stage at which each discipline of a plan can be taught, and the disciplines that require each other in a circle."""
    shared_dir(spark)  # sets the checkpoint folder of the iterative joins
    w = Warehouse(spark, tables)
    return study.plan_study_order(w.wp_up, w.stg_wp_markup)


def plan_structure(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Disciplines per plan, block and module, over a detail table of every discipline's place that is stored first."""
    w = Warehouse(spark, tables)
    tree = write_refresh(structure.plan_tree(w.raw.up_description), f"{root or fresh_location(spark, 'detail')}/plan_tree")
    return structure.plan_structure(spark.read.parquet(tree), w.wp, w.states, w.wp_up)


def unit_name_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest unit for every faculty name of the plan headers that equals no unit title."""
    w = Warehouse(spark, tables)
    return detail.unit_name_matches(w.stg_up_description, w.units)


def response_field_changes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Fields of the endpoints' objects that are new, gone or of another type than in the fetch before; the counts are stored first."""
    raw = RawTables(spark, tables)
    types = drift.field_types(drift.received_objects(raw.evaluation_tool_pages, raw.unit_list_fetches))
    stored = write_refresh(types, f"{root or fresh_location(spark, 'responses')}/field_types")
    return drift.response_field_changes(spark.read.parquet(stored))


# streams
def history_scd2_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the state-history stream over the capture log until it is drained; return the maintained table."""
    stream = StateHistoryStream(spark, fresh_location(spark, "state-history-stream"))
    stream.start(table_path(tables, "wp_status_log")).awaitTermination()
    return stream.table()


def taught_disciplines_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the taught-disciplines stream over the load rows until drained; return the maintained table."""
    stream = TaughtDisciplinesStream(spark, fresh_location(spark, "taught-stream"))
    stream.start(table_path(tables, "disc_by_year")).awaitTermination()
    return stream.table()


# scheduled jobs
def nightly_staging_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh plan records, practice, unit lists, online courses, tools, review state and detail."""
    return jobs.nightly_staging_refresh(spark, RawTables(spark, tables), fresh_location(spark, "staging"))


def nightly_detail_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the eleven detail tables from staging in dependency order."""
    w = Warehouse(spark, tables)
    return jobs.nightly_detail_refresh(spark, lambda name: getattr(w, f"stg_{name}"), fresh_location(spark, "detail"))


def nightly_detail_rerun(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Two nights of the detail refresh, the first with the headers of the first fetch day alone: the ids given on each."""
    w = Warehouse(spark, tables)
    day = F.to_date("fetched_at")
    early = w.raw.up_description.where(day == w.raw.up_description.agg(F.min(day)).scalar())
    root = root or fresh_location(spark, "nights")
    headers = spark.read.parquet(write_refresh(staging.stg_up_description(early), f"{root}/first_headers"))
    staged = lambda name: getattr(w, f"stg_{name}")
    return jobs.nightly_detail_rerun(spark, [lambda name: headers if name == "up_description" else staged(name), staged], root)


def publish_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the four stored marts and release them in place of their earlier versions."""
    w = Warehouse(spark, tables)
    return jobs.publish_marts(spark, lambda n: getattr(w, n), lambda n: getattr(w, f"stg_{n}"), w.raw, fresh_location(spark, "marts"))


def detail_catalog(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Refresh the detail tables and marts, publish them under their warehouse names and read them back by name."""
    w, root = Warehouse(spark, tables), root or fresh_location(spark, "warehouse")
    staged = lambda name: getattr(w, f"stg_{name}")
    jobs.nightly_detail_refresh(spark, staged, root)
    jobs.publish_marts(spark, lambda name: releases.released(spark, root, name), staged, w.raw, root)
    return jobs.detail_catalog(spark, root)


def unit_lists_to_records(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Records of unit and discipline from every fetch of the unit lists; the latest one refreshes the staging table."""
    return jobs.refresh_unit_records(spark, RawTables(spark, tables).unit_list_fetches, root or fresh_location(spark, "units"))


def weekly_plan_headers(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The weekly header job for each fetch date in turn, on one table: what each run asked for, added and changed."""
    return jobs.weekly_plan_headers(spark, RawTables(spark, tables), root or fresh_location(spark, "headers"))


def markup_completeness_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per fetch day of the markup: disciplines fetched, those with both lists non-empty, and the share."""
    return summaries.markup_completeness_trend(RawTables(spark, tables).wp_markup)
