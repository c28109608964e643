"""Physical-plan checks: detail, mart and indicator plans stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import os

import pytest

from syllabus_lake import runs
from tests.conftest import data_root

JOBS = [
    "dds_wp", "dds_wp_up", "dds_up", "dds_editors", "dds_units", "mart_plan_statuses", "mart_discipline_statuses",
    "report_intake_readiness", "report_online_courses", "mart_evaluation_tools", "mart_disciplines_by_year",
    "audit_unmarked_codes", "keys_stale_markup", "history_scd2", "status_transitions", "kpi_slices",
    "kpi_annotation_trend", "editor_workload", "unit_discipline_summary", "online_course_coverage",
    "json_validity_report", "referential_audit", "status_reconciliation", "taught_discipline_counts",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_steps(spark, smallest, name):
    plan = getattr(runs, name)(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    for step in FORBIDDEN:
        assert step not in plan, f"{name} plans {step}"


def test_filters_and_columns_reach_the_scan(spark, smallest):
    plan = runs.keys_recent_plans(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,7290)]" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_taught_rows_read_only_needed_columns(spark, smallest):
    plan = runs.taught_discipline_counts(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,work_programs:string,academic_year:string>" in plan
